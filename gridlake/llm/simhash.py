"""Near-duplicate detection using SimHash fingerprints and block-based bucketing.

By the pigeonhole principle, two fingerprints within Hamming distance d match on at least three of
any d + 3 bit blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling",
2007). Distinct fingerprints are therefore bucketed by every combination of three blocks and
compared only within a bucket. Oversized buckets are split the same way on their unmasked bits
until every bucket fits in a task. This finds every matching pair without materializing all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf, document_join_key, unique_column_name
from gridlake.llm.components import find_component_roots
from gridlake.operators.groups import join_group_summary
from gridlake.runtime import materialize

_BITS = 64
_SEED = 42
_SHARED_BLOCKS = 3
_HASH_BATCH_SIZE = 65_535
_BUCKET_BATCH_SIZE = 256


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text` as a long, setting bits found in over half the shingle hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and repeated shingles count each time.
    Text shorter than a shingle is treated as one shingle. Text with no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_simhash, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 2_000,
) -> DataFrame:
    """Return one row per document with its `doc_id`, `fingerprint` and `component_id`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the minimum `doc_id` in the connected component, or null if all its IDs are
    null. All texts without words, including null texts, belong to the same component.
    """
    clustered_df = _cluster_documents(docs, shingle_words, max_distance, bucket_rows)
    component_ids_df = clustered_df.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_group_summary(clustered_df, component_ids_df, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 2_000,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per near-duplicate group, preserving all columns.

    Keeps the row with the smallest `doc_id` (nulls last), breaking ties by row content. See
    `near_duplicate_groups` for how groups are formed.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    clustered_df = _cluster_documents(docs, shingle_words, max_distance, bucket_rows)
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys_df = (
        clustered_df.groupBy("group").agg(min_key.alias(key_col)).select(key_col)
    )

    window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    ranked_df = docs.withColumn(key_col, document_join_key()).withColumn(
        row_number_col, F.row_number().over(window)
    )
    return (
        ranked_df.filter(F.col(row_number_col) == 1)
        .join(canonical_keys_df, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_rows: int = 2_000
) -> DataFrame:
    """Return edges (`node`, `parent`) that connect near-duplicate `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    At most `bucket_rows` fingerprints are compared with each other at a time.
    """
    if max_distance < 0 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be at least 0, and bucket_rows 2 to that power."
        )
    # An explicit count stops Spark from coalescing partitions that are about to grow 20x.
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(n_partitions, "fingerprint")
    )
    entries_df = distinct_df.withColumn("mask", F.lit(0).cast("long"))
    entries_df = _split_buckets(entries_df, [0], max_distance, _SHARED_BLOCKS)
    edge_dfs = []
    while True:
        bucket_sizes_df = entries_df.groupBy("mask", "bits").count().filter("count > 1")
        candidates_df = materialize(
            join_group_summary(entries_df, bucket_sizes_df, ["mask", "bits"]).filter(
                "count > 1"
            )
        )
        edge_dfs.append(
            _compare(candidates_df.filter(F.col("count") <= bucket_rows), max_distance)
        )

        oversized_df = candidates_df.filter(F.col("count") > bucket_rows)
        # Safe to collect: the mask count is bounded by block combinations, not by data size.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, edge_dfs)
        entries_df = _split_buckets(
            oversized_df, masks, max_distance, shared_blocks=1
        ).distinct()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    fingerprints_df = materialize(
        docs.select(
            document_join_key().alias("key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    roots_df = find_component_roots(
        find_near_duplicate_edges(fingerprints_df, max_distance, bucket_rows)
    )
    joined_df = join_group_summary(
        fingerprints_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"]
    )
    return joined_df.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _split_buckets(
    entries_df: DataFrame, masks: list[int], max_distance: int, shared_blocks: int
) -> DataFrame:
    """Explode each fingerprint into one row per refined `mask`, with its masked value as `bits`."""
    refined_masks = F.map_from_arrays(
        F.lit(masks).cast("array<long>"),
        F.lit([_refine_mask(mask, max_distance, shared_blocks) for mask in masks]),
    )
    exploded_df = entries_df.select(
        "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
    )
    mask = F.col("mask").cast("long")
    return exploded_df.withColumns(
        {"mask": mask, "bits": F.col("fingerprint").bitwiseAND(mask)}
    )


def _refine_mask(mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Return signed masks that extend `mask` with additional bits.

    Any pair within `max_distance` that matches on `mask` also matches on at least one of them.
    """
    bit_values = [*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
    unmasked_bits = [value for value in bit_values if not mask & value]
    n_blocks = max_distance + shared_blocks
    blocks = [sum(unmasked_bits[block::n_blocks]) for block in range(n_blocks)]
    return [
        mask + sum(selected_blocks)
        for selected_blocks in combinations(blocks, shared_blocks)
    ]


def _compare(entries_df: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BUCKET_BATCH_SIZE):
                yield _find_bucket_components(
                    batch["members"][offset : offset + _BUCKET_BATCH_SIZE], max_distance
                )

    buckets_df = entries_df.groupBy("mask", "bits").agg(
        F.collect_list("fingerprint").alias("members")
    )
    edges_df = buckets_df.select("members").mapInArrow(
        generate_edges, "node long, parent long"
    )
    return edges_df.filter("node <> parent")


def _find_bucket_components(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Map each member (`node`) to the minimum (`parent`) of its component within its bucket.

    In a large corpus most buckets are small chance collisions, so comparisons are vectorized across
    buckets: they are concatenated in size order, and each member is compared with the one `gap`
    positions after it.
    """
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten().to_numpy()
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((members, bucket_ids, sizes[bucket_ids]))
    members, bucket_ids, parents = (
        members[order],
        bucket_ids[order],
        np.arange(len(members)),
    )
    unsigned = members.view(np.uint64)
    gaps = np.arange(1, sizes.max())
    for gap, start in zip(gaps, np.searchsorted(sizes[bucket_ids], gaps, "right")):
        distances = np.bitwise_count(unsigned[start:-gap] ^ unsigned[start + gap :])
        match_indices = start + np.flatnonzero(distances <= max_distance)
        match_indices = match_indices[
            bucket_ids[match_indices] == bucket_ids[match_indices + gap]
        ]
        _union_trees(parents, match_indices, match_indices + gap)
    return pa.record_batch(
        {"node": members, "parent": members[_find_roots(parents, parents)]}
    )


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair of nodes in place, keeping the smaller root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to `parents`."""
    nodes = parents[nodes]
    while (nodes != (grandparents := parents[parents[nodes]])).any():
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes

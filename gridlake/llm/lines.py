"""Remove boilerplate lines shared by many documents, such as menus, footers and notices."""

import struct
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.columns import (
    bind_once,
    apply_text_udf,
    document_join_key,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from gridlake.operators.groups import semi_join
from gridlake.runtime import materialize

_HASHED_LINES_SCHEMA = "array<struct<position: int, high: long, low: long>>"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds. A line's key is the line stripped of surrounding ASCII whitespace
    with A-Z lowercased. If a key has at least `min_length` code points and occurs in at least
    `min_documents` documents, every line with that key is removed. Other lines are unchanged.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same `doc_id` and text count as one document, but are not deduplicated. Keys are compared by
    128-bit hash, so only hashes and positions are shuffled, plus at most one shuffle of the texts.
    """
    line_hashes = apply_text_udf(partial(_hash_lines, min_length), _HASHED_LINES_SCHEMA)

    # Pre-filter on row counts per hash prefix: this can only overcount and shuffles no document keys.
    prefixes = docs.select(
        F.explode(F.array_distinct(line_hashes["high"])).alias("high")
    )
    frequent_prefixes = materialize(
        prefixes.groupBy("high").count().filter(F.col("count") >= min_documents)
    )
    lines = docs.select(document_join_key().alias("key"), line_hashes.alias("lines"))
    candidates = materialize(
        semi_join(lines.select("key", F.inline("lines")), frequent_prefixes, ["high"])
    )

    counts = candidates.groupBy("high", "low").agg(
        F.count_distinct("key").alias("documents")
    )
    common_hashes = counts.filter(F.col("documents") >= min_documents)
    lines_to_drop = semi_join(candidates, common_hashes, ["high", "low"])

    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "dropped")
    positions = (
        lines_to_drop.groupBy("key")
        .agg(F.collect_set("position"))
        .toDF(key_col, dropped_col)
    )
    joined = docs.withColumn(key_col, document_join_key()).join(
        materialize(positions), key_col, "left"
    )
    return expand_struct(
        joined, _remove_lines(F.coalesce(dropped_col, F.array()))
    ).drop(key_col, dropped_col)


def _hash_lines(min_length: int, text: bytes) -> list[tuple[int, int, int]]:
    return [
        (position, *struct.unpack("<qq", xxhash.xxh3_128_digest(key)))
        for position, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        # A code point is at most four bytes, so most lines can skip decoding.
        if len(key) >= 4 * min_length or len(key.decode(errors="replace")) >= min_length
    ]


def _remove_lines(drop_positions: Column) -> Column:
    def build_result(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.struct(
            F.array_join(
                F.transform(keep_positions, lambda i: F.get(lines, i)), "\n"
            ).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(drop_positions).cast("long").alias("n_dropped"),
        )

    return bind_once(F.split(text_or_empty(), "\n"), build_result)

"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import chain, combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
import xxhash

from gridlake.llm import components, simhash
from gridlake.llm.queries import near_duplicate_report, read_table
from gridlake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import DOCUMENT, generate_text
from tests.rows import frame, tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    groups = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_report_matches_brute_force_comparison(spark, corpus_dir):
    rows = tuples(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    component_ids = reference_component_ids(fingerprints)
    assert len(set(component_ids.values())) < len(component_ids)
    assert tuples(near_duplicate_report(spark, corpus_dir)) == [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


@pytest.mark.parametrize(("max_distance", "bucket_rows"), [(3, 2_000), (3, 8), (1, 4)])
def test_components_match_reference_regardless_of_bucket_size(
    spark, max_distance, bucket_rows
):
    random, values = Random(2), [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in random.sample(range(64), random.randint(1, 5))
        )
        values.append(random.choice(values) ^ flip_mask)
    signed = {value - (value >> 63 << 64) for value in values}

    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in [*signed, *signed]]
    )
    roots_df = components.find_component_roots(
        find_near_duplicate_edges(fingerprints_df, max_distance, bucket_rows)
    )
    component_ids = reference_component_ids(
        {value: value for value in signed}, max_distance
    )
    assert dict(tuples(roots_df)) == {
        value: root for value, root in component_ids.items() if value != root
    }


def test_bucket_components_are_independent_of_adjacent_buckets():
    random = Random(7)
    buckets = [
        random.sample(range(-128, 128), random.choice([2, 3, 9, 70]))
        for _ in range(200)
    ]
    edges = simhash._find_bucket_components(
        pa.array(buckets)[1:], max_distance=1
    ).to_pydict()
    expected = [
        reference_component_ids(dict(zip(bucket, bucket)), 1).items()
        for bucket in buckets[1:]
    ]
    assert sorted(zip(edges["node"], edges["parent"])) == sorted(chain(*expected))


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    nodes = Random(3).sample(range(500), 500)
    calls = []
    original_move_up = components._move_up
    monkeypatch.setattr(
        components, "_move_up", lambda df: calls.append(1) or original_move_up(df)
    )
    edges_df = frame(
        spark, "node long, parent long", [(max(p), min(p)) for p in pairwise(nodes)]
    )
    assert tuples(components.find_component_roots(edges_df)) == [
        (node, 0) for node in range(1, 500)
    ]
    assert len(calls) <= 15


def test_deduplication_keeps_one_row_per_group_despite_ties(spark):
    text = generate_text(2_000, seed=1)
    other_text = generate_text(2_000, seed=2)
    rows = [
        (7, text, "en", "a"),
        (5, f"{text.upper().replace('É', 'é')} extra", "en", "b"),
        (5, f"{text.upper().replace('É', 'é')} extra", "en", "a"),
        (None, text, "en", "a"),
        (None, other_text, "en", "c"),
        (None, other_text, "en", "c"),
        (9, None, "en", "d"),
        (8, " ", "en", "e"),
    ]
    docs = frame(spark, DOCUMENT, rows)
    deduplicated_rows = tuples(drop_near_duplicates(docs), "doc_id", "source")
    assert deduplicated_rows == [(None, "c"), (5, "a"), (8, "e")]
    groups = set(tuples(near_duplicate_groups(docs), "doc_id", "component_id"))
    assert groups == {(None, None), (None, 5), (5, 5), (7, 5), (8, 8), (9, 8)}


def test_deduplication_shuffles_texts_only_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        drop_near_duplicates(read_table(session, sample_dir, "documents"))
    )
    plan_above_scan, *_ = plan.split("documents.parquet")
    assert plan_above_scan.count("Exchange") == 1

"""Test the corpus pipeline with rows injected for each filter stage. All texts are synthetic."""

from itertools import accumulate

import pytest

import corpus_pipeline
from gridlake.llm.token_files import read_token_files
from gridlake.runtime import materialize
from tests.llm.corpus import DOCUMENT, EDGE_CASE_ROWS, generate_text
from tests.rows import frame, tuples

LEAKED_TEXT = generate_text(40, seed=99)
CLEAN_ROWS = [
    (n, generate_text(1_500, n), ["en", "de", None][n % 3], f"src{n % 9}")
    for n in range(30)
]
INJECTED_ROWS = {
    "toxicity": [(100, f"{generate_text(200, 100)}. You are an idiot.", "en", "src0")],
    "near_duplicates": [
        (101, CLEAN_ROWS[3][1], "fr", None),
        (102, f"{CLEAN_ROWS[4][1]} ps", "en", "src1"),
    ],
    "decontamination": [
        (103, f"{generate_text(200, 103)} {LEAKED_TEXT}", "en", "src2")
    ],
}


def write_tables(spark, data_dir, rows) -> str:
    frame(spark, DOCUMENT, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = frame(spark, "item_id long, text string", [(1, LEAKED_TEXT)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    frame(spark, "doc_id long, toxic int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_rows(spark, tmp_path):
    rows = CLEAN_ROWS + [
        row for stage_rows in INJECTED_ROWS.values() for row in stage_rows
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs = frame(spark, DOCUMENT, rows)
    *filter_stages, (_, mix_stage), (_, write_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        rows = [row for row in rows if row not in INJECTED_ROWS[name]]
        assert tuples(docs) == rows

    mixed_df = materialize(mix_stage(spark, docs, data_dir))
    assert set(tuples(mixed_df)) < set(CLEAN_ROWS)
    assert len(set(tuples(mixed_df))) < len(tuples(mixed_df))

    output_rows = tuples(write_stage(spark, mixed_df, data_dir))
    doc_ids, offsets, token_counts, _ = zip(*output_rows)
    assert list(doc_ids) == [row[0] for row in tuples(mixed_df)]
    assert list(offsets) == list(accumulate(token_counts, initial=0))[:-1]
    assert tuples(corpus_pipeline.run(spark, data_dir)) == output_rows


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    output_rows = tuples(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)), "doc_id"
    )
    assert bool(output_rows) == bool(rows)
    assert set(output_rows) <= {row[:1] for row in rows}


def test_interrupted_build_resumes_from_incomplete_stage(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(spark, tmp_path, CLEAN_ROWS[:4])
    output_dir = tmp_path / "output"
    calls = []

    def drop_min_doc_id(spark, docs, sf_dir):
        calls.append(min_doc_id := tuples(docs, "doc_id")[0][0])
        if calls == [0, 1]:
            return docs.filter("raise_error('stopped') IS NULL")
        return docs.filter(f"doc_id > {min_doc_id}")

    stages = [
        ("first", drop_min_doc_id),
        ("second", drop_min_doc_id),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    orphaned_attempt_dir = output_dir / "second" / "attempt-0"
    frame(spark, DOCUMENT, CLEAN_ROWS).write.parquet(str(orphaned_attempt_dir))
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build(spark, data_dir, str(output_dir))
    assert list((output_dir / "second").iterdir()) == [orphaned_attempt_dir]

    for _ in range(2):
        corpus_pipeline.main(["--data-dir", data_dir, "--output", str(output_dir)])
        token_dir = capsys.readouterr().out.strip()
        assert [token_dir] == [
            str(path) for path in (output_dir / "token_files").iterdir()
        ]
        assert tuples(read_token_files(spark, token_dir), "doc_id") == [(2,), (3,)]
    assert calls == [0, 1, 1]

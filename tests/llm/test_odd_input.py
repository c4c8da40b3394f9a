"""Test every operator on nulls, empty and huge texts, duplicates, column conflicts and no rows."""

import pytest
from pyspark.sql import functions as F

from gridlake.llm.decontamination import drop_contaminated, find_contamination
from gridlake.llm.language import fit_languages, identify_languages
from gridlake.llm.licenses import scan_licenses
from gridlake.llm.lines import drop_common_lines
from gridlake.llm.mixing import mix_sources
from gridlake.llm.quality import apply_quality_rules
from gridlake.llm.quality_floors import fit_floors
from gridlake.llm.queries import export_tokens
from gridlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from gridlake.llm.toxicity import drop_toxic, score_toxicity
from gridlake.llm.toxicity_training import fit_toxicity
from gridlake.runtime import run_concurrently
from tests.llm.corpus import DOCUMENT, EDGE_CASE_ROWS, generate_text
from tests.rows import frame, records

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """_fields _key _copy _found _dropped _row _path _leaf _choice key count path draw tokens
    fingerprint mask toxic score N_WORDS matches spans kept ratio reason epoch n_tokens start
    n_lines family lang_pred evidence contaminated""".split()


def benchmark_for(docs):
    return frame(
        docs.sparkSession, "item_id long, text string", [(1, generate_text(80, seed=3))]
    )


def labels_for(docs):
    labels = [(0, 1), (20, 0), (21, 0), (21, 1), (None, 1), (4, None)]
    return frame(docs.sparkSession, "doc_id long, toxic int", labels)


def mix_evenly(docs):
    return mix_sources(docs, {"lang": F.lit(1), "source": F.lit(1)})


# Each operator and its expected output row count for EDGE_CASE_ROWS.
ALL, WORDLESS = len(EDGE_CASE_ROWS), 5
OPERATORS = {
    "scan_licenses": (scan_licenses, ALL),
    "near_duplicate_groups": (near_duplicate_groups, ALL),
    "drop_near_duplicates": (drop_near_duplicates, ALL - WORDLESS),
    "find_contamination": (
        lambda docs: find_contamination(docs, benchmark_for(docs)),
        ALL,
    ),
    "drop_contaminated": (
        lambda docs: drop_contaminated(docs, benchmark_for(docs)),
        ALL - 1,
    ),
    "score_toxicity": (
        lambda docs: score_toxicity(docs, fit_toxicity(docs, labels_for(docs))),
        ALL,
    ),
    "drop_toxic": (drop_toxic, ALL),
    "export_tokens": (export_tokens, ALL),
    "drop_common_lines": (drop_common_lines, ALL),
    "identify_languages": (
        lambda docs: identify_languages(docs, fit_languages(docs)),
        ALL,
    ),
    "mix_sources": (mix_evenly, ALL - WORDLESS),
    "apply_quality_rules": (apply_quality_rules, ALL),
    "fit_floors": (lambda docs: apply_quality_rules(docs, fit_floors(docs)), ALL),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_results_are_independent_of_extra_columns_and_partitioning(
    spark, name
):
    operator, expected_count = OPERATORS[name]
    base_df = frame(spark, DOCUMENT, EDGE_CASE_ROWS)
    wide_df = frame(spark, DOCUMENT, EDGE_CASE_ROWS[::-1]).repartition(3)
    wide_df = wide_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("mine"))
    )

    def apply(docs):
        result_df = operator(docs)
        return result_df.dtypes, records(result_df)

    (dtypes, expected), (_, actual), empty_result = run_concurrently(
        spark,
        lambda: apply(base_df),
        lambda: apply(wide_df),
        lambda: apply(base_df.limit(0)),
    )
    columns = [column for column, _ in dtypes]
    assert empty_result == (dtypes, [])
    assert len(expected) == expected_count
    assert sorted(
        repr([row[column] for column in columns]) for row in actual
    ) == sorted(repr(list(row.values())) for row in expected)
    if "text" in columns:
        passthrough_columns = {
            "a.b",
            *(
                column
                for column in CONFLICTING_COLUMNS
                if column.lower() not in columns
            ),
        }
        assert all(row.keys() == {*columns, *passthrough_columns} for row in actual)
        assert {row[column] for row in actual for column in passthrough_columns} == {
            "mine"
        }

"""Compare the corpus queries with their SQL definitions for the columns expressible in SQL."""

import pytest

from gridlake.definitions import load_sql_definition
from gridlake.llm import queries
from tests.comparison import assert_same_table, assert_scalable, run_sql


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.license_report, "base_license_places"),
        (queries.contamination_report, "contamination_report"),
        (queries.common_line_report, "common_line_report"),
        (queries.quality_report, "base_quality_measures"),
    ],
)
def test_query_matches_sql_definition(spark, corpus_dir, query, definition):
    actual_df = query(spark, corpus_dir)
    expected = run_sql(load_sql_definition(definition), corpus_dir)
    assert expected.num_rows > 0
    assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)
    assert_scalable(actual_df)

"""Tests for removing lines that are common across documents."""

from gridlake.llm.lines import drop_common_lines
from tests.llm.corpus import DOCUMENT, documents
from tests.rows import frame, tuples

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_drops_common_lines_by_normalized_key_and_preserves_order(spark):
    texts = ["z\n Menu\t\n\ny\nMENU\r\nÉ", "menu", "é\nmenu\nz\n", None, "É\n \nÉ\nÉ"]
    assert tuples(
        drop_common_lines(documents(spark, texts), min_documents=3), *RESULT_COLUMNS
    ) == [
        (0, "z\n\ny\nÉ", 6, 2),
        (1, "", 1, 1),
        (2, "é\nz\n", 4, 1),
        (3, "", 1, 0),
        (4, "É\n \nÉ\nÉ", 4, 0),
    ]


def test_duplicate_rows_count_as_one_document(spark):
    rows = [(1, "a\nb")] * 3 + [(None, "b\nc"), (1, "d\nb")]
    cleaned_df = drop_common_lines(frame(spark, DOCUMENT, rows), min_documents=3)
    assert tuples(cleaned_df, *RESULT_COLUMNS) == [
        (None, "c", 2, 1),
        *[(1, "a", 2, 1)] * 3,
        (1, "d", 2, 1),
    ]


def test_min_length_counts_code_points(spark):
    cleaned_df = drop_common_lines(
        documents(spark, ["😀\nab"] * 2), min_documents=2, min_length=2
    )
    assert tuples(cleaned_df, "text") == [("😀",), ("😀",)]

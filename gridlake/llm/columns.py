"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridlake.llm.portions import batch_by_size

# A token delimited by ASCII whitespace, as in Python's `bytes.split`.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def normalized_words(text: Column) -> Column:
    """Split `text` into words, dropping ASCII punctuation and lowercasing ASCII letters."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def document_join_key() -> Column:
    """Return a non-null key for joining results back to documents. Duplicate rows share a key."""
    # Match the type of a stored key, so joins avoid a cast and the shuffle it would cause.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def is_in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` deterministically hashes to `fold`. A null id is in every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def filter_preserving_columns(
    df: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by `select_rows`, with their original columns and values."""
    temp_col = unique_column_name(df, "row")
    return select_rows(df.withColumn(temp_col, F.struct("*"))).select(f"{temp_col}.*")


def apply_text_udf(
    func: Callable[..., object], return_type: str, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to each row's text (as UTF-8 bytes) and `extra_cols`.

    Results can be many times larger than the input text, so they are yielded in smaller batches.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = zip(
                *(
                    map(lambda scalar: scalar.as_py(), field)
                    for field in batch.flatten()
                )
            )
            for sub_batch in batch_by_size(rows, lambda row: len(row[0])):
                yield pa.array([func(*row) for row in sub_batch], arrow_type)

    return text_udf(F.struct(text_or_empty().cast("binary"), *extra_cols))

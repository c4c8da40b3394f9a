"""Join and grouping helpers for skewed data, where one group may hold much of the table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.runtime import materialize

# Maximum rows of one group sent to a single task by operators that check group sizes.
MAX_ROWS_PER_TASK = 100_000


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `summary_df`, which has one row per group, using null-safe key equality.

    This replaces a window over the group, which would send the whole group to one task. Spark
    broadcasts a small summary and otherwise splits skewed keys across tasks. Skew join handling
    requires a fresh shuffle on both sides, which the null-safe condition forces even when the
    summary was just grouped by `keys`.
    """
    return _join_null_safe(df, summary_df, keys, "left")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`, using null-safe equality."""
    return _join_null_safe(df, other_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, using null-safe equality."""
    return _join_null_safe(df, other_df.select(*keys), keys, "left_anti")


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def has_rows(df: DataFrame) -> bool:
    """Return whether `df` has rows. Unlike `isEmpty`, this does not start a task per partition."""
    return bool(df.select().take(1))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `task_rows` rows and larger groups (`None` if absent)."""
    large_keys_df = df.groupBy(*keys).count().filter(F.col("count") > task_rows)
    if not has_rows(large_keys_df):
        return df, None
    # Materialize the keys so that Spark knows their size and can broadcast them if small.
    large_keys_df = materialize(large_keys_df)
    return anti_join(df, large_keys_df, keys), semi_join(df, large_keys_df, keys)


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group. Triggers a Spark job."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date | None]:
    """Collect the distinct dates. The result size is bounded by the date range, not row count."""
    return [row[0] for row in df.select(date_col).distinct().collect()]

"""Date-partitioned tables that support appends, partition overwrites and staged rewrites."""

import dataclasses
import logging
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.errors import UnsupportedFormatError
from gridlake.functions.times import is_in_dates
from gridlake.operators.conform import conform_to_schema, empty_dataframe
from gridlake.operators.groups import collect_distinct_dates, has_rows, anti_join
from gridlake.operators.sizing import repartition_by_range, estimate_task_count
from gridlake.runtime import cached
from gridlake.schemas import DATE_PARTS
from gridlake.sources import files

logger = logging.getLogger(__name__)

Dates = Collection[date | None]

PARQUET, DELTA = "parquet", "delta"
# These formats store a table as plain directories, whereas Delta keeps a transaction log.
_PLAIN_FORMATS = (PARQUET, "avro", "orc")
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class WriteReport:
    """Row and column counts for one write, plus the dates written if the table is partitioned."""

    table: str
    rows: int
    columns: int
    dates: frozenset[date | None] = frozenset()


def require_format(spark: SparkSession, table_format: str) -> None:
    """Raise `UnsupportedFormatError` unless the table format is supported in this session."""
    try:
        spark.read.format(table_format).load()
    except (Py4JJavaError, PySparkException) as error:
        # An installed connector raises a missing-path error instead.
        if "DATA_SOURCE_NOT_FOUND" in str(error):
            raise UnsupportedFormatError(
                f"This Spark session has no connector for {table_format!r} tables. "
                "Add its package to the session, or write Parquet only."
            ) from None
    if table_format not in (*_PLAIN_FORMATS, DELTA):
        raise UnsupportedFormatError(f"Tables cannot be kept as {table_format!r}.")


@dataclasses.dataclass(frozen=True)
class Table:
    """A table stored at `<location>_<format>` for each format. Concurrent writes are unsupported.

    Attributes:
        partition_by: `year`, `month` and `day`, a single date column, or empty if unpartitioned.
        sort_by: Columns to sort by within each file.
        formats: Storage formats, written in order on every write. Reads use the last one.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    formats: tuple[str, ...] = (PARQUET,)

    @property
    def path(self) -> str:
        """The table directory used for reads."""
        return f"{self.location}_{self.formats[-1]}"

    def copies(self) -> list["Table"]:
        """Return one table per format, so that each can be read or written independently."""
        return [dataclasses.replace(self, formats=(name,)) for name in self.formats]

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the table with its declared schema. With `dates`, list only those partitions."""
        prune_by_path = dates is not None and self._is_plain_files()
        paths = (
            [self._folder_of(day) for day in set(dates)]
            if prune_by_path
            else [self.path]
        )
        paths = files.filter_existing_paths(self.spark, paths)
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.formats[-1])
        if self._is_plain_files():
            reader = reader.schema(self.schema).option("basePath", self.path)
            return conform_to_schema(reader.load(paths), self.schema)
        df = conform_to_schema(reader.load(self.path), self.schema)
        return (
            df
            if dates is None
            else df.filter(is_in_dates(self._partition_date(), dates))
        )

    def dates_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in `df`."""
        return collect_distinct_dates(df, self._partition_date())

    def append(self, df: DataFrame) -> WriteReport:
        """Append `df`. An empty batch writes nothing."""
        if not has_rows(df):
            return self._nothing_written()
        self.recover()
        return self._save(self._clustered(df), "append")

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> WriteReport:
        """Append only rows whose key is not already in the table, making retries idempotent."""
        if self.exists():
            df = anti_join(df, self.read_for_rewrite(self.dates_of(df)), key_columns)
        return self.append(df)

    def replace(
        self,
        df: DataFrame,
        dates: Dates | None = (),
        *,
        derived_from: DataFrame | None = None,
        clustered: bool = False,
    ) -> WriteReport:
        """Overwrite the partitions present in `df` and truncate any others in `dates`.

        Args:
            df: Rows to write; the write is skipped if there are none. Must not be derived from
                this table, so that a retry can repair an interrupted write.
            dates: Partitions to truncate if `df` has no rows for them. `None` means all.
            derived_from: A cheaper DataFrame to check for emptiness in place of `df`.
            clustered: Skip the shuffle because `df` is already clustered by date.
        """
        self.recover()
        dates = self._listed_dates() if dates is None else dates
        if has_rows(df if derived_from is None else derived_from):
            conformed_df = (
                conform_to_schema(df, self.schema) if clustered else self._clustered(df)
            )
            report = self._save(conformed_df, "overwrite")
        else:
            report = self._nothing_written()
        self._empty(set(dates) - report.dates)
        return report

    def read_for_rewrite(self, dates: Dates | None = None) -> DataFrame:
        """Recover any interrupted rewrite, then read the table."""
        self.recover()
        return self.read(dates)

    def rewrite(self, df: DataFrame, dates: Dates = ()) -> WriteReport:
        """Like `replace`, but for a DataFrame derived from `read_for_rewrite`.

        Spark deletes a partition's old files before moving the new ones in, so a failure between
        the two steps would lose rows that exist nowhere else. The new data is therefore staged
        next to the table first, and the next writer publishes any pending staged copy.
        """
        staging = files.OwnedFolder(self.spark, self._staging_root(), "rows")
        observation = Observation()
        self._counted(conform_to_schema(df, self.schema), observation).write.parquet(
            staging.path
        )
        report = (
            self._publish(staging.path)
            if observation.get["rows"]
            else self._nothing_written()
        )
        staging.remove()
        self._empty(set(dates) - report.dates)
        return report

    def recover(self) -> None:
        """Complete a rewrite that an earlier run staged but did not finish publishing."""
        for staging_path in files.list_children(self.spark, self._staging_root()):
            is_staged = files.exists(self.spark, f"{staging_path}/_STAGED")
            if is_staged and not files.exists(self.spark, f"{staging_path}/_PUBLISHED"):
                logger.warning("Completing an interrupted rewrite of %s", self.location)
                self._publish(staging_path)

    def _nothing_written(self) -> WriteReport:
        logger.info("No rows for %s; nothing written", self.location)
        return WriteReport(self.location, 0, len(self.schema))

    def _is_plain_files(self) -> bool:
        return self.formats[-1] in _PLAIN_FORMATS

    def _date_sql(self) -> str:
        columns = ", ".join(self.partition_by)
        return f"make_date({columns})" if self.partition_by == DATE_PARTS else columns

    def _partition_date(self) -> Column:
        return F.expr(self._date_sql())

    def _listed_dates(self) -> list[date | None]:
        """Return the dates that have a partition directory."""
        dates = []
        prefixes = [f"{name}=" for name in self.partition_by]
        for partition_path in files.list_descendants(self.spark, self.path, prefixes):
            segments = partition_path.split("/")[-len(prefixes) :]
            text = "-".join(segment.partition("=")[2] for segment in segments)
            dates.append(
                None if _NULL_PARTITION in text else date(*map(int, text.split("-")))
            )
        return dates

    def _empty(self, dates: Dates) -> None:
        """Truncate the non-empty partitions among `dates`, in every format."""
        for table in self.copies() if dates else ():
            for day in table.dates_of(table.read(dates)):
                table._overwrite_with_nothing(day)

    def _overwrite_with_nothing(self, day: date | None) -> None:
        empty_df, (table_format,) = (
            empty_dataframe(self.spark, self.schema),
            self.formats,
        )
        if self._is_plain_files():
            writer = empty_df.drop(*self.partition_by).write
            writer.save(self._folder_of(day), table_format, "overwrite")
        else:
            predicate = "IS NULL" if day is None else f"= DATE '{day}'"
            writer = empty_df.write.option(
                "replaceWhere", f"{self._date_sql()} {predicate}"
            )
            writer.save(
                self.path, table_format, "overwrite", partitionOverwriteMode="static"
            )

    def _folder_of(self, day: date | None) -> str:
        if day is None:
            values = [_NULL_PARTITION] * len(self.partition_by)
        else:
            values = (
                [day.year, day.month, day.day]
                if self.partition_by == DATE_PARTS
                else [day]
            )
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )
        return "/".join([self.path, *segments])

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Conform `df` and rebalance by date to avoid small files. Spark splits oversized dates."""
        conformed_df = conform_to_schema(df, self.schema)
        return (
            conformed_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else conformed_df
        )

    def _staging_root(self) -> str:
        return f"{self.location}_staging"

    def _publish(self, staging_path: str) -> WriteReport:
        files.touch(self.spark, f"{staging_path}/_STAGED")
        df = self.spark.read.schema(self.schema).parquet(staging_path)
        if self.sort_by and estimate_task_count(df):
            df = repartition_by_range(df, [*self.partition_by, *self.sort_by])
        else:
            df = self._clustered(df)
        report = self._save(df, "overwrite")
        files.touch(self.spark, f"{staging_path}/_PUBLISHED")
        return report

    def _save(self, df: DataFrame, mode: str) -> WriteReport:
        observation = Observation()
        *mirror_formats, primary_format = self.formats
        with cached(df) if mirror_formats else nullcontext():
            for table_format in mirror_formats:
                self._write_files(df, table_format, mode)
            self._write_files(self._counted(df, observation), primary_format, mode)
        dates = frozenset(day for (day,) in observation.get.get("dates", ()))
        report = WriteReport(
            self.location, observation.get["rows"], len(self.schema), dates
        )
        logger.info(
            "Wrote %d rows of %d columns to %s",
            report.rows,
            report.columns,
            report.table,
        )
        return report

    def _write_files(self, df: DataFrame, table_format: str, mode: str) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        # Merges add lineage columns, so formats that enforce a schema need schema evolution.
        writer = df.write.format(table_format).mode(mode).option("mergeSchema", "true")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(f"{self.location}_{table_format}")

    def _counted(self, df: DataFrame, observation: Observation) -> DataFrame:
        metrics = [F.count("*").alias("rows")]
        if self.partition_by:
            metrics.append(
                F.collect_set(F.struct(self._partition_date())).alias("dates")
            )
        return df.observe(observation, *metrics)

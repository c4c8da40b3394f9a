"""Bronze layer: the provider's raw JSON documents, stored as received and immutable."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridlake.functions import documents as json
from gridlake.functions.times import parse_instant, utc_date
from gridlake.operators.conform import empty_dataframe
from gridlake.schemas import (
    DATE_PARTS,
    LONG,
    RESPONSE_ID_FIELD,
    STRING,
    Signal,
    extend,
    struct,
)
from gridlake.sources import files
from gridlake.sources.tables import Dates

# Lakes written by version 0.1 contain *.txt files.
_RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{json,txt}",
}


@dataclass(frozen=True)
class Bronze:
    """One signal's JSON Lines documents, in `<root>/<dataset>/year=YYYY/month=MM/day=DD`.

    Partitioned by ingestion date. A document may contain hourly entries for any earlier date.
    """

    spark: SparkSession
    root: str
    signal: Signal

    @property
    def path(self) -> str:
        """The signal's dataset directory."""
        return f"{self.root}/{self.signal.dataset}"

    def exists(self) -> bool:
        """Return whether the dataset directory exists."""
        return files.exists(self.spark, self.path)

    def append_payloads(self, payloads: DataFrame) -> None:
        """Append typed payloads with ingestion timestamps as JSON, e.g. to restore an archive."""
        ingestion_date = utc_date(parse_instant(F.col("ingestion_timestamp")))
        df = payloads.withColumns(date_partition_values(ingestion_date)).hint(
            "rebalance", *DATE_PARTS
        )
        df.write.mode("append").partitionBy(*DATE_PARTS).json(self.path)

    def read_documents(
        self, dates: Dates | None = None, *, indented: bool = False
    ) -> DataFrame:
        """Return each raw `document` with its `source_file`, skipping missing directories.

        Args:
            dates: Only list and read the partitions for these ingestion dates.
            indented: Treat each file as one document that may span multiple lines.
        """
        paths = (
            [self.path] if dates is None else [self._folder_of(day) for day in dates]
        )
        paths = files.filter_existing_paths(self.spark, paths)
        if not paths:
            return empty_dataframe(
                self.spark, struct(document=STRING, source_file=STRING)
            )
        return _documents(
            self.spark.read.text(paths, wholetext=indented, **_RECURSIVE_READ_OPTIONS)
        )

    def read(self, dates: Dates | None = None, *, indented: bool = False) -> DataFrame:
        """Parse the documents using the declared payload schema. Corrupt JSON fails the job.

        `payload_id` is set to the response ID when the document contains one.
        """
        return self._parse(self.read_documents(dates, indented=indented))

    def read_stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Like `read`, but stream existing and newly arriving files."""
        reader = files.file_stream(self.spark, bytes_per_batch)
        return self._parse(
            _documents(reader.text(self.path, **_RECURSIVE_READ_OPTIONS))
        )

    def _folder_of(self, day: date) -> str:
        return f"{self.path}/year={day.year:04d}/month={day:%m}/day={day:%d}"

    def _parse(self, documents: DataFrame) -> DataFrame:
        json.allow_duplicate_json_keys(self.spark)
        entry_schema = extend(self.signal.entry, ingestion_timestamp=STRING)
        bronze_fields = {"history": ArrayType(entry_schema), RESPONSE_ID_FIELD: LONG}
        schema = extend(self.signal.payload, **bronze_fields)
        source_file = F.col("source_file")
        payload = json.parse_typed_json(
            F.col("document"), schema, source_file, RESPONSE_ID_FIELD
        )
        return (
            documents.select(
                json.pushdown_barrier(payload).alias("payload"), source_file
            )
            .select("payload.*", source_file)
            .withColumn("payload_id", F.coalesce(RESPONSE_ID_FIELD, "payload_id"))
            .drop(RESPONSE_ID_FIELD)
        )


def _documents(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("value").rlike(r"\S")).select(
        F.col("value").alias("document"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def date_partition_values(date_col: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns as zero-padded strings."""
    parts = F.split(date_col.cast("string"), "-")
    return {name: parts[index] for index, name in enumerate(DATE_PARTS)}

"""Storage layout of the datasets and checkpoints under one data root."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gridlake import schemas
from gridlake.runtime import new_work_folder
from gridlake.schemas import DATE_PARTS, Signal
from gridlake.sources.bronze import Bronze
from gridlake.sources.tables import PARQUET, Table, require_format


@dataclass(frozen=True)
class Lake:
    """A data root on any file system that Spark can write to.

    Tables are stored as Parquet. With `mirror_format="delta"`, each is mirrored to a Delta table.
    Construction fails fast if the connector is missing, before anything is fetched or written.
    """

    spark: SparkSession
    root: str
    mirror_format: str | None = None

    def __post_init__(self) -> None:
        if self.mirror_format == PARQUET:
            raise ValueError(
                "Every table is Parquet already; name another format or none."
            )
        if self.mirror_format:
            require_format(self.spark, self.mirror_format)

    @classmethod
    def fresh(cls, spark: SparkSession, mirror_format: str | None = None) -> "Lake":
        """Create an empty lake in the session's shared directory, for runs without a data root."""
        return cls(spark, new_work_folder(spark, "lake"), mirror_format)

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ) -> Table:
        """Return the table at `name`, relative to the root."""
        formats = (self.mirror_format, PARQUET) if self.mirror_format else (PARQUET,)
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, sort_by, formats
        )

    def bronze(self, signal: Signal) -> Bronze:
        """Return a signal's Bronze dataset of raw documents."""
        return Bronze(self.spark, f"{self.root}/bronze", signal)

    def rejects(self) -> Table:
        """Return the table of rejected responses, with the rejection reason and raw body."""
        return self.table("quarantine/responses", schemas.REJECT, ("ingestion_date",))

    def quarantine(self, signal: Signal) -> Table:
        """Return the table of history entries excluded from Silver, with the reason."""
        return self.table(
            f"quarantine/{signal.dataset}", schemas.QUARANTINE, ("ingestion_date",)
        )

    def silver(self, signal: Signal) -> Table:
        """Return a signal's hourly Silver table, partitioned by event date."""
        return self.table(
            f"silver/{signal.dataset}", signal.silver, DATE_PARTS, signal.key
        )

    def silver_with_lineage(self, signal: Signal) -> Table:
        """Return a table over the same files as `silver`, including two lineage columns.

        `arrival` is the row's position in Bronze, if it came from there, and breaks ties in later
        merges. `action` is `inserted`, `updated` or `reloaded`, or null after a bulk write.
        """
        schema = schemas.extend(
            signal.silver, arrival=schemas.ARRIVAL, action=schemas.STRING
        )
        return self.table(f"silver/{signal.dataset}", schema, DATE_PARTS, signal.key)

    def zone_names(self) -> Table:
        """Return the lookup table of one display name per zone code, with its source listing."""
        return self.table("silver/zones", schemas.LISTED_ZONE_NAME)

    def gold_flows(self, direction: str) -> Table:
        """Return the Gold table of daily imports or exports per zone and neighbour."""
        name = f"gold/electricity_{direction}s_daily"
        return self.table(name, schemas.GOLD_FLOWS[direction], ("date",), ("zone",))

    def gold_relative_mix(self) -> Table:
        """Return the Gold table of each source's daily share of generation per zone."""
        name = "gold/electricity_relative_mix_daily"
        return self.table(name, schemas.GOLD_RELATIVE_MIX, ("date",), ("zone",))

    def stream_progress(self, job_name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.root}/progress/{job_name}"

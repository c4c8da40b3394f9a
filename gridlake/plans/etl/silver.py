"""Bronze to Silver: build the hourly tables and upsert new payloads into them."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.times import date_partition_columns, utc_date
from gridlake.operators import history
from gridlake.operators.groups import collect_distinct_dates
from gridlake.operators.latest import keep_latest, summarize_versions
from gridlake.operators.sizing import repartition_by_keys, repartition_by_range
from gridlake.operators.triage import require_empty
from gridlake.plans.defaults import NEW_YEAR
from gridlake.runtime import materialize, releasing_scratch, run_concurrently
from gridlake.schemas import DATE_PARTS, FLOWS, MEASURES, MIX, Signal
from gridlake.sources.inputs import read_input, read_payloads
from gridlake.sources.lake import Lake
from gridlake.sources.tables import WriteReport


class ValidatedEntries:
    """Split payloads into flattened valid `versions` and malformed entries to quarantine.

    `versions` is meant for a single Spark action, during which an `Observation` records the files
    with malformed timestamps. Only those files are re-read, so no entries need to be cached. With
    `strict`, a malformed timestamp raises `DataQualityError` immediately instead.
    """

    def __init__(
        self, payloads: DataFrame, signal: Signal, *, strict: bool = False
    ) -> None:
        self._signal, self._seen = signal, Observation()
        self._entries = history.explode_history(payloads, "source_file")
        if strict:
            require_empty(
                history.get_malformed_entries(self._entries),
                "An entry has a malformed time",
            )
        # Safe to collect: these names are a subset of the file listing already held on the driver.
        malformed_file = F.when(
            F.col("reason").isNotNull(), F.coalesce("source_file", F.lit(""))
        )
        observed = self._entries.observe(
            self._seen, F.collect_set(malformed_file).alias("files")
        )
        self.versions = history.versions(observed, signal)

    def quarantine(self, lake: Lake, *, any_sound: bool) -> None:
        """Append malformed entries not yet in quarantine. Call after the action on `versions`.

        `any_sound` indicates whether the action found any valid entries. If not, all payloads are
        re-read, because Spark may drop the observed metrics of an action that produces no rows.
        """
        entries = self._entries
        source_file = F.col("source_file")
        if any_sound:
            if not (malformed_files := list(self._seen.get["files"])):
                return
            entries = entries.filter(
                source_file.isNull() | source_file.isin(malformed_files)
            )
        malformed = materialize(history.get_malformed_entries(entries))
        lake.quarantine(self._signal).append_new(malformed, history.FETCH_ORDER)


@releasing_scratch()
def build_silver(
    payloads: DataFrame,
    lake: Lake,
    signal: Signal,
    *,
    strict: bool = False,
    afterwards: Callable[[], object] = lambda: None,
) -> WriteReport:
    """Write the latest fetched version of each key, overwriting the dates that `payloads` cover.

    `payloads` must hold all Bronze data for those dates; use `merge_into_silver` for incremental
    loads. The `afterwards` callback runs once Silver is written, alongside the quarantine write.
    """
    entries = ValidatedEntries(payloads, signal, strict=strict)
    deduplicated = history.deduplicate_versions(entries.versions, signal)
    report = lake.silver_with_lineage(signal).replace(
        deduplicated, derived_from=payloads
    )
    write_quarantine = partial(entries.quarantine, lake, any_sound=report.rows > 0)
    run_concurrently(lake.spark, afterwards, write_quarantine)
    return replace(report, columns=len(signal.silver))


@releasing_scratch()
def merge_into_silver(
    payloads: DataFrame, lake: Lake, signal: Signal, *, strict: bool = False
) -> list[date | None]:
    """Upsert `payloads` into Silver and return the affected dates.

    An existing row is only replaced by one from the same or a later fetch, so late-arriving and
    duplicate files are safe. No rows are deleted, and other partitions are not read or written.
    """
    entries = ValidatedEntries(payloads, signal, strict=strict)
    incoming = materialize(history.deduplicate_versions(entries.versions, signal))
    dates = collect_distinct_dates(incoming, utc_date("datetime"))
    run_concurrently(
        lake.spark,
        partial(_upsert, incoming, dates, lake, signal),
        partial(entries.quarantine, lake, any_sound=bool(dates)),
    )
    return dates


def _upsert(
    incoming: DataFrame, dates: list[date | None], lake: Lake, signal: Signal
) -> None:
    """Merge `incoming` into Silver by key, leaving unmatched existing rows unchanged.

    A single shuffle by zone and timestamp both matches keys and selects their latest versions.
    """
    table = lake.silver_with_lineage(signal)
    key = signal.key
    if not dates or not table.exists():
        table.replace(incoming.withColumn("action", F.lit("inserted")))
        return
    existing = table.read_for_rewrite(dates)
    combined = existing.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False)), True
    )
    order_cols = [*history.FETCH_ORDER, "is_stored"]
    latest = summarize_versions(
        repartition_by_keys(combined, ["zone", "datetime"]),
        key,
        order_cols,
        untouched=F.min("is_stored"),
        was_stored=F.max("is_stored"),
    )
    action = (
        F.when(F.col("is_stored"), F.col("action"))
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    table.rewrite(latest.withColumn("action", action))


def to_silver(readings: DataFrame, signal: Signal) -> DataFrame:
    """Return the latest ingested row per key in flat `readings`, with Silver's partition columns.

    A single shuffle both co-locates each key's versions and clusters the result by date.
    """
    partition_cols = [*DATE_PARTS, *signal.key]
    versions = repartition_by_range(
        readings.withColumns(date_partition_columns("datetime")), partition_cols
    )
    return keep_latest(versions, partition_cols, ["ingestion_timestamp"])


def load_readings(readings: DataFrame, lake: Lake, signal: Signal) -> WriteReport:
    """Initialize Silver from flat readings that may contain duplicates and superseded versions."""
    deduplicated = to_silver(readings, signal)
    return lake.silver(signal).replace(
        deduplicated, derived_from=readings, clustered=True
    )


def append_readings(readings: DataFrame, lake: Lake, signal: Signal) -> WriteReport:
    """Append flat readings to Silver without deduplicating or checking existing rows."""
    return lake.silver(signal).append(
        readings.withColumns(date_partition_columns("datetime"))
    )


def append_by_period(
    readings: DataFrame, lake: Lake, signal: Signal, boundaries: Sequence[datetime]
) -> list[WriteReport]:
    """Append one batch per ingestion-time interval, split at the ascending `boundaries`."""
    reports = []
    for start, end in pairwise([None, *boundaries, None]):
        batch = readings
        if start is not None:
            batch = batch.filter(F.col("ingestion_timestamp") >= start)
        if end is not None:
            batch = batch.filter(F.col("ingestion_timestamp") < end)
        reports.append(append_readings(batch, lake, signal))
    return reports


def describe_partitions(flows: DataFrame) -> DataFrame:
    """Return row and zone counts, total MW and latest ingestion per Silver flows partition."""
    return flows.groupBy(*DATE_PARTS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("zone").alias("zone_count"),
        F.sum("power_mw").alias("power_mw_sum"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def silver_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly generation table from the mix payloads and return the stored rows."""
    lake = Lake.fresh(spark)
    build_silver(read_payloads(spark, data_dir, MIX), lake, MIX)
    return lake.silver(MIX).read()


def silver_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly flows table from the flow payloads and return the stored rows."""
    lake = Lake.fresh(spark)
    build_silver(read_payloads(spark, data_dir, FLOWS), lake, FLOWS)
    return lake.silver(FLOWS).read()


def _merge_and_read(
    readings: DataFrame, payloads: DataFrame, signal: Signal
) -> DataFrame:
    lake = Lake.fresh(readings.sparkSession)
    load_readings(readings, lake, signal)
    merge_into_silver(payloads, lake, signal)
    return lake.silver_with_lineage(signal).read().fillna({"action": "kept"})


def silver_mix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert mix payloads into the stored readings and return each row with its merge action."""
    readings = read_input(spark, data_dir, "mix_readings")
    merged = _merge_and_read(readings, read_payloads(spark, data_dir, MIX), MIX)
    return merged.select(
        *MIX.key, "updatedAt", "ingestion_timestamp", *MEASURES, "action"
    )


def silver_flows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert flow payloads into the stored readings and return each row with its merge action."""
    readings = read_input(spark, data_dir, "flow_readings")
    merged = _merge_and_read(readings, read_payloads(spark, data_dir, FLOWS), FLOWS)
    return merged.select(
        *FLOWS.key, "power_mw", "updatedAt", "ingestion_timestamp", "action"
    )


def silver_partitioned_append(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = (NEW_YEAR, NEW_YEAR),
) -> DataFrame:
    """Append the flow readings in batches and return per-partition statistics.

    The default batches are the fetches before the new year, an empty interval, and the rest.
    """
    lake = Lake.fresh(spark)
    append_by_period(
        read_input(spark, data_dir, "flow_readings"), lake, FLOWS, boundaries
    )
    return describe_partitions(lake.silver(FLOWS).read())


def _with_bronze_lineage(versions: DataFrame) -> DataFrame:
    return versions.select("arrival.payload_id", "arrival.position", "*").drop(
        "arrival"
    )


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid mix entry with Bronze lineage, including superseded versions."""
    entries = history.explode_history(read_input(spark, data_dir, "mix_payloads"))
    return _with_bronze_lineage(history.extract_mix_versions(entries))


def unpivot_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flow value with Bronze lineage, including superseded versions."""
    entries = history.explode_history(read_input(spark, data_dir, "flow_payloads"))
    return _with_bronze_lineage(history.extract_flow_versions(entries))


def latest_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the appended mix readings, keeping the latest version of each key."""
    readings = read_input(spark, data_dir, "mix_readings")
    return keep_latest(readings, MIX.key, ["ingestion_timestamp"])


def latest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the appended flow readings, keeping the latest version of each key."""
    readings = read_input(spark, data_dir, "flow_readings")
    return keep_latest(readings, FLOWS.key, ["ingestion_timestamp"])

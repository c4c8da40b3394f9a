"""The six input tables that the named queries read from `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gridlake import schemas
from gridlake.schemas import FLOWS, MIX, Signal
from gridlake.sources import files

INPUT_SCHEMAS = {
    "api_responses": schemas.RESPONSE,
    "mix_payloads": schemas.MIX_PAYLOAD,
    "flow_payloads": schemas.FLOW_PAYLOAD,
    "mix_readings": schemas.MIX_READING,
    "flow_readings": schemas.FLOW_READING,
    "zone_lookup": schemas.ZONE_NAME,
}
_PAYLOAD_TABLES = {MIX.name: "mix_payloads", FLOWS.name: "flow_payloads"}
_READING_TABLES = {MIX.name: "mix_readings", FLOWS.name: "flow_readings"}
_ROW_GROUP_BYTES = 128 * 2**20


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a Parquet file or directory, using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive parsing.

    Inputs with a file or a full row group per core have enough parallelism and are not shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) >= num_cores
        or files.total_bytes(spark, paths) >= num_cores * _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(num_cores, df.columns[0])


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log, repartitioning if needed to parse its bodies in parallel."""
    return repartition_small_input(read_input(spark, data_dir, "api_responses"))


def read_payloads(spark: SparkSession, data_dir: str, signal: Signal) -> DataFrame:
    """Read a signal's payload table, repartitioning if needed to flatten it in parallel."""
    return repartition_small_input(
        read_input(spark, data_dir, _PAYLOAD_TABLES[signal.name])
    )


def read_readings(spark: SparkSession, data_dir: str, signal: Signal) -> DataFrame:
    """Read a signal's table of flattened readings."""
    return read_input(spark, data_dir, _READING_TABLES[signal.name])

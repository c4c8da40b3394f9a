"""Conversion of hourly flows between long format and a spreadsheet-friendly wide format."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.schemas import DIRECTIONS

_INDEX = ("zone", "datetime")


def to_wide(flows: DataFrame) -> DataFrame:
    """Pivot current flows to one row per zone and timestamp, with border columns like `import_DE`.

    The border names determine the schema, so they are collected to the driver without a limit.
    """
    labelled = flows.withColumn("border", F.concat_ws("_", "direction", "flow_zone"))
    borders = sorted(
        row.border for row in labelled.select("border").distinct().collect()
    )
    if not borders:
        return flows.select(*_INDEX)
    pivoted = labelled.groupBy(*_INDEX).pivot("border", borders).agg(F.max("power_mw"))
    return pivoted.toDF(*_INDEX, *map(_column_name, borders))


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the output of `to_wide` to zone, datetime, direction, flow_zone and power_mw."""
    border_cols = [
        name for name in wide_df.columns if name.partition("_")[0] in DIRECTIONS
    ]
    border_values = [(F.lit(unquote(name)), F.col(f"`{name}`")) for name in border_cols]
    pairs = F.array(
        *(
            F.struct(border.alias("border"), mw.alias("mw"))
            for border, mw in border_values
        )
    )
    long_df = wide_df.select(
        *_INDEX, F.inline(pairs.cast("array<struct<border:string,mw:double>>"))
    )
    direction, neighbour = (F.split("border", "_", 2)[index] for index in (0, 1))
    return long_df.filter("mw IS NOT NULL").select(
        *_INDEX,
        direction.alias("direction"),
        neighbour.alias("flow_zone"),
        F.col("mw").alias("power_mw"),
    )


def _column_name(border: str) -> str:
    """Percent-encode zone code characters outside `[A-Z0-9_-]`, as Spark treats `de` as `DE`."""
    direction, _, zone_code = border.partition("_")
    escaped = re.sub(
        r"[^A-Z0-9_-]",
        lambda match: "%" + match[0].encode().hex("%").upper(),
        zone_code,
    )
    return f"{direction}_{escaped}"

"""Graph analysis of the grid: islands, reachability, loop flows and bottlenecks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.times import utc_date
from gridlake.operators import graph
from gridlake.operators.borders import daily_border_flows, transfers
from gridlake.operators.latest import get_latest_flows, filter_with_zone_and_time
from gridlake.plans.defaults import HOME_ZONE
from gridlake.runtime import materialize
from gridlake.sources.inputs import read_input


def find_islands(mix_readings: DataFrame, flow_readings: DataFrame) -> DataFrame:
    """Assign each zone to its daily island: its connected component over nonzero flows."""
    date = utc_date("datetime").alias("date")
    zone = F.col("zone")
    neighbour = F.col("flow_zone")
    borders = (
        get_latest_flows(filter_with_zone_and_time(flow_readings))
        .groupBy(date, "zone", "flow_zone")
        .agg(F.bool_or(F.col("power_mw") != 0).alias("in_use"))
    )
    # Connect the endpoints of active borders. Endpoints of inactive borders only get self-loops.
    endpoints = borders.withColumn("src", F.explode(F.array(zone, neighbour)))
    flow_edges = endpoints.select(
        "date", "src", F.when(F.col("in_use"), neighbour).otherwise(F.col("src"))
    )
    edges = flow_edges.union(
        filter_with_zone_and_time(mix_readings).select(date, zone, zone)
    ).toDF("date", "src", "dst")
    islands = graph.connected_components(edges.distinct(), ["date"])
    return islands.toDF("date", "zone", "island", "island_size")


def net_export_links(flow_readings: DataFrame) -> DataFrame:
    """Build daily directed edges for each zone's reported positive net exports, weighted by `mwh`."""
    edges = daily_border_flows(flow_readings).select(
        "date",
        F.col("zone").alias("src"),
        F.col("flow_zone").alias("dst"),
        (F.col("exports_mwh") - F.col("imports_mwh")).alias("mwh"),
    )
    return edges.filter("src <> dst AND mwh > 0")


def find_downstream_zones(flow_readings: DataFrame, origin: str) -> DataFrame:
    """Find the zones downstream of `origin` per day, with each shortest path's hops and via zone."""
    paths = graph.shortest_paths(net_export_links(flow_readings), ["date"], origin)
    return paths.toDF("date", "zone", "hops", "via_zone")


def find_loops(flow_readings: DataFrame) -> DataFrame:
    """Find the zones in net export cycles per day, with each zone's exports within its component."""
    edges = materialize(net_export_links(flow_readings))
    components = materialize(graph.strong_components(edges, ["date"]))
    src_components = components.withColumnRenamed("node", "src")
    dst_components = components.withColumnRenamed("node", "dst")
    return (
        edges.join(src_components, ["date", "src"])
        .join(dst_components, ["date", "dst", "component", "size"])
        .groupBy("date", "src", "component", "size")
        .agg(F.sum("mwh"))
        .toDF("date", "zone", "loop_group", "group_size", "internal_export_mwh")
    )


def find_widest_routes(flow_readings: DataFrame, origin: str) -> DataFrame:
    """Compute the widest-path and direct capacity in MW from `origin` to each zone.

    A border's capacity is estimated as the maximum flow ever reported by either side.
    """
    capacities = materialize(
        transfers(flow_readings)
        .groupBy(F.col("from_zone").alias("src"), F.col("to_zone").alias("dst"))
        .agg(F.max(F.greatest("export_mw", "import_mw")).alias("capacity"))
        .filter("capacity > 0")
    )
    direct_edges = capacities.filter(F.col("src") == origin).select(
        F.col("dst").alias("node"), "capacity"
    )
    routes = graph.widest_paths(capacities, origin).join(direct_edges, "node", "left")
    return routes.toDF("zone", "transfer_mw", "direct_mw")


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily groups of zones connected by flows, including isolated zones."""
    return find_islands(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )


def export_reach(
    spark: SparkSession, data_dir: str, origin: str = HOME_ZONE
) -> DataFrame:
    """Return the zones reachable from `origin` through net exports on each day."""
    return find_downstream_zones(read_input(spark, data_dir, "flow_readings"), origin)


def loop_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily groups of zones whose net exports form cycles."""
    return find_loops(read_input(spark, data_dir, "flow_readings"))


def widest_transfer_path(
    spark: SparkSession, data_dir: str, origin: str = HOME_ZONE
) -> DataFrame:
    """Return the widest-path capacity from `origin` to each zone, based on observed peak flows."""
    return find_widest_routes(read_input(spark, data_dir, "flow_readings"), origin)

"""Cross-border trade analytics: balances, partners, utilization, transit and import dependency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.energy import (
    country,
    generation,
    null_to_zero,
    ratio,
    sum_or_zero,
)
from gridlake.functions.times import epoch_hour, utc_date, utc_month
from gridlake.operators.borders import (
    BORDER_KEY,
    daily_border_flows,
    hourly_border_flows,
    net_export,
    transfers,
)
from gridlake.operators.latest import (
    get_latest_flows,
    get_latest_mix,
    filter_with_zone_and_time,
    filter_whole_hours,
)
from gridlake.operators.names import with_zone_names
from gridlake.operators.ordering import magnitude_band, with_running_totals
from gridlake.operators.series import add_time_blocks
from gridlake.schemas import MIX
from gridlake.sources.inputs import read_input


def compute_border_balances(flow_readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute daily net imports per zone and neighbour, with a running total and zone names.

    The running total's window partitions hold only one row per day for a single border.
    """
    cumulative_window = Window.partitionBy(*BORDER_KEY).orderBy("date")
    daily_balances = (
        daily_border_flows(flow_readings)
        .withColumn("net_import_mwh", F.col("imports_mwh") - F.col("exports_mwh"))
        .withColumn(
            "cumulative_net_mwh", F.sum("net_import_mwh").over(cumulative_window)
        )
    )
    return with_zone_names(daily_balances, lookup, *BORDER_KEY)


def rank_partners(
    flow_readings: DataFrame, lookup: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank each zone's `top_n` monthly suppliers and customers, with share and prior-month rank."""
    rank_keys = ["zone", "month", "direction"]
    monthly_totals = (
        get_latest_flows(filter_with_zone_and_time(flow_readings))
        .withColumn("month", utc_month("datetime"))
        .groupBy(*rank_keys, "flow_zone")
        .agg(F.sum("power_mw").alias("mwh"))
        .filter("mwh > 0")
    )
    mwh = F.col("mwh")
    rank_order = [F.desc("mwh"), "flow_zone"]
    ranked = with_running_totals(
        monthly_totals,
        rank_keys,
        rank_order,
        magnitude_band(-mwh),
        partners=F.lit(1),
        traded=mwh,
    ).withColumn("partner_rank", (F.col("partners_before") + 1).cast("int"))

    month_window = Window.partitionBy(*BORDER_KEY, "direction").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    previous_rank = F.when(
        is_consecutive_month, F.lag("partner_rank").over(month_window)
    )
    top_partners = ranked.withColumn("previous_rank", previous_rank).filter(
        F.col("partner_rank") <= top_n
    )
    return with_zone_names(top_partners, lookup, "flow_zone").select(
        *rank_keys,
        "partner_rank",
        "flow_zone",
        "flow_zone_name",
        "mwh",
        (mwh / F.col("traded_total")).alias("share"),
        "previous_rank",
    )


def sum_country_trade(flow_readings: DataFrame) -> DataFrame:
    """Sum monthly MWh per country pair. Count transfers once, preferring the exporter's value."""
    country_transfers = transfers(flow_readings).select(
        utc_month("datetime").alias("month"),
        country("from_zone").alias("from_country"),
        country("to_zone").alias("to_country"),
        "export_mw",
        "import_mw",
    )
    return (
        country_transfers.filter("from_country <> to_country")
        .groupBy("month", "from_country", "to_country")
        .agg(
            F.sum(F.coalesce("export_mw", "import_mw")).alias("mwh"),
            F.count("*").alias("transfers"),
            F.count_if(F.col("export_mw").isNull()).alias("importer_only"),
        )
    )


def measure_border_utilization(flow_readings: DataFrame) -> DataFrame:
    """Compute mean utilization, congested hours and flow reversals per border and month.

    Utilization and congestion are relative to the border's all-time peak. An hour can be near that
    peak only if it is near its own time block's peak, so all other hours are pre-aggregated before
    the window over the whole border.
    """

    def is_near_peak(flow_mw: Column, peak: Column) -> Column:
        return (flow_mw > 0) & (flow_mw * 10 >= peak * 9)

    hourly_flows = hourly_border_flows(filter_whole_hours(flow_readings)).withColumn(
        "net", net_export()
    )
    abs_net_mw = F.abs("net")
    block_window = Window.partitionBy(*BORDER_KEY, "block")
    previous_hour_window = block_window.orderBy(epoch_hour("datetime")).rangeBetween(
        -1, -1
    )
    derived_columns = {
        "reverses": F.signum("net")
        * F.signum(F.first("net").over(previous_hour_window))
        < 0,
        "high_mw": F.when(
            is_near_peak(abs_net_mw, F.max(abs_net_mw).over(block_window)), abs_net_mw
        ),
    }
    partial_aggregates = (
        add_time_blocks(hourly_flows, lookback_hours=1)
        .withColumns(derived_columns)
        .filter("NOT is_copy")
        .groupBy(*BORDER_KEY, utc_month("datetime").alias("month"), "high_mw")
        .agg(
            F.count("*").alias("n"),
            F.sum(abs_net_mw).alias("mwh"),
            F.count_if("reverses").alias("turns"),
        )
        .withColumn(
            "peak", null_to_zero(F.max("high_mw").over(Window.partitionBy(*BORDER_KEY)))
        )
    )
    congested_hours = F.when(is_near_peak(F.col("high_mw"), F.col("peak")), F.col("n"))
    return partial_aggregates.groupBy(*BORDER_KEY, "month").agg(
        F.sum("n").alias("hours"),
        F.max("peak").alias("peak_mw"),
        ratio(F.sum("mwh") / F.sum("n"), F.max("peak")).alias("utilisation"),
        sum_or_zero(congested_hours).alias("congested_hours"),
        F.sum("turns").alias("reversals"),
    )


def measure_transit(flow_readings: DataFrame) -> DataFrame:
    """Compute daily transit MWh per zone by summing the lesser of hourly inflow and outflow."""
    hourly_totals = (
        hourly_border_flows(flow_readings)
        .groupBy("zone", "datetime")
        .agg(
            F.sum(F.greatest(-net_export(), F.lit(0))).alias("inflow"),
            F.sum(F.greatest(net_export(), F.lit(0))).alias("outflow"),
        )
    )
    transit = F.least("inflow", "outflow")
    return hourly_totals.groupBy("zone", utc_date("datetime").alias("date")).agg(
        F.sum("inflow").alias("inflow_mwh"),
        F.sum("outflow").alias("outflow_mwh"),
        F.sum(transit).alias("transit_mwh"),
        F.count_if(transit > 0).alias("transit_hours"),
    )


def measure_import_dependency(
    mix_readings: DataFrame, flow_readings: DataFrame
) -> DataFrame:
    """Compute the import share of each zone's monthly supply, over hours with mix and flow data.

    `concentration` is the Herfindahl index of the suppliers, which is 1 for a single supplier.
    """
    mix = get_latest_mix(filter_with_zone_and_time(mix_readings)).select(
        *MIX.key, generation().alias("generation_mw")
    )
    flows_with_mix = hourly_border_flows(flow_readings).join(
        mix.hint("merge"), [*MIX.key]
    )

    # Grouping sets compute generation per hour and imports per neighbour in a single pass.
    month_keys = ["zone", "month"]
    dimensions = ["datetime", "flow_zone"]
    subtotals = (
        flows_with_mix.withColumn("month", utc_month("datetime"))
        .groupingSets(
            [[*month_keys, dim] for dim in dimensions], *month_keys, *dimensions
        )
        .agg(
            F.max("generation_mw").alias("generation_mw"),
            F.sum("import_mw").alias("mwh"),
        )
    )
    hourly_generation = F.when(F.col("datetime").isNotNull(), F.col("generation_mw"))
    supplier_mwh = F.when(F.col("datetime").isNull() & (F.col("mwh") > 0), F.col("mwh"))
    imports = sum_or_zero(supplier_mwh)
    return subtotals.groupBy(*month_keys).agg(
        F.count(hourly_generation).alias("hours"),
        F.sum(hourly_generation).alias("generation_mwh"),
        imports.alias("imports_mwh"),
        F.count(supplier_mwh).alias("suppliers"),
        ratio(imports, F.sum(hourly_generation) + imports).alias("import_share"),
        ratio(F.sum(supplier_mwh * supplier_mwh), imports * imports).alias(
            "concentration"
        ),
    )


def daily_net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily net balance with each neighbour."""
    return compute_border_balances(
        read_input(spark, data_dir, "flow_readings"),
        read_input(spark, data_dir, "zone_lookup"),
    )


def top_trade_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's three largest suppliers and customers per month."""
    return rank_partners(
        read_input(spark, data_dir, "flow_readings"),
        read_input(spark, data_dir, "zone_lookup"),
    )


def country_trade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly electricity trade by exporting and importing country."""
    return sum_country_trade(read_input(spark, data_dir, "flow_readings"))


def border_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each border's monthly utilization and number of flow reversals."""
    return measure_border_utilization(read_input(spark, data_dir, "flow_readings"))


def transit_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transit energy for each zone."""
    return measure_transit(read_input(spark, data_dir, "flow_readings"))


def import_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly import share and supplier concentration."""
    return measure_import_dependency(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )

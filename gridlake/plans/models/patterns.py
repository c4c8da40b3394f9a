"""Descriptive zone models: mix clustering, marginal source regression and anomaly detection."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import energy
from gridlake.functions.energy import (
    generation,
    null_to_zero,
    unpivot_sources,
    row_total,
)
from gridlake.functions.statistics import correlation, slope, has_variation
from gridlake.functions.times import count_distinct_hours, utc_date, utc_hour
from gridlake.operators.borders import zone_trade_totals
from gridlake.operators.groups import has_rows, join_group_summary
from gridlake.operators.latest import (
    get_latest_mix,
    filter_with_zone_and_time,
    filter_whole_hours,
)
from gridlake.operators.series import with_lagged_values
from gridlake.runtime import materialize
from gridlake.schemas import FOSSIL_SOURCES, SOURCES
from gridlake.sources.inputs import read_input


def cluster_days(
    mix_readings: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster zone-days with k-means on the generation shares of the ten sources.

    `distance` is the Euclidean distance to the cluster centroid. Negative values are clipped to
    zero, and days without generation are excluded.
    """
    daily_mix = (
        get_latest_mix(filter_with_zone_and_time(mix_readings))
        .withColumns(energy.clip_negatives(SOURCES))
        .groupBy("zone", utc_date("datetime").alias("date"))
        .agg(*(F.sum(source).alias(source) for source in SOURCES))
        .withColumns({"total": generation(), "main_source": energy.main_source()})
        .filter("total > 0")
    )
    shares = materialize(
        daily_mix.withColumns({s: F.col(s) / F.col("total") for s in SOURCES})
    )
    if not has_rows(shares):
        assignments = shares.withColumn("cluster", F.lit(0))
    else:
        vectors = shares.withColumn("features", array_to_vector(F.array(*SOURCES)))
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
        assignments = (
            kmeans.fit(vectors)
            .transform(vectors)
            .withColumnRenamed("prediction", "cluster")
        )

    # One row per cluster, so this is safe to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        *(F.avg(s).alias(f"mean_{s}") for s in SOURCES)
    )
    squared_distance_sql = " + ".join(
        f"pow(`{source}` - mean_{source}, 2)" for source in SOURCES
    )
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "zone",
        "date",
        "main_source",
        "cluster",
        F.sqrt(F.expr(squared_distance_sql)).alias("distance"),
    )


def fit_marginal_sources(mix_readings: DataFrame, min_samples: int = 24) -> DataFrame:
    """Estimate each source's share of hour-to-hour changes in generation, per zone.

    This is the least-squares slope of the source's change on the total change, over metered hours.
    """
    hourly_mix = get_latest_mix(filter_whole_hours(mix_readings))
    hourly_mix = hourly_mix.filter(
        energy.is_metered() & energy.has_generation()
    ).fillna(0, list(SOURCES))
    lagged = with_lagged_values(
        hourly_mix, ["zone"], 1, before=F.struct(*SOURCES), total_before=generation()
    )
    samples = (
        lagged.filter("total_before IS NOT NULL")
        .withColumn("x", generation() - F.col("total_before"))
        .select(
            "zone",
            "x",
            unpivot_sources(y=lambda source: F.col(source) - F.col("before")[source]),
        )
    )
    fitted = samples.groupBy("zone", "source").agg(
        F.count("*").alias("samples"),
        slope("x", "y").alias("slope"),
        F.pow(correlation("x", "y"), 2).alias("r_squared"),
    )
    return fitted.filter(F.col("samples") >= min_samples)


def build_daily_features(
    mix_readings: DataFrame, flow_readings: DataFrame
) -> DataFrame:
    """Build generation, storage and trade features per zone-day, with a count of its `hours`.

    Each feature is a struct of the daily mean `mw`, its `excess` over the zone's average for the
    same hours of the day, and the zone's `variance` in those hours. Trade is summed across
    borders, falling back to the mix total for hours without flow readings.
    """
    has_border_flows = F.coalesce("import_mw", "export_mw").isNotNull()

    def get_trade_mw(direction: str) -> Column:
        border_total = F.col(f"{direction}_mw")
        mix_total = F.col(f"flows_{direction}s")
        return null_to_zero(F.when(has_border_flows, border_total).otherwise(mix_total))

    features = {
        "nuclear": null_to_zero("nuclear"),
        "fossil": row_total(FOSSIL_SOURCES),
        "wind": null_to_zero("wind"),
        "solar": null_to_zero("solar"),
        "hydro": null_to_zero("hydro"),
        "other": row_total(["geothermal", "biomass", "unknown"]),
        "storage": energy.storage_net(),
        "imports": get_trade_mw("import"),
        "exports": get_trade_mw("export"),
    }
    readings = materialize(
        get_latest_mix(filter_with_zone_and_time(mix_readings))
        .join(
            zone_trade_totals(flow_readings).hint("merge"), ["zone", "datetime"], "left"
        )
        .select("zone", utc_date("datetime"), utc_hour("datetime"), *features.values())
        .toDF("zone", "date", "hour", *features)
    )
    hourly_profile = readings.groupBy("zone", "hour").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in features),
        *(F.var_pop(name).alias(f"variance_{name}") for name in features),
    )

    def aggregate_feature(name: str) -> Column:
        return F.struct(
            F.avg(name).alias("mw"),
            F.avg(F.col(name) - F.col(f"usual_{name}")).alias("excess"),
            F.avg(f"variance_{name}").alias("variance"),
        ).alias(name)

    by_day = join_group_summary(readings, hourly_profile, ["zone", "hour"]).groupBy(
        "zone", "date"
    )
    return by_day.agg(
        count_distinct_hours(F.col("hour")).alias("hours"),
        *map(aggregate_feature, features),
    )


def score_days(
    daily_features: DataFrame, shrinkage: float = 0.1, noise_mw: float = 1.0
) -> DataFrame:
    """Rank each zone's `build_daily_features` rows by Mahalanobis distance from its baseline.

    A day scores high if a feature is extreme, or if typical values occur in a combination that is
    unusual for the zone. A score near 1 is normal. `leading_feature` is the largest contributor.
    A mean over a few hours is noisier than a full-day mean, so the more hours a day is missing,
    the more of its hourly variance is added to the covariance diagonal.

    `shrinkage` shrinks correlations towards zero, which stabilizes zones with few days. `noise_mw`
    is a noise floor on each feature's standard deviation, so rounding is not scored as an anomaly.
    """
    features = [
        name for name in daily_features.columns if name not in ("zone", "date", "hours")
    ]
    excess_cols = [f"{name}.excess" for name in features]
    # Spark computes identical aggregates only once, so sorting each pair halves the work.
    pairs = map(sorted, product(excess_cols, excess_cols))
    zone_stats = daily_features.groupBy("zone").agg(
        F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariance"),
        sum(has_variation(f"{name}.mw").cast("int") for name in features).alias(
            "varying"
        ),
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(
        excess: pa.Array, covariance: pa.Array, noise_variance: pa.Array
    ) -> pa.Array:
        num_features = len(features)
        excess, covariance, noise_variance = (
            column.flatten().to_numpy().reshape(len(column), num_features, -1)
            for column in (excess, covariance, noise_variance)
        )
        regularized_cov = np.where(
            np.eye(num_features),
            covariance + noise_variance,
            covariance * (1 - shrinkage),
        )
        return pa.array(
            list((excess * np.linalg.solve(regularized_cov, excess))[:, :, 0])
        )

    missing_hours_weight = F.pow(1 - F.col("hours") / 24, 2)
    noise_variance = F.array(
        *(
            F.col(f"{name}.variance") * missing_hours_weight + noise_mw**2
            for name in features
        )
    )
    contributions = (
        join_group_summary(daily_features, zone_stats, ["zone"])
        .withColumn(
            "parts",
            compute_contributions(F.array(*excess_cols), "covariance", noise_variance),
        )
        .withColumn(
            "leading", F.array_position("parts", F.array_max("parts")).cast("int")
        )
    )
    squared_distance = F.greatest(
        F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x), F.lit(0)
    )
    scored = contributions.withColumn(
        "score", F.sqrt(squared_distance / F.greatest("varying", F.lit(1)))
    )
    rank_window = Window.partitionBy("zone").orderBy(F.desc("score"), "date")
    leading_feature = F.element_at(F.array(*features), F.col("leading"))
    return scored.select(
        "zone",
        "date",
        "hours",
        "score",
        F.row_number().over(rank_window).alias("zone_rank"),
        F.element_at(F.lit(features), F.col("leading")).alias("leading_feature"),
        leading_feature["mw"].alias("leading_mw"),
        (leading_feature["mw"] - leading_feature["excess"]).alias("usual_mw"),
    )


def daily_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily generation mixes into six clusters, to compare zones and track shifts in mix."""
    return cluster_days(read_input(spark, data_dir, "mix_readings"))


def marginal_source_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sources respond to changes in each zone's total generation."""
    return fit_marginal_sources(read_input(spark, data_dir, "mix_readings"))


def unusual_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's days by anomaly score for review."""
    mix_readings = read_input(spark, data_dir, "mix_readings")
    daily_features = build_daily_features(
        mix_readings, read_input(spark, data_dir, "flow_readings")
    )
    return score_days(materialize(daily_features))

"""Hourly prediction models, each trained on data before a cutoff and applied from the cutoff on.

Per-zone and per-border parameters grow with the grid, so they stay in DataFrames and are joined
in. Only the few coefficients shared by all zones are held on the driver as Python values.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.energy import generation, null_to_zero, ratio
from gridlake.functions.statistics import clamp, slope
from gridlake.functions.times import is_weekend, utc_hour
from gridlake.operators.borders import BORDER_KEY, hourly_border_flows, net_export
from gridlake.operators.groups import join_group_summary
from gridlake.operators.latest import filter_whole_hours
from gridlake.operators.series import with_lagged_values
from gridlake.plans.analytics.load import hourly_load
from gridlake.plans.defaults import TRAINED_UNTIL
from gridlake.plans.quality.revisions import pair_estimates
from gridlake.runtime import cached, materialize
from gridlake.schemas import MIX
from gridlake.sources.inputs import read_input


@dataclass(frozen=True)
class LoadModel:
    """A zone's median load by hour and day type, adjusted by part of the previous day's deviation.

    Using medians and clipping the relative deviation makes it robust to spikes and all-zero days.

    Attributes:
        profile: Median load (`usual_mw`) per zone, `weekend` and `hour`.
        carry_over: The fraction of a deviation from the profile that persists 24 hours later.
    """

    profile: DataFrame
    carry_over: float

    MAX_SURPRISE = 0.2

    @classmethod
    def fit(cls, loads: DataFrame) -> "LoadModel":
        """Fit the model on the zone, datetime and load_mw columns."""
        grouped = loads.withColumns(cls._slot()).groupBy("zone", *cls._slot())
        profile = materialize(
            grouped.agg(F.percentile_approx("load_mw", 0.5).alias("usual_mw"))
        )
        deviations = cls._compare(loads, profile).dropna(
            subset=["surprise", "surprise_before"]
        )
        coefficient = deviations.agg(slope("surprise_before", "surprise")).first()[0]
        return cls(profile, min(max(coefficient or 0.0, 0.0), 1.0))

    def forecast(self, loads: DataFrame) -> DataFrame:
        """Predict `forecast_mw` for hours that have a load 24 hours earlier (`baseline_mw`).

        Falls back to the baseline when the profile has no value for the zone, day type and hour.
        """
        expected = F.col("usual_mw") * (
            1 + null_to_zero("surprise_before") * self.carry_over
        )
        with_baseline = self._compare(loads, self.profile).filter(
            "baseline_mw IS NOT NULL"
        )
        forecast = F.coalesce(expected, "baseline_mw").alias("forecast_mw")
        return with_baseline.select(*MIX.key, "load_mw", "baseline_mw", forecast)

    @staticmethod
    def _slot() -> dict[str, Column]:
        return {"weekend": is_weekend("datetime"), "hour": utc_hour("datetime")}

    @classmethod
    def _compare(cls, loads: DataFrame, profile: DataFrame) -> DataFrame:
        load = F.col("load_mw")
        joined = loads.withColumns(cls._slot()).join(
            profile, ["zone", *cls._slot()], "left"
        )
        deviation = clamp(ratio(load, F.col("usual_mw")) - 1, cls.MAX_SURPRISE)
        lag_cols = {"baseline_mw": load, "surprise_before": F.col("surprise")}
        return with_lagged_values(
            joined.withColumn("surprise", deviation), ["zone"], 24, **lag_cols
        )


def forecast_load(mix_readings: DataFrame, trained_until: datetime) -> DataFrame:
    """Return day-ahead load forecasts from the cutoff on, with actual and previous-day loads."""
    loads = materialize(hourly_load(mix_readings).drop("residual_mw"))
    is_training = F.col("datetime") < trained_until
    return LoadModel.fit(loads.filter(is_training)).forecast(loads).filter(~is_training)


def fit_estimate_bias(estimates: DataFrame, prior_hours: int = 1) -> DataFrame:
    """Fit a per-zone correction `factor` from estimated to metered generation.

    The factor is the median ratio, shrunk towards 1 by a prior of `prior_hours` exact estimates.
    """
    by_zone = estimates.filter("estimate_mw > 0 AND metered_mw > 0").groupBy("zone")
    bias = F.percentile_approx(F.col("metered_mw") / F.col("estimate_mw"), 0.5) - 1
    return by_zone.agg(
        (1 + bias * F.count("*") / (F.count("*") + prior_hours)).alias("factor")
    )


def correct_estimates(mix_readings: DataFrame, trained_until: datetime) -> DataFrame:
    """Correct estimates from the cutoff on, using each zone's bias in the training period."""
    pairs = pair_estimates(mix_readings, mw=generation())
    estimates = materialize(
        pairs.select(*MIX.key, F.col("estimated_mw").alias("estimate_mw"), "metered_mw")
    )
    is_training = F.col("datetime") < trained_until
    factors = fit_estimate_bias(estimates.filter(is_training))
    with_factors = join_group_summary(estimates.filter(~is_training), factors, ["zone"])
    corrected = F.col("estimate_mw") * F.coalesce("factor", F.lit(1))
    return with_factors.withColumn("corrected_mw", corrected).drop("factor")


@dataclass(frozen=True)
class DirectionModel:
    """A logistic regression that predicts whether a zone is a net exporter on a border.

    The features are the border's export frequency, overall and by hour of day, and the sign and
    magnitude of the net flow 24 hours earlier.

    Attributes:
        habits: Counts of training hours and export hours per border and `hour`, and per border.
        weights: The coefficient of each feature, and the `intercept`.
    """

    habits: DataFrame
    weights: dict[str, float]

    @classmethod
    def fit(cls, hourly_flows: DataFrame) -> "DirectionModel":
        """Fit the model on the zone, flow_zone, datetime, hour, net and net_before columns."""
        is_export = (F.col("net") > 0).cast("int")
        by_hour = hourly_flows.groupBy(*BORDER_KEY, "hour").agg(
            F.count("*").alias("seen"),
            F.sum(is_export).alias("exported"),
            F.sum(F.abs("net")).alias("moved"),
        )
        border_window = Window.partitionBy(*BORDER_KEY)
        totals = {
            f"all_{c}": F.sum(c).over(border_window)
            for c in ("seen", "exported", "moved")
        }
        border_stats = materialize(by_hour.withColumns(totals))

        # Use leave-one-out hourly counts to avoid target leakage. Border totals stay intact:
        # leave-one-out there would leak the label, as the feature would vary only with it.
        features = cls._features(F.lit(1), is_export)
        examples = hourly_flows.filter("net_before IS NOT NULL").join(
            border_stats, [*BORDER_KEY, "hour"]
        )
        examples = examples.select(*features.values(), is_export).toDF(
            *features, "label"
        )
        # Add one synthetic row per direction, matching its previous day, so both labels always occur.
        prior = hourly_flows.sparkSession.range(2, numPartitions=1)
        prior = prior.selectExpr("2D * id - 1 AS was_export", "id AS label")
        examples = examples.unionByName(prior, allowMissingColumns=True).fillna(0)

        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        with cached(
            assembler.transform(examples).select("features", "label")
        ) as training:
            model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        weights = dict(zip(features, map(float, model.coefficients)))
        return cls(border_stats, {"intercept": model.intercept, **weights})

    def predict(self, hourly_flows: DataFrame) -> DataFrame:
        """Predict the `probability` of net export for hours that have a flow 24 hours earlier."""
        terms = {"intercept": F.lit(1), **self._features(F.lit(0), F.lit(0))}
        log_odds = sum(terms[name] * weight for name, weight in self.weights.items())
        joined = hourly_flows.filter("net_before IS NOT NULL").join(
            self.habits, [*BORDER_KEY, "hour"], "left"
        )
        return joined.select(
            *BORDER_KEY,
            "datetime",
            (F.col("net") > 0).alias("is_export"),
            (F.col("net_before") > 0).alias("was_export"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )

    @staticmethod
    def _features(
        excluded_hours: Column, excluded_exports: Column
    ) -> dict[str, Column]:
        def log_odds(export_count: Column, total_count: Column) -> Column:
            return F.log((export_count + 1) / (total_count - export_count + 1))

        normalized_flow = ratio(
            F.col("net_before") * F.col("all_seen"), F.col("all_moved")
        )
        return {
            "hour_odds": log_odds(
                null_to_zero("exported") - excluded_exports,
                null_to_zero("seen") - excluded_hours,
            ),
            "border_odds": log_odds(
                null_to_zero("all_exported"), null_to_zero("all_seen")
            ),
            "was_export": F.when(F.col("net_before") > 0, 1.0).otherwise(-1.0),
            "size_before": null_to_zero(clamp(normalized_flow, 3.0)),
        }


def forecast_direction(flow_readings: DataFrame, trained_until: datetime) -> DataFrame:
    """Forecast the day-ahead probability of net export per border and hour from the cutoff on."""
    net_flows = hourly_border_flows(filter_whole_hours(flow_readings)).select(
        *BORDER_KEY,
        "datetime",
        utc_hour("datetime").alias("hour"),
        net_export().alias("net"),
    )
    hourly_flows = materialize(
        with_lagged_values(net_flows, BORDER_KEY, 24, net_before=F.col("net"))
    )
    is_training = F.col("datetime") < trained_until
    return DirectionModel.fit(hourly_flows.filter(is_training)).predict(
        hourly_flows.filter(~is_training)
    )


def load_forecast_day_ahead(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Backtest each zone's day-ahead load forecast against a previous-day persistence baseline."""
    return forecast_load(read_input(spark, data_dir, "mix_readings"), trained_until)


def estimate_correction(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Backtest a bias correction of the provider's estimates, fitted on earlier revisions."""
    return correct_estimates(read_input(spark, data_dir, "mix_readings"), trained_until)


def flow_direction_forecast(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Backtest a day-ahead forecast of the flow direction on each border."""
    return forecast_direction(
        read_input(spark, data_dir, "flow_readings"), trained_until
    )

"""Feature jobs over readings: calendar, lags, rolling statistics, sites, scores, series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import features as ops
from fleetlake.operators.sliding import rolling_hour
from fleetlake.session import new_path
from fleetlake.sources.sinks import export_csv
from fleetlake.sources.tables import prepare_readings, read_table, readings

DEFAULT_AS_OF = "2025-04-01 00:00:00"


def flatten_readings(spark: SparkSession, base: str) -> DataFrame:
    return ops.flatten_readings(readings(spark, base))


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    df = prepare_readings(readings(spark, base), columns=["timestamp"])
    return ops.calendar_features(df).select("record_seq", "timestamp", "hour", "day_of_week", "is_weekend",
                                            "is_business_hour", "season")


def salted_keys(spark: SparkSession, base: str, buckets: int = 1000, output: str | None = None) -> DataFrame:
    """Salted keys per reading; the readings are written distributed by the salted key."""
    df = ops.salt_keys(prepare_readings(readings(spark, base)), buckets)
    out = output or new_path(spark, "salted_readings")
    df.repartition("salted_key").write.parquet(out)
    return spark.read.parquet(out).select("record_seq", "device_id", "salted_key")


def fleet_deviation(spark: SparkSession, base: str) -> DataFrame:
    return ops.fleet_deviation(readings(spark, base))


def nearest_site(spark: SparkSession, base: str) -> DataFrame:
    return ops.nearest_site(readings(spark, base))


def assign_site(spark: SparkSession, base: str) -> DataFrame:
    return ops.assign_site(readings(spark, base), read_table(spark, base, "metric_points"), DEFAULT_AS_OF)


def restrict_to_grants(spark: SparkSession, base: str, account_id: str = "u000000000") -> DataFrame:
    return ops.restrict_rows(readings(spark, base), read_table(spark, base, "accounts"), account_id)


def time_lag_features(spark: SparkSession, base: str) -> DataFrame:
    return ops.time_lag_features(readings(spark, base))


def rolling_row_stats(spark: SparkSession, base: str) -> DataFrame:
    df = prepare_readings(readings(spark, base),
                          columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    out = ops.rolling_row_stats(df)
    return out.select("record_seq", "device_id", "timestamp", *[c for c in ops.FEATURE_COLUMNS if "rolling" in c])


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    df = prepare_readings(readings(spark, base), columns=["device_id", "timestamp", "temperature", "humidity"])
    return ops.lag_features(df).select("record_seq", "device_id", "timestamp", "temperature_lag_1",
                                       "temperature_lag_5", "humidity_lag_1", "humidity_lag_5")


def feature_matrix(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The 20-feature matrix, exported as CSV with a header (training) and without (scoring)."""
    out = output or new_path(spark, "feature_matrix")
    spark.sparkContext.setJobDescription("feature_matrix")
    matrix = ops.feature_matrix(readings(spark, base))
    matrix.write.parquet(f"{out}/parquet")
    stored = spark.read.parquet(f"{out}/parquet")
    export_csv(stored.select(*ops.FEATURE_COLUMNS), f"{out}/train_csv", header=True)
    export_csv(stored.select(*ops.FEATURE_COLUMNS), f"{out}/score_csv", header=False)
    return stored


def rolling_time_stats(spark: SparkSession, base: str) -> DataFrame:
    out = ops.rolling_time_features(readings(spark, base))
    return out.select("record_seq", "device_id", "timestamp", *ops.ROLLING_TIME_COLUMNS)


def live_features(spark: SparkSession, base: str) -> DataFrame:
    return ops.live_features(readings(spark, base))


def rule_score(spark: SparkSession, base: str) -> DataFrame:
    return ops.rule_score(readings(spark, base))


def maintenance_features(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base)
    return ops.maintenance_features(r, ops.rule_score(r), DEFAULT_AS_OF)


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return ops.moving_averages(readings(spark, base))


def rolling_extremes(spark: SparkSession, base: str) -> DataFrame:
    return ops.rolling_extremes(readings(spark, base))


def seasonal_decompose(spark: SparkSession, base: str) -> DataFrame:
    return ops.seasonal_decompose(readings(spark, base))


def linear_trend(spark: SparkSession, base: str) -> DataFrame:
    return ops.linear_trend(readings(spark, base))


def spectral_features(spark: SparkSession, base: str) -> DataFrame:
    return ops.spectral_features(readings(spark, base))


def hot_device_windows(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of the hour before every motor sample; the busiest motor is shared by many tasks."""
    return rolling_hour(read_table(spark, base, "motor_samples"))

"""Report jobs over the readings table, each a function of (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import reports as ops
from fleetlake.operators.sites import site_load
from fleetlake.session import ensure_group_limit
from fleetlake.sources.tables import read_table, readings


def latest_per_device(spark: SparkSession, base: str, n: int = 1440) -> DataFrame:
    ensure_group_limit(spark, n)
    return ops.latest_per_device(readings(spark, base), n=n)


def device_dashboard(spark: SparkSession, base: str, as_of=ops.DEFAULT_AS_OF, n: int = 1440) -> DataFrame:
    ensure_group_limit(spark, n)
    return ops.device_dashboard(readings(spark, base), as_of=as_of, n=n)


def hour_of_day_trend(spark: SparkSession, base: str) -> DataFrame:
    return ops.hour_of_day_trend(readings(spark, base))


def monthly_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.monthly_report(readings(spark, base), exact=True)


def monthly_report_approx(spark: SparkSession, base: str) -> DataFrame:
    return ops.monthly_report(readings(spark, base), exact=False)


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.daily_summary(readings(spark, base))


def anomaly_rate_alert(spark: SparkSession, base: str) -> DataFrame:
    return ops.anomaly_rate_alert(readings(spark, base))


def device_average(spark: SparkSession, base: str) -> DataFrame:
    return ops.device_average(readings(spark, base))


def temperature_timeline(spark: SparkSession, base: str) -> DataFrame:
    return ops.temperature_timeline(readings(spark, base))


def anomaly_kpi(spark: SparkSession, base: str) -> DataFrame:
    return ops.anomaly_kpi(readings(spark, base))


def device_hour_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return ops.device_hour_heatmap(readings(spark, base))


def high_temperature_alert(spark: SparkSession, base: str) -> DataFrame:
    return ops.high_temperature_alert(readings(spark, base))


def worst_devices(spark: SparkSession, base: str) -> DataFrame:
    return ops.worst_devices(readings(spark, base))


def latest_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_anomalies(readings(spark, base))


def anomaly_bursts(spark: SparkSession, base: str) -> DataFrame:
    return ops.anomaly_bursts(readings(spark, base))


def rank_devices(spark: SparkSession, base: str) -> DataFrame:
    return ops.rank_devices(readings(spark, base))


def dashboard_dataset(spark: SparkSession, base: str) -> DataFrame:
    return ops.dashboard_dataset(readings(spark, base))


def key_skew(spark: SparkSession, base: str) -> DataFrame:
    return ops.key_skew(readings(spark, base))


def site_load_report(spark: SparkSession, base: str, capacity: int = 5000) -> DataFrame:
    """Load of each site per hour, by where devices stood when their readings arrived."""
    return site_load(readings(spark, base), read_table(spark, base, "site_moves"), capacity)

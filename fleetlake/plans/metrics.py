"""Monitoring, capacity and cost jobs over metric points, billing lines and object listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import metrics as ops
from fleetlake.sources.tables import read_table

DEFAULT_AS_OF = "2025-04-01 00:00:00"


def metric_statistics(spark: SparkSession, base: str) -> DataFrame:
    return ops.metric_statistics(read_table(spark, base, "metric_points"))


def metric_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return ops.metric_snapshot(read_table(spark, base, "metric_points"), DEFAULT_AS_OF)


def threshold_alarm(spark: SparkSession, base: str) -> DataFrame:
    return ops.threshold_alarm(read_table(spark, base, "metric_points"))


def composite_alarm(spark: SparkSession, base: str) -> DataFrame:
    return ops.composite_alarm(read_table(spark, base, "metric_points"))


def slo_status(spark: SparkSession, base: str) -> DataFrame:
    return ops.slo_status(read_table(spark, base, "metric_points"))


def capacity_plan(spark: SparkSession, base: str) -> DataFrame:
    return ops.capacity_plan(read_table(spark, base, "metric_points"), DEFAULT_AS_OF)


def tuning_advice(spark: SparkSession, base: str) -> DataFrame:
    return ops.tuning_advice(read_table(spark, base, "metric_points"))


def select_series(spark: SparkSession, base: str) -> DataFrame:
    return ops.select_series(read_table(spark, base, "metric_points"), "incoming_records",
                             {"stream": "sensor-stream"}, DEFAULT_AS_OF)


def cost_by_service(spark: SparkSession, base: str) -> DataFrame:
    return ops.cost_by_service(read_table(spark, base, "billing_lines"), "2025-04-01")


def budget_alert(spark: SparkSession, base: str) -> DataFrame:
    return ops.budget_alert(read_table(spark, base, "billing_lines"))


def storage_tier_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.storage_tier_report(read_table(spark, base, "storage_objects"), "2025-04-01")


def shard_doubling_plan(spark: SparkSession, base: str) -> DataFrame:
    return ops.shard_doubling_plan(read_table(spark, base, "metric_points"))


def outage_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.outage_report(read_table(spark, base, "metric_points"))


def spend_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return ops.spend_anomalies(read_table(spark, base, "billing_lines"))

"""Streaming jobs, each a function of (spark, base folder) that drains the table as a
stream (``availableNow``) and returns the sink's final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import new_path
from fleetlake.streaming import jobs, readings


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    return jobs.run_word_count(spark, base)


def stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    return readings.run_stream_dedup(spark, base)


def stream_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    return readings.run_window_metrics(spark, base)


def stream_anomaly_alert(spark: SparkSession, base: str) -> DataFrame:
    return readings.run_anomaly_alert(spark, base)


def sensor_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    return jobs.run_sensor_ingest(spark, base)


def telemetry_stream_landing(spark: SparkSession, base: str) -> DataFrame:
    return jobs.run_telemetry_landing(spark, base)


def stream_rule_score(spark: SparkSession, base: str) -> DataFrame:
    return readings.run_rule_score(spark, base)


def stream_live_features(spark: SparkSession, base: str) -> DataFrame:
    return readings.run_live_features(spark, base)


def stream_anomaly_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Train the forest and threshold in batch, then score the reading stream with them."""
    from fleetlake.plans import scoring
    model = new_path(spark, "anomaly_model")
    scoring.batch_anomaly_scoring(spark, base, output=model)
    forest = spark.read.parquet(f"{model}/forest")
    threshold = spark.read.parquet(f"{model}/threshold").first()["threshold"]
    return readings.run_anomaly_scoring(spark, base, forest, threshold, sample=scoring.FOREST_SAMPLE)

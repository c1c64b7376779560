"""Stream-record, payload and telemetry jobs over envelopes and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.columns import as_timestamp
from fleetlake.operators import ingest as ops
from fleetlake.session import new_path, path_exists
from fleetlake.sources.sinks import read_back, write_partitioned
from fleetlake.sources.tables import TELEMETRY_SCHEMA, read_table, table_path


def record_transform(spark: SparkSession, base: str) -> DataFrame:
    return ops.transform_records(read_table(spark, base, "envelopes")).select(*ops.RECORD_RESULT_COLUMNS)


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return ops.schema_drift(read_table(spark, base, "envelopes"))


def skip_processed(spark: SparkSession, base: str, cutoff="2025-03-01 00:00:00",
                   ledger_path: str | None = None) -> DataFrame:
    """Envelopes arriving at or after ``cutoff`` whose key was never processed.

    A new ledger starts as the keys of envelopes before ``cutoff`` and is stored
    as Parquet; the output keys are appended to it, so rerunning the same batch
    with the same ``ledger_path`` outputs nothing.  Returns the rows of this run.
    """
    env = read_table(spark, base, "envelopes")
    arrival = F.col("kinesis.approximateArrivalTimestamp")
    ledger_path = ledger_path or new_path(spark, "processed_ledger")
    if not path_exists(spark, ledger_path):
        ops.ledger_keys(env.filter(arrival < as_timestamp(cutoff))).write.parquet(ledger_path)
    batch = env.filter(arrival >= as_timestamp(cutoff))
    out = ops.skip_processed(batch, spark.read.parquet(ledger_path))
    run = new_path(spark, "skip_processed_run")
    out.write.parquet(run)
    fresh = spark.read.parquet(run)
    fresh.select("dedup_key").write.mode("append").parquet(ledger_path)
    return fresh


TELEMETRY_OUT_SCHEMA = T.StructType([
    T.StructField("event_timestamp", T.TimestampType()), T.StructField("sensor1", T.DoubleType()),
    T.StructField("is_fail", T.BooleanType()), T.StructField("device_id", T.LongType())])


def telemetry_to_parquet(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Map telemetry to typed columns and write Parquet partitioned by device."""
    raw = spark.read.schema(TELEMETRY_SCHEMA).parquet(table_path(base, "telemetry"))
    out = output or new_path(spark, "telemetry_parquet")
    write_partitioned(ops.apply_mapping(raw), out, ["device_id"])
    return read_back(spark, out, TELEMETRY_OUT_SCHEMA).select("event_timestamp", "device_id", "sensor1", "is_fail")


def telemetry_quality(spark: SparkSession, base: str) -> DataFrame:
    return ops.telemetry_quality(read_table(spark, base, "telemetry"))


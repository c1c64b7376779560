"""Structured Streaming jobs that count words and land stream records and telemetry.

Every query keeps a checkpoint under the shared folder, so a stop and restart
neither loses nor repeats rows.  Sinks are exactly-once: the Parquet file sink
for appends, and ``foreachBatch`` writers that put each micro-batch in its own
folder (``batch_id=N``), so a replayed batch overwrites its own output.

Each ``run_*`` function starts a query with ``trigger(availableNow=True)``,
waits for it to drain the input, and returns the sink's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators import ingest
from fleetlake.operators import logs
from fleetlake.operators.ingest import parse_telemetry_time
from fleetlake.session import new_path, path_exists
from fleetlake.sources.tables import stream_table


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- word count

def run_word_count(spark: SparkSession, base: str, table: str = "documents", column: str = "text",
                   out: str | None = None) -> DataFrame:
    """Running word count; the complete table is rewritten on every trigger."""
    out = out or new_path(spark, "word_count")
    lines = stream_table(spark, base, table).select(F.col(column).alias("value"))
    counts = logs.word_count(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table")

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _await(q)
    return spark.read.parquet(f"{out}/table")


# ---------------------------------------------------------------- record ingest

INGEST_COLUMNS = ["partition_key", "sequence_number", "device_id", "event_time", "temperature", "humidity",
                  "pressure", "temperature_fahrenheit", "anomaly_flag", "year", "month", "day", "hour"]


def run_sensor_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate and enrich stream records, keep each delivery's first arrival, land good rows
    by hour and failed ones (raw) in an error folder.

    Per micro-batch: the first arrival per (partition key, sequence number) is
    picked by arrival time then recordId, keys landed by earlier batches are
    removed with an anti join against the ledger of those batches, and the
    batch's rows, errors and ledger entries go to ``batch_id=N`` folders, so a
    replayed batch overwrites exactly its own output.
    """
    out = out or new_path(spark, "sensor_ingest")
    src = stream_table(spark, base, "envelopes")
    rec = ingest.transform_records(src)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        keyed = batch.withColumns({"partition_key": F.col("kinesis.partitionKey"),
                                   "sequence_number": F.col("kinesis.sequenceNumber"),
                                   "_arrival": F.col("kinesis.approximateArrivalTimestamp")})
        w = Window.partitionBy("partition_key", "sequence_number").orderBy("_arrival", "recordId")
        first = keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        ledger_root = f"{out}/ledger"
        if path_exists(s, ledger_root):
            seen = s.read.schema("partition_key string, sequence_number string, batch_id long").parquet(ledger_root).filter(F.col("batch_id") < batch_id)
            first = first.join(seen.select("partition_key", "sequence_number"),
                               ["partition_key", "sequence_number"], "left_anti")
        first.write.mode("overwrite").parquet(f"{out}/_staging/batch_id={batch_id}")
        staged = s.read.parquet(f"{out}/_staging/batch_id={batch_id}")
        staged.filter(F.col("result") == "Ok").select(*INGEST_COLUMNS).write.mode("overwrite") \
              .partitionBy("year", "month", "day", "hour").parquet(f"{out}/landed/batch_id={batch_id}")
        staged.filter(F.col("result") != "Ok").select("recordId", "kinesis", "result") \
              .write.mode("overwrite").parquet(f"{out}/errors/batch_id={batch_id}")
        staged.select("partition_key", "sequence_number").write.mode("overwrite") \
              .parquet(f"{ledger_root}/batch_id={batch_id}")

    q = (rec.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True).start())
    _await(q)
    schema = ("partition_key string, sequence_number string, device_id string, event_time timestamp, "
              "temperature double, humidity double, pressure double, temperature_fahrenheit double, "
              "anomaly_flag boolean, batch_id int, year int, month int, day int, hour int")
    return spark.read.schema(schema).option("basePath", f"{out}/landed").parquet(f"{out}/landed") \
                .select(*INGEST_COLUMNS)


TELEMETRY_LANDED = ("time string, sensor1 double, sensor2 double, sensor3 double, motor1 double, motor2 double, "
                    "motor3 double, isFail boolean, invalid_device_id boolean, DeviceId bigint, event_date date")


def run_telemetry_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Telemetry through the quality checks into Parquet partitioned by device and date."""
    out = out or new_path(spark, "telemetry_landing")
    src = stream_table(spark, base, "telemetry")
    checked = ingest.telemetry_quality(src).withColumn(
        "event_date", F.to_date(parse_telemetry_time(F.col("time"))))
    q = (checked.writeStream.format("parquet").partitionBy("DeviceId", "event_date")
                .option("path", f"{out}/table").option("checkpointLocation", f"{out}/_checkpoint")
                .trigger(availableNow=True).start())
    _await(q)
    return spark.read.schema(TELEMETRY_LANDED).parquet(f"{out}/table").select(
        "time", "DeviceId", "sensor1", "sensor2", "sensor3", "motor1", "motor2", "motor3", "isFail",
        "invalid_device_id", "event_date")

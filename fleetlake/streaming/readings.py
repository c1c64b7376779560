"""Streaming jobs over landed readings.

Readings arrive in any order: hours late, twice, or in files that overlap in time.  Each job
stores what it has read (``store``), works out again only what new rows change, and so gives the
result of one pass over all rows, however they are cut into files, batches and restarts.

Each ``run_*`` function reads all input there is and returns the job's table.  Called again with
the same ``out`` it goes on where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.columns import is_anomaly, nan_to_null, round_half_up
from fleetlake.operators import features, models
from fleetlake.operators import rule_score as rules
from fleetlake.operators.blocks import DAY, MINUTE
from fleetlake.session import new_path, path_exists, ship_package
from fleetlake.sources.tables import MEASURES, READINGS_SCHEMA, stream_table
from fleetlake.streaming.store import BatchTable, add_new, days_in, drain, latest, newest_results

#: How long a window stays open for readings that arrive late.
DELAY = dt.timedelta(minutes=10)
HOUR = 60 * MINUTE


def columns_of(*names: str) -> T.StructType:
    return T.StructType([READINGS_SCHEMA[n] for n in names])


def run_stream_dedup(spark: SparkSession, base: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Every record once, without redeliveries.  ``files`` limits the files of a micro-batch."""
    out = out or new_path(spark, "stream_dedup")
    passed = BatchTable(f"{out}/table", READINGS_SCHEMA)

    def each(batch: DataFrame, number: int) -> None:
        add_new(spark, passed, batch, number, "ingest_time")

    drain(stream_table(spark, base, "readings", files), out, each)
    return passed.read(spark).drop("batch", "day")


# ---------------------------------------------------------------- windows

def admitted(spark: SparkSession, base: str, files: int | None) -> DataFrame:
    """The reading stream with NaN as null, without readings whose clock is over five minutes ahead."""
    rows = stream_table(spark, base, "readings", files).withColumns({m: nan_to_null(m) for m in MEASURES})
    return rows.filter(F.col("timestamp") <= F.col("ingest_time") + F.expr("INTERVAL 5 MINUTES"))


def run_windows(stream: DataFrame, out: str, aggregate: Callable[[DataFrame], DataFrame], result: T.StructType,
                counted: str, at_once: bool) -> DataFrame:
    """Windows per device that are published once each.

    ``aggregate`` makes windows (``device_id``, ``window_start``, ...) of readings.  A window is published
    when the newest reading is ``DELAY`` past its end, or at the end of the input if it is still open then;
    with ``at_once``, as soon as there is one.  Readings that arrive after that publish it again in place of
    the earlier version; ``counted`` is the column that tells the two apart.
    """
    spark = stream.sparkSession
    rows = BatchTable(f"{out}/readings", columns_of("record_seq", "device_id", "timestamp", *MEASURES))
    # A batch publishes under its doubled number, the end of the input under the odd one after it.
    windows = BatchTable(f"{out}/windows", result)
    clock = BatchTable(f"{out}/clock", T.StructType([T.StructField("newest", T.TimestampType())]))
    keys = ["device_id", "window_start"]

    def newest(upto: int) -> dt.datetime | None:
        # As text, so that the machine's own time zone doesn't matter.
        found = clock.read(spark, upto).agg(F.date_format(F.max("newest"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        return dt.datetime.fromisoformat(found) if found else None

    def publish(number: int, days: set[dt.date], closing: bool) -> None:
        if (now := newest(number)) is None:
            return
        before = now if closing else newest(number - 1) or now
        since, until = (before - DELAY).date(), (now if closing else now - DELAY).date()
        # Windows that begin on the day before reach into a day.
        days = days | {since + dt.timedelta(days=k) for k in range(-1, (until - since).days + 1)}
        found = aggregate(rows.read(spark, number, days | {day + dt.timedelta(days=1) for day in days}))
        found = found.withColumn("day", F.to_date("window_start")).filter(F.col("day").isin(sorted(days)))
        if not (closing or at_once):
            found = found.filter(F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= F.lit(str(now - DELAY)).cast("timestamp"))
        version = 2 * number + closing
        known = latest(windows.read(spark, version - 1, days), *keys).select(*keys, F.col(counted).alias("_known"))
        windows.write(found.join(known, keys, "left").filter(~F.col(counted).eqNullSafe(F.col("_known"))), version)

    def each(batch: DataFrame, number: int) -> None:
        new = add_new(spark, rows, batch, number, "timestamp")
        clock.write(new.agg(F.max("timestamp").alias("newest")).withColumn("day", F.to_date("newest")), number)
        publish(number, days_in(new, before=1), closing=False)

    drain(stream, out, each)
    last = clock.read(spark).agg(F.max("batch")).first()[0]
    if last is not None:
        publish(last, set(), closing=True)
    return latest(windows.read(spark), *keys).select(*result.names)


WINDOW_METRICS = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("readings", T.LongType()),
    T.StructField("avg_temperature", T.DoubleType()), T.StructField("max_temperature", T.DoubleType()),
    T.StructField("anomaly_count", T.LongType())])


def run_window_metrics(spark: SparkSession, base: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Count, mean and maximum temperature and anomalies of each device in windows of five minutes."""
    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("device_id", F.window("timestamp", "5 minutes").alias("w")).agg(
            F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"), F.count_if(is_anomaly()).alias("anomaly_count"),
        ).withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")})

    out = out or new_path(spark, "stream_window_metrics")
    return run_windows(admitted(spark, base, files), out, aggregate, WINDOW_METRICS, "readings", at_once=False)


ALERTS = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("anomaly_count", T.LongType()), T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("last_anomaly_time", T.TimestampType()), T.StructField("alert_type", T.StringType())])


def run_anomaly_alert(spark: SparkSession, base: str, out: str | None = None, files: int | None = None,
                      min_count: int = 5) -> DataFrame:
    """HIGH_ANOMALY_RATE for devices with ``min_count`` anomalous readings in five minutes, looked at every minute.

    An alert goes out with the batch that brings its last reading.
    """
    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("device_id", F.window("timestamp", "5 minutes", "1 minute").alias("w")).agg(
            F.count("*").alias("anomaly_count"), round_half_up(F.avg("temperature")).alias("avg_temperature"),
            F.max("timestamp").alias("last_anomaly_time"),
        ).filter(F.col("anomaly_count") >= min_count).withColumns(
            {"window_start": F.col("w.start"), "alert_type": F.lit("HIGH_ANOMALY_RATE")})

    out = out or new_path(spark, "stream_anomaly_alert")
    return run_windows(admitted(spark, base, files).filter(is_anomaly()), out, aggregate, ALERTS, "anomaly_count", at_once=True)


# ---------------------------------------------------------------- values that depend on a device's history

def run_live_features(spark: SparkSession, base: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Temperature statistics of the last 5, 15, 30 and 60 minutes at every reading with a temperature.

    A new reading changes those of the hour after it, so these are worked out from the stored
    readings of the hours around it.
    """
    out = out or new_path(spark, "stream_live_features")
    kept = columns_of("record_seq", "device_id", "timestamp", "temperature")
    rows = BatchTable(f"{out}/readings", kept)
    results = BatchTable(f"{out}/features", T.StructType(
        [*kept.fields, *[T.StructField(c, T.DoubleType()) for c in features.ROLLING_TIME_COLUMNS]]), by_day=False)
    at = F.unix_micros("timestamp")
    hour = F.floor(at / HOUR)

    def each(batch: DataFrame, number: int) -> None:
        new = add_new(spark, rows, batch, number, "timestamp")
        touched = new.groupBy(F.col("device_id").alias("_of"), hour.alias("_hour")).agg(F.min(at).alias("_from"), F.max(at).alias("_to"))
        # Rows after the first new one in their own hour change, and those up to an hour after the last one of the hour before.
        none = F.lit(None).cast("long")
        around = touched.select("_of", F.inline(F.array(
            F.struct((F.col("_hour") - 1).alias("_hour"), none.alias("_from"), none.alias("_until")),
            F.struct("_hour", "_from", none.alias("_until")),
            F.struct((F.col("_hour") + 1).alias("_hour"), none.alias("_from"), (F.col("_to") + HOUR).alias("_until")))))
        around = around.groupBy("_of", "_hour").agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
        changed = F.coalesce(at >= F.col("_from"), F.lit(False)) | F.coalesce(at < F.col("_until"), F.lit(False))
        near = rows.read(spark, number, days_in(new, before=1, after=1)).join(
            around, F.col("device_id").eqNullSafe(F.col("_of")) & (hour == F.col("_hour")))
        found = features.rolling_time_stats(near.select(*kept.names, changed.alias("_changed")))
        results.write(found.filter("_changed"), number)

    stream = stream_table(spark, base, "readings", files).withColumn("temperature", nan_to_null("temperature"))
    drain(stream.filter("temperature IS NOT NULL"), out, each)
    return newest_results(spark, results)


def run_rule_score(spark: SparkSession, base: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """The edge rule score of every reading.

    Kept are a summary of each block of a device and the accepted temperature at its start.  New
    readings change their own block's summary; scored again are only these blocks and those
    whose start changes with them.
    """
    out = out or new_path(spark, "stream_rule_score")
    ship_package(spark)
    rows = BatchTable(f"{out}/readings", columns_of("record_seq", "device_id", "timestamp", *MEASURES))
    summaries = BatchTable(f"{out}/summaries", T.StructType.fromDDL(rules.SUMMARY))
    starts = BatchTable(f"{out}/starts", T.StructType.fromDDL("device_id string, block long, accepted double"))
    scores = BatchTable(f"{out}/scores", rules.RULE_SCORE_SCHEMA)
    key = ["device_id", "block"]
    day = F.date_from_unix_date(F.floor(F.col("block") * rules.BLOCK / DAY).cast("int"))

    def each(batch: DataFrame, number: int) -> None:
        new = add_new(spark, rows, batch, number, "timestamp")
        touched = rules.in_blocks(new).select(*key).distinct()
        stored = rules.in_blocks(rows.read(spark, number, days_in(new)).select(*rows.schema.names))
        summaries.write(rules.summarise(stored.join(touched, key, "left_semi")).withColumn("day", day), number)
        of_devices = summaries.read(spark, number).join(touched.select("device_id"), "device_id", "left_semi")
        chained = rules.chain(latest(of_devices, *key).select(*summaries.schema.names))
        before = latest(starts.read(spark, number - 1), *key).select(*key, F.col("accepted").alias("_before"), F.lit(True).alias("_known"))
        changed = chained.join(before, key, "left").join(touched.withColumn("_new", F.lit(True)), key, "left").filter(
            F.col("_new").isNotNull() | F.col("_known").isNull() | ~F.col("accepted").eqNullSafe(F.col("_before")))
        starts.write(changed.withColumn("day", day), number)
        again = starts.read(spark, number).filter(F.col("batch") == number)
        stored = rules.in_blocks(rows.read(spark, number, days_in(again)).select(*rows.schema.names))
        found = rules.score_blocks(stored.join(again, key, "left_semi"), again)
        scores.write(found.withColumn("day", F.to_date("timestamp")), number)

    drain(stream_table(spark, base, "readings", files), out, each)
    return latest(scores.read(spark), "record_seq").drop("batch", "day")


def days_to_redo(counts: DataFrame, reach: int) -> DataFrame:
    """Which days of a device are needed when values depend on the ``reach`` rows before them.

    ``counts`` holds ``device_id``, ``day``, ``rows`` and ``touched``, whether the day has new rows.  Adds
    ``redo``, for days with rows that a new one may change, and ``needed``, for these and the days that
    hold the rows before them.
    """
    device = Window.partitionBy("device_id").orderBy("day")
    upto, onward = (device.rowsBetween(*ends) for ends in ((Window.unboundedPreceding, 0), (0, Window.unboundedFollowing)))
    counts = counts.withColumn("_end", F.sum("rows").over(upto)).withColumn("_start", F.col("_end") - F.col("rows"))
    changed = F.max(F.when(F.col("touched"), F.col("_end"))).over(upto)
    counts = counts.withColumn("redo", F.coalesce(F.col("touched") | (F.col("_start") < changed + reach), F.lit(False)))
    following = F.min(F.when(F.col("redo"), F.col("_start"))).over(onward)
    needed = F.col("redo") | (following < F.col("_end") + reach)
    return counts.withColumn("needed", F.coalesce(needed, F.lit(False))).drop("_start", "_end")


SCORED = T.StructType([
    T.StructField("record_seq", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("anomaly_score", T.DoubleType())])


def run_anomaly_scoring(spark: SparkSession, base: str, forest: DataFrame, threshold: float, sample: int = 256,
                        out: str | None = None, files: int | None = None) -> DataFrame:
    """Scores readings with a saved forest and flags those above the threshold.

    The model looks at the 29 readings before each one, which may lie weeks back.  How many readings a
    device has on each day tells which days to read again.
    """
    out = out or new_path(spark, "stream_anomaly_scoring")
    rows = BatchTable(f"{out}/readings", columns_of("record_seq", "device_id", "timestamp", *MEASURES))
    counts = BatchTable(f"{out}/counts", T.StructType.fromDDL("device_id string, rows long"))
    results = BatchTable(f"{out}/scores", SCORED, by_day=False)
    key = ["device_id", "day"]

    def each(batch: DataFrame, number: int) -> None:
        new = add_new(spark, rows, batch, number, "timestamp")
        counts.write(new.groupBy(*key).agg(F.count("*").alias("rows")), number)
        touched = new.groupBy(*key).agg(F.min("timestamp").alias("_from"))
        of_devices = counts.read(spark, number).join(touched.select("device_id"), "device_id", "left_semi")
        per_day = of_devices.groupBy(*key).agg(F.sum("rows").alias("rows"), (F.max("batch") == number).alias("touched"))
        days_to_redo(per_day, 29).filter("needed").select(*key, "redo").write.mode("overwrite").parquet(path := f"{out}/days/batch={number}")
        days = spark.read.parquet(path)
        near = rows.read(spark, number, days_in(days)).join(days, key, "left_semi")
        first = touched.groupBy("device_id").agg(F.min("_from").alias("_from"))

        def changed(of: DataFrame) -> DataFrame:
            return of.join(days.filter("redo"), key, "left_semi").join(first, "device_id").filter(F.col("timestamp") >= F.col("_from"))

        # Stored first: planning a join with that many computed columns takes longer than the work.
        features.feature_matrix(near).write.mode("overwrite").parquet(path := f"{out}/features/batch={number}")
        matrix = changed(spark.read.parquet(path).withColumn("day", F.to_date("timestamp")))
        scored = models.score_forest(matrix, forest, features.FEATURE_COLUMNS, sample, ("record_seq", "device_id", "timestamp"), "anomaly_score")
        if path_exists(spark, results.path):
            # A reading whose history isn't complete any more gets a null score in place of an earlier one.
            scored = changed(near).join(scored.select("record_seq", "anomaly_score"), "record_seq", "left")
        results.write(scored, number)

    drain(stream_table(spark, base, "readings", files), out, each)
    above = F.lit(threshold).cast("double")
    return newest_results(spark, results).filter("anomaly_score IS NOT NULL").select(
        *SCORED.names, above.alias("threshold"), (F.col("anomaly_score") > above).alias("is_anomaly"))

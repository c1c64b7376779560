"""Fleet reports over readings: dashboards, trends, monthly figures, alerts, top-k.

Each function takes landed readings (redeliveries and NaN included) and returns
a DataFrame.  Row filters and column pruning run before the de-duplication by
``record_seq``; aggregates are plain ``groupBy().agg()`` that Spark splits into a
map-side partial and a final step, so a device holding a third of all rows
costs one partial row per task, not one hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import (as_timestamp, in_window, is_anomaly, look_back_start,
                                         round_half_up, to_date, to_datetime)
from fleetlake.sources.tables import prepare_readings

DEFAULT_AS_OF = "2025-04-01 00:00:00"


def _window(days: int, as_of):
    start = look_back_start(as_of, days)
    return lambda df: in_window("timestamp", start, as_of)


def latest_per_device(readings: DataFrame, n: int = 1440, where=None) -> DataFrame:
    """The newest ``n`` readings of every device, with their rank ``rn``.

    A ``row_number() <= n`` filter that the optimizer turns into a per-task
    group limit below the shuffle (``WindowGroupLimit``), so at most ``n`` rows
    per device and task cross the network, however hot the device.
    """
    df = prepare_readings(readings, where=where)
    w = Window.partitionBy("device_id").orderBy(F.col("timestamp").desc(), F.col("record_seq").desc())
    return (df.withColumn("rn", F.row_number().over(w))
              .filter(F.col("rn") <= n)
              .select("record_seq", "device_id", "timestamp", "temperature", "humidity",
                      "pressure", "rn"))


def device_dashboard(readings: DataFrame, as_of=DEFAULT_AS_OF, n: int = 1440, days: int = 1) -> DataFrame:
    """Per device over the last day: its newest ``n`` readings summarised."""
    newest = latest_per_device(readings, n=n, where=_window(days, as_of))
    return (newest.groupBy("device_id").agg(
                F.count("*").alias("total_records"),
                F.avg("temperature").alias("avg_temperature"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                F.avg("humidity").alias("avg_humidity"),
                F.count_if(is_anomaly()).alias("anomaly_count"),
                F.max("timestamp").alias("last_update"))
            .orderBy(F.col("anomaly_count").desc(), F.col("avg_temperature").desc(), "device_id"))


def hour_of_day_trend(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per UTC hour of day over the last ``days`` days, days pooled."""
    df = prepare_readings(readings, where=_window(days, as_of),
                          columns=["timestamp", "temperature", "humidity"])
    return (df.groupBy(F.hour("timestamp").cast("int").alias("hour_of_day")).agg(
                F.avg("temperature").alias("avg_temperature"),
                F.stddev_samp("temperature").alias("temp_stddev"),
                F.count("*").alias("data_points"),
                F.count_if(is_anomaly()).alias("anomaly_count"))
            .orderBy("hour_of_day"))


def _exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation at position ``q * (n - 1)``.

    Instead of holding every value of a group in one aggregation buffer, count
    each distinct value per group (a shuffle that combines map-side), then walk
    the cumulative counts.  Sensor values have fixed precision, so the distinct
    values per group stay few however many rows the group has.
    """
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = (counts.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    cum = cum.withColumn("_lo", F.col("_hi") - F.col("_c"))  # ranks _lo .. _hi-1 hold value
    aggs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        frac = pos - lo_rank
        at_lo = (F.col("_lo") <= lo_rank) & (lo_rank < F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_rank) & (hi_rank < F.col("_hi"))
        aggs.append(F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.max(frac).alias(f"_{name}_f"))
    out = cum.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[
        (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
        for n in qs])


def monthly_report(readings: DataFrame, as_of=DEFAULT_AS_OF, exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """Monthly fleet report from 1 January of the year before ``as_of``.

    ``exact`` gives interpolated percentiles; otherwise ``percentile_approx``
    (a mergeable sketch, rank error about ``1 / accuracy``) for very large months.
    """
    start = dt.datetime(to_datetime(as_of).year - 1, 1, 1, tzinfo=dt.timezone.utc)
    df = prepare_readings(readings, where=lambda d: in_window("timestamp", start, as_of),
                          columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    df = df.withColumns({"year": F.year("timestamp").cast("int"),
                         "month": F.month("timestamp").cast("int")})
    aggs = [F.count_distinct("device_id").alias("active_devices"),
            F.count("*").alias("total_readings"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("pressure").alias("avg_pressure"),
            F.count_if(is_anomaly()).alias("total_anomalies")]
    if not exact:
        aggs += [F.percentile_approx("temperature", 0.5, accuracy).alias("median_temperature"),
                 F.percentile_approx("temperature", 0.95, accuracy).alias("p95_temperature")]
    base = df.groupBy("year", "month").agg(*aggs)
    if exact:
        pct = _exact_percentiles(df, ["year", "month"], "temperature",
                                 {"median_temperature": 0.5, "p95_temperature": 0.95})
        base = base.join(pct, ["year", "month"], "left")
    return (base.withColumn("anomaly_rate", F.col("total_anomalies") * 100.0 / F.col("total_readings"))
                .select("year", "month", "active_devices", "total_readings", "avg_temperature",
                        "median_temperature", "p95_temperature", "avg_humidity", "avg_pressure",
                        "total_anomalies", F.col("anomaly_rate").cast("double"))
                .orderBy(F.col("year").desc(), F.col("month").desc()))


def summary_aggregates() -> list:
    """The measures of the hourly and daily summaries."""
    return [F.count("*").alias("record_count"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.stddev_samp("temperature").alias("temp_stddev"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("pressure").alias("avg_pressure"),
            F.count_if(is_anomaly()).alias("anomaly_count")]


SUMMARY_INPUT = ["device_id", "timestamp", "temperature", "humidity", "pressure"]


def daily_summary(readings: DataFrame) -> DataFrame:
    """The summary measures per device and UTC day."""
    df = prepare_readings(readings, columns=SUMMARY_INPUT)
    return df.groupBy("device_id", F.to_date("timestamp").alias("date")).agg(*summary_aggregates())


def hourly_summary(readings: DataFrame, where=None) -> DataFrame:
    """The summary measures per device and UTC clock hour, with year/month/day/hour."""
    df = prepare_readings(readings, columns=SUMMARY_INPUT, where=where)
    df = df.withColumns({"year": F.year("timestamp").cast("int"),
                         "month": F.month("timestamp").cast("int"),
                         "day": F.dayofmonth("timestamp").cast("int"),
                         "hour": F.hour("timestamp").cast("int")})
    out = df.groupBy("device_id", "year", "month", "day", "hour").agg(*summary_aggregates())
    return out.select("device_id", "hour", "record_count", "avg_temperature", "min_temperature",
                      "max_temperature", "temp_stddev", "avg_humidity", "avg_pressure",
                      "anomaly_count", "year", "month", "day")


def anomaly_rate_alert(readings: DataFrame, as_of=DEFAULT_AS_OF, minutes: int = 5,
                       min_count: int = 5) -> DataFrame:
    """Devices with at least ``min_count`` anomalies in the minutes up to ``as_of``."""
    start = to_datetime(as_of) - dt.timedelta(minutes=minutes)
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity"],
                          where=lambda d: in_window("timestamp", start, as_of) & is_anomaly())
    return (df.groupBy("device_id").agg(
                F.count("*").alias("anomaly_count"),
                round_half_up(F.avg("temperature")).alias("avg_temperature"),
                F.max("timestamp").alias("last_anomaly_time"))
            .filter(F.col("anomaly_count") >= min_count)
            .withColumn("alert_type", F.lit("HIGH_ANOMALY_RATE"))
            .orderBy(F.col("anomaly_count").desc(), "device_id"))


def device_average(readings: DataFrame, start_date="2025-03-01", end_date="2025-03-31") -> DataFrame:
    """Mean temperature per device over UTC dates ``start_date``..``end_date``."""
    lo = to_date(start_date)
    hi = to_date(end_date) + dt.timedelta(days=1)
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"],
                          where=lambda d: in_window("timestamp", lo, hi, end_inclusive=False))
    return df.groupBy("device_id").agg(F.avg("temperature").alias("avg_temperature"))


def temperature_timeline(readings: DataFrame) -> DataFrame:
    """Mean temperature per device and UTC minute, oldest first."""
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"])
    return (df.groupBy("device_id", F.date_trunc("minute", "timestamp").alias("minute"))
              .agg(F.avg("temperature").alias("avg_temperature"))
              .orderBy("minute", "device_id"))


def anomaly_kpi(readings: DataFrame, red: int = 10, orange: int = 5) -> DataFrame:
    """Total anomalous readings with a traffic-light status; always one row."""
    df = prepare_readings(readings, columns=["temperature", "humidity"])
    total = df.agg(F.count_if(is_anomaly()).alias("total_anomalies"))
    status = (F.when(F.col("total_anomalies") > red, "red")
               .when(F.col("total_anomalies") > orange, "orange").otherwise("green"))
    return total.withColumn("status", status)


def device_hour_heatmap(readings: DataFrame) -> DataFrame:
    """Device by hour-of-day matrix of mean temperature (columns h00..h23).

    One hash aggregate with 24 conditional means: the pivot with its values
    given up front, so no extra job discovers them.
    """
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"])
    df = df.withColumn("_h", F.hour("timestamp"))
    return df.groupBy("device_id").agg(*[
        F.avg(F.when(F.col("_h") == h, F.col("temperature"))).alias(f"h{h:02d}") for h in range(24)])


def high_temperature_alert(readings: DataFrame, limit: float = 50.0) -> DataFrame:
    """Clock hours whose fleet mean temperature exceeds ``limit``."""
    df = prepare_readings(readings, columns=["timestamp", "temperature"])
    return (df.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
              .agg(F.avg("temperature").alias("avg_temperature"), F.count("*").alias("readings"))
              .filter(F.col("avg_temperature") > limit)
              .orderBy("hour_start"))


def worst_devices(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                  min_readings: int = 1000, k: int = 20) -> DataFrame:
    """Top ``k`` devices by anomaly rate among those with ``min_readings`` readings."""
    df = prepare_readings(readings, where=_window(days, as_of),
                          columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    per = (df.groupBy("device_id").agg(
               F.count("*").alias("total_readings"),
               F.avg("temperature").alias("_t"), F.avg("humidity").alias("_h"),
               F.avg("pressure").alias("_p"), F.count_if(is_anomaly()).alias("anomaly_count"))
             .filter(F.col("total_readings") >= min_readings)
             .withColumn("_rate", F.col("anomaly_count") * 100.0 / F.col("total_readings")))
    top = per.orderBy(F.col("_rate").desc(), F.col("total_readings").desc(), "device_id").limit(k)
    return top.select("device_id", "total_readings",
                      round_half_up("_t").alias("avg_temperature"),
                      round_half_up("_h").alias("avg_humidity"),
                      round_half_up("_p").alias("avg_pressure"),
                      "anomaly_count",
                      round_half_up(F.col("_rate").cast("double")).alias("anomaly_percentage"))


def latest_anomalies(readings: DataFrame, k: int = 1000) -> DataFrame:
    """The newest ``k`` anomalous readings, location and metadata flattened."""
    df = prepare_readings(readings, where=lambda d: is_anomaly())
    top = df.orderBy(F.col("timestamp").desc(), F.col("record_seq").desc()).limit(k)
    return top.select("record_seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
                      F.col("location.latitude").alias("latitude"),
                      F.col("location.longitude").alias("longitude"),
                      F.col("metadata.version").alias("version"),
                      F.col("metadata.source").alias("source"), "ingest_time")


def anomaly_bursts(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, min_count: int = 3) -> DataFrame:
    """Device-hours with ``min_count`` anomalies that follow an earlier anomaly.

    Anomalies are kept first, so the previous value is the previous anomaly of
    the device, even in another hour.  The window runs on the anomalies only.
    """
    start = look_back_start(as_of, days)
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity"],
                          where=lambda d: in_window("timestamp", start, as_of) & is_anomaly())
    w = Window.partitionBy("device_id").orderBy("timestamp", "record_seq")
    df = df.withColumn("prev_temp", F.lag("temperature").over(w)).filter(F.col("prev_temp").isNotNull())
    return (df.groupBy("device_id", F.to_date("timestamp").alias("date"),
                       F.hour("timestamp").cast("int").alias("hour"))
              .agg(F.count("*").alias("anomaly_count"),
                   F.avg("temperature").alias("avg_anomaly_temp"),
                   F.avg(F.abs(F.col("temperature") - F.col("prev_temp"))).alias("avg_temp_change"),
                   F.min("temperature").alias("min_temp"),
                   F.max("temperature").alias("max_temp"))
              .filter(F.col("anomaly_count") >= min_count)
              .orderBy(F.col("anomaly_count").desc(), "device_id", "date", "hour"))


def rank_devices(readings: DataFrame) -> DataFrame:
    """Rank devices by mean temperature within each UTC day (1, 1, 3 on ties)."""
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"])
    per = (df.groupBy(F.to_date("timestamp").alias("date"), "device_id")
             .agg(F.avg("temperature").alias("avg_temperature"))
             .filter(F.col("avg_temperature").isNotNull()))
    w = Window.partitionBy("date").orderBy(F.col("avg_temperature").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def dashboard_dataset(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """The dashboard's one-day dataset with hour, Fahrenheit and a 0/1 anomaly count."""
    df = prepare_readings(readings, where=_window(days, as_of),
                          columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    return df.select("record_seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
                     F.hour("timestamp").cast("int").alias("hour"),
                     (F.col("temperature") * 9 / 5 + 32).alias("temperature_fahrenheit"),
                     is_anomaly().cast("int").alias("anomaly_count"))


def key_skew(readings: DataFrame, key: str = "device_id", hot_share: float = 0.05) -> DataFrame:
    """Rows per key as a share of all rows; ``hot`` marks keys that would overload a task.

    The total is a one-row aggregate joined back by broadcast: its size is fixed.
    """
    df = prepare_readings(readings, columns=[key])
    per = df.groupBy(key).agg(F.count("*").alias("readings"))
    total = per.agg(F.sum("readings").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
               .withColumn("share", F.col("readings") / F.col("_total"))
               .withColumn("hot", F.col("share") >= hot_share)
               .drop("_total"))

"""Per-device time-series features: rolling statistics, lags, as-of lags, rule scores,
calendar features, trends, seasonal decomposition and spectra.

A device's history is windowed in blocks (see ``blocks``), so a busy device is shared by
many tasks.  Row windows and as-of lags are built-in window functions; time windows are
NumPy running sums per block.  The edge rule score, a true recurrence, streams each
device's rows in order through ``mapInPandas`` with O(1) state.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.columns import as_timestamp, haversine_km, to_datetime
from fleetlake.operators.blocks import DAY, MINUTE, ORDER, day_of, time_blocks, with_row_windows
from fleetlake.operators.rule_score import rule_score
from fleetlake.session import ship_package
from fleetlake.sources.tables import prepare_readings, spread

# ---------------------------------------------------------------- calendar, flatten, keys

def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """hour, day_of_week (Monday 0), is_weekend, is_business_hour (9-17), season (UTC)."""
    month = F.month(ts)
    season = (F.when(month.isin(12, 1, 2), "winter").when(month.isin(3, 4, 5), "spring")
               .when(month.isin(6, 7, 8), "summer").otherwise("autumn"))
    return df.withColumns({
        "hour": F.hour(ts).cast("int"),
        "day_of_week": F.weekday(ts).cast("int"),
        "is_weekend": F.weekday(ts).isin(5, 6),
        "is_business_hour": F.hour(ts).between(9, 17),
        "season": season,
    })


def flatten_readings(df: DataFrame) -> DataFrame:
    """Lift ``location.*`` and ``metadata.*`` to top-level columns."""
    return df.select("record_seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
                     F.col("location.latitude").alias("latitude"),
                     F.col("location.longitude").alias("longitude"),
                     F.col("metadata.version").alias("version"),
                     F.col("metadata.source").alias("source"), "ingest_time")


def salt_keys(df: DataFrame, buckets: int = 1000, key: str = "device_id") -> DataFrame:
    """``key + '_' + (epoch millis mod buckets)``: spreads a hot key over ``buckets`` writers."""
    millis = F.unix_millis("timestamp")
    return df.withColumn("salted_key", F.concat_ws("_", F.col(key), F.pmod(millis, F.lit(buckets)).cast("string")))


# ---------------------------------------------------------------- row windows

def rolling_columns(w: WindowSpec, measures=("temperature", "humidity", "pressure"),
                    short: int = 5, long: int = 30) -> dict[str, Column]:
    """``short``-row mean and sample stddev, ``long``-row mean of each measure.

    A value is null unless its frame holds the full count of non-null values.
    """
    ws, wl = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
    cols = {}
    for m in measures:
        full_s = F.count(m).over(ws) == short
        full_l = F.count(m).over(wl) == long
        cols[f"{m}_rolling_mean_{short}"] = F.when(full_s, F.avg(m).over(ws))
        cols[f"{m}_rolling_std_{short}"] = F.when(full_s, F.stddev_samp(m).over(ws))
        cols[f"{m}_rolling_mean_{long}"] = F.when(full_l, F.avg(m).over(wl))
    return cols


def lag_columns(w: WindowSpec, measures=("temperature", "humidity"), lags=(1, 5)) -> dict[str, Column]:
    """Values ``k`` readings earlier."""
    return {f"{m}_lag_{k}": F.lag(m, k).over(w) for m in measures for k in lags}


def rolling_row_stats(df: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """Adds ``rolling_columns`` per device."""
    return with_row_windows(df, 29, rolling_columns, block_rows)


def lag_features(df: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """Adds ``lag_columns`` per device."""
    return with_row_windows(df, 5, lag_columns, block_rows)


FEATURE_COLUMNS = [
    "temperature", "humidity", "pressure", "hour", "day_of_week", "is_weekend",
    "temperature_rolling_mean_5", "temperature_rolling_std_5", "temperature_rolling_mean_30",
    "humidity_rolling_mean_5", "humidity_rolling_std_5", "humidity_rolling_mean_30",
    "pressure_rolling_mean_5", "pressure_rolling_std_5", "pressure_rolling_mean_30",
    "temperature_lag_1", "temperature_lag_5", "humidity_lag_1", "humidity_lag_5",
    "temp_humidity_ratio",
]


def feature_matrix(readings: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """The anomaly model's 20 numeric features per reading, complete rows only.

    Rolling statistics and lags share one window specification, so Spark sorts
    each block of a device once for all of them.  Redeliveries are left out among the
    rows of their device and day, where the rows are numbered too.
    """
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity", "pressure"], dedup=False)
    df = df.withColumn("_day", day_of(F.unix_micros("timestamp"))).repartition("device_id", "_day")
    df = df.dropDuplicates(["device_id", "_day", "record_seq"])
    df = with_row_windows(df, 29, lambda w: rolling_columns(w) | lag_columns(w), block_rows)
    df = df.withColumns({
        "hour": F.hour("timestamp").cast("int"),
        "day_of_week": F.weekday("timestamp").cast("int"),
        "is_weekend": F.weekday("timestamp").isin(5, 6).cast("int"),
        "temp_humidity_ratio": F.try_divide(F.col("temperature"), F.col("humidity") + 1),
    })
    out = df.select("record_seq", "device_id", "timestamp", *FEATURE_COLUMNS)
    return out.dropna(subset=FEATURE_COLUMNS)


def rolling_extremes(readings: DataFrame, k: int = 10, block_rows: int = 50_000) -> DataFrame:
    """Minimum and maximum temperature of each device's last ``k`` readings."""
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"])

    def extremes(w: WindowSpec) -> dict[str, Column]:
        last = w.rowsBetween(1 - k, 0)
        return {"temp_min": F.min("temperature").over(last), "temp_max": F.max("temperature").over(last)}

    return with_row_windows(df, k - 1, extremes, block_rows).select(
        "record_seq", "device_id", "timestamp", "temp_min", "temp_max")


# ---------------------------------------------------------------- time windows

def frame_stats(t: np.ndarray, x: np.ndarray, cuts: np.ndarray, minutes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of ``minutes`` the row count, mean, stddev, trend and volatility of ``x`` over (t - minutes, t] at every row.

    ``t`` ascends in each block, in microseconds, and ``cuts`` are the blocks' first rows; rows of equal
    time are in each other's frames.  Every frame is the difference of two running sums, so the work is
    linear in the rows, and all blocks are worked on at once, however small they are.
    """
    size = np.diff(np.append(cuts, len(t)))
    first, of = np.repeat(cuts, size), np.repeat(size, size)
    t = t - t[first]
    t += np.repeat(np.arange(len(cuts)), size) * (t.max() + max(minutes) * MINUTE + 1)  # no frame reaches into another block
    centre = np.repeat(np.add.reduceat(x, cuts) / size, size)
    x = x - centre
    step = np.diff(x, prepend=x[:1])  # a frame's first row has no step inside the frame
    place = np.arange(len(x)) - first - of / 2
    sums = [np.concatenate([[0], np.cumsum(v, dtype=np.longdouble)]) for v in (x, x * x, place * x, step, step * step)]
    end = np.searchsorted(t, t, "right")
    for length in minutes:
        start = np.searchsorted(t, t - length * MINUTE, "right")
        sx, sxx, spx = ((s[end] - s[start]).astype("float64") for s in sums[:3])
        sd, sdd = ((s[end] - s[start + 1]).astype("float64") for s in sums[3:])
        n = (end - start).astype("float64")
        middle = (start + end - 1) / 2 - first - of / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = sx / n
            std = np.sqrt(np.maximum(sxx / n - mean ** 2, 0))
            trend = (spx - middle * sx) / (n * (n * n - 1) / 12)
            volatility = np.sqrt(np.maximum(sdd / (n - 1) - (sd / (n - 1)) ** 2, 0))
        yield n, mean + centre, std, trend, volatility


def rolling_time_stats(df: DataFrame, minutes=(5, 15, 30, 60), value: str = "temperature",
                       block: int = DAY) -> DataFrame:
    """Mean, population stddev, trend and volatility of ``value`` over (t - m, t].

    The trend is the slope against the position in the frame; the volatility is the
    stddev of the steps inside it.  Frames of one row give nulls.  ``value`` and
    ``timestamp`` have no nulls.  Each device is worked on in blocks of ``block``
    microseconds with the longest frame before them: one shuffle, and sums that stay
    small however long the history is.
    """
    ship_package(df.sparkSession)
    names = [f"temp_{s}_{m}m" for m in minutes for s in ("mean", "std", "trend", "volatility")]
    schema = T.StructType([*df.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])
    columns = df.columns

    def starts(rows: pa.Table) -> np.ndarray:
        """Where each block of a device begins."""
        device = rows["device_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        at = rows["_block"].to_numpy()
        return np.flatnonzero(np.append(True, (device[1:] != device[:-1]) | (at[1:] != at[:-1])))

    def add(rows: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        t, x = rows["_t"].to_numpy(), rows[value].to_numpy()
        out = rows.select(columns)
        stats = []
        for n, *values in frame_stats(t, x, cuts, minutes):
            stats += [pa.array(v, mask=n < 2) for v in values]
        for name, column in zip(names, stats):
            out = out.append_column(name, column)
        yield from out.filter(rows["_own"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last block so far, which may go on in the next batch
        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([batch])
                rows = rows if held is None else pa.concat_tables([held, rows])
                cuts = starts(rows)
                if len(cuts) > 1:
                    yield from add(rows.slice(0, cuts[-1]), cuts[:-1])
                held = rows.slice(cuts[-1])
        if held is not None:
            yield from add(held, np.array([0]))

    blocks = time_blocks(df, max(minutes) * MINUTE, block).withColumn("_t", F.unix_micros("timestamp"))
    return (blocks.repartition("device_id", "_block").sortWithinPartitions("device_id", "_block", *ORDER)
            .mapInArrow(run, schema))


ROLLING_TIME_COLUMNS = [f"temp_{s}_{m}m" for m in (5, 15, 30, 60) for s in ("mean", "std", "trend", "volatility")]


def rolling_time_features(readings: DataFrame, minutes=(5, 15, 30, 60)) -> DataFrame:
    """``rolling_time_stats`` over readings with a temperature, once per record."""
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity", "pressure"],
                          where=lambda d: F.col("temperature").isNotNull())
    return rolling_time_stats(df, minutes)


def fleet_means(readings_once: DataFrame, measures=("temperature", "humidity", "pressure")) -> DataFrame:
    """One row with the fleet mean of each measure (non-null values)."""
    return readings_once.agg(*[F.avg(m).alias(f"_fleet_{m}") for m in measures])


def fleet_deviation(readings: DataFrame) -> DataFrame:
    """Each reading's measures minus the all-device mean of that measure.

    The means are a one-row aggregate joined by broadcast: fixed size.
    """
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    means = fleet_means(df)
    j = df.crossJoin(F.broadcast(means))
    return j.select("record_seq", "device_id", "timestamp",
                    (F.col("temperature") - F.col("_fleet_temperature")).alias("temp_vs_global"),
                    (F.col("humidity") - F.col("_fleet_humidity")).alias("humidity_vs_global"),
                    (F.col("pressure") - F.col("_fleet_pressure")).alias("pressure_vs_global"))


def live_features(readings: DataFrame) -> DataFrame:
    """Raw measures, calendar features, rolling time statistics and fleet deviation."""
    once = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    means = fleet_means(once)
    df = rolling_time_stats(once.filter(F.col("temperature").isNotNull()))
    df = calendar_features(df).crossJoin(F.broadcast(means))
    return df.select(
        "record_seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
        "hour", "day_of_week", "is_weekend", "is_business_hour", *ROLLING_TIME_COLUMNS,
        (F.col("temperature") - F.col("_fleet_temperature")).alias("temp_vs_global"),
        (F.col("humidity") - F.col("_fleet_humidity")).alias("humidity_vs_global"),
        (F.col("pressure") - F.col("_fleet_pressure")).alias("pressure_vs_global"))


# ---------------------------------------------------------------- as-of lags

def time_lag_features(readings: DataFrame, hours=(1, 6, 24), block: int = 4 * DAY) -> DataFrame:
    """Each reading's device temperature at or before ``t - N`` hours (as-of join).

    A range frame that ends N hours before a reading holds its candidates, of which the newest
    counts, by ``record_seq`` at equal times.  A device is worked on in blocks of ``block``
    microseconds with the longest lag before them, and where that holds no candidate, the newest one
    from before it is taken.  Redeliveries fall in the same block, so one shuffle serves for all.
    """
    back = max(hours) * 60 * MINUTE
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"], dedup=False)
    dealt = spread(time_blocks(df, back, block).select(
        "record_seq", "device_id", "temperature", "_block", F.unix_micros("timestamp").alias("_t")), "device_id", "_block")
    order = F.when(F.col("temperature").isNotNull(), F.struct("_t", "record_seq"))

    # The newest candidate that the next block doesn't get as a copy.
    passed = F.when(F.col("_t") < (F.col("_block") + 1) * block - back, order)
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = dealt.groupBy(F.col("device_id").alias("_of"), F.col("_block").alias("_at")).agg(F.max_by("temperature", passed).alias("_v"))
    earlier = newest.select("_of", "_at", F.last("_v", ignorenulls=True).over(before).alias("_earlier"))

    w = Window.partitionBy("device_id", "_block").orderBy("_t")
    found = dealt.dropDuplicates(["device_id", "_block", "record_seq"]).withColumns({
        f"_{h}": F.max_by("temperature", order).over(w.rangeBetween(Window.unboundedPreceding, -h * 60 * MINUTE)) for h in hours})
    own = found.filter(F.floor(F.col("_t") / block) == F.col("_block"))
    return own.join(earlier, (F.col("device_id") == F.col("_of")) & (F.col("_block") == F.col("_at")), "left").select(
        "record_seq", "device_id", F.timestamp_micros("_t").alias("timestamp"),
        *[F.coalesce(f"_{h}", "_earlier").alias(f"temp_lag_{h}h") for h in hours])


# ---------------------------------------------------------------- calendar-day and hourly series

def moving_averages(readings: DataFrame, days=(3, 7, 30)) -> DataFrame:
    """Trailing calendar-day mean temperature per device and day.

    Daily sums and counts first (one row per device and day), then
    ``rangeBetween`` over the day number, so days without readings add nothing.
    """
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"])
    daily = df.groupBy("device_id", F.to_date("timestamp").alias("date")).agg(
        F.sum("temperature").alias("_s"), F.count("temperature").alias("_n"))
    daily = daily.withColumn("_d", F.unix_date("date"))
    cols = {}
    for n in days:
        w = Window.partitionBy("device_id").orderBy("_d").rangeBetween(1 - n, 0)
        cols[f"avg_{n}d"] = F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w))
    return daily.withColumns(cols).select("device_id", "date", *[f"avg_{n}d" for n in days])


def hourly_means(readings: DataFrame, value: str = "temperature") -> DataFrame:
    """Mean non-null ``value`` per device and UTC clock hour (hours with a value only)."""
    df = prepare_readings(readings, columns=["device_id", "timestamp", value])
    return (df.filter(F.col(value).isNotNull())
              .groupBy("device_id", F.date_trunc("hour", "timestamp").alias("hour_start"))
              .agg(F.avg(value).alias("value")))


def seasonal_decompose(readings: DataFrame, period: int = 24) -> DataFrame:
    """Additive decomposition of each device's hourly mean temperature.

    The hourly grid spans each device's first to last hour; the trend is the
    centred 2x``period`` moving average (null unless all ``period + 1`` values
    exist), the seasonal part the mean detrended value per hour of day, centred.

    A clock that ran wrong can put decades between two readings, so everything is
    worked out on the hours with a value, and the empty ones after each are added last.
    """
    half = period // 2
    device = Window.partitionBy("device_id").orderBy("_h")
    frame = device.rangeBetween(-half, half)
    ends = F.first("value").over(frame) + F.last("value").over(frame)
    trend = F.sum("value").over(frame) / period - ends / (2 * period)
    hourly = hourly_means(readings).withColumn("_h", F.floor(F.unix_seconds("hour_start") / 3600)).withColumns({
        "trend": F.when(F.count("value").over(frame) == period + 1, trend),
        "_next": F.lead("hour_start").over(device)})
    per_j = hourly.groupBy("device_id", F.hour("hour_start").alias("_j")).agg(F.avg(F.col("value") - F.col("trend")).alias("_m"))
    seasons = per_j.groupBy(F.col("device_id").alias("_of")).agg(
        F.avg("_m").alias("_c"), F.map_from_entries(F.collect_list(F.struct("_j", "_m"))).alias("_means"))
    until = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), F.col("hour_start"))
    grid = hourly.join(seasons, F.col("device_id") == F.col("_of")).withColumn(
        "_at", F.explode(F.sequence("hour_start", until, F.expr("INTERVAL 1 HOUR"))))
    filled = F.col("_at") == F.col("hour_start")
    out = grid.select("device_id", F.col("_at").alias("hour_start"), F.when(filled, F.col("value")).alias("value"),
                      F.when(filled, F.col("trend")).alias("trend"),
                      (F.try_element_at("_means", F.hour("_at")) - F.col("_c")).alias("seasonal"))
    return out.withColumn("residual", F.col("value") - F.col("trend") - F.col("seasonal"))


def linear_trend(readings: DataFrame, origin="2025-01-01 00:00:00") -> DataFrame:
    """Least-squares line of temperature against days since ``origin`` per device."""
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature"],
                          where=lambda d: F.col("temperature").isNotNull())
    x = (F.unix_micros("timestamp") - F.unix_micros(as_timestamp(to_datetime(origin)))) / 86_400_000_000
    df = df.withColumn("_x", x)
    return df.groupBy("device_id").agg(
        F.count("*").alias("points"),
        F.regr_slope("temperature", "_x").alias("slope_per_day"),
        F.regr_intercept("temperature", "_x").alias("intercept"),
        F.when(F.var_pop("temperature") > 0, F.regr_r2("temperature", "_x")).alias("r2"))


def spectral_features(readings: DataFrame, periods=(6, 8, 12, 24, 48, 168)) -> DataFrame:
    """Spectral power of the hourly mean temperature at fixed periods, and the dominant one.

    For each period the cosine and sine sums are plain aggregates over the
    device's hourly values, so the work is one pass with no Python.
    """
    hourly = hourly_means(readings)
    w = Window.partitionBy("device_id")
    h = hourly.withColumns({
        "_t": (F.unix_seconds("hour_start") - F.min(F.unix_seconds("hour_start")).over(w)) / 3600.0,
        "_m": F.avg("value").over(w), "_n": F.count("value").over(w)})
    h = h.filter(F.col("_n") >= 2).withColumn("period_hours", F.explode(F.array(*[F.lit(p) for p in periods])))
    ang = 2 * math.pi * F.col("_t") / F.col("period_hours")
    dev = F.col("value") - F.col("_m")
    agg = h.groupBy("device_id", "period_hours").agg(
        F.sum(dev * F.cos(ang)).alias("_c"), F.sum(dev * F.sin(ang)).alias("_s"), F.first("_n").alias("_n"))
    agg = agg.withColumn("power", (F.col("_c") ** 2 + F.col("_s") ** 2) / F.col("_n"))
    rank = F.row_number().over(Window.partitionBy("device_id").orderBy(F.col("power").desc(), "period_hours"))
    return agg.select("device_id", F.col("period_hours").cast("int"), "power", (rank == 1).alias("is_dominant"))


# ---------------------------------------------------------------- joins to small tables

# Processing sites in listed order: name, latitude, longitude (degrees).
SITES = [("site-a", 47.52, 8.61), ("site-b", 51.07, 13.71),
         ("site-c", 36.41, 140.22), ("site-d", -33.12, 151.03)]


def nearest_site_column(lat: Column, lon: Column, sites=SITES) -> Column:
    """Struct (distance_km, ordinal, site) of the closest site; the first listed wins ties.

    The site list is fixed and small, so distances are column expressions,
    not a join; ``array_min`` over structs orders by distance, then ordinal.
    """
    cands = [F.struct(haversine_km(lat, lon, F.lit(a), F.lit(b)).alias("distance_km"),
                      F.lit(i).alias("ordinal"), F.lit(name).alias("site"))
             for i, (name, a, b) in enumerate(sites)]
    usable = lat.isNotNull() & lon.isNotNull()
    return F.when(usable, F.array_min(F.array(*cands)))


def nearest_site(readings: DataFrame, sites=SITES) -> DataFrame:
    df = prepare_readings(readings, columns=["device_id", "location"])
    n = nearest_site_column(F.col("location.latitude"), F.col("location.longitude"), sites)
    return df.select("record_seq", "device_id", n.alias("_n")).select(
        "record_seq", "device_id", F.col("_n.site").alias("site"), F.col("_n.distance_km").alias("distance_km"))


def site_loads(metrics: DataFrame, as_of, sites=SITES, metric: str = "site_load") -> DataFrame:
    """Current load per site: mean over collectors of each one's latest value at or before ``as_of``."""
    pts = metrics.filter((F.col("metric") == metric) & F.col("value").isNotNull()
                         & (F.col("timestamp") <= as_timestamp(as_of)))
    pts = pts.select(F.col("labels")["site"].alias("site"), F.col("labels")["collector"].alias("collector"),
                     "timestamp", "value")
    latest = pts.groupBy("site", "collector").agg(F.max_by("value", "timestamp").alias("value"))
    per_site = latest.groupBy("site").agg(F.avg("value").alias("load"))
    spark = metrics.sparkSession
    listed = spark.createDataFrame([(i, name) for i, (name, _, _) in enumerate(sites)], "ordinal int, site string")
    return listed.join(per_site, "site", "left").select("ordinal", "site", F.coalesce("load", F.lit(0.0)).alias("load"))


def assign_site(readings: DataFrame, metrics: DataFrame, as_of, capacity: float = 5000.0,
                sites=SITES, limit_share: float = 0.8) -> DataFrame:
    """Nearest site unless its load reaches ``limit_share`` of capacity; else the least loaded."""
    loads = site_loads(metrics, as_of, sites)
    one = loads.agg(
        F.map_from_entries(F.collect_list(F.struct("site", "load"))).alias("_loads"),
        F.min_by("site", F.struct("load", "ordinal")).alias("_least"))
    near = nearest_site(readings, sites)
    j = near.crossJoin(F.broadcast(one))
    load = F.element_at(F.col("_loads"), F.col("site"))
    return j.select(
        "record_seq", F.col("site").alias("nearest_site"), load.alias("nearest_load"),
        F.when(F.col("site").isNull(), None)
         .when(load < limit_share * capacity, F.col("site"))
         .otherwise(F.col("_least")).alias("assigned_site"))


def restrict_rows(readings: DataFrame, accounts: DataFrame, account_id: str) -> DataFrame:
    """Readings of devices granted to one account (a filter, not a security boundary).

    Spark picks the join by the size of the grant list.
    """
    grants = (accounts.filter(F.col("account_id") == account_id)
                      .select(F.explode("granted_devices").alias("device_id")).distinct())
    return readings.join(grants, "device_id", "left_semi").select(*readings.columns)


# ---------------------------------------------------------------- maintenance features

def scored_readings(readings: DataFrame, scores: DataFrame | None, where: Column) -> DataFrame:
    """Readings once per record with the rule score that ``scores`` holds per ``record_seq``.

    Without ``scores``, ``readings`` are such rows already.
    """
    if scores is None:
        return readings.filter(where)
    df = prepare_readings(readings, columns=["device_id", "timestamp", "temperature", "humidity"], where=where)
    return df.join(scores.select("record_seq", "score"), "record_seq", "left")


def maintenance_features(readings: DataFrame, scores: DataFrame | None = None, as_of="2025-04-01 00:00:00",
                         days: int = 30) -> DataFrame:
    """Latest hourly feature vector per device for failure prediction.

    ``readings`` and ``scores`` are those of ``scored_readings``.  Readings in
    [as_of - days, as_of] become hourly rows; rolling statistics over 24, 72
    and 168 hourly rows (fewer allowed), change rates, mean score over 24 rows
    and operating hours are taken at each device's last hourly row.
    """
    end = to_datetime(as_of)
    start = end - dt.timedelta(days=days)
    df = scored_readings(readings, scores, F.col("timestamp").between(as_timestamp(start), as_timestamp(end)))
    hourly = df.groupBy("device_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"), F.avg("score").alias("score"))
    return last_hour_features(hourly, "device_id")


def maintenance_examples(readings: DataFrame, scores: DataFrame | None, until, days: int = 30) -> DataFrame:
    """``maintenance_features`` of every device at each midnight (``cutoff``) up to ``until``.

    A device has a row for each midnight with readings in the ``days`` before it.  Readings
    are averaged by the hour first, and ``features_at_midnights`` works out all midnights of a
    device from its hours.  A reading at midnight sharp counts for that midnight, the rest of
    its hour only for later ones.
    """
    end = as_timestamp(to_datetime(until))
    df = scored_readings(readings, scores, F.col("timestamp") <= end)
    sharp = F.col("timestamp") == F.date_trunc("day", "timestamp")
    hourly = df.groupBy("device_id", F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")).agg(
        *(F.avg(m).alias(m) for m in HOURLY), *(F.avg(F.when(sharp, F.col(m))).alias(f"sharp_{m}") for m in HOURLY),
        F.max(sharp).alias("sharp"))
    hourly = hourly.withColumn("last", F.floor(F.unix_seconds(end) / 86400))
    names = ["temperature", "humidity", *MAINTENANCE_COLUMNS]
    schema = f"device_id string, cutoff long, hour long, {', '.join(f'{n} double' for n in names)}"
    ship_package(readings.sparkSession)
    found = hourly.groupBy("device_id").applyInPandas(lambda rows: features_at_midnights(rows, days), schema)
    return found.select("device_id", F.timestamp_seconds(F.col("cutoff") * 86400).alias("cutoff"),
                        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *names)


HOURLY = ("temperature", "humidity", "score")
MAINTENANCE_COLUMNS = ["temp_rolling_mean_1d", "temp_rolling_std_1d", "temp_rolling_mean_3d", "temp_rolling_std_3d",
                       "temp_rolling_mean_7d", "temp_rolling_std_7d", "temp_change_rate", "humidity_change_rate",
                       "anomaly_score_ma", "operating_hours"]


def features_at_midnights(rows: pd.DataFrame, days: int) -> pd.DataFrame:
    """The maintenance features of one device at each midnight, from its hourly means.

    Each frame is the difference of two running sums, so the work is linear in hours and midnights.
    """
    rows = rows.sort_values("hour")
    hour, sharp = rows["hour"].to_numpy(), rows["sharp"].to_numpy(dtype=bool)
    day = np.unique(hour // 24)
    cutoff = np.unique(np.concatenate([(day[:, None] + np.arange(1, days + 1)).ravel(), hour[sharp] // 24]))
    cutoff = cutoff[cutoff <= rows["last"].iloc[0]]
    start, end = np.searchsorted(hour, (cutoff - days) * 24), np.searchsorted(hour, cutoff * 24)
    at = np.minimum(end, len(hour) - 1)
    extra = (hour[at] == cutoff * 24) & sharp[at]  # the hour that has only begun at the cut-off

    def values(name: str) -> tuple[np.ndarray, np.ndarray]:
        return rows[name].to_numpy(dtype=float), np.where(extra, rows[f"sharp_{name}"].to_numpy(dtype=float)[at], np.nan)

    def stats(name: str, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean and sample stddev of the last ``n`` hourly rows before each cut-off."""
        x, more = values(name)
        centre = np.nanmean(x) if not np.isnan(x).all() else 0.0
        first = np.maximum(start, end + extra - n)

        def total(power: int) -> np.ndarray:
            held, added = (np.where(np.isnan(v), 0.0, (v - centre) ** power) for v in (x, more))
            running = np.concatenate([[0], np.cumsum(held, dtype=np.longdouble)])
            return (running[end] - running[first] + added).astype(float)

        count, mean = total(0), total(1)
        mean = mean / np.where(count > 0, count, np.nan)
        spread = np.maximum(total(2) - count * mean ** 2, 0) / np.where(count > 1, count - 1, np.nan)
        return mean + centre, np.sqrt(spread)

    def newest(name: str) -> tuple[np.ndarray, np.ndarray]:
        """The value of the last hourly row, and its change from the one before."""
        x, more = values(name)
        last = np.where(extra, more, x[end - 1])
        place = end - 2 + extra
        before = np.where(place >= start, x[place], np.nan)
        return last, last / np.where(before != 0, before, np.nan) - 1

    out = {"device_id": rows["device_id"].iloc[0], "cutoff": cutoff, "hour": np.where(extra, cutoff * 24, hour[end - 1])}
    (out["temperature"], warmer), (out["humidity"], wetter) = newest("temperature"), newest("humidity")
    for n in (1, 3, 7):
        out[f"temp_rolling_mean_{n}d"], out[f"temp_rolling_std_{n}d"] = stats("temperature", 24 * n)
    out |= {"temp_change_rate": warmer, "humidity_change_rate": wetter, "anomaly_score_ma": stats("score", 24)[0]}
    begun = np.where(start < end, hour[np.minimum(start, len(hour) - 1)], out["hour"])
    out["operating_hours"] = (out["hour"] - begun).astype(float)
    return pd.DataFrame(out)


def last_hour_features(hourly: DataFrame, *by: str) -> DataFrame:
    """The maintenance features at the last hourly row of each group."""
    rows = hourly.withColumn("_back", F.row_number().over(Window.partitionBy(*by).orderBy(F.col("hour_start").desc())))

    def at(name: str, place: int) -> Column:
        return F.max(F.when(F.col("_back") == place, F.col(name)))

    cols = {"hour_start": F.max("hour_start"), "temperature": at("temperature", 1), "humidity": at("humidity", 1)}
    for n in (1, 3, 7):
        recent = F.when(F.col("_back") <= 24 * n, F.col("temperature"))
        cols[f"temp_rolling_mean_{n}d"], cols[f"temp_rolling_std_{n}d"] = F.avg(recent), F.stddev_samp(recent)
    for name, m in (("temp_change_rate", "temperature"), ("humidity_change_rate", "humidity")):
        cols[name] = F.when(at(m, 2) != 0, at(m, 1) / at(m, 2) - 1)
    cols["anomaly_score_ma"] = F.avg(F.when(F.col("_back") <= 24, F.col("score")))
    seconds = F.unix_seconds("hour_start")
    cols["operating_hours"] = (F.max(seconds) - F.min(seconds)) / 3600.0
    return rows.groupBy(*by).agg(*[c.alias(name) for name, c in cols.items()])

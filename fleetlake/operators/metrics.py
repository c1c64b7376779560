"""Monitoring metrics, alarms, capacity and cost reports.

Metric points are a long table ``(metric, labels, timestamp, value)``.  Period
statistics are ``groupBy(series, period)`` aggregates; alarms compare period
statistics and look back over consecutive periods with window functions on the
(small) per-period table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import as_timestamp, epoch_period_start, to_date, to_datetime

PERIOD_S = 300


def series_key(metric: Column, labels: Column) -> Column:
    """``metric{k1=v1,k2=v2}`` with labels sorted by key."""
    entries = F.array_sort(F.map_entries(labels))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.concat(metric, F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def metric_statistics(metrics: DataFrame, period: int = PERIOD_S) -> DataFrame:
    """Points, sum, average and maximum per series and epoch-aligned period."""
    df = metrics.select("metric", series_key(F.col("metric"), F.col("labels")).alias("series_key"),
                        epoch_period_start("timestamp", period).alias("period_start"), "value")
    return df.groupBy("series_key", "metric", "period_start").agg(
        F.count("*").alias("points"), F.sum("value").alias("sum"),
        F.avg("value").alias("avg"), F.max("value").alias("max"))


SNAPSHOT_METRICS = {
    # output column: (metric name, required labels)
    "stream_throughput": ("incoming_records", {"stream": "sensor-stream"}),
    "memory_usage": ("memory_usage_pct", {}),
    "function_duration": ("function_duration_ms", {"function": "record-transform"}),
}


def _label_match(match: dict) -> Column:
    cond = F.lit(True)
    for k, v in match.items():
        cond = cond & (F.try_element_at(F.col("labels"), F.lit(k)) == v)
    return cond


def period_averages(metrics: DataFrame, spec=SNAPSHOT_METRICS, period: int = PERIOD_S) -> DataFrame:
    """The mean ``value`` of each snapshot column (``name``) in each period, all series pooled."""
    parts = []
    for name, (metric, match) in spec.items():
        pts = metrics.filter((F.col("metric") == metric) & _label_match(match) & F.col("value").isNotNull())
        parts.append(pts.select(F.lit(name).alias("name"), "timestamp", "value"))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.groupBy("name", F.date_trunc("hour", "timestamp").alias("hour_start"),
                      epoch_period_start("timestamp", period).alias("period_start")) \
             .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))


def snapshot_values(metrics: DataFrame, spec=SNAPSHOT_METRICS, period: int = PERIOD_S) -> DataFrame:
    """Per hour ``hour_start`` and snapshot column: mean of that hour's period averages.

    For ``as_of`` on the hour this is the snapshot of the clock hour before it.
    """
    return period_averages(metrics, spec, period).groupBy("name", "hour_start").agg(
        F.avg(F.col("_sum") / F.col("_n")).alias("value"))


def metric_snapshot(metrics: DataFrame, as_of, spec=SNAPSHOT_METRICS, period: int = PERIOD_S) -> DataFrame:
    """One row: mean of the last hour's period averages per snapshot metric, 0 when empty."""
    end = to_datetime(as_of)
    window = metrics.filter((F.col("timestamp") >= as_timestamp(end - dt.timedelta(hours=1)))
                            & (F.col("timestamp") < as_timestamp(end)))
    vals = period_averages(window, spec, period).groupBy("name", "period_start").agg(
        (F.sum("_sum") / F.sum("_n")).alias("value"))
    wide = vals.agg(*[F.avg(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in spec])
    return wide.select(as_timestamp(end).alias("as_of"),
                       *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in spec])


# Tuning rules: (snapshot column, threshold, recommendation, confidence, applied automatically).
TUNING_RULES = [
    ("stream_throughput", 800.0, "stream_scale_out", 0.9, True),
    ("memory_usage", 85.0, "cluster_scale_up", 0.7, False),
    ("function_duration", 5000.0, "function_memory_increase", 0.85, True),
]


def tuning_advice(metrics: DataFrame, rules=TUNING_RULES, min_confidence: float = 0.8) -> DataFrame:
    """For every clock hour with points, the snapshot at its end and the rules it fires."""
    hours = metrics.select(F.date_trunc("hour", "timestamp").alias("hour_start")).distinct()
    vals = snapshot_values(metrics)
    snap = hours.join(vals, "hour_start", "left")
    wide = snap.groupBy("hour_start").agg(*[
        F.coalesce(F.avg(F.when(F.col("name") == n, F.col("value"))), F.lit(0.0)).alias(n)
        for n in SNAPSHOT_METRICS])
    rows = [F.when(F.col(c) > limit, F.struct(F.lit(rec).alias("recommendation"), F.col(c).alias("observed"),
                                              F.lit(conf).alias("confidence"), F.lit(auto).alias("auto_apply")))
            for c, limit, rec, conf, auto in rules]
    fired = wide.select("hour_start", F.explode(F.filter(F.array(*rows), lambda x: x.isNotNull())).alias("r"))
    return fired.select("hour_start", "r.recommendation", "r.observed", "r.confidence", "r.auto_apply",
                        (F.col("r.auto_apply") & (F.col("r.confidence") > min_confidence)).alias("eligible"))


def threshold_alarm(metrics: DataFrame, period: int = PERIOD_S) -> DataFrame:
    """Low throughput (sum < 100 twice running) and high latency (avg > 30 three times running).

    A run counts consecutive existing periods; a missing period breaks it.  The
    look-back is a range frame on the period index of the per-period table.  Points
    without the alarm's label belong to no series and are left out.
    """
    defs = [("low_throughput", "incoming_records", "stream", "sum", lambda s: s < 100, 2),
            ("high_latency", "end_to_end_latency_s", "collector", "avg", lambda s: s > 30, 3)]
    out = None
    for alarm, metric, dim, stat, breach, runs in defs:
        pts = metrics.filter((F.col("metric") == metric) & F.col("value").isNotNull() & F.col("labels")[dim].isNotNull())
        per = pts.groupBy(F.col("labels")[dim].alias("dimension"),
                          epoch_period_start("timestamp", period).alias("period_start")) \
                 .agg((F.sum("value") if stat == "sum" else F.avg("value")).alias("statistic"))
        per = per.withColumn("breach", breach(F.col("statistic")))
        idx = F.unix_seconds("period_start") / period
        w = Window.partitionBy("dimension").orderBy(idx).rangeBetween(1 - runs, 0)
        per = per.withColumn("in_alarm", (F.count_if("breach").over(w) == runs))
        per = per.select(F.lit(alarm).alias("alarm"), "dimension", "period_start", "statistic", "breach", "in_alarm")
        out = per if out is None else out.unionByName(per)
    return out


def composite_alarm(metrics: DataFrame, period: int = PERIOD_S) -> DataFrame:
    """Composite health per collector and period from six component states."""
    df = metrics.filter(F.col("value").isNotNull()).select(
        F.col("labels")["collector"].alias("collector"),
        epoch_period_start("timestamp", period).alias("period_start"), "metric", "value")

    def avg_of(m):
        return F.avg(F.when(F.col("metric") == m, F.col("value")))

    per = df.groupBy("collector", "period_start").agg(
        avg_of("error_rate_pct").alias("_err"),
        F.min(F.when(F.col("metric") == "cluster_up", F.col("value"))).alias("_up"),
        avg_of("function_duration_ms").alias("_dur"),
        avg_of("end_to_end_latency_s").alias("_lat"),
        avg_of("data_completeness_pct").alias("_comp"),
        avg_of("data_accuracy_pct").alias("_acc"))
    state = {
        "high_errors": F.col("_err") > 2, "cluster_down": F.col("_up") == 0,
        "slow_function": F.col("_dur") > 5000, "high_latency": F.col("_lat") > 30,
        "low_completeness": F.col("_comp") < 95, "low_accuracy": F.col("_acc") < 95,
    }
    per = per.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in state.items()})
    return per.select(
        "collector", "period_start", *state.keys(),
        ((F.col("high_errors") | F.col("cluster_down") | F.col("slow_function")) & F.col("high_latency"))
        .alias("system_health_critical"),
        (F.col("low_completeness") & F.col("low_accuracy")).alias("data_quality_degraded"))


def slo_status(metrics: DataFrame, period: int = PERIOD_S, min_throughput: float = 40.0,
               max_latency: float = 45.0, max_error_pct: float = 2.0, min_availability: float = 99.0) -> DataFrame:
    """Service-level status per collector and period: CRITICAL, WARNING or OK."""
    names = {"throughput_per_s": "throughput", "end_to_end_latency_s": "latency",
             "error_rate_pct": "error_rate", "availability_pct": "availability"}
    df = metrics.filter(F.col("value").isNotNull() & F.col("metric").isin(*names)).select(
        F.col("labels")["collector"].alias("collector"),
        epoch_period_start("timestamp", period).alias("period_start"), "metric", "value")
    per = df.groupBy("collector", "period_start").agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(n) for m, n in names.items()])
    # A null measure triggers nothing.
    critical = (F.coalesce(F.col("latency") > max_latency, F.lit(False))
                | F.coalesce(F.col("error_rate") > max_error_pct, F.lit(False))
                | F.coalesce(F.col("availability") < min_availability, F.lit(False)))
    warning = F.coalesce(F.col("throughput") < min_throughput, F.lit(False))
    return per.withColumn("status", F.when(critical, "CRITICAL").when(warning, "WARNING").otherwise("OK"))


def capacity_plan(metrics: DataFrame, as_of, per_shard: float = 800.0, minutes: int = 5) -> DataFrame:
    """Shards each stream needs from its newest minute of incoming records."""
    end = to_datetime(as_of)
    pts = metrics.filter((F.col("metric") == "incoming_records") & F.col("value").isNotNull()
                         & (F.col("timestamp") > as_timestamp(end - dt.timedelta(minutes=minutes)))
                         & (F.col("timestamp") <= as_timestamp(end)))
    pts = pts.select(F.col("labels")["stream"].alias("stream"), F.col("labels")["shard"].alias("shard"),
                     F.date_trunc("minute", "timestamp").alias("minute"), "value")
    per_min = pts.groupBy("stream", "minute").agg(F.sum("value").alias("_sum"))
    newest = per_min.groupBy("stream").agg(F.max_by(F.struct("minute", "_sum"), "minute").alias("_n"))
    shards = pts.groupBy("stream").agg(F.count_distinct("shard").alias("current_shards"))
    out = newest.join(shards, "stream").select(
        "stream", F.col("_n.minute").alias("newest_minute"), (F.col("_n._sum") / 60.0).alias("rate"),
        "current_shards")
    out = out.withColumn("required_shards",
                         F.greatest(F.lit(1), F.floor(F.col("rate") / per_shard) + 1).cast("long"))
    action = (F.when(F.col("required_shards") > F.col("current_shards"), "scale_out")
               .when(F.col("required_shards") < F.col("current_shards") - 1, "scale_in").otherwise("hold"))
    return out.withColumn("action", action)


def select_series(metrics: DataFrame, name: str, match: dict, as_of, hours: int = 6) -> DataFrame:
    """One metric's points matching every label of ``match`` over (as_of - hours, as_of]."""
    end = to_datetime(as_of)
    return metrics.filter((F.col("metric") == name) & _label_match(match)
                          & (F.col("timestamp") > as_timestamp(end - dt.timedelta(hours=hours)))
                          & (F.col("timestamp") <= as_timestamp(end)))


# ---------------------------------------------------------------- costs and storage

def cost_by_service(costs: DataFrame, as_of, grain: str = "month", months_back: int = 3) -> DataFrame:
    """Exact blended cost and line count per service and month (or day)."""
    d = to_date(as_of)
    y, m = d.year, d.month - months_back
    while m <= 0:
        y, m = y - 1, m + 12
    start = dt.date(y, m, 1)
    df = costs.filter((F.col("usage_date") >= F.lit(start)) & (F.col("usage_date") < F.lit(d)))
    period = F.trunc("usage_date", "month") if grain == "month" else F.col("usage_date")
    return df.groupBy("service", period.alias("period_start")).agg(
        F.sum("blended_cost").cast("decimal(28,2)").alias("cost"), F.count("*").alias("lines"))


def budget_alert(costs: DataFrame, limit: float = 500, by_tag: bool = False) -> DataFrame:
    """Months (and tags) whose total blended cost exceeds ``limit``."""
    keys = [F.trunc("usage_date", "month").alias("month_start")]
    keys.append(F.col("tag") if by_tag else F.lit(None).cast("string").alias("tag"))
    lim = F.lit(limit).cast("decimal(28,2)")
    per = costs.groupBy(*keys).agg(F.sum("blended_cost").cast("decimal(28,2)").alias("total_cost"))
    return per.filter(F.col("total_cost") > lim).withColumn(
        "overrun", (F.col("total_cost") - lim).cast("decimal(28,2)"))


def storage_tier_report(objects: DataFrame, as_of, ages=(30, 90, 365)) -> DataFrame:
    """Objects and bytes per age tier and storage class."""
    a1, a2, a3 = ages
    age = F.datediff(F.lit(to_date(as_of)), F.to_date("last_modified"))
    tier = (F.when(F.col("last_modified").isNull(), "unknown")
             .when(age < a1, f"under_{a1}").when(age < a2, f"{a1}_to_{a2 - 1}")
             .when(age < a3, f"{a2}_to_{a3 - 1}").otherwise(f"over_{a3}"))
    return objects.groupBy(tier.alias("tier"), "storage_class").agg(
        F.count("*").alias("objects"), F.sum("size").cast("long").alias("bytes"))


def _usable_points(metrics: DataFrame, metric: str, label: str) -> DataFrame:
    """Points of one metric with the label and a real value: label, ``timestamp``, ``value``."""
    points = metrics.filter((F.col("metric") == metric) & F.col("value").isNotNull() & ~F.isnan("value"))
    return points.select(F.try_element_at("labels", F.lit(label)).alias(label), "timestamp", "value").filter(F.col(label).isNotNull())


def shard_doubling_plan(metrics: DataFrame, start: int = 1, per_shard: float = 800.0, max_shards: int = 10) -> DataFrame:
    """Shards of each stream, minute by minute, if their number doubles whenever it is too small.

    The number only ever takes a few values, so no row-by-row replay is needed: for each
    value in turn, the first later minute that needs more marks the step to the next one.
    """
    minute = F.date_trunc("minute", "timestamp").alias("minute_start")
    rates = _usable_points(metrics, "incoming_records", "stream").groupBy("stream", minute).agg((F.sum("value") / 60).alias("rate"))
    rates = rates.withColumn("required_shards", F.greatest(F.lit(1), F.floor(F.col("rate") / per_shard) + 1).cast("long"))
    out, reached, now, steps = rates, None, start, [F.lit(start)]
    while now < max_shards:
        step = f"_step_{now}"
        short = rates.filter(F.col("required_shards") > now)
        if reached is not None:
            short = short.join(reached, "stream").filter(F.col("minute_start") > F.col("_since"))
        reached = short.groupBy("stream").agg(F.min("minute_start").alias("_since"))
        out = out.join(reached.withColumnRenamed("_since", step), "stream", "left")
        now = min(2 * now, max_shards)
        steps.append(F.when(F.col("minute_start") >= F.col(step), now))
    return out.select("stream", "minute_start", "rate", "required_shards", F.greatest(*steps, F.lit(start)).cast("long").alias("shards"))


def outage_report(metrics: DataFrame) -> DataFrame:
    """Outages, downtime, availability, and mean times to recovery and between failures per cluster.

    A cluster is down from a time at which any of its ``cluster_up`` values is 0 to its
    next time without one.
    """
    times = _usable_points(metrics, "cluster_up", "cluster").groupBy("cluster", "timestamp").agg(
        F.bool_or(F.col("value") == 0).alias("down"))
    order = Window.partitionBy("cluster").orderBy("timestamp")
    seconds = F.unix_micros("timestamp") / 1e6
    times = times.withColumns({
        "_begins": F.col("down") & ~F.coalesce(F.lag("down").over(order), F.lit(False)),
        "_lasts": F.coalesce(F.lead(seconds).over(order) - seconds, F.lit(0.0))})
    out = times.groupBy("cluster").agg(
        F.count_if("_begins").alias("outages"), (F.max(seconds) - F.min(seconds)).alias("observed_s"),
        F.coalesce(F.sum(F.when(F.col("down"), F.col("_lasts"))), F.lit(0.0)).alias("downtime_s"))
    ratio = lambda a, b: F.try_divide(a, b)
    return out.select(
        "cluster", "outages", "observed_s", "downtime_s",
        (1 - ratio(F.col("downtime_s"), F.col("observed_s"))).alias("availability"),
        ratio(F.col("downtime_s"), F.col("outages")).alias("mttr_s"),
        ratio(F.col("observed_s") - F.col("downtime_s"), F.col("outages")).alias("mtbf_s"))


def spend_anomalies(billing: DataFrame, days: int = 90, min_days: int = 7, z: float = 3.0) -> DataFrame:
    """Each service's daily cost against the mean and deviation of its days in the ``days`` before."""
    daily = billing.filter(F.col("blended_cost").isNotNull()).groupBy("service", "usage_date").agg(
        F.sum("blended_cost").cast("decimal(28,2)").alias("cost"))
    before = Window.partitionBy("service").orderBy(F.datediff("usage_date", F.lit("1970-01-01"))).rangeBetween(-days, -1)
    enough = F.count("cost").over(before) >= min_days
    value = F.col("cost").cast("double")
    out = daily.select("service", "usage_date", "cost", F.when(enough, F.avg(value).over(before)).alias("expected"),
                       F.when(enough, F.stddev_samp(value).over(before)).alias("deviation"))
    unusual = (F.col("deviation") > 0) & (value > F.col("expected") + z * F.col("deviation"))
    return out.withColumn("is_anomaly", F.coalesce(unusual, F.lit(False)))

"""Statistical outlier flags and the arithmetic around anomaly scores.

Per-device statistics are aggregated (map-side partial, one row per device)
and joined back; the device table is small, so adaptive execution broadcasts
it instead of shuffling the readings by device, and a hot device never lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.reports import _exact_percentiles
from fleetlake.sources.tables import prepare_readings


def _with_temperature(readings: DataFrame) -> DataFrame:
    return prepare_readings(readings, columns=["device_id", "timestamp", "temperature"],
                            where=lambda d: F.col("temperature").isNotNull())


def zscore_outliers(readings: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` sample standard deviations from their device mean."""
    df = _with_temperature(readings)
    stats = df.groupBy("device_id").agg(F.avg("temperature").alias("_m"), F.stddev_samp("temperature").alias("_s"))
    j = df.join(stats, "device_id")
    zs = F.when(F.col("_s") != 0, (F.col("temperature") - F.col("_m")) / F.col("_s"))
    return j.select("record_seq", "device_id", "temperature", zs.alias("zscore")) \
            .withColumn("is_outlier", F.coalesce(F.abs("zscore") > z, F.lit(False)))


def iqr_outliers(readings: DataFrame, k: float = 1.5) -> DataFrame:
    """Readings outside their device's interquartile fences (exact quartiles)."""
    df = _with_temperature(readings)
    q = _exact_percentiles(df, ["device_id"], "temperature", {"_q1": 0.25, "_q3": 0.75})
    j = df.join(q, "device_id")
    iqr = F.col("_q3") - F.col("_q1")
    j = j.withColumns({"lower": F.col("_q1") - k * iqr, "upper": F.col("_q3") + k * iqr})
    return j.select("record_seq", "device_id", "temperature", "lower", "upper",
                    ((F.col("temperature") < F.col("lower")) | (F.col("temperature") > F.col("upper"))).alias("is_outlier"))


def residual_outliers(hourly: DataFrame, z: float = 3.0) -> DataFrame:
    """Hours whose one-step ARIMA(1,1,0) forecast error exceeds ``z`` standard deviations.

    ``hourly`` holds ``device_id, hour_start, value``.  phi is the no-intercept
    least-squares slope of d_t on d_(t-1) per device: two sums, then a join.
    """
    w = Window.partitionBy("device_id").orderBy("hour_start")
    df = hourly.withColumn("_d", F.col("value") - F.lag("value").over(w))
    df = df.withColumn("_dp", F.lag("_d").over(w))
    counts = hourly.groupBy("device_id").agg(F.count("*").alias("_n"))
    phi = df.groupBy("device_id").agg(
        F.try_divide(F.sum(F.col("_d") * F.col("_dp")),
                     F.sum(F.when(F.col("_d").isNotNull(), F.col("_dp") * F.col("_dp")))).alias("_phi"))
    r = (df.join(phi, "device_id").join(counts, "device_id")
           .filter(F.col("_n") >= 4)
           .withColumn("residual", F.col("_d") - F.col("_phi") * F.col("_dp"))
           .filter(F.col("residual").isNotNull()))
    sd = r.groupBy("device_id").agg(F.stddev_samp("residual").alias("_sd"))
    r = r.join(sd, "device_id")
    zs = F.when(F.col("_sd") != 0, F.col("residual") / F.col("_sd"))
    return r.select("device_id", "hour_start", "residual", zs.alias("zscore")) \
            .withColumn("is_outlier", F.abs("zscore") > z)


def ensemble(s1: Column, s2: Column, s3: Column, weights=(0.4, 0.3, 0.3), failed: float = 0.5,
             limit: float = 0.7):
    """Weighted score, anomaly flag and agreement confidence of three component scores."""
    a, b, c = (F.coalesce(s, F.lit(failed)) for s in (s1, s2, s3))
    score = a * weights[0] + b * weights[1] + c * weights[2]
    mean = (a + b + c) / 3
    var = (F.pow(a - mean, 2) + F.pow(b - mean, 2) + F.pow(c - mean, 2)) / 3
    confidence = F.greatest(F.lit(0.0), 1 - 2 * var)
    return score, score > limit, confidence


def blend(rule: Column, model: Column, rule_weight: float = 0.3, model_weight: float = 0.7) -> Column:
    """Edge score clamped to [0, 1]; 0 when the model score is missing."""
    raw = rule_weight * rule + model_weight * model
    return F.when(model.isNull(), F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)))


def triage_route(combined: Column, now: float = 0.8, batch: float = 0.3) -> Column:
    return F.when(combined > now, "immediate").when(combined > batch, "batch").otherwise("aggregate")


def maintenance_advice(predictions: DataFrame) -> DataFrame:
    """Risk level and recommendation from each device's failure probability."""
    p = F.col("failure_probability")
    level = F.when(p > 0.8, "CRITICAL").when(p > 0.6, "HIGH").when(p > 0.3, "MEDIUM").otherwise("LOW")
    rec = (F.when(p > 0.8, "IMMEDIATE_MAINTENANCE").when(p > 0.6, "SCHEDULE_MAINTENANCE")
            .when(p > 0.3, "MONITOR_CLOSELY").otherwise("NORMAL_OPERATION"))
    return predictions.select("device_id", "failure_probability", level.alias("risk_level"),
                              rec.alias("recommendation"))


def high_risk_kpi(predictions: DataFrame, min_probability: float | None = None, red_above: int = 5) -> DataFrame:
    """Count of devices with a failure probability (at least ``min_probability``)."""
    cond = F.col("failure_probability").isNotNull()
    if min_probability is not None:
        cond = cond & (F.col("failure_probability") >= min_probability)
    kpi = predictions.agg(F.count_if(cond).alias("high_risk_devices"))
    return kpi.withColumn("status", F.when(F.col("high_risk_devices") > red_above, "red").otherwise("green"))


def score_timeline(scores: DataFrame) -> DataFrame:
    """Mean score per device and UTC clock hour."""
    return scores.groupBy("device_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.avg("score").alias("avg_score"), F.count("score").alias("readings"))


def alert_rows(scores: DataFrame, readings_once: DataFrame, min_score: float = 0.8,
               alert_type: str = "anomaly_detected") -> DataFrame:
    """One JSON-shaped alert per flagged reading; ``data`` keeps nulls as JSON null."""
    flagged = scores.filter(F.col("score") >= min_score)
    vals = readings_once.select("record_seq", "temperature", "humidity", "pressure")
    j = flagged.join(vals, "record_seq")
    data = F.to_json(F.struct("temperature", "humidity", "pressure"), {"ignoreNullFields": "false"})
    return j.select("record_seq", F.lit(alert_type).alias("alert_type"), "timestamp", "device_id",
                    F.col("score").alias("anomaly_score"), data.alias("data"))

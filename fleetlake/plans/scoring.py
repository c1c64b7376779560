"""Anomaly scoring, outlier and alerting jobs over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import features as feats
from fleetlake.operators import models
from fleetlake.operators import scoring as ops
from fleetlake.operators.reports import hourly_summary
from fleetlake.session import new_path
from fleetlake.sources.sinks import export_csv
from fleetlake.sources.tables import prepare_readings, readings

FOREST_TREES = 100
FOREST_SAMPLE = 256
SEED = 42


def zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    return ops.zscore_outliers(readings(spark, base))


def iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    return ops.iqr_outliers(readings(spark, base))


def residual_outliers(spark: SparkSession, base: str) -> DataFrame:
    return ops.residual_outliers(feats.hourly_means(readings(spark, base)))


def _stored_features(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The feature matrix written once under the shared folder and read back (cuts lineage)."""
    path = path or new_path(spark, "features")
    feats.feature_matrix(readings(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def anomaly_model_training(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Feature matrix -> CSV export -> random cut forest (100 trees, 256 rows each), saved.

    The features stay beside the model.  Returns the saved forest's node table.
    """
    out = output or new_path(spark, "anomaly_model")
    matrix = _stored_features(spark, base, f"{out}/features")
    export_csv(matrix.select(*feats.FEATURE_COLUMNS), f"{out}/train_csv", header=True)
    forest = models.fit_forest(matrix, feats.FEATURE_COLUMNS, trees=FOREST_TREES, sample=FOREST_SAMPLE,
                               seed=SEED, cut="range")
    forest.write.parquet(f"{out}/forest")
    return spark.read.parquet(f"{out}/forest")


def batch_anomaly_scoring(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Score every feature row with the saved forest; flag scores above the batch's p95.

    The threshold is saved beside the model for stream scoring.
    """
    out = output or new_path(spark, "anomaly_model")
    anomaly_model_training(spark, base, output=out)
    forest = spark.read.parquet(f"{out}/forest")
    matrix = spark.read.parquet(f"{out}/features")
    scored = models.score_forest(matrix, forest, feats.FEATURE_COLUMNS, sample=FOREST_SAMPLE,
                                 keep=("record_seq", "device_id", "timestamp"), out="anomaly_score")
    scored.write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    threshold = models.exact_percentile(scored, "anomaly_score", 0.95)
    spark.createDataFrame([(threshold,)], "threshold double").write.parquet(f"{out}/threshold")
    th = F.lit(threshold).cast("double")
    return scored.select("record_seq", "device_id", "timestamp", "anomaly_score", th.alias("threshold"),
                         (F.col("anomaly_score") > th).alias("is_anomaly"))


def isolation_scores(spark: SparkSession, base: str) -> DataFrame:
    matrix = _stored_features(spark, base)
    forest = models.fit_forest(matrix, feats.FEATURE_COLUMNS, trees=FOREST_TREES, sample=FOREST_SAMPLE,
                               seed=SEED, cut="uniform")
    return models.score_forest(matrix, forest, feats.FEATURE_COLUMNS, sample=FOREST_SAMPLE)


def reconstruction_scores(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    matrix = _stored_features(spark, base)
    return models.reconstruction_scores(matrix, feats.FEATURE_COLUMNS, k=k)


def _min_max(df: DataFrame, column: str) -> DataFrame:
    """Scale a column to [0, 1] with the batch minimum and maximum (learned on the batch)."""
    m = df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    j = df.crossJoin(F.broadcast(m))
    span = F.col("_hi") - F.col("_lo")
    return j.withColumn(column, F.when(span > 0, (F.col(column) - F.col("_lo")) / span).otherwise(F.lit(0.0))) \
            .drop("_lo", "_hi")


def ensemble_score(spark: SparkSession, base: str) -> DataFrame:
    """Weighted ensemble of isolation, reconstruction and residual scores per feature row."""
    r = readings(spark, base)
    matrix = _stored_features(spark, base)
    forest = models.fit_forest(matrix, feats.FEATURE_COLUMNS, trees=FOREST_TREES, sample=FOREST_SAMPLE, seed=SEED)
    iso = models.score_forest(matrix, forest, feats.FEATURE_COLUMNS, sample=FOREST_SAMPLE,
                              keep=("record_seq",), out="isolation")
    rec = _min_max(models.reconstruction_scores(matrix, feats.FEATURE_COLUMNS, keep=("record_seq",))
                   .withColumnRenamed("score", "reconstruction"), "reconstruction")
    resid = ops.residual_outliers(feats.hourly_means(r)).select(
        "device_id", "hour_start", F.abs("zscore").alias("residual"))
    resid = _min_max(resid, "residual")
    keyed = matrix.select("record_seq", "device_id", F.date_trunc("hour", "timestamp").alias("hour_start"))
    j = (keyed.join(iso, "record_seq", "left").join(rec, "record_seq", "left")
              .join(resid, ["device_id", "hour_start"], "left"))
    score, flag, conf = ops.ensemble(F.col("isolation"), F.col("reconstruction"), F.col("residual"))
    return j.select("record_seq", "isolation", "reconstruction", "residual", score.alias("ensemble_score"),
                    flag.alias("is_anomaly"), conf.alias("confidence"))


def blend_scores(spark: SparkSession, base: str) -> DataFrame:
    """Edge score from the rule score and the isolation score of each reading."""
    r = readings(spark, base)
    rules = feats.rule_score(r).select("record_seq", "device_id", F.col("score").alias("rule_score"))
    matrix = _stored_features(spark, base)
    forest = models.fit_forest(matrix, feats.FEATURE_COLUMNS, trees=FOREST_TREES, sample=FOREST_SAMPLE, seed=SEED)
    iso = models.score_forest(matrix, forest, feats.FEATURE_COLUMNS, sample=FOREST_SAMPLE,
                              keep=("record_seq",), out="model_score")
    j = rules.join(iso, "record_seq", "left")
    return j.select("record_seq", "device_id", "rule_score", "model_score",
                    ops.blend(F.col("rule_score"), F.col("model_score")).alias("combined"))


def triage(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Route blended scores; rows are written partitioned by route.

    Readings that are only kept in aggregate feed an hourly summary, written to the
    folder ``hourly`` beside the routes' folder ``rows``.
    """
    out = output or new_path(spark, "triage")
    blended = blend_scores(spark, base)
    routed = blended.select("record_seq", "combined", ops.triage_route(F.col("combined")).alias("route"))
    routed.write.partitionBy("route").parquet(f"{out}/rows")
    written = spark.read.schema("record_seq bigint, combined double, route string").parquet(f"{out}/rows")
    quiet = readings(spark, base).join(written.filter("route = 'aggregate'").select("record_seq"), "record_seq", "left_semi")
    hourly_summary(quiet).write.parquet(f"{out}/hourly")
    return written.select("record_seq", "combined", "route")


def anomaly_score_timeline(spark: SparkSession, base: str) -> DataFrame:
    return ops.score_timeline(feats.rule_score(readings(spark, base)))


def emit_alerts(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Alert rows for readings the rule score flags, appended to an alerts table."""
    out = output or new_path(spark, "alerts")
    r = readings(spark, base)
    once = prepare_readings(r, columns=["temperature", "humidity", "pressure"])
    alerts = ops.alert_rows(feats.rule_score(r), once)
    alerts.write.mode("append").parquet(out)
    return spark.read.parquet(out)

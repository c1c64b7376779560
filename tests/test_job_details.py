"""Details of single jobs, on small tables that the tests make up."""

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlake.operators import features, ingest, logs, metrics, models
from fleetlake.plans import ingest as ingest_jobs
from fleetlake.plans import logs as log_jobs
from fleetlake.plans import scoring
from fleetlake.session import new_path
from fleetlake.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_any_temperature_may_follow_a_missing_one(spark):
    temps = [20.0, 45.0, None, 45.0, 46.0, 90.0, 40.0]
    rows = [(i, "d", T0 + dt.timedelta(minutes=i), t, 50.0, 1013.0, None, None, T0) for i, t in enumerate(temps)]
    out = features.rule_score(spark.createDataFrame(rows, READINGS_SCHEMA)).orderBy("record_seq").collect()
    assert [r["score"] for r in out] == [0.0, 0.8, 0.0, 0.0, 0.0, 1.0, 0.0]


def test_slow_invocations_only_of_the_last_hour(spark):
    as_of = T0 + dt.timedelta(hours=5)
    times = [as_of - dt.timedelta(minutes=m) for m in (61, 60, 1, 0, -1)]
    df = spark.createDataFrame([(t, json.dumps({"durationMs": 9000, "requestId": str(i)})) for i, t in enumerate(times)],
                               "log_time timestamp, message string")
    assert sorted(r["request_id"] for r in logs.slow_invocations(df, as_of).collect()) == ["1", "2", "3"]


def test_a_second_run_on_the_same_ledger_outputs_nothing(spark, data_dir):
    ledger = new_path(spark, "ledger")
    assert ingest_jobs.skip_processed(spark, f"{data_dir}/sf0.001", ledger_path=ledger).count() > 0
    assert ingest_jobs.skip_processed(spark, f"{data_dir}/sf0.001", ledger_path=ledger).count() == 0


def test_log_etl_tells_an_empty_domain_from_a_missing_one(spark):
    base = new_path(spark, "lines")
    lines = [f"2025-01-01 00:00:00,u{i},{url},200" for i, url in enumerate(["https:///x", "relative", "https://a.b/x"])]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{base}/log_lines.parquet")
    out = {r["user_id"]: r["domain"] for r in log_jobs.log_etl(spark, base).collect()}
    assert out == {r["user_id"]: r["domain"] for r in log_jobs.parsed_logs(spark, base).collect()}
    assert out["u0"] == "" and out["u1"] is None and out["u2"] == "a.b"


def test_text_is_no_pressure(spark):
    def envelope(i, pressure):
        record = {"device_id": "d", "timestamp": "2025-01-01T00:00:00Z", "temperature": 1, "humidity": 2, "pressure": pressure}
        return str(i), (base64.b64encode(json.dumps(record).encode()).decode(), "k", str(i), T0)

    df = spark.createDataFrame([envelope(0, "1013.2"), envelope(1, 1013.2), envelope(2, None)],
                               "recordId string, kinesis struct<data string, partitionKey string, sequenceNumber string, "
                               "approximateArrivalTimestamp timestamp>")
    out = {r["recordId"]: (r["result"], r["pressure"]) for r in ingest.transform_records(df).collect()}
    assert out == {"0": ("Ok", None), "1": ("Ok", 1013.2), "2": ("Ok", None)}


def test_snapshot_weighs_periods_and_not_clock_hours(spark):
    # as_of is half past, and the later half hour has one period only.
    as_of = T0 + dt.timedelta(hours=2, minutes=30)
    points = [("memory_usage_pct", {}, T0 + dt.timedelta(hours=1, minutes=m), v) for m, v in ((30, 10.0), (35, 10.0), (40, 10.0), (65, 50.0), (66, 70.0))]
    df = spark.createDataFrame(points, "metric string, labels map<string,string>, timestamp timestamp, value double")
    assert metrics.metric_snapshot(df, as_of).first()["memory_usage"] == (10 + 10 + 10 + 60) / 4


def test_forest_sample_ignores_partitioning(spark):
    df = spark.range(120_000).select(F.col("id").alias("record_seq"), (F.col("id") % 97).cast("double").alias("x"))
    chosen = [{(r["tree"], r["record_seq"]) for r in models.forest_sample(df.repartition(n), "record_seq", ["x"], 5, 64, 1).collect()}
              for n in (1, 7)]
    assert chosen[0] == chosen[1] and len(chosen[0]) == 5 * 64


def test_percentile_of_ties(spark):
    df = spark.range(10_000).select(F.when(F.col("id") < 9_000, 1.0).otherwise(F.col("id").cast("double")).alias("v"))
    assert models.exact_percentile(df, "v", 0.5) == 1.0
    values = sorted(r["v"] for r in df.collect())
    at = 0.95 * 9_999
    assert abs(models.exact_percentile(df, "v", 0.95) - (values[int(at)] + (values[int(at) + 1] - values[int(at)]) * (at % 1))) < 1e-9


def test_triage_feeds_the_hourly_summary(spark, data_dir):
    out = new_path(spark, "triage")
    routed = scoring.triage(spark, f"{data_dir}/sf0.001", out)
    summed = spark.read.parquet(f"{out}/hourly").agg(F.sum("record_count")).first()[0]
    assert summed == routed.filter("route = 'aggregate'").count()


def test_shards_double_once_a_minute_up_to_the_limit(spark):
    rates = [100, 900, 9000, 9000, 9000, 100]
    points = [("incoming_records", {"stream": "s"}, T0 + dt.timedelta(minutes=i), 60.0 * r) for i, r in enumerate(rates)]
    points += [("incoming_records", {"stream": "quiet"}, T0, 1.0), ("incoming_records", {}, T0, 1e9)]
    df = spark.createDataFrame(points, "metric string, labels map<string,string>, timestamp timestamp, value double")
    out = metrics.shard_doubling_plan(df).orderBy("stream", "minute_start").collect()
    assert [r["shards"] for r in out] == [1, 1, 2, 4, 8, 10, 10]


def test_outages_run_to_the_next_time_up(spark):
    values = [(0, 1.0), (60, 0.0), (120, 0.0), (120, 1.0), (300, 1.0), (360, 0.0), (420, 0.0)]
    points = [("cluster_up", {"cluster": "c"}, T0 + dt.timedelta(seconds=s), v) for s, v in values]
    points += [("cluster_up", {"cluster": "fine"}, T0, 1.0)]
    df = spark.createDataFrame(points, "metric string, labels map<string,string>, timestamp timestamp, value double")
    out = {r["cluster"]: tuple(r)[1:] for r in metrics.outage_report(df).collect()}
    assert out["c"] == (2, 420.0, 300.0, 1 - 300 / 420, 150.0, 60.0)
    assert out["fine"] == (0, 0.0, 0.0, None, None, None)


def test_spend_is_compared_with_the_days_before(spark):
    from decimal import Decimal
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), "s", Decimal(c)) for i, c in enumerate([10, 12] * 4 + [100])]
    out = metrics.spend_anomalies(spark.createDataFrame(rows, "usage_date date, service string, blended_cost decimal(18,2)"))
    out = out.orderBy("usage_date").collect()
    assert [r["is_anomaly"] for r in out] == [False] * 8 + [True]
    assert out[6]["expected"] is None and out[8]["expected"] == 11.0

"""Hand-built rows with odd values; expected results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import features, ingest, logs, metrics, models, reports, scoring

UTC = dt.timezone.utc
READING_DDL = ("record_seq long, device_id string, timestamp timestamp, temperature double, "
               "humidity double, pressure double")


def ts(minute, day=1):
    return dt.datetime(2025, 1, day, 12, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)


def test_rule_score_keeps_last_accepted(spark):
    temps = [20.0, 45.0, 46.0, 90.0, 40.0]
    rows = [(i, "d1", ts(i), t, 50.0, 1013.0) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, READING_DDL)
    got = [r["score"] for r in features.rule_score(df).orderBy("timestamp").collect()]
    assert got == [0.0, 0.8, 0.8, 1.0, 0.0]


def test_rule_score_missing_values_take_defaults(spark):
    rows = [(1, "d1", ts(0), None, None, None), (2, "d1", ts(1), float("nan"), 50.0, 700.0)]
    df = spark.createDataFrame(rows, READING_DDL)
    got = [r["score"] for r in features.rule_score(df).orderBy("timestamp").collect()]
    assert got == [0.0, 1.0]


def test_rolling_time_stats_example(spark):
    rows = [(i, "d1", ts(m), t, 50.0, 1000.0) for i, (m, t) in enumerate([(0, 100.0), (3, 10.0), (4, 12.0), (5, 16.0)])]
    df = spark.createDataFrame(rows, READING_DDL)
    last = features.rolling_time_features(df).orderBy(F.col("timestamp").desc()).first()
    assert round(last["temp_mean_5m"], 4) == 12.6667
    assert round(last["temp_std_5m"], 4) == 2.4944
    assert round(last["temp_trend_5m"], 4) == 3.0
    assert round(last["temp_volatility_5m"], 4) == 1.0


def test_feature_matrix_needs_thirty_rows(spark):
    rows = [(i, "d1", ts(i), 20.0 + i % 3, 50.0, 1000.0) for i in range(30)]
    df = spark.createDataFrame(rows, READING_DDL)
    assert features.feature_matrix(df.filter("record_seq < 29")).count() == 0
    assert features.feature_matrix(df).count() == 1


def test_log_line_parsing(spark):
    # Made-up log lines for the test.
    lines = ["2025-01-01 10:00:00,u1,https://a.example:8080/x/y,200",
             "no commas here",
             "2025-01-01 10:00:00,,/x/y,abc",
             "2025-13-01 10:00:00,u2,abc, 404\r",
             "2025-01-01T10:00:00Z,u3,https://user@h.example/,500,extra"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in logs.log_etl(df).collect()]
    assert got == [
        (dt.datetime(2025, 1, 1, 10, 0), "u1", "a.example:8080", 200),
        (dt.datetime(2025, 1, 1, 10, 0), "", "y", None),
        (None, "u2", None, 404),
        (None, "u3", "user@h.example", 500),
    ]


def test_safe_status_cast(spark):
    vals = ["a,b,c,12", "a,b,c,12.", "a,b,c,-5", "a,b,c,.5", "a,b,c,1e3", "a,b,c,", "a,b", "a,b,c,7\r"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = [r["status_value"] for r in logs.safe_status_cast(df).collect()]
    assert got == [12.0, 12.0, None, None, None, None, None, None]


def test_access_log_rules_account_for_every_row(spark):
    # Made-up access-log rows for the test.
    rows = [("2025-01-01 10:00:00", "s1", "u1", "10.0.0.1", 99, -5, 1.0),
            ("2025-01-01 10:00:00", "s1", None, "10.0.0.1", 200, 5, 1.0),
            ("bad", "s1", "u1", "10.0.0.1", 200, 5, 1.0),
            ("2025-01-01 10:00:01", "s2", "", "256.1.1.1", 600, None, None),
            ("2025-01-01 10:00:02", "s2", "u2", None, 100, 0, None)]
    df = spark.createDataFrame(rows, "timestamp string, session_id string, user_id string, ip_address string, "
                                     "http_status_code int, bytes_sent long, response_time double")
    tagged = logs.apply_access_log_rules(df)
    counts = {r["outcome"]: r["count"] for r in tagged.groupBy("outcome").count().collect()}
    assert counts == {"clean": 3, "dropped": 1, "quarantined": 1}
    clean, _ = logs.access_log_quality(df)
    got = sorted(((r["ip_address"], r["http_status_code"], r["bytes_sent"]) for r in clean.collect()), key=repr)
    assert got == sorted([("10.0.0.1", None, 0), ("invalid", None, None), (None, 100, 0)], key=repr)


def test_record_transform_failures_stay_per_record(spark):
    import base64
    import json

    def enc(obj):
        return base64.b64encode(json.dumps(obj).encode()).decode()
    # Made-up stream records for the test.
    good = enc({"device_id": "d1", "timestamp": 1735732800, "temperature": 61.0, "humidity": 50, "x": 1})
    no_hum = enc({"device_id": "d1", "timestamp": "2025-01-01T00:00:00Z", "temperature": 20.0})
    text_temp = enc({"device_id": "d1", "timestamp": "2025-01-01T00:00:00", "temperature": "hot", "humidity": 5})
    rows = [("r1", (good, "p", "1", None)), ("r2", (no_hum, "p", "2", None)),
            ("r3", (text_temp, "p", "3", None)), ("r4", ("not base64!", "p", "4", None)),
            ("r5", (base64.b64encode(b"\xff\xfe").decode(), "p", "5", None))]
    df = spark.createDataFrame(rows, "recordId string, kinesis struct<data:string,partitionKey:string,"
                                     "sequenceNumber:string,approximateArrivalTimestamp:timestamp>")
    out = {r["recordId"]: r for r in ingest.transform_records(df).collect()}
    assert out["r1"]["result"] == "Ok" and out["r1"]["anomaly_flag"] is True
    assert out["r1"]["event_time"] == dt.datetime(2025, 1, 1, 12, 0)
    assert json.loads(base64.b64decode(out["r1"]["data"]))["x"] == 1
    assert [out[k]["result"] for k in ("r2", "r3", "r4", "r5")] == ["ProcessingFailed"] * 4


def test_ensemble_blend_triage_examples(spark):
    df = spark.createDataFrame([(0.9, 0.8, None)], "a double, b double, c double")
    s, flag, conf = scoring.ensemble(F.col("a"), F.col("b"), F.col("c"))
    row = df.select(s.alias("s"), flag.alias("f"), conf.alias("c")).first()
    assert round(row["s"], 4) == 0.75 and row["f"] is True and round(row["c"], 4) == 0.9422
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None)], "rule double, model double")
    got = [r["b"] for r in df.select(scoring.blend(F.col("rule"), F.col("model")).alias("b")).collect()]
    assert [round(x, 6) for x in got] == [0.3, 0.0]
    df = spark.createDataFrame([(0.3,), (0.8,), (0.81,)], "combined double")
    assert [r[0] for r in df.select(scoring.triage_route(F.col("combined"))).collect()] == \
        ["aggregate", "batch", "immediate"]


def test_maintenance_advice_thresholds(spark):
    df = spark.createDataFrame([("a", 0.3), ("b", 0.6), ("c", 0.8), ("d", 0.81)], "device_id string, failure_probability double")
    got = [r["risk_level"] for r in scoring.maintenance_advice(df).orderBy("device_id").collect()]
    assert got == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_anomaly_kpi_traffic_light(spark):
    def kpi(n):
        rows = [(i, "d", ts(i), 70.0, 50.0, 1000.0) for i in range(n)]
        return reports.anomaly_kpi(spark.createDataFrame(rows, READING_DDL)).first()["status"]
    assert [kpi(n) for n in (0, 5, 6, 10, 11)] == ["green", "green", "orange", "orange", "red"]


def test_capacity_plan_example(spark):
    def plan(shards):
        rows = [("incoming_records", {"stream": "s", "shard": f"sh{i}"}, ts(0), 48000.0 / shards)
                for i in range(shards)]
        df = spark.createDataFrame(rows, "metric string, labels map<string,string>, timestamp timestamp, value double")
        return metrics.capacity_plan(df, ts(1)).first()["action"]
    assert [plan(n) for n in (1, 3, 4)] == ["scale_out", "hold", "scale_in"]


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 21)], "v double")
    assert round(models.exact_percentile(df, "v", 0.95), 6) == 19.05


def test_nearest_site_first_listed_wins_ties(spark):
    sites = [("x", 0.0, 10.0), ("y", 0.0, -10.0)]
    df = spark.createDataFrame([(1, "d", (0.0, 0.0)), (2, "d", None)],
                               "record_seq long, device_id string, location struct<latitude:double,longitude:double>")
    got = {r["record_seq"]: r["site"] for r in features.nearest_site(df, sites).collect()}
    assert got == {1: "x", 2: None}


def test_word_count_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a  A",), (None,)], "value string")
    got = {r["word"]: r["count"] for r in logs.word_count(df).collect()}
    assert got == {"a": 1, "": 1, "A": 1}

"""Reading streams give one result, whatever files and runs their input comes in."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import features, models
from fleetlake.operators.rule_score import rule_score
from fleetlake.plans import scoring
from fleetlake.session import new_path
from fleetlake.sources.tables import prepare_readings, readings
from fleetlake.streaming import readings as streams
from fleetlake.streaming.readings import days_to_redo


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """The readings that arrived on ten days."""
    rows = readings(spark, f"{data_dir}/sf0.001").filter("ingest_time BETWEEN '2025-01-05' AND '2025-01-15'")
    rows.write.parquet(path := new_path(spark, "ten-days"))
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def parts(rows):
    """The readings in three files that overlap in time, with more redeliveries between them."""
    return [rows.filter(F.pmod(F.hash("record_seq"), F.lit(3)) == i).union(
        rows.filter(F.pmod(F.hash("record_seq"), F.lit(40)) == i)).coalesce(1) for i in range(3)]


def in_three_runs(spark, parts, run):
    """The table after a file more has arrived before each run."""
    base, out = new_path(spark, "arriving"), new_path(spark, "stream")
    for part in parts:
        part.write.mode("append").parquet(f"{base}/readings.parquet")
        result = run(base, out)
    return result


def rounded(row):
    return tuple(None if v is None else float(f"{v:.6g}") if isinstance(v, float) and math.isfinite(v) else str(v) for v in row)


def same(one, other):
    assert one.columns == other.columns
    one, other = (sorted((rounded(r) for r in df.collect()), key=str) for df in (one, other))
    assert len(one) == len(other)
    different = [(a, b) for a, b in zip(one, other) if a != b
                 and not all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-4, abs_tol=1e-5)
                             for x, y in zip(a, b))]
    assert not different, different[:3]


def test_records_pass_once(spark, rows, parts):
    want = rows.dropDuplicates(["record_seq"])
    same(in_three_runs(spark, parts, lambda base, out: streams.run_stream_dedup(spark, base, out)), want)


def expected_windows(rows, slide=None):
    rows = prepare_readings(rows, columns=["device_id", "timestamp", "temperature", "humidity", "pressure", "ingest_time"],
                            where=F.col("timestamp") <= F.col("ingest_time") + F.expr("INTERVAL 5 MINUTES"))
    found = {}
    for r in rows.withColumn("t", F.unix_seconds("timestamp")).collect():
        bad = (r["temperature"] is not None and not -40 <= r["temperature"] <= 60) or (r["humidity"] is not None and not 0 <= r["humidity"] <= 100)
        starts = [r["t"] // 300 * 300] if slide is None else [r["t"] // 60 * 60 - 60 * k for k in range(5)] if bad else []
        for start in starts:
            found.setdefault((r["device_id"], start), []).append((r["temperature"], bad))
    return found


def test_windows_are_whole_and_published_once(spark, rows, parts):
    want = expected_windows(rows)
    in_runs = in_three_runs(spark, parts, lambda base, out: streams.run_window_metrics(spark, base, out))
    out = new_path(spark, "stream")
    parts[0].union(parts[1]).union(parts[2]).write.parquet(f"{(base := new_path(spark, 'arrived'))}/readings.parquet")
    once = streams.run_window_metrics(spark, base, out)
    for result in (in_runs, once):
        got = {(r["device_id"], r["start"]): r for r in result.withColumn("start", F.unix_seconds("window_start")).collect()}
        assert got.keys() == want.keys()
        for key, values in want.items():
            temperatures = [t for t, _ in values if t is not None]
            assert (got[key]["readings"], got[key]["anomaly_count"]) == (len(values), sum(bad for _, bad in values))
            assert got[key]["max_temperature"] == max(temperatures, default=None)
            if temperatures:
                assert math.isclose(got[key]["avg_temperature"], sum(temperatures) / len(temperatures))
    assert spark.read.parquet(f"{out}/windows").count() == len(want)


def test_alerts(spark, rows, parts):
    want = {key: len(found) for key, found in expected_windows(rows, slide=60).items()}
    result = in_three_runs(spark, parts, lambda base, out: streams.run_anomaly_alert(spark, base, out, min_count=1))
    got = {(r["device_id"], r["start"]): r["anomaly_count"] for r in result.withColumn("start", F.unix_seconds("window_start")).collect()}
    assert want and got == want


def test_live_features_equal_the_batch(spark, rows, parts):
    got = in_three_runs(spark, parts, lambda base, out: streams.run_live_features(spark, base, out))
    same(got, features.rolling_time_features(rows).select(*got.columns))


def test_rule_scores_equal_the_batch(spark, rows, parts):
    same(in_three_runs(spark, parts, lambda base, out: streams.run_rule_score(spark, base, out)),
         rule_score(rows))


def test_model_scores_equal_the_batch(spark, rows, parts):
    features.feature_matrix(rows).write.parquet(path := new_path(spark, "matrix"))
    matrix = spark.read.parquet(path)
    models.fit_forest(matrix, features.FEATURE_COLUMNS, trees=5, sample=64).write.parquet(path := new_path(spark, "forest"))
    forest = spark.read.parquet(path)
    want = models.score_forest(matrix, forest, features.FEATURE_COLUMNS, 64, ("record_seq", "device_id", "timestamp"), "anomaly_score")
    got = in_three_runs(spark, parts, lambda base, out: streams.run_anomaly_scoring(spark, base, forest, 0.5, 64, out))
    same(got.drop("threshold", "is_anomaly"), want)


def test_days_to_redo(spark):
    pick = random.Random(2)
    for reach in (1, 4, 9):
        rows = [(f"d{d}", f"2025-01-{day:02}", pick.choice([1, 2, 5]), pick.random() < 0.2)
                for d in range(8) for day in sorted(pick.sample(range(1, 29), 12))]
        frame = spark.createDataFrame(rows, "device_id string, day string, rows long, touched boolean")
        got = {(r["device_id"], r["day"]): (r["redo"], r["needed"]) for r in days_to_redo(frame, reach).collect()}
        for device in {r[0] for r in rows}:
            line = [(day, touched) for d, day, n, touched in rows if d == device for _ in range(n)]
            redo = {day for i, (day, _) in enumerate(line) if any(t for _, t in line[max(0, i - reach):i + 1])}
            needed = {line[j][0] for i, (day, _) in enumerate(line) if day in redo for j in range(max(0, i - reach), i + 1)}
            assert {day for d, day in got if d == device and got[d, day][0]} == redo
            assert {day for d, day in got if d == device and got[d, day][1]} == needed


def test_features_are_worked_out_once_for_training_and_scoring(spark, rows, monkeypatch):
    rows.write.parquet(f"{(base := new_path(spark, 'once'))}/readings.parquet")
    calls, matrix = [], features.feature_matrix
    monkeypatch.setattr(features, "feature_matrix", lambda *given: calls.append(1) or matrix(*given))
    scored = scoring.batch_anomaly_scoring(spark, base)
    assert len(calls) == 1 and scored.count() == matrix(rows).count()

"""Sites by time and sliding windows, against worked examples and loops."""

import datetime as dt
import math
import random
import statistics

import pytest

from fleetlake.operators.sites import site_load
from fleetlake.operators.sliding import rolling_hour
from fleetlake.sources.tables import READINGS_SCHEMA

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(**after):
    return START + dt.timedelta(**after)


def test_site_load(spark):
    moves = [(1, "a", at(hours=1), "north"), (2, "a", at(hours=30), "south"), (3, "a", at(hours=30), "west"),
             (4, "a", at(hours=60), None), (5, "b", at(hours=0), "west"), (6, "c", at(days=90), "north")]
    arrivals = [("a", at(minutes=30)), ("a", at(hours=1)), ("a", at(hours=1, minutes=4)), ("a", at(hours=1, minutes=6)),
                ("a", at(hours=29, minutes=59)), ("a", at(hours=30)), ("b", at(hours=30, minutes=1)), ("a", at(hours=70)),
                ("c", at(hours=70)), ("A", at(hours=70, minutes=59))]
    rows = [(i, device, START, None, None, None, None, None, arrived) for i, (device, arrived) in enumerate(arrivals)]
    frame = spark.createDataFrame(rows + rows[:4], READINGS_SCHEMA)
    got = site_load(frame, spark.createDataFrame(moves, "move_id long, device_id string, moved_at timestamp, site string"), capacity=2)
    hours = got.selectExpr("site", "unix_seconds(hour_start) AS hour", "readings", "devices", "peak_5min", "near_capacity").collect()
    begin = int(START.timestamp())
    assert {(r[0], (r[1] - begin) // 3600, *r[2:]) for r in hours} == {
        (None, 0, 1, 1, 1, False), ("north", 1, 3, 1, 2, True), ("north", 29, 1, 1, 1, False), ("west", 30, 2, 2, 2, True),
        (None, 70, 3, 3, 2, True)}
    # Readings meet the stays once; devices and five-minute peaks are counted together.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join") <= 2


def samples(spark, rows):
    return spark.createDataFrame(rows, "sample_seq long, device_id string, sampled_at timestamp, motor1 double, motor2 double, motor3 double")


def test_worked_hour(spark):
    rows = [(i, "m", at(hours=10, minutes=30 * i), v, None, math.nan) for i, v in enumerate((1.0, 4.0, 6.0, 11.0))]
    last = rolling_hour(samples(spark, rows + rows[:2])).filter("sample_seq = 3").first()
    assert (last["samples_1h"], last["motor1_mean_1h"], last["motor1_min_1h"], last["motor1_max_1h"]) == (2, 8.5, 6, 11)
    assert round(last["motor1_std_1h"], 4) == 3.5355 and last["motor2_mean_1h"] is None and last["motor3_min_1h"] is None


@pytest.mark.parametrize("hours", [1, 6])
def test_windows_equal_a_loop(spark, hours):
    pick = random.Random(hours)
    rows = [(i, f"m{pick.choice([0, 0, 0, 1, 2])}", at(minutes=pick.randrange(900), seconds=pick.choice([0, 30])),
             *[pick.choice([None, math.nan, 1e6 + pick.random(), 1e6 + pick.random()]) for _ in range(3)]) for i in range(700)]
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "37")  # blocks that go on over several batches
    try:
        got = {r["sample_seq"]: r for r in rolling_hour(samples(spark, rows).repartition(5), block=hours * 3_600_000_000).collect()}
    finally:
        spark.conf.set(key, before)
    assert len(got) == len(rows)
    for seq, device, time, *_ in rows:
        frame = [r for r in rows if r[1] == device and time - dt.timedelta(hours=1) < r[2] <= time]
        assert got[seq]["samples_1h"] == len(frame)
        for k in (1, 2, 3):
            known = [r[2 + k] for r in frame if r[2 + k] is not None and not math.isnan(r[2 + k])]
            want = [f(known) if len(known) > (f is statistics.stdev) else None for f in (statistics.fmean, statistics.stdev, min, max)]
            for name, value in zip(("mean", "std", "min", "max"), want):
                found = got[seq][f"motor{k}_{name}_1h"]
                assert found == value or math.isclose(found, value, rel_tol=1e-9, abs_tol=1e-7)


def test_no_samples(spark):
    assert rolling_hour(samples(spark, [])).collect() == []

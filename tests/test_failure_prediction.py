"""Failure prediction learns from the same features that it scores."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import features
from fleetlake.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up readings: a steady device, one that pauses for weeks, one at midnight sharp, one with a clock from 1970."""
    rng = random.Random(5)
    times = [("steady", T0 + dt.timedelta(minutes=47 * i)) for i in range(1400)]
    times += [("pausing", T0 + d * DAY + dt.timedelta(hours=h)) for d in (0, 1, 8, 40, 41) for h in (0, 5, 23)]
    times += [("sharp", T0 + d * DAY + dt.timedelta(minutes=m)) for d in (2, 3, 33) for m in (0, 20)]
    times += [("wrong clock", dt.datetime(1970, 1, 1, 5, tzinfo=dt.timezone.utc)), ("wrong clock", T0 + 3 * DAY)]
    rows = [(i, d, t, rng.choice([None, math.nan, 0.0, 20.0, rng.gauss(25, 9)]), rng.choice([None, rng.uniform(20, 90)]), 1013.0, None, None, t)
            for i, (d, t) in enumerate(times)]
    readings = spark.createDataFrame(rows + rows[:50], READINGS_SCHEMA)
    scores = spark.createDataFrame([(i, rng.random()) for i in range(0, len(rows), 3)], "record_seq long, score double")
    return readings, scores


def test_features_at_a_cutoff_are_those_scored_then(made_up):
    readings, scores = made_up
    examples = features.maintenance_examples(readings, scores, T0 + 45 * DAY + dt.timedelta(hours=7)).cache()
    for day in (1, 2, 3, 4, 20, 31, 33, 38, 45):
        cutoff = T0 + day * DAY
        expected = {r["device_id"]: r.asDict() for r in features.maintenance_features(readings, scores, cutoff).collect()}
        found = {r["device_id"]: r.asDict() for r in examples.filter(F.col("cutoff") == F.lit(cutoff)).drop("cutoff").collect()}
        assert found.keys() == expected.keys()
        for device, row in expected.items():
            for name, value in row.items():
                other = found[device][name]
                assert other == value or math.isclose(other, value, rel_tol=1e-6, abs_tol=1e-6), (day, device, name)


def test_no_example_after_the_end(made_up):
    last = features.maintenance_examples(*made_up, T0 + 10 * DAY - dt.timedelta(seconds=1)).agg(F.max(F.unix_seconds("cutoff"))).first()[0]
    assert last == (T0 + 9 * DAY).timestamp()


def test_hours_are_not_repeated_for_midnights(made_up):
    plan = features.maintenance_examples(*made_up, T0 + 10 * DAY)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_stored_scores_give_the_same_features_without_a_join(made_up):
    readings, _ = made_up
    scored = features.rule_score(readings, measures=("temperature", "humidity"))
    assert scored.count() == readings.select("record_seq").distinct().count()
    cutoff = T0 + 45 * DAY
    found = features.maintenance_features(scored, as_of=cutoff)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    joined = features.maintenance_features(readings, features.rule_score(readings), cutoff)
    one, other = ({r["device_id"]: r.asDict() for r in df.collect()} for df in (found, joined))
    assert one.keys() == other.keys()
    for device, row in one.items():
        for name, value in row.items():
            same = other[device][name]
            assert same == value or math.isclose(same, value, rel_tol=1e-9, abs_tol=1e-9), (device, name)

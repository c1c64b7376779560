"""The rule score of blocks that are worked on side by side against one loop over each device."""

import datetime as dt
import math
import random

import pytest

from fleetlake.operators.rule_score import rule_score
from fleetlake.sources.tables import READINGS_SCHEMA

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def one_by_one(rows):
    """Scores by ``record_seq``, each device from its first reading to its last."""
    accepted, scores = {}, {}
    for seq, device, _, *measures in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        given = [None if m is None or math.isnan(m) else m for m in measures]
        t, h, p = (d if m is None else m for m, d in zip(given, (20.0, 50.0, 1013.0)))
        before = accepted.get(device)
        if not (-40 <= t <= 80 and 0 <= h <= 100 and 800 <= p <= 1200):
            scores[seq] = 1.0
        elif before is not None and abs(t - before) > 20:
            scores[seq] = 0.8
        else:
            scores[seq], accepted[device] = 0.0, given[0]
    return scores


@pytest.mark.parametrize("minutes", [1, 7, 60, 100_000])
def test_blocks_give_the_scores_of_one_loop(spark, minutes):
    pick, rows = random.Random(minutes), []
    for device in range(12):
        level = 20.0
        for i in range(250):
            # Lasting shifts, drifts, single jumps and readings exactly at the limit.
            level = pick.choice([level] * 20 + [level + 20, level - 20, 45.1, 70.0, -30.0]) + pick.choice([0, 0.1, -0.1])
            temperature = pick.choice([level] * 12 + [None, math.nan, 95.0, level + 20.0, 25.1])
            rows.append((len(rows), f"d{device % 11}", START + dt.timedelta(seconds=pick.choice([i * 40, i * 40 + 30, 0])),
                         temperature, pick.choice([50.0] * 15 + [None, 101.0]), pick.choice([1000.0] * 15 + [math.nan, 700.0])))
    data = spark.createDataFrame([(*r, None, None, r[2]) for r in rows], READINGS_SCHEMA)
    got = rule_score(data.union(data.limit(100)).repartition(3), minutes * 60_000_000).collect()
    assert len(got) == len(rows) and {r["record_seq"]: r["score"] for r in got} == one_by_one(rows)


def test_no_readings(spark):
    assert rule_score(spark.createDataFrame([], READINGS_SCHEMA)).collect() == []

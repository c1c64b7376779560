"""Merges into the table of current readings."""

import datetime as dt
import itertools
import os

from fleetlake.plans.lake import current_readings, current_readings_table
from fleetlake.session import new_path
from fleetlake.sources.tables import READINGS_SCHEMA, readings

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)


def reading(seq, device, day, temperature, arrived):
    return seq, device, NOON + dt.timedelta(days=day), temperature, 1.0, None, None, None, NOON + dt.timedelta(hours=arrived)


BATCHES = [
    [reading(1, "a", 0, 20.0, 1), reading(2, "a", 1, 21.0, 2), reading(2, "a", 1, 21.0, 2), reading(3, "A", 0, 5.0, 1)],
    [reading(4, "a", 0, None, 30), reading(5, "b", 2, 7.0, 30)],           # a resend without a temperature
    [reading(6, "a", 0, 99.0, 3), reading(7, "b", 2, 8.0, 30)],            # older values, and a tie in arrival
]
WANT = {("a", 0): (4, None), ("a", 1): (2, 21.0), ("A", 0): (3, 5.0), ("b", 2): (7, 8.0)}


def content(table, spark):
    rows = table.read(spark).selectExpr("*", "datediff(timestamp, DATE'2025-01-01') AS day").collect()
    assert len(rows) == len({(r["device_id"], r["day"]) for r in rows})
    return {(r["device_id"], r["day"]): (r["record_seq"], r["temperature"]) for r in rows}


def test_any_order_and_repeats_give_one_table(spark):
    frames = [spark.createDataFrame(b, READINGS_SCHEMA) for b in BATCHES]
    for order in itertools.islice(itertools.permutations(range(3)), 0, 6, 2):
        table = current_readings_table(new_path(spark, "merged"))
        for number in (*order, order[0]):
            table.merge(spark, frames[number])
        assert content(table, spark) == WANT


def test_other_days_stay(spark):
    table = current_readings_table(path := new_path(spark, "merged"))
    table.merge(spark, spark.createDataFrame(BATCHES[0], READINGS_SCHEMA))
    before, files = table.current(spark)[1], {f: os.stat(f).st_mtime_ns for d, _, names in os.walk(path) for f in [os.path.join(d, n) for n in names]}
    assert table.merge(spark, spark.createDataFrame(BATCHES[1], READINGS_SCHEMA)) == {dt.date(2025, 1, 1), dt.date(2025, 1, 3)}
    after = table.current(spark)[1]
    assert after[dt.date(2025, 1, 2)] == before[dt.date(2025, 1, 2)] and after[dt.date(2025, 1, 1)] != before[dt.date(2025, 1, 1)]
    assert all(os.stat(f).st_mtime_ns == when for f, when in files.items())
    assert table.merge(spark, spark.createDataFrame([], READINGS_SCHEMA)) == set() and len(content(table, spark)) == 4


def test_late_rows_leave_large_days_as_they_are(spark):
    table = current_readings_table(path := new_path(spark, "merged"))
    table.merge(spark, spark.createDataFrame([reading(i, f"d{i}", 0, 20.0, 1) for i in range(100)], READINGS_SCHEMA))
    for late in range(5):
        table.merge(spark, spark.createDataFrame([reading(100 + late, f"d{late % 2}", 0, 30.0 + late, 20 + late)], READINGS_SCHEMA))
    assert spark.read.schema(READINGS_SCHEMA).parquet(f"{path}/merge=*/day=*").count() == 105
    found = {r["device_id"]: r["temperature"] for r in table.read(spark).collect()}
    assert found == {f"d{i}": 20.0 for i in range(100)} | {"d0": 34.0, "d1": 33.0}
    table.merge(spark, spark.createDataFrame([reading(200 + i, f"e{i}", 0, 1.0, 30) for i in range(60)], READINGS_SCHEMA))
    assert len(table.current(spark)[1][dt.date(2025, 1, 1)]) == 1 and table.read(spark).count() == 160


def test_all_batches(spark, data_dir):
    rows = readings(spark, f"{data_dir}/sf0.001").filter("ingest_time < '2025-01-08'")
    rows.write.parquet(f"{(base := new_path(spark, 'week'))}/readings.parquet")
    want = {}
    for r in rows.collect():
        key = r["device_id"], r["timestamp"]
        want[key] = max(want.get(key, r), r, key=lambda x: (x["ingest_time"], x["record_seq"]))
    assert sorted(map(str, current_readings(spark, base).collect())) == sorted(map(str, want.values()))

"""Lake tables keep what a job doesn't touch; small readings that the tests make up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import lake
from fleetlake.session import new_path
from fleetlake.sources.sinks import compact, write_partitioned
from fleetlake.sources.tables import READINGS_SCHEMA


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


#: record_seq, device, time, temperature, time of arrival.
ROWS = [
    (1, "a", "1970-01-01 05:00:00", 20.0, "2025-03-01 00:00:00"),
    (2, "a", "2023-12-31 23:59:59", 21.0, "2025-03-01 00:00:00"),
    (3, "a", "2024-01-01 00:00:00", 22.0, "2025-03-01 00:00:00"),
    (4, "a", "2025-03-15 10:00:00", 60.0, "2025-03-15 10:00:01"),
    (5, "a", "2025-03-15 10:00:00", 25.0, "2025-03-15 12:00:00"),  # sent again with another value
    (6, "a", "2025-03-15 10:00:00", 26.0, "2025-03-15 12:00:00"),
    (7, "b", "2025-03-15 10:00:00", None, "2025-03-15 10:00:01"),
    (8, "b", "2025-03-16 00:00:00", 23.0, "2025-03-16 00:00:01"),
    (8, "b", "2025-03-16 00:00:00", 23.0, "2025-03-16 00:00:01"),
]


@pytest.fixture
def readings(spark):
    return spark.createDataFrame([(i, d, at(t), v, 50.0, 1013.0, None, None, at(seen)) for i, d, t, v, seen in ROWS], READINGS_SCHEMA)


@pytest.fixture
def table(spark, readings):
    path = new_path(spark, "lake")
    name = f"lake_{os.path.basename(path)[-12:]}"
    lake.build_processed_table(spark, readings, path, name)
    yield name, path
    spark.sql(f"DROP TABLE {name}")


def records(spark, name):
    return sorted(r["record_seq"] for r in spark.table(name).collect())


def files(path):
    path = path.removeprefix("file:")
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_retention_drops_whole_years_and_deletes_files_only_on_demand(spark, table):
    name, path = table
    before = files(path)
    assert len(before) >= 5
    expired = {(1970, 1, 1, 5, 1), (2023, 12, 31, 23, 1)}
    assert {tuple(r) for r in lake.apply_retention_to(spark, name, "2025-04-01").collect()} == expired
    assert records(spark, name) == list(range(1, 9))
    assert {tuple(r) for r in lake.apply_retention_to(spark, name, "2025-04-01", dry_run=False).collect()} == expired
    assert records(spark, name) == list(range(3, 9)) and files(path) == before
    spark.catalog.recoverPartitions(name)
    assert {tuple(r) for r in lake.apply_retention_to(spark, name, "2025-04-01", dry_run=False, purge=True).collect()} == expired
    assert records(spark, name) == list(range(3, 9))
    assert files(path) == {f: t for f, t in before.items() if "year=1970" not in f and "year=2023" not in f}


def test_files_of_a_table_from_elsewhere_stay(spark, table):
    name, path = table
    before = files(path)
    other = lake.register_table(spark, f"{name}_again", path, lake.PROCESSED_DDL, lake.PARTITIONS)
    with pytest.raises(ValueError):
        lake.apply_retention_to(spark, other, "2025-04-01", dry_run=False, purge=True)
    assert records(spark, other) == list(range(1, 9)) and files(path) == before
    spark.sql(f"DROP TABLE {other}")


def test_one_day_is_replaced_by_its_latest_values(spark, readings, table):
    name, path = table
    before = files(path)
    lake.replace_partition_of(spark, name, readings, "2025-03-15", new_path(spark, "corrected"))
    assert records(spark, name) == [1, 2, 3, 6, 7, 8]
    assert files(path) == before


def test_new_columns_are_null_in_old_files(spark, table):
    name, path = table
    before = files(path)
    lake.evolve_schema_of(spark, name, {"battery_mv": "INT"})
    assert spark.table(name).filter("battery_mv IS NULL").count() == 8 and files(path) == before


def test_refresh_equals_a_whole_build_and_leaves_other_days(spark, readings):
    as_of = at("2025-03-15 12:30:00")
    path = new_path(spark, "summary")
    lake.build_hourly_summary(readings.filter(F.col("ingest_time") < F.lit(at("2025-03-15 11:30:00"))), path)
    before = {f: t for f, t in files(path).items() if "month=3" not in f}
    for _ in range(2):  # a repeat changes nothing
        lake.incremental_refresh_table(readings, path, as_of)
        whole = lake.build_hourly_summary(readings.filter(F.col("ingest_time") <= F.lit(as_of)), new_path(spark, "summary"))
        found, expected = (sorted(map(str, spark.read.parquet(p).select(lake.SUMMARY_COLUMNS).collect())) for p in (path, whole))
        assert found == expected and len(found) == 5
    assert len(before) == 3 and before.items() <= files(path).items()


def test_compaction_keeps_repeats_and_evens_files_out(spark, readings):
    many = readings.crossJoin(spark.range(100)).drop("id").repartition(16)
    compact(many, path := new_path(spark, "compact"), 4)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 900 and len(sizes) <= 4 and max(sizes) <= 2 * sum(sizes) / len(sizes)
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        compact(many, path, 4)


def test_partitioned_files_give_the_rows_back(spark, readings):
    df = readings.withColumn("part", F.col("device_id"))
    write_partitioned(df, path := new_path(spark, "parts"), ["part"])
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, df.collect()))

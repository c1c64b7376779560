"""Lake table jobs: the processed fact table, hourly summaries, refresh, retention,
schema evolution, partition replacement, compaction and format conversion.

Each job writes under a fresh folder of the shared root (or a given path),
registers Parquet tables in the session catalog, and returns the table as it
reads after the change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import as_timestamp, fahrenheit, is_anomaly, to_date, to_datetime, utc_parts
from fleetlake.operators import reports
from fleetlake.session import new_path
from fleetlake.sources.merge import MergedTable
from fleetlake.sources.sinks import compact, convert_format as write_format, write_partitioned
from fleetlake.sources.tables import READINGS_SCHEMA, prepare_readings, readings

PROCESSED_COLUMNS = ["record_seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
                     "temperature_fahrenheit", "anomaly_flag", "year", "month", "day", "hour"]
PARTITIONS = ["year", "month", "day", "hour"]


def processed_rows(r: DataFrame) -> DataFrame:
    """One row per record with Fahrenheit, anomaly flag and UTC partition columns."""
    df = prepare_readings(r, columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    return df.select("record_seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
                     fahrenheit("temperature").alias("temperature_fahrenheit"),
                     is_anomaly().alias("anomaly_flag"),
                     *[c.alias(n) for n, c in utc_parts("timestamp").items()])


def register_table(spark: SparkSession, name: str, path: str, schema_ddl: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """External Parquet table over ``path``; partitions are discovered from the folders."""
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    cols = f"({schema_ddl})" if schema_ddl else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


PROCESSED_DDL = ("record_seq BIGINT, device_id STRING, `timestamp` TIMESTAMP, temperature DOUBLE, humidity DOUBLE, "
                 "pressure DOUBLE, temperature_fahrenheit DOUBLE, anomaly_flag BOOLEAN, year INT, month INT, "
                 "day INT, hour INT")


#: Folders that this run made for tables, by table name: the only ones whose files it may delete.
_MADE: dict[str, str] = {}


def build_processed_table(spark: SparkSession, r: DataFrame, path: str, name: str) -> str:
    """Write the processed fact table partitioned by year/month/day/hour and register it.

    A repeat in the same run writes the folder again and gives the same table.  A folder from
    elsewhere is never written over: that is an error.
    """
    write_partitioned(processed_rows(r), path, PARTITIONS, mode="overwrite" if _MADE.get(name) == path else "errorifexists")
    _MADE[name] = path
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return register_table(spark, name, path, PROCESSED_DDL, PARTITIONS)


def processed_readings_build(spark: SparkSession, base: str, path: str | None = None,
                             name: str | None = None) -> DataFrame:
    path = path or new_path(spark, "processed_readings")
    name = name or _table_name("processed_readings")
    build_processed_table(spark, readings(spark, base), path, name)
    return spark.table(name).select(*PROCESSED_COLUMNS)


SUMMARY_COLUMNS = ["device_id", "hour", "record_count", "avg_temperature", "min_temperature", "max_temperature",
                   "temp_stddev", "avg_humidity", "avg_pressure", "anomaly_count", "year", "month", "day"]


def build_hourly_summary(r: DataFrame, path: str, day=None) -> str:
    """Hourly summary stored by year/month/day; with ``day`` only that day is rebuilt."""
    where = None
    if day is not None:
        d = to_date(day)
        start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        where = (F.col("timestamp") >= as_timestamp(start)) & (
            F.col("timestamp") < as_timestamp(start + dt.timedelta(days=1)))
    summary = reports.hourly_summary(r, where=where)
    write_partitioned(summary, path, ["year", "month", "day"], dynamic=day is not None)
    return path


def hourly_summary_build(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    path = path or new_path(spark, "hourly_summary")
    build_hourly_summary(readings(spark, base), path)
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def incremental_refresh_table(r: DataFrame, path: str, as_of, lookback_hours: float = 1.0) -> str:
    """Recompute only the day partitions touched by rows that arrived in the look-back.

    The touched days are a small table (one row per day) joined by broadcast to
    the readings; the recomputed partitions overwrite dynamically, and every
    other partition keeps its files.
    """
    end = to_datetime(as_of)
    start = end - dt.timedelta(hours=lookback_hours)
    upto = r.filter(F.col("ingest_time") <= as_timestamp(end))
    new = upto.filter(F.col("ingest_time") >= as_timestamp(start))
    touched = new.select(F.to_date("timestamp").alias("_day")).distinct()
    affected = upto.join(F.broadcast(touched), F.to_date(upto["timestamp"]) == touched["_day"], "left_semi")
    summary = reports.hourly_summary(affected)
    write_partitioned(summary, path, ["year", "month", "day"], dynamic=True)
    return path


def incremental_refresh(spark: SparkSession, base: str, as_of="2025-03-15 00:00:00",
                        path: str | None = None) -> DataFrame:
    path = path or new_path(spark, "hourly_summary_incremental")
    r = readings(spark, base)
    end = to_datetime(as_of)
    initial = r.filter(F.col("ingest_time") < as_timestamp(end - dt.timedelta(hours=1)))
    build_hourly_summary(initial, path)
    incremental_refresh_table(r, path, as_of)
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def current_readings_table(path: str) -> MergedTable:
    """One reading per device and time: the one that arrived last, with all its values."""
    return MergedTable(path, READINGS_SCHEMA, ("device_id", "timestamp"), ("ingest_time", "record_seq"), "timestamp")


def current_readings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the readings of each day of arrival into the table of current readings."""
    table = current_readings_table(path or new_path(spark, "current_readings"))
    arrived = readings(spark, base).withColumn("arrived", F.to_date("ingest_time"))
    write_partitioned(arrived, batches := new_path(spark, "arrived_readings"), ["arrived"])
    for (day,) in arrived.select("arrived").distinct().orderBy("arrived").collect():
        table.merge(spark, spark.read.schema(READINGS_SCHEMA).parquet(f"{batches}/arrived={day}"))
    return table.read(spark)


def expired_partitions(spark: SparkSession, table: str, as_of, years: int = 1) -> DataFrame:
    """Partitions of whole calendar years older than ``years`` before ``as_of``, with rows."""
    cutoff = to_datetime(as_of).year - years
    return (spark.table(table).filter(F.col("year") < cutoff)
                 .groupBy(*PARTITIONS).agg(F.count("*").alias("rows")))


def apply_retention_to(spark: SparkSession, table: str, as_of, years: int = 1, dry_run: bool = True,
                       purge: bool = False, report_path: str | None = None) -> DataFrame:
    """Report expired partitions; unless ``dry_run`` drop them (and with ``purge`` delete files).

    The report is written before anything is dropped and read back from there.  Only the
    files of a table that this run built can be deleted; ``purge`` of another one is an error.
    """
    if purge and not dry_run and table not in _MADE:
        raise ValueError(f"{table} wasn't built in this run: drop its partitions without purge")
    report_path = report_path or new_path(spark, "retention_report")
    expired_partitions(spark, table, as_of, years).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    if not dry_run:
        cutoff = to_datetime(as_of).year - years
        # The partition list is catalog metadata (one entry per folder), not table data.
        spec = [r.asDict() for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
        for row in spec:
            parts = dict(p.split("=", 1) for p in row["partition"].split("/"))
            if int(parts["year"]) < cutoff:
                clause = ", ".join(f"{k}={int(v)}" for k, v in parts.items())
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")
        if purge:
            _delete_expired_folders(spark, _MADE[table], cutoff)
        spark.catalog.refreshTable(table)
    return report.select(*PARTITIONS, "rows")


def _delete_expired_folders(spark: SparkSession, made: str, cutoff: int) -> None:
    """Delete the year folders below ``cutoff`` of a table folder that this run made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("year=") and name.split("=")[1].isdigit() and int(name.split("=")[1]) < cutoff:
            fs.delete(status.getPath(), True)


def apply_retention(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the one-year retention on a freshly built processed table."""
    name = _table_name("processed_readings")
    build_processed_table(spark, readings(spark, base), new_path(spark, "processed_readings"), name)
    return apply_retention_to(spark, name, "2025-04-01", years=1, dry_run=True)


def evolve_schema_of(spark: SparkSession, table: str, columns: dict[str, str]) -> None:
    """Add nullable columns to the table definition; no data file is rewritten."""
    cols = ", ".join(f"{k} {v}" for k, v in columns.items())
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(table)


def evolve_schema(spark: SparkSession, base: str, columns: dict[str, str] | None = None) -> DataFrame:
    columns = columns or {"battery_mv": "INT", "firmware_channel": "STRING"}
    name = _table_name("processed_readings")
    build_processed_table(spark, readings(spark, base), new_path(spark, "processed_readings"), name)
    evolve_schema_of(spark, name, columns)
    return spark.table(name).select(*PROCESSED_COLUMNS[:-4], *PARTITIONS, *columns)


def corrected_day(r: DataFrame, day) -> DataFrame:
    """That day's readings reduced to one per device and time: the latest arrival
    (ties: greatest record_seq), processed like the fact table."""
    d = to_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    rows = r.filter((F.col("timestamp") >= as_timestamp(start))
                    & (F.col("timestamp") < as_timestamp(start + dt.timedelta(days=1))))
    w = Window.partitionBy("device_id", "timestamp").orderBy(F.col("ingest_time").desc(), F.col("record_seq").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return processed_rows(latest)


def replace_partition_of(spark: SparkSession, table: str, r: DataFrame, day, path: str) -> None:
    """Write corrected data for ``day`` to ``path`` and repoint only that day's partitions."""
    d = to_date(day)
    write_partitioned(corrected_day(r, d), path, PARTITIONS)
    hours = [row["hour"] for row in spark.read.parquet(path).select("hour").distinct().collect()]
    existing = {int(dict(p.split("=", 1) for p in row["partition"].split("/"))["hour"])
                for row in spark.sql(f"SHOW PARTITIONS {table} PARTITION (year={d.year}, month={d.month}, "
                                     f"day={d.day})").collect()}
    for h in sorted(existing - set(hours)):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (year={d.year}, month={d.month}, day={d.day}, hour={h})")
    for h in hours:
        loc = f"{path}/year={d.year}/month={d.month}/day={d.day}/hour={h}"
        spec = f"year={d.year}, month={d.month}, day={d.day}, hour={h}"
        if h in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{loc}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{loc}'")
    spark.catalog.refreshTable(table)


def replace_partition(spark: SparkSession, base: str, day="2025-03-15") -> DataFrame:
    name = _table_name("processed_readings")
    r = readings(spark, base)
    build_processed_table(spark, r, new_path(spark, "processed_readings"), name)
    replace_partition_of(spark, name, r, day, new_path(spark, "corrected_day"))
    return spark.table(name).select(*PROCESSED_COLUMNS)


def compact_files(spark: SparkSession, base: str, n: int = 200, path: str | None = None) -> DataFrame:
    path = path or new_path(spark, "compacted")
    compact(readings(spark, base), path, n)
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def convert_format(spark: SparkSession, base: str, fmt: str = "orc", codec: str = "lz4",
                   path: str | None = None) -> DataFrame:
    path = path or new_path(spark, f"converted_{fmt}_{codec}")
    write_format(readings(spark, base), path, fmt, codec)
    return spark.read.schema(READINGS_SCHEMA).format(fmt).load(path)

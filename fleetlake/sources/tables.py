"""Readers for the lake's tables.

A table is addressed by its folder (``base``) and name; at small scale it may be
one Parquet file, at large scale a folder of files, and both read the same way.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.columns import nan_to_null
from fleetlake.session import use_utc

MEASURES = ("temperature", "humidity", "pressure")

LOCATION = T.StructType([T.StructField("latitude", T.DoubleType()),
                         T.StructField("longitude", T.DoubleType())])
METADATA = T.StructType([T.StructField("version", T.StringType()),
                         T.StructField("source", T.StringType())])

#: Landed environment readings.
READINGS_SCHEMA = T.StructType([
    T.StructField("record_seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("location", LOCATION),
    T.StructField("metadata", METADATA),
    T.StructField("ingest_time", T.TimestampType()),
])

#: Equipment telemetry messages as collected.
TELEMETRY_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("DeviceId", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("sensor1", "sensor2", "sensor3", "motor1", "motor2", "motor3")],
    T.StructField("isFail", T.BooleanType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table with its stored schema."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(path)


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Landed readings as stored: redeliveries, NaN and all."""
    return read_table(spark, base, "readings")


def once_per_record(df: DataFrame, key: str = "record_seq") -> DataFrame:
    """One row per delivery sequence number.

    Redeliveries are identical rows, so any copy will do; the hash aggregate
    behind ``dropDuplicates`` de-duplicates map-side before its shuffle, and
    the sequence number spreads evenly however skewed the devices are.
    """
    return df.dropDuplicates([key])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals rows out by ``keys`` over all shuffle partitions.

    Adaptive execution would merge these until there is about one for each core, and a task that sorts or
    groups its rows would need more memory the larger the table is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def clean_measures(df: DataFrame, measures=MEASURES) -> DataFrame:
    """NaN measures become null."""
    return df.withColumns({m: nan_to_null(m) for m in measures if m in df.columns})


def prepare_readings(df: DataFrame, where=None, columns=None, dedup: bool = True) -> DataFrame:
    """Readings once per record with NaN as null: the input of most reports.

    Column pruning, NaN cleaning and the row filter all run before the
    de-duplicating shuffle, so only the rows and columns a report needs travel.
    ``where`` may be a Column or a function of the cleaned DataFrame.
    """
    if columns is not None:
        keep = ["record_seq"] + [c for c in columns if c != "record_seq"]
        df = df.select(*keep)
    df = clean_measures(df)
    if where is not None:
        df = df.filter(where(df) if callable(where) else where)
    return once_per_record(df) if dedup else df


def clean_readings(spark: SparkSession, base: str, where=None, columns=None) -> DataFrame:
    """``prepare_readings`` over the readings table under ``base``."""
    return prepare_readings(readings(spark, base), where=where, columns=columns)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files, with the table's stored schema.

    A table folder is streamed as is; a table stored as a single file is
    streamed from its folder with a file-name filter.
    """
    use_utc(spark)
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
    return reader.parquet(path)

"""Writers: partitioned Parquet, format conversion, CSV export, compaction.

Writers never write over their input: callers pass a target path, and the
jobs in ``fleetlake.plans`` take a fresh folder under the session's shared
root for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "errorifexists",
                      compression: str = "snappy", cluster: bool = True, dynamic: bool = False) -> str:
    """Parquet partitioned by ``by``.

    With ``cluster`` the rows are first rebalanced by the partition columns
    (the ``REBALANCE`` hint), so a folder is written by few tasks instead of
    every task; adaptive execution splits a hot value (one domain with a third
    of all rows) over several tasks and merges small ones.  ``dynamic``
    replaces only the partitions present in ``df``, whatever the mode; otherwise
    a target that exists is an error, unless the mode says to replace it whole.
    """
    out = df.hint("rebalance", *by) if (cluster and by) else df
    (out.write.mode("overwrite" if dynamic else mode).option("compression", compression)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*by).parquet(path))
    return path


def read_back(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read written files with the schema they were written with (no type inference of
    partition values)."""
    return spark.read.schema(schema).format(fmt).load(path)


def convert_format(df: DataFrame, path: str, fmt: str = "parquet", codec: str = "snappy") -> str:
    """Rewrite as Parquet or ORC with the given codec, values unchanged."""
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unsupported format {fmt}")
    df.write.mode("errorifexists").format(fmt).option("compression", codec).save(path)
    return path


def export_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """CSV with or without a header line (training vs scoring input)."""
    df.write.mode("errorifexists").option("header", header).csv(path)
    return path


def compact(df: DataFrame, path: str, n: int = 200) -> str:
    """Rewrite into at most ``n`` files of even size at a new path.

    ``repartition(n)`` is a round-robin shuffle, so files differ by at most
    one row per input partition; empty partitions write no file.
    """
    df.repartition(n).write.mode("errorifexists").parquet(path)
    return path

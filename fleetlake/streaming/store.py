"""State of streaming jobs, kept as tables in the shared folder.

A job that must give the same result however its input is cut into files and restarts can't
forget what it has read, and executors can't hold all of it.  So each micro-batch adds the rows
it brought to a table under its own number, and reads back only the days that it needs.  A batch
that is repeated after a failure overwrites its own part and doesn't see it as earlier input.

Results are versioned in the same way: rows that a later batch changes are written again, and
``latest`` gives the last version of each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import path_exists


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with a folder for each batch number and, in it, for each ``day``.

    Tables that are only read as a whole need no days (``by_day`` is false), which saves the shuffle by day.
    """

    path: str
    schema: T.StructType
    by_day: bool = True

    def write(self, rows: DataFrame, batch: int) -> None:
        path = f"{self.path}/batch={batch}"
        if not self.by_day:
            rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
            return
        rows = rows.select(*self.schema.names, "day").hint("rebalance", "day")
        rows.write.mode("overwrite").partitionBy("day").parquet(path)

    def read(self, spark: SparkSession, upto: int | None = None, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Rows with their ``batch`` and ``day``; only of batches up to ``upto`` and of the given days."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), *[T.StructField("day", T.DateType())] * self.by_day])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(self.path)
        if upto is not None:
            rows = rows.filter(F.col("batch") <= upto)
        return rows if days is None else rows.filter(F.col("day").isin(sorted(set(days))))


def days_in(rows: DataFrame, before: int = 0, after: int = 0) -> set[dt.date]:
    """The days that rows fall on, with so many days before and after each."""
    found = [r[0] for r in rows.select("day").distinct().collect() if r[0] is not None]
    return {day + dt.timedelta(days=k) for day in found for k in range(-before, after + 1)}


def latest(rows: DataFrame, *keys: str) -> DataFrame:
    """Of each key the row that the last batch wrote."""
    order = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_place", F.row_number().over(order)).filter("_place = 1").drop("_place")


def newest_results(spark: SparkSession, table: BatchTable, key: str = "record_seq") -> DataFrame:
    """The last version of each row.  A batch writes a row once, so a single batch needs no comparing."""
    rows = table.read(spark)
    several = rows.select("batch").distinct().count() > 1
    return (latest(rows, key) if several else rows).select(*table.schema.names)


def add_new(spark: SparkSession, table: BatchTable, rows: DataFrame, batch: int, time: str, key: str = "record_seq") -> DataFrame:
    """Stores the rows whose ``key`` no earlier batch has, once each, and returns them.

    Copies of a row have the same ``time``, so only the days of this batch are looked through.
    """
    rows = rows.withColumn("day", F.to_date(time))
    seen = table.read(spark, batch - 1, days_in(rows)).select(key)
    table.write(rows.dropDuplicates([key]).join(seen, key, "left_anti"), batch)
    return table.read(spark, batch).filter(F.col("batch") == batch)


def drain(stream: DataFrame, out: str, each: Callable[[DataFrame, int], None]) -> None:
    """Hands all input there is to ``each`` in micro-batches; the checkpoint lies under ``out``."""
    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()

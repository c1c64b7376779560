"""A stored table that batches are merged into by key.

The table keeps parts, one folder for each day and merge that changed it, and after each merge a list
of the parts that are current.  A merge reads and writes only days that its batch has rows for: it adds
a part to a day, or puts the day together with it once the added parts have grown to half of the largest.
So a few late rows don't have a large day written again, and every row is written only a few times.
Readers see either all of a merge or nothing of it, and one that fails half-way leaves no trace in the
list.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder and number of rows of each part of a day.
Parts = tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class MergedTable:
    """One row for each combination of ``keys``: the one whose ``newest`` columns are greatest.

    So the order of merges doesn't matter, and merging a batch twice changes nothing.  Rows lie by the
    UTC day of ``time``, which is one of the keys.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    newest: tuple[str, ...]
    time: str

    def current(self, spark: SparkSession) -> tuple[int, dict[dt.date, Parts]]:
        """The number of merges so far, and the current parts of each day."""
        fs, folder = self.lists(spark)
        names = [file.getPath().getName() for file in fs.listStatus(folder)] if fs.exists(folder) else []
        if not (done := [name for name in names if name.endswith(".json")]):
            return 0, {}
        stream = fs.open(self.lists(spark, max(done))[1])
        try:
            listed = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return len(done), {day and dt.date.fromisoformat(day): tuple(map(tuple, parts)) for day, parts in listed}

    def lists(self, spark: SparkSession, *name: str) -> tuple[JavaObject, JavaObject]:
        """The file system, and the path of the folder of lists or of one in it."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, "lists", *name]))
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def publish(self, spark: SparkSession, number: int, days: dict[dt.date, Parts]) -> None:
        """Makes these parts the current ones; the list appears under its name when it is complete."""
        fs, begun = self.lists(spark, f"{uuid.uuid4().hex}.begun")
        stream = fs.create(begun, False)
        stream.write(bytearray(json.dumps([(day and day.isoformat(), parts) for day, parts in days.items()]).encode()))
        stream.close()
        if not fs.rename(begun, self.lists(spark, f"{number:09d}.json")[1]):
            raise OSError(f"can't write list {number} of {self.path}")

    def read(self, spark: SparkSession, days: Collection[dt.date] | None = None) -> DataFrame:
        """The table's rows, or only those of some days."""
        found = [parts for day, parts in self.current(spark)[1].items() if days is None or day in days]
        whole = self.read_parts(spark, [parts for parts in found if len(parts) == 1])
        return whole.unionByName(self.newest_rows(self.read_parts(spark, [parts for parts in found if len(parts) > 1])))

    def read_parts(self, spark: SparkSession, days: Iterable[Parts]) -> DataFrame:
        folders = [f"{self.path}/{folder}" for parts in days for folder, _ in parts]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def newest_rows(self, rows: DataFrame, *also: str) -> DataFrame:
        row = F.max_by(F.struct(*self.schema.names), F.struct(*self.newest)).alias("row")
        return rows.groupBy(*also, *self.keys).agg(row).select("row.*", *also)

    def merge(self, spark: SparkSession, batch: DataFrame) -> set[dt.date]:
        """Merges the rows in and returns the days that they belong to."""
        new = dict(map(tuple, batch.groupBy(F.to_date(self.time)).count().collect()))
        number, days = self.current(spark)
        together = {day for day, rows in new.items() if day in days and outgrown([*(n for _, n in days[day]), rows])}
        rows = batch.select(*self.schema.names)
        if together:
            rows = self.read_parts(spark, [days[day] for day in together]).unionByName(rows)
        name = uuid.uuid4().hex[:12]
        # Dealt out by day, also when there are few rows: opening the files of many days takes longer than writing them.
        dealt = rows.withColumn("day", F.to_date(self.time)).repartition(spark.sparkContext.defaultParallelism, "day")
        self.newest_rows(dealt, "day").write.partitionBy("day").parquet(f"{self.path}/merge={name}")
        for day, count in new.items():
            before = days.get(day, ())
            folder = f"merge={name}/day={day or '__HIVE_DEFAULT_PARTITION__'}"
            days[day] = ((folder, count + sum(n for _, n in before)),) if day in together else (*before, (folder, count))
        self.publish(spark, number + 1, days)
        return set(new)


def outgrown(rows: list[int]) -> bool:
    """Whether the smaller parts of a day hold at least half as many rows as the largest."""
    return 3 * max(rows) <= 2 * sum(rows)

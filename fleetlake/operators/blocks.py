"""Per-device windows over blocks of a device's history instead of all of it.

A busy device can hold a third of all rows.  Its history is cut into blocks, and each
block also gets the rows before it that its first windows reach back to, so any number
of tasks can share one device and every row still sees its whole window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ORDER = ["timestamp", "record_seq"]
MINUTE = 60_000_000
DAY = 1440 * MINUTE


def day_of(micros: Column) -> Column:
    """The number of the UTC day that a time in microseconds falls on."""
    return F.floor(micros / DAY)


def time_blocks(df: DataFrame, back: int, length: int = DAY) -> DataFrame:
    """Adds ``_block``, a stretch of ``length`` microseconds, and ``_own``.

    Rows of a block's last ``back`` microseconds also come as copies (``_own`` is false)
    in the next block.  ``back`` is at most ``length``.
    """
    t = F.unix_micros("timestamp")
    block = F.floor(t / length)
    both = F.pmod(t, F.lit(length)) >= length - back
    df = df.withColumn("_block", F.explode(F.when(both, F.array(block, block + 1)).otherwise(F.array(block))))
    return df.withColumn("_own", F.col("_block").eqNullSafe(block))


def with_row_windows(df: DataFrame, before: int, columns: Callable[[WindowSpec], dict[str, Column]],
                     rows: int = 50_000) -> DataFrame:
    """Adds ``columns(window)``, where the window holds a row's device in time order.

    Frames may reach ``before`` rows back.  Rows are numbered per device, from row numbers
    within each day and the counts of the days before, and cut into blocks of ``rows`` rows.
    Rows that have their ``_day`` already may be dealt out by it, which saves a shuffle.
    """
    df = df if "_day" in df.columns else df.withColumn("_day", day_of(F.unix_micros("timestamp")))
    earlier = Window.partitionBy("_of").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(F.col("device_id").alias("_of"), F.col("_day").alias("_on")).count().select(
        "_of", "_on", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    numbered = df.withColumn("_row", F.row_number().over(Window.partitionBy("device_id", "_day").orderBy(*ORDER)) - 1)
    numbered = numbered.join(counts, F.col("device_id").eqNullSafe(F.col("_of")) & F.col("_day").eqNullSafe(F.col("_on")))
    row = F.col("_row") + F.col("_earlier")
    block = F.floor(row / rows)
    both = row % rows >= rows - before
    blocks = numbered.select(*df.columns, block.alias("_home"), F.explode(
        F.when(both, F.array(block, block + 1)).otherwise(F.array(block))).alias("_block"))
    done = blocks.withColumns(columns(Window.partitionBy("device_id", "_block").orderBy(*ORDER)))
    return done.filter(F.col("_block") == F.col("_home")).drop("_day", "_home", "_block")

"""Statistics of sliding time windows, with the work on one device spread over many tasks.

A device's history is cut into blocks, each with the rows before it that its first windows reach
back to.  In a block every window is a stretch of rows, so its mean and deviation come from
running sums around the block's own mean, and its extremes from those of two overlapping stretches whose
length is a power of two.  The work grows with the rows, not with the length of the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.columns import nan_to_null
from fleetlake.operators.blocks import DAY, MINUTE, time_blocks
from fleetlake.session import ship_package

STATISTICS = ("mean", "std", "min", "max")


def window_starts(t: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every row the first row of its window (t - length, t] and the one after its last; ``t`` ascends."""
    return np.searchsorted(t, t - length, "right"), np.searchsorted(t, t, "right")


def moments(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sample deviation of the known values of each window."""
    known = ~np.isnan(x)
    centre = x[known].mean() if known.any() else 0.0
    values = np.where(known, x - centre, 0.0)

    def total(of: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(of, dtype=np.longdouble)])
        return running[end] - running[start]

    n = total(known)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = total(values) / n
        deviation = np.sqrt(np.maximum(total(values**2) - n * mean**2, 0) / (n - 1))
    return n.astype(np.int64), (mean + centre).astype(float), deviation.astype(float)


def lowest(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The lowest value of each window; infinite values count as missing ones."""
    result, width, level = np.full(len(x), np.inf), 1, x
    size = end - start
    while width <= size.max(initial=0):
        rows = np.flatnonzero((size >= width) & (size < 2 * width))
        result[rows] = np.minimum(level[start[rows]], level[end[rows] - width])
        level = np.minimum(level[:-width], level[width:]) if len(level) > width else level[:0]
        width *= 2
    return result


def window_statistics(t: np.ndarray, values: list[np.ndarray], length: int) -> list[pa.Array]:
    """The rows in each row's window, and for each of ``values`` the ``STATISTICS`` of its known ones."""
    start, end = window_starts(t, length)
    columns = [pa.array(end - start)]
    for x in values:
        n, mean, deviation = moments(x, start, end)
        low = lowest(np.where(np.isnan(x), np.inf, x), start, end)
        high = -lowest(np.where(np.isnan(x), np.inf, -x), start, end)
        columns += [pa.array(mean, mask=n == 0), pa.array(deviation, mask=n < 2), pa.array(low, mask=n == 0), pa.array(high, mask=n == 0)]
    return columns


def rolling_hour(samples: DataFrame, measures: tuple[str, ...] = ("motor1", "motor2", "motor3"), length: int = 60 * MINUTE,
                 block: int = DAY // 4) -> DataFrame:
    """Each sample with the number of its device's samples in the hour up to it, and statistics of their measures.

    ``samples`` holds ``sample_seq`` (repeats are copies), ``device_id``, ``sampled_at`` and the measures.
    """
    ship_package(samples.sparkSession)
    once = samples.select("sample_seq", "device_id", F.col("sampled_at").alias("timestamp"), *[nan_to_null(m).alias(m) for m in measures])
    rows = time_blocks(once.dropDuplicates(["sample_seq"]), length, block).withColumn("_t", F.unix_micros("timestamp"))
    names = ["samples_1h", *[f"{m}_{s}_1h" for m in measures for s in STATISTICS]]
    schema = T.StructType([T.StructField("sample_seq", T.LongType()), T.StructField("device_id", T.StringType()),
                           T.StructField("sampled_at", T.TimestampType()), T.StructField(names[0], T.LongType()),
                           *[T.StructField(n, T.DoubleType()) for n in names[1:]]])

    def finish(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Statistics of whole blocks."""
        device = rows["device_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        at = rows["_block"].to_numpy()
        cuts = np.flatnonzero(np.append(True, (device[1:] != device[:-1]) | (at[1:] != at[:-1])))
        t, values = rows["_t"].to_numpy(), [rows[m].to_numpy().astype(float) for m in measures]
        found = [window_statistics(t[a:b], [x[a:b] for x in values], length) for a, b in zip(cuts, [*cuts[1:], len(t)])]
        columns = [pa.chunked_array(parts) for parts in zip(*found)]
        out = pa.table([rows["sample_seq"], rows["device_id"], rows["timestamp"], *columns], schema.names)
        yield from out.filter(rows["_own"]).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the block that may go on in the next batch
        for batch in filter(len, batches):
            keys = [(b["device_id"][-1], b["_block"][-1]) for b in held[-1:]]
            last = batch["device_id"][-1], batch["_block"][-1]
            if keys and keys[0] == last and keys[0] == (batch["device_id"][0], batch["_block"][0]):
                held.append(batch)
                continue
            same = pa.compute.and_(pa.compute.equal(batch["device_id"], last[0]), pa.compute.equal(batch["_block"], last[1]))
            cut = len(batch) - int(pa.compute.sum(same).as_py())
            done = [*held, batch.slice(0, cut)]
            if sum(map(len, done)):
                yield from finish(pa.Table.from_batches(done))
            held = [batch.slice(cut)]
        if held:
            yield from finish(pa.Table.from_batches(held))

    dealt = rows.repartition("device_id", "_block").sortWithinPartitions("device_id", "_block", "_t")
    return dealt.mapInArrow(run, schema)

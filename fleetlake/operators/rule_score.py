"""The edge rule score: impossible values, and jumps from the last accepted temperature.

Whether a reading is a jump depends on all readings of its device before it, yet a device may
hold a third of all rows.  So a device's history is cut into blocks of time that are worked on
side by side:

1. Each block is summed up: which temperature is accepted last, for any that was accepted before
   the block.  Readings that follow each other without a jump form a run, and a run takes in any
   temperature within the limit of its range, so a block comes down to a few ranges.
2. The summaries of a device are chained, which gives the accepted temperature at each block's start.
3. Each block is scored from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isnan, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.blocks import MINUTE
from fleetlake.session import ship_package
from fleetlake.sources.tables import prepare_readings

LIMITS = {"temperature": (-40.0, 80.0), "humidity": (0.0, 100.0), "pressure": (800.0, 1200.0)}
#: What a missing value counts as.
DEFAULTS = {"temperature": 20.0, "humidity": 50.0, "pressure": 1013.0}
JUMP_LIMIT = 20.0
RULE_SCORE_SCHEMA = T.StructType([
    T.StructField("record_seq", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("score", T.DoubleType())])
SUMMARY = "device_id string, block long, lows array<double>, highs array<double>, results array<double>, fresh double"
#: Six hours of a device make a block.
BLOCK = 360 * MINUTE


def accepts(before: float, low: float, high: float) -> bool:
    """Whether a run of temperatures from ``low`` to ``high`` has one near the accepted one; NaN stands for none."""
    return isnan(before) or max(low - before, before - high) <= JUMP_LIMIT


class Runs:
    """The possible readings of a batch in runs: consecutive ones of a block without a jump between them.

    A reading without a temperature is a run of its own, since there is nothing to jump from after it.
    """

    def __init__(self, batch: pa.Table, cuts: np.ndarray):
        values, possible = {}, np.ones(len(batch), bool)
        for name, (low, high) in LIMITS.items():
            found = batch[name].to_numpy().astype(float)
            values[name] = np.where(np.isnan(found), DEFAULTS[name], found)
            possible &= (values[name] >= low) & (values[name] <= high)
            if name == "temperature":
                missing = np.isnan(found)
        block = np.zeros(len(batch), np.int64)
        block[cuts[1:]] = 1
        self.rows = np.flatnonzero(possible)
        self.x, missing, block = values["temperature"][self.rows], missing[self.rows], np.cumsum(block)[self.rows]
        begins = np.ones(len(self.rows), bool)
        begins[1:] = (block[1:] != block[:-1]) | missing[1:] | missing[:-1] | (np.abs(np.diff(self.x)) > JUMP_LIMIT)
        self.first = np.flatnonzero(begins)
        self.end = np.append(self.first[1:], len(self.rows))
        self.block = block[self.first].tolist()
        some = len(self.first) > 0
        self.low = np.minimum.reduceat(self.x, self.first).tolist() if some else []
        self.high = np.maximum.reduceat(self.x, self.first).tolist() if some else []
        self.last = np.where(missing[self.first], nan, self.x[self.end - 1]).tolist() if some else []


class Summary:
    """What a block does to the accepted temperature before it.

    The first of ``ranges`` (low, high, result) that accepts it gives the one after the block; if none
    does it stays.  ``fresh`` is the result if there is none before the block.
    """

    def __init__(self) -> None:
        self.ranges: list[tuple[float, float, float]] = []
        self.fresh = nan

    def add(self, low: float, high: float, last: float) -> None:
        self.fresh = last if accepts(self.fresh, low, high) else self.fresh
        self.ranges = [(a, b, last if accepts(result, low, high) else result) for a, b, result in self.ranges]
        if self.ranges:
            a, b, result = self.ranges[-1]
            if (result == last or isnan(result) and isnan(last)) and max(low - b, a - high) <= JUMP_LIMIT:
                self.ranges[-1] = min(a, low), max(b, high), last
                return
        if not any(a <= low and high <= b for a, b, _ in self.ranges):
            self.ranges.append((low, high, last))


def after(before: float, lows: list[float], highs: list[float], results: list[float], fresh: float) -> float:
    """The accepted temperature after a block, from its summary."""
    if isnan(before):
        return fresh
    return next((result for low, high, result in zip(lows, highs, results) if accepts(before, low, high)), before)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, list[tuple]]]:
    """Each batch with where its blocks begin, and which device and block each of them is."""
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([batch])
            device = rows["device_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            block = rows["block"].fill_null(0).to_numpy()
            cuts = np.flatnonzero(np.append(True, (device[1:] != device[:-1]) | (block[1:] != block[:-1])))
            yield rows, cuts, list(zip(rows["device_id"].take(cuts).to_pylist(), rows["block"].take(cuts).to_pylist()))


def summarise(blocks: DataFrame) -> DataFrame:
    """One ``Summary`` for each ``device_id`` and ``block`` of readings."""
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    types = [pa.string(), pa.int64(), *[pa.list_(pa.float64())] * 3, pa.float64()]

    def batch_of(done: list[tuple[tuple, Summary]]) -> pa.RecordBatch:
        columns = [[key[0] for key, _ in done], [key[1] for key, _ in done],
                   *[[[r[i] for r in s.ranges] for _, s in done] for i in range(3)], [s.fresh for _, s in done]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, summary = None, Summary()  # a block may go on in the next batch
        for rows, cuts, keys in parts(batches):
            runs, done, at = Runs(rows, cuts), [], 0
            for number, key in enumerate(keys):
                if key != open_key:
                    if open_key is not None:
                        done.append((open_key, summary))
                    open_key, summary = key, Summary()
                while at < len(runs.block) and runs.block[at] == number:
                    summary.add(runs.low[at], runs.high[at], runs.last[at])
                    at += 1
            yield batch_of(done)
        if open_key is not None:
            yield batch_of([(open_key, summary)])

    dealt = blocks.repartition("device_id", "block").sortWithinPartitions("device_id", "block", "timestamp", "record_seq")
    return dealt.select("device_id", "block", *LIMITS).mapInArrow(run, SUMMARY)


def chain(summaries: DataFrame) -> DataFrame:
    """``device_id``, ``block`` and ``accepted``, the accepted temperature at the block's start (NaN for none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        device, accepted = None, nan
        for batch in batches:
            starts = []
            for of, *summary in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))):
                accepted = accepted if of == device else nan
                starts.append(accepted)
                device, accepted = of, after(accepted, *summary)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(starts, pa.float64())], ["device_id", "block", "accepted"])

    ordered = summaries.repartition("device_id").sortWithinPartitions("device_id", "block")
    return ordered.mapInArrow(run, "device_id string, block long, accepted double")


def score_blocks(blocks: DataFrame, starts: DataFrame, measures: tuple[str, ...] = ()) -> DataFrame:
    """Scores of the readings in ``blocks``, once per record, with the given measures.

    Each block's row of ``starts`` comes first in its task.  Copies of a reading follow each other and
    get the same score, since a reading that was accepted or not is so again right after.
    """
    schema = T.StructType([*RULE_SCORE_SCHEMA, *[T.StructField(m, T.DoubleType()) for m in measures]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, accepted, newest = None, nan, None
        for rows, cuts, keys in parts(batches):
            starting = rows["starting"].to_numpy()
            given = rows["accepted"].to_numpy().astype(float)
            real = rows.filter(~starting) if (marks := starting.any()) else rows
            # Rows that only carry a start have impossible values, so no run holds them.
            runs, at = Runs(rows, cuts), 0
            score = np.ones(len(rows))
            score[runs.rows] = 0.8
            for number, key in enumerate(keys):
                if key != open_key:
                    open_key, accepted = key, float(given[cuts[number]])
                while at < len(runs.block) and runs.block[at] == number:
                    if accepts(accepted, runs.low[at], runs.high[at]):
                        first, end = runs.first[at], runs.end[at]
                        if not isnan(accepted) and abs(runs.x[first] - accepted) > JUMP_LIMIT:
                            first += np.argmax(np.abs(runs.x[first:end] - accepted) <= JUMP_LIMIT)
                        score[runs.rows[first:end]] = 0.0
                        accepted = runs.last[at]
                    at += 1
            out = real.select(["record_seq", "device_id", "timestamp"]).append_column("score", pa.array(score[~starting] if marks else score))
            for name in measures:
                out = out.append_column(name, real[name])
            if len(out):
                record = out["record_seq"].fill_null(-1).to_numpy()
                first = np.append(record[0] != newest, record[1:] != record[:-1])
                newest = record[-1]
                yield from (out if first.all() else out.filter(first)).combine_chunks().to_batches()

    impossible = F.lit(LIMITS["temperature"][0] - 1).alias("temperature")
    nothing = [F.lit(None).cast("double").alias(name) for name in ("humidity", "pressure")]
    readings = blocks.select("device_id", "block", "timestamp", "record_seq", *LIMITS,
                             F.lit(None).cast("double").alias("accepted"), F.lit(False).alias("starting"))
    marks = starts.select("device_id", "block", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("long").alias("record_seq"),
                          impossible, *nothing, "accepted", F.lit(True).alias("starting"))
    dealt = readings.union(marks).repartition("device_id", "block")
    ordered = dealt.sortWithinPartitions("device_id", "block", F.desc("starting"), "timestamp", "record_seq")
    return ordered.mapInArrow(run, schema)


def in_blocks(readings: DataFrame, length: int = BLOCK) -> DataFrame:
    """Adds ``block``, the stretch of ``length`` microseconds that a reading's time falls in."""
    return readings.withColumn("block", F.floor(F.unix_micros("timestamp") / length))


def rule_score(readings: DataFrame, length: int = BLOCK, measures: tuple[str, ...] = ()) -> DataFrame:
    """Sequential edge rule score per reading, in order of time and then ``record_seq`` on each device.

    1.0 for an impossible value; 0.8 for a jump over the limit from the last accepted temperature; else
    0.0, and the reading becomes the accepted one.  Missing values take their defaults, but an accepted
    reading without a temperature has none to jump from.  ``measures`` come along with NaN as null.

    Redeliveries need no shuffle of their own: they don't change a summary, and scoring leaves them out.
    """
    ship_package(readings.sparkSession)
    blocks = in_blocks(prepare_readings(readings, columns=["device_id", "timestamp", *LIMITS], dedup=False), length)
    return score_blocks(blocks, chain(summarise(blocks)), measures)

"""Probabilities of (context, next byte) pairs under a trie that grows with the corpus.

A pair's probability depends on pairs whose contexts have the same end.  So pairs are
dealt into buckets by the last bytes of their context, as many as ``SHARED``, and each
bucket holds all longer contexts that its pairs need.  Shorter ones are known to every
task; there are no more of them than bytes allow, whatever the size of the corpus.

Each slice of documents gives one row for each bucket, with its distinct pairs packed
in order, and gets their costs back in the same order.  A bucket's rows are shared out
by slice, so no task gets those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import ppm
from fleetlake.session import new_path

#: Bytes at the end of a context that decide which bucket its pairs are in.
SHARED = 3
#: Text bytes that a bucket stands for in a large corpus, and the bits of the least number of buckets.
BUCKET_BYTES = 32 << 20
LEAST_BITS = 10
#: Slices whose pairs of one bucket a task handles at a time.
SLICES = 1024
#: Pairs that are held before those that repeat are added up.
PAIRS = 1 << 22
COUNTS = "bucket int, grams binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2^64, byte plane by byte plane, which compresses well."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def bucket_bits(text_bytes: int) -> int:
    """As many bits as bucket numbers need, so that a bucket's distinct pairs or words fit into a task."""
    return max(LEAST_BITS, (text_bytes // BUCKET_BYTES).bit_length())


def shares_of(slices: int) -> int:
    """Into how many shares the rows of a bucket are split."""
    return 1 + slices // SLICES


def by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that brings the rows of a bucket together; for each bucket its number, start and stop there."""
    order = np.argsort(buckets, kind="stable")
    numbers, starts = np.unique(buckets[order], return_index=True)
    return order, list(zip(numbers.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]))


def bucket_numbers(grams: np.ndarray, bits: int) -> np.ndarray:
    end = grams >> np.uint64(8) & np.uint64((1 << 8 * SHARED) - 1)
    return (end * np.uint64(0x9E3779B1) >> np.uint64(32 - bits) & np.uint64((1 << bits) - 1)).astype(np.uint16 if bits <= 16 else np.uint32)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bucket's distinct pairs with their numbers, from any number of rows."""
    grams, counts, held, distinct = [], [], 0, 0
    for batch in batches:
        for own, numbers in zip(batch.column("grams").to_pylist(), batch.column("counts").to_pylist()):
            grams.append(unpack(own))
            counts.append(unpack(numbers))
            held += len(grams[-1])
            if held > PAIRS + 2 * distinct:
                names, sums = ppm.count(np.concatenate(grams), np.concatenate(counts))
                grams, counts, held, distinct = [names], [sums], len(names), len(names)
        number = batch.column("bucket")[0].as_py()
    names, sums = ppm.count(np.concatenate(grams), np.concatenate(counts))
    yield pa.RecordBatch.from_pydict({"bucket": pa.array([number], pa.int32()), "grams": [pack(names)], "counts": [pack(sums)]})


def _short_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often pairs with contexts shorter than ``SHARED`` occur in each bucket."""
    for batch in batches:
        for own, numbers in zip(batch.column("grams").to_pylist(), batch.column("counts").to_pylist()):
            names, sums = ppm.count(unpack(own) & ppm.mask(SHARED - 1), unpack(numbers))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(sums)], ["gram", "n"])


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The costs of each slice's pairs of one bucket."""
    names, costs = unpack(known["grams"][0].as_py()), np.frombuffer(known["costs"][0].as_py(), np.float32)
    found = [costs[np.searchsorted(names, unpack(own))].tobytes() for own in asked["grams"].to_pylist()]
    return pa.table({"slice": asked["slice"], "grams": asked["grams"], "costs": pa.array(found, pa.binary())})


def pair_costs(pairs: DataFrame, slices: int) -> DataFrame:
    """``slice``, ``grams`` and ``costs``: the log10 probabilities of the pairs, as 32-bit floats in their order.

    ``pairs`` has ``slice``, ``bucket`` and packed ``grams`` and ``counts``; ``slices`` is how many slices there are.
    Pairs that no training text has are given with a count of zero.
    """
    spark = pairs.sparkSession
    shares = shares_of(slices)
    shared_out = pairs.withColumn("share", F.pmod(F.xxhash64("slice"), F.lit(shares)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_up(batches)

    some = shared_out.groupBy("bucket", "share").applyInArrow(add_up, COUNTS)
    some.groupBy("bucket").applyInArrow(add_up, COUNTS).write.parquet(path := new_path(spark, "pairs"))
    counted = spark.read.parquet(path)
    short = (counted.mapInArrow(lambda batches: _short_pairs(batches), "gram long, n long").filter("n > 0")
             .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    levels = ppm.count_levels(short["gram"].to_numpy().astype(np.uint64), short["n"].to_numpy(), 0, SHARED - 1)
    shorter = spark.sparkContext.broadcast(ppm.ContextModel(levels).levels)

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, own, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                names, counts = unpack(own), unpack(numbers)
                seen = counts > 0
                model = ppm.ContextModel(ppm.count_levels(names[seen], counts[seen], SHARED, ppm.ORDER), shorter.value)
                costs = model.costs(names).astype(np.float32).tobytes()
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "grams": [own], "costs": [costs]})

    known = (counted.select("bucket", "grams", "counts").mapInArrow(work_out, "bucket int, grams binary, costs binary")
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))))
    return (shared_out.drop("counts").groupBy("bucket", "share").cogroup(known.groupBy("bucket", "share"))
            .applyInArrow(lambda asked, costs: _answer(asked, costs), "slice long, grams binary, costs binary"))

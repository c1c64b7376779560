"""How often words occur in a whole corpus, for slices of documents that ask for theirs.

The number of distinct words grows with the corpus, so words are dealt into buckets by
their hash.  Each slice gives one row for each bucket, with its distinct words packed,
and gets their totals back in the same order.  A bucket's rows are shared out by slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.context_pairs import pack, shares_of, unpack
from fleetlake.session import new_path

#: Stands between packed words, which have no white space in them but for the end mark.
GAP = b" "
TOTALS = "word_bucket int, words binary, counts binary"


def bucket_numbers(words: list[bytes], bits: int) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words)) & np.uint32((1 << bits) - 1)


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(GAP.join(words), 1)


def unpack_words(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(GAP)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bucket's distinct words with their totals, from any number of rows."""
    totals: dict[bytes, int] = {}
    for batch in batches:
        for words, counts in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist()):
            for word, n in zip(unpack_words(words), unpack(counts).tolist()):
                totals[word] = totals.get(word, 0) + n
        number = batch.column("word_bucket")[0].as_py()
    yield pa.RecordBatch.from_pydict({
        "word_bucket": pa.array([number], pa.int32()), "words": [pack_words(list(totals))],
        "counts": [pack(np.fromiter(totals.values(), np.int64, len(totals)))]})


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The totals of each slice's words of one bucket."""
    totals = dict(zip(unpack_words(known["words"][0].as_py()), unpack(known["counts"][0].as_py()).tolist()))
    found = []
    for packed in asked["words"].to_pylist():
        words = unpack_words(packed)
        found.append(pack(np.fromiter(map(totals.__getitem__, words), np.int64, len(words))))
    return pa.table({"slice": asked["slice"], "word_bucket": asked["word_bucket"], "totals": pa.array(found, pa.binary())})


def word_totals(words: DataFrame, slices: int) -> tuple[DataFrame, int, int]:
    """``slice``, ``word_bucket`` and ``totals`` in the order of the words; all occurrences; distinct words that occur.

    ``words`` has ``slice``, ``word_bucket``, ``words`` and ``counts``, which may be zero; ``slices`` is how many slices there are.
    """
    spark = words.sparkSession
    shares = shares_of(slices)
    shared_out = words.withColumn("share", F.pmod(F.xxhash64("slice"), F.lit(shares)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_up(batches)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [unpack(c) for c in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_pydict({"n": [int(c.sum()) for c in counts], "kinds": [int(np.count_nonzero(c)) for c in counts]})

    some = shared_out.groupBy("word_bucket", "share").applyInArrow(add_up, TOTALS)
    some.groupBy("word_bucket").applyInArrow(add_up, TOTALS).write.parquet(path := new_path(spark, "words"))
    counted = spark.read.parquet(path)
    n, kinds = counted.select("counts").mapInArrow(sizes, "n long, kinds long").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    known = counted.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    found = (shared_out.drop("counts").groupBy("word_bucket", "share").cogroup(known.groupBy("word_bucket", "share"))
             .applyInArrow(lambda asked, totals: _answer(asked, totals), "slice long, word_bucket int, totals binary"))
    return found, n, kinds

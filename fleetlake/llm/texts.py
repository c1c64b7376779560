"""Texts as the operators of this package see them inside Spark tasks.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D),
which is what ``bytes.split()`` yields.  Texts travel as UTF-8 bytes, so they are
never decoded unless an operator needs characters.  A null text is an empty one.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text bytes that a task turns into Python objects at a time.
SLICE_BYTES = 8 << 20


def release_memory() -> None:
    """Returns memory that earlier tasks of this worker have freed to the system, where it can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Arrow batches cut into pieces of about ``most`` bytes of text, each with its texts."""
    release_memory()
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        start = size = 0
        for row, length in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
            size += length
            if size >= most or row + 1 == len(batch):
                part = texts.slice(start, row + 1 - start).to_pylist()
                yield batch.slice(start, row + 1 - start), [t or b"" for t in part]
                start, size = row + 1, 0


class WordMemo(dict):
    """Values of words, worked out for all new words of a slice at once and kept while they fit.

    ``evaluate`` maps a list of distinct words to their values.  Beyond ``limit`` words only
    those of the current slice stay, so memory is bounded however many words a corpus has.
    """

    def __init__(self, evaluate: Callable[[list[bytes]], Iterable], limit: int = 500_000):
        super().__init__()
        self.evaluate, self.limit = evaluate, limit

    def learn(self, texts: Iterable[list[bytes]]) -> None:
        needed = set().union(*texts)
        new = needed.difference(self)
        if len(self) + len(new) > self.limit:
            kept = {w: self[w] for w in needed if w in self}
            self.clear()
            self.update(kept)
        words = list(new)
        collecting = gc.isenabled()
        gc.disable()  # many small objects and no cycles: collecting would only walk them again and again
        try:
            self.update(zip(words, self.evaluate(words)))
        finally:
            if collecting:
                gc.enable()


def remainder(doc_id: str | Column, parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, that a document's id falls in; null ids fall in part 0."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(0))


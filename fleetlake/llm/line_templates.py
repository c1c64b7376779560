"""Line deduplication by templates: lines that recur across documents up to variable fields.

A tree of fixed depth sorts lines by their number of words and their leading words.
Words with a digit are variable fields.  Below that, a long line has four templates, in
each of which another quarter of its words is variable, so lines that agree word by word
but for one quarter share a template.  Templates found in several documents are
boilerplate: the first document keeps its line, all others lose theirs.

Passages inside a line are sorted in the same way, so that a repeated one is found in a
line that is otherwise a document's own.  At each sentence starts a passage, which ends
with the sentence that makes it long.

A path down the tree is hashed into one number.  Most templates occur once, so documents
are read twice: first to count templates, then to find where the recurring ones are.  A
small bit map of these keeps nearly all others out of the second shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import text_slices
from fleetlake.session import new_path, ship_package

#: Leading words that are never variable, unless they hold a digit.
DEPTH = 3
#: From so many words on, a quarter of a line may vary.
LONG = 16
#: Lines of fewer words are too short to call a match boilerplate.
SHORTEST = 5
#: Text bytes that a task looks at together.
SLICE_BYTES = 2 << 20
#: Bytes whose words are found at a time, which bounds memory for very long texts.
PIECE_BYTES = 1 << 19
#: Bits of the map of recurring templates; it never grows, it only lets more others through.
MAP_BITS = 24

SPACES = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
#: Last bytes of a sentence: of ASCII marks, and of the Devanagari, Arabic and Urdu ones with the bytes before.
END_MARKS = (b".", b"!", b"?", b"\xe0\xa5\xa4", b"\xd8\x9f", b"\xdb\x94")
VARIABLE = np.uint64(0x2A)
BASE = 0x9E3779B97F4A7C15


@lru_cache(8)
def many_powers(base: int, bits: int) -> np.ndarray:
    found = np.full(1 << bits, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


def powers(base: int, count: int) -> np.ndarray:
    """The powers of ``base`` from the zeroth on, modulo 2^64."""
    return many_powers(base, count.bit_length())[:count]


class Sums:
    """Hashes of any stretches of a sequence of numbers, from running sums; equal stretches have equal ones."""

    def __init__(self, values: np.ndarray):
        self.running = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.running[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the values from ``start`` to ``end``, as parts of stretches that begin at ``at``."""
        return (self.running[end] - self.running[start]) * self.back[start if at is None else at]


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29)


@dataclass
class Words:
    """The words of a text: where they start and end, their hashes, and which of them end a sentence or a line."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    ends_sentence: np.ndarray
    ends_line: np.ndarray


def pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """A text cut after white space into parts of about ``PIECE_BYTES``, with where each begins."""
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and not SPACES[text[end - 1]]:
            end += 1
        yield start, text[start:end]
        start = end


def find_words(text: bytes) -> Words:
    """The words of a text that ends with a line break."""
    found, lines = [], 0
    for offset, piece in pieces(text):
        letters = np.frombuffer(piece, np.uint8)
        space = np.concatenate([[True], SPACES[letters]])
        start = np.flatnonzero(space[:-1] & ~space[1:])
        end = np.flatnonzero(~space[:-1] & space[1:])
        hashes = mix(Sums(letters.astype(np.uint64) + np.uint64(1)).of(start, end) + (end - start).astype(np.uint64))
        digits = np.concatenate([[0], np.cumsum((letters >= 48) & (letters <= 57), dtype=np.int32)])
        hashes[digits[end] > digits[start]] = VARIABLE
        marked = np.zeros(len(end), bool)
        for mark in END_MARKS:
            fits = end - start >= len(mark)
            for back, letter in enumerate(reversed(mark), 1):
                fits &= letters[np.maximum(end - back, 0)] == letter
            marked |= fits
        breaks = np.flatnonzero(letters == 10)
        following = np.isin(letters[end], list(b" \t"))
        found.append((start + offset, end + offset, hashes, marked & following, np.searchsorted(breaks, start) + lines))
        lines += len(breaks)
    start, end, hashes, sentence, line = map(np.concatenate, zip(*found))
    last = np.append(line[1:] != line[:-1], True)[:len(line)]
    return Words(start, end, hashes, sentence | last, last)


def ranges(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines and passages as the first word of each, the one after its last, and whether a quarter may vary."""
    line_end = np.flatnonzero(words.ends_line) + 1
    line = np.append(0, line_end[:-1])[:len(line_end)]
    sentence_end = np.flatnonzero(words.ends_sentence) + 1
    sentence = np.append(0, sentence_end[:-1])[:len(sentence_end)]
    of = np.searchsorted(line_end, sentence, "right")
    closing = np.searchsorted(sentence_end, sentence + LONG)
    fits = closing < len(sentence)
    closing = np.minimum(closing, max(len(sentence) - 1, 0))
    # Not beyond the line, and not the whole of it, which is there already.
    fits &= (of == of[closing]) & ((sentence != line[of]) | (sentence_end[closing] != line_end[of]))
    alone = closing == np.arange(len(sentence))
    return (np.append(line, sentence[fits]), np.append(line_end, sentence_end[closing][fits]),
            np.append(np.ones(len(line), bool), alone[fits]))


def entries(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every template of the lines and passages in a text, odd for long ones, with the bytes from and to which it goes."""
    words = find_words(text)
    first, end, varied = ranges(words)
    use = end - first >= SHORTEST
    first, end, varied = first[use], end[use], varied[use]
    sums, length = Sums(words.hashes), end - first
    whole = sums.of(first, end)
    found, owner = [whole], [np.arange(len(first))]
    rows = np.flatnonzero(varied & (length >= LONG))
    quarter = -(-(length[rows] - DEPTH) // 4)
    for k in range(4):
        begin = np.minimum(first[rows] + DEPTH + k * quarter, end[rows])
        gap = sums.of(begin, np.minimum(begin + quarter, end[rows]), first[rows])
        found.append(whole[rows] - gap + np.uint64(k + 1))
        owner.append(rows)
    owner = np.concatenate(owner)
    templates = mix(np.concatenate(found) + length[owner].astype(np.uint64) * np.uint64(BASE))
    templates = templates & ~np.uint64(1) | (length[owner] >= LONG).astype(np.uint64)
    return templates.view(np.int64), words.start[first[owner]], words.end[end[owner] - 1]


def slice_entries(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """``entries`` of several texts, with the number of the text that each is in."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    templates, start, end = entries(b"\n".join([*texts, b""]))
    row = np.searchsorted(starts, start, "right") - 1
    return templates, start - starts[row], end - starts[row], row


def recurring_templates(documents: DataFrame, least_documents: int) -> DataFrame:
    """``template``, the ``first`` document that has it, and how many ``documents`` do.

    Each slice of documents sends a template once, however many of them have it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, most=SLICE_BYTES):
            templates, _, _, row = slice_entries(texts)
            order = np.argsort(templates, kind="stable")  # texts stay in order
            templates, row = templates[order], row[order]
            ids = rows.column(0).to_numpy()[row]
            other = templates[1:] != templates[:-1]
            begins = np.flatnonzero(np.append(True, other)[:len(templates)])
            new = np.append(True, other | (row[1:] != row[:-1]))[:len(templates)]
            first, last, number = (of.reduceat(values, begins) if len(begins) else begins for of, values in (
                (np.minimum, ids), (np.maximum, ids), (np.add, new.astype(np.int64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (templates[begins], first, last - first, number)], ["template", "first", "span", "documents"])

    found = documents.select("doc_id", "text").mapInArrow(run, "template long, first long, span long, documents long")
    found = found.groupBy("template").agg(F.min("first").alias("first"), F.max(F.col("first") + F.col("span")).alias("last"),
                                          F.sum("documents").alias("documents"))
    is_long = F.col("template").bitwiseAND(F.lit(1)) == 1
    return found.filter((F.col("first") < F.col("last")) & (is_long | (F.col("documents") >= least_documents))).drop("last")


def places(documents: DataFrame, recurring: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``template`` and ``place`` wherever a recurring template may be.

    A place is the first byte times 2^32, plus the number of bytes.
    """
    low = F.col("template").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    some = recurring.select(low.alias("bit")).distinct().toArrow().column("bit").to_numpy()
    bits = np.zeros(1 << MAP_BITS, bool)
    bits[some] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).view(bool)
        for rows, texts in text_slices(batches, most=SLICE_BYTES):
            templates, start, end, row = slice_entries(texts)
            use = known[templates & ((1 << MAP_BITS) - 1)]
            row = pa.array(row[use])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(row), rows.column(1).take(row), pa.array(templates[use]), pa.array((start << 32 | end - start)[use])],
                ["doc_id", "text_hash", "template", "place"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, template long, place long")


def recurring_lines(documents: DataFrame, least_documents: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``gone``, the places that the document must lose."""
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    recurring_templates(documents, least_documents).write.parquet(path := new_path(spark, "recurring-templates"))
    recurring = spark.read.parquet(path)
    places(documents, recurring).write.parquet(path := new_path(spark, "template-places"))
    found = spark.read.parquet(path)
    # At most a thousand templates hold a thousandth of all places each; they are looked up in every task.
    often = recurring.agg(F.coalesce(F.sum("documents"), F.lit(0)) / 1000).first()[0]
    common = F.broadcast(recurring.filter(F.col("documents") >= often))
    others = recurring.filter(F.col("documents") < often)
    both = found.join(common, "template").unionByName(found.join(common, "template", "left_anti").join(others, "template"))
    return both.filter("doc_id <> first").groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("gone"))


def without(text: bytes, gone: list[tuple[int, int]]) -> tuple[bytes, int]:
    """A text without these stretches, and how many whole lines went."""
    left, dropped, at, stretches = [], 0, 0, sorted(gone)
    for line in text.split(b"\n"):
        end, kept, begin = at + len(line), [], at
        while stretches and stretches[0][0] < end:
            start, stop = stretches.pop(0)
            if start > begin:
                kept.append(text[begin:start])
            begin = max(begin, stop)
        if begin == at:
            left.append(line)
        else:
            rest = b"".join([*(k.rstrip() for k in kept), text[begin:end]])
            if rest.strip():
                left.append(rest if kept and kept[0].strip() else rest.lstrip())
            else:
                dropped += 1
        at = end + 1
    return b"\n".join(left), dropped


def drop_recurring_lines(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """All documents, without lines and passages whose template several of them share.

    Two documents are enough for long ones, short lines need ``least_documents``.  The
    document with the smallest ``doc_id`` keeps its line.  A document that loses all
    lines stays with an empty text.  Texts that lose nothing, null ones among them, are
    returned as they are, as are documents without an id and empty tables.  Rows that repeat
    an id alone don't make a line recur.  All columns stay; only ``text`` changes.
    ``dropped_lines`` is added: how many whole lines went.
    """
    spark = documents.sparkSession
    ship_package(spark)
    # Packed, so that no other column can clash with those of this operator.
    rest = F.struct(*(c for c in documents.columns if c != "text")).alias("row")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", rest)
    marked = rows.join(recurring_lines(documents, least_documents), ["doc_id", "text_hash"], "left")
    marked = marked.select("row", "text", "gone")
    schema = marked.select("row", "text").schema.add("dropped_lines", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = batch.column(1), batch.column(2)
            dropped, changed = np.zeros(len(batch), np.int64), {}
            for i in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)).tolist():
                left, dropped[i] = without(texts[i].as_py().encode(), [(g >> 32, (g >> 32) + (g & 0xFFFFFFFF)) for g in gone[i].as_py()])
                changed[i] = left.decode()
            if changed:
                mask = np.zeros(len(batch), bool)
                mask[list(changed)] = True
                texts = pa.compute.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(dropped)], ["row", "text", "dropped_lines"])

    done = marked.mapInArrow(run, schema)
    return done.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns), "dropped_lines")

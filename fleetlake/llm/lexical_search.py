"""Ranked lexical search: the documents that match each item's terms best.

A document's score for an item adds up, over the item's terms that it holds, the term's
rarity times how often the term occurs there in relation to the document's length.  For each
item a task sets one bit per matched term in every document's mask and groups documents
by mask.  A mask's best possible score is known before any of its documents is looked at, so
masks are evaluated from the highest on, until no other mask can reach the results found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.llm.texts import text_slices
from fleetlake.session import new_path, ship_package

#: What ends a term becomes a space: all of ASCII but digits and letters.  A-Z become lower case.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: Items are searched for in blocks of about so many bytes of text, whose terms every task holds.
BLOCK_BYTES = 1 << 20


def terms(text: bytes) -> list[bytes]:
    """A text's terms in order: runs of digits, letters and all characters beyond ASCII."""
    return text.translate(FOLD).split()


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Of each document: ``doc_id``, its ``length`` in terms, and which numbered terms it holds how many ``times``."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(numbers)
    rows = documents.select("doc_id", "text")
    numbered = T.ArrayType(T.IntegerType())
    schema = rows.select("doc_id").schema.add("length", "long").add("terms", numbered).add("times", numbered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = shared.value.get, len(shared.value) + 1
        for part, texts in text_slices(batches):
            words = [terms(t) for t in texts]
            lengths = np.array([len(w) for w in words])
            found = np.fromiter(map(number, chain.from_iterable(words), repeat(-1)), np.int64, lengths.sum())
            places = np.repeat(np.arange(len(texts)) * size, lengths) + found
            places, times = np.unique(places[found >= 0], return_counts=True)
            starts = np.searchsorted(places, np.arange(len(texts) + 1) * size).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(starts, pa.array(places % size, pa.int32())),
                pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))], schema.names)

    return rows.mapInArrow(run, schema)


class Postings:
    """The documents of one batch by term, with each term's share in a document's score."""

    def __init__(self, batch: pa.RecordBatch, size: int, documents: int, total: int):
        self.ids, lengths, held, times = batch.columns
        self.rows = len(batch)
        longest = int(pc.max(lengths).as_py() or 0)
        lengths = lengths.to_numpy().astype(object if 90 * longest * documents >= 1 << 63 else np.int64)
        damping = (10 + 90 * lengths * documents // max(total, 1)).astype(np.int64)
        owner = np.repeat(np.arange(self.rows), pc.list_value_length(held).to_numpy())
        held, times = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        order = np.argsort(held, kind="stable")
        self.owner, times = owner[order], times[order]
        self.weight = 1_000_000_000 * times // (1000 * times + 8 * damping[self.owner])
        self.start = np.searchsorted(held[order], np.arange(size + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of documents that hold a term, ascending, and the term's weight in each."""
        part = slice(self.start[term], self.start[term + 1])
        return self.owner[part], self.weight[part]


def group_by_mask(rows: int, holders: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The group of every document, and for each group which terms its documents hold."""
    group = np.zeros(rows, np.int64)
    for first in range(0, len(holders), 64):
        mask = np.zeros(rows, np.uint64)
        for bit, held in enumerate(holders[first:first + 64]):
            mask[held] |= np.uint64(1 << bit)
        _, part = np.unique(mask, return_inverse=True)
        _, group = np.unique(group * (part.max(initial=0) + 1) + part, return_inverse=True)
    holding = np.zeros((group.max(initial=-1) + 1, len(holders)), bool)
    for term, held in enumerate(holders):
        holding[group[held], term] = True
    return group, holding


def best_of_batch(postings: Postings, item: list[tuple[int, int]], most: int, bar: int) -> list[tuple[int, object]]:
    """Score and id of the batch's ``most`` best documents for an item of (term, rarity) pairs.

    Documents that score less than ``bar`` may be left out.
    """
    found = [(rarity, *postings.of(term)) for term, rarity in item]
    found = [f for f in found if f[0] and len(f[1])]
    if not found:
        return []
    group, holding = group_by_mask(postings.rows, [held for _, held, _ in found])
    highest = holding @ np.array([rarity * int(weight.max()) for rarity, _, weight in found])
    order = np.argsort(-highest, kind="stable")
    members, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))
    rows, scores, done, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
    while done < len(order) and highest[order[done]] >= max(bar, 1):
        masks, done, step = order[done:done + step], done + step, step * 2
        new = np.sort(np.concatenate([members[ends[m - 1] if m else 0:ends[m]] for m in masks]))
        score = np.zeros(len(new), np.int64)
        for term, (rarity, held, weight) in enumerate(found):
            mine = np.flatnonzero(holding[group[new], term])
            score[mine] += rarity * weight[np.searchsorted(held, new[mine])]
        rows, scores = np.append(rows, new), np.append(scores, score)
        if len(scores) >= most:
            bar = max(bar, int(np.partition(scores, -most)[-most]))
            rows, scores = rows[scores >= bar], scores[scores >= bar]
    places = pc.rank(postings.ids.take(pa.array(rows)), null_placement="at_end", tiebreaker="first").to_numpy()
    best = np.lexsort((places, -scores))[:most]
    return [(int(scores[b]), postings.ids[int(rows[b])].as_py()) for b in best if scores[b] > 0]


def place(found: tuple[int, object]) -> tuple:
    """Sorts results: highest score first, then lowest id, null ids last."""
    score, doc_id = found
    return -score, doc_id is None, 0 if doc_id is None else doc_id


def search_block(documents: DataFrame, items: list[tuple[object, list[bytes]]], item_type: str, most: int) -> DataFrame:
    """``search`` for items whose terms fit in every task."""
    spark = documents.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, held in items for t in held}))}
    count_terms(documents, numbers).write.parquet(path := new_path(spark, "term-counts"))
    counted = spark.read.parquet(path)
    holding, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    rarity = [math.floor(1000 * math.log((2 * holding + 2) / (2 * holders.get(n, 0) + 1))) for n in range(len(numbers))]
    wanted = [[(numbers[t], rarity[numbers[t]]) for t in sorted(set(held))] for _, held in items]
    shared = spark.sparkContext.broadcast(wanted)
    size = len(numbers)
    schema = counted.select(F.lit(0).alias("item"), "doc_id", F.lit(0).cast("long").alias("score")).schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in shared.value]
        for batch in batches:
            postings = Postings(batch, size, holding, total)
            for i, item in enumerate(shared.value):
                bar = best[i][-1][0] if len(best[i]) == most else 0
                new = best[i] + best_of_batch(postings, item, most, bar)
                best[i] = sorted(new, key=place)[:most]
        rows = [(i, doc_id, score) for i, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], arrow_schema)

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = counted.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item int, item_id {item_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``items`` holds ``item_id`` and ``text``.  Equal scores rank by ascending ``doc_id``, null ids
    last.  Documents without any of the item's terms don't count, so an item may have fewer
    results, and one with a null or empty text, or a search in an empty table, has none.
    Repeated documents and repeated items each count on their own.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    item_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        wanted = [(item_id, terms((text or "").encode())) for item_id, text in rows]
        found.append(search_block(documents, wanted, item_type, most))
    return reduce(DataFrame.union, found)

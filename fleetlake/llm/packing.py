"""Best-fit packing of tokenised documents into sequences of fixed length.

Bulk-synchronous rounds: in every round, all waiting documents are matched with
the free space (gaps) of all open sequences at once.  Documents and gaps are
sorted by size; a sweep from the largest size down gives each document the
smallest gap that holds it.  Documents of one size compete for the same gaps:
their rank decides who gets which.  Then the gaps shrink and the next round starts.

Lengths are whole numbers up to the sequence length, so the sweep only needs how
many documents and gaps there are of each size: at most two counters per length,
however many documents there are.  Rows are matched by size and rank, which spreads
them evenly even if a third of all documents have the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from fleetlake.llm.bpe import token_ids_memo
from fleetlake.llm.texts import text_slices
from fleetlake.session import new_path, ship_package

FLOW = "size int, first long, documents long, each long, gap int, first_gap long, left int, first_left long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and one end id, cut into pieces of ``capacity`` ids if longer.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).  A null text
    is empty and gives one piece, the end id.
    """
    ship_package(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = token_ids_memo(tokenizer)
        for rows, texts in text_slices(batches):
            split = [t.split() for t in texts]
            memo.learn(split)
            out = []
            for row, words in enumerate(split):
                ids = b"".join(map(memo.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *rest = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(rest[0], pa.int32()), *(pa.array(x, pa.int64()) for x in rest[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def rank_in_size(pieces: DataFrame, slots: int) -> DataFrame:
    """Adds ``rank``: 0, 1, 2 ... among the pieces of equal ``length``.

    Rows are numbered within ``slots`` parts of each length and moved on by the
    counts of the parts before, so no length has to fit into one task.
    """
    pieces = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(slots)).cast("int"))
    before = W.partitionBy("length").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    moved = pieces.groupBy("length", "slot").count().select(
        "length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = W.partitionBy("length", "slot").orderBy("doc_id", "piece")
    return (pieces.withColumn("within", F.row_number().over(within) - 1)
            .join(moved, ["length", "slot"])
            .withColumn("rank", F.col("within") + F.col("before")).drop("slot", "within", "before"))


def sweep(waiting: Counter, taken: Counter, gaps: Counter) -> tuple[list[tuple], Counter]:
    """One round on counts: from the largest size down, the smallest gap that holds it.

    ``waiting`` and ``gaps`` count documents and gaps by size; ``taken`` counts the
    documents of each size that earlier rounds placed.  Returns flows (see ``FLOW``:
    so many documents of a size from a rank on go to gaps of a size from a rank on,
    ``each`` to a gap) and the gaps after the round.
    """
    sizes = sorted(g for g, n in gaps.items() if n)
    open_gaps, used, after, flows = Counter(gaps), Counter(), Counter(), []
    for size in sorted(waiting, reverse=True):
        while waiting[size] and (at := bisect_left(sizes, size)) < len(sizes):
            gap = sizes[at]
            each = min(gap // size, waiting[size])
            n = min(open_gaps[gap], waiting[size] // each)
            left = gap - each * size
            flows.append((size, taken[size], n * each, each, gap, used[gap], left, after[left]))
            taken[size] += n * each
            waiting[size] -= n * each
            used[gap] += n
            open_gaps[gap] -= n
            after[left] += n
            if not open_gaps[gap]:
                sizes.pop(at)
    for gap, n in open_gaps.items():
        if n:  # gaps that got nothing keep their size
            flows.append((0, 0, 0, n, gap, used[gap], gap, after[gap]))
            after[gap] += n
    return flows, +after


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces of a sequence follow each other without a gap from offset 0.  Every
    round is written to the shared folder, so a lost executor costs no earlier round.
    An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    root = new_path(spark, "packing")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces.write.parquet(f"{root}/unranked")  # ranking reads them twice
    rank_in_size(spark.read.parquet(f"{root}/unranked"), parts).write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")
    waiting = Counter({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()})
    taken, gaps, sequences, rounds = Counter(), Counter(), 0, 0
    places = []
    open_rows = None  # sequence_id, gap, rank among the gaps of that size
    while any(waiting.values()):
        # As many new sequences as what waits needs at least beyond the gaps that can hold some of it.
        least = min(s for s, n in waiting.items() if n)
        room = sum(g * n for g, n in gaps.items() if g >= least)
        new = -(-max(0, sum(s * n for s, n in waiting.items()) - room) // capacity)
        if not new and max(gaps, default=0) < max(s for s, n in waiting.items() if n):
            new = 1
        fresh = spark.range(sequences, sequences + new).select(
            F.col("id").alias("sequence_id"), F.lit(capacity).alias("gap"),
            (F.col("id") - sequences + gaps[capacity]).alias("rank"))
        open_rows = fresh if open_rows is None else open_rows.unionByName(fresh)
        sequences += new
        gaps[capacity] += new
        flows, gaps = sweep(waiting, taken, gaps)
        flow = F.broadcast(spark.createDataFrame(flows, FLOW))  # a few rows for each length up to the capacity
        matched = pieces.join(flow.filter("size > 0"), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first"))
                              & (F.col("rank") < F.col("first") + F.col("documents")))
        turn = F.col("rank") - F.col("first")
        matched = matched.select(
            "doc_id", "piece", "start", "length", "ids_crc32", "gap",
            (F.col("first_gap") + F.floor(turn / F.col("each"))).alias("gap_rank"),
            (capacity - F.col("gap") + turn % F.col("each") * F.col("size")).alias("offset"))
        open_path, place_path = f"{root}/open-{rounds}", f"{root}/places-{rounds}"
        matched.join(open_rows.withColumnRenamed("rank", "gap_rank"), ["gap", "gap_rank"]).drop("gap", "gap_rank").write.parquet(place_path)
        places.append(place_path)
        # Every gap is in one flow; those with nothing to place carry their number of gaps in "each".
        count = F.when(F.col("size") > 0, F.col("documents") / F.col("each")).otherwise(F.col("each"))
        flow = flow.withColumnRenamed("gap", "old")
        (open_rows.join(flow, (F.col("gap") == F.col("old")) & (F.col("rank") >= F.col("first_gap"))
                        & (F.col("rank") < F.col("first_gap") + count))
         .filter(F.col("left") > 0)
         .select("sequence_id", F.col("left").alias("gap"), (F.col("rank") - F.col("first_gap") + F.col("first_left")).alias("rank"))
         .write.parquet(open_path))
        gaps.pop(0, None)
        open_rows = spark.read.parquet(open_path)
        rounds += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if not places:
        return pieces.select(*columns[:5], F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return spark.read.parquet(*places).select(*columns[:6], F.col("offset").cast("long").alias("offset"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs the token ids of all documents; see ``token_pieces`` and ``pack`` for the columns."""
    return pack(token_pieces(documents, tokenizer, capacity, end_id), capacity)

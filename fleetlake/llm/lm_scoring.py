"""Language-model scoring: how likely each document is under the rest of the corpus.

The model is a byte-context trie (``ppm``) over all training texts, with every (context,
next byte) pair that occurs in them.  It grows with the corpus, so it lies in a table and
no task holds it.  Each slice of documents asks for the probabilities of its distinct
pairs by a shuffle (``context_pairs``), and sums them up per document.

Beside it stands a plain word model as a base line.  Its word counts grow with the
corpus too: each slice keeps which of its words occur in which document and asks for
the counts of its distinct words in the same way (``word_totals``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import ppm
from fleetlake.llm.context_pairs import bucket_bits, bucket_numbers, by_bucket, pack, pair_costs, unpack
from fleetlake.llm.texts import text_slices
from fleetlake.llm import word_totals
from fleetlake.session import new_path, ship_package

#: Text bytes of a slice.  Larger slices share more of their words, so fewer rows are shuffled.
SLICE_BYTES = 16 << 20
SLICE = ("slice long, bucket int, grams binary, counts binary, word_bucket int, words binary, "
         "doc_ids binary, held_out binary, texts binary, lengths binary, sizes binary, places binary, numbers binary")
PACKED = ["doc_ids", "held_out", "texts", "lengths", "sizes", "places", "numbers"]
SLICE_SCHEMA = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
                          for name, kind in map(str.split, SLICE.split(", "))])
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, score double, known_score double"


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of a slice; columns that aren't given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in SLICE_SCHEMA], schema=SLICE_SCHEMA)


def _slice_rows(name: int, ids: np.ndarray, held_out: np.ndarray, texts: list[bytes], bits: int) -> Iterator[pa.RecordBatch]:
    """A slice's distinct pairs and its distinct words, a row for each bucket, and its documents in one row."""
    plain = [ppm.normal(t) for t in texts]
    found = []
    for held in (False, True):
        own = [t for t, h in zip(plain, held_out) if h == held]
        found.append(ppm.count(ppm.text_keys(b"".join(own), np.fromiter(map(len, own), np.int64, len(own)))))
    (grams, trained), (others, _) = found
    others = np.setdiff1d(others, grams, assume_unique=True)
    grams, trained = np.concatenate([grams, others]), np.concatenate([trained, np.zeros(len(others), np.int64)])
    order, buckets = by_bucket(bucket_numbers(grams, bits))
    grams, trained = grams[order], trained[order]
    yield _rows(slice=pa.array(np.full(len(buckets), name)), bucket=pa.array([b for b, _, _ in buckets], pa.int32()),
                grams=pa.array([pack(grams[i:j]) for _, i, j in buckets], pa.binary()),
                counts=pa.array([pack(trained[i:j]) for _, i, j in buckets], pa.binary()))
    del found, grams, trained, others, order

    places: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [t.lower().split() + [ppm.END] for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    tokens = np.fromiter((p for words in split for p in map(places.__getitem__, words)), np.int64, lengths.sum())
    owner = np.repeat(np.arange(len(split)), lengths)
    # Words are numbered bucket by bucket, as their totals come back.
    words = list(places)
    order, buckets = by_bucket(word_totals.bucket_numbers(words, bits))
    words = [words[i] for i in order.tolist()]
    tokens = np.argsort(order)[tokens]
    trained = np.bincount(tokens, ~held_out[owner], len(words)).astype(np.int64)
    yield _rows(slice=pa.array(np.full(len(buckets), name)), word_bucket=pa.array([b for b, _, _ in buckets], pa.int32()),
                words=pa.array([word_totals.pack_words(words[i:j]) for _, i, j in buckets], pa.binary()),
                counts=pa.array([pack(trained[i:j]) for _, i, j in buckets], pa.binary()))
    pairs, numbers = np.unique(owner << 32 | tokens, return_counts=True)
    packed = {"doc_ids": ids.tobytes(), "held_out": held_out.tobytes(), "texts": zstandard.compress(b"".join(plain), 1),
              "lengths": np.fromiter(map(len, plain), np.int64, len(plain)).tobytes(),
              "sizes": np.bincount(pairs >> 32, minlength=len(split)).tobytes(),
              "places": pack(pairs & 0xFFFFFFFF), "numbers": pack(numbers)}
    yield _rows(slice=pa.array([name], pa.int64()), **{c: pa.array([x], pa.binary()) for c, x in packed.items()})


def _text_scores(texts: bytes, lengths: np.ndarray, costs: ppm.Table) -> np.ndarray:
    """The sum of the costs of each text's pairs."""
    names = ppm.text_keys(texts, lengths)
    each = np.concatenate([costs.get(names[at:at + ppm.BLOCK])[0] for at in range(0, len(names), ppm.BLOCK)])
    return np.add.reduceat(each, np.cumsum(lengths) - lengths, dtype=float)


def _sum_up(documents: pa.Table, asked: pa.Table) -> pa.Table:
    """Per document of one slice: its score, tokens, known tokens and the sum of log10(count + 1)."""
    row = {c: documents.column(c)[0].as_py() for c in documents.column_names}
    words = asked.filter(pc.is_valid(asked["totals"])).sort_by("word_bucket")
    pairs = asked.filter(pc.is_valid(asked["grams"]))
    names = np.concatenate([unpack(g) for g in pairs["grams"].to_pylist()])
    costs = ppm.Table(names, np.frombuffer(b"".join(pairs["costs"].to_pylist()), np.float32))
    scores = _text_scores(zstandard.decompress(row["texts"]), np.frombuffer(row["lengths"], np.int64), costs)
    counts = np.concatenate([unpack(t) for t in words["totals"].to_pylist()])
    sizes = np.frombuffer(row["sizes"], np.int64)
    places, numbers = unpack(row["places"]), unpack(row["numbers"]).astype(float)
    owner, own = np.repeat(np.arange(len(sizes)), sizes), counts[places]
    per_doc = [np.bincount(owner, w, len(sizes)) for w in (numbers, numbers * (own > 0), numbers * np.log10(own + 1.0))]
    ids = np.frombuffer(row["doc_ids"], np.int64)
    return pa.table({
        "doc_id": pa.array(ids, mask=ids == NULL_ID), "held_out": np.frombuffer(row["held_out"], bool),
        "n_tokens": per_doc[0].astype(np.int64), "n_known": per_doc[1].astype(np.int64),
        "score": scores, "known_score": per_doc[2]})


#: Stands for a null id inside packed arrays.
NULL_ID = np.iinfo(np.int64).min


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores every whole text under models of the texts that are not ``held_out``.

    Tokens are words in ASCII lower case and one end for each text.  ``score`` is the
    log10 probability of the text under the byte-context trie, ``base_score`` that of
    its tokens under add-one word counts.  ``n_known`` counts tokens that occur in
    training texts, which have ``train_tokens`` in all.  A null text is an empty one:
    just an end.  Repeated rows give repeated results and count as often as they occur.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    ship_package(spark)
    bits = bucket_bits(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, (part, texts) in enumerate(text_slices(batches, most=SLICE_BYTES)):
            ids = part.column(0).fill_null(NULL_ID).to_numpy()
            held = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
            yield from _slice_rows(partition << 32 | number, ids, held, texts, bits)

    rows.mapInArrow(run, SLICE).write.option("compression", "zstd").parquet(path := new_path(spark, "slices"))
    slices = spark.read.parquet(path)
    packed = slices.filter("doc_ids IS NOT NULL").select("slice", *PACKED)
    pairs = slices.filter("bucket IS NOT NULL").select("slice", "bucket", "grams", "counts")
    costs = pair_costs(pairs, packed.count())
    words = slices.filter("word_bucket IS NOT NULL").select("slice", "word_bucket", "words", "counts")
    totals, n, kinds = word_totals.word_totals(words, packed.count())
    asked = costs.unionByName(totals, allowMissingColumns=True)

    def finish(own: pa.Table, of_slice: pa.Table) -> pa.Table:
        return _sum_up(own, of_slice)

    summed = packed.groupBy("slice").cogroup(asked.groupBy("slice")).applyInArrow(finish, RESULT)
    return summed.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("known_score") - F.col("n_tokens") * F.lit(float(np.log10(n + kinds + 1)))).alias("base_score"), "score")

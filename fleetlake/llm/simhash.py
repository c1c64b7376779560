"""Near-duplicates by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint's bit is set if it is set in more than half of the hashes of the text's
shingles.  Texts whose fingerprints differ in few bits are linked, and links chain.

To find close fingerprints without comparing all pairs, the nearest codewords of a
covering code serve as anchors.  The code is two binary Golay codes over 46 of the 64
bits: every point is within 6 bits of an anchor.  Two fingerprints within the
threshold have a point between them, at most half the threshold from both; that
point's anchor lies within covering radius plus threshold of both, so both are
replicated to it and meet there.  Only fingerprints at one anchor are compared.

Many near copies can crowd one anchor.  Anchors above ``CROWD`` fingerprints hand
theirs on to the finest covering code there is, in which every point is an anchor: its
groups are bounded by the number of points within half the threshold (65 for 2 bits).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.texts import text_slices
from fleetlake.session import new_path, ship_package

#: Fingerprints at one anchor that are still compared there.
CROWD = 64
#: The generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
#: Hashes that are counted at a time, so that a very long text needs no more memory.
CHUNK = 100_000

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a text: ASCII lower case, XXH64 with seed 42 over its shingles."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    counts, n = np.zeros((8, 256), np.int64), len(words) - words_per_shingle + 1
    for at in range(0, n, CHUNK):
        part = words[at:min(n, at + CHUNK) + words_per_shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words_per_shingle))))
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
        counts += np.bincount((digests + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((2 * (counts @ BYTE_BITS) > n).ravel()).tobytes(), "big")


def fingerprints(documents: DataFrame, words_per_shingle: int, *keep: Column) -> DataFrame:
    """``doc_id``, what to ``keep`` and ``fingerprint`` (its 64 bits as a signed number) of every whole text."""
    ship_package(documents.sparkSession)
    documents = documents.select("text", "doc_id", *keep)
    schema = documents.drop("text").schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(prints)], schema.names)

    return documents.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def golay_anchors() -> np.ndarray:
    """For each 23-bit word the number of its nearest codeword, which is at most 3 bits away."""
    syndromes = np.zeros(1 << 23, np.int32)
    power = 1
    for bit in range(23):
        syndromes[1 << bit:2 << bit] = syndromes[:1 << bit] ^ power
        power <<= 1
        if power >> 11:
            power ^= GOLAY
    errors = np.zeros(1 << 11, np.int32)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[syndromes[error]] = error
    return ((np.arange(1 << 23, dtype=np.int32) ^ errors[syndromes]) >> 11).astype(np.int16)


def flips(bits: int, most: int) -> list[int]:
    """All patterns of at most so many flipped bits."""
    return [sum(1 << b for b in places) for n in range(most + 1) for places in combinations(range(bits), n)]


def replicate(prints: DataFrame, threshold: int, finest: bool) -> DataFrame:
    """Each ``fingerprint`` with every ``anchor`` that a close one may share with it."""
    ship_package(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = np.array(flips(64 if finest else 46, (threshold + 1) // 2), np.uint64)
        low = np.uint64((1 << 23) - 1)
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(points), 4096):
                near = points[at:at + 4096, None] ^ patterns
                if not finest:
                    table = golay_anchors()
                    near = table[near & low].astype(np.uint64) << np.uint64(12) | table[near >> np.uint64(23) & low].astype(np.uint64)
                near.sort(axis=1)
                first = np.ones(near.shape, bool)
                first[:, 1:] = near[:, 1:] != near[:, :-1]
                owners = np.repeat(points[at:at + 4096], first.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(near[first].view(np.int64)), pa.array(owners.view(np.int64))], ["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")


def compare(replicas: DataFrame, threshold: int) -> DataFrame:
    """Pairs (``a``, ``b``) at one anchor that differ in at most ``threshold`` bits."""
    other = replicas.select("anchor", F.col("fingerprint").alias("b"))
    close = (F.col("fingerprint") < F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= threshold)
    return replicas.join(other, "anchor").filter(close).select(F.col("fingerprint").alias("a"), "b")


def close_pairs(prints: DataFrame, threshold: int) -> DataFrame:
    """Every pair of distinct fingerprints within ``threshold`` bits; some pairs repeat."""
    spark = prints.sparkSession
    replicate(prints, threshold, finest=False).write.parquet(path := new_path(spark, "anchors"))
    replicas = spark.read.parquet(path)
    shared = replicas.groupBy("anchor").count().filter("count > 1")
    replicas = replicas.join(shared, "anchor")
    crowded = replicas.filter(F.col("count") > CROWD).select("fingerprint").distinct()
    return compare(replicas.filter(F.col("count") <= CROWD), threshold).union(
        compare(replicate(crowded, threshold, finest=True), threshold))


def grouped(documents: DataFrame, words_per_shingle: int, threshold: int, *keep: Column) -> DataFrame:
    """``fingerprints`` with ``component_id`` and ``root``, the smallest fingerprint of the component."""
    spark = documents.sparkSession
    fingerprints(documents, words_per_shingle, *keep).write.parquet(path := new_path(spark, "fingerprints"))
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    linked = components(close_pairs(distinct, threshold)).withColumnRenamed("node", "fingerprint")
    # Copies of one text share a fingerprint, so the graph has no node more for them.
    named = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(named.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, threshold: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable through links between
    fingerprints at most ``threshold`` bits apart, the document's own included.  Null
    and empty texts have fingerprint zero and are linked like any other.  Repeated rows
    give repeated results; null ids are carried along but never name a component unless
    nothing else does; an empty table gives an empty one.
    """
    return grouped(documents, words_per_shingle, threshold).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, words_per_shingle: int = 3, threshold: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, with all columns: the one with the smallest id.

    Documents without an id only stay if no near-duplicate has one.  Among equal ids a
    digest of the text decides, so different texts with one id, or none, stay if they
    aren't near-duplicates.
    """
    digest = F.sha2("text", 256)
    groups = grouped(documents, words_per_shingle, threshold, digest.alias("digest"))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    first = groups.groupBy("root").agg(F.min(rank).alias("first")).select("first.kept_id", "first.kept_digest")
    same = documents["doc_id"].eqNullSafe(first["kept_id"]) & F.sha2(documents["text"], 256).eqNullSafe(first["kept_digest"])
    return documents.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])

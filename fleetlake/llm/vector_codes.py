"""Vectors compressed to a few bytes: each part of a vector becomes the number of the codebook entry nearest to it.

Nearest entries are found by slicing and intersecting.  Every dimension of a codebook has its
entries' coordinates in order, with the set of entries up to each place as a bit mask.  The
distance to any one entry is a radius within which the nearest must lie, so two look-ups per
dimension give the entries in range, and the intersection of all dimensions' masks leaves
few candidates, whose exact distances decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import new_path, ship_package


class Codebook:
    """Up to 64 entries for one part of the vectors, all integers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.order, self.sorted = order, np.take_along_axis(entries, order, 0)
        upto = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.upto = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), upto])

    def distance(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """For every point a mask of entries that holds the nearest ones."""
        masks = np.full(len(points), (1 << len(self.entries)) - 1, np.uint64)
        if not points.shape[1]:
            return masks
        widest = np.argmax(self.sorted[-1] - self.sorted[0])
        guess = np.searchsorted(self.sorted[:, widest], points[:, widest]).clip(max=len(self.entries) - 1)
        radius = np.sqrt(self.distance(points, self.order[guess, widest])).astype(np.int64) + 1
        for d in range(points.shape[1]):
            first = np.searchsorted(self.sorted[:, d], points[:, d] - radius)
            last = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            masks &= self.upto[last, d] ^ self.upto[first, d]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest entry, the lowest of equally near ones, and its squared distance."""
        masks = self.candidates(points)
        best, code = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            distance = self.distance(points[rows], entry)
            closer = distance < best[rows]
            best[rows[closer]], code[rows[closer]] = distance[closer], entry
        return code, best


def whole_numbers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Adds ``_cells``: a vector's components times ``scale``, rounded down; drops vectors that aren't all finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    # Larger components would take squared distances beyond 64 bits.
    most = F.floor(F.sqrt(F.lit(2.0**60) / F.greatest(F.size(column), F.lit(1))))
    cells = F.transform(column, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, most), -most)).cast("long"))
    return vectors.filter(F.col(column).isNotNull() & finite).withColumn("_cells", cells)


def cut(cells: pa.Array, size: int, parts: int) -> np.ndarray:
    """Equally long lists as an array by part, row and position; the last part is filled up with zeros."""
    width = -(-size // parts)
    whole = np.zeros((len(cells), parts * width), np.int64)
    whole[:, :size] = cells.flatten().to_numpy().reshape(len(cells), size)
    return whole.reshape(len(cells), parts, width).swapaxes(0, 1)


def sum_by_entry(rows: DataFrame, books: list[Codebook], size: int) -> list:
    """Count and sum of the points nearest to each entry, one row for each component that has any."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    names = ["part", "entry", "position", "points", "total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        count = np.zeros((len(books), len(books[0].entries)), np.int64)
        total = np.zeros((*count.shape, books[0].entries.shape[1]), np.int64)
        for batch in batches:
            for part, points in enumerate(cut(batch.column(0), size, len(books))):
                code, _ = books[part].nearest(points)
                count[part] += np.bincount(code, minlength=count.shape[1])
                np.add.at(total[part], code, points)
        part, entry, position = (i.ravel() for i in np.indices(total.shape))
        columns = [part, entry, position, count[part, entry], total.ravel()]
        used = count[part, entry] > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in columns], names)

    sums = rows.select("_cells").mapInArrow(run, ", ".join(f"{n} long" for n in names)).groupBy("part", "entry", "position")
    found = sums.agg(F.sum("points"), F.sum(F.col("total").cast("decimal(20,0)"))).collect()
    shared.destroy()
    return found


def fit_codebooks(rows: DataFrame, first: list[list[int]], parts: int, rounds: int) -> list[Codebook]:
    """Codebooks that start as the parts of the vectors in ``first`` and move to the mean of their points."""
    size = len(first[0])
    start = cut(pa.array(first, pa.list_(pa.int64())), size, parts)
    books = [Codebook(entries) for entries in start]
    for _ in range(rounds):
        moved = [book.entries.copy() for book in books]
        for part, entry, position, points, total in sum_by_entry(rows, books, size):
            moved[part][entry, position] = int(total) // points
        books = [Codebook(entries) for entries in moved]
    return books


def encode(rows: DataFrame, books: list[Codebook], size: int) -> DataFrame:
    """Adds ``code``, two hex digits for each part, and ``error``, the squared distance to what the code stands for."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    rows = rows.select(*[c for c in rows.columns if c not in ("_cells", "code", "error")], "_cells")
    schema = rows.drop("_cells").schema.add("code", "string").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [book.nearest(points) for book, points in zip(shared.value, cut(batch.columns[-1], size, len(shared.value)))]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], schema.names)

    return rows.mapInArrow(run, schema)


def digest(books: list[Codebook], size: int) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers with commas between them."""
    width = -(-size // len(books)) if books else 0
    kept = [book.entries[:, :max(0, size - part * width)] for part, book in enumerate(books)]
    return hashlib.sha256(",".join(str(x) for entries in kept for x in entries.ravel()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, str]:
    """All columns but the vector, with its ``code`` and ``error``, and a digest of the codebooks.

    Vectors that are null or have null or infinite components are dropped.  Codebooks start as the
    vectors with the lowest keys (null keys come last) and are fitted in ``rounds`` passes over all
    vectors; fewer vectors than ``entries`` make smaller codebooks.  Repeated rows each count.
    A vector whose length isn't that of the first one gets a null code and error.  Columns named
    ``code`` or ``error`` are replaced.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole_numbers(vectors, column, scale).drop(column).write.parquet(path := new_path(spark, "vector-cells"))
    rows = spark.read.parquet(path)
    first = [r[0] for r in rows.orderBy(F.asc_nulls_last(key), "_cells").select("_cells").limit(1).collect()]
    size = len(first[0]) if first else 0
    fitting = rows.filter(F.size("_cells") == size)
    first = [r[0] for r in fitting.orderBy(F.asc_nulls_last(key), "_cells").select("_cells").limit(entries).collect()]
    books = fit_codebooks(fitting, first, parts, rounds) if first else []
    coded = encode(fitting, books, size)
    others = rows.filter(F.size("_cells") != size).drop("_cells").withColumns(
        {"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    return coded.unionByName(others), digest(books, size)


def error_by_label(coded: DataFrame, label: str = "label", salts: int = 16) -> DataFrame:
    """Adds ``label_error``, the sum of ``error`` over all rows with the same label; null is a label too.

    A label may hold most rows, so its rows are spread over ``salts`` keys and its sum is copied to each.
    """
    spark = coded.sparkSession
    coded.write.parquet(path := new_path(spark, "vector-codes"))
    coded = spark.read.parquet(path)
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    coded = coded.drop("label_error").withColumn("_place", F.pmod(F.xxhash64("code", "error"), F.lit(salts)).cast("int"))
    same = F.col(label).eqNullSafe(F.col("_label")) & (F.col("_place") == F.col("_salt"))
    return coded.join(sums, same).drop("_label", "_salt", "_place")

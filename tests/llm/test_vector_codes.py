import hashlib
import math
import random

import numpy as np
import pytest

from fleetlake.llm.vector_codes import Codebook, compress_vectors, error_by_label


def brute_force(rows, parts=8, entries=16, rounds=6):
    kept = [(k, [math.floor(4096 * x) for x in v]) for k, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    pieces = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[piece[p] for piece in pieces[:entries]] for p in range(parts)]

    def nearest(p, piece):
        return min((sum((a - b) ** 2 for a, b in zip(piece, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for piece in pieces:
                groups.setdefault(nearest(p, piece[p])[1], []).append(piece[p])
            for i, group in groups.items():
                books[p][i] = [sum(x) // len(group) for x in zip(*group)]
    result = {}
    for (key, _), piece in zip(kept, pieces):
        found = [nearest(p, piece[p]) for p in range(parts)]
        result.setdefault(key, []).append(("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(text.encode()).hexdigest()


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_codes_equal_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [float(np.float32(pick.gauss(pick.choice([-1, 0, 1]), 0.3))) for _ in range(24)], pick.choice([0, 1, None]))
            for i in pick.sample(range(10000), 300)]
    rows += [(20000 + i, rows[0][1], 0) for i in range(50)]  # copies
    rows += [(-1, None, 0), (-2, [None] + [0.0] * 23, 1), (-3, [float("nan")] * 24, 1), (-4, [float("inf")] + [0.0] * 23, None)]
    want, books = brute_force(rows)
    coded, digest = compress_vectors(vectors(spark, rows).repartition(4))
    assert digest == books
    got = error_by_label(coded).collect()
    assert {r.vec_id: [(r.code, r.error)] for r in got} == want
    sums = {}
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert set(sums) == {0, 1, None} and all(r.label_error == sums[r.label] for r in got)


def test_masks_hold_the_nearest_entries():
    pick = np.random.default_rng(1)
    entries, points = pick.integers(-50, 50, (64, 3)), pick.integers(-60, 60, (500, 3))
    book = Codebook(entries)
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    code, error = book.nearest(points)
    assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
    candidates = [int(m).bit_count() for m in book.candidates(points)]
    assert np.mean(candidates) < 32  # most of the 64 aren't compared


def test_few_odd_and_no_vectors(spark):
    rows = [(2, [1.0] * 8, 1), (2, [1.0] * 8, 1), (None, [3e38] * 8, None), (5, [0.5, 0.5], 1), (7, [], 1)]
    coded, _ = compress_vectors(vectors(spark, rows))
    got = {(r.vec_id, r.code) for r in error_by_label(coded).collect()}
    assert got == {(2, "00" * 8), (None, "02" * 8), (5, None), (7, None)} and coded.count() == 5
    coded, digest = compress_vectors(vectors(spark, []))
    assert error_by_label(coded).collect() == [] and digest == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("size", [5, 11])
def test_lengths_that_parts_dont_divide(spark, size):
    rows = [(i, [float(i % 7 + d) for d in range(size)], 0) for i in range(40)]
    coded, _ = compress_vectors(vectors(spark, rows))
    assert coded.filter("error = 0 AND length(code) = 16").count() == 40

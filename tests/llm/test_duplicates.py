from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetlake.llm import simhash
from fleetlake.llm.components import components
from fleetlake.llm.line_templates import drop_recurring_lines
from fleetlake.llm.simhash import close_pairs, fingerprint, keep_one_of_each, near_duplicates


def test_fingerprint_counts_bits_of_shingles():
    words = "One two THREE four five two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint(b"One two\tTHREE four\n five two three four", 3) == want
    assert fingerprint(b"One  Two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b" \n", 3) == 0


def test_every_point_has_an_anchor_within_three_bits():
    anchors = simhash.golay_anchors()
    assert np.bincount(anchors.astype(np.int64), minlength=4096).tolist() == [2048] * 4096


@pytest.mark.parametrize("threshold", [1, 2, 3])
def test_close_pairs_equal_brute_force(spark, threshold, monkeypatch):
    # A dense cluster around one fingerprint crowds its anchors; the rest is random.
    monkeypatch.setattr(simhash, "CROWD", 8)
    rng = np.random.default_rng(1)
    centre = 0x1234567890ABCDEF
    near = {centre ^ sum(1 << int(b) for b in rng.choice(64, k, False)) for k in (1, 1, 2, 2, 3) for _ in range(12)}
    prints = sorted(near | {int(x) for x in rng.integers(0, 2**63, 150)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    found = close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), threshold).distinct().collect()
    want = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= threshold}
    assert {tuple(r) for r in found} == want


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (202, 202)]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}
    assert {r["node"]: r["root"] for r in rows} == want and len(rows) == len(want)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_texts(odd_documents):
    rows = {r["doc_id"]: r for r in near_duplicates(odd_documents).collect()}
    assert all(rows[i]["component_id"] == 0 and rows[i]["fingerprint"] == "0" * 16 for i in range(4))
    assert rows[11]["component_id"] == 10
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [0, 4, 5, 6, 7, 8, 9, 10, None]))


def test_different_texts_stay_whatever_their_ids(documents):
    # Made-up texts; ids are missing or used twice.
    rows = [(None, "one text without id"), (None, "quite another story"), (7, "seventh heaven awaits us"), (7, "all roads lead home"),
            (8, "all roads lead home"), (None, "all roads lead home"), (7, "all roads lead home")]
    assert sorted(map(str, keep_one_of_each(documents(rows)).collect())) == sorted(map(str, documents(rows[:4]).collect()))


def test_recurring_lines_go_from_all_but_the_first_document(documents):
    # Made-up boilerplate: one line with a variable number, one long line with a variable part.
    long_line = "one two three {} five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    rows = [(i, f"own line number {'abcdef'[i]} of document here\nPrinted on page {i} of 99 today\n{long_line.format('xyzuvw'[i])}") for i in range(4)]
    rows += [(9, "short line\nfew words"), (10, None), (11, "short line")]
    out = {r["doc_id"]: r for r in drop_recurring_lines(documents(rows)).collect()}
    assert out[0]["text"] == rows[0][1] and out[0]["dropped_lines"] == 0
    for i in (1, 2, 3):
        assert out[i]["text"] == rows[i][1].split("\n")[0] and out[i]["dropped_lines"] == 2
    assert out[9]["text"] == "short line\nfew words" and out[10]["text"] is None


def test_repeated_passages_go_from_within_lines(documents):
    # Made-up prose: a passage with a very short sentence, inside lines that are otherwise different.
    passage = "The harbour opens at dawn on every working day. Why? Because boats that carry fish must leave before the market does."
    rows = [(i, f"Own beginning {w}. {passage} Own ending {w} of this line.\nLast line {w}") for i, w in enumerate(("red", "blue", "green"))]
    out = {r["doc_id"]: r for r in drop_recurring_lines(documents(rows)).collect()}
    assert out[0]["text"] == rows[0][1]
    for i, w in ((1, "blue"), (2, "green")):
        assert out[i]["text"] == f"Own beginning {w}. Own ending {w} of this line.\nLast line {w}" and out[i]["dropped_lines"] == 0


def test_two_documents_are_enough_for_long_lines(documents):
    # Made-up lines: the long one is boilerplate in two documents, the short one would need three.
    long_line, short_line = " ".join(f"word{c}" for c in "abcdefghijklmnopqrst"), "five words make a line"
    rows = [(i, f"{long_line}\n{short_line}\nown {i}") for i in range(2)]
    out = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(rows)).collect()}
    assert out == {0: rows[0][1], 1: f"{short_line}\nown 1"}


def test_line_dedup_keeps_odd_rows(odd_documents):
    out = drop_recurring_lines(odd_documents)
    assert out.columns == [*odd_documents.columns, "dropped_lines"]
    assert sorted(map(str, out.drop("dropped_lines").collect())) == sorted(map(str, odd_documents.collect()))

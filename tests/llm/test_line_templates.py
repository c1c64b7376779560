"""Line deduplication against one that compares all templates as lists of words."""

import random
import re
import tracemalloc

import pytest

from fleetlake.llm import line_templates
from fleetlake.llm.line_templates import drop_recurring_lines, slice_entries


def words(text):
    return ["*" if re.search("[0-9]", w) else w for w in text.split()]


def templates(text, varied):
    own = words(text)
    n, found = len(own), [tuple(own)]
    if n >= 16 and varied:
        quarter = -(-(n - 3) // 4)
        found += [(n, k, *own[:3 + k * quarter], *own[3 + (k + 1) * quarter:]) for k in range(4)]
    return {(n >= 16, t) for t in found} if n >= 5 else set()


def stretches(text):
    """Lines and passages with the bytes that they take, and their templates."""
    at = 0
    for line in text.split("\n"):
        if line.strip():
            begin = at + len(line) - len(line.lstrip())
            yield begin, at + len(line.rstrip()), templates(line, True)
            ends = [m.start() for m in re.finditer(r"(?<=[.!?])[ \t]+(?=\S)", line)] + [len(line.rstrip())]
            starts = [begin - at] + [e + len(line[e:]) - len(line[e:].lstrip()) for e in ends[:-1]]
            for i, start in enumerate(starts):
                for j in range(i, len(ends)):
                    if len(line[start:ends[j]].split()) >= 16:
                        yield at + start, at + ends[j], templates(line[start:ends[j]], i == j)
                        break
        at += len(line) + 1


def brute_force(rows, least=3):
    holders = {}
    for doc_id, text in rows:
        for _, _, found in stretches(text):
            for t in found:
                holders.setdefault(t, set()).add(doc_id)
    gone = {}
    for doc_id, text in rows:
        gone[doc_id] = {i for start, end, found in stretches(text) for t in found
                        if len(holders[t]) >= (2 if t[0] else least) and min(holders[t]) != doc_id for i in range(start, end)}
    return {doc_id: " ".join("".join(" " if i in gone[doc_id] else c for i, c in enumerate(text)).split()) for doc_id, text in rows}


@pytest.mark.parametrize("slice_bytes", [50, 4 << 20])
def test_equals_brute_force(spark, documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(line_templates, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(line_templates, "PIECE_BYTES", slice_bytes)
    pick, own = random.Random(slice_bytes), iter(range(10**6))

    def sentence(n):
        return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n)) + pick.choice(".!?")

    shared = [sentence(n) for n in (3, 5, 8, 15, 16, 20, 33, 40)]
    rows = []
    for doc_id in pick.sample(range(1000), 60):
        lines = []
        for _ in range(pick.randrange(5)):
            parts = [pick.choice([sentence(pick.randrange(1, 20)), pick.choice(shared)]) for _ in range(pick.randrange(1, 5))]
            if pick.random() < 0.3:  # another field, and another stretch of words
                parts.append(f"page {next(own)} of this report")
                long = shared[-1].split()
                long[20:25] = sentence(5)[:-1].split()
                parts.append(" ".join(long))
            lines.append(pick.choice(["", "  "]) + pick.choice([" ", "  ", "\t"]).join(parts))
        rows.append((doc_id, "\n".join(lines)))
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(rows).repartition(4)).collect()}
    want = brute_force(rows)
    assert {i: " ".join(t.split()) for i, t in got.items()} == want
    assert sum(len(t) for _, t in rows) > 1.2 * sum(map(len, want.values()))


def test_no_documents(documents):
    assert drop_recurring_lines(documents([])).collect() == []


def test_memory_of_a_long_text():
    text = b"some words make a sentence. " * 700_000  # 20 MB
    tracemalloc.start()
    slice_entries([text])
    assert tracemalloc.get_traced_memory()[1] < 60 * len(text)
    tracemalloc.stop()

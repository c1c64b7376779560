import math
import random
import re
from collections import Counter

from fleetlake.llm import lexical_search
from fleetlake.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def fold(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(documents, items, most=10):
    held = [(doc_id, Counter(fold(text))) for doc_id, text in documents]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    n_all, total = len(held), sum(sum(t.values()) for _, t in held)
    results = []
    for item_id, text in items:
        scores = []
        for doc_id, times in held:
            damping = 100 - 90 + 90 * sum(times.values()) * n_all // total
            score = 0
            for term in set(fold(text)) & set(times):
                df = sum(term in t for _, t in held)
                rarity = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
                score += rarity * (1000000000 * times[term] // (1000 * times[term] + 8 * damping))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        results += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:most], 1)]
    return sorted(results, key=str)


def found(spark, documents, items, **options):
    result = search(documents, spark.createDataFrame(items, "item_id long, text string"), **options)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, result.collect()), key=str)


def test_ranking_equals_brute_force(spark, documents):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(150)] + ["É", "été", "日本語", "a1", "WORD"]
    rows = [(i, " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.choice([0, 1, 5, 40, 300])))) for i in range(400)]
    rows += [(1000 + i, rows[i % 7 + 20][1]) for i in range(60)]  # many ties
    items = [(i, ", ".join(pick.sample(words, k))) for i, k in enumerate([1, 2, 10, 64, 65, 130, 155])]
    items += [(50, None), (51, ""), (52, "nowhere"), (0, "w1 W1 w2")]
    want = brute_force(rows, items)
    assert found(spark, documents(rows).repartition(5), items) == want
    assert len(want) > 60


def test_ranking_of_odd_texts(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    items = [(1, "same text, word"), (2, "É ñ a"), (None, "id NO")]
    assert found(spark, odd_documents, items, most=3) == brute_force(rows, items, most=3)


def test_items_in_several_blocks(spark, documents, monkeypatch):
    rows = [(i, f"alpha {'beta ' * (i % 3)} n{i}") for i in range(30)]
    items = [(i, f"beta n{i}") for i in range(12)]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)
    assert found(spark, documents(rows), items) == brute_force(rows, items)


def test_empty_tables(spark, documents):
    assert found(spark, documents([]), [(1, "a")]) == []
    assert found(spark, documents([(1, "a")]), []) == []

"""The whole pipeline over small tables written for the test."""

import random

import corpus_pipeline
from fleetlake.session import new_path

TOPICS = ["harbour boats sail early", "mountain paths climb slowly", "old libraries keep letters", "bakers knead dough nightly"]


def run(spark, rows, labels):
    base = new_path(spark, "corpus")
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string, score double"
    spark.createDataFrame(rows, columns).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return corpus_pipeline.run(spark, base)


def document(doc_id, text):
    return doc_id, text, "en", "web", len(text or ""), "x", 0.5


def test_documents_pass_all_stages(spark):
    # Made-up texts: each has its own words, one footer stands in all, one text is there twice, one is a run of one word.
    pick = random.Random(4)
    footer = "Copyright of the town council and all of its partners who wrote these pages for every reader since then"
    texts = ["\n".join([" ".join(pick.choice(TOPICS).split() + ["".join(pick.choices("abcdefghijklm", k=7)) for _ in range(30)]), footer]) for _ in range(30)]
    rows = [document(i, t) for i, t in enumerate([*texts, texts[3], "spam " * 200, None, ""])]
    pieces = run(spark, rows, [(i, 1, 0) for i in range(20)]).collect()
    assert {r["doc_id"] for r in pieces} == set(range(31))
    assert [r["length"] for r in pieces if r["doc_id"] == 30] == [1]  # the copy has lost all its lines
    used = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 2048


def test_nothing_left_and_nothing_there(spark):
    assert run(spark, [document(i, "too short") for i in range(5)], []).count() == 0
    assert run(spark, [], []).count() == 0

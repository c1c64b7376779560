import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import context_pairs, ppm
from fleetlake.llm.language_id import fit_languages, identify
from fleetlake.llm.lm_scoring import score_documents
from fleetlake.llm.texts import remainder
from fleetlake.llm.toxicity import fit_on_labels, score_toxicity
from fleetlake.sources.tables import read_table


def test_probabilities_of_all_bytes_sum_to_one():
    model = ppm.fit_words({b"the": 9, b"then": 3, b"cat": 2, "über".encode(): 1})
    for context in (b"\n\n\n\n\n", b"\n\nthe", b"xxxxx", b"\n\n\nca", b"zzzth"):
        names = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert abs((10.0 ** model.costs(names).astype(float)).sum() - 1) < 1e-5


def test_language_model_scores_equal_brute_force(documents):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "to", "Mi", "re", "su") for b in ("ne", "lo", "va", "di")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(120)] + [None, "", "unseen", "a\x0bb c"]
    df = documents([(i, t) for i, t in enumerate(texts)] + [(None, "ka to")])
    rows = {r["doc_id"]: r for r in score_documents(df, remainder("doc_id", 7) == 2).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in [*enumerate(texts), (None, "ka to")]}
    held_out = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts) + 1
    for i, own in tokens.items():
        row = rows[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held_out[i], len(own), n)
        assert row["n_known"] == sum(t in counts for t in own)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert row["score"] < 0


def test_every_context_counts_however_rare(documents, monkeypatch):
    # Made-up texts: one common word fills the corpus, the others occur once or twice.
    monkeypatch.setattr(context_pairs, "PAIRS", 50)
    monkeypatch.setattr(context_pairs, "SLICES", 1)
    texts = ["common " * 200_000, "zebra quilt", "zebra quartz", "vexing jumbo", "zebra quilt vexed", "jumble über", None]
    held_out = {4, 5}
    rows = {r["doc_id"]: r["score"] for r in score_documents(documents(list(enumerate(texts))), F.col("doc_id").isin(held_out)).collect()}
    plain = [ppm.normal((t or "").encode()) for t in texts]
    names = [ppm.text_keys(t, np.array([len(t)])) for t in plain]
    trained = np.concatenate([n for i, n in enumerate(names) if i not in held_out])
    model = ppm.ContextModel(ppm.count_levels(trained, np.ones(len(trained)), 0, ppm.ORDER))
    for i, own in enumerate(names):
        assert math.isclose(rows[i], model.costs(own).sum(dtype=float), rel_tol=1e-5)


def test_language_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.1", "documents").filter("doc_id < 4000")
    held = score_documents(df, remainder("doc_id", 7) == 2).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_no_documents(documents):
    assert score_documents(documents([]), F.lit(False)).count() == 0


def test_held_out_languages(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "documents")
    held_out = remainder("doc_id", 3) == 1
    found = identify(df.filter(held_out), fit_languages(df.filter(~held_out)), "doc_id", "lang").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98


def test_language_of_odd_texts(odd_documents, documents):
    models = fit_languages(documents([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de")], ", lang string"))
    found = {r["doc_id"]: r for r in identify(odd_documents, models, "doc_id").collect()}
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in range(4))
    assert found[9]["lang_pred"] in models and 0 < found[9]["score"] <= 1
    assert {r["lang_pred"] for r in identify(odd_documents, {}, "doc_id").collect()} == {"und"}


def test_held_out_toxicity(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.1", "documents").filter("doc_id < 5000")
    labels = read_table(spark, f"{data_dir}/sf0.1", "labels")
    held_out = remainder("doc_id", 3) == 1
    scored = score_toxicity(df.filter(held_out), fit_on_labels(df.filter(~held_out), labels), "doc_id").join(labels, "doc_id").toPandas()
    caught = scored.score >= 0.7
    assert scored.toxic[caught].mean() > 0.95 and caught[scored.toxic == 1].mean() > 0.7


def test_toxicity_of_odd_texts(odd_documents, spark):
    # Made-up labels: nothing is really toxic about these texts.
    labels = spark.createDataFrame([(4, 1), (5, 0), (10, 0), (6, None)], "doc_id long, toxic int")
    for known in (labels, labels.filter("toxic = 0"), labels.limit(0)):
        scores = [r["score"] for r in score_toxicity(odd_documents, fit_on_labels(odd_documents, known), "doc_id").collect()]
        assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)

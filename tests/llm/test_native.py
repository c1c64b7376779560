import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetlake.llm.quality_rules import judge_quality, keep_good, learn_rules, text_statistics
from fleetlake.llm.set_hash import combine, compare_edited, fingerprint, likeness
from fleetlake.sources.tables import read_table


def statistics(text):
    """The same figures by plain loops."""
    data = (text or "").encode()
    words, seen, repeated = data.split(), set(), 0
    for line in data.split(b"\n"):
        if line.split():
            repeated += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    return len(words), sum(len(w.decode()) for w in words), len(re.findall(rb"[#*$%&|<>]", data)), repeated, len(inside)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_equal_brute_force(odd_documents, spark, data_dir):
    for df in (odd_documents, read_table(spark, f"{data_dir}/sf0.001", "documents")):
        for row in text_statistics(df).collect():
            assert tuple(row[c] for c in COLUMNS) == statistics(row["text"])


def test_rules_separate_low_quality(documents, spark):
    good = [(i, " ".join(f"w{(i * 7 + k) % 900}" for k in range(40 + i % 30))) for i in range(150)]
    bad = [(1000 + i, " ".join(f"w{(i * 5 + k) % 900}##" for k in range(40 + i % 30))) for i in range(60)]
    df = documents(good + bad)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad], "doc_id long, quality int")
    assert {r["doc_id"] for r in judge_quality(df, labels).filter("kept").collect()} == {i for i, _ in good}
    assert keep_good(df, labels).columns == df.columns
    assert learn_rules(text_statistics(df), labels.filter("quality = 1")) == []
    assert judge_quality(df.limit(0), labels).count() == 0


def test_paragraph_order_is_ignored_and_parts_come_and_go(spark):
    df = spark.createDataFrame([("one a. one b\ntwo\nthree", "three\none a. one b\ntwo", "two\ntwo", "one a. one c\ntwo\nthree")],
                               "a string, b string, c string, d string")
    a, b, c, d = (fingerprint(F.col(x)) for x in "abcd")
    prints = df.select(a.alias("a"), b.alias("b"), c.alias("c"), d.alias("d"))
    row = prints.select(F.col("a") == F.col("b"), combine(combine(F.col("a"), F.col("c")), F.col("c"), -1) == F.col("a"),
                        F.col("a") == F.col("d"), likeness(F.col("a"), F.col("d")), likeness(F.col("a"), F.col("b"))).first()
    assert list(row[:3]) == [True, True, False] and 0.3 < row[3] < 1 and row[4] == 1


def test_very_long_texts_resemble_their_halves(spark):
    # A line is one part as a line and one as a sentence, both with the same hash.
    df = spark.createDataFrame([tuple("\n".join(f"line {i}" for i in range(n)) for n in (40_000, 20_000))], "a string, b string")
    prints = df.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    assert abs(prints.select(likeness(F.col("a"), F.col("b"))).first()[0] - 0.5 ** 0.5) < 0.1


def test_edited_texts_take_the_next_document(odd_documents, spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001", "documents")
    texts = [r["text"] or "" for r in df.orderBy("doc_id").collect()]
    for row in compare_edited(df).orderBy("doc_id").collect():
        own, following = texts[row["doc_id"]], texts[(row["doc_id"] + 1) % len(texts)]
        half = len(own) // 2
        assert row["n_chars"] == len(own)
        assert row["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()
    rows = compare_edited(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r[c] <= 1 for r in rows for c in ("near_edited", "near_next"))
    assert compare_edited(df.limit(0)).count() == 0

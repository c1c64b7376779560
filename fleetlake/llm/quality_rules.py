"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering: a rule is a conjunction of thresholds on statistics.  It grows by
the condition that best separates low-quality texts on one part of the labelled texts
and is pruned on the rest; then the texts it covers leave, and the next rule is
learned.  The rules end up as one ordered Spark conditional expression.

Everything runs as DataFrame operations.  Learning reads only counts by statistic and
quantile, a few dozen rows however many texts are labelled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import new_path

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5

@dataclass(frozen=True)
class Condition:
    """``statistic >= cut`` or ``statistic < cut``."""

    statistic: str
    at_least: bool
    cut: float

    def column(self) -> Column:
        value = statistics()[self.statistic]
        return value >= self.cut if self.at_least else value < self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.cut:g}"


def statistics() -> dict[str, Column]:
    """What rules may test, from the columns of ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
    }


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are separated by ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words inside any run of five words that the
    text has twice or more.  A null text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    df = documents.withColumns({"_words": F.filter(F.split(text, SPACE), lambda x: x != ""), "_lines": lines})
    size = F.size("_words")
    runs = F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(0), size - WINDOW), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))))
    df = df.withColumns({
        "n_words": size.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": runs,
    }).drop("_words", "_lines")
    # Only texts with a repeated run go on: their runs are sorted, equal ones become neighbours.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    df = df.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.drop("_runs")
    same = lambda x, k: (F.get("_sorted", k - 1)["h"] == x["h"]) | (F.get("_sorted", k + 1)["h"] == x["h"])
    starts = F.array_sort(F.transform(F.filter("_sorted", lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")


def base_failed() -> Column:
    """Texts of under ten words, and those with over a fifth of their words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_rules(measured: DataFrame, labels: DataFrame, most_rules: int = 8, most_conditions: int = 3,
                precision: float = 0.9, quantiles: int = 32) -> list[list[Condition]]:
    """Rules for low quality, in order, from ``text_statistics`` and labels (``quality`` 0 or 1).

    A rule is only taken if at least ``precision`` of the labelled texts it covers on
    the pruning part are of low quality, so good texts stay.  Without labels of both
    kinds there are no rules.
    """
    spark = measured.sparkSession
    labels = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg((1 - F.min("quality")).alias("low"))
    values = statistics()
    known = measured.join(labels, "doc_id").select(
        "low", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"), *(v.alias(n) for n, v in values.items()))
    known.write.parquet(path := new_path(spark, "labelled-statistics"))
    known = spark.read.parquet(path)
    shares = [i / quantiles for i in range(1, quantiles)]
    # Cuts come from either kind of text, so a rare kind has its own.
    found = known.groupBy("low").agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in values)).collect()
    if len(found) < 2:
        return []
    cuts = {n: sorted({c for row in found for c in row[n]}) for n in values}
    bins = {n: reduce(lambda a, b: a + b, ((F.col(n) >= c).cast("int") for c in cuts[n])) for n in values}
    known.select("low", "pruning", *(b.alias(n) for n, b in bins.items())).groupBy("low", "pruning", *values).count().write.parquet(
        path := new_path(spark, "binned-statistics"))
    left = spark.read.parquet(path)

    def test(name: str, at_least: bool, place: int) -> Column:
        return F.col(name) >= place if at_least else F.col(name) < place

    rules: list[list[Condition]] = []
    while len(rules) < most_rules:
        rule: list[tuple[str, bool, int]] = []
        covered = left.filter("NOT pruning")
        while len(rule) < most_conditions:
            step = _best_condition(covered, list(values))
            if step is None:
                break
            rule.append(step)
            covered = covered.filter(test(*step))
        if not rule:
            break
        # Pruning: the beginning of the rule that does best on texts it wasn't grown on.
        begun = [reduce(and_, (test(*c) for c in rule[:k + 1])) for k in range(len(rule))]
        sums = left.filter("pruning").agg(*(F.coalesce(F.sum(F.when(b & (F.col("low") == low), F.col("count"))), F.lit(0))
                                            for b in begun for low in (1, 0))).first()
        worth = [(sums[2 * k] - sums[2 * k + 1]) / max(1, sums[2 * k] + sums[2 * k + 1]) for k in range(len(rule))]
        best = max(range(len(rule)), key=lambda k: worth[k])
        if (worth[best] + 1) / 2 < precision or not sums[2 * best]:
            break
        rules.append([Condition(n, at_least, cuts[n][place - 1]) for n, at_least, place in rule[:best + 1]])
        left = left.filter(~begun[best])
    return rules


def _best_condition(covered: DataFrame, names: list[str]) -> tuple[str, bool, int] | None:
    """The threshold with the largest information gain over the low-quality texts it keeps."""
    cells = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("place")) for n in names))).alias("cell")
    rows = covered.select("low", "count", cells).groupBy("cell.name", "cell.place").agg(
        F.sum(F.col("count") * F.col("low")).alias("low"), F.sum("count").alias("n")).collect()
    per = {n: sorted((r["place"], r["low"], r["n"]) for r in rows if r["name"] == n) for n in names}
    low, n = (sum(x[i] for x in per[names[0]]) for i in (1, 2))
    if not low or low == n:
        return None
    best, chosen = 0.0, None
    for name in names:
        below_low = below = 0
        for place, here_low, here in per[name]:
            if below:
                for at_least, l, m in ((True, low - below_low, n - below), (False, below_low, below)):
                    gain = l * (log2(l / m) - log2(low / n)) if l else 0
                    if gain > best + 1e-9:
                        best, chosen = gain, (name, at_least, place)
            below_low, below = below_low + here_low, below + here
    return chosen


def verdict(rules: list[list[Condition]]) -> Column:
    """True for texts that no rule rejects: one conditional expression in the rules' order."""
    column = F.lit(True)
    for rule in reversed(rules):
        column = F.when(reduce(and_, (c.column() for c in rule)), False).otherwise(column)
    return column


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``text_statistics`` of all documents with ``base_failed`` and ``kept``.

    The rules are learned from the labelled ones among them.  ``kept`` is false where
    ``base_failed`` is true or a rule applies.  Columns of ``documents`` other than the
    text stay.  An empty table gives an empty one.
    """
    spark = documents.sparkSession
    text_statistics(documents).drop("text").write.parquet(path := new_path(spark, "text-statistics"))
    measured = spark.read.parquet(path)
    rules = learn_rules(measured, labels)
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    spark = documents.sparkSession
    packed = documents.select("doc_id", "text", F.struct(*documents.columns).alias("row"))
    text_statistics(packed).drop("text").write.parquet(path := new_path(spark, "measured-documents"))
    measured = spark.read.parquet(path)
    rules = learn_rules(measured.drop("row"), labels)
    return measured.filter(~base_failed() & verdict(rules)).select("row.*")

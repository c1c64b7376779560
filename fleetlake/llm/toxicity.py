"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A feature is the share of a text's words that hold an n-gram, times the logarithm of how
much more often toxic training texts hold it than others.  N-grams stay within a word
and know its start and end, so each word adds one fixed amount to a text's score and
is looked at only once however often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import WordMemo, text_slices
from fleetlake.session import ship_package

#: Lengths of n-grams, word start and end counted as characters.
LENGTHS = range(3, 10)
#: N-grams are hashed into so many features.
FEATURES = 1 << 20
#: Words that every text has besides its own and that say nothing: steadies very short texts.
NEUTRAL_WORDS = 5


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The features of each word's n-grams, and the word that each belongs to."""
    text = "".join(f" {w.decode('utf-8', 'replace').lower()}\n" for w in words)
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = letters == 10
    owner = np.cumsum(ends) - ends
    rolling, found, owners = np.zeros(len(letters), np.uint64), [], []
    for n in range(1, LENGTHS[-1] + 1):
        size = len(letters) - n + 1
        if size <= 0:
            break
        rolling = (rolling[:size] + letters[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        if n in LENGTHS:
            whole = owner[:size] == owner[n - 1:]
            found.append((rolling[whole] ^ rolling[whole] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(44))
            owners.append(owner[:size][whole])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def margin(model: ToxicityModel, text: bytes) -> float:
    """The logit of a text's score."""
    words = text.lower().split()
    return float(model.weights[ngrams(words)[0]].sum() / (len(words) + NEUTRAL_WORDS) + model.bias)


def fit_calibrated(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """``fit_toxicity``, with scores that are probabilities for texts outside the training set.

    A classifier with so many features is too sure of its own training texts.  So each
    half is scored by a model of the other one, and a logistic curve through these
    margins stretches and shifts the final model's.
    """
    toxic = np.asarray(toxic, float)
    model, half = fit_toxicity(texts, toxic), np.zeros(len(toxic), bool)
    for kind in (0, 1):
        half[np.flatnonzero(toxic == kind)[::2]] = True
    if min(toxic[half].sum(), toxic[~half].sum(), (1 - toxic[half]).sum(), (1 - toxic[~half]).sum()) < 5:
        return model
    margins = np.zeros(len(toxic))
    for part in (half, ~half):
        other = fit_toxicity([t for t, p in zip(texts, part) if not p], toxic[~part])
        margins[part] = [margin(other, t) for t, p in zip(texts, part) if p]
    margins = np.clip(margins, -5, 5)  # a mislabelled text shouldn't flatten the curve
    # Targets just short of 0 and 1 keep the curve finite if the margins separate both kinds.
    target = np.where(toxic > 0, 1 - 1 / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2))
    columns, curve = np.stack([margins, np.ones(len(toxic))]), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method
        guess = 1 / (1 + np.exp(-curve @ columns))
        slope = columns @ (guess - target) + 1e-3 * (curve - [1, 0])
        step = np.linalg.solve(columns * (guess * (1 - guess)) @ columns.T + 1e-3 * np.eye(2), slope)
        curve = curve - np.clip(step, -0.5, 0.5)
    if not np.isfinite(curve).all() or curve[0] <= 0:
        return model
    return ToxicityModel((model.weights * curve[0]).astype(np.float32), float(model.bias * curve[0] + curve[1]))


def fit_toxicity(texts: list[bytes], toxic: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> ToxicityModel:
    """Logistic regression on the scaled n-gram shares of whole texts.

    Without texts of both kinds every text scores the share of toxic ones.
    """
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model = ToxicityModel(np.zeros(FEATURES, np.float32), float(np.log(share / (1 - share))))
    if toxic.sum() in (0, len(toxic)):
        return model
    features, shares = [], []
    holding, toxic_holding = np.zeros(FEATURES), np.zeros(FEATURES)
    for text, kind in zip(texts, toxic):
        words = Counter(text.lower().split())
        found, owner = ngrams(list(words))
        found, at = np.unique(found, return_inverse=True)
        times = np.fromiter(words.values(), float, len(words))
        features.append(found.astype(np.int32))
        shares.append((np.bincount(at, times[owner], len(found)) / (times.sum() + NEUTRAL_WORDS)).astype(np.float32))
        holding[found] += 1
        toxic_holding[found] += kind
    ratio = np.log((toxic_holding + 0.5) / (toxic.sum() + 1)) - np.log((holding - toxic_holding + 0.5) / (len(toxic) - toxic.sum() + 1))
    ratio[(holding < 3) | (np.abs(ratio) < 1)] = 0  # too rare, or about as frequent in both
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(f) for f in features])
    features, shares = np.concatenate(features), np.concatenate(shares)
    use = ratio[features] != 0
    rows, values = rows[use], shares[use] * ratio[features[use]]
    columns, places = np.unique(features[use], return_inverse=True)
    if not len(columns):
        return model
    scale = np.sqrt(np.bincount(places, values**2).mean()) + 1e-12
    values /= scale
    # Toxic texts are the fewer ones; they count more, but not as much as all others together.
    importance = np.where(toxic > 0, np.sqrt((len(toxic) - toxic.sum()) / toxic.sum()), 1) / len(toxic)
    weights, bias = np.zeros(len(columns)), model.bias
    first, second = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    for step in range(1, steps + 1):  # Adam on the whole batch
        margin = np.bincount(rows, values * weights[places], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * importance
        slope = np.append(np.bincount(places, values * error[rows], len(columns)) + penalty * weights, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    model.weights[columns] = weights * ratio[columns] / scale
    model.bias = float(bias)
    return model


def fit_on_labels(documents: DataFrame, labels: DataFrame, most: int = 1000) -> ToxicityModel:
    """A model from labelled documents: at most ``most`` toxic and ``most`` other ones.

    If there are more, those whose ids hash lowest are taken, whole texts each.
    """
    known = documents.join(labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    known = known.select("doc_id", "toxic", F.xxhash64("doc_id").alias("place"))
    chosen = [known.filter(F.col("toxic") == kind).orderBy("place", "doc_id").limit(most) for kind in (0, 1)]
    chosen = chosen[0].union(chosen[1]).select("doc_id", "toxic").distinct()
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").toArrow()
    return fit_calibrated([t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()], rows.column("toxic").to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel, *keep: str | Column, with_text: bool = False) -> DataFrame:
    """The ``keep`` columns and ``score`` (0 to 1, higher: likelier toxic) of every whole text.

    Null and empty texts have no feature and get the model's base rate.  Repeated rows give
    repeated results, an empty table an empty one.  ``with_text`` returns ``text`` too.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = documents.select(*keep, "text")
    schema = (rows.select("*") if with_text else rows.drop("text")).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def word_scores(words: list[bytes]) -> Iterator[float]:
            for at in range(0, len(words), 20_000):
                part = words[at:at + 20_000]
                found, owner = ngrams(part)
                yield from np.bincount(owner, shared.value.weights[found], len(part)).tolist()

        memo = WordMemo(word_scores)
        for part, texts in text_slices(batches, most=2 << 20):
            split = [t.lower().split() for t in texts]
            memo.learn(split)
            sums = np.array([sum(map(memo.__getitem__, words)) / (len(words) + NEUTRAL_WORDS) for words in split])
            score = 1 / (1 + np.exp(-np.clip(sums + shared.value.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns[:len(schema) - 1], pa.array(score)], schema.names)

    return rows.mapInArrow(run, schema)

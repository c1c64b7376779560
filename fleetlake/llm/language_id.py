"""Language identification: the language whose byte-context model codes a text shortest.

Contexts reach back to the start of a word, so a word has one code length per language
and is scored only once however often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from fleetlake.llm import ppm
from fleetlake.llm.texts import WordMemo, text_slices
from fleetlake.session import ship_package

#: What a text without a single letter gets.
UNDETERMINED = "und"


def fit_languages(documents: DataFrame, per_language: int = 300) -> dict[str, ppm.ContextModel]:
    """One model for each non-null ``lang``, from whole texts.

    Each is fitted on at most ``per_language`` documents, those whose ids hash lowest.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= per_language).select("doc_id", "lang").distinct())
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).collect()
    words: dict[str, Counter] = {}
    for row in rows:
        words.setdefault(row["lang"], Counter()).update(row["text"].encode().lower().split())
    return {lang: ppm.fit_words(own) for lang, own in words.items()}


def code_lengths(models: list[ppm.ContextModel], words: list[bytes]) -> list[bytes]:
    """For each word its log10 probabilities under all models, as 32-bit floats."""
    names, owner = ppm.word_keys(words)
    sums = np.zeros((len(words), len(models)), np.float32)
    for m, model in enumerate(models):
        sums[:, m] = np.bincount(owner, model.costs(names), len(words))
    width, data = 4 * len(models), sums.tobytes()
    return [data[at:at + width] for at in range(0, width * len(words), width)] if models else [b""] * len(words)


def identify(documents: DataFrame, models: dict[str, ppm.ContextModel], *keep: str | Column) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the probability of the language given the text, all languages being
    equally likely beforehand.  Null texts and texts without a letter get ``und`` and
    score 0, as does everything if there are no models.  Equal scores go to the
    language that sorts first.
    """
    spark = documents.sparkSession
    ship_package(spark)
    names = sorted(models)
    shared = spark.sparkContext.broadcast([models[n] for n in names])
    rows = documents.select(*keep, "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("_letters"))
    schema = rows.drop("text", "_letters").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(lambda words: code_lengths(shared.value, words))
        for part, texts in text_slices(batches):
            letters = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            split = [t.lower().split() if ok else [] for t, ok in zip(texts, letters)]
            memo.learn(split)
            scores = np.array([np.frombuffer(b"".join(map(memo.__getitem__, words)), np.float32)
                              .reshape(-1, max(1, len(names))).sum(axis=0, dtype=float) for words in split])
            best = scores.argmax(axis=1)
            score = 1 / np.power(10.0, scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            found = [names[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-2], pa.array(found, pa.string()), pa.array(np.where(letters, score, 0.0))],
                schema.names)

    return rows.mapInArrow(run, schema)

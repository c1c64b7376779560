"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept, written as Parquet and read again:
low-quality documents go, toxic ones go, boilerplate lines go, one document of each
group of near-duplicates stays, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import jobs
from fleetlake.llm.line_templates import drop_recurring_lines
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.quality_rules import keep_good
from fleetlake.llm.simhash import keep_one_of_each
from fleetlake.llm.toxicity import fit_on_labels, score_toxicity
from fleetlake.session import new_path
from fleetlake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't call toxic."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    kept = score_toxicity(docs, model, others, with_text=True).filter(F.col("score") < jobs.TOXIC)
    return kept.select("row.*", "text").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across them; ``n_chars`` follows the text."""
    cleaned = drop_recurring_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result lies in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := new_path(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
    return docs

"""Named jobs over the ``documents`` table, each ``job(spark, base_folder) -> DataFrame``.

Held-out documents are chosen by their ids, so every run and every job agrees on them.
Tokenizer files lie in the folder that TOKENIZER_DIR names on every node.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.bpe import encode_and_decode
from fleetlake.llm.language_id import fit_languages, identify
from fleetlake.llm.lexical_search import search
from fleetlake.llm.line_templates import drop_recurring_lines
from fleetlake.llm.lm_scoring import score_documents
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.quality_rules import judge_quality
from fleetlake.llm.set_hash import compare_edited
from fleetlake.llm.simhash import near_duplicates
from fleetlake.llm.texts import remainder
from fleetlake.llm.token_counts import count_tokens
from fleetlake.llm.toxicity import fit_on_labels, score_toxicity
from fleetlake.llm.vector_codes import compress_vectors, error_by_label
from fleetlake.llm.warc import read_archives, write_archives
from fleetlake.session import new_path
from fleetlake.sources.tables import read_table

#: A text is called toxic from this score on.
TOXIC = 0.7
SEQUENCE_LENGTH = 2048


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, base, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = fit_on_labels(documents.filter(~held_out), read_table(spark, base, "labels"))
    scored = score_toxicity(documents, model, "doc_id", held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    return judge_quality(documents, read_table(spark, base, "labels"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    return score_documents(read_table(spark, base, "documents"), remainder("doc_id", 7) == 2)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of fixed length."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer("word_bpe_49k.json"), SEQUENCE_LENGTH)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return encode_and_decode(read_table(spark, base, "documents"), tokenizer("word_bpe_49k.json"))


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, base, "documents"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, base, "documents"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return compare_edited(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, base, "documents")
    held_out = remainder("doc_id", 3) == 1
    return identify(documents, fit_languages(documents.filter(~held_out)), "doc_id", held_out.alias("held_out"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """The number of tokens in every document under a unigram vocabulary."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer("piece_bpe_32k.model"))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """What WARC archives of all web pages hold when they are read back."""
    write_archives(read_table(spark, base, "pages"), path := new_path(spark, "archives"))
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """A code of eight bytes for every embedding, and how much it loses."""
    coded, codebooks = compress_vectors(read_table(spark, base, "embeddings"))
    return error_by_label(coded).withColumn("codebooks_sha256", F.lit(codebooks))

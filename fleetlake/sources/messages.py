"""Messages from any streaming source, with JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_message_stream(spark: SparkSession, fmt: str, options: Mapping[str, str], schema: str | None = None) -> DataFrame:
    """A stream with the text of each message in ``payload``.

    ``fmt`` and ``options`` are those of the source, for example ``kafka`` with its servers and topic,
    or ``text`` with a ``path``.  The message is the source's column ``value``, as text or bytes.
    Sources that can't tell their columns, such as Parquet files, need a ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load().select(F.col("value").cast("string").alias("payload"))


def parse_payload(messages: DataFrame, fields: T.StructType) -> DataFrame:
    """Adds ``valid`` and the ``fields`` of each payload.

    Only a whole JSON object is valid.  A field that it lacks, or that has another type, is null; a
    payload that isn't valid has nulls in all fields, even if part of it could be read.
    """
    # Inside brackets, so that text after the object is an error.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    alone = F.schema_of_variant(listed).startswith("ARRAY<OBJECT") & F.try_variant_get(listed, "$[1]", "string").isNull()
    valid = F.coalesce(alone, F.lit(False))
    parsed = messages.withColumn("valid", valid).withColumn(
        "_fields", F.when(F.col("valid"), F.from_json("payload", fields)))
    return parsed.select("payload", "valid", *[F.col("_fields")[f.name].alias(f.name) for f in fields])

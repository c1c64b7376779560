"""Streaming ingest of equipment messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import new_path
from fleetlake.sources.messages import parse_payload, read_message_stream
from fleetlake.sources.tables import TELEMETRY_SCHEMA
from fleetlake.streaming.store import drain


def ingest_equipment_messages(spark: SparkSession, fmt: str, options: Mapping[str, str], schema: str | None = None,
                              fields: T.StructType = TELEMETRY_SCHEMA, out: str | None = None) -> DataFrame:
    """Every message there is, parsed, with ``valid`` false and null fields for broken ones.

    Broken payloads also go to ``errors`` under ``out`` as text, one on each line.  Called again with
    the same ``out`` it takes only messages that are new.
    """
    out = out or new_path(spark, "equipment_messages")

    def each(batch: DataFrame, number: int) -> None:
        parse_payload(batch, fields).write.mode("overwrite").parquet(f"{out}/messages/batch={number}")
        stored = spark.read.parquet(f"{out}/messages/batch={number}")
        stored.filter("NOT valid").select(F.coalesce("payload", F.lit(""))).write.mode("overwrite").text(f"{out}/errors/batch={number}")

    drain(read_message_stream(spark, fmt, options, schema), out, each)
    columns = T.StructType([*fields.fields, T.StructField("valid", T.BooleanType())])
    return spark.read.schema(columns).parquet(f"{out}/messages").select(*columns.names)

"""Readers for raw file drops: CSV batches with differing headers, recursive JSON."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_batches(spark: SparkSession, prefix: str, schema: T.StructType, glob: str = "*.csv",
                     sep: str = ",") -> DataFrame:
    """Every CSV file under ``prefix`` (recursively, no file cap), stacked by column name.

    Files may have different header lines.  All files are read in one text scan;
    each file's header is its first line (the first row of the split that starts
    at byte 0), and every data line is mapped to its file's column names, so
    a missing column is null and column order does not matter.  Fields are not
    quoted.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(prefix)
                  .select("value", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_block_start").alias("_start"),
                          F.monotonically_increasing_id().alias("_id")))
    headers = (lines.filter(F.col("_start") == 0).groupBy("_file")
                    .agg(F.min_by(F.struct("value", "_id"), "_id").alias("_h"))
                    .select("_file", F.col("_h.value").alias("_header"), F.col("_h._id").alias("_hid")))
    data = lines.join(headers, "_file").filter(F.col("_id") != F.col("_hid"))
    data = data.filter(F.length(F.regexp_replace("value", r"[\r\n]", "")) > 0)
    header = F.regexp_replace(F.col("_header"), "\r$", "")
    line = F.regexp_replace(F.col("value"), "\r$", "")
    row = F.map_from_arrays(F.split(header, sep, -1), F.split(line, sep, -1))
    data = data.select(row.alias("_row"))
    cols = []
    for f in schema.fields:
        text = F.try_element_at(F.col("_row"), F.lit(f.name))
        text = F.when(text != "", text)
        if isinstance(f.dataType, T.TimestampType):
            value = F.try_to_timestamp(text)
        else:
            value = text.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return data.select(*cols)


def read_quoted_csv(spark: SparkSession, prefix: str, schema: T.StructType, glob: str = "*.csv") -> DataFrame:
    """Every CSV file with a header under ``prefix``, each field exactly as it was written.

    Quoted fields may hold separators, line breaks and doubled quotes; a backslash is a plain
    character.  An empty field is null and a pair of quotes is empty text.  Times are ISO-8601
    text; what can't be read as its column's type is null.  A record may span lines, so a
    file is read by one task, as a stream.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    absent = f"null-{uuid.uuid4().hex}"  # text that no field has, so that empty text isn't taken for null
    rows = (spark.read.schema(text).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
                 .option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
                 .option("nullValue", absent).option("emptyValue", "").option("maxCharsPerColumn", "-1").csv(prefix))
    return rows.select(*[(F.try_to_timestamp(f.name) if isinstance(f.dataType, T.TimestampType)
                          else F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema])


def read_telemetry_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Recursive JSON scan with a declared schema (unknown keys are ignored)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)

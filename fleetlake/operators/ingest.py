"""Stream-record validation and enrichment, telemetry mapping, payload schema drift.

Records arrive as envelopes whose ``kinesis.data`` is base64 of UTF-8 JSON.  The
whole decode-validate-enrich path is built-in expressions (``try_to_binary``,
``try_validate_utf8``, ``try_parse_json`` and variant functions), so a bad
record becomes ``ProcessingFailed`` on its own row and never fails a batch; the
same functions serve batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import fahrenheit, is_anomaly, utc_parts

REQUIRED_KEYS = ("device_id", "timestamp", "temperature", "humidity")
BASE64_SHAPE = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# ISO-8601 date-time: optional fraction, optional trailing Z (no zone means UTC).
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?\z"
NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
# Epoch seconds that stay inside the timestamp range (years 0001-9999).
EPOCH_LIMIT = 253402300799


def decode_payload(data: Column) -> Column:
    """base64 text -> UTF-8 text -> JSON value (variant); null at the first failure."""
    raw = F.when(data.rlike(BASE64_SHAPE), F.try_to_binary(data, F.lit("base64")))
    text = F.try_validate_utf8(raw.cast("string"))
    return F.try_parse_json(text)


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null, object or array."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), None)
             .when(F.is_variant_null(v), "null")
             .when(s == "STRING", "string")
             .when(s.rlike(NUMERIC_KINDS), "number")
             .when(s == "BOOLEAN", "boolean")
             .when(s.startswith("OBJECT"), "object")
             .when(s.startswith("ARRAY"), "array")
             .otherwise("other"))


def field(v: Column, name: str) -> Column:
    """A top-level field of a JSON object variant; SQL null when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 date-time text to a UTC timestamp; null when it has another shape."""
    cleaned = F.regexp_replace(F.regexp_replace(text, "Z$", ""), " ", "T")
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]")))


def normalize_timestamp(v: Column) -> Column:
    """A JSON number is epoch seconds (UTC); a string is ISO-8601; else null."""
    kind = json_kind(v)
    seconds = F.try_variant_get(v, "$", "double")
    epoch = F.when((kind == "number") & (F.abs(seconds) <= EPOCH_LIMIT),
                   F.timestamp_micros(F.round(seconds * 1_000_000).cast("long")))
    iso = F.when(kind == "string", parse_iso_utc(F.try_variant_get(v, "$", "string")))
    return F.coalesce(epoch, iso)


def transform_records(envelopes: DataFrame) -> DataFrame:
    """Validate and enrich each envelope; one row per ``recordId``.

    Ok when the payload decodes to a JSON object holding the four required keys,
    temperature and humidity are numbers and the timestamp normalises.  Ok rows
    get event time, Fahrenheit, anomaly flag, UTC date parts and ``data``: base64
    of the object with every input key kept, the timestamp in ISO form and the
    added fields.  Failed rows carry only their id and result.
    """
    v = decode_payload(F.col("kinesis.data"))
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    df = envelopes.select("recordId", "kinesis", obj.alias("_v"))
    t_kind, h_kind = json_kind(field(F.col("_v"), "temperature")), json_kind(field(F.col("_v"), "humidity"))
    event_time = normalize_timestamp(field(F.col("_v"), "timestamp"))
    has_keys = F.lit(True)
    for k in REQUIRED_KEYS:
        has_keys = has_keys & field(F.col("_v"), k).isNotNull()
    df = df.withColumns({
        "event_time": event_time,
        "temperature": F.try_variant_get("_v", "$.temperature", "double"),
        "humidity": F.try_variant_get("_v", "$.humidity", "double"),
        "device_id": F.when(~F.is_variant_null(field(F.col("_v"), "device_id")),
                            F.coalesce(F.try_variant_get("_v", "$.device_id", "string"),
                                       F.to_json(field(F.col("_v"), "device_id")))),
    })
    ok = (F.col("_v").isNotNull() & has_keys & (t_kind == "number") & (h_kind == "number")
          & F.col("event_time").isNotNull())
    df = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    parts = utc_parts("event_time")
    enriched = {
        "temperature_fahrenheit": fahrenheit("temperature"),
        "anomaly_flag": is_anomaly("temperature", "humidity"),
        **parts,
    }
    df = df.withColumns(enriched)
    added = F.map_from_arrays(
        F.array(*[F.lit(k) for k in ["timestamp", "temperature_fahrenheit", "anomaly_flag",
                                     "year", "month", "day", "hour"]]),
        F.array(F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").cast("variant"),
                *[F.col(c).cast("variant") for c in ["temperature_fahrenheit", "anomaly_flag",
                                                    "year", "month", "day", "hour"]]))
    kept = F.map_filter(F.try_variant_get("_v", "$", "map<string,variant>"),
                        lambda k, _: ~k.isin("timestamp", "temperature_fahrenheit", "anomaly_flag",
                                             "year", "month", "day", "hour"))
    payload = F.to_json(F.map_concat(kept, added))
    data = F.regexp_replace(F.base64(F.encode(payload, "UTF-8")), r"[\r\n]", "")
    out_cols = ["device_id", "event_time", "temperature", "humidity", "temperature_fahrenheit",
                "anomaly_flag", "year", "month", "day", "hour"]
    return df.select(
        "recordId",
        F.when(F.col("_ok"), "Ok").otherwise("ProcessingFailed").alias("result"),
        *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in out_cols],
        F.when(F.col("_ok"), data).alias("data"),
        # Kept for downstream jobs (stream landing, de-duplication); not part of the record result.
        F.col("kinesis"),
        F.when(F.col("_ok") & (json_kind(field(F.col("_v"), "pressure")) == "number"),
               F.try_variant_get("_v", "$.pressure", "double")).alias("pressure"),
    )


RECORD_RESULT_COLUMNS = ["recordId", "result", "device_id", "event_time", "temperature", "humidity",
                         "temperature_fahrenheit", "anomaly_flag", "year", "month", "day", "hour", "data"]


# Expected top-level payload fields and their JSON kinds.
EXPECTED_PAYLOAD = {"device_id": "string", "timestamp": "string", "temperature": "number",
                    "humidity": "number", "pressure": "number", "location": "object",
                    "metadata": "object"}


def schema_drift(envelopes: DataFrame, expected: dict[str, str] = EXPECTED_PAYLOAD) -> DataFrame:
    """Missing, extra and retyped payload fields against ``expected``, with record counts.

    Every envelope's fields are exploded with ``variant_explode`` (one row per
    key), compared with the expected kinds, and counted per field, change and
    observed kind: a single aggregation over all records.
    """
    v = decode_payload(F.col("kinesis.data"))
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    df = envelopes.select(obj.alias("_v"))
    unreadable = df.filter(F.col("_v").isNull()).select(
        F.lit("*").alias("field"), F.lit("unreadable").alias("change"),
        F.lit(None).cast("string").alias("observed_kind"))
    objs = df.filter(F.col("_v").isNotNull())
    present = objs.select(F.explode(F.try_variant_get("_v", "$", "map<string,variant>")))
    present = present.withColumn("kind", json_kind(F.col("value")))
    exp = F.create_map(*[x for k, t in expected.items() for x in (F.lit(k), F.lit(t))])
    present = present.withColumn("_want", F.element_at(exp, F.col("key")))
    extra_or_retyped = present.filter(F.col("_want").isNull() | (F.col("_want") != F.col("kind"))).select(
        F.col("key").alias("field"),
        F.when(F.col("_want").isNull(), "extra").otherwise("retyped").alias("change"),
        F.col("kind").alias("observed_kind"))
    missing_checks = [F.when(field(F.col("_v"), k).isNull(), F.lit(k)) for k in expected]
    missing = objs.select(F.explode(F.filter(F.array(*missing_checks), lambda x: x.isNotNull())).alias("field")) \
        .select("field", F.lit("missing").alias("change"), F.lit(None).cast("string").alias("observed_kind"))
    return (unreadable.unionByName(extra_or_retyped).unionByName(missing)
            .groupBy("field", "change", "observed_kind").agg(F.count("*").alias("records")))


def skip_processed(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records of ``batch`` whose dedup key is not in ``ledger``, each key once.

    The key is ``partitionKey + '_' + sequenceNumber``; the earliest arrival of a
    key survives (ties: smallest recordId).  The ledger join is an anti join,
    shuffled on the key, or broadcast when the ledger is small enough.
    """
    keyed = batch.select(
        "recordId",
        F.concat_ws("_", "kinesis.partitionKey", "kinesis.sequenceNumber").alias("dedup_key"),
        F.col("kinesis.approximateArrivalTimestamp").alias("arrival_time"))
    first = (keyed.groupBy("dedup_key")
                  .agg(F.min_by(F.struct("recordId", "arrival_time"),
                                F.struct("arrival_time", "recordId")).alias("_first"))
                  .select(F.col("_first.recordId").alias("recordId"), "dedup_key",
                          F.col("_first.arrival_time").alias("arrival_time")))
    return first.join(ledger.select("dedup_key").distinct(), "dedup_key", "left_anti") \
                .select("recordId", "dedup_key", "arrival_time")


def ledger_keys(envelopes: DataFrame) -> DataFrame:
    """Dedup keys of already processed envelopes."""
    return envelopes.select(
        F.concat_ws("_", "kinesis.partitionKey", "kinesis.sequenceNumber").alias("dedup_key")).distinct()


# ---------------------------------------------------------------- telemetry

TELEMETRY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?\z"


def parse_telemetry_time(text: Column) -> Column:
    """ISO-8601 date-time in UTC ('T' or space, optional fraction, optional Z); else null."""
    return parse_iso_utc(text)


def apply_mapping(telemetry: DataFrame) -> DataFrame:
    """Telemetry messages to ``event_timestamp, device_id, sensor1, is_fail``."""
    return telemetry.select(
        parse_telemetry_time(F.col("time")).alias("event_timestamp"),
        F.col("DeviceId").cast("long").alias("device_id"),
        F.col("sensor1").cast("double").alias("sensor1"),
        F.col("isFail").cast("boolean").alias("is_fail"))


def telemetry_quality(telemetry: DataFrame, id_range=(1, 100), sensor1_range=(0.0, 200.0)) -> DataFrame:
    """Flag (keep) invalid device ids and null ``sensor1`` outside its range."""
    dev = F.col("DeviceId")
    return telemetry.withColumns({
        "sensor1": F.when(F.col("sensor1").between(*sensor1_range), F.col("sensor1")),
        "invalid_device_id": ~F.coalesce(dev.between(*id_range), F.lit(False)),
    })


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def first_arrivals(records: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the first in ``order_cols`` (a row_number window)."""
    w = Window.partitionBy(*key_cols).orderBy(*order_cols)
    return records.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

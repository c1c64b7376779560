"""Web access logs: parsing raw lines, quality rules and log reports.

Raw lines are ``timestamp,user_id,url,status`` with no quoting.  Everything is
built-in string, regex and ``try_*`` functions, so malformed input gives nulls,
never a failed job, and no row leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import in_window, to_datetime

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# ASCII white space at either end (space, tab, CR, LF, VT, FF).
ASCII_SPACE_ENDS = r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$"
IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2}|00[0-9])"
IPV4 = rf"^{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}\z"


def read_lines(spark, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def parse_exact_time(text, fmt: str = LOG_TIME_FORMAT, shape: str = LOG_TIME_SHAPE):
    """Text to timestamp only when it has exactly the given shape; else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt)))


def whole_int(text):
    """A whole decimal number (after trimming ASCII white space) in int range; else null."""
    t = F.regexp_replace(text, ASCII_SPACE_ENDS, "")
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def parse_log_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split each line on every comma into its four fields (missing ones null)."""
    parts = F.split(F.col(column), ",", -1)
    return lines.select(
        F.get(parts, 0).alias("ts_text"),
        F.get(parts, 1).alias("user_id"),
        F.get(parts, 2).alias("url"),
        F.get(parts, 3).alias("status_text"))


def extract_domain(url, segment: int = 2):
    """The ``segment``-th piece of the URL split on '/'; negative counts from the end."""
    url = F.col(url) if isinstance(url, str) else url
    pieces = F.split(url, "/", -1)
    if segment >= 0:
        return F.get(pieces, segment)
    return F.try_element_at(pieces, F.lit(segment))


def log_etl(lines: DataFrame, domain_segment: int = 2) -> DataFrame:
    """Raw lines to ``event_timestamp, user_id, domain, http_status_code``.

    Lines without a second field are dropped; an empty user is kept.  Bad times
    and statuses become null and the row stays.
    """
    parsed = parse_log_lines(lines).filter(F.col("user_id").isNotNull())
    return parsed.select(
        parse_exact_time("ts_text").alias("event_timestamp"),
        "user_id",
        extract_domain("url", domain_segment).alias("domain"),
        whole_int(F.col("status_text")).alias("http_status_code"))


def safe_status_cast(lines: DataFrame, column: str = "value") -> DataFrame:
    """The status field as a number only when it is plain unsigned decimal text."""
    raw = F.get(F.split(F.col(column), ",", -1), 3)
    return lines.select(F.col(column).alias("value"), raw.alias("raw_status")).select(
        "value", "raw_status",
        F.when(F.col("raw_status").rlike(r"^[0-9]+\.?[0-9]*\z"),
               F.col("raw_status").try_cast("double")).alias("status_value"))


def enrich_with_master(df: DataFrame, master: DataFrame, left_on: str, right_on: str,
                       columns: list[str]) -> DataFrame:
    """Attach master columns to every row, keeping unmatched rows (left join).

    The master is a dimension keyed by a unique id, so the join never
    multiplies rows; Spark broadcasts it when its size is below the
    broadcast threshold and shuffles both sides otherwise.
    """
    m = master.select(F.col(right_on).alias("_key"), *columns)
    return df.join(m, df[left_on] == m["_key"], "left").drop("_key")


def log_error_rate(parsed: DataFrame, period: str = "hour") -> DataFrame:
    """Share of requests with status >= 500 per domain and period."""
    df = parsed.filter(F.col("event_timestamp").isNotNull())
    return (df.groupBy("domain", F.date_trunc(period, "event_timestamp").alias("hour_start"))
              .agg(F.count("*").alias("requests"),
                   F.count_if(F.col("http_status_code") >= 500).alias("errors"))
              .withColumn("error_rate", F.col("errors") / F.col("requests")))


# ---------------------------------------------------------------- quality rules

def drop_out_of_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows whose value lies in [lo, hi]; nulls are dropped too."""
    return df.filter(F.col(column).between(lo, hi))


def nullify_out_of_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Null a value outside [lo, hi]."""
    return df.withColumn(column, F.when(F.col(column).between(lo, hi), F.col(column)))


def mask_invalid_ipv4(df: DataFrame, column: str = "ip_address", mask: str = "invalid") -> DataFrame:
    """Replace an address that is not dotted-quad IPv4 by ``mask``; null stays null."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isNull(), c).when(c.rlike(IPV4), c).otherwise(F.lit(mask)))


def clamp_negative(df: DataFrame, column: str) -> DataFrame:
    """A negative value becomes 0; null stays null."""
    c = F.col(column)
    return df.withColumn(column, F.when(c < 0, F.lit(0).cast(df.schema[column].dataType)).otherwise(c))


ACCESS_LOG_COLUMNS = ["event_time", "session_id", "user_id", "ip_address", "http_status_code",
                      "bytes_sent", "response_time"]


def apply_access_log_rules(logs: DataFrame) -> DataFrame:
    """Run the access-log rules in order and tag each row with its fate.

    One projection computes every rule, so each input row yields exactly one
    output row with ``outcome`` clean, dropped or quarantined and the rule that
    decided it; the caller splits them with two filters.
    """
    ts = parse_exact_time("timestamp")
    df = logs.withColumn("event_time", ts)
    outcome = (F.when(F.col("event_time").isNull(), F.lit("quarantined"))
                .when(F.col("user_id").isNull(), F.lit("dropped"))
                .otherwise(F.lit("clean")))
    rule = (F.when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
             .when(F.col("user_id").isNull(), F.lit("missing_user")))
    df = df.withColumns({"outcome": outcome, "rule": rule})
    df = nullify_out_of_range(df, "http_status_code", 100, 599)
    df = mask_invalid_ipv4(df, "ip_address")
    df = clamp_negative(df, "bytes_sent")
    return df


def access_log_quality(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows and quarantined rows (with raw timestamp and rule) of the access log."""
    tagged = apply_access_log_rules(logs)
    clean = tagged.filter(F.col("outcome") == "clean").select(*ACCESS_LOG_COLUMNS)
    quarantine = (tagged.filter(F.col("outcome") == "quarantined")
                        .select(F.col("timestamp").alias("raw_timestamp"), *ACCESS_LOG_COLUMNS[1:], "rule"))
    return clean, quarantine


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first in ``order``.

    Null keys form their own group.  ``row_number`` over a window partitioned
    by the keys; session keys are many and small, so no task gets a hot group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_first_per_session(logs: DataFrame) -> DataFrame:
    """The earliest request of each session and user (null times last)."""
    df = logs.withColumn("event_time", parse_exact_time("timestamp"))
    first = keep_first(df, ["session_id", "user_id"], [F.col("event_time").asc_nulls_last()])
    return first.select("session_id", "user_id", "event_time", "ip_address", "http_status_code",
                        "bytes_sent", "response_time")


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per value (null included), most frequent first."""
    return (df.groupBy(column).agg(F.count("*").alias("rows"))
              .orderBy(F.col("rows").desc(), F.col(column).asc_nulls_first()))


# ---------------------------------------------------------------- service logs

# Variant type names of JSON numbers.
NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _json_object(message: str = "message"):
    """The message parsed as a JSON object (variant), or null."""
    v = F.try_parse_json(F.col(message))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def slow_invocations(logs: DataFrame, as_of, ms: float = 5000, hours: int = 1) -> DataFrame:
    """Invocation reports of the last hour whose ``durationMs`` exceeds ``ms``."""
    end = to_datetime(as_of)
    df = logs.filter(in_window("log_time", end - dt.timedelta(hours=hours), end))
    v = _json_object()
    df = df.select("log_time", v.alias("_v"))
    duration_kind = F.schema_of_variant(F.variant_get("_v", "$.durationMs", "variant"))
    numeric = F.coalesce(duration_kind.rlike(NUMERIC_KINDS), F.lit(False))
    df = df.select("log_time",
                   F.when(numeric, F.try_variant_get("_v", "$.durationMs", "double")).alias("duration_ms"),
                   F.try_variant_get("_v", "$.requestId", "string").alias("request_id"))
    return df.filter(F.col("duration_ms") > ms)


def filter_audit_events(logs: DataFrame, code: str = "AccessDenied") -> DataFrame:
    """Audit events whose ``errorCode`` is exactly ``code``."""
    v = _json_object()
    df = logs.select("log_time", v.alias("_v"))
    df = df.filter(F.try_variant_get("_v", "$.errorCode", "string") == code)
    event_text = F.try_variant_get("_v", "$.eventTime", "string")
    return df.select(
        "log_time",
        F.try_to_timestamp(event_text).alias("event_time"),
        F.try_variant_get("_v", "$.eventName", "string").alias("event_name"),
        F.try_variant_get("_v", "$.principal", "string").alias("principal"),
        F.try_variant_get("_v", "$.sourceIp", "string").alias("source_ip"),
        F.try_variant_get("_v", "$.requestId", "string").alias("request_id"))


def slowest_queries(history: DataFrame, as_of, pattern: str, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` slowest queries of the last day whose text contains ``pattern``."""
    end = to_datetime(as_of)
    df = history.filter(in_window("creation_time", end - dt.timedelta(hours=hours), end)
                        & F.col("query").contains(pattern))
    top = df.orderBy(F.col("total_execution_time_in_millis").desc_nulls_last(), "query_id").limit(k)
    return top.select("query_id", "query", "state", "total_execution_time_in_millis",
                      "data_scanned_in_bytes",
                      (F.col("data_scanned_in_bytes") / F.lit(1024 ** 3)).alias("data_scanned_gb"),
                      "query_queue_time_in_millis", "query_planning_time_in_millis",
                      "service_processing_time_in_millis")


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split on single spaces and count every piece, empty ones included."""
    words = lines.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))

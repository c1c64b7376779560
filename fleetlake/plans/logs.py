"""Access-log, service-log and query-log jobs, each a function of (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators import logs as ops
from fleetlake.operators.rules import ACCESS_LOG_RULES, Rule, apply_rules, rule_report
from fleetlake.session import new_path
from fleetlake.sources.files import read_quoted_csv
from fleetlake.sources.sinks import read_back, write_partitioned
from fleetlake.sources.tables import read_table

DEFAULT_AS_OF = "2025-04-01 00:00:00"

LOG_ETL_SCHEMA = T.StructType([
    T.StructField("event_timestamp", T.TimestampType()), T.StructField("user_id", T.StringType()),
    T.StructField("http_status_code", T.IntegerType()), T.StructField("host", T.StringType()),
    T.StructField("domain", T.StringType())])


def parsed_logs(spark: SparkSession, base: str) -> DataFrame:
    """The log ETL's rows, computed from the raw lines (no write)."""
    return ops.log_etl(read_table(spark, base, "log_lines"))


def log_etl(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Daily access-log job: parse the raw lines and write Parquet partitioned by domain.

    Returns the written table read back.  A folder name can't tell an empty domain from
    a missing one, so the rows also hold it, as ``host``.
    """
    out = output or new_path(spark, "log_etl")
    write_partitioned(parsed_logs(spark, base).withColumn("host", F.col("domain")), out, ["domain"])
    return read_back(spark, out, LOG_ETL_SCHEMA).select(
        "event_timestamp", "user_id", F.col("host").alias("domain"), "http_status_code")


def safe_status_cast(spark: SparkSession, base: str) -> DataFrame:
    return ops.safe_status_cast(read_table(spark, base, "log_lines"))


def enrich_logs_with_accounts(spark: SparkSession, base: str) -> DataFrame:
    accounts = read_table(spark, base, "accounts")
    return ops.enrich_with_master(parsed_logs(spark, base), accounts, "user_id", "account_id",
                                  ["org", "tier", "country", "is_active"])


def log_error_rate(spark: SparkSession, base: str) -> DataFrame:
    return ops.log_error_rate(parsed_logs(spark, base))


def access_log_quality(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Apply the access-log rules; write clean rows and the quarantine; return clean rows."""
    out = output or new_path(spark, "access_log_quality")
    clean, quarantine = ops.access_log_quality(read_table(spark, base, "access_logs"))
    clean.write.parquet(f"{out}/clean")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def quality_rule_report(spark: SparkSession, base: str, rules: tuple[Rule, ...] | list[Rule] = ACCESS_LOG_RULES,
                        output: str | None = None) -> DataFrame:
    """Apply a list of rules to the access log; write clean and quarantined rows; return what each rule found.

    Quarantined rows keep their values as they came, with ``rule_no``, the rule that they broke.
    """
    out = output or new_path(spark, "quality_rules")
    logs = read_table(spark, base, "access_logs")
    apply_rules(logs, rules).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter("left_at IS NULL").select(*logs.columns).write.parquet(f"{out}/clean")
    quarantine = [n for n, rule in enumerate(rules, 1) if rule.action == "quarantine"]
    checked.filter(F.col("left_at").isin(quarantine)).select(*logs.columns, F.col("left_at").alias("rule_no")).write.parquet(f"{out}/quarantine")
    return rule_report(checked, rules)


ARCHIVED_LOGS = T.StructType([
    T.StructField("log_time", T.TimestampType()), T.StructField("log_group", T.StringType()),
    T.StructField("message", T.StringType())])


def load_log_archive(spark: SparkSession, prefix: str) -> DataFrame:
    """Function and audit logs from the archive's CSV files below ``prefix``, not a character changed."""
    return read_quoted_csv(spark, prefix, ARCHIVED_LOGS)


def keep_first_per_session(spark: SparkSession, base: str) -> DataFrame:
    return ops.keep_first_per_session(read_table(spark, base, "access_logs"))


def value_distribution(spark: SparkSession, base: str) -> DataFrame:
    return ops.value_distribution(read_table(spark, base, "access_logs"), "http_status_code")


def slow_invocations(spark: SparkSession, base: str) -> DataFrame:
    return ops.slow_invocations(read_table(spark, base, "service_logs"), DEFAULT_AS_OF)


def access_denied_events(spark: SparkSession, base: str) -> DataFrame:
    return ops.filter_audit_events(read_table(spark, base, "service_logs"))


def slowest_queries(spark: SparkSession, base: str, pattern: str = "sensor_readings_processed") -> DataFrame:
    return ops.slowest_queries(read_table(spark, base, "query_log"), DEFAULT_AS_OF, pattern)


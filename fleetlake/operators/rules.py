"""Data-quality rules as a list: what to check in which column, and what to do with rows that fail.

The list is compiled into columns, so all rules run in one pass over the rows, in their order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.logs import IPV4, parse_exact_time


@dataclass(frozen=True)
class OncePer:
    """A check that only the first row of each combination of ``keys`` passes, by ``time``; null keys pass."""

    keys: tuple[str, ...]
    time: Callable[[], Column]


@dataclass(frozen=True)
class Rule:
    """``check`` says of a column whether a value is right; null means that it can't tell, which passes.

    Actions: ``quarantine`` and ``drop`` take the row out; ``mask``, ``null`` and ``zero`` put
    'invalid', null or 0 in the place of the value.
    """

    column: str
    check: Callable[[Column], Column] | OncePer
    action: str


def not_null(value: Column) -> Column:
    return value.isNotNull()


def exact_time(value: Column) -> Column:
    """The form yyyy-MM-dd HH:mm:ss and a date that exists."""
    return F.when(value.isNotNull(), parse_exact_time(value).isNotNull())


def ipv4(value: Column) -> Column:
    return value.rlike(IPV4)


def between(low: float, high: float) -> Callable[[Column], Column]:
    return lambda value: value.between(low, high)


def not_negative(value: Column) -> Column:
    return value >= 0


ACCESS_LOG_RULES = (
    Rule("timestamp", not_null, "quarantine"),
    Rule("timestamp", exact_time, "quarantine"),
    Rule("ip_address", ipv4, "mask"),
    Rule("http_status_code", between(100, 599), "null"),
    Rule("bytes_sent", not_negative, "zero"),
    Rule("user_id", OncePer(("session_id", "user_id"), lambda: parse_exact_time("timestamp")), "drop"),
)
LEAVES = ("quarantine", "drop")
REPLACEMENTS = {"mask": "invalid", "null": None, "zero": 0}


def mark_repeats(rows: DataFrame, check: OncePer, salts: int = 32) -> DataFrame:
    """Adds ``_broken``: whether a row that is still there has an earlier one with the same keys.

    First each of ``salts`` parts of a key finds its own earliest row, then these are compared, so a
    key with very many rows is spread over tasks.
    """
    counts = F.col("_left").isNull()
    for key in check.keys:
        counts = counts & F.col(key).isNotNull()
    rows = rows.withColumns({"_id": F.monotonically_increasing_id(), "_time": check.time()})
    # Rows that don't count are alone in their group.
    rows = rows.withColumn("_alone", F.when(~counts, F.col("_id"))).withColumn("_salt", F.col("_id") % salts)
    order = F.col("_time").asc_nulls_last(), F.col("_id")
    rows = rows.withColumn("_part", F.row_number().over(Window.partitionBy(*check.keys, "_alone", "_salt").orderBy(*order)))
    rows = rows.withColumn("_alone", F.when(~counts | (F.col("_part") > 1), F.col("_id")))
    rows = rows.withColumn("_whole", F.row_number().over(Window.partitionBy(*check.keys, "_alone").orderBy(*order)))
    return rows.withColumn("_broken", (F.col("_part") > 1) | (F.col("_whole") > 1)).drop("_id", "_time", "_alone", "_salt", "_part", "_whole")


def apply_rules(rows: DataFrame, rules: tuple[Rule, ...] | list[Rule]) -> DataFrame:
    """All rows after the rules' replacements, with ``broken``, the numbers of the rules that each broke, and
    ``left_at``, the rule that took it out (null for clean rows).  Rules count from 1 and see what earlier ones left.
    """
    rows = rows.withColumns({"_left": F.lit(None).cast("int"), "_all": F.array().cast("array<int>")})
    for number, rule in enumerate(rules, 1):
        if isinstance(rule.check, OncePer):
            rows = mark_repeats(rows, rule.check)
        else:
            wrong = F.coalesce(~rule.check(F.col(rule.column)), F.lit(False))
            rows = rows.withColumn("_broken", F.col("_left").isNull() & wrong)
        changes = {"_all": F.when(F.col("_broken"), F.array_append("_all", F.lit(number))).otherwise(F.col("_all"))}
        if rule.action in LEAVES:
            changes["_left"] = F.when(F.col("_broken"), F.lit(number)).otherwise(F.col("_left"))
        else:
            value = F.lit(REPLACEMENTS[rule.action]).cast(rows.schema[rule.column].dataType)
            changes[rule.column] = F.when(F.col("_broken"), value).otherwise(F.col(rule.column))
        rows = rows.withColumns(changes).drop("_broken")
    return rows.withColumnsRenamed({"_all": "broken", "_left": "left_at"})


def rule_report(applied: DataFrame, rules: tuple[Rule, ...] | list[Rule]) -> DataFrame:
    """Per rule how many rows it ``checked`` and how many ``violations`` it found, from ``apply_rules``."""
    numbers = range(1, len(rules) + 1)
    counts = applied.agg(*[c for n in numbers for c in (
        F.count_if(F.col("left_at").isNull() | (F.col("left_at") >= n)).alias(f"checked_{n}"),
        F.count_if(F.array_contains("broken", n)).alias(f"violations_{n}"))])
    lines = [F.struct(F.lit(n).alias("rule_no"), F.lit(rule.column).alias("column_name"), F.lit(rule.action).alias("action"),
                      F.col(f"checked_{n}").alias("checked"), F.col(f"violations_{n}").alias("violations"))
             for n, rule in zip(numbers, rules)]
    return counts.select(F.inline(F.array(*lines)))

"""Rule lists on rows written for the test."""

from fleetlake.operators.rules import ACCESS_LOG_RULES, OncePer, Rule, apply_rules, between, not_null, rule_report
from fleetlake.operators.logs import parse_exact_time

COLUMNS = "timestamp string, session_id string, user_id string, ip_address string, http_status_code int, bytes_sent long"
ROWS = [
    ("2025-01-01 10:00:05", "s1", "u1", "10.0.0.1", 200, 5),     # second request of s1, u1
    ("2025-01-01 10:00:01", "s1", "u1", "10.0.0.256", 600, -5),  # first one, with three values to mend
    ("2025-01-01 10:00:09", "s1", "u2", None, None, None),
    (None, "s1", "u1", "10.0.0.1", 99, -1),                      # quarantined before later rules
    ("2025-01-01T10:00:00", "s2", "u1", "::1", 99, -1),
    ("2025-02-30 10:00:00", "s2", "u1", "::1", 99, -1),
    ("2025-01-01 10:00:01", None, "u1", " 10.0.0.1", 100, 0),
    ("2025-01-01 10:00:01", None, "u1", " 10.0.0.1", 100, 0),    # without a session, repeats stay
]


def test_report_and_rows(spark):
    applied = apply_rules(spark.createDataFrame(ROWS, COLUMNS).repartition(3), ACCESS_LOG_RULES)
    assert [tuple(r) for r in rule_report(applied, ACCESS_LOG_RULES).orderBy("rule_no").collect()] == [
        (1, "timestamp", "quarantine", 8, 1), (2, "timestamp", "quarantine", 7, 2), (3, "ip_address", "mask", 5, 3),
        (4, "http_status_code", "null", 5, 1), (5, "bytes_sent", "zero", 5, 1), (6, "user_id", "drop", 5, 1)]
    clean = applied.filter("left_at IS NULL").drop("broken", "left_at").collect()
    assert sorted(map(tuple, clean), key=str) == sorted([
        ("2025-01-01 10:00:01", "s1", "u1", "invalid", None, 0), ROWS[2],
        *[("2025-01-01 10:00:01", None, "u1", "invalid", 100, 0)] * 2], key=str)
    assert {r["left_at"] for r in applied.collect()} == {None, 1, 2, 6}


def test_any_list(spark):
    once = Rule("user_id", OncePer(("user_id",), lambda: parse_exact_time("timestamp")), "quarantine")
    rules = [once, Rule("bytes_sent", not_null, "zero"), Rule("bytes_sent", between(0, 4), "drop")]
    applied = apply_rules(spark.createDataFrame(ROWS * 40, COLUMNS).repartition(7), rules)
    found = {r["rule_no"]: (r["checked"], r["violations"]) for r in rule_report(applied, rules).collect()}
    # Each user's first request stays: one of several at 10:00:01 for u1, the only one for u2.
    assert found[1] == (320, 318) and found[2][0] == found[3][0] == 2


def test_no_rows_and_no_rules(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert [r["checked"] for r in rule_report(apply_rules(nothing, ACCESS_LOG_RULES), ACCESS_LOG_RULES).collect()] == [0] * 6

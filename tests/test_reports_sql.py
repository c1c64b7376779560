"""Each reading report equals its reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from fleetlake.plans import readings_sql, reports

REPORTS = ["latest_per_device", "device_dashboard", "hour_of_day_trend", "monthly_report", "daily_summary",
           "anomaly_rate_alert", "device_average", "temperature_timeline", "anomaly_kpi", "device_hour_heatmap",
           "high_temperature_alert", "worst_devices", "latest_anomalies", "anomaly_bursts", "rank_devices",
           "dashboard_dataset", "key_skew"]


def _norm(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(None if math.isnan(x) else round(x, 6))
        elif hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
            out.append(x.replace(tzinfo=None))
        else:
            out.append(x)
    return tuple(out)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW readings AS SELECT * FROM '{data_dir}/sf0.01/readings.parquet'")
    return con


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, duck, data_dir, name):
    got = [_norm(r) for r in getattr(reports, name)(spark, f"{data_dir}/sf0.01").collect()]
    want = [_norm(r) for r in duck.sql(getattr(readings_sql, name.upper())).fetchall()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_reports_have_rows(spark, data_dir):
    assert reports.device_dashboard(spark, f"{data_dir}/sf0.01").count() > 0
    assert reports.monthly_report(spark, f"{data_dir}/sf0.01").count() > 0


def test_monthly_report_approx_within_rank_band(spark, duck, data_dir):
    approx = reports.monthly_report_approx(spark, f"{data_dir}/sf0.01").collect()
    for row in approx:
        temps = sorted(t for (t,) in duck.sql(
            f"""SELECT temperature FROM ({readings_sql.READINGS_ONCE})
                WHERE temperature IS NOT NULL AND year("timestamp") = {row['year']}
                  AND month("timestamp") = {row['month']}""").fetchall())
        n = len(temps)
        for q, col in ((0.5, "median_temperature"), (0.95, "p95_temperature")):
            ranks = [i + 1 for i, t in enumerate(temps) if t == row[col]]
            assert any(abs(r - math.ceil(q * n)) <= 0.001 * n + 1 for r in ranks)

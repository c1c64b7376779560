"""Threshold alarms on points written for the test."""

import datetime as dt

from fleetlake.operators.metrics import threshold_alarm

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_alarms_need_an_unbroken_run(spark):
    def point(metric, labels, period, value):
        return metric, labels, START + dt.timedelta(minutes=5 * period, seconds=30), value

    stream, collector = {"stream": "s"}, {"collector": "c"}
    points = [point("incoming_records", stream, p, v) for p, v in ((0, 60.0), (0, 39.0), (1, 99.0), (2, 100.0), (3, 5.0), (5, 5.0), (6, None))]
    points += [point("end_to_end_latency_s", collector, p, v) for p, v in ((0, 31.0), (1, 20.0), (1, 50.0), (2, 31.0), (3, 30.0))]
    points += [point("incoming_records", {"shard": "1"}, p, 1.0) for p in range(4)]  # no stream, so no alarm
    rows = threshold_alarm(spark.createDataFrame(points, "metric string, labels map<string,string>, timestamp timestamp, value double"))
    got = rows.selectExpr("alarm", "dimension", "(unix_seconds(period_start) div 300) % 288 AS period", "statistic", "breach", "in_alarm").collect()
    assert sorted(map(tuple, got)) == [
        ("high_latency", "c", 0, 31.0, True, False), ("high_latency", "c", 1, 35.0, True, False),
        ("high_latency", "c", 2, 31.0, True, True), ("high_latency", "c", 3, 30.0, False, False),
        ("low_throughput", "s", 0, 99.0, True, False), ("low_throughput", "s", 1, 99.0, True, True),
        ("low_throughput", "s", 2, 100.0, False, False), ("low_throughput", "s", 3, 5.0, True, False),
        ("low_throughput", "s", 5, 5.0, True, False)]

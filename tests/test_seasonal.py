"""Seasonal decomposition of hourly temperatures."""

import datetime as dt
import math

from fleetlake.operators.features import seasonal_decompose
from fleetlake.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def test_grid_over_gaps(spark):
    """Made-up temperatures of three days, a missing hour, and one reading from a clock that ran half a year behind."""
    values = {T0 + h * HOUR: 20.0 + h / 10 + 5 * math.sin(h) for h in range(100) if h != 70}
    values[T0 - 4000 * HOUR] = 3.0
    rows = [(i, "a", t, v, None, None, None, None, t) for i, (t, v) in enumerate(values.items())]
    result = seasonal_decompose(spark.createDataFrame(rows, READINGS_SCHEMA))
    # The empty hours are added last: they are neither sorted nor sent between tasks.
    above = result._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Exchange" not in above and "Sort" not in above

    trend, parts = {}, {}
    for t in values:
        around = [values.get(t + k * HOUR) for k in range(-12, 13)]
        if None not in around:
            trend[t] = sum(around[1:-1]) / 24 + (around[0] + around[-1]) / 48
            parts.setdefault(t.hour, []).append(values[t] - trend[t])
    means = {j: sum(p) / len(p) for j, p in parts.items()}
    centre = sum(means.values()) / len(means)
    found = result.selectExpr("unix_seconds(hour_start) AS s", "value", "trend", "seasonal", "residual").collect()
    assert sorted(r["s"] for r in found) == [int((T0 + h * HOUR).timestamp()) for h in range(-4000, 100)]
    for r in found:
        t = dt.datetime.fromtimestamp(r["s"], dt.timezone.utc)
        seasonal = means[t.hour] - centre if t.hour in means else None
        want = values.get(t), trend.get(t), seasonal, values[t] - trend[t] - seasonal if t in trend else None
        for a, b in zip(want, r[1:]):
            assert a == b or math.isclose(a, b, abs_tol=1e-9)

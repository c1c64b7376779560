"""Window features against brute-force computations in pandas over the small tables."""

import math

import numpy as np
import pandas as pd

from fleetlake.operators import features
from fleetlake.sources.tables import prepare_readings, readings


def _once(spark, base):
    df = prepare_readings(readings(spark, base), columns=["device_id", "timestamp", "temperature"],
                          where=lambda d: d["temperature"].isNotNull())
    pdf = df.toPandas()
    return pdf.sort_values(["device_id", "timestamp", "record_seq"]).reset_index(drop=True)


def _brute(pdf, m):
    out = {}
    for _, g in pdf.groupby("device_id"):
        t = g["timestamp"].astype("datetime64[us]").astype("int64").to_numpy()
        x = g["temperature"].to_numpy()
        seqs = g["record_seq"].to_numpy()
        for i in range(len(g)):
            idx = np.flatnonzero((t > t[i] - m * 60_000_000) & (t <= t[i]))
            if len(idx) < 2:
                out[seqs[i]] = (None, None, None, None)
                continue
            v = x[idx]
            out[seqs[i]] = (v.mean(), v.std(), np.polyfit(np.arange(len(v)), v, 1)[0], np.diff(v).std())
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_rolling_time_stats_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    pdf = _once(spark, base)
    got = {r["record_seq"]: r for r in features.rolling_time_features(readings(spark, base)).collect()}
    assert len(got) == len(pdf)
    for m in (5, 60):
        want = _brute(pdf, m)
        for seq, (mean, std, trend, vol) in want.items():
            row = got[seq]
            assert _close(row[f"temp_mean_{m}m"], mean)
            assert _close(row[f"temp_std_{m}m"], std)
            assert _close(row[f"temp_trend_{m}m"], trend)
            assert _close(row[f"temp_volatility_{m}m"], vol)


def test_time_frames_cross_block_borders(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    pdf = _once(spark, base)
    df = prepare_readings(readings(spark, base), columns=["device_id", "timestamp", "temperature"],
                          where=lambda d: d["temperature"].isNotNull())
    got = {r["record_seq"]: r for r in features.rolling_time_stats(df, (60,), block=3_600_000_000).collect()}
    want = _brute(pdf, 60)
    assert got.keys() == want.keys()
    for seq, values in want.items():
        assert all(_close(got[seq][f"temp_{s}_60m"], v) for s, v in zip(("mean", "std", "trend", "volatility"), values))


def test_row_frames_cross_block_borders(spark, data_dir):
    df = prepare_readings(readings(spark, f"{data_dir}/sf0.001"), columns=["device_id", "timestamp", "temperature", "humidity", "pressure"])
    pdf = df.toPandas().sort_values(["device_id", "timestamp", "record_seq"]).set_index("record_seq")
    by_device = pdf.groupby("device_id", dropna=False)["temperature"]
    rolling = features.rolling_row_stats(df, block_rows=31).toPandas().set_index("record_seq").loc[pdf.index]
    lagged = features.lag_features(df, block_rows=7).toPandas().set_index("record_seq").loc[pdf.index]
    assert len(rolling) == len(lagged) == len(pdf)
    mean = by_device.transform(lambda x: x.rolling(30).mean())
    np.testing.assert_allclose(rolling["temperature_rolling_mean_30"].astype(float), mean, rtol=1e-9)
    np.testing.assert_array_equal(lagged["temperature_lag_5"].astype(float), by_device.shift(5))


def test_earlier_temperature_is_found_across_days(spark):
    # Readings made up for the test: one device, silent for three days.
    rows = [(1, "a", "2024-01-01 10:00:00", 20.0), (2, "a", "2024-01-01 11:00:00", None),
            (3, "a", "2024-01-04 12:00:00", 25.0), (4, "b", "2024-01-04 12:00:00", 1.0)]
    df = spark.createDataFrame(rows, "record_seq long, device_id string, timestamp string, temperature double")
    df = df.withColumn("timestamp", df["timestamp"].cast("timestamp"))
    got = {r["record_seq"]: (r["temp_lag_1h"], r["temp_lag_24h"]) for r in features.time_lag_features(df).collect()}
    assert got == {1: (None, None), 2: (20.0, None), 3: (20.0, 20.0), 4: (None, None)}


def test_rule_score_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    df = prepare_readings(readings(spark, base),
                          columns=["device_id", "timestamp", "temperature", "humidity", "pressure"]).toPandas()
    df = df.sort_values(["device_id", "timestamp", "record_seq"])
    want = {}
    for _, g in df.groupby("device_id"):
        accepted = None
        for row in g.itertuples():
            t = 20.0 if pd.isna(row.temperature) else row.temperature
            h = 50.0 if pd.isna(row.humidity) else row.humidity
            p = 1013.0 if pd.isna(row.pressure) else row.pressure
            if not (-40 <= t <= 80) or not (0 <= h <= 100) or not (800 <= p <= 1200):
                want[row.record_seq] = 1.0
            elif accepted is not None and abs(t - accepted) > 20:
                want[row.record_seq] = 0.8
            else:
                want[row.record_seq] = 0.0
                # An accepted reading without a temperature allows any next one.
                accepted = None if pd.isna(row.temperature) else t
    got = {r["record_seq"]: r["score"] for r in features.rule_score(readings(spark, base)).collect()}
    assert got == want


def test_frames_of_many_blocks_at_once():
    rng = np.random.default_rng(3)
    sizes = [1, 5, 1, 40, 2]
    times = [np.sort(rng.integers(0, 7_200, n)) * 1_000_000 for n in sizes]
    values = [rng.normal(1_000 * i, 5, n) for i, n in enumerate(sizes)]
    cuts = np.cumsum([0, *sizes[:-1]])
    together = list(features.frame_stats(np.concatenate(times), np.concatenate(values), cuts, (5, 60)))
    for t, x, cut in zip(times, values, cuts):
        for minutes, found in zip((5, 60), together):
            for i in range(len(t)):
                frame = x[(t > t[i] - minutes * 60_000_000) & (t <= t[i])]
                n, mean, std, trend, volatility = (column[cut + i] for column in found)
                assert n == len(frame) and _close(mean, frame.mean())
                if n > 1:
                    assert _close(std, frame.std()) and _close(volatility, np.diff(frame).std())
                    assert _close(trend, np.polyfit(np.arange(len(frame)), frame, 1)[0])


def test_earlier_temperatures_brute_force_in_one_shuffle_of_readings(spark, data_dir):
    rows = readings(spark, f"{data_dir}/sf0.001")
    found = features.time_lag_features(rows.union(rows.limit(50)), block=2 * 86_400_000_000)
    assert "Union" not in features.time_lag_features(rows)._jdf.queryExecution().optimizedPlan().toString()
    got = {r["record_seq"]: r for r in found.collect()}
    pdf = _once(spark, f"{data_dir}/sf0.001")
    assert found.count() == len(got) == rows.select("record_seq").distinct().count()
    for _, g in pdf.groupby("device_id"):
        t = g["timestamp"].astype("datetime64[us]").astype("int64").to_numpy()
        for seq, at in zip(g["record_seq"], t):
            for h in (1, 6, 24):
                place = np.searchsorted(t, at - h * 3_600_000_000, "right") - 1
                assert got[seq][f"temp_lag_{h}h"] == (g["temperature"].iloc[place] if place >= 0 else None)

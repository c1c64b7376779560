"""Reference SQL (DuckDB dialect) stating what the reading reports return.

The tests run each statement over the same Parquet tables, registered as views
under their table names, and compare it with the Spark job.  The session time
zone is UTC.
"""

# Readings once per record_seq, NaN measures as null.
READINGS_ONCE = """
SELECT record_seq, device_id, "timestamp",
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       location, metadata, ingest_time
FROM readings
QUALIFY row_number() OVER (PARTITION BY record_seq ORDER BY ingest_time) = 1
"""

# A reading outside the normal ranges; a null measure meets no bound.
ANOMALY = "coalesce(temperature < -40 OR temperature > 60 OR humidity < 0 OR humidity > 100, false)"

LATEST_PER_DEVICE = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, device_id, "timestamp", temperature, humidity, pressure,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, record_seq DESC) AS INTEGER) AS rn
FROM r
QUALIFY rn <= 1440
"""

DEVICE_DASHBOARD = f"""
WITH r AS ({READINGS_ONCE}),
w AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, record_seq DESC) AS rn
  FROM r
  WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT device_id, CAST(count(*) AS BIGINT) AS total_records, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity, CAST(count_if({ANOMALY}) AS BIGINT) AS anomaly_count,
       max("timestamp") AS last_update
FROM w WHERE rn <= 1440
GROUP BY device_id
ORDER BY anomaly_count DESC, avg_temperature DESC, device_id
"""

HOUR_OF_DAY_TREND = f"""
WITH r AS ({READINGS_ONCE})
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, avg(temperature) AS avg_temperature,
       stddev_samp(temperature) AS temp_stddev, CAST(count(*) AS BIGINT) AS data_points,
       CAST(count_if({ANOMALY}) AS BIGINT) AS anomaly_count
FROM r
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

MONTHLY_REPORT = f"""
WITH r AS ({READINGS_ONCE})
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       CAST(count(DISTINCT device_id) AS BIGINT) AS active_devices,
       CAST(count(*) AS BIGINT) AS total_readings, avg(temperature) AS avg_temperature,
       quantile_cont(temperature, 0.5) AS median_temperature,
       quantile_cont(temperature, 0.95) AS p95_temperature,
       avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure,
       CAST(count_if({ANOMALY}) AS BIGINT) AS total_anomalies,
       100.0 * count_if({ANOMALY}) / count(*) AS anomaly_rate
FROM r
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

SUMMARY_MEASURES = f"""
       CAST(count(*) AS BIGINT) AS record_count, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       stddev_samp(temperature) AS temp_stddev, avg(humidity) AS avg_humidity,
       avg(pressure) AS avg_pressure, CAST(count_if({ANOMALY}) AS BIGINT) AS anomaly_count
"""

DAILY_SUMMARY = f"""
WITH r AS ({READINGS_ONCE})
SELECT device_id, CAST("timestamp" AS DATE) AS date, {SUMMARY_MEASURES}
FROM r GROUP BY 1, 2
"""

HOURLY_SUMMARY = f"""
WITH r AS ({READINGS_ONCE})
SELECT device_id, CAST(hour("timestamp") AS INTEGER) AS hour, {SUMMARY_MEASURES},
       CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       CAST(day("timestamp") AS INTEGER) AS day
FROM r GROUP BY device_id, year, month, day, hour
"""

ANOMALY_RATE_ALERT = f"""
WITH r AS ({READINGS_ONCE})
SELECT device_id, CAST(count(*) AS BIGINT) AS anomaly_count, round(avg(temperature), 2) AS avg_temperature,
       max("timestamp") AS last_anomaly_time, 'HIGH_ANOMALY_RATE' AS alert_type
FROM r
WHERE {ANOMALY}
  AND "timestamp" >= TIMESTAMPTZ '2025-03-31 23:55:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY device_id HAVING count(*) >= 5
ORDER BY anomaly_count DESC, device_id
"""

DEVICE_AVERAGE = f"""
WITH r AS ({READINGS_ONCE})
SELECT device_id, avg(temperature) AS avg_temperature
FROM r
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
GROUP BY device_id
"""

TEMPERATURE_TIMELINE = f"""
WITH r AS ({READINGS_ONCE})
SELECT device_id, date_trunc('minute', "timestamp") AS minute, avg(temperature) AS avg_temperature
FROM r GROUP BY 1, 2 ORDER BY 2, 1
"""

ANOMALY_KPI = f"""
WITH r AS ({READINGS_ONCE}),
t AS (SELECT CAST(count_if({ANOMALY}) AS BIGINT) AS total_anomalies FROM r)
SELECT total_anomalies,
       CASE WHEN total_anomalies > 10 THEN 'red' WHEN total_anomalies > 5 THEN 'orange' ELSE 'green' END AS status
FROM t
"""

DEVICE_HOUR_HEATMAP = f"""
WITH r AS ({READINGS_ONCE})
SELECT device_id,
""" + ",\n".join(
    f"       avg(CASE WHEN hour(\"timestamp\") = {h} THEN temperature END) AS h{h:02d}" for h in range(24)
) + """
FROM r GROUP BY device_id
"""

HIGH_TEMPERATURE_ALERT = f"""
WITH r AS ({READINGS_ONCE})
SELECT date_trunc('hour', "timestamp") AS hour_start, avg(temperature) AS avg_temperature,
       CAST(count(*) AS BIGINT) AS readings
FROM r GROUP BY 1 HAVING avg(temperature) > 50 ORDER BY 1
"""

WORST_DEVICES = f"""
WITH r AS ({READINGS_ONCE}),
per AS (
  SELECT device_id, count(*) AS n, avg(temperature) AS t, avg(humidity) AS h, avg(pressure) AS p,
         count_if({ANOMALY}) AS a
  FROM r
  WHERE "timestamp" >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  GROUP BY device_id HAVING count(*) >= 1000
)
SELECT device_id, CAST(n AS BIGINT) AS total_readings, round(t, 2) AS avg_temperature,
       round(h, 2) AS avg_humidity, round(p, 2) AS avg_pressure, CAST(a AS BIGINT) AS anomaly_count,
       round(100.0 * a / n, 2) AS anomaly_percentage
FROM per ORDER BY 100.0 * a / n DESC, n DESC, device_id LIMIT 20
"""

LATEST_ANOMALIES = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, device_id, "timestamp", temperature, humidity, pressure,
       location.latitude AS latitude, location.longitude AS longitude,
       metadata.version AS version, metadata.source AS source, ingest_time
FROM r WHERE {ANOMALY}
ORDER BY "timestamp" DESC, record_seq DESC LIMIT 1000
"""

ANOMALY_BURSTS = f"""
WITH r AS ({READINGS_ONCE}),
a AS (
  SELECT *, lag(temperature) OVER (PARTITION BY device_id ORDER BY "timestamp", record_seq) AS prev_temp
  FROM r
  WHERE {ANOMALY}
    AND "timestamp" >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT device_id, CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS anomaly_count, avg(temperature) AS avg_anomaly_temp,
       avg(abs(temperature - prev_temp)) AS avg_temp_change,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM a WHERE prev_temp IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

RANK_DEVICES = f"""
WITH r AS ({READINGS_ONCE}),
d AS (
  SELECT CAST("timestamp" AS DATE) AS date, device_id, avg(temperature) AS avg_temperature
  FROM r GROUP BY 1, 2 HAVING avg(temperature) IS NOT NULL
)
SELECT date, device_id, avg_temperature,
       CAST(rank() OVER (PARTITION BY date ORDER BY avg_temperature DESC) AS INTEGER) AS rank
FROM d
"""

DASHBOARD_DATASET = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, device_id, "timestamp", temperature, humidity, pressure,
       CAST(hour("timestamp") AS INTEGER) AS hour, temperature * 9 / 5 + 32 AS temperature_fahrenheit,
       CAST(CASE WHEN {ANOMALY} THEN 1 ELSE 0 END AS INTEGER) AS anomaly_count
FROM r
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""

KEY_SKEW = f"""
WITH r AS ({READINGS_ONCE}),
d AS (SELECT device_id, count(*) AS n FROM r GROUP BY 1)
SELECT device_id, CAST(n AS BIGINT) AS readings, n / sum(n) OVER () AS share,
       n / sum(n) OVER () >= 0.05 AS hot
FROM d
"""

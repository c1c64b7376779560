"""Reference SQL (DuckDB dialect) for jobs over the other tables and for simple reading jobs.

Each statement runs over the Parquet tables registered as views under their
names, in a UTC session.
"""

from fleetlake.plans.readings_sql import READINGS_ONCE

VALUE_DISTRIBUTION = """
SELECT http_status_code, CAST(count(*) AS BIGINT) AS rows
FROM access_logs GROUP BY 1 ORDER BY rows DESC, http_status_code NULLS FIRST
"""

FIND_DUPLICATES = """
SELECT device_id, "timestamp", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT record_seq) AS BIGINT) AS distinct_records
FROM readings GROUP BY 1, 2 HAVING count(*) > 1
"""

FLATTEN_READINGS = """
SELECT record_seq, device_id, "timestamp", temperature, humidity, pressure,
       location.latitude AS latitude, location.longitude AS longitude,
       metadata.version AS version, metadata.source AS source, ingest_time
FROM readings
"""

CALENDAR_FEATURES = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       isodow("timestamp") >= 6 AS is_weekend,
       hour("timestamp") BETWEEN 9 AND 17 AS is_business_hour,
       CASE WHEN month("timestamp") IN (12, 1, 2) THEN 'winter' WHEN month("timestamp") IN (3, 4, 5) THEN 'spring'
            WHEN month("timestamp") IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM r
"""

COST_BY_SERVICE = """
SELECT service, CAST(date_trunc('month', usage_date) AS DATE) AS period_start,
       CAST(sum(blended_cost) AS DECIMAL(28, 2)) AS cost, CAST(count(*) AS BIGINT) AS lines
FROM billing_lines
WHERE usage_date >= DATE '2025-01-01' AND usage_date < DATE '2025-04-01'
GROUP BY 1, 2
"""

BUDGET_ALERT = """
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month_start, CAST(NULL AS VARCHAR) AS tag,
       CAST(sum(blended_cost) AS DECIMAL(28, 2)) AS total_cost,
       CAST(sum(blended_cost) - 500 AS DECIMAL(28, 2)) AS overrun
FROM billing_lines GROUP BY 1 HAVING sum(blended_cost) > 500
"""

STORAGE_TIER_REPORT = """
WITH o AS (SELECT *, DATE '2025-04-01' - CAST(last_modified AS DATE) AS age FROM storage_objects)
SELECT CASE WHEN last_modified IS NULL THEN 'unknown' WHEN age < 30 THEN 'under_30'
            WHEN age < 90 THEN '30_to_89' WHEN age < 365 THEN '90_to_364' ELSE 'over_365' END AS tier,
       storage_class, CAST(count(*) AS BIGINT) AS objects, CAST(sum(size) AS BIGINT) AS bytes
FROM o GROUP BY 1, 2
"""

SELECT_SERIES = """
SELECT metric, labels, "timestamp", value FROM metric_points
WHERE metric = 'incoming_records' AND labels['stream'] = 'sensor-stream'
  AND "timestamp" > TIMESTAMPTZ '2025-03-31 18:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""

TELEMETRY_QUALITY = """
SELECT time, "DeviceId", CASE WHEN sensor1 BETWEEN 0 AND 200 THEN sensor1 END AS sensor1,
       sensor2, sensor3, motor1, motor2, motor3, "isFail",
       coalesce(NOT ("DeviceId" BETWEEN 1 AND 100), true) AS invalid_device_id
FROM telemetry
"""

FLEET_DEVIATION = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, device_id, "timestamp",
       temperature - avg(temperature) OVER () AS temp_vs_global,
       humidity - avg(humidity) OVER () AS humidity_vs_global,
       pressure - avg(pressure) OVER () AS pressure_vs_global
FROM r
"""

LAG_FEATURES = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, device_id, "timestamp",
       lag(temperature, 1) OVER w AS temperature_lag_1, lag(temperature, 5) OVER w AS temperature_lag_5,
       lag(humidity, 1) OVER w AS humidity_lag_1, lag(humidity, 5) OVER w AS humidity_lag_5
FROM r WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", record_seq)
"""

ROLLING_EXTREMES = f"""
WITH r AS ({READINGS_ONCE})
SELECT record_seq, device_id, "timestamp",
       min(temperature) OVER w AS temp_min, max(temperature) OVER w AS temp_max
FROM r WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", record_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

"""fleetlake: sensor-fleet and access-log analytics on Spark.

Batch and streaming jobs for landed sensor readings, stream envelopes,
equipment telemetry, web access logs, monitoring metrics, billing lines and
lake listings: ingest and validation, data-quality rules, partitioned Parquet
tables, fleet reports, time-series features, anomaly scoring, alerting and
forecasting.  Operators are ``DataFrame -> DataFrame`` functions in
``fleetlake.operators``; ``fleetlake.plans`` holds the named jobs that read the
tables under a base folder.
"""

"""Where devices stood when their readings arrived, and what that means for each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.tables import spread


def stays(moves: DataFrame) -> DataFrame:
    """``device_id``, ``site``, and from when (``since``) until before when (``until``, null: still) it stood there.

    Of moves recorded for the same device and time the one with the highest ``move_id`` counts.
    """
    moves = moves.groupBy("device_id", "moved_at").agg(F.max_by(F.struct("site"), "move_id").alias("to"))
    device = Window.partitionBy("device_id").orderBy("moved_at")
    return moves.select("device_id", "to.site", F.col("moved_at").alias("since"), F.lead("moved_at").over(device).alias("until"))


def with_site(readings: DataFrame, moves: DataFrame, time: str = "ingest_time") -> DataFrame:
    """Adds ``site``, where the device stood at ``time``; null if that isn't known or it stood in no site.

    Stays are cut at midnight and joined by device and day.  So a device that holds a third of all
    readings is spread over as many keys as it has days, and each key has few stays.
    """
    day = F.to_date(time)
    last = readings.agg(F.max(day).alias("_last"))
    known = stays(moves).crossJoin(F.broadcast(last)).filter(F.to_date("since") <= F.col("_last"))
    ends = F.least(F.coalesce(F.to_date("until"), F.col("_last")), F.col("_last"))
    known = known.select(F.col("device_id").alias("_of"), F.col("site"), "since", "until",
                         F.explode(F.sequence(F.to_date("since"), ends)).alias("_day"))
    there = (F.col(time) >= F.col("since")) & (F.col("until").isNull() | (F.col(time) < F.col("until")))
    same = (F.col("device_id") == F.col("_of")) & (day == F.col("_day")) & there
    return readings.drop("site").join(known, same, "left").drop("_of", "_day", "since", "until")


def site_load(readings: DataFrame, moves: DataFrame, capacity: int = 5000, near: float = 0.8) -> DataFrame:
    """Readings that arrived per site and hour, the devices they are from, and the busiest five minutes.

    ``near_capacity`` marks hours whose busiest five minutes reach ``near`` of ``capacity``.
    """
    arrived = with_site(readings.select("record_seq", "device_id", "ingest_time"), moves)
    # Redeliveries arrived from the same device at the same time, so they are found among the rows of that hour.
    arrived = spread(arrived.withColumn("hour_start", F.date_trunc("hour", "ingest_time")), "device_id", "hour_start")
    once = arrived.dropDuplicates(["device_id", "hour_start", "record_seq"])
    slots = [f"_slot_{i}" for i in range(12)]
    slot = F.floor(F.minute("ingest_time") / 5)
    per_device = once.groupBy("site", "hour_start", "device_id").agg(*[F.count_if(slot == i).alias(name) for i, name in enumerate(slots)])
    hours = per_device.groupBy("site", "hour_start").agg(F.count("*").alias("devices"), *[F.sum(name).alias(name) for name in slots])
    hours = hours.withColumns({"readings": sum(F.col(name) for name in slots), "peak_5min": F.greatest(*slots)})
    return hours.select("site", "hour_start", "readings", "devices", "peak_5min", (F.col("peak_5min") >= near * capacity).alias("near_capacity"))

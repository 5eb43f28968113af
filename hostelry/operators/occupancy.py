"""Room-nights: which stay occupies which room on which night.

A stay occupies the nights check_in <= night < check_out.  Expanding stays
into nights is a narrow ``explode`` of a date sequence; the counts are
grouped by (room, night), which Spark combines map-side, so a shared
dormitory room with many guests per night does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stay_nights(stays: DataFrame, keep=("room_id",)) -> DataFrame:
    """One row per (stay, night) for stays with positive nights."""
    s = stays.where(F.col("nights") > 0)
    last = F.date_sub(F.col("check_out"), 1)
    return s.select(*keep, F.explode(F.sequence(F.col("check_in"), last)).alias("night"))


def room_occupancy(stays: DataFrame) -> DataFrame:
    """room_id, night, guests = stays occupying the room that night."""
    return stay_nights(stays).groupBy("room_id", "night").agg(F.count(F.lit(1)).alias("guests"))


def overbooked(occupancy: DataFrame) -> DataFrame:
    """Per room with a night of two or more stays: such nights, the worst count and its first night."""
    o = occupancy.where(F.col("guests") >= 2)
    worst = F.max(F.struct(F.col("guests"), (-F.unix_date("night")).alias("neg_day"))).alias("_w")
    return o.groupBy("room_id").agg(F.count(F.lit(1)).alias("overbooked_nights"), worst).select(
        "room_id", "overbooked_nights", F.col("_w.guests").alias("max_guests"),
        F.date_from_unix_date(-F.col("_w.neg_day")).alias("first_night"))

"""Booking jobs: clashes between bookings of a room, and rooms for all stays of a hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostelry.functions.dates import add_days
from hostelry.operators.intervals import assign_places, overlapping
from hostelry.plans.common import CURRENT_TABLES_SQL, registrations, rooms, stays

ROOMS_PER_HOTEL = 10_000


def hotel_of(room_id: str = "room_id"):
    """The hotel of a room: what its number begins with."""
    return F.floor(F.col(room_id) / ROOMS_PER_HOTEL).cast("long")


def overlapping_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking that holds a night which another booking of its room holds too, with how many and how long."""
    booked = registrations(spark, base_dir).where("arrival is not null and nights is not null")
    return overlapping(booked.select("doc_key", "room_id", F.col("arrival").alias("check_in"),
                                     add_days("arrival", "nights").alias("check_out")), "room_id")


OVERLAPPING_BOOKINGS_SQL = CURRENT_TABLES_SQL + """
, b AS (SELECT doc_key, room_id, arrival AS check_in, CAST(arrival + nights * INTERVAL 1 DAY AS DATE) AS check_out
        FROM regs WHERE arrival IS NOT NULL AND nights > 0 AND room_id IS NOT NULL),
o AS (SELECT a.doc_key, count(*) AS overlaps FROM b a JOIN b ON a.room_id = b.room_id AND a.doc_key <> b.doc_key
        AND a.check_in < b.check_out AND b.check_in < a.check_out GROUP BY 1),
n AS (SELECT doc_key, room_id, unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night FROM b),
s AS (SELECT doc_key, count(*) AS shared_nights FROM n JOIN (SELECT room_id, night FROM n GROUP BY 1, 2 HAVING count(*) > 1)
        USING (room_id, night) GROUP BY 1)
SELECT b.*, o.overlaps, s.shared_nights FROM b JOIN o USING (doc_key) JOIN s USING (doc_key)
"""


def room_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """A place in its hotel for every stay, so that no place is held twice on a night, and the room at that place."""
    held = stays(spark, base_dir).where("nights > 0").select("doc_key", hotel_of().alias("hotel"), "room_id", "check_in", "check_out")
    places = assign_places(held, "hotel", "doc_key")
    order = Window.partitionBy("hotel").orderBy("assigned_room")  # a hotel has at most ROOMS_PER_HOTEL rooms
    known = rooms(spark, base_dir).select(hotel_of().alias("hotel"), F.col("room_id").alias("assigned_room"))
    numbered = known.withColumn("place", F.row_number().over(order))
    return held.join(places, "doc_key").join(numbered, ["hotel", "place"], "left").select(
        "doc_key", "hotel", "room_id", "check_in", "check_out", "place", "assigned_room")

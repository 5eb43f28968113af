"""Registrations joined to rooms: stays, their ids and per-room counts.

A stay is a registration whose room exists, with an arrival date, a number
of nights and a room: check-in on arrival, check-out ``nights`` days later.
Spark broadcasts the room side of the join when its measured size is small and
otherwise shuffles both sides; adaptive execution then splits the hot room (a
shared dormitory can hold a tenth of all registrations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.dates import add_days
from hostelry.operators.ordering import with_row_number


def join_rooms(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Registrations with a non-null room id that names a room, plus the room's price."""
    # Spark splits a hot key only where both sides are shuffled for the join itself.  The rooms come from an
    # aggregate that has them in place already, so they are dealt out evenly first; there are few of them.
    r = rooms.select("room_id", "cost_per_day").hint("rebalance")
    return registrations.where(F.col("room_id").isNotNull()).join(r, "room_id", "inner")


def derive_stays(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """One stay per registration with arrival, nights and an existing room.

    Keeps every registration column and adds cost_per_day, check_in and check_out.
    """
    ok = registrations.where(F.col("arrival").isNotNull() & F.col("nights").isNotNull())
    return join_rooms(ok, rooms).withColumn("check_in", F.col("arrival")).withColumn(
        "check_out", add_days("arrival", "nights"))


def number_stays(stays: DataFrame, name: str = "stay_id") -> DataFrame:
    """Dense ids from 0 in registration order (id, then doc_key)."""
    return with_row_number(stays, [F.col("id").asc(), F.col("doc_key").asc()], name=name, start=0)


def count_per_room(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stays per existing room; rooms without stays do not appear.  Registrations are counted before they meet the rooms."""
    stays = registrations.where("arrival is not null and nights is not null and room_id is not null")
    return stays.groupBy("room_id").agg(F.count(F.lit(1)).alias("total_stayed")).join(rooms.select("room_id"), "room_id", "left_semi")


def booking_collisions(registrations: DataFrame) -> DataFrame:
    """(room, check-in, check-out) held by two or more bookings with identical periods."""
    b = registrations.where(
        F.col("arrival").isNotNull() & F.col("nights").isNotNull() & F.col("room_id").isNotNull())
    b = b.select("room_id", F.col("arrival").alias("check_in"), add_days("arrival", "nights").alias("check_out"))
    return (b.groupBy("room_id", "check_in", "check_out").agg(F.count(F.lit(1)).alias("bookings"))
            .where(F.col("bookings") >= 2))

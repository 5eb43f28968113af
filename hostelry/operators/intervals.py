"""Bookings that hold runs of nights: which overlap, and how to divide them among places.

Both questions are answered from running totals over the days on which some booking
begins or ends.  A room, or a hotel, has at most one such row a day, however many
bookings it has, and no booking is ever compared with another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.operators.ordering import with_row_number
from hostelry.session import saved


def daily_totals(bookings: DataFrame, key: str) -> DataFrame:
    """A row for each day on which a booking of ``key`` begins or ends.

    ``begun_before`` and ``ended`` count the bookings that begin before and end until the day, ``held`` those that hold the
    night, and ``shared_before`` the nights before it that two or more bookings hold.  ``bookings`` has ``key``, check_in
    and a later check_out.
    """
    turns = F.explode(F.array(F.struct(F.col("check_in").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
                              F.struct(F.col("check_out").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))).alias("t")
    days = bookings.select(key, turns).groupBy(key, "t.day").agg(F.sum("t.begun").alias("begun"), F.sum("t.ended").alias("ended"))
    order = Window.partitionBy(key).orderBy("day")
    until, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(key, "day", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("begun_before"),
                         F.sum("ended").over(until).alias("ended"), F.sum(F.col("begun") - F.col("ended")).over(until).alias("held"),
                         F.lead("day").over(order).alias("_next"))
    shared = F.when(F.col("held") > 1, F.datediff("_next", "day")).otherwise(0)
    return totals.withColumn("shared_before", F.coalesce(F.sum(shared).over(before), F.lit(0))).drop("_next")


def overlapping(bookings: DataFrame, key: str) -> DataFrame:
    """The bookings that share a night with another one of ``key``, with ``overlaps`` and ``shared_nights``.

    ``overlaps`` counts the others: those that begin before the booking ends, less those that have ended when it begins.
    Bookings without a key or without a night overlap nothing.
    """
    held = bookings.where(F.col(key).isNotNull() & (F.col("check_out") > F.col("check_in")))
    totals = saved(daily_totals(held, key))
    first = totals.select(key, F.col("day").alias("check_in"), F.col("ended").alias("_ended"), F.col("shared_before").alias("_s0"))
    last = totals.select(key, F.col("day").alias("check_out"), F.col("begun_before").alias("_begun"), F.col("shared_before").alias("_s1"))
    placed = held.join(first, [key, "check_in"]).join(last, [key, "check_out"])
    return placed.select(*bookings.columns, (F.col("_begun") - F.col("_ended") - 1).cast("long").alias("overlaps"),
                         (F.col("_s1") - F.col("_s0")).cast("int").alias("shared_nights")).where("overlaps > 0")


def assign_places(stays: DataFrame, group: str, stay: str) -> DataFrame:
    """``stay`` and ``place``: places from 1 on for the stays of each group, never the same for two that share a night.

    A group uses as many places as it has stays on its busiest night, m.  The first m stays to begin open a place each.
    The stay that begins as number k takes over the place of the one that ends as number k - m: at most m stays are held at
    once, so that one has left by then.  Following these links back to the first stay of each place takes about
    log2(stays of a place) joins on unique numbers, and no group is ever sorted or walked in one task.

    ``stays`` has ``group``, ``stay`` (unique), check_in and a later check_out.
    """
    begun = with_row_number(stays.select(group, stay, "check_in", "check_out"), [F.col(group), F.col("check_in"), F.col(stay)], "n", 0)
    # Both orders keep a group's stays together, so its numbers are the same ones in both.
    ended = with_row_number(begun.select(group, "check_out", F.col("n").alias("from")), [F.col(group), F.col("check_out"), F.col("from")], "end", 0)
    most = daily_totals(stays, group).groupBy(group).agg(F.max("held").alias("m"))
    groups = begun.groupBy(group).agg(F.min("n").alias("first")).join(most, group)
    numbered = saved(begun.join(groups, group).select(stay, "n", "m", (F.col("n") - F.col("first") + 1).alias("k")))
    opened = numbered.where("k <= m").select("n", F.col("n").alias("from"), F.col("k").alias("place"))
    taken = numbered.where("k > m").select("n", (F.col("n") - F.col("m")).alias("end")).join(ended.select("end", "from"), "end")
    known, waiting = opened, saved(taken.select("n", "from"))
    while not waiting.isEmpty():
        every = known.select(F.col("n").alias("from"), F.col("from").alias("_from"), "place").unionByName(
            waiting.select(F.col("n").alias("from"), F.col("from").alias("_from"), F.lit(None).cast("long").alias("place")))
        step = saved(waiting.join(every, "from").select("n", F.col("_from").alias("from"), "place"))
        known = known.unionByName(step.where("place is not null"))
        waiting = step.where("place is null").drop("place")
    return numbered.join(known.select("n", "place"), "n").select(stay, F.col("place").cast("int").alias("place"))

"""The guest-to-room stay graph as vertex and edge DataFrames.

Client and room ids are separate name spaces, so each label has its own
vertex table.  An edge is a registration of a guest whose room exists:
client_id -> room_id with the stay length as ``duration``.  One hop is a pair
of equi-joins; connected components and PageRank are iterative joins and
aggregations with the lineage cut between iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.nested import CARD_FIELDS
from hostelry.operators.stays import join_rooms


def stay_edges(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Edges with both endpoints: doc_key, client_id, room_id, duration, cost, plus source columns."""
    matched = join_rooms(registrations.where(F.col("client_id").isNotNull()), rooms)
    return matched.withColumn("duration", F.col("nights")).withColumn("cost", F.col("cost_per_day"))


def client_vertices(edges: DataFrame) -> DataFrame:
    """One vertex per client with an edge, from its edge registration with the smallest id, then doc_key.

    ``edges`` must carry id, doc_key, arrival_text and card.  The choice is a
    grouped ``min`` over a struct, combined map-side, so a guest who appears
    throughout the data is not gathered into one task.
    """
    first = F.min(F.struct("id", "doc_key", "arrival_text", "card")).alias("_v")
    v = edges.groupBy("client_id").agg(first)
    return v.select("client_id", F.col("_v.arrival_text").alias("arrival_date"),
                    *[F.col("_v.card")[f].alias(f) for f in CARD_FIELDS])


def room_vertices(edges: DataFrame, rooms: DataFrame) -> DataFrame:
    """One vertex per room that is the target of an edge: id and cost (its price)."""
    return (rooms.join(edges.select("room_id"), "room_id", "left_semi")
            .select(F.col("room_id").alias("id"), F.col("cost_per_day").alias("cost")))


def stay_cost(duration, cost):
    """nights x daily price as a 64-bit number; null when either is null."""
    d = F.col(duration) if isinstance(duration, str) else duration
    c = F.col(cost) if isinstance(cost, str) else cost
    return d.cast("long") * c.cast("long")


def one_hop(edges: DataFrame, clients: DataFrame, rooms: DataFrame) -> DataFrame:
    """(client)-[stayed]->(room): one row per edge with guest and room properties."""
    e = edges.select("doc_key", "client_id", "room_id", "duration")
    c = clients.select("client_id", "last_name")
    r = rooms.select(F.col("id").alias("room_id"), "cost")
    return (e.join(c, "client_id").join(r, "room_id")
            .select("doc_key", "client_id", "last_name", "room_id", "cost", "duration",
                    stay_cost("duration", "cost").alias("stay_cost")))


def total_cost(edges: DataFrame) -> DataFrame:
    """Per client: sum of duration x cost over its edges, nulls skipped, 0 when all are null."""
    return edges.groupBy("client_id").agg(
        F.coalesce(F.sum(stay_cost("duration", "cost")), F.lit(0)).cast("long").alias("total_cost"))

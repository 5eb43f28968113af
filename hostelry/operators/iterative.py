"""Iterative algorithms on the bipartite guest-room graph.

Each step is a join plus a grouped aggregate.  Every few steps the state is
checkpointed to the shared checkpoint folder, which cuts the lineage (plans
would otherwise grow with every step) and gives a job materialized state to
resume from when an executor is lost; convergence is tested at the same
time, so each block of steps costs one small action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import saved

BLOCK = 4
RANK_BLOCK = 8


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def bipartite_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph given as (client_id, room_id) edges.

    Returns (clients, rooms) with ``component`` = the smallest client id in
    the component.  Labels spread client -> room -> client by ``min``; labels
    only decrease, so a block of steps that changes nothing has reached the
    fixed point.
    """
    e = _cut(edges.select("client_id", "room_id").distinct())
    clients = _cut(e.select("client_id").distinct().withColumn("component", F.col("client_id")))
    while True:
        start = clients.withColumnRenamed("component", "_start")
        for _ in range(BLOCK):
            rooms = e.join(clients, "client_id").groupBy("room_id").agg(F.min("component").alias("component"))
            clients = e.join(rooms, "room_id").groupBy("client_id").agg(F.min("component").alias("component"))
        clients = _cut(clients)
        if clients.join(start, "client_id").where(F.col("component") < F.col("_start")).limit(1).count() == 0:
            break
    rooms = e.join(clients, "client_id").groupBy("room_id").agg(F.min("component").alias("component"))
    return clients, rooms


def bipartite_distances(edges: DataFrame, client_id: int | None) -> DataFrame:
    """kind, id and distance of every vertex that a path of (client_id, room_id) edges links to one client.

    A breadth-first search.  Neighbours of the vertices at one distance lie one step
    nearer or one further, so each step only needs the newest two distances: what
    was reached before is neither kept at hand nor joined.
    """
    e = saved(edges.select("client_id", "room_id").distinct())
    near = None
    now = saved(e.where(F.col("client_id") == F.lit(client_id)).select(F.col("client_id").alias("id")).distinct())
    here, there, distance = "client_id", "room_id", 0
    reached = now.select(F.lit("client").alias("kind"), "id", F.lit(0).alias("distance"))
    while not now.isEmpty():
        distance += 1
        found = e.join(now.withColumnRenamed("id", here), here, "left_semi").select(F.col(there).alias("id")).distinct()
        near, now = now, saved(found if near is None else found.join(near, "id", "left_anti"))
        reached = reached.unionByName(now.select(F.lit(there.removesuffix("_id")).alias("kind"), "id", F.lit(distance).alias("distance")))
        if distance % 32 == 0:
            reached = saved(reached)  # so that the plan of a long chain stays short
        here, there = there, here
    return reached


def bipartite_pagerank(weights: DataFrame, damping: float = 0.85, tolerance: float = 1e-11) -> tuple[DataFrame, DataFrame]:
    """PageRank on an undirected bipartite graph with edge weights (client_id, room_id, weight).

    r(v) = (1 - d)/V + d * sum over neighbours u of r(u) * w(u, v) / W(u), with
    W(u) the total weight at u.  Rooms are updated from the clients and then
    clients from the new rooms (Gauss-Seidel sweeps), which converges to the
    same fixed point about twice as fast as updating both from old values on
    a two-sided graph.  Stops when no rank moved more than ``tolerance``
    over a block of sweeps.  Returns (clients, rooms) with a ``rank`` column.
    """
    w = weights.select("client_id", "room_id", F.col("weight").cast("double").alias("weight"))
    wc = w.groupBy("client_id").agg(F.sum("weight").alias("_wc"))
    wr = w.groupBy("room_id").agg(F.sum("weight").alias("_wr"))
    t = _cut(w.join(wc, "client_id").join(wr, "room_id").select(
        "client_id", "room_id", (F.col("weight") / F.col("_wc")).alias("p_cr"),
        (F.col("weight") / F.col("_wr")).alias("p_rc")))
    n_c = wc.count()
    n_r = wr.count()
    n = n_c + n_r
    base = (1.0 - damping) / n
    # Start near the fixed point: without teleports an undirected walk settles in proportion to
    # vertex weight, so mix that with the uniform teleport share.
    total = 2.0 * (w.agg(F.sum("weight")).first()[0] or 1.0)
    clients = _cut(wc.select("client_id", (F.lit(base) + F.lit(damping) * F.col("_wc") / F.lit(total)).alias("rank")))
    rooms = _cut(wr.select("room_id", (F.lit(base) + F.lit(damping) * F.col("_wr") / F.lit(total)).alias("rank")))
    while True:
        c0 = clients.withColumnRenamed("rank", "_c0")
        r0 = rooms.withColumnRenamed("rank", "_r0")
        for _ in range(RANK_BLOCK):
            rooms = t.join(clients, "client_id").groupBy("room_id").agg(
                (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p_cr"))).alias("rank"))
            clients = t.join(rooms, "room_id").groupBy("client_id").agg(
                (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p_rc"))).alias("rank"))
        # The last step to the clients starts from the saved rooms, so the block runs once.
        rooms = _cut(rooms)
        clients = _cut(t.join(rooms, "room_id").groupBy("client_id").agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p_rc"))).alias("rank")))
        dc = clients.join(c0, "client_id").agg(F.max(F.abs(F.col("rank") - F.col("_c0")))).first()[0]
        dr = rooms.join(r0, "room_id").agg(F.max(F.abs(F.col("rank") - F.col("_r0")))).first()[0]
        if max(dc or 0.0, dr or 0.0) < tolerance * RANK_BLOCK:
            break
    return clients, rooms

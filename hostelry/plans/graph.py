"""Graph jobs: rebuild the guest-to-room graph and query it.

Registrations and rooms are the current collections; an edge is a
registration with a guest whose room exists.  The rebuild publishes its three
tables in one step, so a reader never sees half of two graphs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import graph as ops
from hostelry.operators.collections import current_registrations
from hostelry.operators.ordering import with_row_number
from hostelry.plans.common import CURRENT_TABLES_SQL, registrations, rooms
from hostelry.session import checkpoint_root
from hostelry.sources.tables import REGISTRATIONS, read_table
from hostelry.streaming import versions

GRAPH_TABLES = ("client_vertices", "room_vertices", "stayed_edges")
EDGE_FIELDS = ("client_id", "card", "arrival_text", "nights", "room_id")
# Jobs that only price edges need no card: the reduction then shuffles far less.
COST_FIELDS = ("client_id", "nights", "room_id")


def edges_and_rooms(spark: SparkSession, base_dir: str, fields=EDGE_FIELDS) -> tuple[DataFrame, DataFrame]:
    m = rooms(spark, base_dir)
    return ops.stay_edges(registrations(spark, base_dir, fields), m), m


def graph_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """client_vertices, room_vertices and stayed_edges as lazy DataFrames."""
    edges, m = edges_and_rooms(spark, base_dir)
    return tables_of(edges, m)


def tables_of(edges: DataFrame, m: DataFrame) -> dict[str, DataFrame]:
    return {
        "client_vertices": ops.client_vertices(edges),
        "room_vertices": ops.room_vertices(edges, m),
        "stayed_edges": edges.select("doc_key", F.col("client_id").alias("src"), F.col("room_id").alias("dst"),
                                     "duration"),
    }


def graph_folder(spark: SparkSession) -> str:
    """Where the graph is kept unless a job names another folder."""
    return f"{checkpoint_root(spark)}/guest-graph"


def stored_graph(spark: SparkSession, folder: str | None = None) -> dict[str, DataFrame] | None:
    """The three tables of the newest complete graph under ``folder``; None before the first rebuild."""
    path = versions.latest(spark, folder or graph_folder(spark))
    return path and {name: spark.read.parquet(f"{path}/{name}") for name in GRAPH_TABLES}


def build_guest_graph(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Replace the graph under ``folder`` as a whole by one of the stored documents; returns its edges.

    Whoever reads the graph through :func:`stored_graph` meanwhile gets the whole old one.
    """
    edges, m = edges_and_rooms(spark, base_dir)
    # All three tables come from the edges: reduce and join once for the three writes.
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    path = versions.write_tables(tables_of(edges, m), folder or graph_folder(spark))
    edges.unpersist()
    e = spark.read.parquet(f"{path}/stayed_edges")
    return e.select("doc_key", F.col("src").alias("client_id"), F.col("dst").alias("room_id"), "duration")


BUILD_GUEST_GRAPH_SQL = CURRENT_TABLES_SQL + "SELECT doc_key, client_id, room_id, duration FROM edges"


def stayed_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One directed edge per matched registration: src guest, dst room, duration."""
    return graph_tables(spark, base_dir)["stayed_edges"]


STAYED_EDGES_SQL = CURRENT_TABLES_SQL + "SELECT doc_key, client_id AS src, room_id AS dst, duration FROM edges"


def client_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vertex per guest with an edge: card fields and raw arrival text of its first registration."""
    return graph_tables(spark, base_dir)["client_vertices"]


CLIENT_VERTICES_SQL = CURRENT_TABLES_SQL + """
SELECT client_id, arrival_text AS arrival_date, card.last_name, card.given_names, card.birth_date, card.gender,
       card.birth_place, card.document_type, card.document_number, card.issue_date, card.division_code,
       card.issued_by, card.address
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY id, doc_key) AS rn FROM edges) WHERE rn = 1
"""


def room_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vertex per room with a guest: id and cost."""
    return graph_tables(spark, base_dir)["room_vertices"]


ROOM_VERTICES_SQL = CURRENT_TABLES_SQL + "SELECT DISTINCT room_id AS id, cost FROM edges"


def graph_one_hop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (guest)-[stayed]->(room) match with guest and room properties and the stay's cost."""
    edges, m = edges_and_rooms(spark, base_dir)
    return ops.one_hop(edges, ops.client_vertices(edges), ops.room_vertices(edges, m))


GRAPH_ONE_HOP_SQL = CURRENT_TABLES_SQL + """
, cv AS (SELECT client_id, card.last_name AS last_name
         FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY id, doc_key) AS rn FROM edges) WHERE rn = 1)
SELECT e.doc_key, e.client_id, cv.last_name, e.room_id, e.cost, e.duration,
       CAST(e.duration AS BIGINT) * CAST(e.cost AS BIGINT) AS stay_cost
FROM edges e JOIN cv USING (client_id)
"""


def stay_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of each stay edge: nights x daily price, 64-bit, null when either is null."""
    edges, _ = edges_and_rooms(spark, base_dir, COST_FIELDS)
    return edges.select("doc_key", ops.stay_cost("duration", "cost").alias("stay_cost"))


STAY_COST_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, CAST(duration AS BIGINT) * CAST(cost AS BIGINT) AS stay_cost FROM edges
"""


def client_total_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend per guest over its stay edges."""
    edges, _ = edges_and_rooms(spark, base_dir, COST_FIELDS)
    return ops.total_cost(edges)


CLIENT_TOTAL_COST_SQL = CURRENT_TABLES_SQL + """
SELECT client_id, CAST(coalesce(sum(CAST(duration AS BIGINT) * CAST(cost AS BIGINT)), 0) AS BIGINT) AS total_cost
FROM edges GROUP BY client_id
"""


def top_spender(spark: SparkSession, base_dir: str) -> DataFrame:
    """The guest with the highest total spend (ties to the smallest id), with card names and birth date."""
    edges, _ = edges_and_rooms(spark, base_dir, COST_FIELDS)
    first = edges.groupBy("client_id").agg(F.min(F.struct("id", "doc_key")).alias("first"))
    best = ops.total_cost(edges).join(first, "client_id").orderBy(F.desc("total_cost"), F.asc("client_id")).limit(1)
    # Only the winner's card is read: its document key, a single value, filters the scan.
    key = [r["first"]["doc_key"] for r in best.collect()]
    stored = read_table(spark, base_dir, REGISTRATIONS).where(F.col("doc_key").isin(key))
    card = current_registrations(stored, ("client_id", "card"))
    return best.select("client_id", "total_cost").join(card, "client_id").select(
        "client_id", "total_cost", *[F.col("card")[c].alias(c) for c in ("last_name", "given_names", "birth_date")])


TOP_SPENDER_SQL = CURRENT_TABLES_SQL + """
, t AS (SELECT client_id, CAST(coalesce(sum(CAST(duration AS BIGINT) * CAST(cost AS BIGINT)), 0) AS BIGINT) AS total_cost
        FROM edges GROUP BY client_id ORDER BY total_cost DESC, client_id LIMIT 1),
cv AS (SELECT client_id, card FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY id, doc_key) AS rn
       FROM edges) WHERE rn = 1)
SELECT t.client_id, t.total_cost, cv.card.last_name AS last_name, cv.card.given_names AS given_names,
       cv.card.birth_date AS birth_date
FROM t JOIN cv USING (client_id)
"""


def guest_spend_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every guest ranked by total spend: competition rank (ties share) and row number.

    Row numbers come from a range-partitioned numbering, not a one-task
    window; the rank of a tie group is its smallest row number.
    """
    edges, _ = edges_and_rooms(spark, base_dir, COST_FIELDS)
    totals = ops.total_cost(edges)
    numbered = with_row_number(totals, [F.desc("total_cost"), F.asc("client_id")], "row_number", 1)
    first = numbered.groupBy("total_cost").agg(F.min("row_number").alias("rank"))
    return numbered.join(first, "total_cost").select(
        "client_id", "total_cost", F.col("rank").cast("long"), F.col("row_number").cast("long"))


GUEST_SPEND_RANK_SQL = CURRENT_TABLES_SQL + """
, t AS (SELECT client_id, CAST(coalesce(sum(CAST(duration AS BIGINT) * CAST(cost AS BIGINT)), 0) AS BIGINT) AS total_cost
        FROM edges GROUP BY client_id)
SELECT client_id, total_cost, rank() OVER (ORDER BY total_cost DESC) AS rank,
       row_number() OVER (ORDER BY total_cost DESC, client_id) AS row_number FROM t
"""

"""Calendar and top-terms reports over registrations (room need not exist)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import buckets as ops
from hostelry.plans.common import CURRENT_TABLES_SQL, registrations


def date_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per arrival year, with 0 for empty years between the first and the last."""
    return ops.date_histogram(registrations(spark, base_dir), "arrival", "registrations")


DATE_HISTOGRAM_SQL = CURRENT_TABLES_SQL + """
, years AS (SELECT unnest(range(min(year(arrival)), max(year(arrival)) + 1)) AS year FROM regs)
SELECT CAST(y.year AS INTEGER) AS year, count(r.doc_key) AS registrations
FROM years y LEFT JOIN regs r ON year(r.arrival) = y.year GROUP BY y.year
"""


def terms_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten rooms with most registrations, then rank 11 with the rest of the registrations."""
    r = registrations(spark, base_dir, ("room_id",))
    return ops.terms_top(r, "room_id", 10, "doc_count").select("rank", "room_id", "doc_count")


TERMS_TOP_SQL = CURRENT_TABLES_SQL + """
, c AS (SELECT room_id, count(*) AS n FROM regs WHERE room_id IS NOT NULL GROUP BY room_id),
r AS (SELECT room_id, n, row_number() OVER (ORDER BY n DESC, room_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, room_id, n AS doc_count FROM r WHERE rank <= 10
UNION ALL SELECT 11, NULL, coalesce(sum(n), 0) FROM r WHERE rank > 10
"""


def rooms_by_arrival_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival year: its registrations, the ten rooms with most of them, and the count left over."""
    out = ops.top_terms_per_year(registrations(spark, base_dir), "room_id", "arrival", 10)
    return out.select("year", "year_count", "room_id", F.col("term_count").alias("room_count"), "rank", "other_count")


ROOMS_BY_ARRIVAL_YEAR_SQL = CURRENT_TABLES_SQL + """
, d AS (SELECT year(arrival) AS year, room_id FROM regs WHERE arrival IS NOT NULL),
years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM d),
py AS (SELECT year, count(*) AS year_count, count(room_id) AS with_room FROM d GROUP BY year),
pr AS (SELECT year, room_id, count(*) AS room_count FROM d WHERE room_id IS NOT NULL GROUP BY year, room_id),
rk AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY room_count DESC, room_id) AS rank FROM pr),
top AS (SELECT * FROM rk WHERE rank <= 10),
kept AS (SELECT year, sum(room_count) AS kept FROM top GROUP BY year)
SELECT CAST(y.year AS INTEGER) AS year, coalesce(py.year_count, 0) AS year_count, t.room_id, t.room_count,
       CAST(t.rank AS INTEGER) AS rank, CAST(coalesce(py.with_room, 0) - coalesce(k.kept, 0) AS BIGINT) AS other_count
FROM years y LEFT JOIN py ON py.year = y.year LEFT JOIN kept k ON k.year = y.year LEFT JOIN top t ON t.year = y.year
"""

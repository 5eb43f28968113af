"""Stored document collections: merge batches into them and empty them.

A collection is a folder of versions, of which readers take the newest complete
one, so they never see a half-written collection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostelry.operators.collections import REGISTRATION_ORDER, current_rooms_by_key
from hostelry.plans.common import registrations
from hostelry.session import work_folder
from hostelry.sources.tables import REGISTRATIONS, ROOMS, read_table
from hostelry.streaming import versions

MERGED = ("id", "client_id", "arrival_date", "nights", "room_id", "received_at")


def stored(spark: SparkSession, folder: str) -> DataFrame | None:
    """The collection under ``folder``, or None if there is none yet."""
    path = versions.latest(spark, folder)
    return spark.read.parquet(path) if path else None


def replace(collection: DataFrame, folder: str) -> None:
    """Make ``collection`` the newest version under ``folder``."""
    done = versions.committed(collection.sparkSession, folder)
    versions.write_version(collection, folder, max(done, default=-1) + 1)


def merge_batch(batch: DataFrame, folder: str) -> None:
    """Merge registrations (doc_key and ``MERGED``) into the collection under ``folder``.

    The latest version of a document replaces an older one whole;
    ``first_received`` stays that of its first version.  A batch merged twice
    changes nothing.
    """
    new = batch.select("doc_key", *MERGED, F.col("received_at").alias("first_received"))
    old = stored(batch.sparkSession, folder)
    both = new if old is None else old.unionByName(new)
    ordered = [*REGISTRATION_ORDER, *[c for c in MERGED if c not in REGISTRATION_ORDER]]
    merged = both.groupBy("doc_key").agg(F.max(F.struct(*ordered)).alias("_latest"), F.min("first_received").alias("first_received"))
    replace(merged.select("doc_key", *[F.col("_latest")[c].alias(c) for c in MERGED], "first_received"), folder)


def incremental_collection_merge(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the registrations into a stored collection, one calendar year of receipt after the other."""
    target = folder or work_folder(spark, "merged-clients")
    body = F.col("body")
    rows = read_table(spark, base_dir, REGISTRATIONS).select(
        "doc_key", "id", "received_at", *[body[c].alias(c) for c in ("client_id", "arrival_date", "nights", "room_id")])
    year = F.year("received_at")
    years = sorted((r[0] for r in rows.select(year).distinct().collect()), key=lambda y: y or 0)
    for y in years:
        merge_batch(rows.where(year.eqNullSafe(F.lit(y))), target)
    if not years:
        merge_batch(rows, target)
    return stored(spark, target)


INCREMENTAL_COLLECTION_MERGE_SQL = """
SELECT doc_key, id, body.client_id AS client_id, body.arrival_date AS arrival_date, body.nights AS nights,
       body.room_id AS room_id, received_at, first_received
FROM (SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, id DESC) AS rn,
             min(received_at) OVER (PARTITION BY doc_key) AS first_received FROM guest_registrations)
WHERE rn = 1
"""


def reset_collection(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Empty the collection under ``folder``, keeping its columns; one that does not exist is created with ``schema``."""
    old = stored(spark, folder)
    replace(spark.createDataFrame([], old.schema if old is not None else schema), folder)


def collection_reset(spark: SparkSession, base_dir: str, names: Sequence[str] = ("client", "room"),
                     folder: str | None = None) -> DataFrame:
    """Store the client and room collections, empty those in ``names``, and count the documents before and after."""
    target = folder or work_folder(spark, "collections")
    collections = {"client": registrations(spark, base_dir), "room": current_rooms_by_key(read_table(spark, base_dir, ROOMS))}
    counts = []
    for name, documents in collections.items():
        place = f"{target}/{name}"
        replace(documents, place)
        before = stored(spark, place).count()
        if name in names:
            reset_collection(spark, place, documents.schema)
        counts.append((name, before, stored(spark, place).count()))
    return spark.createDataFrame(counts, "collection string, documents_before bigint, documents_after bigint")


COLLECTION_RESET_SQL = """
SELECT 'client' AS collection, count(DISTINCT doc_key) AS documents_before, 0 AS documents_after FROM guest_registrations
UNION ALL SELECT 'room', count(DISTINCT doc_key), 0 FROM hotel_rooms
"""

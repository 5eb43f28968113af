"""Keyed document collections: latest version per key, upsert and scan.

A collection keeps one document per key.  When a key is received more than
once, the latest version wins.  The reduction is a grouped ``max`` over a
struct whose leading fields are the ordering columns, so Spark combines each
key map-side before the shuffle: a key that holds a third of all rows still
reaches the reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.dates import parse_day_first

REGISTRATION_ORDER = ("received_at", "id")
ROOM_ORDER = ("received_at", "doc_key")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``; remaining columns break exact ties."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in payload if c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in payload])


# Flat column name -> field of the stored registration document.
REGISTRATION_FIELDS = {
    "client_id": "body.client_id",
    "card": "body.card",
    "arrival_text": "body.arrival_date",
    "nights": "body.nights",
    "services": "body.services",
    "room_id": "body.room_id",
    "doc_type": "doc_type",
}


def current_registrations(raw: DataFrame, fields: Sequence[str] = ("client_id", "arrival_text", "nights", "room_id")) -> DataFrame:
    """Stored client collection: one row per doc_key, the latest by received_at, then id.

    Only the requested body fields are read, so the Parquet scan prunes the
    rest of the nested document.  ``arrival`` (a date) is added whenever
    ``arrival_text`` is requested.
    """
    cols = [F.col("doc_key"), F.col("id"), F.col("received_at")]
    cols += [F.col(REGISTRATION_FIELDS[f]).alias(f) for f in fields]
    latest = latest_per_key(raw.select(*cols), ["doc_key"], REGISTRATION_ORDER)
    if "arrival_text" in fields:
        latest = latest.withColumn("arrival", parse_day_first("arrival_text"))
    return latest


def current_rooms(raw: DataFrame, with_description: bool = False) -> DataFrame:
    """One row per room id: the latest document by received_at, then doc_key.

    Columns: room_id, cost_per_day (and description when asked), doc_key, received_at.
    """
    cols = [F.col("id").alias("room_id"), F.col("received_at"), F.col("doc_key"),
            F.col("body.cost_per_day").alias("cost_per_day")]
    if with_description:
        cols.append(F.col("body.description").alias("description"))
    return latest_per_key(raw.select(*cols), ["room_id"], ROOM_ORDER)


def current_rooms_by_key(raw: DataFrame) -> DataFrame:
    """One row per room doc_key, the latest by received_at: the stored room collection."""
    cols = [F.col("doc_key"), F.col("received_at"), F.col("id").alias("room_id"),
            F.col("body.description").alias("description"), F.col("body.cost_per_day").alias("cost_per_day")]
    return latest_per_key(raw.select(*cols), ["doc_key"], ("received_at", "room_id"))


def upsert(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merge a batch into a collection: a later version of a key replaces the stored one whole.

    Merging the same batch twice, or a batch of exact copies, changes nothing,
    because the merge is a latest-per-key reduction over the union.
    """
    return latest_per_key(stored.unionByName(batch), [key], order)


def scan(collection: DataFrame, size: int | None = None, order: Sequence[str] = ("id", "doc_key")) -> DataFrame:
    """The whole collection, or only the ``size`` first documents by ``order``."""
    if size is None:
        return collection
    return collection.orderBy(*order).limit(int(size))

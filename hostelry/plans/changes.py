"""What changed between two stored versions of the client collection.

A version is stored in buckets of document keys, with a digest of each bucket.  Only
buckets whose digests differ are read to compare documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators.collections import REGISTRATION_ORDER, latest_per_key
from hostelry.session import work_folder
from hostelry.sources.tables import REGISTRATIONS, read_table

BUCKETS = 64
COMPARED = ("arrival_date", "card", "client_id", "id", "nights", "room_id", "services")
NESTED = ("card", "services")


def store_version(documents: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Write ``documents`` (doc_key and ``COMPARED``) in buckets, and a digest of each bucket next to them."""
    bucket = F.pmod(F.hash("doc_key"), F.lit(buckets)).cast("int")
    # Each task writes the documents it has into their buckets: moving them first would cost more than some more files.
    documents.select("doc_key", *COMPARED, bucket.alias("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/documents")
    # Nulls are written out: otherwise a value that moves to another field could leave the text the same.
    text = F.to_json(F.struct("doc_key", *COMPARED), {"ignoreNullFields": "false"})
    one = F.xxhash64(F.sha2(text, 256))
    stored = documents.sparkSession.read.parquet(f"{folder}/documents")
    stored.select("bucket", one.alias("d")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("d").cast("decimal(20,0)")).alias("total"), F.bit_xor("d").alias("mix")
    ).write.mode("overwrite").parquet(f"{folder}/digests")


def differing_buckets(spark: SparkSession, old: str, new: str) -> list[int]:
    """The buckets whose digests differ between two stored versions with equally many buckets."""
    a, b = (spark.read.parquet(f"{folder}/digests") for folder in (old, new))
    same = a.join(b, ["bucket", "n", "total", "mix"]).select("bucket")
    return sorted(r[0] for r in a.select("bucket").union(b.select("bucket")).distinct().join(same, "bucket", "left_anti").collect())


def comparable(documents: DataFrame) -> DataFrame:
    """doc_key and ``COMPARED`` of stored documents, with a digest in place of each nested value: it is far shorter and differs alike."""
    def digest(column: str) -> Column:
        return F.unhex(F.sha2(F.to_json(F.struct(column), {"ignoreNullFields": "false"}), 256)).alias(column)

    return documents.select("doc_key", *[digest(c) if c in NESTED else F.col(c) for c in COMPARED])


def changed_documents(spark: SparkSession, old: str, new: str) -> DataFrame:
    """doc_key, change ('added', 'removed' or 'changed') and the names of the changed fields, of two stored versions."""
    buckets = differing_buckets(spark, old, new)
    a, b = (comparable(spark.read.parquet(f"{folder}/documents").where(F.col("bucket").isin(buckets))).select(
        F.col("doc_key").alias(f"{side}_key"), F.struct(*COMPARED).alias(side)) for side, folder in (("old", old), ("new", new)))
    both = a.join(b, F.col("old_key") == F.col("new_key"), "full")
    differ = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(COMPARED)]))
    change = F.when(F.col("old_key").isNull(), F.lit("added")).when(F.col("new_key").isNull(), F.lit("removed")).when(
        F.size(differ) > 0, F.lit("changed"))
    out = both.select(F.coalesce("old_key", "new_key").alias("doc_key"), change.alias("change"), differ.alias("fields"))
    return out.where("change is not null").select(
        "doc_key", "change", F.when(F.col("change") == "changed", F.col("fields")).otherwise(F.array().cast("array<string>")).alias("fields"))


def collection_changes(spark: SparkSession, base_dir: str, old_until: str = "2025-01-01T00:00:00Z",
                       new_since: str = "2016-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Store the collection of all documents received before ``old_until`` and that of those since ``new_since``, and compare them."""
    target = folder or work_folder(spark, "collection-versions")
    body = F.col("body")
    rows = read_table(spark, base_dir, REGISTRATIONS).select(
        "doc_key", "id", "received_at", *[body[c].alias(c) for c in COMPARED if c != "id"])
    received = F.col("received_at")
    for name, covered in (("old", received < F.lit(old_until).cast("timestamp")), ("new", received >= F.lit(new_since).cast("timestamp"))):
        store_version(latest_per_key(rows.where(covered), ["doc_key"], REGISTRATION_ORDER), f"{target}/{name}")
    return changed_documents(spark, f"{target}/old", f"{target}/new")


COLLECTION_CHANGES_SQL = """
WITH r AS (SELECT doc_key, received_at, id, body.arrival_date AS arrival_date, CAST(body.card AS VARCHAR) AS card, body.client_id AS client_id,
                  body.nights AS nights, body.room_id AS room_id, body.services AS services FROM guest_registrations),
o AS (SELECT * FROM r WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, id DESC) = 1),
n AS (SELECT * FROM r WHERE received_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, id DESC) = 1),
b AS (SELECT coalesce(o.doc_key, n.doc_key) AS doc_key,
  CASE WHEN o.doc_key IS NULL THEN 'added' WHEN n.doc_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN o.doc_key IS NULL OR n.doc_key IS NULL THEN [] ELSE list_filter([
    CASE WHEN o.arrival_date IS DISTINCT FROM n.arrival_date THEN 'arrival_date' END, CASE WHEN o.card IS DISTINCT FROM n.card THEN 'card' END,
    CASE WHEN o.client_id IS DISTINCT FROM n.client_id THEN 'client_id' END, CASE WHEN o.id IS DISTINCT FROM n.id THEN 'id' END,
    CASE WHEN o.nights IS DISTINCT FROM n.nights THEN 'nights' END, CASE WHEN o.room_id IS DISTINCT FROM n.room_id THEN 'room_id' END,
    CASE WHEN o.services IS DISTINCT FROM n.services THEN 'services' END], lambda x: x IS NOT NULL) END AS fields
  FROM o FULL JOIN n ON o.doc_key = n.doc_key)
SELECT * FROM b WHERE change <> 'changed' OR len(fields) > 0
"""

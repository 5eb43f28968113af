"""Synthetic data jobs: client and room documents sized from the stored tables.

The default sizes follow the stored tables (as many clients as stored
registrations, as many rooms as stored room ids), so a load test generated
from a scale factor has that scale's volume; any other size can be passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import generate as gen
from hostelry.session import work_folder
from hostelry.sources import json_files
from hostelry.sources.tables import CATEGORIES, REGISTRATIONS, ROOMS, SERVICES, read_table

DEFAULT_SEED = 42


def _service_names(spark: SparkSession, base_dir: str) -> list[str]:
    # The service catalogue is a fixed lookup of a few names.
    return [r["name"] for r in read_table(spark, base_dir, SERVICES).select("name").orderBy("name").collect()]


def _descriptions(spark: SparkSession, base_dir: str) -> list[str]:
    # The category lookup is a fixed table of a few texts.
    return [r["description"] for r in
            read_table(spark, base_dir, CATEGORIES).select("category", "description").orderBy("category").collect()]


def _sizes(spark: SparkSession, base_dir: str) -> tuple[int, int]:
    n_clients = read_table(spark, base_dir, REGISTRATIONS).count()
    n_rooms = read_table(spark, base_dir, ROOMS).select("id").distinct().count()
    return n_clients, max(n_rooms, 1)


def sample_services(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """id 1..n with a repeatable set of one to fifteen distinct catalogue services in random order."""
    n = n if n is not None else _sizes(spark, base_dir)[0]
    ids = spark.range(1, n + 1).select(F.col("id").cast("long"))
    return gen.sample_services(ids, _service_names(spark, base_dir), seed)


def generate_rooms(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Room documents id 1..n, each with a category description and a price of 1000..5000."""
    n = n if n is not None else _sizes(spark, base_dir)[1]
    return gen.generate_rooms(spark, n, _descriptions(spark, base_dir), seed)


def generate_clients(spark: SparkSession, base_dir: str, n: int | None = None, n_rooms: int | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Client documents id 1..n with consistent cards and no double bookings."""
    dn, dr = _sizes(spark, base_dir)
    c = gen.generate_clients(spark, n if n is not None else dn, n_rooms if n_rooms is not None else dr,
                             _service_names(spark, base_dir), seed)
    return c.select("doc_key", "id", "client_id", "arrival_date", "nights", "room_id", "services",
                    F.col("card.birth_date").alias("birth_date"), F.col("card.issue_date").alias("issue_date"),
                    F.col("card.division_code").alias("division_code"))


def generate_hotel_documents(spark: SparkSession, base_dir: str, n_clients: int | None = None,
                             n_rooms: int | None = None, seed: int = DEFAULT_SEED,
                             folder: str | None = None) -> DataFrame:
    """Generate client and room documents, write both as JSON envelopes, and return them as one table."""
    dn, dr = _sizes(spark, base_dir)
    n_clients = n_clients if n_clients is not None else dn
    n_rooms = n_rooms if n_rooms is not None else dr
    clients = gen.generate_clients(spark, n_clients, n_rooms, _service_names(spark, base_dir), seed)
    rooms = gen.generate_rooms(spark, n_rooms, _descriptions(spark, base_dir), seed)
    target = folder or work_folder(spark, "generated")
    env = clients.select("doc_key", F.lit("client").alias("doc_type"), "id", "client_id",
                         F.col("arrival_date").alias("arrival_text"), "nights", "services", "room_id", "card")
    json_files.write_json(json_files.client_envelopes(env), f"{target}/clients")
    room_env = rooms.select(F.col("doc_key").alias("index"), F.lit("room").alias("doc_type"), "id", F.struct(
        F.col("description").alias("описание_номера"), F.col("cost_per_day").alias("стоимость_день")).alias("body"))
    json_files.write_json(room_env, f"{target}/rooms")
    none_s, none_i, none_l = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("long")
    c = clients.select("doc_key", F.lit("client").alias("doc_type"), "id", "client_id", "arrival_date", "nights",
                       "room_id", "services", none_s.alias("description"), none_i.alias("cost_per_day"))
    r = rooms.select("doc_key", F.lit("room").alias("doc_type"), "id", none_l.alias("client_id"),
                     none_s.alias("arrival_date"), none_i.alias("nights"), none_l.alias("room_id"),
                     F.lit(None).cast("array<string>").alias("services"), "description", "cost_per_day")
    return c.unionByName(r)


SAMPLE_SERVICES_SQL = """
WITH ids AS (SELECT range AS id FROM range(1, (SELECT count(*) FROM guest_registrations) + 1)),
k AS (SELECT id, 1 + (('0x' || substr(md5('42:k:' || id), 1, 8))::BIGINT % 15) AS k FROM ids),
o AS (SELECT i.id, s.name, row_number() OVER (PARTITION BY i.id ORDER BY
        ('0x' || substr(md5('42:service:' || s.name || ':' || i.id), 1, 8))::BIGINT, s.name) AS r
      FROM ids i, service_names s)
SELECT k.id, list(o.name ORDER BY o.r) AS services FROM k JOIN o ON o.id = k.id AND o.r <= k.k GROUP BY k.id
"""

"""Shared inputs of the jobs: the current registrations, rooms and stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hostelry.operators.collections import current_registrations, current_rooms
from hostelry.operators.stays import derive_stays
from hostelry.sources.tables import REGISTRATIONS, ROOMS, read_table

BASIC = ("client_id", "arrival_text", "nights", "room_id")


def registrations(spark: SparkSession, base_dir: str, fields: Sequence[str] = BASIC) -> DataFrame:
    return current_registrations(read_table(spark, base_dir, REGISTRATIONS), fields)


def rooms(spark: SparkSession, base_dir: str, with_description: bool = False) -> DataFrame:
    return current_rooms(read_table(spark, base_dir, ROOMS), with_description)


def stays(spark: SparkSession, base_dir: str, fields: Sequence[str] = BASIC) -> DataFrame:
    return derive_stays(registrations(spark, base_dir, fields), rooms(spark, base_dir))


# SQL of the same inputs, for DuckDB.  Dates in uploads are day-first text.
CURRENT_TABLES_SQL = r"""
WITH regs AS (
  SELECT doc_key, id, received_at, doc_type, body.client_id AS client_id, body.card AS card,
         body.arrival_date AS arrival_text, body.nights AS nights, body.services AS services,
         body.room_id AS room_id,
         CASE WHEN regexp_full_match(trim(body.arrival_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(body.arrival_date), '%d/%m/%Y') AS DATE) END AS arrival
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, id DESC) AS rn
        FROM guest_registrations) WHERE rn = 1
), rooms AS (
  SELECT id AS room_id, body.cost_per_day AS cost_per_day, body.description AS description, doc_key, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, doc_key DESC) AS rn
        FROM hotel_rooms) WHERE rn = 1
), stays AS (
  SELECT r.*, m.cost_per_day, r.arrival AS check_in, CAST(r.arrival + r.nights * INTERVAL 1 DAY AS DATE) AS check_out
  FROM regs r JOIN rooms m ON r.room_id = m.room_id
  WHERE r.arrival IS NOT NULL AND r.nights IS NOT NULL
), edges AS (
  SELECT r.doc_key, r.id, r.client_id, r.room_id, r.nights AS duration, m.cost_per_day AS cost,
         r.card, r.arrival_text
  FROM regs r JOIN rooms m ON r.room_id = m.room_id
  WHERE r.client_id IS NOT NULL
)
"""

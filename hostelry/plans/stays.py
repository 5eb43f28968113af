"""Stay jobs: registrations matched to rooms, stay ids, per-room counts and date fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions import dates
from hostelry.functions.keys import document_key as md5_key
from hostelry.functions.nested import or_default, to_json_text
from hostelry.operators import stays as ops
from hostelry.plans.common import CURRENT_TABLES_SQL, registrations, rooms, stays
from hostelry.sources.tables import REGISTRATIONS, read_table


def client_room_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registration with its room's price; registrations of unknown rooms are dropped."""
    j = ops.join_rooms(registrations(spark, base_dir), rooms(spark, base_dir))
    return j.select("doc_key", "client_id", "room_id", "nights", "cost_per_day")


CLIENT_ROOM_JOIN_SQL = CURRENT_TABLES_SQL + """
SELECT r.doc_key, r.client_id, r.room_id, r.nights, m.cost_per_day
FROM regs r JOIN rooms m ON r.room_id = m.room_id
"""


def stay_derive(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stay per registration with an existing room and a readable arrival."""
    return stays(spark, base_dir).select("doc_key", "client_id", "room_id", "check_in", "check_out")


STAY_DERIVE_SQL = CURRENT_TABLES_SQL + "SELECT doc_key, client_id, room_id, check_in, check_out FROM stays"


def stay_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense stay ids from 0 in registration order (id, then doc_key)."""
    return ops.number_stays(stays(spark, base_dir)).select("doc_key", "stay_id")


STAY_IDS_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, row_number() OVER (ORDER BY id, doc_key) - 1 AS stay_id FROM stays
"""


def stays_per_room(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of stays per room; rooms without stays do not appear."""
    return ops.count_per_room(registrations(spark, base_dir), rooms(spark, base_dir)).select("room_id", F.col("total_stayed").cast("long"))


STAYS_PER_ROOM_SQL = CURRENT_TABLES_SQL + "SELECT room_id, count(*) AS total_stayed FROM stays GROUP BY room_id"


def date_add_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure = arrival + nights for every registration with both, room or not."""
    r = registrations(spark, base_dir).where(F.col("arrival").isNotNull() & F.col("nights").isNotNull())
    return r.select("doc_key", F.col("arrival").alias("arrival_date"),
                    dates.add_days("arrival", "nights").alias("departure_date"))


DATE_ADD_DAYS_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, arrival AS arrival_date, CAST(arrival + nights * INTERVAL 1 DAY AS DATE) AS departure_date
FROM regs WHERE arrival IS NOT NULL AND nights IS NOT NULL
"""


def date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival and issue date read day-first, birth date read ISO; bad text gives null."""
    r = registrations(spark, base_dir, ("arrival_text", "card"))
    return r.select("doc_key", F.col("arrival").alias("arrival_date"),
                    dates.parse_day_first(F.col("card.issue_date")).alias("issue_date"),
                    dates.parse_iso(F.col("card.birth_date")).alias("birth_date"))


DATE_PARSE_SQL = CURRENT_TABLES_SQL + r"""
SELECT doc_key, arrival AS arrival_date,
  CASE WHEN regexp_full_match(trim(card.issue_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(trim(card.issue_date), '%d/%m/%Y') AS DATE) END AS issue_date,
  CASE WHEN regexp_full_match(trim(card.birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(trim(card.birth_date), '%Y-%m-%d') AS DATE) END AS birth_date
FROM regs
"""


def date_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay dates as zero-padded day-first and ISO text."""
    s = stays(spark, base_dir)
    return s.select("doc_key", dates.format_day_first("check_in").alias("check_in_dmy"),
                    dates.format_day_first("check_out").alias("check_out_dmy"),
                    dates.format_iso("check_in").alias("check_in_iso"))


DATE_FORMAT_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, strftime(check_in, '%d/%m/%Y') AS check_in_dmy, strftime(check_out, '%d/%m/%Y') AS check_out_dmy,
       strftime(check_in, '%Y-%m-%d') AS check_in_iso FROM stays
"""


def string_compose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking period key 'dd/MM/yyyy-dd/MM/yyyy' of each registration with arrival and nights."""
    r = registrations(spark, base_dir).where(F.col("arrival").isNotNull() & F.col("nights").isNotNull())
    return r.select("doc_key", dates.period_key(F.col("arrival"), dates.add_days("arrival", "nights")).alias("period"))


STRING_COMPOSE_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, strftime(arrival, '%d/%m/%Y') || '-' || strftime(CAST(arrival + nights * INTERVAL 1 DAY AS DATE), '%d/%m/%Y') AS period
FROM regs WHERE arrival IS NOT NULL AND nights IS NOT NULL
"""


def booking_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Double bookings: the same room over the identical period held two or more times."""
    return ops.booking_collisions(registrations(spark, base_dir))


BOOKING_COLLISIONS_SQL = CURRENT_TABLES_SQL + """
SELECT room_id, arrival AS check_in, CAST(arrival + nights * INTERVAL 1 DAY AS DATE) AS check_out, count(*) AS bookings
FROM regs WHERE arrival IS NOT NULL AND nights IS NOT NULL AND room_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def field_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optional fields with their defaults: arrival text '01/01/1900' when absent, others null."""
    r = registrations(spark, base_dir)
    return r.select("doc_key", or_default("arrival_text", "01/01/1900").alias("arrival_text"),
                    "nights", "room_id", "client_id")


FIELD_OR_DEFAULT_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, coalesce(arrival_text, '01/01/1900') AS arrival_text, nights, room_id, client_id FROM regs
"""


def document_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable key md5('client:' || id) for each distinct registration id."""
    ids = read_table(spark, base_dir, REGISTRATIONS).select("id").distinct()
    return ids.select("id", md5_key("client", "id").alias("key"))


DOCUMENT_KEY_SQL = "SELECT DISTINCT id, md5('client:' || CAST(id AS VARCHAR)) AS key FROM guest_registrations"


def nested_to_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """The card and the services list as JSON text, reversible with ``from_json``."""
    r = registrations(spark, base_dir, ("card", "services"))
    return r.select("doc_key", to_json_text("card").alias("card_json"), to_json_text("services").alias("services_json"))


def client_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-column client row: card and services as JSON text, arrival as a date.

    An absent arrival takes the documented default 1900-01-01; present text
    that is not a date stays null.
    """
    r = registrations(spark, base_dir, ("client_id", "card", "arrival_text", "nights", "services", "room_id"))
    arrival = F.when(F.col("arrival_text").isNull(), F.lit("1900-01-01").cast("date")).otherwise(F.col("arrival"))
    return r.select("doc_key", "client_id", to_json_text("card").alias("card"), arrival.alias("arrival_date"),
                    "nights", to_json_text("services").alias("services"), "room_id")


def room_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each room as id, description and daily price."""
    return rooms(spark, base_dir, with_description=True).select(
        F.col("room_id").alias("id"), "description", "cost_per_day")


ROOM_PROJECTION_SQL = CURRENT_TABLES_SQL + "SELECT room_id AS id, description, cost_per_day FROM rooms"

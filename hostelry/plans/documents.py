"""Document jobs: load uploaded files into keyed collections, enforce the
mapping, upsert, scan, type the clients table and exchange it as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.dates import parse_day_first, parse_iso
from hostelry.functions.nested import to_json_text
from hostelry.operators.collections import REGISTRATION_ORDER, latest_per_key, scan, upsert
from hostelry.operators.json_fields import field_kinds, repeated_keys_allowed
from hostelry.plans.common import CURRENT_TABLES_SQL, registrations
from hostelry.session import checkpoint_root, work_folder
from hostelry.sources import json_files
from hostelry.sources.tables import CATEGORIES, REGISTRATIONS, UPLOADS, read_table
from hostelry.sources.uploads import (envelopes_of, parse_uploads, typed_clients, typed_rooms, unplaced_documents,
                                      unreadable_of, upload_elements)

FILE_ORDER = ("received_at", "file_id", "pos")
DEFAULT_CUTOFF = "2021-01-01T00:00:00Z"


def upload_envelopes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_uploads(read_table(spark, base_dir, UPLOADS))


def json_array_source(spark: SparkSession, base_dir: str, report_folder: str | None = None) -> DataFrame:
    """One row per envelope of every uploaded file (arrays or JSON Lines).

    Unreadable files yield no rows; their file_id and received_at are
    written to ``report_folder`` (a new folder by default).
    """
    env, bad = upload_envelopes(spark, base_dir)
    bad.write.mode("overwrite").parquet(report_folder or work_folder(spark, "unreadable-uploads"))
    return env.select("file_id", "received_at", "pos", "doc_key", "doc_type",
                      F.when(F.col("id_text").rlike(r"^-?[0-9]+$"), F.col("id_text").try_cast("bigint")).alias("id"))


def uploaded_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many uploaded documents of each type hold each field, declared or not, and with what kind of value."""
    elements = upload_elements(read_table(spark, base_dir, UPLOADS)).select(F.explode("elements").alias("e"))
    kind = F.from_json("e", "doc_type string")["doc_type"].alias("doc_type")
    with repeated_keys_allowed(spark):
        bodies = elements.select(kind, F.try_variant_get(F.try_parse_json("e"), "$.body", "variant").alias("body"))
    return field_kinds(bodies, ["doc_type"]).groupBy("doc_type", "field", "kind").agg(F.count(F.lit(1)).alias("documents"))


def unreadable_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads whose payload is neither a JSON array nor JSON Lines of objects."""
    _, bad = upload_envelopes(spark, base_dir)
    return bad


def rejected_of(envelopes: DataFrame, clients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every document that is stored nowhere, once, with the first reason: its key or type, or a value that does not convert."""
    columns = ["file_id", "received_at", "pos", "doc_key", "reject"]
    invalid = [df.where(F.col("reject").isNotNull() & F.col("doc_key").isNotNull()).select(columns) for df in (clients, rooms)]
    return invalid[0].unionByName(invalid[1]).unionByName(unplaced_documents(envelopes))


def load_collections(files: DataFrame) -> dict[str, DataFrame]:
    """clients, rooms (one per doc_key, latest by file order) and rejects of a set of uploads.

    Files apply in received_at order (then file_id), documents in file
    order; a later document replaces the stored one whole; a rejected
    document replaces nothing.
    """
    # Parse the payloads once: the collections and the quarantine all read this copy.
    checkpoint_root(files.sparkSession)
    staged = upload_elements(files).checkpoint(eager=True)
    env, bad = envelopes_of(staged), unreadable_of(staged)
    clients = typed_clients(env)
    rooms = typed_rooms(env)
    keep_c = clients.where(F.col("reject").isNull() & F.col("doc_key").isNotNull()).drop("reject")
    keep_r = rooms.where(F.col("reject").isNull() & F.col("doc_key").isNotNull()).drop("reject")
    client_coll = latest_per_key(keep_c, ["doc_key"], FILE_ORDER)
    room_coll = latest_per_key(keep_r, ["doc_key"], FILE_ORDER)
    rejected = rejected_of(env, clients, rooms)
    unreadable = bad.select("file_id", "received_at", F.lit(None).cast("int").alias("pos"),
                            F.lit(None).cast("string").alias("doc_key"), F.lit("unreadable").alias("reject"))
    quarantine = unreadable.unionByName(rejected).withColumnRenamed("reject", "reason")
    return {"clients": client_coll, "rooms": room_coll, "quarantine": quarantine}


CLIENT_COLLECTION_COLUMNS = ("doc_key", "id", "client_id", "arrival_date", "nights", "room_id", "services", "file_id")


def load_hotel_documents(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load every uploaded file into the client and room collections; returns the stored clients.

    Writes ``clients``, ``rooms`` and ``quarantine`` (unreadable files and
    rejected documents with the failing field) under ``folder``.  Loading
    the same files again produces the same collections.
    """
    target = folder or work_folder(spark, "collections")
    out = load_collections(read_table(spark, base_dir, UPLOADS))
    for name, df in out.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/clients").select(*CLIENT_COLLECTION_COLUMNS)


def mapping_enforce(spark: SparkSession, base_dir: str, rejects_folder: str | None = None) -> DataFrame:
    """Every registration row with its dates typed; rows with a present but impossible date are set aside.

    Rejected rows are written with doc_key and the failing field to ``rejects_folder``.
    """
    raw = read_table(spark, base_dir, REGISTRATIONS)
    a_txt, b_txt, i_txt = F.col("body.arrival_date"), F.col("body.card.birth_date"), F.col("body.card.issue_date")
    typed = raw.select("doc_key", "id", "received_at",
                       a_txt.alias("_a"), b_txt.alias("_b"), i_txt.alias("_i"),
                       parse_day_first(a_txt).alias("arrival_date"), parse_iso(b_txt).alias("birth_date"),
                       parse_day_first(i_txt).alias("issue_date"))
    failing = (F.when(F.col("_a").isNotNull() & F.col("arrival_date").isNull(), F.lit("arrival_date"))
               .when(F.col("_b").isNotNull() & F.col("birth_date").isNull(), F.lit("birth_date"))
               .when(F.col("_i").isNotNull() & F.col("issue_date").isNull(), F.lit("issue_date")))
    typed = typed.withColumn("failing_field", failing)
    target = rejects_folder or work_folder(spark, "mapping-rejects")
    typed.where(F.col("failing_field").isNotNull()).select("doc_key", "id", "received_at", "failing_field") \
        .write.mode("overwrite").parquet(target)
    return typed.where(F.col("failing_field").isNull()).select(
        "doc_key", "id", "received_at", "arrival_date", "birth_date", "issue_date")


MAPPING_ENFORCE_SQL = r"""
WITH t AS (
  SELECT doc_key, id, received_at, body.arrival_date AS a, body.card.birth_date AS b, body.card.issue_date AS i,
    CASE WHEN regexp_full_match(trim(body.arrival_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(body.arrival_date), '%d/%m/%Y') AS DATE) END AS arrival_date,
    CASE WHEN regexp_full_match(trim(body.card.birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(body.card.birth_date), '%Y-%m-%d') AS DATE) END AS birth_date,
    CASE WHEN regexp_full_match(trim(body.card.issue_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(body.card.issue_date), '%d/%m/%Y') AS DATE) END AS issue_date
  FROM guest_registrations)
SELECT doc_key, id, received_at, arrival_date, birth_date, issue_date FROM t
WHERE NOT ((a IS NOT NULL AND arrival_date IS NULL) OR (b IS NOT NULL AND birth_date IS NULL)
           OR (i IS NOT NULL AND issue_date IS NULL))
"""

UPSERT_FIELDS = ("client_id", "arrival_text", "nights", "room_id")


def document_upsert(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF,
                    folder: str | None = None) -> DataFrame:
    """Merge the registrations received at or after ``cutoff`` into the collection stored before it.

    The stored collection and the merged one are written as separate
    versions; the merge never overwrites the version it reads.
    """
    raw = read_table(spark, base_dir, REGISTRATIONS)
    cols = [F.col("doc_key"), F.col("id"), F.col("received_at"), F.col("body.client_id").alias("client_id"),
            F.col("body.arrival_date").alias("arrival_date"), F.col("body.nights").alias("nights"),
            F.col("body.room_id").alias("room_id")]
    rows = raw.select(*cols)
    # An ISO instant (with zone), so the cutoff does not depend on the session time zone.
    at = F.lit(cutoff).cast("timestamp")
    target = folder or work_folder(spark, "client-collection")
    stored = latest_per_key(rows.where(F.col("received_at") < at), ["doc_key"], REGISTRATION_ORDER)
    stored.write.mode("overwrite").parquet(f"{target}/v0")
    batch = rows.where(F.col("received_at") >= at)
    merged = upsert(spark.read.parquet(f"{target}/v0"), batch, "doc_key", REGISTRATION_ORDER)
    merged.write.mode("overwrite").parquet(f"{target}/v1")
    return spark.read.parquet(f"{target}/v1").select("doc_key", "id", "received_at", "client_id", "arrival_date",
                                                     "nights", "room_id")


DOCUMENT_UPSERT_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, id, received_at, client_id, arrival_text AS arrival_date, nights, room_id FROM regs
"""


def collection_scan(spark: SparkSession, base_dir: str, size: int | None = None) -> DataFrame:
    """The stored client collection, or its ``size`` first documents by id then doc_key.

    A missing collection fails when its table is read.
    """
    regs = registrations(spark, base_dir, ("client_id",))
    return scan(regs, size).select("doc_key", "id", "client_id", "received_at")


COLLECTION_SCAN_SQL = CURRENT_TABLES_SQL + "SELECT doc_key, id, client_id, received_at FROM regs"

CLIENT_TABLE_COLUMNS = ("client_id", "card", "arrival_date", "nights", "services", "room_id")


def clients_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clients, rejects): the six required columns plus doc_key, and the rows with a null among them.

    A reject names its first null column in the order client_id, card,
    arrival_date, nights, services, room_id.
    """
    return clients_table_of(registrations(spark, base_dir, CLIENT_FIELDS))


CLIENT_FIELDS = ("client_id", "card", "arrival_text", "nights", "services", "room_id")


def clients_table_of(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clients, rejects) of current registrations carrying ``CLIENT_FIELDS``."""
    t = r.select("client_id", to_json_text("card").alias("card"), F.col("arrival").alias("arrival_date"),
                 "nights", to_json_text("services").alias("services"), "room_id", "doc_key")
    first_null = F.lit(None).cast("string")
    for c in reversed(CLIENT_TABLE_COLUMNS):
        first_null = F.when(F.col(c).isNull(), F.lit(c)).otherwise(first_null)
    t = t.withColumn("null_column", first_null)
    good = t.where(F.col("null_column").isNull()).drop("null_column")
    bad = t.where(F.col("null_column").isNotNull()).select("doc_key", "null_column")
    return good, bad


def typed_table(spark: SparkSession, base_dir: str, rejects_folder: str | None = None) -> DataFrame:
    """The clients table with no nulls; rows breaking it are written to the rejects with the column name."""
    good, bad = clients_table(spark, base_dir)
    bad.write.mode("overwrite").parquet(rejects_folder or work_folder(spark, "clients-rejects"))
    return good


TYPED_TABLE_SQL = CURRENT_TABLES_SQL + """
SELECT client_id, arrival AS arrival_date, nights, room_id, doc_key FROM regs
WHERE client_id IS NOT NULL AND card IS NOT NULL AND arrival IS NOT NULL AND nights IS NOT NULL
  AND services IS NOT NULL AND room_id IS NOT NULL
"""

ENVELOPE_SCHEMA = (
    "`index` string, doc_type string, id bigint, body struct<`id_клиента`: bigint, "
    "`карточка_регистрации`: struct<`Фамилия`: string, `Имя/Отчество`: string, `Дата рождения`: string, "
    "`Пол`: string, `Место рождения`: string, `Документ, удостоверяющий личность`: string, "
    "`Серия/номер`: int, `Дата выдачи`: string, `Код подразделения`: string, `Кем выдан`: string, "
    "`Адрес места жительства (регистрации)`: string>, `дата_прибытия`: string, "
    "`продолжительность_проживания`: int, `услуга`: array<string>, `id_номера`: bigint>"
)


def json_sink(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the client collection as JSON envelopes with source field names; returns it read back."""
    regs = registrations(spark, base_dir, ("doc_type", "client_id", "card", "arrival_text", "nights", "services",
                                           "room_id"))
    target = json_files.write_json(json_files.client_envelopes(regs), folder or work_folder(spark, "clients-json"))
    back = json_files.read_json(spark, target, ENVELOPE_SCHEMA)
    b = F.col("body")
    return back.select(F.col("index").alias("doc_key"), "id", b["id_клиента"].alias("client_id"),
                       b["дата_прибытия"].alias("arrival_date"), b["продолжительность_проживания"].alias("nights"),
                       b["id_номера"].alias("room_id"), b["услуга"].alias("services"),
                       b["карточка_регистрации"]["Адрес места жительства (регистрации)"].alias("address"))


JSON_SINK_SQL = CURRENT_TABLES_SQL + """
SELECT doc_key, id, client_id, arrival_text AS arrival_date, nights, room_id, services, card.address AS address FROM regs
"""


def json_lookup_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The room category lookup as an ordered list: ordinal, category, description."""
    cats = read_table(spark, base_dir, CATEGORIES).select("category", "description")
    return json_files.ordinal_by_name(cats)


def envelope_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored registration with its body lifted to the top level; the envelope id is kept as ``id``."""
    raw = read_table(spark, base_dir, REGISTRATIONS)
    body_fields = [f.name for f in raw.schema["body"].dataType.fields if f.name != "id"]
    return raw.select(F.col("doc_key"), F.col("doc_type"), F.col("id"), F.col("received_at"),
                      *[F.col("body")[f].alias(f) for f in body_fields])


ENVELOPE_FLATTEN_SQL = """
SELECT doc_key, doc_type, id, received_at, body.client_id AS client_id, body.arrival_date AS arrival_date,
       body.nights AS nights, body.room_id AS room_id FROM guest_registrations
"""

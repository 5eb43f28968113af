"""Repeatable synthetic client and room documents of any size.

Every value is drawn from a seeded MD5 hash of (seed, field, row id), so
the same parameters give the same rows whatever the partitioning, and the
work is a narrow projection over ``spark.range``.  Bookings never collide:
guests arriving on the same day for the same number of nights get distinct
rooms, and the job fails if such a group is larger than the hotel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostelry.functions.dates import format_day_first, format_iso
from hostelry.functions.keys import document_key, draw_int, seeded_hash

FIRST_ARRIVAL = "2015-01-01"
LAST_ARRIVAL = "2025-12-31"
MIN_PRICE, MAX_PRICE = 1000, 5000

# Small word lists for plausible cards (invented for synthetic data).
LAST_NAMES = ("Иванов", "Петров", "Сидоров", "Кузнецов", "Смирнов", "Попов", "Соколов", "Лебедев", "Козлов",
              "Новиков", "Морозов", "Волков", "Зайцев", "Павлов", "Семенов", "Голубев")
FIRST_NAMES = ("Александр", "Мария", "Дмитрий", "Анна", "Сергей", "Елена", "Андрей", "Ольга", "Алексей",
               "Татьяна", "Михаил", "Наталья")
PATRONYMICS = ("Александрович", "Сергеевна", "Дмитриевич", "Андреевна", "Иванович", "Петровна", "Николаевич",
               "Михайловна")
CITIES = ("г. Москва", "г. Казань", "г. Самара", "г. Омск", "г. Пермь", "г. Тверь", "г. Тула", "г. Сочи")
STREETS = ("ул. Лесная", "ул. Садовая", "пер. Речной", "ул. Школьная", "пр. Мира", "ул. Полевая")
GENDERS = ("Мужской", "Женский")
DOCUMENT_TYPES = ("Паспорт", "Водительское удостоверение")
ISSUERS = ("Отделом внутренних дел района", "Отделением по вопросам миграции района")


def _pick(seed: int, field: str, row_id: Column, values: Sequence[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (seeded_hash(seed, field, row_id) % F.lit(len(values)) + 1).cast("int"))


def sample_services(ids: DataFrame, names: Sequence[str], seed: int, id_col: str = "id") -> DataFrame:
    """Add ``services``: 1..len(names) distinct names in a seeded random order per id.

    k = 1 + h('k', id) % 15; names are ordered by h('service:' + name, id), ties by name.
    """
    i = F.col(id_col)
    k = (F.lit(1) + seeded_hash(seed, "k", i) % F.lit(len(names))).cast("int")
    keyed = F.array(*[F.struct(seeded_hash(seed, f"service:{n}", i).alias("h"), F.lit(n).alias("name"))
                      for n in names])
    ordered = F.array_sort(keyed)
    return ids.withColumn("services", F.transform(F.slice(ordered, 1, k), lambda s: s["name"]))


def generate_rooms(spark: SparkSession, n: int, descriptions: Sequence[str], seed: int) -> DataFrame:
    """doc_key, id 1..n, description (one of ``descriptions``), cost_per_day 1000..5000."""
    ids = spark.range(1, n + 1).select(F.col("id").cast("long"))
    i = F.col("id")
    return ids.select(document_key("room", i).alias("doc_key"), i.alias("id"),
                      _pick(seed, "description", i, descriptions).alias("description"),
                      draw_int(seed, "price", i, MIN_PRICE, MAX_PRICE).cast("int").alias("cost_per_day"))


def generate_clients(spark: SparkSession, n: int, n_rooms: int, service_names: Sequence[str], seed: int) -> DataFrame:
    """Client documents id 1..n with consistent cards and no two bookings of one room for one period.

    Columns: doc_key, id, client_id, arrival_date (dd/MM/yyyy), nights, room_id, services, card
    (struct with canonical field names; dates as text) and the typed arrival/birth/issue dates.
    """
    ids = spark.range(1, n + 1).select(F.col("id").cast("long"))
    i = F.col("id")
    span = F.datediff(F.lit(LAST_ARRIVAL).cast("date"), F.lit(FIRST_ARRIVAL).cast("date"))
    arrival = F.date_add(F.lit(FIRST_ARRIVAL).cast("date"), (seeded_hash(seed, "arrival", i) % (span + 1)).cast("int"))
    birth = F.date_add(F.lit("1940-01-01").cast("date"), draw_int(seed, "birth", i, 0, 24000).cast("int"))
    base = ids.select(i, arrival.alias("arrival"), draw_int(seed, "nights", i, 1, 30).cast("int").alias("nights"),
                      birth.alias("birth"))
    # Issue date: after birth, not after arrival (birth is at least nine years before any arrival).
    gap = F.least(F.datediff("arrival", "birth") - 1, F.lit(3650))
    base = base.withColumn("issue", F.date_sub("arrival", (seeded_hash(seed, "issue", i) % gap).cast("int")))
    # Distinct rooms for guests sharing a period; fail when a period has more guests than rooms.
    period = F.concat_ws(":", F.col("arrival").cast("string"), F.col("nights").cast("string"))
    w = Window.partitionBy("arrival", "nights").orderBy("id")
    base = base.withColumn("_slot", F.row_number().over(w) - 1)
    # A filter, unlike a projected column, is evaluated even when no column is read.
    base = base.where(F.when(F.col("_slot") >= F.lit(n_rooms), F.raise_error(
        F.lit(f"more guests in one period than the {n_rooms} rooms"))).otherwise(F.lit(True)))
    room = (F.lit(1) + (seeded_hash(seed, "room", period) + F.col("_slot")) % F.lit(n_rooms)).cast("long")
    base = base.withColumn("room_id", room)
    base = sample_services(base, service_names, seed)
    name = F.concat_ws(" ", _pick(seed, "first", i, FIRST_NAMES), _pick(seed, "patronymic", i, PATRONYMICS))
    code = F.concat(draw_int(seed, "division_a", i, 1000, 9999).cast("string"), F.lit("-"),
                    draw_int(seed, "division_b", i, 1000, 9999).cast("string"))
    address = F.concat_ws(", ", draw_int(seed, "zip", i, 100000, 999999).cast("string"),
                          _pick(seed, "city", i, CITIES), _pick(seed, "street", i, STREETS),
                          F.concat(F.lit("д. "), draw_int(seed, "house", i, 1, 200).cast("string")))
    card = F.struct(
        _pick(seed, "last", i, LAST_NAMES).alias("last_name"), name.alias("given_names"),
        format_iso("birth").alias("birth_date"), _pick(seed, "gender", i, GENDERS).alias("gender"),
        _pick(seed, "birthplace", i, CITIES).alias("birth_place"),
        _pick(seed, "doctype", i, DOCUMENT_TYPES).alias("document_type"),
        draw_int(seed, "docnum", i, 1000, 9999).cast("int").alias("document_number"),
        format_day_first("issue").alias("issue_date"), code.alias("division_code"),
        F.concat_ws(" ", _pick(seed, "issuer", i, ISSUERS), _pick(seed, "district", i, CITIES)).alias("issued_by"),
        address.alias("address"))
    return base.select(document_key("client", i).alias("doc_key"), i.alias("id"), i.alias("client_id"),
                       format_day_first("arrival").alias("arrival_date"), "nights", "room_id", "services",
                       card.alias("card"), "arrival", "birth", "issue")

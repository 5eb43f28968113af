"""Operational reports over stays, registrations and rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostelry.functions import dates
from hostelry.operators import occupancy as occ
from hostelry.operators import services as svc
from hostelry.operators.graph import stay_cost
from hostelry.operators.ordering import change_periods
from hostelry.plans.common import CURRENT_TABLES_SQL, registrations, rooms, stays
from hostelry.sources.tables import REGISTRATIONS, ROOMS, SERVICES, read_table


def room_occupancy_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """room_id, night, guests: stays occupying each room on each occupied night."""
    return occ.room_occupancy(stays(spark, base_dir))


ROOM_OCCUPANCY_BY_DAY_SQL = CURRENT_TABLES_SQL + """
, n AS (SELECT room_id, CAST(unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night
        FROM stays WHERE nights > 0)
SELECT room_id, night, count(*) AS guests FROM n GROUP BY room_id, night
"""


def overbooked_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per room: nights sold to two or more stays at once, the worst count and its first night."""
    return occ.overbooked(occ.room_occupancy(stays(spark, base_dir)))


OVERBOOKED_ROOMS_SQL = ROOM_OCCUPANCY_BY_DAY_SQL.replace(
    "SELECT room_id, night, count(*) AS guests FROM n GROUP BY room_id, night", """
, o AS (SELECT room_id, night, count(*) AS guests FROM n GROUP BY room_id, night HAVING count(*) >= 2)
SELECT room_id, count(*) AS overbooked_nights, max(guests) AS max_guests,
       min(night) FILTER (WHERE guests = (SELECT max(guests) FROM o o2 WHERE o2.room_id = o.room_id)) AS first_night
FROM o GROUP BY room_id""")


def revenue_by_arrival_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """year, month of check-in: stays, nights sold and revenue (nights x price where priced)."""
    s = stays(spark, base_dir)
    return s.groupBy(F.year("check_in").cast("int").alias("year"), F.month("check_in").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum(F.col("nights").cast("long")).alias("nights"),
        F.coalesce(F.sum(stay_cost("nights", "cost_per_day")), F.lit(0)).cast("long").alias("revenue"))


REVENUE_BY_ARRIVAL_MONTH_SQL = CURRENT_TABLES_SQL + """
SELECT CAST(year(check_in) AS INTEGER) AS year, CAST(month(check_in) AS INTEGER) AS month, count(*) AS stays,
       CAST(sum(nights) AS BIGINT) AS nights,
       CAST(coalesce(sum(CAST(nights AS BIGINT) * cost_per_day), 0) AS BIGINT) AS revenue
FROM stays GROUP BY 1, 2
"""


def service_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """service (normalized), registrations booking it and their share."""
    return svc.popularity(registrations(spark, base_dir, ("services",)))


SERVICE_SETS_SQL = CURRENT_TABLES_SQL + r"""
, s AS (SELECT doc_key, list_distinct(list_filter(list_transform(services, lambda x: trim(regexp_replace(lower(x), '\s+', ' ', 'g'))), lambda x: x IS NOT NULL AND x <> '')) AS ss FROM regs),
r AS (SELECT * FROM s WHERE len(ss) > 0),
e AS (SELECT doc_key, unnest(ss) AS service FROM r)
"""
SERVICE_POPULARITY_SQL = SERVICE_SETS_SQL + """
SELECT service, count(*) AS registrations, count(*) / (SELECT count(*) FROM r) AS share FROM e GROUP BY service
"""


def guest_stay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per guest: stays, nights, spend, first and last check-in and distinct rooms."""
    s = stays(spark, base_dir).where(F.col("client_id").isNotNull())
    return s.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(F.col("nights").cast("long")).alias("nights"),
        F.coalesce(F.sum(stay_cost("nights", "cost_per_day")), F.lit(0)).cast("long").alias("spend"),
        F.min("check_in").alias("first_check_in"), F.max("check_in").alias("last_check_in"),
        F.countDistinct("room_id").alias("rooms"))


GUEST_STAY_HISTORY_SQL = CURRENT_TABLES_SQL + """
SELECT client_id, count(*) AS stays, CAST(sum(nights) AS BIGINT) AS nights,
       CAST(coalesce(sum(CAST(nights AS BIGINT) * cost_per_day), 0) AS BIGINT) AS spend,
       min(check_in) AS first_check_in, max(check_in) AS last_check_in, count(DISTINCT room_id) AS rooms
FROM stays WHERE client_id IS NOT NULL GROUP BY client_id
"""


def repeat_guest_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per check-in year: guests, those who had stayed in an earlier year, and their share."""
    s = stays(spark, base_dir).where(F.col("client_id").isNotNull())
    years = s.select("client_id", F.year("check_in").alias("year")).distinct()
    first = years.groupBy("client_id").agg(F.min("year").alias("first_year"))
    y = years.join(first, "client_id")
    return y.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("guests"),
        F.count(F.when(F.col("first_year") < F.col("year"), True)).alias("returning")).withColumn(
        "share", F.col("returning") / F.col("guests"))


REPEAT_GUEST_SHARE_SQL = CURRENT_TABLES_SQL + """
, y AS (SELECT DISTINCT client_id, year(check_in) AS year FROM stays WHERE client_id IS NOT NULL),
f AS (SELECT client_id, min(year) AS first_year FROM y GROUP BY client_id)
SELECT CAST(year AS INTEGER) AS year, count(*) AS guests, count(*) FILTER (WHERE first_year < year) AS returning,
       count(*) FILTER (WHERE first_year < year) / count(*) AS share
FROM y JOIN f USING (client_id) GROUP BY year
"""

CARD_PROBLEMS = ("card_missing", "birth_date_invalid", "issue_date_invalid", "issue_before_birth",
                 "issue_after_arrival", "division_code_invalid", "document_number_invalid")


def card_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (doc_key, problem) for every card rule a registration breaks."""
    r = registrations(spark, base_dir, ("card", "arrival_text"))
    c = F.col("card")
    birth = dates.parse_iso(c["birth_date"])
    issue = dates.parse_day_first(c["issue_date"])
    rules = {
        "card_missing": c.isNull(),
        "birth_date_invalid": c["birth_date"].isNotNull() & birth.isNull(),
        "issue_date_invalid": c["issue_date"].isNotNull() & issue.isNull(),
        "issue_before_birth": issue < birth,
        "issue_after_arrival": issue > F.col("arrival"),
        "division_code_invalid": c["division_code"].isNotNull() & ~c["division_code"].rlike(r"\A[0-9]{4}-[0-9]{4}\z"),
        "document_number_invalid": c["document_number"].isNotNull() & ~c["document_number"].between(1000, 9999),
    }
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return r.select("doc_key", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("problem"))


CARD_VALIDATION_REPORT_SQL = CURRENT_TABLES_SQL + r"""
, d AS (SELECT doc_key, card, arrival,
   CASE WHEN regexp_full_match(trim(card.birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(trim(card.birth_date), '%Y-%m-%d') AS DATE) END AS birth,
   CASE WHEN regexp_full_match(trim(card.issue_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(trim(card.issue_date), '%d/%m/%Y') AS DATE) END AS issue FROM regs)
SELECT doc_key, 'card_missing' AS problem FROM d WHERE card IS NULL
UNION ALL SELECT doc_key, 'birth_date_invalid' FROM d WHERE card.birth_date IS NOT NULL AND birth IS NULL
UNION ALL SELECT doc_key, 'issue_date_invalid' FROM d WHERE card.issue_date IS NOT NULL AND issue IS NULL
UNION ALL SELECT doc_key, 'issue_before_birth' FROM d WHERE issue < birth
UNION ALL SELECT doc_key, 'issue_after_arrival' FROM d WHERE issue > arrival
UNION ALL SELECT doc_key, 'division_code_invalid' FROM d
  WHERE card.division_code IS NOT NULL AND NOT regexp_full_match(card.division_code, '[0-9]{4}-[0-9]{4}')
UNION ALL SELECT doc_key, 'document_number_invalid' FROM d
  WHERE card.document_number IS NOT NULL AND card.document_number NOT BETWEEN 1000 AND 9999
"""


def dangling_room_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room numbers named by registrations that no room document defines, with use counts."""
    r = registrations(spark, base_dir, ("room_id",)).where(F.col("room_id").isNotNull())
    known = read_table(spark, base_dir, ROOMS).select(F.col("id").alias("room_id"))
    return r.join(known, "room_id", "left_anti").groupBy("room_id").agg(
        F.count(F.lit(1)).alias("registrations"), F.min("received_at").alias("first_received"))


DANGLING_ROOM_REFERENCES_SQL = CURRENT_TABLES_SQL + """
SELECT room_id, count(*) AS registrations, min(received_at) AS first_received FROM regs
WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM hotel_rooms) GROUP BY room_id
"""


def room_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per period of unchanged daily price per room: valid_from, valid_to, cost_per_day."""
    raw = read_table(spark, base_dir, ROOMS)
    rows = raw.select(F.col("id").alias("room_id"), "received_at", "doc_key",
                      F.col("body.cost_per_day").alias("cost_per_day")).where(
        F.col("cost_per_day").isNotNull()).distinct()
    periods = change_periods(rows, "room_id", ["received_at", "doc_key"], "cost_per_day", "received_at")
    return periods.select("room_id", F.col("start").alias("valid_from"), F.col("end").alias("valid_to"),
                          "cost_per_day")


ROOM_PRICE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT id AS room_id, received_at, doc_key, body.cost_per_day AS cost_per_day
           FROM hotel_rooms WHERE body.cost_per_day IS NOT NULL),
s AS (SELECT *, lag(cost_per_day) OVER (PARTITION BY room_id ORDER BY received_at, doc_key) AS prev FROM r)
SELECT room_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY room_id ORDER BY received_at, doc_key) AS valid_to, cost_per_day
FROM s WHERE prev IS NULL OR prev <> cost_per_day
"""


def late_registration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival year: registrations, those received more than a week late, early ones, the longest delay."""
    r = registrations(spark, base_dir, ("arrival_text",)).where(F.col("arrival").isNotNull())
    delay = F.datediff(dates.utc_date("received_at"), F.col("arrival"))
    r = r.select(F.year("arrival").cast("int").alias("year"), delay.alias("delay"))
    return r.groupBy("year").agg(
        F.count(F.lit(1)).alias("registrations"), F.count(F.when(F.col("delay") > 7, True)).alias("late"),
        F.count(F.when(F.col("delay") < 0, True)).alias("early"), F.max("delay").cast("int").alias("max_delay"))


LATE_REGISTRATION_REPORT_SQL = CURRENT_TABLES_SQL + """
, d AS (SELECT year(arrival) AS year, CAST(CAST(received_at AS DATE) - arrival AS INTEGER) AS delay
        FROM regs WHERE arrival IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, count(*) AS registrations, count(*) FILTER (WHERE delay > 7) AS late,
       count(*) FILTER (WHERE delay < 0) AS early, CAST(max(delay) AS INTEGER) AS max_delay FROM d GROUP BY year
"""


def duplicate_document_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document keys received more than once: copies, distinct versions, distinct ids, last receipt."""
    raw = read_table(spark, base_dir, REGISTRATIONS)
    version = F.sha2(F.to_json(F.struct("id", "body")), 256)
    return raw.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(version).alias("versions"),
        F.countDistinct("id").alias("ids"), F.max("received_at").alias("last_received")).where(F.col("copies") >= 2)


DUPLICATE_DOCUMENT_REPORT_SQL = """
SELECT doc_key, count(*) AS copies, count(DISTINCT (id, body)) AS versions, count(DISTINCT id) AS ids,
       max(received_at) AS last_received
FROM guest_registrations GROUP BY doc_key HAVING count(*) >= 2
"""


def _identity_name(c):
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), "ё", "е"), r"\s+", " "))


def guest_identities(registrations: DataFrame) -> DataFrame:
    """client_id and identity (names, birth date, document number) of every card that has all of them, each pair once."""
    r, c = registrations.where(F.col("client_id").isNotNull()), F.col("card")
    ident = r.select("client_id", _identity_name(c["last_name"]).alias("ln"), _identity_name(c["given_names"]).alias("gn"),
                     c["birth_date"].alias("bd"), c["document_number"].alias("dn")).where(
        F.col("ln").isNotNull() & F.col("gn").isNotNull() & F.col("bd").isNotNull() & F.col("dn").isNotNull())
    return ident.select("client_id", F.sha2(F.to_json(F.struct("ln", "gn", "bd", "dn")), 256).alias("identity")).distinct()


def guest_identity_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of guest ids whose cards share an identity (names, birth date, document number)."""
    ident = guest_identities(registrations(spark, base_dir, ("client_id", "card")))
    a = ident.select(F.col("client_id").alias("client_a"), "identity")
    b = ident.select(F.col("client_id").alias("client_b"), "identity")
    return a.join(b, "identity").where(F.col("client_a") < F.col("client_b")).groupBy("client_a", "client_b").agg(
        F.count(F.lit(1)).alias("shared"))


GUEST_IDENTITY_MATCH_SQL = CURRENT_TABLES_SQL + r"""
, i AS (SELECT DISTINCT client_id,
          trim(regexp_replace(replace(lower(card.last_name), 'ё', 'е'), '\s+', ' ', 'g')) AS ln,
          trim(regexp_replace(replace(lower(card.given_names), 'ё', 'е'), '\s+', ' ', 'g')) AS gn,
          card.birth_date AS bd, card.document_number AS dn
        FROM regs WHERE client_id IS NOT NULL)
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS shared
FROM i a JOIN i b ON a.ln = b.ln AND a.gn = b.gn AND a.bd = b.bd AND a.dn = b.dn AND a.client_id < b.client_id
GROUP BY 1, 2
"""


def services_by_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per price band (price rounded down to 1000) and catalogue service: stays booking it and their share."""
    s = stays(spark, base_dir, ("client_id", "arrival_text", "nights", "room_id", "services")).where(
        F.col("cost_per_day").isNotNull())
    s = s.select(F.col("doc_key"), (F.floor(F.col("cost_per_day") / 1000) * 1000).cast("int").alias("band"),
                 svc.normalized_services(s).alias("service_set"))
    catalogue = read_table(spark, base_dir, SERVICES).select(F.col("name").alias("service"),
                                                             svc.normalize_name(F.col("name")).alias("norm"))
    band_totals = s.groupBy("band").agg(F.count(F.lit(1)).alias("band_stays"))
    booked = s.select("band", F.explode("service_set").alias("norm")).join(
        F.broadcast(catalogue), "norm").groupBy("band", "service").agg(F.count(F.lit(1)).alias("stays"))
    # Every band gets every catalogue service; the catalogue is a fixed lookup of a few names.
    names = [r["service"] for r in catalogue.select("service").collect()]
    grid = band_totals.select("band", "band_stays", F.explode(F.array(*[F.lit(n) for n in names])).alias("service"))
    return grid.join(booked, ["band", "service"], "left").select(
        "band", "service", F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
        (F.coalesce("stays", F.lit(0)) / F.col("band_stays")).alias("share"))


SERVICES_BY_PRICE_BAND_SQL = CURRENT_TABLES_SQL + r"""
, s AS (SELECT doc_key, CAST(floor(cost_per_day / 1000) * 1000 AS INTEGER) AS band,
               list_distinct(list_filter(list_transform(services, lambda x: trim(regexp_replace(lower(x), '\s+', ' ', 'g'))), lambda x: x IS NOT NULL AND x <> '')) AS ss
        FROM stays WHERE cost_per_day IS NOT NULL),
bt AS (SELECT band, count(*) AS n FROM s GROUP BY band),
cat AS (SELECT name AS service, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS norm FROM service_names),
b AS (SELECT band, norm, count(*) AS stays FROM (SELECT band, unnest(ss) AS norm FROM s) GROUP BY 1, 2)
SELECT bt.band, cat.service, coalesce(b.stays, 0) AS stays, coalesce(b.stays, 0) / bt.n AS share
FROM bt CROSS JOIN cat LEFT JOIN b ON b.band = bt.band AND b.norm = cat.norm
"""


def occupancy_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel (room id div 10000) and month: occupied room-nights over available room-nights."""
    m = rooms(spark, base_dir).select("room_id", (F.col("room_id") / 10000).cast("long").alias("hotel"))
    nights = occ.stay_nights(stays(spark, base_dir)).distinct()
    span = nights.agg(F.min("night").alias("lo"), F.max("night").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "hotel bigint, month date, occupied bigint, available bigint, rate double")
    lo, hi = F.trunc(F.lit(span["lo"]), "month"), F.trunc(F.lit(span["hi"]), "month")
    hotels = m.groupBy("hotel").agg(F.count(F.lit(1)).alias("n_rooms"))
    grid = hotels.select("hotel", "n_rooms", F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month"))
    occupied = nights.join(m, "room_id").groupBy("hotel", F.trunc("night", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("occupied"))
    out = grid.join(occupied, ["hotel", "month"], "left").select(
        "hotel", "month", F.coalesce("occupied", F.lit(0)).cast("long").alias("occupied"),
        (F.col("n_rooms") * F.dayofmonth(F.last_day("month"))).cast("long").alias("available"))
    return out.withColumn("rate", F.col("occupied") / F.col("available"))


def revenue_by_hotel_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel (room id div 10000) and month: nights sold and their revenue, months without sales included.

    A stay sells each of its nights in the month it falls in.  A room without a price adds nights but no revenue.
    """
    sold = occ.stay_nights(stays(spark, base_dir), ("room_id", "cost_per_day"))
    by_month = sold.groupBy((F.col("room_id") / 10000).cast("long").alias("hotel"), F.trunc("night", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("nights"), F.sum(F.col("cost_per_day").cast("long")).alias("revenue"))
    span = F.broadcast(by_month.agg(F.min("month").alias("first"), F.max("month").alias("last")))  # one row
    hotels = rooms(spark, base_dir).select((F.col("room_id") / 10000).cast("long").alias("hotel")).distinct()
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    grid = hotels.join(span.where("first is not null")).select("hotel", months)
    return grid.join(by_month, ["hotel", "month"], "left").select(
        "hotel", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nights", "revenue")])


REVENUE_BY_HOTEL_MONTH_SQL = CURRENT_TABLES_SQL + """
, n AS (SELECT room_id, cost_per_day,
               CAST(unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night
        FROM stays WHERE nights > 0),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(night)), date_trunc('month', max(night)),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM n),
s AS (SELECT room_id // 10000 AS hotel, CAST(date_trunc('month', night) AS DATE) AS month, count(*) AS nights,
             sum(cost_per_day) AS revenue FROM n GROUP BY 1, 2)
SELECT h.hotel, m.month, coalesce(s.nights, 0) AS nights, coalesce(s.revenue, 0) AS revenue
FROM (SELECT DISTINCT room_id // 10000 AS hotel FROM rooms) h CROSS JOIN m LEFT JOIN s ON s.hotel = h.hotel AND s.month = m.month
"""


def guest_churn_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per check-in year: guests, those of them with no stay in a later year, and their share."""
    s = stays(spark, base_dir).where(F.col("client_id").isNotNull())
    years = s.select("client_id", F.year("check_in").alias("year")).distinct()
    last = years.groupBy("client_id").agg(F.max("year").alias("year"))
    churned = last.groupBy("year").agg(F.count(F.lit(1)).alias("churned"))
    guests = years.groupBy("year").agg(F.count(F.lit(1)).alias("guests"))
    return guests.join(churned, "year", "left").select(
        F.col("year").cast("int").alias("year"), "guests", F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        (F.coalesce("churned", F.lit(0)) / F.col("guests")).alias("share"))


GUEST_CHURN_BY_YEAR_SQL = CURRENT_TABLES_SQL + """
, y AS (SELECT DISTINCT client_id, year(check_in) AS year FROM stays WHERE client_id IS NOT NULL),
l AS (SELECT client_id, max(year) AS last_year FROM y GROUP BY client_id)
SELECT CAST(year AS INTEGER) AS year, count(*) AS guests, count(*) FILTER (WHERE last_year = year) AS churned,
       count(*) FILTER (WHERE last_year = year) / count(*) AS share
FROM y JOIN l USING (client_id) GROUP BY year
"""


OCCUPANCY_RATE_BY_MONTH_SQL = CURRENT_TABLES_SQL + """
, n AS (SELECT DISTINCT room_id,
               CAST(unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night
        FROM stays WHERE nights > 0),
h AS (SELECT room_id // 10000 AS hotel, count(*) AS n_rooms FROM rooms GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(night)), date_trunc('month', max(night)),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM n),
o AS (SELECT room_id // 10000 AS hotel, CAST(date_trunc('month', night) AS DATE) AS month, count(*) AS occupied
      FROM n GROUP BY 1, 2)
SELECT h.hotel, m.month, coalesce(o.occupied, 0) AS occupied, h.n_rooms * day(last_day(m.month)) AS available,
       coalesce(o.occupied, 0) / (h.n_rooms * day(last_day(m.month))) AS rate
FROM h CROSS JOIN m LEFT JOIN o ON o.hotel = h.hotel AND o.month = m.month
"""


def guest_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per guest, one row per period with the same (blank-normalized) address on its cards."""
    r = registrations(spark, base_dir, ("client_id", "card", "arrival_text")).where(
        F.col("client_id").isNotNull() & F.col("arrival").isNotNull() & F.col("card.address").isNotNull())
    r = r.select("client_id", "arrival", "received_at", "doc_key",
                 F.trim(F.regexp_replace(F.col("card.address"), r"\s+", " ")).alias("address"))
    periods = change_periods(r, "client_id", ["arrival", "received_at", "doc_key"], "address", "arrival")
    return periods.select("client_id", F.col("start").alias("valid_from"), F.col("end").alias("valid_to"),
                          "address")


GUEST_ADDRESS_HISTORY_SQL = CURRENT_TABLES_SQL + r"""
, a AS (SELECT client_id, arrival, received_at, doc_key,
               trim(regexp_replace(card.address, '\s+', ' ', 'g')) AS address
        FROM regs WHERE client_id IS NOT NULL AND arrival IS NOT NULL AND card.address IS NOT NULL),
p AS (SELECT *, lag(address) OVER (PARTITION BY client_id ORDER BY arrival, received_at, doc_key) AS prev FROM a)
SELECT client_id, arrival AS valid_from,
       lead(arrival) OVER (PARTITION BY client_id ORDER BY arrival, received_at, doc_key) AS valid_to, address
FROM p WHERE prev IS NULL OR prev <> address
"""


def top_rooms_by_revenue_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per check-in year, the five rooms with the highest revenue (ties by room id)."""
    s = stays(spark, base_dir).where(F.col("cost_per_day").isNotNull())
    rev = s.groupBy(F.year("check_in").cast("int").alias("year"), "room_id").agg(
        F.sum(stay_cost("nights", "cost_per_day")).alias("revenue"))
    w = Window.partitionBy("year").orderBy(F.desc("revenue"), F.asc("room_id"))
    return rev.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 5).select(
        "year", "rank", "room_id", F.col("revenue").cast("long"))


TOP_ROOMS_BY_REVENUE_PER_YEAR_SQL = CURRENT_TABLES_SQL + """
, r AS (SELECT year(check_in) AS year, room_id, sum(CAST(nights AS BIGINT) * cost_per_day) AS revenue
        FROM stays WHERE cost_per_day IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, room_id) AS rank FROM r)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, room_id, CAST(revenue AS BIGINT) AS revenue
FROM k WHERE rank <= 5
"""


SERVICE_PAIRS_SQL = SERVICE_SETS_SQL + """
, p AS (SELECT a.service AS service_a, b.service AS service_b, count(*) AS together
        FROM e a JOIN e b ON a.doc_key = b.doc_key AND a.service < b.service GROUP BY 1, 2),
c AS (SELECT service, count(*) AS n FROM e GROUP BY service)
SELECT service_a, service_b, together, together * (SELECT count(*) FROM r) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.service = service_a JOIN c cb ON cb.service = service_b
"""


def service_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of normalized services booked together, with how often and their lift."""
    return svc.pairs(registrations(spark, base_dir, ("services",)))

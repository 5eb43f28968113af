"""Bills of stays at the prices that held on each night."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.dates import MICROS_PER_DAY
from hostelry.operators.stays import derive_stays
from hostelry.plans.common import registrations
from hostelry.sources.tables import ROOMS, read_table

_FIRST_DAY, _LAST_DAY = -(2**30), 2**30


def room_prices(rooms: DataFrame) -> DataFrame:
    """room_id and its prices: an array of (day, price) sorted by the first night that each price holds for.

    A price holds from the first midnight (UTC) at or after its document was
    received.  Of those that start on one day, the latest counts, so a room has
    at most one entry a day, and one before all others: its very first price,
    which also holds for earlier nights.  A room that never had a price has an
    empty array.
    """
    day = F.coalesce(F.ceil(F.unix_micros("received_at") / F.lit(MICROS_PER_DAY)), F.lit(0)).cast("int")
    price = F.col("body.cost_per_day").cast("long")
    given = F.when(price.isNotNull(), F.struct("doc_key", price.alias("price")))
    instants = rooms.groupBy(F.col("id").alias("room_id"), "received_at").agg(F.max(given)["price"].alias("price"))
    entry = F.when(F.col("price").isNotNull(), F.struct("received_at", "price"))
    per_day = instants.groupBy("room_id", day.alias("day")).agg(F.max(entry)["price"].alias("price"), F.min(entry).alias("first"))
    starts = F.array_sort(F.collect_list(F.when(F.col("price").isNotNull(), F.struct("day", "price"))))
    first = F.array(F.struct(F.lit(_FIRST_DAY).alias("day"), F.min("first")["price"].alias("price")))
    return per_day.groupBy("room_id").agg(F.when(F.size(starts) > 0, F.concat(first, starts)).otherwise(starts).alias("prices"))


def amount(prices: Column, check_in: Column, check_out: Column) -> Column:
    """The sum of the prices of all nights from ``check_in`` to the one before ``check_out``.

    Without nights it is 0, without prices null.
    """
    start, stop = F.unix_date(check_in), F.unix_date(check_out)

    def part(p: Column, i: Column) -> Column:
        until = F.coalesce(F.get(prices, i + 1)["day"], F.lit(_LAST_DAY))
        return F.greatest(F.lit(0), F.least(stop, until) - F.greatest(start, p["day"])) * p["price"]

    total = F.aggregate(F.transform(prices, part), F.lit(0).cast("long"), lambda a, x: a + x)
    return F.when(stop <= start, F.lit(0).cast("long")).when(F.size(prices) > 0, total)


def stay_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stay with the sum of its nights' prices; later price changes leave it as it was."""
    prices = room_prices(read_table(spark, base_dir, ROOMS))
    # The price list takes the place of the single current price in the join.
    stays = derive_stays(registrations(spark, base_dir), prices.withColumnRenamed("prices", "cost_per_day"))
    return stays.select("doc_key", "client_id", "room_id", "check_in", "check_out",
                        amount(F.col("cost_per_day"), F.col("check_in"), F.col("check_out")).alias("amount"))


STAY_INVOICES_SQL = r"""
WITH regs AS (
  SELECT doc_key, body.client_id AS client_id, body.room_id AS room_id, body.nights AS nights,
         CASE WHEN regexp_full_match(trim(body.arrival_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(body.arrival_date), '%d/%m/%Y') AS DATE) END AS check_in
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, id DESC) AS rn
        FROM guest_registrations) WHERE rn = 1
), stays AS (
  SELECT *, CAST(check_in + nights * INTERVAL 1 DAY AS DATE) AS check_out FROM regs
  WHERE check_in IS NOT NULL AND nights IS NOT NULL AND room_id IN (SELECT id FROM hotel_rooms)
), p AS (
  SELECT id AS room_id, received_at, max_by(body.cost_per_day, (doc_key, body.cost_per_day)) AS price
  FROM hotel_rooms WHERE body.cost_per_day IS NOT NULL GROUP BY 1, 2
), first AS (SELECT room_id, min_by(price, received_at) AS price FROM p GROUP BY 1),
nights AS (
  SELECT doc_key, room_id, CAST(unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS TIMESTAMPTZ) AS night
  FROM stays WHERE nights > 0
), priced AS (
  SELECT n.doc_key, coalesce(p.price, first.price) AS price
  FROM nights n ASOF LEFT JOIN p ON n.room_id = p.room_id AND n.night >= p.received_at LEFT JOIN first ON first.room_id = n.room_id
), bill AS (SELECT doc_key, sum(price) AS amount FROM priced GROUP BY 1)
SELECT s.doc_key, s.client_id, s.room_id, s.check_in, s.check_out,
       CASE WHEN s.nights <= 0 THEN 0 ELSE CAST(b.amount AS BIGINT) END AS amount
FROM stays s LEFT JOIN bill b USING (doc_key)
"""

"""Occupancy forecast: the nights each hotel will sell in the months of a coming year.

A hotel's nights in a calendar month are expected to be its mean of earlier years,
drawn towards its overall level times the season of all hotels together.  The fewer
years a hotel has, the more the common season counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators.occupancy import stay_nights
from hostelry.plans.bookings import hotel_of
from hostelry.plans.common import rooms, stays
from hostelry.session import saved, work_folder

#: How many years of a hotel's own the common season weighs as much as.
SEASON_YEARS = 5


def seasonal_model(sold: DataFrame, hotels: DataFrame, year: int) -> DataFrame:
    """hotel, month_no (1 to 12), mean_nights (a month, all year round) and predicted_nights.

    ``sold`` has hotel, month and nights; months count from the first one of any hotel to the end of the year before.
    """
    before = sold.where(F.col("month") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    first = before.where("nights > 0").agg(F.min("month")).first()[0]
    grid = hotels.select("hotel", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"))
    if first is None:
        return grid.select("*", F.lit(0.0).alias("mean_nights"), F.lit(0.0).alias("predicted_nights"))
    months = (year - first.year) * 12 - first.month + 1
    # How often each calendar month has come: once more from the first one's on.
    times = F.lit(year - first.year - 1) + (F.col("month_no") >= first.month).cast("int")
    own = before.groupBy("hotel", F.month("month").alias("month_no")).agg(F.sum("nights").alias("nights"))
    level = own.groupBy("hotel").agg((F.sum("nights") / months).alias("mean_nights"))
    season = own.groupBy("month_no").agg(F.sum("nights").alias("all_nights"))  # twelve rows
    total = season.agg(F.sum("all_nights")).first()[0]
    # A month that has not come yet has no season of its own: it is taken as an average one.
    share = F.when(times > 0, F.coalesce("all_nights", F.lit(0)) / times / F.lit(total / months)).otherwise(1.0)
    expected = (F.coalesce("nights", F.lit(0)) + SEASON_YEARS * F.col("mean_nights") * share) / (times + SEASON_YEARS)
    joined = grid.join(own, ["hotel", "month_no"], "left").join(level, "hotel", "left").join(F.broadcast(season), "month_no", "left")
    return joined.withColumn("mean_nights", F.coalesce("mean_nights", F.lit(0.0))).select(
        "hotel", "month_no", "mean_nights", expected.cast("double").alias("predicted_nights"))


def occupancy_forecast(spark: SparkSession, base_dir: str, year: int = 2025, folder: str | None = None) -> DataFrame:
    """The nights each hotel is expected to sell in each month of ``year``, learnt from the stays that began before it.

    Writes the ``model``, and under ``errors`` how far it and the hotel's mean were from the nights
    sold, summed over all hotels and months of that year.
    """
    target = folder or work_folder(spark, "occupancy-forecast")
    nights = stay_nights(stays(spark, base_dir), ("room_id", "check_in"))
    earlier = F.col("check_in") < F.make_date(F.lit(year), F.lit(1), F.lit(1))
    sold = saved(nights.groupBy(hotel_of().alias("hotel"), F.trunc("night", "month").alias("month")).agg(
        F.count(F.when(earlier, 1)).alias("nights"), F.count(F.lit(1)).alias("all_nights")))
    hotels = rooms(spark, base_dir).select(hotel_of().alias("hotel")).distinct()
    seasonal_model(sold, hotels, year).write.mode("overwrite").parquet(f"{target}/model")
    model = spark.read.parquet(f"{target}/model").withColumn("month", F.make_date(F.lit(year), F.col("month_no"), F.lit(1)))

    actual = F.coalesce("all_nights", F.lit(0))
    held = model.join(sold, ["hotel", "month"], "left")
    held.agg(F.sum(F.abs(F.col("predicted_nights") - actual)).alias("forecast_error"),
             F.sum(F.abs(F.col("mean_nights") - actual)).alias("mean_error")).write.mode("overwrite").parquet(f"{target}/errors")
    return model.select("hotel", "month", "predicted_nights")

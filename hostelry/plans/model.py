"""Stay-length model: predict a registration's nights for occupancy planning.

Features are limited to what is known at booking time: arrival month and
weekday, the room's price, the number of booked services and how many stays
the guest had before this check-in.  The model minimizes absolute error,
whose best constant is a median: it is a table of training medians per
cell of bucketed features (season, price band, services, returning guest),
falling back to the overall training median for cells with few stays.
Training is a grouped exact percentile, so it scales with the data.  It is
trained on all stays except a held-out set (doc_keys ending in 'f'); the
job saves the model table and reports the held-out mean absolute error next
to the error of always predicting the training median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators.ordering import with_row_number
from hostelry.plans.common import stays
from hostelry.session import work_folder

FEATURES = ("month", "weekday", "price", "n_services", "prior_stays")


def with_prior_stays(s: DataFrame) -> DataFrame:
    """Add prior_stays = the guest's stays with an earlier check-in (0 without a guest).

    Counted from one global numbering in (guest, check-in) order: the first
    number of a (guest, check-in) group minus the guest's first number.  Both
    are grouped minimums, combined map-side, so a guest with a very large
    history is not gathered into one task.
    """
    numbered = with_row_number(s, [F.col("client_id").asc(), F.col("check_in").asc(), F.col("doc_key").asc()], "_rn")
    guest = numbered.groupBy("client_id").agg(F.min("_rn").alias("_g"))
    group = numbered.groupBy("client_id", "check_in").agg(F.min("_rn").alias("_c"))
    joined = numbered.join(guest, "client_id", "left").join(group, ["client_id", "check_in"], "left")
    prior = F.when(F.col("client_id").isNull(), F.lit(0)).otherwise(F.col("_c") - F.col("_g"))
    return joined.withColumn("prior_stays", prior).drop("_rn", "_g", "_c")


def stay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stays(spark, base_dir, ("client_id", "arrival_text", "nights", "room_id", "services")).where(
        F.col("cost_per_day").isNotNull())
    s = with_prior_stays(s)
    return s.select(
        "doc_key", F.col("nights").cast("double").alias("label"),
        F.month("check_in").cast("double").alias("month"), F.dayofweek("check_in").cast("double").alias("weekday"),
        F.col("cost_per_day").cast("double").alias("price"),
        F.coalesce(F.size("services"), F.lit(0)).cast("double").alias("n_services"),
        F.col("prior_stays").cast("double"),
        F.substring("doc_key", -1, 1).alias("_last"))


CELL = ("season", "band", "service_bucket", "returning")
#: How many stays' weight the overall median has in a cell's prediction.
PRIOR_STAYS = 50


def _cells(df: DataFrame) -> DataFrame:
    return df.select("*",
                     F.floor((F.col("month") % 12) / 3).cast("int").alias("season"),
                     (F.floor(F.col("price") / 1000) * 1000).cast("int").alias("band"),
                     F.least(F.floor(F.col("n_services") / 3), F.lit(3)).cast("int").alias("service_bucket"),
                     (F.col("prior_stays") > 0).alias("returning"))


def stay_length_model(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """doc_key, predicted_nights for every held-out stay; the model and metrics are saved under ``folder``."""
    data = _cells(stay_features(spark, base_dir))
    train = data.where(F.col("_last") != "f")
    held = data.where(F.col("_last") == "f")
    median = train.agg(F.percentile("label", 0.5).alias("m")).first()["m"]
    table = train.groupBy(*CELL).agg(F.percentile("label", 0.5).alias("cell_median"),
                                     F.count(F.lit(1)).alias("cell_stays"))
    blended = (F.col("cell_stays") * F.col("cell_median") + F.lit(PRIOR_STAYS * float(median or 0))) / (F.col("cell_stays") + PRIOR_STAYS)
    table = table.withColumn("cell_median", blended)
    target = folder or work_folder(spark, "stay-length-model")
    table.withColumn("overall_median", F.lit(median)).write.mode("overwrite").parquet(f"{target}/model")
    model = spark.read.parquet(f"{target}/model").select(*CELL, "cell_median")
    pred = held.join(model, list(CELL), "left").select(
        "doc_key", "label", F.coalesce("cell_median", F.lit(median)).cast("double").alias("predicted_nights"))
    metrics = pred.agg(F.avg(F.abs(F.col("label") - F.col("predicted_nights"))).alias("model_mae"),
                       F.avg(F.abs(F.col("label") - F.lit(median))).alias("median_mae"),
                       F.count(F.lit(1)).alias("held_out"))
    metrics.withColumn("train_median", F.lit(median)).write.mode("overwrite").json(f"{target}/metrics")
    return pred.select("doc_key", "predicted_nights")

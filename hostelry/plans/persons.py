"""Guests who registered under several ids, brought together as one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators.graph import stay_cost
from hostelry.operators.iterative import bipartite_components
from hostelry.plans.common import registrations, stays
from hostelry.plans.reports import guest_identities
from hostelry.session import checkpoint_root, work_folder


def persons(registrations: DataFrame) -> DataFrame:
    """client_id and person, the smallest of the ids that shared identities link to it, over any number of others.

    Guests and identities form the two sides of a graph; its connected groups are the persons.
    """
    identities = guest_identities(registrations).withColumnRenamed("identity", "room_id")
    linked, _ = bipartite_components(identities)
    every = registrations.where("client_id is not null").select("client_id").distinct()
    return every.join(linked, "client_id", "left").select("client_id", F.coalesce("component", "client_id").alias("person"))


def merged_guest_histories(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The whole stay history of each person with a stay.  Writes every guest id with its person to ``folder``."""
    checkpoint_root(spark)
    target = folder or work_folder(spark, "persons")
    persons(registrations(spark, base_dir, ("client_id", "card"))).write.mode("overwrite").parquet(target)
    known = spark.read.parquet(target)
    # Stays are summed up for each id before they meet its person.
    each = stays(spark, base_dir).where("client_id is not null").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(F.col("nights").cast("long")).alias("nights"),
        F.sum(stay_cost("nights", "cost_per_day")).alias("spend"), F.min("check_in").alias("first_check_in"), F.max("check_in").alias("last_check_in"))
    ids = known.groupBy("person").agg(F.count(F.lit(1)).alias("client_ids"))
    whole = each.join(known, "client_id").groupBy("person").agg(
        F.sum("stays").alias("stays"), F.sum("nights").alias("nights"), F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("spend"),
        F.min("first_check_in").alias("first_check_in"), F.max("last_check_in").alias("last_check_in"))
    return whole.join(ids, "person").select("person", "client_ids", "stays", "nights", "spend", "first_check_in", "last_check_in")

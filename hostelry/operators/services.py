"""Booked services: spelling-normalized names, popularity and co-booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_name(c: Column) -> Column:
    """Lower-case, outer blanks removed, inner runs of blanks made one space."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def normalized_services(regs: DataFrame, col: str = "services") -> Column:
    """The distinct non-empty normalized names of a services list (empty array when none)."""
    names = F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")), normalize_name)
    return F.array_sort(F.array_distinct(F.filter(names, lambda x: x.isNotNull() & (x != F.lit("")))))


def with_service_sets(regs: DataFrame) -> DataFrame:
    return regs.withColumn("service_set", normalized_services(regs))


def popularity(regs: DataFrame) -> DataFrame:
    """service, registrations booking it, share of registrations with at least one service."""
    s = with_service_sets(regs).where(F.size("service_set") > 0)
    total = s.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = s.select(F.explode("service_set").alias("service")).groupBy("service").agg(
        F.count(F.lit(1)).alias("registrations"))
    return counts.select("service", "registrations", (F.col("registrations") / F.lit(float(total or 1))).alias("share"))


def _pairs_of(sorted_set: Column) -> Column:
    """All (a, b) with a before b in a sorted array."""
    return F.flatten(F.transform(sorted_set, lambda x: F.transform(
        F.filter(sorted_set, lambda y: y > x), lambda y: F.struct(x.alias("service_a"), y.alias("service_b")))))


def pairs(regs: DataFrame) -> DataFrame:
    """service_a < service_b booked together: together, lift = together * R / (count_a * count_b)."""
    s = with_service_sets(regs).where(F.size("service_set") > 0).select("service_set")
    total = s.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    single = s.select(F.explode("service_set").alias("service")).groupBy("service").agg(
        F.count(F.lit(1)).alias("n"))
    together = s.select(F.explode(_pairs_of(F.col("service_set"))).alias("p")).groupBy(
        F.col("p.service_a").alias("service_a"), F.col("p.service_b").alias("service_b")).agg(
        F.count(F.lit(1)).alias("together"))
    ca = single.select(F.col("service").alias("service_a"), F.col("n").alias("count_a"))
    cb = single.select(F.col("service").alias("service_b"), F.col("n").alias("count_b"))
    return together.join(ca, "service_a").join(cb, "service_b").select(
        "service_a", "service_b", "together",
        (F.col("together") * F.lit(float(total or 0)) / (F.col("count_a") * F.col("count_b"))).alias("lift"))

"""Calendar histograms and top-terms buckets.

Counting is always aggregated before ranking, so the ranking works on one
row per (bucket, term) rather than on registrations.  Top-k per bucket is a
``row_number() <= k`` filter, which Spark plans as a partial window group
limit on each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_buckets(dated: DataFrame, date_col: str = "arrival") -> DataFrame:
    """Every year from the first to the last one of ``date_col`` (empty years included)."""
    bounds = dated.where(F.col(date_col).isNotNull()).agg(
        F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))


def date_histogram(dated: DataFrame, date_col: str = "arrival", name: str = "registrations") -> DataFrame:
    """Documents per calendar year of ``date_col``; 0 for empty years inside the range."""
    counts = (dated.where(F.col(date_col).isNotNull()).groupBy(F.year(date_col).alias("year"))
              .agg(F.count(F.lit(1)).alias(name)))
    years = year_buckets(dated, date_col)
    return (years.join(counts, "year", "left")
            .select(F.col("year").cast("int"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def terms_top(df: DataFrame, term: str, size: int = 10, count_name: str = "doc_count") -> DataFrame:
    """The ``size`` commonest non-null terms (count desc, term asc), then rank size+1 = the rest."""
    counts = df.where(F.col(term).isNotNull()).groupBy(term).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(term)).limit(size)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(term))).cast("int").alias("rank"),
        F.col(term), F.col(count_name).cast("long").alias(count_name))
    # The top side holds at most ``size`` rows, so broadcasting it is bounded.
    flagged = counts.join(F.broadcast(top.select(term, F.lit(True).alias("_top"))), term, "left")
    rest = flagged.where(F.col("_top").isNull()).agg(
        F.lit(size + 1).cast("int").alias("rank"), F.lit(None).cast(df.schema[term].dataType).alias(term),
        F.coalesce(F.sum(count_name), F.lit(0)).cast("long").alias(count_name))
    return ranked.unionByName(rest)


def top_terms_per_year(dated: DataFrame, term: str = "room_id", date_col: str = "arrival", size: int = 10) -> DataFrame:
    """Per year: year_count, the ``size`` top terms with rank, and the count left over.

    A year with no non-null term (an empty year too) gets one row with a null term.
    """
    d = dated.where(F.col(date_col).isNotNull()).select(F.year(date_col).alias("year"), F.col(term))
    counts = d.groupBy("year", term).agg(F.count(F.lit(1)).alias("n"))
    return top_terms_from_counts(counts, term, size)


def top_terms_from_counts(counts: DataFrame, term: str = "room_id", size: int = 10) -> DataFrame:
    """The per-year top-terms report from counts (year, term or null, n)."""
    counts = counts.where(F.col("n") > 0)
    per_year = counts.groupBy("year").agg(
        F.sum("n").alias("year_count"), F.sum(F.when(F.col(term).isNotNull(), F.col("n"))).alias("_with_term"))
    pairs = counts.where(F.col(term).isNotNull()).select("year", term, F.col("n").alias("term_count"))
    w = Window.partitionBy("year").orderBy(F.desc("term_count"), F.asc(term))
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)
    kept = top.groupBy("year").agg(F.sum("term_count").alias("_kept"))
    bounds = counts.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))
    base = (years.join(per_year, "year", "left").join(kept, "year", "left")
            .select("year", F.coalesce("year_count", F.lit(0)).alias("year_count"),
                    (F.coalesce("_with_term", F.lit(0)) - F.coalesce("_kept", F.lit(0))).alias("other_count")))
    return base.join(top, "year", "left").select(
        F.col("year").cast("int"), F.col("year_count").cast("long"), F.col(term),
        F.col("term_count").cast("long"), F.col("rank").cast("int"), F.col("other_count").cast("long"))

"""Everything from the uploaded files in one run: collections, stay graph, exported tables and a report on the rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.dates import format_day_first
from hostelry.operators import graph as graph_ops
from hostelry.operators import search
from hostelry.operators.collections import latest_per_key
from hostelry.operators.stays import derive_stays
from hostelry.plans.documents import FILE_ORDER, clients_table_of, load_collections
from hostelry.plans.exports import stayed_table_of
from hostelry.plans.graph import tables_of
from hostelry.plans.text import LUXURY_PHRASE, phrase_terms
from hostelry.session import checkpoint_root
from hostelry.sources.csv_files import write_parallel
from hostelry.sources.tables import UPLOADS, read_table
from hostelry.streaming import versions


def _write_all(files: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all tables that follow from the uploads; returns the stays and the rooms."""
    spark = files.sparkSession
    for name, df in load_collections(files).items():
        df.write.parquet(f"{path}/collections/{name}")
    documents = spark.read.parquet(f"{path}/collections/rooms").where("id is not null").withColumnRenamed("id", "room_id")
    rooms = latest_per_key(documents.select("room_id", *FILE_ORDER, "description", "cost_per_day"), ["room_id"], FILE_ORDER)
    clients = spark.read.parquet(f"{path}/collections/clients").withColumnRenamed("arrival_date", "arrival")
    clients = clients.withColumn("arrival_text", format_day_first("arrival"))
    for name, df in tables_of(graph_ops.stay_edges(clients, rooms), rooms).items():
        df.write.parquet(f"{path}/graph/{name}")
    stays = derive_stays(clients, rooms)
    good, incomplete = clients_table_of(clients)
    write_parallel(good, f"{path}/csv/clients")
    incomplete.write.parquet(f"{path}/incomplete_clients")
    write_parallel(rooms.select(F.col("room_id").alias("id"), "description", "cost_per_day"), f"{path}/csv/rooms")
    write_parallel(stayed_table_of(stays), f"{path}/csv/stayed")
    return stays, rooms


def rebuild_from_uploads(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild everything that is stored about the uploaded files, and report the stays, guests and revenue of every room.

    ``collections`` (with the quarantine), ``graph`` and ``csv`` go into a new version under ``folder``, which replaces
    the one before as a whole once all of it is written.
    """
    target = folder or f"{checkpoint_root(spark)}/rebuilt"
    path = versions.new_path(target, max(versions.committed(spark, target), default=-1) + 1)
    stays, rooms = _write_all(read_table(spark, base_dir, UPLOADS), path)
    versions.commit(spark, path)

    terms = search.analyze(rooms.where("description is not null"), "description", ["room_id"]).withColumn("elem", F.lit(0))
    luxury = search.match_phrase(terms, phrase_terms(spark, LUXURY_PHRASE), "room_id").select("room_id", F.lit(True).alias("luxury")).distinct()
    sums = stays.groupBy("room_id").agg(F.count(F.lit(1)).alias("stays"), F.countDistinct("client_id").alias("guests"),
                                        F.sum(F.col("nights").cast("long")).alias("nights"))
    nights = F.coalesce("nights", F.lit(0)).cast("long")
    return rooms.join(luxury, "room_id", "left").join(sums, "room_id", "left").select(
        "room_id", "cost_per_day", F.coalesce("luxury", F.lit(False)).alias("luxury"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stays", "guests")], nights.alias("nights"),
        (nights * F.col("cost_per_day")).alias("revenue"))

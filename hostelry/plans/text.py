"""Text jobs: tokens, stop words and stems of room descriptions, the positional
term table of all analyzed fields, phrase search and its BM25 ranking, saved
searches, vocabulary statistics and near-duplicate descriptions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.text import drop_stop_words, explode_tokens, stem_words
from hostelry.operators import search as ops
from hostelry.operators.collections import current_rooms_by_key
from hostelry.plans.common import registrations, rooms
from hostelry.session import checkpoint_root, work_folder
from hostelry.sources.tables import CATEGORIES, PHRASES, ROOMS, read_table

# Card fields searched with the Russian analyzer; the division code is only tokenized.
ANALYZED_CARD_FIELDS = ("last_name", "given_names", "gender", "birth_place", "document_type", "issued_by", "address")
PLAIN_FIELDS = ("card.division_code",)
LUXURY_PHRASE = "Мы рады предложить"
#: A file of the term table covers at most about so many texts, so that a task can sort their terms in memory.
VALUES_PER_FILE = 1_000_000
#: Document keys are random and return with each term: their dictionary is worth its space, and zstd packs it.
TERM_FILES = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


def described_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rooms (one per id) with a description."""
    return rooms(spark, base_dir, with_description=True).where(F.col("description").isNotNull())


def text_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """room_id, pos, token of every room description."""
    t = explode_tokens(described_rooms(spark, base_dir), "description", ["room_id"])
    return t.select("room_id", F.col("pos").cast("int"), "token")


def text_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description tokens without Russian stop words, original positions kept."""
    return drop_stop_words(text_tokenize(spark, base_dir))


def text_stem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-stop-word token of the descriptions with its Russian stem."""
    vocab = text_stopwords(spark, base_dir).select("token").distinct()
    return stem_words(vocab, "token", "stem")


def room_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """room_id, pos, term: analyzed room descriptions."""
    return ops.analyze(described_rooms(spark, base_dir), "description", ["room_id"])


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each stemmed term of the descriptions: rooms containing it and total occurrences."""
    return room_terms(spark, base_dir).groupBy("term").agg(
        F.countDistinct("room_id").alias("doc_freq"), F.count(F.lit(1)).alias("term_freq"))


ALL_FIELDS = tuple(f"card.{f}" for f in ANALYZED_CARD_FIELDS) + PLAIN_FIELDS + ("services", "description")


def registration_values(regs: DataFrame, fields=ALL_FIELDS) -> DataFrame:
    """(doc_key, field, elem, text) of the searchable ``fields`` of current registrations."""
    scalar = {f: F.col("card")[f.split(".", 1)[1]] for f in fields if f.startswith("card.")}
    return ops.field_values(regs, "doc_key", scalar, {"services": F.col("services")} if "services" in fields else {})


def room_values(room_docs: DataFrame) -> DataFrame:
    """(doc_key, field, elem, text) of the descriptions of current room documents."""
    return ops.field_values(room_docs, "doc_key", {"description": F.col("description")}, {})


def document_values(spark: SparkSession, base_dir: str, fields=ALL_FIELDS) -> DataFrame:
    """(doc_key, field, elem, text) of the searchable ``fields`` of registrations and rooms.

    Only the collections and nested fields that ``fields`` names are read.
    """
    fields = tuple(fields)
    parts = []
    card = any(f.startswith("card.") for f in fields)
    if card or "services" in fields:
        parts.append(registration_values(registrations(spark, base_dir, ("card", "services") if card else ("services",)), fields))
    if "description" in fields:
        parts.append(room_values(current_rooms_by_key(read_table(spark, base_dir, ROOMS))))
    if not parts:
        return spark.createDataFrame([], "doc_key string, field string, elem int, text string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def postings(spark: SparkSession, base_dir: str, fields=ALL_FIELDS) -> DataFrame:
    """doc_key, field, elem, pos, term over the analyzed ``fields`` (lazy)."""
    return ops.postings(document_values(spark, base_dir, fields), "doc_key", PLAIN_FIELDS).select(
        "doc_key", "field", F.col("elem").cast("int"), F.col("pos").cast("int"), "term")


def write_terms(values: DataFrame, write: Callable[[DataFrame], object]) -> None:
    """Hand the terms of document ``values`` to ``write``: each document's in one partition, sorted by field and term.

    A text takes far less space than its terms with their document keys, so only the texts move between tasks.
    """
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    n = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-values.count() // VALUES_PER_FILE))
    terms = ops.postings(values.repartition(n, "doc_key"), "doc_key", PLAIN_FIELDS, stored=True).select(
        "doc_key", "field", F.col("elem").cast("int"), F.col("pos").cast("int"), "term")
    write(terms.sortWithinPartitions("field", "term", "doc_key", "elem", "pos"))
    values.unpersist()


def write_postings(values: DataFrame, folder: str) -> str:
    """Write the term table of document ``values`` partitioned by field and sorted by term inside each file."""
    write_terms(values, lambda terms: terms.write.mode("overwrite").options(**TERM_FILES).partitionBy("field").parquet(folder))
    return folder


def text_postings(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Build and write the positional term table; returns the written table."""
    target = write_postings(document_values(spark, base_dir), folder or work_folder(spark, "postings"))
    return spark.read.parquet(target).select("doc_key", "field", "elem", "pos", "term")


def phrase_terms(spark: SparkSession, phrase: str) -> list[tuple[int, str]]:
    """The terms of a phrase with their offsets, fetched: a phrase has a few words."""
    return sorted((r["qpos"], r["term"]) for r in phrase_query(spark, phrase).collect())


def phrase_query(spark: SparkSession, phrase: str) -> DataFrame:
    """qpos, term of one phrase, analyzed like the texts."""
    p = spark.createDataFrame([(phrase,)], "phrase string")
    return ops.analyze_phrases(p, [], "phrase")


def phrase_match(spark: SparkSession, base_dir: str, field: str = "description",
                 phrase: str = LUXURY_PHRASE) -> DataFrame:
    """doc_key of every document whose ``field`` holds ``phrase`` in order with no gaps."""
    post = postings(spark, base_dir, (field,))
    return ops.match_phrase(post, phrase_terms(spark, phrase)).select("doc_key").distinct()


def phrase_top_hits(spark: SparkSession, base_dir: str, field: str = "description",
                    phrase: str = LUXURY_PHRASE) -> DataFrame:
    """The ten best documents for ``phrase`` in ``field`` by BM25: doc_key, score, rank."""
    post, terms = postings(spark, base_dir, (field,)), phrase_terms(spark, phrase)
    return ops.bm25_top(post, ops.match_phrase(post, terms), terms, "doc_key", 10)


def luxury_room_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rooms whose description holds 'Мы рады предложить' after analysis."""
    post = room_terms(spark, base_dir).withColumn("elem", F.lit(0))
    hits = ops.match_phrase(post, phrase_terms(spark, LUXURY_PHRASE), "room_id")
    return hits.agg(F.countDistinct("room_id").alias("luxury_rooms"))


def luxury_room_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best rooms for 'Мы рады предложить' by BM25: room_id, score, rank."""
    post = room_terms(spark, base_dir).withColumn("elem", F.lit(0))
    terms = phrase_terms(spark, LUXURY_PHRASE)
    return ops.bm25_top(post, ops.match_phrase(post, terms, "room_id"), terms, "room_id", 10)


def batch_phrase_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every saved search: how many documents its phrase matches in its field."""
    saved = read_table(spark, base_dir, PHRASES).select("phrase_id", "field", "phrase")
    q = ops.analyze_phrases(saved, ["phrase_id", "field"], "phrase")
    wanted = saved.select("field").distinct()
    # The saved searches name at most the searchable fields, so this side is bounded.
    post = postings(spark, base_dir).join(F.broadcast(wanted), "field", "left_semi")
    occ = ops.match_phrases(post, q, ["phrase_id"], join_on=("field", "term"))
    counts = occ.groupBy("phrase_id").agg(F.countDistinct("doc_key").alias("matches"))
    return saved.select("phrase_id").join(counts, "phrase_id", "left").select(
        F.col("phrase_id").cast("int"), F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


def description_near_duplicates(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of rooms whose analyzed descriptions have Jaccard similarity >= ``threshold``."""
    sets = room_terms(spark, base_dir).groupBy("room_id").agg(F.collect_set("term").alias("terms"))
    pairs = ops.near_duplicate_pairs(sets, "room_id", "terms", threshold)
    return pairs.select(F.col("id_a").alias("room_a"), F.col("id_b").alias("room_b"), "similarity")


def room_description_groups(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Each room once, with the smallest room id among those whose descriptions are near copies of its own."""
    sets = room_terms(spark, base_dir).groupBy("room_id").agg(F.collect_set("term").alias("terms"))
    checkpoint_root(spark)
    groups = ops.near_duplicate_groups(sets, "room_id", "terms", threshold).withColumnRenamed("id", "room_id")
    return rooms(spark, base_dir).select("room_id").join(groups, "room_id", "left").select(
        "room_id", F.coalesce("group_id", "room_id").alias("group_id"))


def phrase_search_slop(spark: SparkSession, base_dir: str, field: str = "description", phrase: str = LUXURY_PHRASE,
                       slop: int = 2) -> DataFrame:
    """Documents whose ``field`` holds the words of ``phrase`` up to ``slop`` positions apart: doc_key, distance."""
    return ops.phrase_distance(postings(spark, base_dir, (field,)), phrase_terms(spark, phrase), slop)


def room_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """room_id and the first category, by name, whose standard text the room's description holds; null without one."""
    known = read_table(spark, base_dir, CATEGORIES).select("category", "description").distinct()
    phrases = ops.analyze_phrases(known.withColumn("number", F.xxhash64("category", "description")), ["category", "number"], "description")
    found = ops.match_phrases(room_terms(spark, base_dir).withColumn("elem", F.lit(0)), phrases, ["category", "number"], "room_id")
    first = found.groupBy("room_id").agg(F.min("category").alias("category"))
    return rooms(spark, base_dir).select("room_id", "cost_per_day").join(first, "room_id", "left")


def room_category_report(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rooms, stays, nights and revenue per room category; writes the category of every room to ``folder``."""
    target = folder or work_folder(spark, "room-categories")
    room_categories(spark, base_dir).write.mode("overwrite").parquet(target)
    placed = spark.read.parquet(target)
    stays = registrations(spark, base_dir).where("arrival is not null and nights is not null and room_id is not null")
    per_room = stays.groupBy("room_id").agg(F.count(F.lit(1)).alias("stays"), F.sum("nights").alias("nights"))
    sums = placed.join(per_room, "room_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("rooms"), F.sum("stays").alias("stays"), F.sum("nights").alias("nights"),
        F.sum(F.col("nights") * F.col("cost_per_day")).alias("revenue"))
    names = read_table(spark, base_dir, CATEGORIES).select(F.col("category").alias("name")).distinct()
    every = sums.join(names, F.col("category") == F.col("name"), "full")
    return every.select(F.coalesce("name", "category").alias("category"),
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rooms", "stays", "nights", "revenue")])


def phrase_count(spark: SparkSession, base_dir: str, field: str = "description",
                 phrase: str = LUXURY_PHRASE) -> DataFrame:
    """field, phrase and the number of documents whose ``field`` holds ``phrase``."""
    n = phrase_match(spark, base_dir, field, phrase).agg(F.count(F.lit(1)).alias("matches"))
    return n.select(F.lit(field).alias("field"), F.lit(phrase).alias("phrase"), F.col("matches").cast("long"))


def search_term_table(spark: SparkSession, table: str, field: str, phrase: str) -> DataFrame:
    """doc_key of documents matching ``phrase`` in ``field``, read from a written term table.

    The table (see :func:`write_postings`) is partitioned by field and sorted
    by term, so the scan keeps one field's files and pushes ``term IN (...)``
    down to Parquet row groups; only the postings of the phrase's terms are read.
    """
    post = spark.read.parquet(table).where(F.col("field") == field)
    return ops.match_phrase(post, phrase_terms(spark, phrase)).select("doc_key").distinct()

"""A term table that grows by parts, and searches that forgive misspelt words.

Each update analyzes the documents of one batch and adds their terms as a new part,
with a row for every document that the part replaces.  Searches take each document's
terms from the newest part that names it.  Earlier parts are never read or rewritten
by an update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import search as ops
from hostelry.operators.collections import current_registrations, current_rooms_by_key
from hostelry.plans import text
from hostelry.session import sent_if_small, work_folder
from hostelry.sources.tables import REGISTRATIONS, ROOMS, read_table
from hostelry.streaming import versions

#: The field under which a part lists its documents; their kind stands in place of a term.
DOCUMENT = "document"
#: Letters from which on a word may differ by one, and by two, from what is searched for.
ONE_EDIT_FROM, TWO_EDITS_FROM = 3, 6
#: Words are looked up by so many of their first letters, so that a long word needs no more space in the index.
PREFIX = 8


def _kind(field: Column) -> Column:
    return F.when(field == "description", F.lit("room")).otherwise(F.lit("client"))


def add_batch(registrations: DataFrame, rooms: DataFrame, folder: str) -> None:
    """Add received registrations and room documents to the term table under ``folder``.

    The latest row of each document counts.  It replaces all that was stored for it; searches see the batch once it is complete.
    """
    regs, room_docs = current_registrations(registrations, ("card", "services")), current_rooms_by_key(rooms)
    values = text.registration_values(regs).unionByName(text.room_values(room_docs))
    named = regs.select("doc_key", F.lit("client").alias("term")).unionByName(room_docs.select("doc_key", F.lit("room").alias("term")))
    listed = named.select("doc_key", F.lit(DOCUMENT).alias("field"), F.lit(0).alias("elem"), F.lit(0).alias("pos"), "term")
    part = max(versions.committed(regs.sparkSession, folder), default=-1) + 1
    text.write_terms(values, lambda terms: versions.write_version(
        terms.unionByName(listed).withColumn("part", F.lit(part)), folder, part, text.TERM_FILES))


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(*versions.committed(spark, folder).values())


def _current(terms: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``terms`` that no later part has replaced."""
    documents = parts.where(F.col("field") == DOCUMENT).groupBy("doc_key", F.col("term").alias("kind")).agg(F.collect_set("part").alias("parts"))
    # Most documents stay as they were received; only those in several parts have terms to leave out.
    replaced = documents.where(F.size("parts") > 1).select(
        "doc_key", "kind", F.explode(F.array_except("parts", F.array(F.array_max("parts")))).alias("part"))
    kept = terms.withColumn("kind", _kind(F.col("field"))).join(sent_if_small(replaced), ["doc_key", "kind", "part"], "left_anti")
    return kept.select("doc_key", "field", F.col("elem").cast("int"), F.col("pos").cast("int"), "term")


def term_table(spark: SparkSession, folder: str) -> DataFrame:
    """doc_key, field, elem, pos and term of all documents as they are now."""
    parts = _parts(spark, folder)
    return _current(parts.where(F.col("field") != DOCUMENT), parts)


def search_phrase(spark: SparkSession, folder: str, field: str, phrase: str) -> DataFrame:
    """doc_key of the documents whose ``field`` now holds ``phrase``.

    Parts are sorted by field and term, so Parquet skips all but the phrase's terms.
    """
    parts, terms = _parts(spark, folder), text.phrase_terms(spark, phrase)
    hits = parts.where((F.col("field") == field) & F.col("term").isin([t for _, t in terms]))
    return ops.match_phrase(_current(hits, parts), terms).select("doc_key").distinct()


def search_index_update(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Add the stored documents to a term table, one calendar year of receipt after the other, and return the table."""
    target = folder or work_folder(spark, "search-index")
    tables = [read_table(spark, base_dir, name) for name in (REGISTRATIONS, ROOMS)]
    year = F.year("received_at")
    years = sorted({r[0] for t in tables for r in t.select(year).distinct().collect()})
    for y in years or [0]:
        add_batch(*[t.where(year == y) for t in tables], target)
    return term_table(spark, target)


def _shortened(words: Column) -> Column:
    """Each word of an array with one letter left out, in all ways."""
    def without_one(word: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, PREFIX)))

    return F.flatten(F.transform(words, without_one))


def spelling_keys(word: Column) -> Column:
    """The first letters of a word with up to two of them left out: words within two edits have a key in common."""
    start = F.array(F.substring(word, 1, PREFIX))
    return F.array_distinct(F.concat(start, _shortened(start), _shortened(_shortened(start))))


def write_spelling_index(terms: DataFrame, folder: str) -> None:
    """Store every distinct term under each of its keys, sorted by key."""
    keyed = terms.select("term").distinct().select(F.explode(spelling_keys(F.col("term"))).alias("key"), "term")
    n = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed.repartitionByRange(n, "key").sortWithinPartitions("key").write.mode("overwrite").parquet(folder)


def similar_terms(spark: SparkSession, folder: str, words: Sequence[str]) -> DataFrame:
    """word, term and distance: the terms of a spelling index that each word may stand for.

    The distance is the number of letters to insert, delete or replace.  Short words allow fewer.
    """
    wanted = spark.createDataFrame([(w,) for w in sorted(set(words))], "word string").select("word", F.explode(spelling_keys(F.col("word"))).alias("key"))
    keys = [r[0] for r in wanted.select("key").distinct().collect()]  # a few dozen for each word
    stored = spark.read.parquet(folder).where(F.col("key").isin(keys))
    near = stored.join(F.broadcast(wanted), "key").select("word", "term").distinct().withColumn("distance", F.levenshtein("word", "term"))
    size = F.length("word")
    allowed = F.when(size < ONE_EDIT_FROM, 0).when(size < TWO_EDITS_FROM, 1).otherwise(2)
    return near.where(F.col("distance") <= allowed)


def match_misspelt(post: DataFrame, similar: DataFrame, words: Sequence[str]) -> DataFrame:
    """doc_key and distance of the documents of which one value or list element has a similar term for every word.

    ``post`` holds the terms of one field.  A word that is repeated counts as often in the distance.
    """
    times = F.lit(0)
    for word in sorted(set(words)):
        times = F.when(F.col("word") == word, F.lit(list(words).count(word))).otherwise(times)
    best = post.join(similar, "term").groupBy("doc_key", "elem", "word").agg(F.min("distance").alias("distance"))
    values = best.groupBy("doc_key", "elem").agg(F.count(F.lit(1)).alias("found"), F.sum(F.col("distance") * times).alias("distance"))
    whole = values.where(F.col("found") == len(set(words)))
    return whole.groupBy("doc_key").agg(F.min("distance").cast("int").alias("distance"))


def misspelt_search(spark: SparkSession, base_dir: str, field: str = "card.last_name", phrase: str = "Журовлёвов",
                    folder: str | None = None) -> DataFrame:
    """Documents whose ``field`` holds words like those of ``phrase``, with the number of letters that differ.

    Writes the field's terms and an index of their spellings, which later searches can use.
    """
    target = folder or work_folder(spark, "spelling")
    post = spark.read.parquet(text.write_postings(text.document_values(spark, base_dir, (field,)), f"{target}/terms"))
    write_spelling_index(post, f"{target}/spellings")
    words = [term for _, term in text.phrase_terms(spark, phrase)]
    return match_misspelt(post, similar_terms(spark, f"{target}/spellings", words), words)

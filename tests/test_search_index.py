"""The growing term table against one that is built at once, and misspelt words against all edit distances."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hostelry.plans import search_index, text
from hostelry.sources.tables import REGISTRATIONS, ROOMS, read_table
from hostelry.streaming import versions
from tests.fixtures import REGISTRATION_SCHEMA, ROOM_SCHEMA, T0, registrations_rows, rooms_rows


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_updates_equal_a_table_built_at_once(spark, sf_tiny, tmp_path):
    folder = str(tmp_path / "index")
    updated = _rows(search_index.search_index_update(spark, sf_tiny, folder))
    assert updated == _rows(text.postings(spark, sf_tiny))
    tables = [read_table(spark, sf_tiny, name).where(F.year("received_at") == 2025) for name in (REGISTRATIONS, ROOMS)]
    before = {p: sorted(os.listdir(p.removeprefix("file:"))) for p in versions.committed(spark, folder).values()}
    search_index.add_batch(*tables, folder)
    assert _rows(search_index.term_table(spark, folder)) == updated
    assert {p: sorted(os.listdir(p.removeprefix("file:"))) for p in before} == before  # earlier parts stay as they were
    found = search_index.search_phrase(spark, folder, "description", text.LUXURY_PHRASE)
    assert _rows(found) == _rows(text.phrase_match(spark, sf_tiny))


def test_an_update_replaces_all_terms_of_its_documents(spark, tmp_path):
    folder = str(tmp_path / "index")
    regs, rooms = spark.createDataFrame(registrations_rows(), REGISTRATION_SCHEMA), spark.createDataFrame(rooms_rows(), ROOM_SCHEMA)
    search_index.add_batch(regs, rooms, folder)
    later = T0 + dt.timedelta(days=1)
    changed = [(k, t, i, ("Тихий номер" if i == 1 else None, 1), later) for k, t, i, _, _ in rooms_rows() if i in (1, 2)]
    search_index.add_batch(regs.where("false"), spark.createDataFrame(changed, ROOM_SCHEMA), folder)
    now = search_index.term_table(spark, folder).where("field = 'description'")
    terms = {r[0][-1]: r[1] for r in now.groupBy("doc_key").agg(F.sort_array(F.collect_set("term"))).collect()}
    assert terms["1"] == ["номер", "тих"] and "2" not in terms and set(terms) == {"1", "3", "4", "5", "6"}
    assert search_index.search_phrase(spark, folder, "description", "люкс").count() == 0
    assert search_index.search_phrase(spark, folder, "card.last_name", "Фамилия3").count() == 1


def test_terms_stay_with_their_document(spark, sf_tiny, tmp_path):
    text.text_postings(spark, sf_tiny, str(tmp_path / "table"))
    search_index.add_batch(*[read_table(spark, sf_tiny, name) for name in (REGISTRATIONS, ROOMS)], str(tmp_path / "index"))
    part = next(iter(versions.committed(spark, str(tmp_path / "index")).values()))
    for folder in (str(tmp_path / "table"), part):
        stored = spark.read.parquet(folder).where(F.col("field") != search_index.DOCUMENT).withColumn("file", F.input_file_name())
        files = stored.groupBy("doc_key", "field").agg(F.countDistinct("file").alias("n"))
        assert files.agg(F.max("n")).first()[0] == 1 and stored.select("file").distinct().count() > 1
        for file in [r[0] for r in stored.select("file").distinct().limit(5).collect()]:
            rows = [tuple(r) for r in stored.where(F.col("file") == file).select("field", "term", "doc_key", "elem", "pos").collect()]
            assert rows == sorted(rows)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_terms_are_all_within_the_allowed_distance(spark, sf_tiny, tmp_path):
    vocabulary = [r[0] for r in text.postings(spark, sf_tiny, ("card.address",)).select("term").distinct().collect()]
    vocabulary += ["а", "ab", "abc", "x" * 3000, "x" * 2999, "abcdefghij", "cdefghij", "abcdefghijkl"]
    folder = str(tmp_path / "spellings")
    search_index.write_spelling_index(spark.createDataFrame([(t,) for t in vocabulary], "term string"), folder)
    words = ["а", "ab", "abcd", "abcdefghij", "x" * 3000, *sorted(vocabulary)[::12]]
    found = {(r.word, r.term, r.distance) for r in search_index.similar_terms(spark, folder, words).collect()}
    allowed = {w: 0 if len(w) < 3 else 1 if len(w) < 6 else 2 for w in words}
    close = [(w, t) for w in set(words) for t in set(vocabulary) if abs(len(w) - len(t)) <= 2 and (len(w) < 100 or set(w) == set(t))]
    expected = {(w, t, abs(len(w) - len(t)) if len(w) > 100 else _distance(w, t)) for w, t in close}
    assert found == {x for x in expected if x[2] <= allowed[x[0]]}


def test_misspelt_search(spark, sf_tiny, tmp_path):
    post = spark.createDataFrame([("a", 0, "иван"), ("a", 0, "петров"), ("b", 0, "ивн"), ("b", 1, "петров"), ("c", 0, "ивн"), ("c", 0, "петрив"),
                                  ("c", 1, "иван"), ("c", 1, "петрив")], "doc_key string, elem int, term string")
    search_index.write_spelling_index(post, str(tmp_path / "s"))
    similar = search_index.similar_terms(spark, str(tmp_path / "s"), ["иван", "петров"])
    found = search_index.match_misspelt(post, similar, ["иван", "петров", "петров"])
    assert _rows(found) == [("a", 0), ("c", 2)]
    # Words that a phrase search finds are found without a difference.
    name = next(r.body.card.last_name for r in read_table(spark, sf_tiny, REGISTRATIONS).collect() if r.body.card and r.body.card.last_name)
    exact = {r[0] for r in text.phrase_match(spark, sf_tiny, "card.last_name", name).collect()}
    near = {r.doc_key: r.distance for r in search_index.misspelt_search(spark, sf_tiny, phrase=name).collect()}
    assert exact and {k for k, d in near.items() if d == 0} == exact
    assert search_index.misspelt_search(spark, sf_tiny, phrase="и на").count() == 0

"""The whole pipeline on a small table made here."""

from __future__ import annotations

import corpus_pipeline
from hostelry.llm import pieces
from hostelry.llm.common import read_table


def _write(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _texts(rows):
    model = pieces.Pieces.from_model(pieces.default_model())
    return {r.doc_id: model.decode(pieces.np.array(r.piece_ids), [r.n_pieces])[0] for r in rows}


def test_each_stage_takes_effect(spark, sf_small, tmp_path):
    known = [tuple(r) for r in read_table(spark, sf_small, "documents").where("length(text) > 800 and lang is not null").orderBy("doc_id").limit(60).collect()]
    text = {r[0]: r[1] for r in known}
    first, second, third = sorted(text)[:3]
    passage = "Which of these seven rivers flows north into the sea, and how long does the water take from its spring?"
    # The password and the marks of other rows are made up for the test.
    added = [(9001, text[first], "en", None, 1), (9002, text[second] + " end", None, "s", 1), (9003, None, None, None, None), (9004, "12 34 56", "en", "s", 8),
             (9005, f"{text[third][:300]} {passage}", "en", "s", 1), (9006, "the password: hunter22x and " + text[third][300:700], "en", "s", 1)]
    folder = _write(spark, str(tmp_path / "in"), known + added + added[5:], [(1, passage), (2, None)])
    found = corpus_pipeline.run(spark, folder).collect()
    kept = _texts(found)
    assert len(found) == len(kept) and kept.keys().isdisjoint({9001, 9002, 9003, 9004, 9005})
    assert kept[9006].startswith("the [SECRET] and ") and kept[first] == text[first]


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, str(tmp_path / "none"), [], [])).count() == 0


def test_near_duplicate_stage_keeps_one_of_repeated_rows(spark):
    text = "the river runs past the old mill and the fields where children played each summer until dark"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "x"), (3, "short", "y"), (None, text, "z")], "doc_id long, text string, `a.b` string")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r["a.b"]) for r in kept.collect()), key=str) == [(1, "x"), (3, "y"), (None, "z")]

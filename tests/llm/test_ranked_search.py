"""Ranked search against scores worked out one document and query at a time."""

from __future__ import annotations

import math
import re
from collections import Counter

from hostelry.llm import ranked_search

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return _TERM.findall((text or "").translate(_LOWER))


def _expected(docs, items, top):
    """(item, rank, doc_id, score) by the definition of the score."""
    counted = [(i, c) for i, t in docs if (c := Counter(_terms(t)))]
    n, length, df = len(counted), sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if c[t])
            scored += [(-score, i is None, i)] if score > 0 else []
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=repr)


def test_terms():
    assert ranked_search.terms("Ab_c É-x9\x7f日本。") == [b"ab", b"c", "É".encode(), b"x9", "日本。".encode()]
    assert ranked_search.terms(None) == []


def test_best_documents_of_small_tables(spark, monkeypatch):
    texts = ["red fox", "red red fox jumps", "RED fox", "blue", "", None, "- -", "fox " * 50_000, "über die Brücke", "red fox"]
    docs = [(i, t) for i, t in enumerate(texts)]
    items = [(1, "a red fox"), (2, "Red red, über"), (3, None), (4, "nothing here"), (None, "blue"), (6, "")]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, query string, score int").repartition(4)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for chars in (ranked_search.PASS_CHARS, 5):
        monkeypatch.setattr(ranked_search, "PASS_CHARS", chars)
        got = sorted(map(tuple, ranked_search.best_documents(df, wanted, top=3).collect()), key=repr)
        assert got == _expected(docs, items, 3)
    assert ranked_search.best_documents(df.where("false"), wanted).count() == 0
    assert ranked_search.best_documents(df, wanted.where("false")).count() == 0


def test_queries_that_share_an_id_and_repeated_documents(spark):
    docs = [(5, "red fox"), (5, "red fox"), (None, "red fox"), (3, "green"), (4, "grey"), (6, "black"), (7, "white")]
    wanted = spark.createDataFrame([(1, "red"), (1, "fox"), (1, "red")], "item_id long, text string")
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), wanted).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 5), (2, 5), (3, None)]
    assert sorted(map(tuple, found), key=repr) == _expected(docs, [(1, "red fox")], 20)


def test_benchmark_hits(spark, sf_tiny):
    docs, items = (spark.read.parquet(f"{sf_tiny}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    expected = _expected([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items], 20)
    assert sorted(map(tuple, ranked_search.benchmark_hits(spark, sf_tiny).collect()), key=repr) == expected

"""Phrase search and BM25 against a plain-Python version over the same stems."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import regex

from hostelry.functions.text import TOKEN_PATTERN, russian_stop_words
from hostelry.plans import text

PHRASE = "Мы рады предложить"


def _current_rooms(base):
    rows = pq.read_table(os.path.join(base, "hotel_rooms.parquet")).to_pylist()
    best = {}
    for r in rows:
        k = (r["received_at"], r["doc_key"])
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r["body"]["description"])
    return {i: d for i, (_, d) in best.items() if d is not None}


def _analyze(s, stems, stop):
    out = []
    for pos, tok in enumerate(regex.findall(TOKEN_PATTERN, s.lower())):
        if tok not in stop:
            out.append((pos, stems.get(tok, tok)))
    return out


def test_luxury_count_and_ranking(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    stems = {r["token"]: r["stem"] for r in text.text_stem(spark, base).collect()}
    for r in text.phrase_query(spark, PHRASE).collect():
        stems.setdefault(r["term"], r["term"])
    stop = set(russian_stop_words())
    rooms = {i: _analyze(d, stems, stop) for i, d in _current_rooms(base).items()}
    query = [(p, t) for p, t in _analyze(PHRASE, {"рады": "рад", "предложить": "предлож"}, stop)]
    assert query == [(1, "рад"), (2, "предлож")]
    docs = {i: toks for i, toks in rooms.items() if toks}
    n = len(docs)
    avgdl = sum(len(t) for t in docs.values()) / n
    df = {t: sum(1 for toks in docs.values() if any(x == t for _, x in toks)) for _, t in query}
    idf = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) for _, t in query)
    scores = {}
    for i, toks in docs.items():
        at = {p: t for p, t in toks}
        f = sum(1 for p, _ in toks if all(at.get(p + q - query[0][0]) == t for q, t in query))
        if f:
            dl = len(toks)
            scores[i] = round(idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl / avgdl)), 6)
    assert text.luxury_room_count(spark, base).first()["luxury_rooms"] == len(scores)
    expected = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["room_id"], r["score"]) for r in text.luxury_room_hits(spark, base).orderBy("rank").collect()]
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert all(abs(g[1] - e[1]) < 1e-6 for g, e in zip(got, expected))


def test_search_of_the_written_term_table(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    table = str(tmp_path / "postings")
    text.text_postings(spark, base, table)
    for field, phrase in (("description", PHRASE), ("card.address", "Садовая улица"), ("services", "поздний выезд")):
        direct = {r["doc_key"] for r in text.phrase_match(spark, base, field, phrase).collect()}
        stored = text.search_term_table(spark, table, field, phrase)
        assert {r["doc_key"] for r in stored.collect()} == direct
    plan = text.search_term_table(spark, table, "description", PHRASE)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(field" in plan and "In(term" in plan

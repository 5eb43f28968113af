"""Near duplicates against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import corpus_pipeline
from hostelry.llm import near_duplicates as near_duplicates_module
from hostelry.llm.components import connected_components
from hostelry.llm.near_duplicates import band_rows, near_duplicates


def _lowest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    docs = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 60, 200]))]
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = "new"
            docs.append((len(docs), (" " if rng.random() < 0.5 else "\n ").join(edited).upper()))
    sets = {i: _shingles(t) for i, t in docs}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _lowest_reachable(sets, links)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: r for r in rows}
    assert found[7].component_id == 1 and not found[7].kept
    assert [found[i].n_shingles for i in (4, 5, 6)] == [0, 0, 0] and all(found[i].kept for i in (4, 5, 6))
    assert found[None].component_id is None and found[None].kept
    assert found[9].n_shingles == 1
    assert near_duplicates(no_docs).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 6), (7, 6)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == _lowest_reachable({n for x in real for n in x}, real)


def test_the_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    alike, less = ([*words[:-n], *(f"new{i}" for i in range(n))] for n in (10, 13))  # 90 and 87 of 110 and 113 shingles shared
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, alike, less])], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs.where("doc_id < 2"), "").collect()] == [0]
    assert corpus_pipeline.one_of_each(spark, docs.where("doc_id != 1"), "").count() == 2
    assert near_duplicates(docs.where("doc_id < 2")).where("kept").count() == 2


def test_bands_hardly_miss_a_pair_at_the_threshold():
    assert [band_rows(p) for p in (80, 85)] == [8, 10]


def test_a_chain_of_texts_is_dealt_out_about_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 16)
    words = [f"w{i}" for i in range(600)]
    docs = spark.createDataFrame([(i * 7919 % 1009, " ".join(words[2 * i : 2 * i + 100])) for i in range(240)], "doc_id long, text string")
    dealt = []
    whole = near_duplicates_module.map_groups

    def counted(df, key, fn, schema):
        dealt.append(df.count())
        return whole(df, key, fn, schema)

    monkeypatch.setattr(near_duplicates_module, "map_groups", counted)
    got = near_duplicates(docs).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 240
    assert dealt[0] <= 5 * 240

"""Operators that read one text at a time, on odd rows and against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from hostelry.llm import benchmark_leaks, fertility, language, personal_data, pieces, quality, secrets
from hostelry.llm.common import read_table


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    return read_table(spark, sf_small, "documents")


def test_language_of_held_out_documents(spark, sf_small, documents):
    rows = language.document_languages(spark, sf_small).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(odd_docs, no_docs):
    profiles = language.learn_profiles(odd_docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_docs, profiles, ["doc_id"]).collect()}
    assert [found[i][0] for i in (1, 2, 3)] == ["en", "fr", "de"]
    assert all(found[i] == ("und", 0.0) for i in (4, 5, 6, 8))
    assert language.Profiles([tuple(r) for r in profiles.collect()]).predict("² ½ 7_") == ("und", 0.0)
    unlearnt = language.identify_languages(odd_docs, language.learn_profiles(no_docs), ["doc_id"])
    assert {r.lang_pred for r in unlearnt.collect()} == {"und"}


def test_passages_are_found_with_edits_and_in_place(spark, odd_docs, no_docs):
    passage = "Which of these seven rivers flows north into the sea, and how long does the water take from its spring?"
    edited = passage.replace("seven", "several").replace("takes", "take").replace("long ", "lang ").upper()
    docs = [(1, f"before {passage} after"), (2, f"é {edited}"), (3, "of these rivers flows north into the"), (4, None),
            (5, f"{passage}\n{passage}")]
    bench = spark.createDataFrame([(10, passage), (11, None), (12, "short"), (13, "")], "item_id long, text string")
    found = benchmark_leaks.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), bench, ["doc_id"]).collect()
    at = sorted((r.doc_id, r.item_id, r.start, r.end) for r in found)
    n = len(passage)
    assert [x for x in at if x[0] != 2] == [(1, 10, 7, 7 + n), (5, 10, 0, n), (5, 10, n + 1, 2 * n + 1)]
    assert [x[:3] for x in at if x[0] == 2] == [(2, 10, 2)]
    kept = benchmark_leaks.without_passages(odd_docs, bench)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert benchmark_leaks.find_passages(no_docs, bench, ["doc_id"]).count() == 0
    assert benchmark_leaks.find_passages(odd_docs, bench.where("false"), ["doc_id"]).count() == 0


def test_rows_of_dashes_match_only_their_own_item():
    items = [(i, f"Question {i} {'-' * 60} which one of {i * 7919} is right {'-' * 40} end") for i in range(100)]
    index = benchmark_leaks.PassageIndex([*items, (100, "-" * 50)])
    assert index.find("- " * 20_000) == [] and {h[0] for h in index.find("-" * 5000)} == {100}
    found = index.find("-" * 40 + " " + items[5][1] + " " + "- " * 3000)
    assert (5, 41, 41 + len(items[5][1]), 0) in found


def test_a_passage_across_windows_is_found(monkeypatch):
    passage = "Which of these seven rivers flows north into the sea, and how long does the water take from its spring?"
    index = benchmark_leaks.PassageIndex([(1, passage)])
    monkeypatch.setattr(benchmark_leaks, "_WINDOW", 64)
    for before in range(0, 200, 17):
        assert index.find("x" * before + passage + " and so on" * 30) == [(1, before, before + len(passage), 0)]


def test_alignment_is_the_edit_distance():
    rng = np.random.default_rng(3)
    for _ in range(60):
        item, region = rng.integers(0, 3, 12).astype(np.uint32), rng.integers(0, 3, 20).astype(np.uint32)
        row = [0] * 21
        for a in item:
            row = _next_row(row, a, region)
        got = benchmark_leaks.align(item, region, 12)
        assert got[0] >= min(row)
        if min(row) <= 2:  # then the path can not leave the band of nine diagonals at both ends
            assert got[0] <= min(row) + 2


def _next_row(row, a, region):
    new = [row[0] + 1]
    for j, b in enumerate(region):
        new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
    return new


def test_secrets_and_linked_parts(spark, odd_docs, no_docs):
    # All credentials here are made up for the test.
    texts = ["é password: hunter22 x", "user = alice host=db.example.com pwd = hunter22!x", "user = alice alone", "token=abc",
             "AKIA" + "Q" * 16 + " and " + "0f" * 12, "user = alice" + " ." * 300 + " pwd = hunter22!x", "token=token: abcdefgh"]
    rows = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert spans == {0: "assign:2:20", 1: "identifier:0:12,endpoint:13:32,key:33:49", 2: "", 3: "", 4: "access:0:20,hex:25:49", 5: "", 6: ""}
    masked = secrets.mask_secrets(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_docs.collect()))
    assert secrets.scan_secrets(no_docs).count() == 0
    one = secrets.mask_secrets(spark.createDataFrame([(texts[0],)], "text string")).first().text
    assert one == "é [SECRET] x"


def test_long_lists_of_linked_parts(spark):
    # The credentials are made up for the test.
    line = "user = alice pwd = hunter22!x\n"
    docs = spark.createDataFrame([(1, line * 3000), (2, "user = alice\n" * 3000)], "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    lines = [len(line) * i for i in range(3000)]
    assert spans == {1: ",".join(f"identifier:{a}:{a + 12},key:{a + 13}:{a + 29}" for a in lines), 2: ""}
    assert secrets.mask_secrets(docs.where("doc_id = 1")).first().text == "[SECRET] [SECRET]\n" * 3000


def test_linked_parts_with_prefixed_names(spark):
    # The credential is made up for the test.
    text = "DB_HOST=db.example.com\nDB_USER=admin\nDB_PASS=hunter22x\n"
    docs = spark.createDataFrame([(1, text), (2, "superuser=admin bypass=hunter22x")], "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    assert spans == {1: "endpoint:3:22,identifier:26:36,key:40:54", 2: ""}
    assert secrets.mask_secrets(docs.where("doc_id = 1")).first().text == "DB_[SECRET]\nDB_[SECRET]\nDB_[SECRET]\n"


def test_pieces_score_best_and_come_back(spark, odd_docs, no_docs, documents):
    model = pieces.Pieces.from_model(pieces.default_model())
    words = {bytes(model.bytes[s : s + n]): i for i, (s, n) in enumerate(zip(model.starts, model.lengths, strict=True))
             if n and not model.is_byte[i]}

    def best(raw):
        score = [0.0]
        for end in range(1, len(raw) + 1):
            ways = [score[end - 1] + model.scores[model.byte_ids[raw[end - 1]]]]
            ways += [score[a] + model.scores[words[raw[a:end]]] for a in range(max(0, end - model.longest), end) if raw[a:end] in words]
            score.append(max(ways))
        return score[-1]

    texts = ["", " ", "  two  blanks ", "tab\tnew\n\nline", "▁ marker ▁▁", "日本語 😀", "a" * 500, "".join(map(chr, range(0x4E00, 0x9000))) * 10]
    ids, counts = model.encode(texts)
    assert model.decode(ids, counts) == texts
    for part in (b" unbelievable", " Straße".encode(), b" aaaaaaaaaa", " \x00é😀".encode()):
        assert abs(model.scores[model.split([part])[0]].sum() - best(part)) < 1e-2
    for table in (odd_docs, documents):
        rows = pieces.encode_texts(table, pieces.default_model(), ["doc_id"]).collect()
        assert len(rows) == table.count() and all(r.restored and r.n_pieces == len(r.piece_ids) for r in rows)
    assert pieces.encode_texts(no_docs, pieces.default_model(), ["doc_id"]).count() == 0


def test_fertility_counts_words_and_rejects_symbols(odd_docs, no_docs):
    rows = {r.doc_id: r for r in fertility.rate_texts(odd_docs, pieces.default_model()).collect()}
    assert (rows[9].n_words, rows[9].n_repeat_words, rows[9].base_failed) == (30_000, 30_000, True)
    assert [rows[i].n_words for i in (4, 5, 6)] == [0, 0, 0] and not any(r.kept for r in rows.values())
    assert fertility.repeated_lines("a\n\n a\na\n \n") == 1
    assert fertility.repeated_words(np.array([1, 2, 3, 9, 1, 2, 3, 4])) == 6
    assert fertility.rate_texts(no_docs, pieces.default_model()).count() == 0


def test_texts_without_letters_are_not_kept(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 200))) for _ in range(60)] + [" ".join("".join(map(chr, x)) for x in rng.integers(0x2580, 0x25A0, (200, 5))) for _ in range(60)]
    rows = fertility.rate_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), pieces.default_model()).collect()
    assert len(rows) == 120 and not any(r.kept or r.base_failed for r in rows)


def test_fertility_rejects_words_among_symbols(spark, sf_small, documents):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_small, "labels").collect()}
    rows = [r for r in fertility.rate_texts(documents, pieces.default_model()).collect() if r.doc_id in labels and not r.base_failed]
    good, junk = ([r.kept for r in rows if labels[r.doc_id] == q] for q in (1, 0))
    assert len(junk) > 10 and np.mean(junk) < 0.05 and np.mean(good) > 0.95


def test_personal_data_patterns_and_field(spark, odd_docs, no_docs, documents):
    # The addresses and numbers are made up for the test.
    assert personal_data.base_spans("a@b.c@d.e 1.2.3.4.5.6.7.8 256.1.1.1") == [(0, 0, 5), (10, 1, 17), (18, 1, 25)]
    assert personal_data.base_spans("4111 1111-1111 1111 +1 (330) 555-1234") == [(0, 2, 19), (20, 3, 37)]
    found = personal_data.find_personal_data(documents).collect()
    base = [set(filter(None, r.base.split(","))) for r in found]
    assert sum(map(len, base)) > 20
    assert all(b <= set(r.spans.split(",")) for b, r in zip(base, found, strict=True))
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(odd_docs).collect()}
    assert rows[4] == rows[5] == rows[1] == ""
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_field_finds_a_phone_number_without_plus():
    # The numbers are made up for the test.
    learnt = [f"word more +1 ({i}) 555-{1000 + 7 * i} other text" for i in range(200, 300)]
    learnt += [f"in {1900 + i} there were {i} rooms and {i * 3}.5 more" for i in range(60)]
    weights = personal_data.fit_field(learnt)
    assert personal_data.field_spans("call (330) 555-1234 today", weights) == [(5, 3, 19)]
    assert personal_data.field_spans("in 1984 there were 25 rooms", weights) == []


def test_quality_agrees_with_labels(spark, sf_small, documents, odd_docs, no_docs):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_small, "labels").collect()}
    rows = [r for r in quality.rate_quality(documents).collect() if r.doc_id in labels]
    good, bad = ([r.score for r in rows if labels[r.doc_id] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    odd = {r.doc_id: r.score for r in quality.rate_quality(odd_docs).collect()}
    assert odd[4] == odd[5] == odd[6] == 0
    assert quality.rate_quality(no_docs).count() == 0


def test_quality_learns_from_different_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_TEXTS", 20)
    docs = spark.range(2000).selectExpr("concat('text ', if(id < 1000, id % 10, id)) AS text")
    texts = [r.text for r in quality.training_texts(docs).collect()]
    assert len(texts) == len(set(texts)) == 20
    few = docs.where("length(text) = 6")
    assert quality.training_texts(few).count() == 10

"""Tokens, stop words and stems."""

from __future__ import annotations

from hostelry.functions.text import explode_tokens, stem_words

STEMS = [("рады", "рад"), ("рад", "рад"), ("предложить", "предлож"), ("люксов", "люкс"), ("номера", "номер"),
         ("уютный", "уютн"), ("кровать", "крова"), ("кроватью", "кроват"), ("проживания", "проживан"),
         ("возможностями", "возможн"), ("ограниченными", "ограничен"), ("работающий", "работа"),
         ("новейший", "нов"), ("прочитавши", "прочита"), ("находится", "наход"), ("тёплый", "тепл"),
         ("king", "king"), ("", ""), ("я", "я")]


def test_stems(spark):
    df = spark.createDataFrame(STEMS, "token string, expected string")
    for r in stem_words(df).collect():
        assert r["stem"] == r["expected"], r


def test_tokens_keep_inner_dots_and_commas(spark):
    text = "Мини-бар, 30 кв.м. Душ».Номера 1234-5678 балконами.Площадь 3,5 ЁЖ"
    df = spark.createDataFrame([(1, text)], "id int, t string")
    got = [(r["pos"], r["token"]) for r in explode_tokens(df, "t", ["id"]).orderBy("pos").collect()]
    assert [t for _, t in got] == ["мини", "бар", "30", "кв.м", "душ", "номера", "1234", "5678",
                                   "балконами.площадь", "3,5", "ёж"]
    assert [p for p, _ in got] == list(range(11))

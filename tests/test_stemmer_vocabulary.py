"""The Spark stemmer against a plain-Python reading of the same Snowball Russian rules, over a whole vocabulary."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import regex

from hostelry.functions import text as t

VOWEL_SET = set(t.VOWELS)


def _strip(rv: str, after_a, plain):
    for e in sorted(set(after_a) | set(plain), key=len, reverse=True):
        if rv.endswith(e):
            rest = rv[: len(rv) - len(e)]
            if e in plain or rest.endswith(("а", "я")):
                return rest, True
            return rv, False
    return rv, False


def python_stem(word: str) -> str:
    w = word.replace("ё", "е")
    pv = next((i + 1 for i, ch in enumerate(w) if ch in VOWEL_SET), len(w))

    def after_vowel_consonant(start):
        i = start
        while i < len(w) and w[i] not in VOWEL_SET:
            i += 1
        while i < len(w) and w[i] in VOWEL_SET:
            i += 1
        return i + 1 if i < len(w) else len(w)

    r1 = after_vowel_consonant(0)
    p2 = after_vowel_consonant(r1) if r1 < len(w) else len(w)
    rv = w[pv:]
    rv, found = _strip(rv, t.GERUND_1, t.GERUND_2)
    if not found:
        rv, _ = _strip(rv, (), t.REFLEXIVE)
        rv, found = _strip(rv, (), t.ADJECTIVE)
        if found:
            rv, _ = _strip(rv, t.PARTICIPLE_1, t.PARTICIPLE_2)
        else:
            rv, found = _strip(rv, t.VERB_1, t.VERB_2)
            if not found:
                rv, _ = _strip(rv, (), t.NOUN)
    if rv.endswith("и"):
        rv = rv[:-1]
    for e in ("ость", "ост"):
        if rv.endswith(e):
            if pv + len(rv) - len(e) >= p2:
                rv = rv[: len(rv) - len(e)]
            break
    for e in ("ейше", "ейш"):
        if rv.endswith(e):
            rv = rv[: len(rv) - len(e)]
            if rv.endswith("нн"):
                rv = rv[:-1]
            break
    else:
        if rv.endswith("нн"):
            rv = rv[:-1]
        elif rv.endswith("ь"):
            rv = rv[:-1]
    return w[:pv] + rv


def test_spark_and_python_stems_agree(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    words = set()
    for r in pq.read_table(os.path.join(base, "hotel_rooms.parquet")).to_pylist():
        words.update(regex.findall(t.TOKEN_PATTERN, (r["body"]["description"] or "").lower()))
    for r in pq.read_table(os.path.join(base, "guest_registrations.parquet")).to_pylist():
        card = (r["body"] or {}).get("card") or {}
        for f in ("last_name", "given_names", "birth_place", "issued_by", "address"):
            words.update(regex.findall(t.TOKEN_PATTERN, (card.get(f) or "").lower()))
    words = sorted(w for w in words if any(ch in VOWEL_SET or ch == "ё" for ch in w))
    assert len(words) > 500
    df = spark.createDataFrame([(w,) for w in words], "token string")
    got = {r["token"]: r["stem"] for r in t.stem_words(df).collect()}
    bad = [(w, got[w], python_stem(w)) for w in words if got[w] != python_stem(w)]
    assert not bad, bad[:20]

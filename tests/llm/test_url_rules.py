"""Globs over addresses against regular expressions, and the verdicts on odd addresses."""

from __future__ import annotations

import itertools
import re

from hostelry.llm import url_rules


def _pattern(glob: str) -> re.Pattern:
    parts = re.split(r"(\*\*|\*|\?)", glob)
    wild = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return re.compile("".join(wild.get(p, re.escape(p)) for p in parts), re.S)


def test_globs_match_like_regular_expressions():
    parts = ["a", "b/", "*", "**", "?", "é"]
    globs = ["".join(g) for n in (1, 2, 3, 4) for g in itertools.product(parts, repeat=n) if "***" not in "".join(g)]
    texts = ["", "a", "ab/", "b/a", "é", "aé/", "a/b/é", "aaaa", "b/b/b/", "x" * 300, "a\nb/"]
    for glob in globs[::7]:
        automaton = url_rules.GlobAutomaton([glob])
        assert automaton.first_matches(texts).tolist() == [0 if _pattern(glob).fullmatch(t) else -1 for t in texts], glob
    found = url_rules.GlobAutomaton(globs).first_matches(texts).tolist()
    assert found == [next((i for i, g in enumerate(globs) if _pattern(g).fullmatch(t)), -1) for t in texts]


def test_verdicts(spark):
    rows = [
        ("http://Example.NET/en/1?x=/fr/", "example.net", "/en/1", "example.net/en/", "allow"),
        ("http://www.example.net/fr/1", "www.example.net", "/fr/1", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://a.org/fr/x#top", "a.org", "/fr/x", "org/fr/", "allow"),
        ("http://a.org/FR/x", "a.org", "/FR/x", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://other.com/x.net/", "other.com", "/x.net/", None, "allow"),
        ("http://ads.other.com/story", "ads.other.com", "/story", None, "block"),
        ("see http://a.com/login/http://b.net/", "a.com", "/login/http://b.net/", None, "block"),
        ("example.net/en/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("http://a.net/" + "é" * 20_000, "a.net", "/" + "é" * 20_000, "net/", "block"),
    ]
    pages = spark.createDataFrame([(i, r[0], "x", "y") for i, r in enumerate(rows * 2)], "page_id int, url string, host string, row string")
    found = sorted(url_rules.judge_urls(pages, ["page_id"]).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [r[1:] for r in rows * 2]
    assert url_rules.judge_urls(pages.where("false"), ["page_id"]).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, ["page_id"], sites={}, globs={}, otherwise="ask").collect()} == {"ask"}


def test_every_page_is_judged(spark, sf_tiny):
    rows = url_rules.page_verdicts(spark, sf_tiny).collect()
    assert len(rows) == spark.read.parquet(f"{sf_tiny}/pages.parquet").count()
    for r in rows:
        fit = [s for s in url_rules.SITES if f".{r.host}".endswith("." + s[: s.index("/")]) and r.path.startswith(s[s.index("/") :])]
        assert r.rule == max(fit, key=len, default=None)

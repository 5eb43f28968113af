"""The random field for personal data against plain code that looks at every run and every split."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from hostelry.llm import personal_data as field

# Made-up pieces of text: parts of numbers and addresses, and what may stand around them.
PIECES = ["12", "345", "6", "4111", " ", "-", ".", "@", "a", "mail ", "phone ", "+", "(", ")", "\n", "é", "٣", "1.2.3.4", "x@y.z", "_", "card 4111 1111 1111 1111"]


def _texts(n, longest):
    rng = random.Random(3)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, longest))) for _ in range(n)]


def _features(text, start, end):
    run, before = text[start:end], re.findall("[a-z-]+", text[max(0, start - field.MARGIN) : start].lower())
    groups = re.findall("[0-9]+", run)
    n = sum(map(len, groups))
    names = {f"digits {sum(n > x for x in (0, 6, 8, 11, 15))}", f"groups {sum(len(groups) > x for x in (0, 1, 2, 4))}"}
    names |= {"luhn" if field.luhn("".join(groups)) else "no luhn"} if 12 <= n <= 19 else set()
    if "@" in run:
        names.add("name at domain" if re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+( ?\.[\w-]+)+", run) else "at")
    else:
        names |= {"no at"} | ({"letters"} if any(c.isalpha() for c in run) else set())
    if len(groups) == 4 and run.count(".") == 3 and all(len(g) < 4 and int(g) < 256 for g in groups):
        names.add("four bytes")
    names |= {name for name, signs in (("dots", "."), ("dashes or blanks", "- "), ("brackets", "()"), ("plus", "+")) if set(signs) & set(run)}
    left, right = text[:start], text[end:]
    if left[-1:].isalnum() or left[-1:] in tuple(".-@+(") and left[-2:-1].strip():
        names.add("cut left")
    if right[:1].isalnum() or right[:1] in tuple(".-@") and right[1:2].isalnum():
        names.add("cut right")
    return names | {f"cue {k}" for k, words in field._CUES.items() if before and before[-1] in words.split()}


def _all_runs(text):
    tokens = [m.span() for m in field._TOKEN.finditer(text)]
    for i, (start, _) in enumerate(tokens):
        for j in range(i, min(i + field.LONGEST, len(tokens))):
            end = tokens[j][1]
            if (text[start].isalnum() or text[start] in "+(") and text[end - 1].isalnum() and re.search(r"[\d@]", text[start:end]):
                yield i, j + 1, start, end


def test_runs_and_features_equal_plain_ones():
    for text in _texts(400, 40):
        parts = list(field.Lattice(text).parts())
        got = [(*run, {field._NAMES[k] for k in np.flatnonzero(x)}) for runs, xs in parts for run, x in zip(runs.tolist(), xs, strict=True)]
        assert got == [(i, j, _features(text, a, b)) for i, j, a, b in _all_runs(text)], text


def test_the_best_split_scores_as_high_as_any():
    weights = np.random.default_rng(4).normal(size=(len(field._NAMES), len(field.KINDS)))

    def score(text, a, b):
        return max(sum(weights[field._FEATURE[n], k] for n in _features(text, a, b)) for k in range(len(field.KINDS)))

    for text in _texts(150, 12):
        runs = [(i, j, score(text, a, b)) for i, j, a, b in _all_runs(text)]

        def best(i, runs=runs):
            return max([v + best(j) for a, j, v in runs if a >= i], default=0) if i < 40 else 0

        found = field.Lattice(text).best(weights)
        assert all(a[2] <= b[0] for a, b in zip(found, found[1:]))
        if len(runs) < 30:
            assert abs(sum(score(text, a, b) for a, _, b in found) - max(0, best(0))) < 1e-6


def test_spans_apart_from_others():
    others = sorted((a, 0, a + n) for a, n in [(3, 10), (4, 2), (20, 5), (30, 1)])
    spans = [(a, 1, a + n) for a in range(35) for n in range(1, 6)]
    assert field.apart(spans, others) == [s for s in spans if all(s[2] <= o[0] or s[0] >= o[2] for o in others)]
    assert field.apart(spans, []) == spans


def test_a_long_table_of_numbers_takes_seconds():
    rng = random.Random(6)
    text = "\n".join(" ".join(f"{rng.random() * 1000:.2f}" for _ in range(12)) for _ in range(12_000))
    weights = field.fit_field(["call +1 (330) 555-1234 today", "see 12.5 and 13.5", "from 10.0.0.1 on"])
    began = time.process_time()
    field.field_spans(text, weights)
    assert time.process_time() - began < 15

"""Graph algorithms and near-duplicate search against brute force on the same data."""

from __future__ import annotations

import itertools
import os

import numpy as np

from hostelry.plans import text


def test_near_duplicates_meet_the_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    sets = {}
    for r in text.room_terms(spark, base).collect():
        sets.setdefault(r["room_id"], set()).add(r["term"])
    got = {(r["room_a"], r["room_b"]): r["similarity"] for r in text.description_near_duplicates(spark, base).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.7 and abs(got[(a, b)] - j) < 1e-12

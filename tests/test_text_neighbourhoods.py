"""Loose phrase search, groups of like descriptions and room categories against plain versions."""

from __future__ import annotations

import itertools
import os
from hostelry.plans import stays, text
from tests.fixtures import write_hotel

WORDS = [(0, "a"), (1, "b"), (3, "a")]


def _least_spread(tokens: str) -> int | None:
    places = [[p for p, t in enumerate(tokens) if t == term] for _, term in WORDS]
    shifts = [[p - offset for p, (offset, _) in zip(chosen, WORDS)]
              for chosen in itertools.product(*places) if len(set(chosen)) == len(chosen)]
    return min((max(s) - min(s) for s in shifts), default=None)


def test_loose_phrase_search(spark, tmp_path, data_root):
    found = dict(map(tuple, text.phrase_search_slop(spark, write_hotel(spark, str(tmp_path))).collect()))
    assert {int(k[1:]): d for k, d in found.items()} == {1: 0, 3: 0, 4: 1, 5: 0, 6: 2}
    odd = os.path.join(data_root, "odd")
    exact = {r.doc_key for r in text.phrase_match(spark, odd).collect()}
    assert {r.doc_key for r in text.phrase_search_slop(spark, odd, slop=0).collect()} == exact


def test_description_groups_follow_the_pairs(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        group = dict(map(tuple, text.room_description_groups(spark, base).collect()))
        assert set(group) == {r.room_id for r in text.rooms(spark, base).collect()}
        expected = {room: room for room in group}
        pairs = [(r.room_a, r.room_b) for r in text.description_near_duplicates(spark, base).collect()]
        while moved := [(a, b) for a, b in pairs if expected[a] != expected[b]]:
            for a, b in moved:
                expected[a] = expected[b] = min(expected[a], expected[b])
        assert group == expected


def test_categories_add_up(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        report = text.room_category_report(spark, base).collect()
        derived = stays.stay_derive(spark, base)
        assert sum(r.rooms for r in report) == text.rooms(spark, base).count()
        assert sum(r.stays for r in report) == derived.count()
        assert sum(r.rooms for r in report if r.category) > 0
        assert len({r.category for r in report}) == len(report)

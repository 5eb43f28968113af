"""Overlaps and room allocation against comparisons of all pairs of small tables made here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from hostelry.operators.intervals import assign_places, overlapping
from hostelry.plans import bookings

DAY = dt.date(2024, 1, 1)


def _nights(row) -> set[int]:
    return set(range(row[2].toordinal(), row[3].toordinal()))


@pytest.fixture(scope="module")
def booked():
    """(doc_key, room, check_in, check_out); room 0 holds half of them, one room none that overlap."""
    rng, rows = random.Random(5), []
    for i in range(300):
        start = DAY + dt.timedelta(days=rng.randrange(60))
        rows.append((f"k{i:03d}", 0 if i % 2 else rng.randrange(1, 12), start, start + dt.timedelta(days=rng.randrange(0, 9))))
    rows += [(f"z{i}", 99, DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i + 1)) for i in range(5)]
    return rows + [("n", None, DAY, DAY + dt.timedelta(days=3)), ("m", None, DAY, DAY + dt.timedelta(days=3))]


SCHEMA = "doc_key string, room_id long, check_in date, check_out date"


def test_overlaps_equal_those_of_all_pairs(spark, booked):
    expected = {}
    for a in booked:
        others = [b for b in booked if b is not a and a[1] == b[1] is not None and _nights(a) & _nights(b)]
        if others:
            expected[a[0]] = (len(others), len(_nights(a) & set().union(*map(_nights, others))))
    found = overlapping(spark.createDataFrame(booked, SCHEMA), "room_id").collect()
    assert {r.doc_key: (r.overlaps, r.shared_nights) for r in found} == expected and len(found) == len(expected)
    assert overlapping(spark.createDataFrame([], SCHEMA), "room_id").count() == 0


def _check_places(rows, places):
    """No place of a group is held twice on a night, and the busiest night uses all of them."""
    held, used = defaultdict(set), defaultdict(set)
    for row in rows:
        used[row[1]].add(places[row[0]])
        for night in _nights(row):
            assert (row[1], places[row[0]], night) not in held["taken"]
            held["taken"].add((row[1], places[row[0]], night))
    for group, numbers in used.items():
        nights = [n for r in rows if r[1] == group for n in _nights(r)]
        assert numbers == set(range(1, max(map(nights.count, set(nights))) + 1))


def test_places_are_as_few_as_the_busiest_night_needs(spark, booked):
    rows = [r for r in booked if r[1] is not None and _nights(r)]
    # One room that a single guest after another holds: the longest chain that a place can have.
    rows += [(f"c{i:04d}", 7000, DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i + 1)) for i in range(200)]
    found = assign_places(spark.createDataFrame(rows, SCHEMA), "room_id", "doc_key").collect()
    assert len(found) == len(rows)
    _check_places(rows, {r.doc_key: r.place for r in found})
    assert assign_places(spark.createDataFrame([], SCHEMA), "room_id", "doc_key").count() == 0


def test_room_allocation_of_stored_stays(spark, sf_tiny):
    rows = bookings.room_allocation(spark, sf_tiny).collect()
    _check_places([(r.doc_key, r.hotel, r.check_in, r.check_out) for r in rows], {r.doc_key: r.place for r in rows})
    known = sorted({r.id for r in spark.read.parquet(f"{sf_tiny}/hotel_rooms.parquet").collect()})
    for r in rows:
        own = [i for i in known if i // 10_000 == r.hotel]
        assert r.assigned_room == (own[r.place - 1] if r.place <= len(own) else None)

"""Known answers on the hand-made hotel: an empty year, ties, a missing room, a leap day and stop-word gaps."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from hostelry.plans import buckets, graph, stays, text
from tests.fixtures import write_hotel

D = dt.date


@pytest.fixture(scope="module")
def hotel(spark):
    return write_hotel(spark, tempfile.mkdtemp(prefix="hotel-"))


def test_stays_and_ids(spark, hotel):
    s = {r["doc_key"]: r for r in stays.stay_derive(spark, hotel).collect()}
    out = {int(k[1:]): v["check_out"] for k, v in s.items()}
    assert out == {1: D(2020, 1, 2), 2: D(2020, 3, 1), 3: D(2020, 1, 3), 4: D(2022, 6, 30), 6: D(2020, 3, 1)}
    ids = {int(r["doc_key"][1:]): r["stay_id"] for r in stays.stay_ids(spark, hotel).collect()}
    assert ids == {1: 0, 2: 1, 3: 2, 4: 3, 6: 4}


def test_stays_per_room(spark, hotel):
    got = {r["room_id"]: r["total_stayed"] for r in stays.stays_per_room(spark, hotel).collect()}
    assert got == {1: 2, 2: 2, 3: 1}


def test_histogram_has_empty_year(spark, hotel):
    got = {r["year"]: r["registrations"] for r in buckets.date_histogram(spark, hotel).collect()}
    assert got == {2019: 1, 2020: 3, 2021: 0, 2022: 2}


def test_rooms_by_year(spark, hotel):
    rows = sorted((r["year"], r["rank"] or 0, r["room_id"], r["room_count"], r["year_count"], r["other_count"])
                  for r in buckets.rooms_by_arrival_year(spark, hotel).collect())
    assert rows == [(2019, 1, 1, 1, 1, 0), (2020, 1, 2, 2, 3, 0), (2020, 2, 1, 1, 3, 0),
                    (2021, 0, None, None, 0, 0), (2022, 1, 3, 1, 2, 0), (2022, 2, 99, 1, 2, 0)]


def test_graph_and_top_spender(spark, hotel):
    t = graph.graph_tables(spark, hotel)
    assert (t["client_vertices"].count(), t["room_vertices"].count(), t["stayed_edges"].count()) == (5, 3, 5)
    totals = {r["client_id"]: r["total_cost"] for r in graph.client_total_cost(spark, hotel).collect()}
    assert totals == {1: 15000, 2: 8000, 3: 10000, 4: 15000, 6: 8000}
    top = graph.top_spender(spark, hotel).collect()
    assert [(r["client_id"], r["total_cost"], r["last_name"]) for r in top] == [(1, 15000, "Фамилия1")]
    ranks = {r["client_id"]: (r["rank"], r["row_number"]) for r in graph.guest_spend_rank(spark, hotel).collect()}
    assert ranks == {1: (1, 1), 4: (1, 2), 3: (3, 3), 2: (4, 4), 6: (4, 5)}


def test_booking_collision(spark, hotel):
    got = [tuple(r) for r in stays.booking_collisions(spark, hotel).collect()]
    assert got == [(2, D(2020, 2, 28), D(2020, 3, 1), 2)]


def test_luxury_phrase(spark, hotel):
    assert text.luxury_room_count(spark, hotel).first()["luxury_rooms"] == 3
    hits = [(r["room_id"], r["rank"]) for r in text.luxury_room_hits(spark, hotel).orderBy("rank").collect()]
    assert hits == [(5, 1), (1, 2), (3, 3)]
    scores = {r["room_id"]: r["score"] for r in text.luxury_room_hits(spark, hotel).collect()}
    assert scores[1] == scores[3] > 0


def test_phrase_needs_order_and_no_gap(spark, hotel):
    keys = {r["doc_key"] for r in text.phrase_match(spark, hotel, "description", "Мы рады предложить").collect()}
    assert keys == {"r" + f"{i:031d}" for i in (1, 3, 5)}
    none = text.phrase_match(spark, hotel, "description", "и в на").count()
    assert none == 0


def test_phrase_never_spans_two_list_elements(spark):
    from tests.fixtures import T0, card, rooms_rows

    def reg(i, services):
        return (f"s{i:031d}", "client", i, (i, card(i), "01/01/2020", 1, services, 1), T0)

    rows = [reg(1, ["Поздний выезд"]), reg(2, ["поздний", "выезд"]), reg(3, ["Парковка", "ПОЗДНИЙ  ВЫЕЗД"]),
            reg(4, None), reg(5, ["выезд поздний"])]
    folder = write_hotel(spark, tempfile.mkdtemp(prefix="services-"), registrations=rows, rooms=rooms_rows())
    got = {r["doc_key"] for r in text.phrase_match(spark, folder, "services", "поздний выезд").collect()}
    assert got == {f"s{1:031d}", f"s{3:031d}"}

"""Persons behind several guest ids, and the rebuild from uploads, against plain versions."""

from __future__ import annotations

import datetime as dt
import re

from hostelry.plans import persons, reports, rebuild
from hostelry.plans.documents import load_hotel_documents
from hostelry.streaming import versions
from tests.fixtures import T0, card, registrations_rows, write_hotel


def test_ids_linked_in_a_chain_are_one_person(spark, tmp_path):
    # Guests 10, 11 and 12 each share a card with the next one; all cards are made up for the test.
    a, b = card(1), card(2)
    spelt = (a[0].upper(), "  Имя   Отчество ", *a[2:])
    rows = [("k1", 10, a, 1), ("k2", 11, spelt, 1), ("k3", 11, b, 2), ("k4", 12, b, 99), ("k5", 13, None, 1), ("k6", None, a, 1)]
    regs = [(k, "client", i, (guest, c, f"0{i + 1}/01/2020", 2, None, room), T0) for i, (k, guest, c, room) in enumerate(rows)]
    found = persons.merged_guest_histories(spark, write_hotel(spark, str(tmp_path / "h"), regs), str(tmp_path / "p")).collect()
    day = dt.date(2020, 1, 1)
    assert sorted(map(tuple, found)) == [(10, 3, 3, 6, 28000, day, day.replace(day=3)), (13, 1, 1, 2, 10000, day.replace(day=5), day.replace(day=5))]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "p")).collect())) == [(10, 10), (11, 10), (12, 10), (13, 13)]


def test_merged_histories_sum_to_those_of_the_ids(spark, sf_tiny):
    merged, each = persons.merged_guest_histories(spark, sf_tiny).collect(), reports.guest_stay_history(spark, sf_tiny).collect()
    assert len(merged) <= len(each)
    for c in ("stays", "nights", "spend"):
        assert sum(r[c] for r in merged) == sum(r[c] for r in each)


def test_rebuild_of_no_uploads(spark, tmp_path):
    schema = "file_id long, file_name string, received_at timestamp, doc_type string, payload string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "in" / "inbound_files.parquet"))
    assert rebuild.rebuild_from_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0

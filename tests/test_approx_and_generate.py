"""Approximate aggregates stay inside their error bounds; generated data keeps its promises."""

from __future__ import annotations

import math
import os

from hostelry.plans import generate
from hostelry.plans.common import stays


def test_generated_clients_keep_their_promises(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    c = generate.generate_clients(spark, base, n=3000, n_rooms=40, seed=5)
    rows = c.collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["id"])] == list(range(1, 3001))
    assert len({r["doc_key"] for r in rows}) == 3000
    assert len({(r["room_id"], r["arrival_date"], r["nights"]) for r in rows}) == 3000
    for r in rows:
        assert 1 <= r["nights"] <= 30 and 1 <= r["room_id"] <= 40 and 1 <= len(r["services"]) <= 15
        assert len(set(r["services"])) == len(r["services"])
        d, m, y = map(int, r["arrival_date"].split("/"))
        assert 2015 <= y <= 2025
        a = (y, m, d)
        idd, imm, iyy = map(int, r["issue_date"].split("/"))
        assert (iyy, imm, idd) <= a and r["birth_date"] < f"{iyy:04d}-{imm:02d}-{idd:02d}"
        left, right = r["division_code"].split("-")
        assert 1000 <= int(left) <= 9999 and 1000 <= int(right) <= 9999


def test_generation_does_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    a = generate.generate_rooms(spark, base, n=500, seed=3)
    b = generate.generate_rooms(spark, base, n=500, seed=3).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    descriptions = {r["description"] for r in spark.read.parquet(f"{base}/room_categories.parquet").collect()}
    assert all(r["description"] in descriptions and 1000 <= r["cost_per_day"] <= 5000 for r in a.collect())


def test_too_many_guests_for_the_rooms_fails(spark, data_root):
    import pytest

    base = os.path.join(data_root, "sf0.001")
    with pytest.raises(Exception):
        generate.generate_clients(spark, base, n=20000, n_rooms=1, seed=1).count()

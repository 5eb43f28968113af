"""Nested values as JSON text, lookup files and JSON exports read back unchanged."""

from __future__ import annotations

import json
import os
import tempfile
from hostelry.plans import documents, stays
from hostelry.plans.common import registrations
from hostelry.sources.json_files import read_lookup_object


def test_client_projection_defaults(spark, data_root):
    base = os.path.join(data_root, "odd")
    p = {r["doc_key"]: r for r in stays.client_projection(spark, base).collect()}
    raw = {r["doc_key"]: r for r in registrations(spark, base, ("arrival_text",)).collect()}
    assert set(p) == set(raw)
    for k, r in raw.items():
        if r["arrival_text"] is None:
            assert str(p[k]["arrival_date"]) == "1900-01-01"
        else:
            assert p[k]["arrival_date"] == r["arrival"]


def test_lookup_object_file(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    # A made-up category lookup: one JSON object of name -> description.
    with open(os.path.join(folder, "categories.json"), "w", encoding="utf-8") as f:
        json.dump({"люкс": "Мы рады предложить люкс", "бизнес": "Деловой, \"тихий\"\nномер", "эконом": "Койка"},
                  f, ensure_ascii=False, indent=2)
    rows = [tuple(r) for r in read_lookup_object(spark, folder).orderBy("ordinal").collect()]
    assert rows == [(0, "бизнес", "Деловой, \"тихий\"\nномер"), (1, "люкс", "Мы рады предложить люкс"),
                    (2, "эконом", "Койка")]


def test_lookup_table_order(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = documents.json_lookup_source(spark, base).orderBy("ordinal").collect()
    assert [r["category"] for r in rows] == sorted(r["category"] for r in rows)
    assert [r["ordinal"] for r in rows] == list(range(len(rows)))


def test_json_sink_overwrites(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="json-sink-") + "/clients"
    first = documents.json_sink(spark, base, folder).count()
    second = documents.json_sink(spark, base, folder).count()
    assert first == second == registrations(spark, base).count()
    raw = open(next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".json")), encoding="utf-8").read()
    assert "карточка_регистрации" in raw and "\\u04" not in raw

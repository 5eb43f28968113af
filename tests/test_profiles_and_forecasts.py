"""Field profiles, forecasts, stored versions, guest distances and period estimates against plain versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostelry.operators import json_fields
from hostelry.operators.iterative import bipartite_distances
from hostelry.plans import changes, documents, forecast, graph, invoices, reports
from tests.fixtures import T0, registrations_rows, rooms_rows, write_hotel

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def _fields(body, outer=""):
    for name, value in body.items():
        yield outer + name, KINDS[type(value)]
        if isinstance(value, dict):
            yield from _fields(value, f"{outer}{name}.")


def test_fields_of_nested_objects(spark):
    texts = ['{"a": {"b": {"c": {"d": {"e": 1, "Ключ 1": "12"}}}}, "list": [{"x": 1}], "n": null, "f": 1.5e3, "t": true}',
             '{"a": {}, "a.b": 5, "n": "x"}', '{"a": {"b": 5}, "a.b": 5, "big": 123456789012345678901234567890}', '[1]', '"{}"', 'null', '{}']
    expected = Counter(x for t in texts if isinstance(b := json.loads(t), dict) for x in set(_fields(b)))
    with json_fields.repeated_keys_allowed(spark):
        rows = spark.createDataFrame([(t,) for t in [*texts, '{"twice": 1, "twice": 2}', "{broken"]], "t string").select(F.try_parse_json("t").alias("body"))
    found = Counter((r.field, r.kind) for r in json_fields.field_kinds(rows, []).collect())
    assert found == expected + Counter([("twice", "number")])


def test_uploaded_field_profile(spark, sf_tiny):
    expected = Counter()
    for (payload,) in spark.read.parquet(f"{sf_tiny}/inbound_files.parquet").select("payload").collect():
        try:
            whole = json.loads(payload)
        except ValueError:
            try:
                whole = [json.loads(line) for line in payload.splitlines() if line.strip()]
            except ValueError:
                continue
        for d in whole if isinstance(whole, list) else [whole]:
            expected.update((d.get("doc_type"), *x) for x in set(_fields(d["body"])))
    rows = documents.uploaded_field_profile(spark, sf_tiny).collect()
    assert {(r.doc_type, r.field, r.kind): r.documents for r in rows} == dict(expected)


def test_forecast_beats_the_mean_and_ignores_the_future(spark, sf_small, tmp_path):
    rows = {(r.hotel, r.month): r.predicted_nights for r in forecast.occupancy_forecast(spark, sf_small, 2024, str(tmp_path / "f")).collect()}
    errors = spark.read.parquet(str(tmp_path / "f" / "errors")).first()
    sold = {(r.hotel, r.month): r.nights for r in reports.revenue_by_hotel_month(spark, sf_small).collect()}
    assert len(rows) % 12 == 0 and all(v is not None and v >= 0 for v in rows.values())
    assert errors.forecast_error == pytest.approx(sum(abs(v - sold[k]) for k, v in rows.items()))
    assert errors.forecast_error < 0.8 * errors.mean_error


def test_forecast_of_a_short_history(spark):
    months = [(1, 2022, 11, 30), (1, 2023, 2, 60), (1, 2024, 1, 999), (2, 2023, 2, 12)]
    sold = [(hotel, dt.date(year, month, 1), nights) for hotel, year, month, nights in months]
    hotels = spark.createDataFrame([(1,), (2,), (3,)], "hotel long")
    model = forecast.seasonal_model(spark.createDataFrame(sold, "hotel long, month date, nights long"), hotels, 2024).collect()
    assert len(model) == 36 and {r.mean_nights for r in model if r.hotel == 1} == {90 / 14}
    best = {h: max((r for r in model if r.hotel == h), key=lambda r: r.predicted_nights).month_no for h in (1, 2)}
    assert best == {1: 2, 2: 2} and all(r.predicted_nights == 0 for r in model if r.hotel == 3)
    assert {r.predicted_nights for r in forecast.seasonal_model(spark.createDataFrame(sold, "hotel long, month date, nights long"), hotels, 2020).collect()} == {0}


def test_one_changed_document_is_found_in_one_bucket(spark, sf_tiny, tmp_path):
    body = F.col("body")
    rows = spark.read.parquet(f"{sf_tiny}/guest_registrations.parquet").dropDuplicates(["doc_key"]).select(
        "doc_key", "id", *[body[c].alias(c) for c in changes.COMPARED if c != "id"])
    key = rows.agg(F.min("doc_key")).first()[0]
    moved = rows.withColumn("nights", F.when(F.col("doc_key") == key, F.coalesce("nights", F.lit(0)) + 1).otherwise(F.col("nights")))
    old, new, same = (str(tmp_path / n) for n in ("old", "new", "same"))
    for df, folder in ((rows, old), (moved, new), (rows.repartition(3), same)):
        changes.store_version(df, folder)
    assert len(changes.differing_buckets(spark, old, new)) == 1
    assert [tuple(r) for r in changes.changed_documents(spark, old, new).collect()] == [(key, "changed", ["nights"])]
    assert changes.differing_buckets(spark, old, same) == [] and changes.changed_documents(spark, old, same).count() == 0
    changes.store_version(rows.where(F.col("doc_key") != key), str(tmp_path / "less"))
    assert [r.change for r in changes.changed_documents(spark, old, str(tmp_path / "less")).collect()] == ["removed"]
    assert [r.change for r in changes.changed_documents(spark, str(tmp_path / "less"), old).collect()] == ["added"]


def test_nested_values_are_compared_by_short_digests(spark, tmp_path):
    # Made-up documents that differ only in how a value is missing.
    cards, services = [None, (None, None), ("", None), (None, "")], [None, [], [None], [""], ["a", "b"], ["b", "a"], ["a,b"]]
    schema = ("doc_key string, arrival_date string, card struct<last_name: string, address: string>, client_id long, id long, nights int, "
              "room_id long, services array<string>")
    pairs = [(x, services[0], y, services[0]) for x in cards for y in cards] + [(cards[0], x, cards[0], y) for x in services for y in services]
    for side, folder in ((0, "old"), (2, "new")):
        rows = [(str(i), None, p[side], 1, 1, None, 1, p[side + 1]) for i, p in enumerate(pairs)]
        changes.store_version(spark.createDataFrame(rows, schema), str(tmp_path / folder))
    found = {int(r.doc_key): r.fields for r in changes.changed_documents(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect()}
    assert found == {i: ["card"] if a != c else ["services"] for i, (a, b, c, d) in enumerate(pairs) if (a, b) != (c, d)}
    compared = dict(changes.comparable(spark.read.parquet(str(tmp_path / "old" / "documents"))).dtypes)
    assert compared["card"] == compared["services"] == "binary"


def test_distances_equal_a_plain_search(spark):
    edges = [(c, r) for c in range(40) for r in range(30) if (c * 7 + r * 11) % 23 == 0 or c == r == 0] + [(500, 900), (501, 900)]
    edges += [(1000 + i, 2000 + i + j) for i in range(40) for j in (0, 1)]  # a chain
    near = defaultdict(set)
    for c, r in edges:
        near["client", c].add(("room", r))
        near["room", r].add(("client", c))
    df = spark.createDataFrame(edges + edges[:5], "client_id long, room_id long")
    for start in (0, 501, 1000, -1):
        distance, now = {("client", start): 0} if start >= 0 else {}, [("client", start)]
        for v in now:
            for w in near[v] - distance.keys():
                distance[w] = distance[v] + 1
                now.append(w)
        rows = bipartite_distances(df, start).collect()
        assert {(r.kind, r.id): r.distance for r in rows} == distance and len(rows) == len(distance)


def test_nights_before_two_prices_of_one_day_take_the_first(spark, tmp_path):
    rooms = [("r1", "room", 1, ("x", price), dt.datetime(2020, 5, 10, hour)) for price, hour in ((100, 10), (200, 15))]
    stay = registrations_rows()[0]
    stays = [(f"s{i}", "client", i, (*stay[3][:2], arrival, 2, None, 1), T0) for i, arrival in enumerate(["1/5/2020", "10/5/2020", "11/5/2020"])]
    folder = write_hotel(spark, str(tmp_path / "hotel"), stays, rooms)
    assert {r.doc_key: r.amount for r in invoices.stay_invoices(spark, folder).collect()} == {"s0": 200, "s1": 300, "s2": 400}


def test_a_graph_is_replaced_as_a_whole(spark, tmp_path):
    one, two, target = (str(tmp_path / n) for n in ("one", "two", "graph"))
    write_hotel(spark, one)
    write_hotel(spark, two, registrations_rows()[:1], rooms_rows())
    assert graph.stored_graph(spark, target) is None
    assert graph.build_guest_graph(spark, one, target).count() == 5
    read_before = graph.stored_graph(spark, target)
    assert graph.build_guest_graph(spark, two, target).count() == 1
    assert [read_before[t].count() for t in graph.GRAPH_TABLES] == [5, 3, 5]
    assert [graph.stored_graph(spark, target)[t].count() for t in graph.GRAPH_TABLES] == [1, 1, 1]
    # A rebuild that stopped half-way has no marker: readers pass over it.
    spark.range(1).write.parquet(f"{target}/v000000000009-stopped/stayed_edges")
    assert graph.stored_graph(spark, target)["stayed_edges"].count() == 1

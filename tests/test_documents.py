"""Upload loading checked against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from hostelry.plans import documents

INT = re.compile(r"^-?[0-9]+$")


def _elements(payload: str):
    try:
        v = json.loads(payload)
        if isinstance(v, list):
            return v
    except ValueError:
        pass
    lines = [x.strip() for x in payload.split("\n") if x.strip()]
    out = []
    for line in lines:
        try:
            v = json.loads(line)
        except ValueError:
            return None
        if not isinstance(v, dict):
            return None
        out.append(v)
    return out or None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False) if isinstance(v, (dict, list)) else json.dumps(v)


def _int(v, bits=64):
    t = _text(v)
    if t is None:
        return True, None
    if not INT.match(t):
        return False, None
    n = int(t)
    lim = 2 ** (bits - 1)
    return (-lim <= n < lim), (n if -lim <= n < lim else None)


def _date(v, iso=False):
    t = _text(v)
    if t is None:
        return True, None
    t = t.strip(" ")
    try:
        if iso:
            if not re.match(r"^\d{4}-\d{1,2}-\d{1,2}$", t):
                return False, None
            return True, dt.datetime.strptime(t, "%Y-%m-%d").date()
        if not re.match(r"^\d{1,2}/\d{1,2}/\d{4}$", t):
            return False, None
        return True, dt.datetime.strptime(t, "%d/%m/%Y").date()
    except ValueError:
        return False, None


def brute_force(base_dir: str):
    files = pq.read_table(os.path.join(base_dir, "inbound_files.parquet")).to_pylist()
    stored = {}
    for f in files:
        els = _elements(f["payload"])
        for pos, e in enumerate(els or []):
            if not isinstance(e, dict):
                continue
            kind = (e.get("doc_type") or f["doc_type"] or "").strip().lower()
            if kind != "client" or e.get("index") is None:
                continue
            body = e.get("body") if isinstance(e.get("body"), dict) else {}
            cardv = body.get("карточка_регистрации")
            cardd = cardv if isinstance(cardv, dict) else {}
            checks = [_int(e.get("id")), _int(body.get("id_клиента")), _date(body.get("дата_прибытия")),
                      _int(body.get("продолжительность_проживания"), 32), _int(body.get("id_номера")),
                      _date(cardd.get("Дата рождения"), iso=True), _int(cardd.get("Серия/номер"), 32),
                      _date(cardd.get("Дата выдачи"))]
            if not all(ok for ok, _ in checks):
                continue
            services = body.get("услуга")
            row = (e["index"], checks[0][1], checks[1][1], checks[2][1], checks[3][1], checks[4][1],
                   tuple(services) if isinstance(services, list) else None, f["file_id"])
            order = (f["received_at"], f["file_id"], pos)
            if e["index"] not in stored or order > stored[e["index"]][0]:
                stored[e["index"]] = (order, row)
    return sorted((r for _, r in stored.values()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_plain_reading(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = documents.load_hotel_documents(spark, base).collect()
    rows = sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in got), key=repr)
    assert rows == brute_force(base)


def test_envelopes_count(spark, data_root):
    base = os.path.join(data_root, "odd")
    files = pq.read_table(os.path.join(base, "inbound_files.parquet")).to_pylist()
    expected = sum(len(_elements(f["payload"]) or []) for f in files)
    assert documents.json_array_source(spark, base).count() == expected
    unreadable = {f["file_id"] for f in files if _elements(f["payload"]) is None and f["payload"].strip() != "[]"}
    got = {r["file_id"] for r in documents.unreadable_files(spark, base).collect()}
    assert got == unreadable


def test_rerun_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    a = sorted(map(repr, documents.load_hotel_documents(spark, base).collect()))
    b = sorted(map(repr, documents.load_hotel_documents(spark, base).collect()))
    assert a == b


def test_collection_scan_size_and_missing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    first = documents.collection_scan(spark, base, size=5).collect()
    assert len(first) == 5
    with pytest.raises(Exception):
        documents.collection_scan(spark, str(tmp_path)).count()


def test_upsert_is_idempotent_and_any_cutoff_gives_the_whole_reduction(spark, data_root):
    base = os.path.join(data_root, "odd")
    full = sorted(map(repr, documents.document_upsert(spark, base, cutoff="1990-01-01 00:00:00").collect()))
    assert sorted(map(repr, documents.document_upsert(spark, base, cutoff="2019-06-01 00:00:00").collect())) == full
    assert sorted(map(repr, documents.document_upsert(spark, base, cutoff="2099-01-01 00:00:00").collect())) == full

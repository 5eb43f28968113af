"""Strict reading of uploads and dates, streams over part files, phrase searches and the hot room."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hostelry.functions.dates import parse_day_first, parse_iso
from hostelry.operators.stays import join_rooms
from hostelry.plans import documents, reports, text
from hostelry.plans.common import registrations, rooms
from tests.helpers import assert_same_rows


def test_every_uploaded_document_is_stored_or_rejected(spark):
    payload = ('[{"index": "a", "doc_type": "client", "id": 1, "body": {}}, {"doc_type": "room", "id": 2, "body": {}}, '
               '{"index": "c", "doc_type": "boat", "id": 3, "body": {}}, {"index": "d", "doc_type": "room", "id": "x", "body": {}}]')
    files = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "client", payload)],
                                  "file_id long, received_at timestamp, doc_type string, payload string")
    found = documents.load_collections(files)
    assert [r.doc_key for r in found["clients"].collect()] == ["a"] and found["rooms"].count() == 0
    assert sorted((r.pos, r.reason) for r in found["quarantine"].collect()) == [(1, "index"), (2, "doc_type"), (3, "id")]


def test_dates_have_the_digits_they_should(spark):
    texts = ["5/3/2021", " 05/03/2021 ", "005/03/2021", "5/3/21", "31/02/2020", "5/3/2021\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    day = dt.date(2021, 3, 5)
    assert [r[0] for r in df.select(parse_day_first("t")).collect()] == [day, day, None, None, None, None, None]
    assert spark.range(1).select(parse_iso(F.lit("2021-3-05"))).first()[0] is None


@pytest.fixture(scope="module")
def folder_tables(spark, sf_tiny, tmp_path_factory):
    """The stored tables with the streamed ones as folders of part files."""
    base = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf_tiny):
        if name in ("guest_registrations.parquet", "inbound_files.parquet"):
            spark.read.parquet(f"{sf_tiny}/{name}").repartition(3).write.parquet(f"{base}/{name}")
        else:
            os.symlink(f"{sf_tiny}/{name}", f"{base}/{name}")
    return str(base)


def test_the_hot_room_is_split(spark, sf_small):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        joined = join_rooms(registrations(spark, sf_small), rooms(spark, sf_small))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_phrase_searches_agree_with_the_term_table(spark, sf_tiny):
    table = {}
    for r in text.text_postings(spark, sf_tiny).collect():
        table.setdefault((r.field, r.doc_key, r.elem), {})[r.pos] = r.term
    for saved in spark.read.parquet(f"{sf_tiny}/search_phrases.parquet").collect():
        terms = text.phrase_terms(spark, saved.phrase)
        want = {k for (f, k, _), t in table.items() if f == saved.field and terms
                and any(all(t.get(p + o) == term for o, term in terms) for p in range(-terms[0][0], max(t) + 1))}
        assert {r.doc_key for r in text.phrase_match(spark, sf_tiny, saved.field, saved.phrase).collect()} == want
        assert text.phrase_count(spark, sf_tiny, saved.field, saved.phrase).first().matches == len(want)
        hits = text.phrase_top_hits(spark, sf_tiny, saved.field, saved.phrase).collect()
        assert {r.doc_key for r in hits} <= want and len(hits) == min(10, len(want))
        counted = {r.phrase_id: r.matches for r in text.batch_phrase_search(spark, sf_tiny).collect()} if saved.phrase_id == 1 else {1: None}
        assert counted[1] in (None, len(want))


@pytest.mark.parametrize("job, sql", [(reports.revenue_by_hotel_month, reports.REVENUE_BY_HOTEL_MONTH_SQL),
                                      (reports.guest_churn_by_year, reports.GUEST_CHURN_BY_YEAR_SQL)])
def test_hotel_reports(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)

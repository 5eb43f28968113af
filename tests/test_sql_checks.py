"""Every job that has a SQL statement of its result is compared with DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hostelry.plans import (buckets, documents, generate, stays,
                            )
from tests.helpers import assert_same_rows
SKIP = {"CURRENT_TABLES_SQL", "APPROX_DISTINCT_GUESTS_EXACT_SQL"}


# Jobs whose SQL states only their flat columns (the nested ones are checked by round trips).
FLAT_COLUMNS = {
    "typed_table": ("client_id", "arrival_date", "nights", "room_id", "doc_key"),
    "envelope_flatten": ("doc_key", "doc_type", "id", "received_at", "client_id", "arrival_date", "nights", "room_id"),
}


def _job(mod, name, spark, base):
    df = getattr(mod, name)(spark, base)
    return df.select(*FLAT_COLUMNS[name]) if name in FLAT_COLUMNS else df


def test_sample_services_matches_sql(spark, sf_tiny):
    assert_same_rows(generate.sample_services(spark, sf_tiny), sf_tiny, generate.SAMPLE_SERVICES_SQL)


def test_json_sink_reads_back_unchanged(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(documents.json_sink(spark, odd), odd, documents.JSON_SINK_SQL)


def test_date_histogram_sums_to_dated_registrations(spark, sf_small):
    h = buckets.date_histogram(spark, sf_small).agg(F.sum("registrations")).first()[0]
    dated = stays.date_parse(spark, sf_small).where(F.col("arrival_date").isNotNull()).count()
    assert h == dated

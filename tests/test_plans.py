"""Plan shape: scans read only the needed columns, no Python evaluation and no cartesian products."""

from __future__ import annotations

import os

import pytest

from hostelry.plans import  stays, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_nested_fields(spark, data_root):
    df = stays.stays_per_room(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "card" not in plan and "services" not in plan
    assert "room_id" in plan

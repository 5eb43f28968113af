"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from hostelry.__main__ import jobs, main


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    assert "stays_per_room" in jobs() and "rooms_by_arrival_year" in jobs()
    out = str(tmp_path / "result")
    main(["stays_per_room", os.path.join(data_root, "sf0.001"), "--out", out])
    from hostelry.plans import stays

    expected = sorted(map(tuple, stays.stays_per_room(spark, os.path.join(data_root, "sf0.001")).collect()))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == expected

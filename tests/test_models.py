"""Guest segments and the stay-length model: shape, coverage and saved artefacts."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from hostelry.plans import model
from hostelry.plans.common import stays


def test_stay_model_predicts_every_held_out_stay(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="stay-model-")
    pred = model.stay_length_model(spark, base, folder)
    held = stays(spark, base).where(F.col("cost_per_day").isNotNull() & F.col("doc_key").endswith("f"))
    assert sorted(r["doc_key"] for r in pred.collect()) == sorted(r["doc_key"] for r in held.collect())
    assert spark.read.parquet(f"{folder}/model").count() > 0
    metrics = [json.loads(line) for f in os.listdir(f"{folder}/metrics") if f.endswith(".json")
               for line in open(os.path.join(folder, "metrics", f), encoding="utf-8")]
    assert metrics and metrics[0]["held_out"] == held.count()
    assert metrics[0]["model_mae"] > 0 and metrics[0]["median_mae"] > 0


def test_prior_stays_counts_earlier_check_ins(spark):
    import datetime as dt

    rows = [("a", 1, dt.date(2020, 1, 1)), ("b", 1, dt.date(2020, 1, 1)), ("c", 1, dt.date(2020, 2, 1)),
            ("d", 2, dt.date(2020, 1, 5)), ("e", None, dt.date(2020, 1, 5))]
    df = spark.createDataFrame(rows, "doc_key string, client_id bigint, check_in date")
    got = {r["doc_key"]: r["prior_stays"] for r in model.with_prior_stays(df).collect()}
    assert got == {"a": 0, "b": 0, "c": 2, "d": 0, "e": 0}

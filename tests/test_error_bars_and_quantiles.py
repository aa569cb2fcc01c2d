"""Bootstrapped metrics and merged quantile sketches against plain versions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac import config, jobs
from tarmac.operators import error_bars, metrics, yearly
from tarmac.sources.tables import read_table


def plain_count(resample: int, key: int) -> int:
    u = int(hashlib.md5(f"{resample}:{key}".encode()).hexdigest()[:8], 16) / 2**32
    k, total = 0, math.exp(-1)
    while total <= u:
        k += 1
        total += math.exp(-1) / math.factorial(k)
    return k


def plain_metric(name: str, label: np.ndarray, prediction: np.ndarray) -> float | None:
    if name in config.REGRESSION_METRICS:
        mse = np.mean((prediction - label) ** 2)
        if name == "r2":
            return None if label.min() == label.max() else 1 - mse / np.var(label)
        return math.sqrt(mse) if name == "rmse" else mse
    if name == "accuracy":
        return np.mean(label == prediction)
    total = 0.0
    for c in np.unique(label):
        hits, of_class, said = np.sum((label == c) & (prediction == c)), np.sum(label == c), np.sum(prediction == c)
        precision, recall = hits / said if said else 0.0, hits / of_class
        part = precision if name == "weightedPrecision" else 2 * precision * recall / (precision + recall) if hits else 0.0
        total += of_class / len(label) * part
    return total


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_error_bars_match_resampling_by_hand(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    records = defaultdict(dict)
    for r in metrics.distinct_scores(read_table(spark, folder, "delay_predictions")).collect():
        records[r["run_id"], r["model"]][r["prediction_id"]] = (r["label"], r["prediction"])
    got = jobs.metric_error_bars(spark, folder).collect()
    plain = {(r["run_id"], r["model"], r["metric"]): r["value"] for r in jobs.evaluate_models(spark, folder).collect()}
    assert {(r["run_id"], r["model"], r["metric"]): r["value"] for r in got} == pytest.approx(plain)
    for r in sorted(got, key=lambda r: len(records[r["run_id"], r["model"]]))[::5]:
        rows = records[r["run_id"], r["model"]]
        label, prediction = np.array(list(rows.values()), float).T
        drawn = []
        for b in range(1, error_bars.RESAMPLES + 1):
            times = [plain_count(b, key) for key in rows]
            value = plain_metric(r["metric"], np.repeat(label, times), np.repeat(prediction, times)) if any(times) else None
            drawn += [] if value is None else [value]
        drawn.sort()
        m = len(drawn)
        want = [None] * 3 if m < 2 else [np.std(drawn, ddof=1), drawn[math.ceil(m / 20) - 1], drawn[math.ceil(19 * m / 20) - 1]]
        assert [r["std_error"], r["low"], r["high"]] == pytest.approx(want, rel=1e-7, abs=1e-9)


def test_equal_labels_leave_r2_without_a_range(spark):
    scores = [(i, 1, "lr", 7, 5.0 + i) for i in range(20)] + [(50, 2, "lr", 3, 1.0)]  # made up
    catalog = spark.createDataFrame([("lr", "regression"), ("nbc", "classification")], "model_key string, task string")
    frame = spark.createDataFrame(scores, "prediction_id long, run_id long, model string, label int, prediction double")
    got = {(r["run_id"], r["metric"]): r for r in error_bars.metric_error_bars(frame, catalog).collect()}
    assert got[1, "r2"]["value"] is None and got[1, "r2"]["std_error"] is None and got[1, "rmse"]["std_error"] > 0
    assert got[2, "rmse"]["std_error"] == 0.0 and got[2, "rmse"]["low"] == got[2, "rmse"]["value"] == 2.0


def test_draws_are_spread_over_tasks_and_made_once(spark, small):
    plan = jobs.metric_error_bars(spark, small)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert any("RepartitionByExpression [run_id" in line for line in plan)
    made = [line for line in plan if "md5(" in line]
    assert made and all("Generate inline" in line for line in made)


def test_large_equal_labels_leave_r2_undefined(spark):
    scores = [(i, 1, "lr", 2_000_000_011, 5.0 + i) for i in range(50)]  # made up
    catalog = spark.createDataFrame([("lr", "regression"), ("nbc", "classification")], "model_key string, task string")
    frame = spark.createDataFrame(scores, "prediction_id long, run_id long, model string, label int, prediction double")
    got = {r["metric"]: r for r in error_bars.metric_error_bars(frame, catalog).collect()}
    assert got["r2"]["value"] is None and got["r2"]["low"] is None and got["rmse"]["low"] > 0


def test_requests_add_up_marks_instead_of_merging_sketches(spark):
    flights = [(str(year), v) for year, values in ((2001, range(10)), (2002, range(100, 130))) for v in values]  # made up
    sketches = spark.createDataFrame(flights, "load_year string, v long").groupBy("load_year").agg(
        F.kll_sketch_agg_bigint("v", yearly.QUANTILE_K).alias("sketch")).select(
        "load_year", F.explode(F.lit(list(config.FEATURE_COLUMNS))).alias("feature"), "sketch")
    years = spark.createDataFrame([(1, 2001), (2, 2001), (2, 2002), (3, 1999)], "request_id long, year int")
    result = yearly.request_feature_quantiles(sketches, years)
    assert "kll_merge" not in result._jdf.queryExecution().toString()
    got = {(r["request_id"], r["feature"], r["k"]): r["value"] for r in result.collect()}
    assert len(got) == 2 * 7 * 31
    both = [*range(10), *range(100, 130)]
    for k in range(1, 32):
        assert got[1, "TaxiOut", k] == math.ceil(k * 10 / 32) - 1
        assert got[2, "Distance", k] == both[math.ceil(k * 40 / 32) - 1]

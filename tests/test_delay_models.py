"""Encoded categories, early stopping, forecast ranges, preflight forecasts and refreshed models, against plain versions."""

from __future__ import annotations

import datetime
import hashlib
import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F
from test_models import closed_form_lr

from tarmac import config
from tarmac.operators import cleaning, features
from tarmac.plans import delay_models, experiment, new_files, preparation
from tarmac.session import run_folder
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def typed(spark, small):
    return preparation.typed_rows(read_table(spark, small, "ontime_rows"), run_folder(spark, "delay-model-test"))


@pytest.fixture(scope="module")
def tables(spark, small):
    return experiment.standard_tables(read_table(spark, small, "ontime_rows"), run_folder(spark, "delay-model-test"))


def errors(label: np.ndarray, prediction: np.ndarray) -> dict[str, float]:
    mse = np.mean((label - prediction) ** 2)
    return {"rmse": math.sqrt(mse), "mse": mse, "r2": 1 - mse / np.var(label)}


def test_encoded_features_match_the_closed_form(spark, typed):
    got = {(r["feature_set"], r["metric"]): r["value"] for r in
           delay_models.encoded_feature_gain(typed, run_folder(spark, "gain-test")).collect()}
    rows = typed.select("*", *features.split_columns()).collect()
    x = np.array([[r[c] for c in config.FEATURE_COLUMNS] for r in rows], float)
    y, train = np.array([r[config.TARGET] for r in rows], float), np.array([r["split"] == "train" for r in rows])
    hot = [np.array([r[c] for r in rows])[:, None] == np.array(sorted({r[c] for r in rows})) for c in config.CATEGORICAL_COLUMNS]
    for name, inputs in (("numeric", x), ("encoded", np.hstack([x, *hot]).astype(float))):
        intercept, beta = closed_form_lr(inputs[train], y[train], 0.1)
        for metric, value in errors(y[~train], intercept + inputs[~train] @ beta).items():
            assert got[name, metric] == pytest.approx(value, rel=1e-6)


def test_boosting_ends_when_a_round_gains_too_little(spark, tables):
    out = run_folder(spark, "boosting-test")
    rows = sorted(delay_models.early_stopped_boosting(tables, out).collect())
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(b["validation_mse"] * 1.01 <= a["validation_mse"] for a, b in zip(rows, rows[1:]))
    mean = tables.train.filter("fold <> 0").agg(F.avg(config.REGRESSION_LABEL)).first()[0]
    assert rows[-1]["test_mse"] < tables.test.agg(F.avg((F.col(config.REGRESSION_LABEL) - mean) ** 2)).first()[0]
    kept = GBTRegressionModel.load(f"{out}/model")
    scored = kept.transform(tables.test).agg(F.avg((F.col(config.REGRESSION_LABEL) - F.col("prediction")) ** 2)).first()[0]
    assert kept.getNumTrees == len(rows) and scored == pytest.approx(rows[-1]["test_mse"])


@pytest.mark.parametrize("percent", [50, 90])
def test_ranges_have_the_width_of_held_out_errors(spark, tables, percent):
    got = delay_models.delay_forecast_ranges(tables, run_folder(spark, "ranges-test"), percent).collect()
    rows = [(r["row_id"], list(r["features"]), r[config.REGRESSION_LABEL], r["fold"], r["split"])
            for side in (tables.train, tables.test) for r in side.collect()]
    fitted = [r for r in rows if r[3] in (1, 2)]
    intercept, beta = closed_form_lr(np.array([r[1] for r in fitted]), np.array([r[2] for r in fitted], float), 0.1)

    def group(p: float) -> int:
        return 0 if p <= 0 else 19 if p >= 180 else int(p // 10) + 1

    held = defaultdict(list)
    for _, x, label, fold, _ in rows:
        if fold == 0:
            p = intercept + np.dot(x, beta)
            held[group(p)].append(abs(label - p))
            held["all"].append(abs(label - p))
    want = defaultdict(list)
    for row_id, x, _, _, split in rows:
        if split == "test":
            p = intercept + np.dot(x, beta)
            own = next(h for h in (held[group(p)], held["all"]) if -(-percent * (len(h) + 1) // 100) <= len(h))
            margin = sorted(own)[-(-percent * (len(own) + 1) // 100) - 1]
            want[row_id].append((p, p - margin, p + margin))
    assert len(got) == sum(map(len, want.values()))
    for r in got:
        assert (r["prediction"], r["lower"], r["upper"]) == pytest.approx(want[r["row_id"]][0], rel=1e-6, abs=1e-6)


def test_too_few_held_out_rows_give_no_range(spark, tables):
    few = experiment.ModelTables(tables.train.filter("fold <> 0").union(tables.train.filter("fold = 0").limit(3)), tables.test)
    with pytest.raises(ValueError, match="too few"):
        delay_models.delay_forecast_ranges(few, run_folder(spark, "ranges-test"))


def test_preflight_features_see_only_the_week_before(spark):
    # Made-up flights: (id, year, month, day, carrier, origin, delay). One date does not exist.
    flights = [(i, 2001, 1, 1 + i % 20, "AB"[i % 2], "XYZ"[i % 3], i * 7 % 50 - 10) for i in range(90)]
    flights += [(90, 2001, 2, 30, "A", "X", 500), (91, 2000, 12, 31, "A", "X", 99), (91, 2000, 12, 31, "A", "X", 99)]
    columns = "row_id long, Year int, Month int, DayofMonth int, UniqueCarrier string, Origin string, ArrDelay int"
    typed = spark.createDataFrame(flights, columns).withColumns(
        {c: (F.col("row_id") % (7 + i)).cast("int") for i, c in enumerate(delay_models.PREFLIGHT[:4])})
    real = [(*f, datetime.date(*f[1:4])) for f in flights if f[0] != 90]

    def past(flight: tuple, place: int) -> float:
        delays = [f[6] for f in real if f[place] == flight[place] and 1 <= (flight[7] - f[7]).days <= 7]
        return sum(delays) / len(delays) if delays else 0.0

    got = sorted((r["row_id"], r["origin_delay"], r["carrier_delay"]) for r in delay_models.preflight_features(typed).collect())
    assert np.allclose(got, sorted((f[0], past(f, 5), past(f, 4)) for f in real))
    forecast = delay_models.preflight_delay_forecast(typed, run_folder(spark, "preflight-test"))
    assert 0 < forecast.count() < len(real) and forecast.filter("prediction IS NULL").count() == 0


def test_a_refresh_keeps_the_better_model(spark, typed):
    key = {"path": F.lit("drop-1/2001.csv"), "line_no": F.col("row_id")}
    odd_year = typed.withColumn(config.TARGET, F.col(config.TARGET) + 1000).withColumns(key)  # nothing like the known flights
    out = run_folder(spark, "refresh-test")
    report = {(r["candidate"], r["metric"]): r for r in new_files.refresh_delay_model(typed, odd_year, out).collect()}
    assert report["refreshed", "rmse"]["value"] < report["current", "rmse"]["value"]
    assert {c for (c, _), r in report.items() if r["kept"]} == {"refreshed"} and len(report) == 6
    assert experiment.load_model(spark, f"{out}/model", "lr").numFeatures == len(config.FEATURE_COLUMNS)
    assert len(json.loads(spark.read.json(f"{out}/ranges").first()["ranges"])[0]) == len(config.FEATURE_COLUMNS)
    with pytest.raises(preparation.EmptyInputError):
        new_files.refresh_delay_model(typed.limit(0), odd_year, run_folder(spark, "refresh-test"))


def test_an_experiment_on_files_puts_equal_flights_on_one_side(spark, small, scratch):
    rows = read_table(spark, small, "ontime_rows").filter("Year IN ('2003', '2004')").select(*config.RAW_COLUMNS)
    for year in (2003, 2004):
        lines = rows.filter(F.col("Year") == str(year)).toPandas()
        for name in (f"{year}.csv", f"again/{year}.csv"):  # every flight twice, in files of different column order
            columns = config.RAW_COLUMNS if "/" in name else config.RAW_COLUMNS[::-1]
            path = Path(scratch, name)
            path.parent.mkdir(exist_ok=True)
            lines[list(columns)].to_csv(path, index=False)
    got = {r["metric"]: r["value"] for r in new_files.year_files_experiment(spark, scratch, run_folder(spark, "files-test")).collect()}
    flights = new_files.typed_files(spark, scratch).collect()
    assert len(flights) == 2 * cleaning.type_columns(cleaning.clean_table(rows), key=()).count()
    side = [int(hashlib.md5(("split:" + ",".join(map(str, r[1:]))).encode()).hexdigest()[:8], 16) % 10 < 7 for r in flights]
    x, y = (np.array([[r[c] for c in names] for r in flights], float) for names in (config.FEATURE_COLUMNS, [config.TARGET]))
    train, y = np.array(side), y[:, 0]
    intercept, beta = closed_form_lr(x[train], y[train], 0.1)
    assert got == pytest.approx(errors(y[~train], intercept + x[~train] @ beta), rel=1e-6)

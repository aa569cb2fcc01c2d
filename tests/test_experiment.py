"""Whole runs over small request logs built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import config
from tarmac.plans import experiment
from tarmac.session import run_folder
from tarmac.sources.tables import read_table

SCHEMA = ("request_id bigint, years_arg string, regressions_arg string, "
          "classifications_arg string, class_interval int, cross_validation boolean")


def _years(spark, folder):
    rows = read_table(spark, folder, "ontime_rows").groupBy("Year").count().orderBy(F.desc("count")).collect()
    return [r["Year"] for r in rows if r["Year"].isdigit()][:3]


def test_run_delay_experiment_reports_each_selected_model(spark, small):
    years = ",".join(_years(spark, small))
    reqs = spark.createDataFrame([(1, years, "lr", "nbc", 10, True), (2, "2012", "lr", None, None, True)], SCHEMA)
    rows, catalog = read_table(spark, small, "ontime_rows"), read_table(spark, small, "model_catalog")
    out = run_folder(spark, "experiment-test")
    got = {(r["model_key"], r["metric"]): r["value"]
           for r in experiment.run_delay_experiment(rows, reqs, catalog, 1, out).collect()}
    assert set(got) == {("lr", "rmse"), ("lr", "mse"), ("lr", "r2"),
                        ("nbc", "f1"), ("nbc", "accuracy"), ("nbc", "weightedPrecision")}
    assert got[("lr", "mse")] == pytest.approx(got[("lr", "rmse")] ** 2)
    assert 0.0 <= got[("nbc", "accuracy")] <= 1.0
    best = {r["model_key"]: r["point"] for r in spark.read.parquet(f"{out}/best_params").collect()}
    assert set(best) == {"lr", "nbc"}
    assert spark.read.parquet(f"{out}/preview").groupBy("model_key").count().agg(F.max("count")).first()[0] <= 20
    assert spark.read.parquet(f"{out}/profile/heatmap_cells").count() == 81
    with pytest.raises(ValueError, match="invalid"):
        experiment.run_delay_experiment(rows, reqs, catalog, 2, run_folder(spark, "experiment-test"))


def test_run_all_requests_shares_work_and_skips_invalid(spark, small):
    years = _years(spark, small)
    reqs = spark.createDataFrame([
        (1, years[0], "lr", "none", 10, False),
        (2, years[0], "lr", "none", 5, False),       # same regression fit as request 1
        (3, years[0], "none", "nbc", 5, False),
        (4, "abc", "lr", "none", 10, False),         # invalid years
        (5, years[0], "none", "none", 10, False),    # valid, selects nothing
    ], SCHEMA)
    rows, catalog = read_table(spark, small, "ontime_rows"), read_table(spark, small, "model_catalog")
    out = run_folder(spark, "batch-test")
    got = experiment.run_all_requests(rows, reqs, catalog, out).collect()
    by_request = {}
    for r in got:
        by_request.setdefault(r["request_id"], {})[(r["model_key"], r["metric"])] = r["value"]
    assert set(by_request) == {1, 2, 3}
    assert by_request[1] == by_request[2]
    assert set(by_request[3]) == {("nbc", "f1"), ("nbc", "accuracy"), ("nbc", "weightedPrecision")}
    assert spark.read.parquet(f"{out}/skipped").count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r["request_id"] for r in quarantined] == [4] and "years" in quarantined[0]["reason"]
    alone = experiment.run_delay_experiment(rows, reqs, catalog, 3, run_folder(spark, "batch-test"))
    assert {(r["model_key"], r["metric"]): r["value"] for r in alone.collect()} == pytest.approx(by_request[3])


def test_requests_without_enough_flights_are_recorded(spark, small):
    rows, catalog = read_table(spark, small, "ontime_rows"), read_table(spark, small, "model_catalog")
    year = _years(spark, small)[0]
    reqs = spark.createDataFrame([(1, year, "lr", "none", 10, False), (2, "1987", "lr", "none", 10, True)], SCHEMA)
    out = run_folder(spark, "batch-test")
    got = experiment.run_all_requests(rows.where(F.col("Year") == year), reqs, catalog, out)
    assert {r["request_id"] for r in got.collect()} == {1}
    assert [r["request_id"] for r in spark.read.parquet(f"{out}/skipped").collect()] == [2]


def test_an_error_in_a_fit_stops_the_batch(spark, small, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("executor lost")  # made up for the test

    monkeypatch.setattr(experiment.tuning, "tune", broken)
    reqs = spark.createDataFrame([(1, _years(spark, small)[0], "lr", "none", 10, False)], SCHEMA)
    with pytest.raises(RuntimeError, match="executor lost"):
        experiment.run_all_requests(read_table(spark, small, "ontime_rows"), reqs,
                                    read_table(spark, small, "model_catalog"), run_folder(spark, "batch-test"))


def test_trained_models_score_alike_after_loading(spark, small):
    rows, catalog = read_table(spark, small, "ontime_rows"), read_table(spark, small, "model_catalog")
    years = ",".join(_years(spark, small))
    reqs = spark.createDataFrame([(1, years, "lr,dtr", "nbc", 10, False)], SCHEMA)
    out = run_folder(spark, "train-test")
    report = {r["model_key"]: r for r in experiment.train_models(rows, reqs, catalog, 1, out).collect()}
    assert set(report) == {"lr", "dtr", "nbc"} and report["nbc"]["task"] == "classification"
    chosen = experiment.preparation.flights_for_years(rows, [int(y) for y in years.split(",")])
    tables = experiment.standard_tables(chosen, run_folder(spark, "train-test"))
    for key in report:
        fitted = experiment.models.build_estimator(key).fit(tables.train)
        loaded = experiment.load_model(spark, f"{out}/models/{key}", key)
        want, got = ({r["row_id"]: r["prediction"] for r in m.transform(tables.test).collect()} for m in (fitted, loaded))
        assert got == pytest.approx(want)


def test_tuning_keeps_grid_order_and_picks_the_best_point(spark, small):
    rows, catalog = read_table(spark, small, "ontime_rows"), read_table(spark, small, "model_catalog")
    tables = experiment.standard_tables(rows, run_folder(spark, "tuning-test"))
    grids = experiment.models.catalog_grids(catalog)
    for tuned in experiment.cross_validate_models(tables, ["lr", "dtr", "nbc"], grids):
        assert [r[2] for r in tuned.rows()] == [{k: float(v) for k, v in p.items()} for p in grids[tuned.key]]
        best = (max if tuned.key == "nbc" else min)(tuned.mean_metrics)
        assert tuned.best_point == tuned.mean_metrics.index(best)
        scored = experiment.predict_tuned([tuned], tables)
        assert scored.count() == tables.test.count() and scored.columns == ["model_key", "row_id", "prediction"]


def test_training_rows_for_many_passes_lie_in_even_partitions(spark, small, monkeypatch):
    monkeypatch.setattr(experiment, "PARTITION_ROWS", 40)
    rows = read_table(spark, small, "ontime_rows")
    usual = experiment.standard_tables(rows, run_folder(spark, "even-test"))
    even = experiment.standard_tables(rows, run_folder(spark, "even-test"), many_passes=True)
    sizes = [r["count"] for r in even.train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == usual.train.count() and max(sizes) < 3 * 40
    columns = ["row_id", "regressionLabel", "classLabel", "fold", "featureVector"]
    assert sorted(map(str, even.train.select(columns).collect())) == sorted(map(str, usual.train.select(columns).collect()))


def test_model_tables_are_written_once_with_the_columns_models_need(spark, small):
    out = run_folder(spark, "written-once-test")
    tables = experiment.standard_tables(read_table(spark, small, "ontime_rows"), out)
    columns = [config.ROW_ID, *config.FEATURE_COLUMNS, config.TARGET, "split", "fold"]
    assert spark.read.parquet(f"{out}/typed").columns == columns
    assert {f.rsplit("/", 2)[1] for t in (tables.train, tables.test) for f in t.inputFiles()} == {"typed"}


def test_large_tables_have_fewer_fits_at_once(spark, small, monkeypatch):
    assert experiment.fits_at_once(10_000, 12) >= 36 and experiment.fits_at_once(11_500_000, 12) == 2
    given, search = [], experiment.tuning.cross_validate
    monkeypatch.setattr(experiment.tuning, "cross_validate", lambda *args: given.append(args[3]) or search(*args))
    monkeypatch.setattr(experiment, "ROWS_PER_CORE", 1)
    tables = experiment.standard_tables(read_table(spark, small, "ontime_rows"), run_folder(spark, "few-fits-test"))
    grids = experiment.models.catalog_grids(read_table(spark, small, "model_catalog"))
    assert [t.key for t in experiment.cross_validate_models(tables, ["lr", "nbc"], grids)] == ["lr", "nbc"] and given == [2, 2]

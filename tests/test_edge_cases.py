"""Edge cases of features, profiles and metrics on small tables built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac import config
from tarmac.operators import cleaning, features, metrics, profiling
from tarmac.plans import preparation
from tarmac.sources.tables import read_table

PRED_SCHEMA = "prediction_id bigint, run_id bigint, model string, row_id bigint, label int, prediction double"


def _catalog(spark, small):
    return read_table(spark, small, "model_catalog")


def test_classification_metrics_example(spark, small):
    labels, preds = [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0]
    rows = [(i, 1, "dtc", i, l, float(p)) for i, (l, p) in enumerate(zip(labels, preds))]
    rows += [(0, 1, "dtc", 0, 0, 0.0), (99, 1, "dtc", 99, None, 1.0), (98, 1, "dtc", 98, 1, float("nan"))]
    df = spark.createDataFrame(rows, PRED_SCHEMA)
    got = metrics.classification_metrics(df, _catalog(spark, small)).collect()[0]
    assert got["f1"] == pytest.approx(0.452381, abs=1e-6)
    assert got["accuracy"] == pytest.approx(0.5)
    assert got["weightedPrecision"] == pytest.approx(0.416667, abs=1e-6)
    conf = metrics.confusion_counts(df, _catalog(spark, small))
    assert conf.agg(F.sum("n")).first()[0] == 6


def test_regression_metrics_example_and_constant_labels(spark, small):
    labels, preds = [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0]
    rows = [(i, 1, "lr", i, l, float(p)) for i, (l, p) in enumerate(zip(labels, preds))]
    rows += [(100 + i, 2, "lr", i, 5, float(i)) for i in range(3)]
    rows += [(200, 3, "unknown", 1, 1, 1.0)]
    got = {r["run_id"]: r for r in metrics.regression_metrics(
        spark.createDataFrame(rows, PRED_SCHEMA), _catalog(spark, small)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["rmse"] == pytest.approx(1.0) and got[1]["mse"] == pytest.approx(1.0)
    assert got[1]["r2"] == pytest.approx(-0.8)
    assert got[2]["r2"] is None


def test_preview_keeps_twenty_per_group_in_key_order(spark):
    rows = [(i, 7, "lr", 1000 - i, 1, 1.0) for i in range(50)] + [(i, 7, "lr", 1000 - i, 1, 1.0) for i in range(5)]
    got = metrics.preview_predictions(spark.createDataFrame(rows, PRED_SCHEMA)).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r["row_id"] for r in got] == sorted(1000 - i for i in range(50))[:20]


def test_vocabulary_ties_and_one_hot(spark):
    typed = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c")], "row_id bigint, UniqueCarrier string")
    vocab = features.category_vocabulary(typed, ("UniqueCarrier",))
    assert {r["value"]: r["code"] for r in vocab.collect()} == {"c": 0, "a": 1, "b": 2}
    indexed = features.index_categories(typed, vocab, ("UniqueCarrier",))
    sizes = features.vocabulary_sizes(vocab)
    hot = {r["row_id"]: (r["size"], r["position"])
           for r in features.one_hot_encode(indexed, sizes, ("UniqueCarrier",)).collect()}
    assert hot == {1: (3, 2), 2: (3, 1), 3: (3, 0), 4: (3, 0)}
    unseen = spark.createDataFrame([(5, "z"), (6, "a")], "row_id bigint, UniqueCarrier string")
    assert [r["row_id"] for r in features.index_categories(unseen, vocab, ("UniqueCarrier",)).collect()] == [6]
    coded = spark.createDataFrame([(1, 5.0)], "row_id bigint, UniqueCarrierIndex double")
    assert features.one_hot_encode(coded, sizes, ("UniqueCarrier",)).first()["position"] is None


def test_minmax_constant_feature_is_half(spark):
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0, 1.0]), (3, [5.0, 1.0])],
                               "row_id bigint, features array<double>")
    ranges = features.fit_feature_ranges(df, names=("a", "b"))
    got = {r["row_id"]: r["features"] for r in features.minmax_scale(df, ranges).collect()}
    assert got == {1: [0.0, 0.5], 2: [0.25, 0.5], 3: [1.0, 0.5]}


def test_correlation_with_constant_column(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 5)], "a int, b int")
    cells = {(r["col_a"], r["col_b"]): r["corr"]
             for r in profiling.correlation_cells(df.agg(*profiling.correlation_aggregates(("a", "b"))),
                                                  ("a", "b")).collect()}
    assert cells == {("a", "a"): 1.0, ("b", "b"): 1.0, ("a", "b"): None, ("b", "a"): None}


def test_heatmap_rounds_half_to_even(spark):
    corr = spark.createDataFrame([("Year", "Month", 0.125), ("Month", "Year", -0.135), ("Year", "Year", 1.0)],
                                 "col_a string, col_b string, corr double")
    got = {(r["row_pos"], r["col_pos"]): r["value"] for r in profiling.correlation_heatmap_cells(corr).collect()}
    assert got == {(0, 1): 0.12, (1, 0): -0.14, (0, 0): 1.0}


def test_scatter_bins_round_down(spark):
    df = spark.createDataFrame([(-1, 9), (-10, 10), (0, -11)], "ArrDelay int, DepDelay int")
    got = {(r["arr_bin"], r["dep_bin"]): r["n_flights"] for r in profiling.delay_scatter_density(df, 10).collect()}
    assert got == {(-1, 0): 1, (-1, 1): 1, (0, -2): 1}


def test_approx_quantiles_rank_bound(spark, small):
    typed = cleaning.type_flight_columns(read_table(spark, small, "ontime_rows")).cache()
    q = profiling.approx_feature_quantiles(typed).collect()
    data = {c: np.array([r[0] for r in typed.select(c).collect()], dtype=float) for c in config.FEATURE_COLUMNS}
    n = len(data["DepTime"])
    for r in q:
        x, k = data[r["feature"]], r["k"]
        assert r["value"] in set(x)
        assert np.sum(x <= r["value"]) >= (k / 32 - 0.001) * n
        assert np.sum(x >= r["value"]) >= (1 - k / 32 - 0.001) * n
    for c in config.FEATURE_COLUMNS:
        values = [r["value"] for r in sorted(q, key=lambda r: r["k"]) if r["feature"] == c]
        assert values == sorted(values) and len(values) == 31


def test_approx_cardinality_within_five_percent(spark, odd):
    typed = cleaning.type_flight_columns(read_table(spark, odd, "ontime_rows")).cache()
    got = {r["column_name"]: r["distinct_estimate"] for r in profiling.approx_category_cardinality(typed).collect()}
    for c in config.CATEGORICAL_COLUMNS:
        exact = typed.select(c).distinct().count()
        assert abs(got[c] - exact) <= 0.05 * exact


def test_loss_report_never_increases_and_names_the_emptying_step(spark, odd):
    rows = read_table(spark, odd, "ontime_rows")
    counts = [r["rows"] for r in cleaning.cleaning_loss_report(rows).orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True)
    cancelled_only = rows.where(F.col("Cancelled") == "1")
    with pytest.raises(preparation.EmptyInputError, match="not_cancelled"):
        preparation.prepare_training_table(cancelled_only)


def test_split_is_stable_and_about_seventy_percent(spark, small):
    prepared = preparation.prepare_training_table(read_table(spark, small, "ontime_rows"))
    split = features.train_test_split(prepared)
    again = features.train_test_split(prepared.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())
    share = split.where("split = 'train'").count() / split.count()
    assert 0.6 < share < 0.8
    assert split.where("split = 'test' AND fold IS NOT NULL").count() == 0

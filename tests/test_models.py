"""Models against closed forms computed independently with NumPy, plus the laws of the tree models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tarmac import config
from tarmac.plans import experiment, models
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small):
    work = experiment_folder(spark, "model-tests")
    return experiment.standard_tables(read_table(spark, small, "ontime_rows"), work)


def experiment_folder(spark, name):
    from tarmac.session import run_folder
    return run_folder(spark, name)


def _arrays(df, features="features", label=config.REGRESSION_LABEL, extra=()):
    rows = df.select(features, label, *extra).collect()
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    return x, y, [tuple(r[2 + i] for i in range(len(extra))) for r in rows]


def closed_form_lr(x, y, lam):
    """(R + λ/σy I) b = r on standardized data; β = b σy / σ; intercept from the means."""
    mu, sd = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    keep = sd > 0
    beta = np.zeros(x.shape[1])
    if sy > 0 and keep.any():
        z = (x[:, keep] - mu[keep]) / sd[keep]
        zy = (y - my) / sy
        r_mat = z.T @ z / len(y)
        r_vec = z.T @ zy / len(y)
        b = np.linalg.solve(r_mat + (lam / sy) * np.eye(keep.sum()), r_vec)
        beta[keep] = b * sy / sd[keep]
    return my - beta @ mu, beta


@pytest.mark.parametrize("lam", [0.0, 0.1])
def test_linear_regression_matches_closed_form(tables, lam):
    got = dict(experiment.linear_regression(tables.train, lam).collect())
    x, y, _ = _arrays(tables.train)
    intercept, beta = closed_form_lr(x, y, lam)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    for name, b in zip(config.FEATURE_COLUMNS, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def closed_form_nb(x, labels, alpha):
    classes = sorted(set(labels))
    n, k, d = len(labels), len(classes), x.shape[1]
    out = {}
    for c in classes:
        rows = x[np.array(labels) == c]
        s = rows.sum(0)
        out[c] = (np.log((len(rows) + alpha) / (n + alpha * k)), np.log((s + alpha) / (s.sum() + alpha * d)))
    return out


def test_naive_bayes_parameters_match_closed_form(tables):
    got = {r["classLabel"]: (r["log_prior"], r["log_theta"])
           for r in experiment.naive_bayes_parameters(tables.train, 0.8).collect()}
    x, labels, _ = _arrays(tables.train, label=config.CLASS_LABEL)
    want = closed_form_nb(x, labels.astype(int).tolist(), 0.8)
    assert set(got) == set(want)
    for c, (prior, theta) in want.items():
        assert got[c][0] == pytest.approx(prior, rel=1e-9)
        assert np.allclose(got[c][1], theta, rtol=1e-9)


def test_naive_bayes_predicts_class_values(spark):
    rows = [([1.0, 0.0], 0), ([0.9, 0.1], 0), ([0.0, 1.0], 5), ([0.1, 0.9], 5)]
    df = spark.createDataFrame(rows, "f array<double>, y int").select(
        array_to_vector("f").alias(models.CLAMPED_VECTOR),
        models.nominal_label("y", config.DEFAULT_CLASS_WIDTH))
    model = models.build_estimator("nbc").fit(df)
    assert sorted(r[0] for r in model.transform(df).select("prediction").distinct().collect()) == [0.0, 5.0]


def _rmse(a, b):
    return float(np.sqrt(np.mean((np.asarray(a) - np.asarray(b)) ** 2)))


@pytest.mark.parametrize("key", ["dtr", "rfr", "gbtr"])
def test_tree_regressors_beat_the_mean_and_repeat(tables, key):
    pred = experiment.predict_test(key, tables)
    got = {r[0]: r[1] for r in pred.collect()}
    test = {r[0]: r[1] for r in tables.test.select(config.ROW_ID, config.REGRESSION_LABEL).collect()}
    train_y = [r[0] for r in tables.train.select(config.REGRESSION_LABEL).collect()]
    ids = sorted(test)
    baseline = _rmse([np.mean(train_y)] * len(ids), [test[i] for i in ids])
    assert _rmse([got[i] for i in ids], [test[i] for i in ids]) < baseline
    assert min(train_y) <= min(got.values()) and max(got.values()) <= max(train_y) or key == "gbtr"
    again = {r[0]: r[1] for r in experiment.predict_test(key, tables).collect()}
    assert again == got
    if key == "dtr":
        assert len(set(got.values())) <= 32


@pytest.mark.parametrize("key", ["mlr", "dtc", "rfc", "nbc"])
def test_classifiers_predict_training_classes(tables, key):
    pred = {r[0]: r[1] for r in experiment.predict_test(key, tables).collect()}
    train_classes = {r[0] for r in tables.train.select(config.CLASS_LABEL).distinct().collect()}
    assert {int(p) for p in pred.values()} <= train_classes
    assert all(float(p).is_integer() for p in pred.values())
    if key != "nbc":
        test = {r[0]: r[1] for r in tables.test.select(config.ROW_ID, config.CLASS_LABEL).collect()}
        counts = {}
        for r in tables.train.select(config.CLASS_LABEL).collect():
            counts[r[0]] = counts.get(r[0], 0) + 1
        majority = max(counts, key=counts.get)
        acc = np.mean([pred[i] == test[i] for i in test])
        base = np.mean([majority == test[i] for i in test])
        assert acc >= base


def weighted_f1(labels, preds):
    labels, preds = np.asarray(labels), np.asarray(preds)
    total = 0.0
    for c in np.unique(labels):
        tp = np.sum((labels == c) & (preds == c))
        p = tp / np.sum(preds == c) if np.sum(preds == c) else 0.0
        r = tp / np.sum(labels == c)
        total += np.mean(labels == c) * (2 * p * r / (p + r) if p + r else 0.0)
    return total


def test_grid_points_first_parameter_slowest():
    grid = [{"param": "maxDepth", "candidates": [3.0, 5.0]}, {"param": "maxBins", "candidates": [8.0, 16.0]}]
    assert models.grid_points(grid) == [
        {"maxDepth": 3.0, "maxBins": 8.0}, {"maxDepth": 3.0, "maxBins": 16.0},
        {"maxDepth": 5.0, "maxBins": 8.0}, {"maxDepth": 5.0, "maxBins": 16.0}]


def test_tree_grid_binds_to_its_own_estimator():
    est, maps = models.param_maps("rfr", [{"maxDepth": 3.0, "maxBins": 8.0}])
    assert all(p.parent == est.uid for p in maps[0])

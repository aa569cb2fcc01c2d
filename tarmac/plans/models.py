"""The eight delay models as Spark ML estimators, with their tuning grids.

Regressors predict arrival delay in minutes from the scaled feature vector; classifiers
predict the delay class. Every estimator is built fresh with its own grid, fixed seeds and
Spark's distributed solvers. Classifiers see the label as a nominal attribute with one value
per possible class, so trees accept every class a width allows and predictions are class
values, never positions.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import config

VECTOR = "featureVector"
CLAMPED_VECTOR = "clampedVector"
CLASS_TARGET = "classTarget"


def num_classes(width: int) -> int:
    """Number of delay classes a width allows: 0, then 1 .. 180 div width + 1."""
    return config.DELAY_CAP // width + 2


def nominal_label(c: str, width: int) -> Column:
    """The class label as a double carrying nominal metadata with one value per class."""
    n = num_classes(width)
    meta = {"ml_attr": {"type": "nominal", "name": CLASS_TARGET, "num_vals": n}}
    return F.col(c).cast("double").alias(CLASS_TARGET, metadata=meta)


def model_inputs(prepared: DataFrame, width: int, features: str = "features",
                 clamped: str | None = None) -> DataFrame:
    """Add the ML vector columns and the nominal class target to a prepared table."""
    cols = [F.col("*"), array_to_vector(features).alias(VECTOR), nominal_label(config.CLASS_LABEL, width)]
    if clamped:
        cols.append(array_to_vector(clamped).alias(CLAMPED_VECTOR))
    return prepared.select(*cols)


# --- naive Bayes reporting class values -----------------------------------------------------

class ClassValueNaiveBayes(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                           DefaultParamsReadable, DefaultParamsWritable):
    """Multinomial naive Bayes whose predictions are the training classes' own values.

    Spark's naive Bayes numbers the classes it saw 0..K-1, so a training set with classes
    {0, 5} would predict 1 for class 5. This wrapper indexes the observed classes (at most
    one per delay class, so a bounded list) before fitting and maps predictions back.
    """

    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing, > 0",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", smoothing: float = 1.0):
        super().__init__()
        self._setDefault(smoothing=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ClassValueNaiveBayesModel":
        label = self.getLabelCol()
        classes = sorted(r[0] for r in dataset.select(F.col(label).cast("double"))
                         .distinct().collect())
        values = F.array(*[F.lit(float(v)) for v in classes])
        indexed = dataset.withColumn("__class_index",
                                     (F.array_position(values, F.col(label).cast("double")) - 1)
                                     .cast("double"))
        nb = NaiveBayes(featuresCol=self.getFeaturesCol(), labelCol="__class_index",
                        predictionCol="__class_position", smoothing=self.getOrDefault(self.smoothing),
                        modelType="multinomial")
        fitted = nb.fit(indexed)
        model = ClassValueNaiveBayesModel(fitted, classes)
        return self._copyValues(model)


class ClassValueNaiveBayesModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    def __init__(self, inner=None, classes: list[float] | None = None):
        super().__init__()
        self.inner = inner
        self.classes = classes or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = F.array(*[F.lit(float(v)) for v in self.classes])
        scored = self.inner.transform(dataset)
        return scored.withColumn(
            self.getPredictionCol(),
            F.element_at(values, F.col("__class_position").cast("int") + 1)).drop(
            "__class_position", "rawPrediction", "probability")

    @property
    def pi(self):
        return self.inner.pi

    @property
    def theta(self):
        return self.inner.theta


# --- the catalogue of estimators ------------------------------------------------------------

@dataclass(frozen=True)
class ModelSpec:
    key: str
    task: str

    @property
    def label(self) -> str:
        return config.REGRESSION_LABEL if self.task == "regression" else CLASS_TARGET

    @property
    def features(self) -> str:
        return CLAMPED_VECTOR if self.key == "nbc" else VECTOR


TREE_DEFAULTS = {"maxDepth": 5, "maxBins": 32}


def build_estimator(key: str, overrides: dict[str, float] | None = None):
    """A fresh estimator for ``key`` with the workload's settings, then ``overrides`` applied."""
    spec = spec_for(key)
    common = {"featuresCol": spec.features, "labelCol": spec.label, "predictionCol": "prediction"}
    if key == "lr":
        est = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal",
                               standardization=True, **common)
    elif key == "dtr":
        est = DecisionTreeRegressor(seed=config.SEED, **TREE_DEFAULTS, **common)
    elif key == "rfr":
        est = RandomForestRegressor(numTrees=20, seed=config.SEED, **TREE_DEFAULTS, **common)
    elif key == "gbtr":
        est = GBTRegressor(maxIter=20, stepSize=0.1, lossType="squared", seed=config.SEED,
                           **TREE_DEFAULTS, **common)
    elif key == "mlr":
        est = LogisticRegression(family="multinomial", maxIter=100, regParam=0.0, **common)
    elif key == "dtc":
        est = DecisionTreeClassifier(impurity="gini", seed=config.SEED, **TREE_DEFAULTS, **common)
    elif key == "rfc":
        est = RandomForestClassifier(numTrees=20, impurity="gini", seed=config.SEED,
                                     **TREE_DEFAULTS, **common)
    elif key == "nbc":
        est = ClassValueNaiveBayes(smoothing=1.0, **common)
    else:
        raise ValueError(f"unknown model key {key!r}")
    for name, value in (overrides or {}).items():
        param = est.getParam(name)
        est.set(param, int(value) if name in ("maxDepth", "maxBins", "maxIter", "numTrees") else value)
    return est


def spec_for(key: str) -> ModelSpec:
    if key in config.REGRESSION_MODELS:
        return ModelSpec(key, "regression")
    if key in config.CLASSIFICATION_MODELS:
        return ModelSpec(key, "classification")
    raise ValueError(f"unknown model key {key!r}")


def grid_points(grid: list) -> list[dict[str, float]]:
    """Grid points from catalog entries [(param, candidates)], first parameter varying slowest."""
    names = [g["param"] for g in grid]
    values = [list(g["candidates"]) for g in grid]
    return [dict(zip(names, combo)) for combo in itertools.product(*values)]


def catalog_grids(catalog: DataFrame) -> dict[str, list[dict[str, float]]]:
    """Grid points of every model in the catalog (eight rows, read once)."""
    return {r["model_key"]: grid_points(r["grid"] or [])
            for r in catalog.select("model_key", "grid").collect()}


def param_maps(key: str, points: list[dict[str, float]]):
    """Spark ML param maps of one model's grid, bound to that model's own estimator."""
    est = build_estimator(key)
    maps = []
    for point in points:
        m = {}
        for name, value in point.items():
            m[est.getParam(name)] = (int(value) if name in ("maxDepth", "maxBins") else float(value))
        maps.append(m)
    return est, maps


def linear_terms(model) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted linear regression: intercept, then each feature."""
    return ([("intercept", float(model.intercept))]
            + [(n, float(c)) for n, c in zip(config.FEATURE_COLUMNS, model.coefficients.toArray())])

"""Model quality over logged predictions: regression errors, confusion counts and F1.

Logged score records may be delivered twice; a record counts once per ``prediction_id``.
The plan is: drop copies (a shuffle on ``prediction_id``, which spreads evenly however big
one run is), then one partial-then-final aggregate per (run, model) — or per (run, model,
label, prediction) for classifiers, whose result is bounded by runs × models × classes².
All six metrics of a task come out of that one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import config

GROUP = ("run_id", "model")


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def catalog_keys(catalog: DataFrame, task: str) -> list[str]:
    """Model keys of one task in the catalog (a fixed, eight-row table)."""
    return [r["model_key"] for r in
            catalog.where(F.col("task") == task).select("model_key").collect()]


def distinct_scores(predictions: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Score records with a usable label and prediction, each ``prediction_id`` once."""
    scored = predictions.select("prediction_id", *GROUP, "label", "prediction")
    if models is not None:
        scored = scored.where(F.col("model").isin(models))
    return (scored.where(_usable("label") & _usable("prediction"))
            .dropDuplicates(["prediction_id"]))


# --- regression ------------------------------------------------------------------------

def regression_sums(scores: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Per group: rows, sum of squared errors and the label's population variance."""
    err = F.col("prediction") - F.col("label").cast("double")
    return scores.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(F.col("label").cast("double")).alias("label_var"))


def regression_metric_columns(n: Column, sse: Column, label_var: Column) -> dict[str, Column]:
    mse = sse / n
    return {
        "rmse": F.sqrt(mse),
        "mse": mse,
        # 1 - SSE / SST with SST = n · var_pop(label); undefined when every label is equal.
        "r2": F.when(label_var > 0, F.lit(1.0) - mse / label_var),
    }


def regression_metrics(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """run_id, model and rmse, mse, r2 for every regression group (one aggregate)."""
    sums = regression_sums(distinct_scores(predictions, catalog_keys(catalog, "regression")))
    cols = regression_metric_columns(F.col("n"), F.col("sse"), F.col("label_var"))
    return sums.select(*GROUP, *[v.alias(k) for k, v in cols.items()])


# --- classification ----------------------------------------------------------------------

def confusion_counts(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """run_id, model, label, prediction and n: the confusion table of every classifier group."""
    scores = distinct_scores(predictions, catalog_keys(catalog, "classification"))
    return confusion_from_scores(scores)


def confusion_from_scores(scores: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    return scores.groupBy(*group, F.col("label").cast("int").alias("label"),
                          F.col("prediction").cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def classification_metrics_from_confusion(confusion: DataFrame,
                                          group: tuple[str, ...] = GROUP) -> DataFrame:
    """f1, accuracy and weightedPrecision per group from its confusion counts.

    For each label value c: w = its share of rows, P = correct / predicted c (0 when c is
    never predicted), R = correct / rows of c; f1 = Σ w·2PR/(P+R), weightedPrecision = Σ w·P.
    Predicted values that are no label only lower precision. Works on the small confusion
    table, not on the score records.
    """
    conf = confusion.select(*group, "label", "prediction", "n",
                            (F.col("label").cast("double") == F.col("prediction")).alias("hit"))
    per_label = conf.groupBy(*group, F.col("label").cast("double").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("tp"))
    per_pred = conf.groupBy(*group, F.col("prediction").alias("c")).agg(
        F.sum("n").alias("predicted"))
    per_class = per_label.join(per_pred, on=[*group, "c"], how="left")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per_class.groupBy(*group).agg(
        (F.sum(F.col("support") * f1) / F.sum("support")).alias("f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * precision) / F.sum("support")).alias("weightedPrecision"))


def classification_metrics(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """run_id, model and f1, accuracy, weightedPrecision for every classifier group."""
    return classification_metrics_from_confusion(confusion_counts(predictions, catalog))


# --- the report ----------------------------------------------------------------------------

def long_metrics(wide: DataFrame, names: tuple[str, ...],
                 group: tuple[str, ...] = GROUP) -> DataFrame:
    """Unpivot metric columns into (…group, metric, value) rows."""
    return wide.unpivot(list(group), list(names), "metric", "value")


def evaluate_models(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every metric of every run and model: rmse/mse/r2 or f1/accuracy/weightedPrecision."""
    reg = long_metrics(regression_metrics(predictions, catalog), config.REGRESSION_METRICS)
    cls = long_metrics(classification_metrics(predictions, catalog),
                       config.CLASSIFICATION_METRICS)
    return reg.unionByName(cls).select(*GROUP, "metric", F.col("value").cast("double"))


SEGMENTS = ("UniqueCarrier", "Origin", "Dest")


def prediction_errors_by_segment(predictions: DataFrame, flights: DataFrame, catalog: DataFrame) -> DataFrame:
    """Error of each regression model by carrier and airport of the scored flights, over all runs.

    Copies of records and of flights count once. A score whose flight, or whose flight's field, is
    missing has the segment value NULL.
    """
    scores = predictions.where(F.col("model").isin(catalog_keys(catalog, "regression"))
                               & _usable("label") & _usable("prediction")).select(
        "prediction_id", "model", "row_id", (F.col("prediction") - F.col("label").cast("double")).alias("error")
    ).dropDuplicates(["prediction_id"])
    cells = F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).alias("value")) for c in SEGMENTS])
    return scores.join(flights.select("row_id", *SEGMENTS).dropDuplicates(["row_id"]), "row_id", "left").select(
        "model", "error", F.inline(cells)).groupBy("model", "segment", "value").agg(
        F.count("*").alias("n_scores"), F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def preview_predictions(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records of each run and model, ordered by row_id then prediction_id.

    Copies share their rank, so the ranks are limited first and copies removed from the few rows
    that are left. Spark limits ranks in each task before the shuffle, so even a run holding a
    third of all records sends only its first ones onward.
    """
    records = predictions.select("run_id", "model", "row_id", "prediction_id", "label", "prediction")
    order = Window.partitionBy(*GROUP).orderBy("row_id", "prediction_id")
    first = records.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n)
    return first.dropDuplicates(["prediction_id"]).select(
        *GROUP, F.col("rank").cast("int"), "row_id", "prediction_id",
        F.col("label").cast("int"), F.col("prediction").cast("double"))


# Reference SQL (DuckDB).
_DEDUP = """
scores AS (
  SELECT DISTINCT prediction_id, run_id, model, label, prediction FROM delay_predictions
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
    AND model IN (SELECT model_key FROM model_catalog WHERE task = '{task}'))"""
_REG = ("WITH " + _DEDUP.format(task="regression") + """,
sums AS (SELECT run_id, model, count(*) AS n, sum((prediction - label) * (prediction - label)) AS sse,
  var_pop(CAST(label AS DOUBLE)) AS lv FROM scores GROUP BY run_id, model)""")
METRIC_RMSE_SQL = _REG + " SELECT run_id, model, sqrt(sse / n) AS rmse FROM sums"
METRIC_MSE_SQL = _REG + " SELECT run_id, model, sse / n AS mse FROM sums"
METRIC_R2_SQL = _REG + " SELECT run_id, model, CASE WHEN lv > 0 THEN 1 - (sse / n) / lv END AS r2 FROM sums"
_CLS = ("WITH " + _DEDUP.format(task="classification") + """,
conf AS (SELECT run_id, model, CAST(label AS INTEGER) AS label, prediction, count(*) AS n
  FROM scores GROUP BY ALL),
pl AS (SELECT run_id, model, CAST(label AS DOUBLE) AS c, sum(n) AS support,
  sum(CASE WHEN CAST(label AS DOUBLE) = prediction THEN n ELSE 0 END) AS tp FROM conf GROUP BY ALL),
pp AS (SELECT run_id, model, prediction AS c, sum(n) AS predicted FROM conf GROUP BY ALL),
pc AS (SELECT pl.*, CASE WHEN pp.predicted > 0 THEN tp / pp.predicted ELSE 0 END AS p,
  tp / support AS r FROM pl LEFT JOIN pp USING (run_id, model, c)),
m AS (SELECT run_id, model,
  sum(support * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) / sum(support) AS f1,
  sum(tp) / sum(support) AS accuracy, sum(support * p) / sum(support) AS weightedPrecision
  FROM pc GROUP BY run_id, model)""")
METRIC_F1_SQL = _CLS + " SELECT run_id, model, f1 FROM m"
METRIC_ACCURACY_SQL = _CLS + " SELECT run_id, model, accuracy FROM m"
METRIC_WEIGHTED_PRECISION_SQL = _CLS + " SELECT run_id, model, weightedPrecision FROM m"
CONFUSION_COUNTS_SQL = _CLS + " SELECT run_id, model, label, prediction, n FROM conf"
EVALUATE_MODELS_SQL = f"""
SELECT * FROM ({_REG} SELECT run_id, model, 'rmse' AS metric, sqrt(sse / n) AS value FROM sums
  UNION ALL SELECT run_id, model, 'mse', sse / n FROM sums
  UNION ALL SELECT run_id, model, 'r2', CASE WHEN lv > 0 THEN 1 - (sse / n) / lv END FROM sums)
UNION ALL
SELECT * FROM ({_CLS} SELECT run_id, model, 'f1' AS metric, f1 AS value FROM m
  UNION ALL SELECT run_id, model, 'accuracy', accuracy FROM m
  UNION ALL SELECT run_id, model, 'weightedPrecision', weightedPrecision FROM m)
"""
PREVIEW_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT prediction_id, run_id, model, row_id, label, prediction FROM delay_predictions),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY row_id, prediction_id) AS rank FROM d)
SELECT run_id, model, CAST(rank AS INTEGER) AS rank, row_id, prediction_id, label, prediction
FROM r WHERE rank <= 20
"""
PREDICTION_ERRORS_BY_SEGMENT_SQL = (
    "WITH scores AS (SELECT DISTINCT prediction_id, model, row_id, prediction - label AS error "
    "FROM delay_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction) "
    "AND model IN (SELECT model_key FROM model_catalog WHERE task = 'regression')), "
    "flights AS (SELECT DISTINCT row_id, UniqueCarrier, Origin, Dest FROM ontime_rows) "
    + " UNION ALL ".join(
        f"SELECT model, '{c}' AS segment, {c} AS value, count(*) AS n_scores, avg(error) AS mean_error, "
        f"sqrt(avg(error * error)) AS rmse FROM scores LEFT JOIN flights USING (row_id) GROUP BY model, {c}"
        for c in SEGMENTS))

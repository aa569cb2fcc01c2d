"""Questions about the delay models: what more features gain, when boosting is done, how wide a forecast must be."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import config
from tarmac.operators import features
from tarmac.plans import experiment, models, tuning
from tarmac.session import write_and_read

PENALTY = {"regParam": 0.1}


# --- encoded categories ---------------------------------------------------------------------------

def encoded_features(typed: DataFrame) -> DataFrame:
    """Split flights with two feature vectors: ``numeric``, the seven scaled features, and ``encoded``, the same
    followed by a sparse one-hot vector of each category.

    Every value of ``typed`` has its own position. Only positions are stored, so a row's size does not grow with
    the number of values.
    """
    ranges = features.fit_feature_ranges(features.assemble_features(typed))
    rows = typed.select(config.ROW_ID, *config.CATEGORICAL_COLUMNS, *features.split_columns(),
                        F.col(config.TARGET).alias(config.REGRESSION_LABEL),
                        array_to_vector(ranges.scale(features.feature_array())).alias("numeric"))
    keep = (config.ROW_ID, "split", config.REGRESSION_LABEL, "numeric")
    codes = [f"{c}Index" for c in config.CATEGORICAL_COLUMNS]
    coded = features.index_categories(rows, features.category_vocabulary(typed), keep=keep)
    places = [f"{c}Place" for c in config.CATEGORICAL_COLUMNS]
    encoder = OneHotEncoder(inputCols=codes, outputCols=places, dropLast=False).fit(coded)
    joined = VectorAssembler(inputCols=["numeric", *places], outputCol="encoded").transform(encoder.transform(coded))
    return joined.select(*keep, "encoded")


def encoded_feature_gain(typed: DataFrame, out_dir: str) -> DataFrame:
    """(feature_set, metric, value): a linear delay model's errors with and without the encoded categories.

    Thousands of columns are too many for the normal equations, whose matrix grows with their square. That fit
    goes down the gradient instead, until further steps change nothing.
    """
    rows = experiment.evenly(write_and_read(encoded_features(typed), f"{out_dir}/encoded")).cache()
    parts = []
    for name, settings in (("numeric", {"solver": "normal"}), ("encoded", {"solver": "l-bfgs", "maxIter": 2000, "tol": 1e-12})):
        estimator = models.build_estimator("lr", PENALTY).setParams(featuresCol=name, **settings)
        scored = tuning.score(estimator.fit(rows.filter("split = 'train'")), "lr", rows.filter("split = 'test'"))
        parts.append(scored.withColumn("feature_set", F.lit(name)))
    result = write_and_read(experiment.evaluate_scores(parts[0].unionByName(parts[1]), ("feature_set", "model_key")), f"{out_dir}/gain")
    rows.unpersist()
    return result.select("feature_set", "metric", "value")


# --- boosting that ends by itself -------------------------------------------------------------------

def early_stopped_boosting(tables: experiment.ModelTables, out_dir: str, max_rounds: int = 100) -> DataFrame:
    """(round, validation_mse, test_mse) of every kept round of boosting; the model is saved in ``out_dir/model``.

    Trees are fitted on folds 1 and 2. Boosting ends before the first round that lowers the mean squared error over
    fold 0 by less than a hundredth of its new value.
    """
    train = tables.train.withColumn("held_back", F.col("fold") == 0).cache()
    boosting: GBTRegressor = models.build_estimator("gbtr", {"maxIter": max_rounds})
    model = boosting.setValidationIndicatorCol("held_back").setParams(validationTol=0.01).fit(train)
    model.write().save(f"{out_dir}/model")
    errors = [model.evaluateEachIteration(rows, "squared") for rows in (train.filter("held_back"), tables.test)]
    train.unpersist()
    return tables.test.sparkSession.createDataFrame(
        [(i, float(v), float(t)) for i, (v, t) in enumerate(zip(*errors), 1)], "round int, validation_mse double, test_mse double")


# --- ranges ------------------------------------------------------------------------------------------

def _group(prediction: Column) -> Column:
    """Forecasts of like size: those of no delay, then one group for every ten minutes up to three hours."""
    return F.when(prediction <= 0, 0).when(prediction >= config.DELAY_CAP, 19).otherwise(F.floor(prediction / 10) + 1).cast("int")


def _margins(errors: DataFrame, percent: int, out_dir: str) -> DataFrame:
    """The error at the rank that covers ``percent`` of new cases, per ``part``; a part with too few rows has none.

    Errors are sorted over ranges. Counts by range tell which row of which range has the rank, so no task ranks
    a whole part.
    """
    placed = write_and_read(errors.repartitionByRange("part", "error").sortWithinPartitions("part", "error").select(
        "part", "error", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), out_dir)
    ranges = placed.groupBy("part", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("part")
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.ceil(F.lit(percent) * (F.sum("n").over(whole) + 1) / 100)
    found = ranges.select("part", (F.col("first") + rank - before - 1).alias("place"),
                          ((rank > before) & (rank <= before + F.col("n"))).alias("here")).filter("here")
    return placed.join(found, ["part", "place"]).select("part", F.col("error").alias("margin"))


def delay_forecast_ranges(tables: experiment.ModelTables, out_dir: str, percent: int = 90) -> DataFrame:
    """(row_id, prediction, lower, upper): a range for every test flight that holds its delay in ``percent`` of 100 cases.

    A linear model learns from folds 1 and 2. Its errors on fold 0, which it has not seen, set the width of the
    range, by groups of forecasts of like size (split conformal prediction). A group that fold 0 holds too seldom
    takes the width of all its rows.
    """
    if not 0 < percent < 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent!r}")
    model = models.build_estimator("lr", PENALTY).fit(tables.train.filter("fold <> 0"))
    held = model.transform(tables.train.filter("fold = 0")).select(
        _group(F.col("prediction")).alias("part"), F.abs(F.col(config.REGRESSION_LABEL) - F.col("prediction")).alias("error"))
    held = write_and_read(held, f"{out_dir}/errors")
    # At most one margin a group, and one for all.
    by_group = {r["part"]: r["margin"] for r in _margins(held, percent, f"{out_dir}/by_group").collect()}
    overall = _margins(held.withColumn("part", F.lit(-1)), percent, f"{out_dir}/overall").first()
    if overall is None and len(by_group) < 20:
        raise ValueError("fold 0 holds too few rows to cover this share of cases")
    margins = F.array(*[F.lit(by_group[g] if g in by_group else overall["margin"]) for g in range(20)])
    forecast = model.transform(tables.test).select(config.ROW_ID, "prediction")
    margin = F.get(margins, _group(F.col("prediction")))
    return forecast.select(config.ROW_ID, "prediction", (F.col("prediction") - margin).alias("lower"),
                           (F.col("prediction") + margin).alias("upper"))


# --- forecasts before departure ------------------------------------------------------------------------

PREFLIGHT = ("CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance", "origin_delay", "carrier_delay")


def _past_week(flights: DataFrame, column: str, name: str) -> DataFrame:
    """Mean arrival delay of the seven days before each day, per value of ``column`` (0 without any)."""
    days = flights.groupBy(column, "day").agg(F.sum(config.TARGET).alias("delay"), F.count("*").alias("n"))
    week = Window.partitionBy(column).orderBy("day").rangeBetween(-7, -1)
    return days.select(column, "day", F.coalesce(F.sum("delay").over(week) / F.sum("n").over(week), F.lit(0.0)).alias(name))


def preflight_features(typed: DataFrame) -> DataFrame:
    """Flights of real dates with what is known before they leave: the schedule, and the past week's mean delay at
    their origin and of their carrier. Flights are summed by day first, so a hub costs as much as any airport."""
    date = F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth").try_cast("date")
    flights = typed.filter("Year BETWEEN 1 AND 9999").withColumn("day", F.unix_date(date)).filter("day IS NOT NULL")
    return flights.join(_past_week(flights, "Origin", "origin_delay"), ["Origin", "day"]).join(
        _past_week(flights, "UniqueCarrier", "carrier_delay"), ["UniqueCarrier", "day"]).select(
        config.ROW_ID, *PREFLIGHT, F.col(config.TARGET).alias(config.REGRESSION_LABEL), *features.split_columns())


def preflight_delay_forecast(typed: DataFrame, out_dir: str) -> DataFrame:
    """(row_id, origin_delay, carrier_delay, prediction) of each test flight, by a linear model of ``PREFLIGHT``."""
    rows = write_and_read(preflight_features(typed), f"{out_dir}/preflight").withColumn(
        models.VECTOR, array_to_vector(features.feature_array(PREFLIGHT)))
    model = models.build_estimator("lr", PENALTY).fit(rows.filter("split = 'train'"))
    return model.transform(rows.filter("split = 'test'")).select(config.ROW_ID, "origin_delay", "carrier_delay", "prediction")

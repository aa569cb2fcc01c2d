"""Runs that start from yearly CSV files: an experiment on a folder of them, and a model refreshed by new ones."""

from __future__ import annotations

import json

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import hash_bucket
from tarmac.operators import cleaning, features
from tarmac.plans import experiment, models, preparation, tuning
from tarmac.session import write_and_read
from tarmac.sources.csv_files import read_year_files

# Small files leave least squares without a single solution; a light penalty picks one.
SETTINGS = {"lr": {"regParam": 0.1}}
TYPED = tuple(c for c in config.typed_columns() if c != config.ROW_ID)


def _split(key: Column) -> Column:
    return F.when(hash_bucket(config.SPLIT_SALT, key, 10) < config.TRAIN_TENTHS, "train").otherwise("test")


def typed_files(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    """Typed flights of the yearly files in ``folder``. Files carry no record key, so ``row_id`` is a hash of the flight."""
    typed = cleaning.type_columns(cleaning.clean_table(read_year_files(spark, folder, years)), key=())
    return typed.select(F.xxhash64(*TYPED).alias(config.ROW_ID), *TYPED)


def year_files_experiment(spark: SparkSession, folder: str, out_dir: str, years: list[int] | None = None,
                          keys: tuple[str, ...] = ("lr",)) -> DataFrame:
    """(model_key, metric, value): the models fitted and tried on the yearly files in ``folder`` (default 1987-2008).

    Whether a flight trains or tests depends on its typed values alone, so equal flights are on the same side,
    whatever file they are in. Every header must name exactly the 29 columns.
    """
    content = F.concat_ws(",", *[F.col(c).cast("string") for c in TYPED])
    assembled = write_and_read(typed_files(spark, folder, years).select(
        config.ROW_ID, features.feature_array().alias("featuresB4Scale"), F.col(config.TARGET).alias(config.REGRESSION_LABEL),
        _split(content).alias("split")), f"{out_dir}/assembled")
    sides = {r["split"] for r in assembled.select("split").distinct().collect()}
    if len(sides) < 2:
        raise preparation.EmptyInputError(f"the files in {folder} leave no flight to {'test' if 'train' in sides else 'train'} with")
    inputs = experiment.unit_inputs(experiment.scale_in_place(assembled), config.DEFAULT_CLASS_WIDTH).cache()
    for key in keys:
        model = models.build_estimator(key, SETTINGS.get(key)).fit(inputs.filter("split = 'train'"))
        tuning.score(model, key, inputs.filter("split = 'test'")).write.parquet(f"{out_dir}/scores/{key}")
    inputs.unpersist()
    scores = spark.read.parquet(*[f"{out_dir}/scores/{key}" for key in keys])
    return write_and_read(experiment.evaluate_scores(scores), f"{out_dir}/evaluation")


def refresh_delay_model(known: DataFrame, landed: DataFrame, out_dir: str) -> DataFrame:
    """(candidate, metric, value, kept): is the linear delay model better with the flights that have landed since?

    ``known`` are typed flights, ``landed`` those of new files with their ``path`` and ``line_no``, whose hash puts
    seven tenths of them with the known ones for the ``refreshed`` model. Both models predict the rest. The one
    with the lower error, or the ``current`` one on a tie, is saved in ``out_dir/model`` with the feature ranges it
    was scaled by in ``out_dir/ranges``.
    """
    spark, label = known.sparkSession, F.col(config.TARGET).alias(config.REGRESSION_LABEL)
    vector = features.feature_array().alias("features")
    side = _split(F.concat_ws(":", "path", F.col("line_no").cast("string"))).alias("split")
    new = landed.select(F.monotonically_increasing_id().alias(config.ROW_ID), side, vector, label)
    rows = write_and_read(known.select(config.ROW_ID, F.lit("known").alias("split"), vector, label).unionByName(new),
                          f"{out_dir}/rows").cache()
    if not {"known", "test"} <= {r["split"] for r in rows.select("split").distinct().collect()}:
        raise preparation.EmptyInputError("a refresh needs known flights and new ones to test with")
    fits, parts = {}, []
    for name, sides in (("current", ["known"]), ("refreshed", ["known", "train"])):
        chosen = rows.filter(F.col("split").isin(sides))
        ranges = features.fit_feature_ranges(chosen)
        inputs = [array_to_vector(ranges.scale("features")).alias(models.VECTOR), config.REGRESSION_LABEL, config.ROW_ID]
        model = models.build_estimator("lr", SETTINGS["lr"]).fit(chosen.select(*inputs))
        fits[name] = model, ranges
        parts.append(tuning.score(model, "lr", rows.filter("split = 'test'").select(*inputs)).withColumn("candidate", F.lit(name)))
    report = write_and_read(experiment.evaluate_scores(parts[0].unionByName(parts[1]), ("candidate", "model_key")), f"{out_dir}/report")
    rows.unpersist()
    rmse = {r["candidate"]: r["value"] for r in report.filter("metric = 'rmse'").collect()}
    kept = "refreshed" if rmse["refreshed"] < rmse["current"] else "current"
    model, ranges = fits[kept]
    experiment.save_model(model, f"{out_dir}/model")
    spark.createDataFrame([(json.dumps([ranges.minimum, ranges.maximum]),)], "ranges string").write.json(f"{out_dir}/ranges")
    return report.select("candidate", "metric", "value", (F.col("candidate") == kept).alias("kept"))

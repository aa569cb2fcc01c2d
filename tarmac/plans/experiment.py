"""Whole runs: train, tune, score and evaluate the delay models for a request or a request log.

A run validates its request before touching the flights, reads only the requested years
(an ``IN`` filter pushed to the Parquet scan), writes typed and prepared rows to its folder
once, and reads them back for every fit, so each model and fold reuses the same durable
input. Scores are written per model and evaluated with one aggregate per task.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import delay_class
from tarmac.operators import cleaning, features, metrics, profiling
from tarmac.plans import models, preparation, requests as reqs, tuning
from tarmac.session import write_and_read

EVALUATION_SCHEMA = "model_key string, metric string, value double"
# Rows of one partition when models pass over the same rows again and again.
PARTITION_ROWS = 100_000
# Training rows a core can serve, over all fits that run at once: each fit keeps its own copy in memory.
ROWS_PER_CORE = 2_500_000


@dataclass
class ModelTables:
    """Training and test rows with the ML vector columns and the nominal class target."""

    train: DataFrame
    test: DataFrame


def model_tables(prepared_split: DataFrame, width: int, clamped: str = "features") -> ModelTables:
    inputs = models.model_inputs(prepared_split, width, "features", clamped)
    return ModelTables(inputs.where(F.col("split") == "train"), inputs.where(F.col("split") == "test"))


def placed(rows: DataFrame, count: int | None = None) -> DataFrame:
    """``rows`` in as many partitions as their number needs, in the order of their ids.

    Files are read in partitions of up to 128 MB, which hold gigabytes once they are unpacked and cached.
    Forests sample rows by their place in a partition; the places depend on the rows alone, so that a
    repeated run grows the same trees.
    """
    count = rows.count() if count is None else count
    return rows.repartition(count // PARTITION_ROWS + 1, config.ROW_ID).sortWithinPartitions(config.ROW_ID)


def evenly(rows: DataFrame) -> DataFrame:
    """``rows`` as ``placed`` if they need more than one partition, else as they lie."""
    count = rows.count()
    return placed(rows, count) if count >= PARTITION_ROWS else rows


def standard_tables(flights: DataFrame, work_dir: str, width: int = config.DEFAULT_CLASS_WIDTH,
                    many_passes: bool = False) -> ModelTables:
    """Prepared rows (scaled over all rows, as ``prepare_training_table``) split into train/test.

    Only the columns that models need are written, once and unscaled; scaling them as they are read
    costs less than a second table. For models that make ``many_passes`` over the training rows, these lie in even partitions.
    """
    delay_class(config.TARGET, width)  # validates the width before any work
    columns = [config.ROW_ID, *config.FEATURE_COLUMNS, config.TARGET, *features.split_columns()]
    split = preparation.prepare_from_typed(preparation.typed_rows(flights, work_dir, columns), width, keep=("split", "fold"))
    tables = model_tables(split, width)
    if many_passes:
        training = split.where(F.col("split") == "train").drop("featuresB4Scale")
        tables.train = models.model_inputs(evenly(training), width, "features", "features").drop("features")
    return tables


# --- single models ------------------------------------------------------------------------

def linear_regression(train: DataFrame, reg_param: float = 0.0) -> DataFrame:
    """Eight rows (term, coefficient): the least-squares model of arrival delay."""
    if reg_param < 0:
        raise ValueError("regParam must be >= 0")
    model = models.build_estimator("lr", {"regParam": float(reg_param)}).fit(train)
    return train.sparkSession.createDataFrame(models.linear_terms(model),
                                              "term string, coefficient double")


def naive_bayes_parameters(train: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """One row per training class: log prior and the seven log feature weights."""
    if smoothing <= 0:
        raise ValueError("smoothing must be > 0")
    model = models.build_estimator("nbc", {"smoothing": float(smoothing)}).fit(train)
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [(int(c), float(pi[i]), [float(x) for x in theta[i]])
            for i, c in enumerate(model.classes)]
    return train.sparkSession.createDataFrame(
        rows, "classLabel int, log_prior double, log_theta array<double>")


def predict_test(key: str, tables: ModelTables, overrides: dict[str, float] | None = None) -> DataFrame:
    """(row_id, prediction) of every test row from one model fitted on the training rows."""
    model = models.build_estimator(key, overrides).fit(tables.train)
    return model.transform(tables.test).select(config.ROW_ID,
                                               F.col("prediction").cast("double"))


# --- tuning over the catalog grids --------------------------------------------------------------

def fits_at_once(rows: int, cores: int) -> int:
    """How many fits over ``rows`` run side by side: as many as have room for their copies, but at least two to fill idle cores."""
    return max(2, cores * ROWS_PER_CORE // max(rows, 1))


def cross_validate_models(tables: ModelTables, keys: list[str],
                          grids: dict[str, list[dict[str, float]]],
                          parallelism: int = 4) -> list[tuning.TunedModel]:
    """Tune several models; their searches are independent and run from parallel threads over one cached table.

    Large tables have fewer fits at once, since copies that outgrow the memory are read from disk in every pass.
    """
    train = tables.train.cache()
    try:
        fits = fits_at_once(train.count(), train.sparkSession.sparkContext.defaultParallelism)
        each = min(9, fits)
        with ThreadPoolExecutor(max_workers=min(parallelism, len(keys), fits // each)) as pool:
            return list(pool.map(lambda k: tuning.cross_validate(k, train, grids[k], each), keys))
    finally:
        train.unpersist()


def predict_tuned(tuned: list[tuning.TunedModel], tables: ModelTables) -> DataFrame:
    """(model_key, row_id, prediction) of each tuned model over the test rows."""
    parts = [tuning.score(t.model, t.key, tables.test).select("model_key", config.ROW_ID, "prediction")
             for t in tuned]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- evaluation -------------------------------------------------------------------------------

def evaluate_scores(scores: DataFrame, group: tuple[str, ...] = ("model_key",)) -> DataFrame:
    """(…group, metric, value) of scored test rows (model_key, label, prediction).

    Regression groups get rmse, mse and r2; classifier groups f1, accuracy and
    weightedPrecision — all from one aggregate per task.
    """
    reg_keys = list(config.REGRESSION_MODELS)
    usable = scores.where(F.col("label").isNotNull() & F.col("prediction").isNotNull()
                          & ~F.isnan("prediction"))
    sums = metrics.regression_sums(usable.where(F.col("model_key").isin(reg_keys)), group)
    cols = metrics.regression_metric_columns(F.col("n"), F.col("sse"), F.col("label_var"))
    reg = metrics.long_metrics(sums.select(*group, *[v.alias(k) for k, v in cols.items()]),
                               config.REGRESSION_METRICS, group)
    conf = metrics.confusion_from_scores(usable.where(~F.col("model_key").isin(reg_keys)), group)
    cls = metrics.long_metrics(metrics.classification_metrics_from_confusion(conf, group),
                               config.CLASSIFICATION_METRICS, group)
    return reg.unionByName(cls).select(*group, "metric", F.col("value").cast("double"))


def preview(scores: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` scored test rows per model by row key (a per-task group limit, then a tiny sort)."""
    order = Window.partitionBy("model_key").orderBy(config.ROW_ID, "prediction")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def save_model(model, path: str) -> None:
    """Persist a fitted model for later scoring."""
    if isinstance(model, models.ClassValueNaiveBayesModel):
        model.inner.write().save(f"{path}/naive_bayes")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(model.classes),)], "classes string").coalesce(1) \
            .write.json(f"{path}/classes")
    else:
        model.write().save(path)


def load_model(spark: SparkSession, path: str, key: str):
    """A model of the given key as ``save_model`` wrote it, ready to score."""
    if key == "nbc":
        classes = spark.read.schema("classes string").json(f"{path}/classes").first()["classes"]
        return models.ClassValueNaiveBayesModel(NaiveBayesModel.load(f"{path}/naive_bayes"), json.loads(classes))
    return DefaultParamsReader.loadParamsInstance(path, spark)


# --- runs -----------------------------------------------------------------------------------

@dataclass(frozen=True)
class RunOptions:
    years: tuple[int, ...]
    regressions: tuple[str, ...]
    classifications: tuple[str, ...]
    class_interval: int
    cross_validation: bool

    @property
    def model_keys(self) -> tuple[str, ...]:
        return self.regressions + self.classifications


def request_options(requests: DataFrame, catalog: DataFrame, request_id: int) -> RunOptions:
    """Validated options of one request; raises ValueError when it is missing or invalid."""
    parsed = reqs.parsed_requests(requests.where(F.col("request_id") == request_id), catalog)
    rows = parsed.select("valid", "years", "regressions", "classifications", "class_interval",
                         "cross_validation", "reason").collect()
    if not rows:
        raise ValueError(f"request {request_id} does not exist")
    r = rows[0]
    if not r["valid"]:
        raise ValueError(f"request {request_id} is invalid: {r['reason']}")
    return options_from_row(r)


def options_from_row(r) -> RunOptions:
    return RunOptions(tuple(r["years"]), tuple(r["regressions"]), tuple(r["classifications"]),
                      int(r["class_interval"]), bool(r["cross_validation"]))


@dataclass(frozen=True)
class FitUnit:
    """One model fitted for one set of years: the unit of work runs can share.

    Regressors do not depend on the class width, so requests that differ only in width
    share their regression fits.
    """

    years: tuple[int, ...]
    model_key: str
    class_interval: int | None
    cross_validation: bool

    @property
    def width(self) -> int:
        return self.class_interval or config.DEFAULT_CLASS_WIDTH


@dataclass
class UnitResult:
    unit: FitUnit
    tuned: tuning.TunedModel
    scores_path: str


def prepare_for_run(typed: DataFrame, out_path: str) -> DataFrame:
    """Feature vectors, delay label and split of typed rows, scaled by training-row ranges.

    Written to ``out_path`` and read back: every fit of the run reads this one table.
    """
    assembled = typed.select(config.ROW_ID, features.feature_array().alias("featuresB4Scale"),
                             F.col(config.TARGET).alias(config.REGRESSION_LABEL),
                             *features.split_columns())
    return write_and_read(scale_in_place(assembled), out_path)


def scale_in_place(assembled: DataFrame) -> DataFrame:
    """Add ``features`` scaled by training-row ranges and the clamped copy, in one projection."""
    ranges = features.fit_feature_ranges(assembled.where(F.col("split") == "train"),
                                         "featuresB4Scale")
    scaled = ranges.scale("featuresB4Scale")
    return assembled.select("*", scaled.alias("features"),
                            features.clamp01(scaled).alias("features_clamped"))


def unit_inputs(prepared: DataFrame, width: int) -> DataFrame:
    """Prepared rows as the models read them, as many partitions as their number needs.

    Every fit passes over these rows many times, so callers cache them once for all models that
    share them and release them when the last is done.
    """
    return labelled_inputs(placed(prepared), width)


def labelled_inputs(prepared: DataFrame, width: int) -> DataFrame:
    """Prepared rows as the models read them, in the partitions they have."""
    labelled = prepared.select("*", delay_class(config.REGRESSION_LABEL, width).alias(config.CLASS_LABEL))
    return models.model_inputs(labelled, width, "features", "features_clamped")


def fit_unit(unit: FitUnit, inputs: DataFrame, grids: dict[str, list[dict[str, float]]],
             out_path: str) -> UnitResult:
    """Tune (or fit with defaults) one model on the training rows and score the test rows."""
    train, test = inputs.where(F.col("split") == "train"), inputs.where(F.col("split") == "test")
    tuned = tuning.tune(unit.model_key, train, grids, unit.cross_validation)
    tuning.score(tuned.model, unit.model_key, test).write.parquet(out_path)
    return UnitResult(unit, tuned, out_path)


def fit_group(prepared: DataFrame, width: int, units: list[tuple[FitUnit, str]], grids,
              parallelism: int = 1) -> list[UnitResult]:
    """Fit the models that read the same rows, from one cached copy of them."""
    inputs = unit_inputs(prepared, width).cache()
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(lambda job: fit_unit(job[0], inputs, grids, job[1]), units))
    finally:
        inputs.unpersist()


def run_experiment(flights: DataFrame, catalog: DataFrame, options: RunOptions,
                   out_dir: str, parallelism: int = 4) -> DataFrame:
    """One whole run for validated ``options``; writes its reports under ``out_dir``.

    Writes ``profile/``, ``class_counts``, ``best_params`` (when tuned), ``preview`` and
    ``evaluation``; returns the evaluation (model_key, metric, value).
    """
    spark = flights.sparkSession
    selected = preparation.flights_for_years(flights, list(options.years))
    typed = preparation.typed_rows(selected, f"{out_dir}/work")
    profiling.explore_table(typed, f"{out_dir}/profile")
    profiling.class_counts(typed, options.class_interval).write \
        .parquet(f"{out_dir}/class_counts")
    if not options.model_keys:
        empty = spark.createDataFrame([], EVALUATION_SCHEMA)
        empty.write.parquet(f"{out_dir}/evaluation")
        return empty
    prepared = prepare_for_run(typed, f"{out_dir}/work/prepared")
    grids = models.catalog_grids(catalog)
    units = [(FitUnit(options.years, k, options.class_interval, options.cross_validation),
              f"{out_dir}/scores/model_key={k}") for k in options.model_keys]
    results = fit_group(prepared, options.class_interval, units, grids, parallelism)
    if options.cross_validation:
        tuning.best_params_frame(spark, [r.tuned for r in results]) \
            .write.parquet(f"{out_dir}/best_params")
    scores = spark.read.parquet(f"{out_dir}/scores")
    preview(scores).write.parquet(f"{out_dir}/preview")
    evaluation = write_and_read(evaluate_scores(scores), f"{out_dir}/evaluation")
    return evaluation


def run_delay_experiment(flights: DataFrame, requests: DataFrame, catalog: DataFrame,
                         request_id: int, out_dir: str) -> DataFrame:
    """The whole run for one request; fails before reading flights when the request is invalid."""
    options = request_options(requests, catalog, request_id)
    return run_experiment(flights, catalog, options, out_dir)


def _unit_columns() -> list:
    """Per (request, model): the unit it needs, as columns (years, interval if classifier, cv)."""
    return [F.col("years"),
            F.when(F.col("task") == "classification", F.col("class_interval")).alias("unit_interval"),
            F.col("cross_validation"), F.col("model_key")]


def run_all_requests(flights: DataFrame, requests: DataFrame, catalog: DataFrame,
                     out_dir: str, parallelism: int = 6) -> DataFrame:
    """Every valid request of the log as one batch; returns (request_id, model_key, metric, value).

    Invalid requests go to ``out_dir/quarantine`` with their reason, valid ones whose flights cannot
    carry a run to ``out_dir/skipped``; neither stops the others. Any error in a fit does. The flights are cleaned and typed once for all years (written partitioned by
    load year, so each run reads only its years); each distinct (years, model, width for
    classifiers, cross-validation) is fitted and scored once and its metrics are shared by
    every request that needs it. Each request's evaluation is written under
    ``out_dir/evaluation/request_id=<id>``.
    """
    spark = flights.sparkSession
    parsed = reqs.parse_run_requests(requests, catalog, quarantine_dir=f"{out_dir}/quarantine")
    valid = parsed.where(F.col("valid"))
    tasks = F.array(
        F.struct(F.lit("regression").alias("task"), F.col("regressions").alias("models")),
        F.struct(F.lit("classification").alias("task"), F.col("classifications").alias("models")))
    needs = (valid.select("request_id", "years", "class_interval", "cross_validation", F.inline(tasks))
             .select("request_id", "years", "class_interval", "cross_validation", "task",
                     F.explode("models").alias("model_key"))
             .select("request_id", *_unit_columns()))
    needs = needs.withColumn("unit_id", F.sha2(F.to_json(F.struct("years", "unit_interval",
                                                                  "cross_validation", "model_key")), 256))
    needs = write_and_read(needs, f"{out_dir}/work/needs")
    distinct_units = needs.select("unit_id", "years", "unit_interval", "cross_validation",
                                  "model_key").distinct().collect()
    if not distinct_units:
        return spark.createDataFrame([], "request_id bigint, " + EVALUATION_SCHEMA)

    assembled = assembled_by_load_year(flights, f"{out_dir}/work/assembled")
    ranges_by_year = training_ranges_by_year(assembled)
    grids = models.catalog_grids(catalog)
    sizes = split_sizes_by_year(assembled)
    reasons: dict[tuple, str] = {}
    groups: dict[tuple, dict[int, list]] = {}
    for r in sorted(distinct_units, key=lambda r: r["unit_id"]):
        years, tuned = tuple(r["years"]), bool(r["cross_validation"])
        if reason := missing_part(sizes, years, tuned):
            reasons[r["unit_id"]] = reason
            continue
        unit = FitUnit(years, r["model_key"], r["unit_interval"], tuned)
        groups.setdefault(years, {}).setdefault(unit.width, []).append(
            (unit, f"{out_dir}/units/scores/unit_id={r['unit_id']}"))
    skipped = spark.createDataFrame(list(reasons.items()), "unit_id string, reason string")
    needs.join(skipped, "unit_id").select("request_id", "reason").distinct().write.parquet(f"{out_dir}/skipped")
    if not groups:
        return spark.createDataFrame([], "request_id bigint, " + EVALUATION_SCHEMA)

    def fit_years(job: tuple[tuple, int, list]) -> None:
        years, width, units = job
        ranges = combine_ranges([ranges_by_year[y] for y in years if y in ranges_by_year])
        scaled = ranges.scale("featuresB4Scale")
        prepared = assembled.where(F.col("load_year").isin(list(years))).drop("load_year").select(
            "*", scaled.alias("features"), features.clamp01(scaled).alias("features_clamped"))
        fit_group(prepared, width, units, grids)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(fit_years, [(y, w, units) for y, widths in groups.items() for w, units in widths.items()]))

    scores = spark.read.parquet(f"{out_dir}/units/scores")
    unit_metrics = evaluate_scores(scores, ("unit_id", "model_key"))
    report = needs.select("request_id", "unit_id").join(unit_metrics, on="unit_id", how="inner") \
        .select("request_id", "model_key", "metric", "value")
    return write_and_read(report.hint("rebalance", "request_id"), f"{out_dir}/evaluation", ("request_id",))


def assembled_by_load_year(flights: DataFrame, out_path: str) -> DataFrame:
    """Typed flights of every selectable year as (row_id, featuresB4Scale, regressionLabel,
    split, fold), cleaned once and written partitioned by the year of their raw Year text,
    so each run reads only its years' folders."""
    texts = [str(y) for y in range(config.FIRST_YEAR, config.LAST_YEAR + 1)]
    raw = flights.where(F.col("Year").isin(texts)).select(
        "*", F.col("Year").cast("int").alias("load_year"))
    typed = cleaning.type_flight_columns(raw, keep=("load_year",))
    assembled = typed.select(config.ROW_ID, features.feature_array().alias("featuresB4Scale"),
                             F.col(config.TARGET).alias(config.REGRESSION_LABEL),
                             *features.split_columns(), "load_year")
    return write_and_read(assembled.hint("rebalance", "load_year"), out_path, ("load_year",))


def split_sizes_by_year(assembled: DataFrame) -> dict[tuple[int, str, int | None], int]:
    """Rows by (year, split, fold): at most four numbers a year to the driver."""
    rows = assembled.groupBy("load_year", "split", "fold").agg(F.count("*").alias("n")).collect()
    return {(r["load_year"], r["split"], r["fold"]): r["n"] for r in rows}


def missing_part(sizes: dict[tuple[int, str, int | None], int], years: tuple[int, ...], tuned: bool) -> str | None:
    """Why the flights of ``years`` cannot carry a run, or None if they can."""
    parts = {(split, fold) for year, split, fold in sizes if year in years}
    if not any(split == "train" for split, _ in parts):
        return "no training row is left after cleaning and typing"
    if not any(split == "test" for split, _ in parts):
        return "no test row is left after cleaning and typing"
    empty = [fold for fold in range(config.NUM_FOLDS) if ("train", fold) not in parts]
    return f"fold {empty[0]} holds no training row" if tuned and empty else None


def training_ranges_by_year(assembled: DataFrame) -> dict[int, features.FeatureRanges]:
    """Feature ranges of each year's training rows: one aggregate, at most 22 rows to the driver."""
    size = len(config.FEATURE_COLUMNS)
    v = F.col("featuresB4Scale")
    aggs = []
    for j in range(size):
        aggs += [F.min(v.getItem(j)).alias(f"min{j}"), F.max(v.getItem(j)).alias(f"max{j}")]
    rows = assembled.where(F.col("split") == "train").groupBy("load_year").agg(*aggs).collect()
    return {r["load_year"]: features.FeatureRanges(
        config.FEATURE_COLUMNS, tuple(r[f"min{j}"] for j in range(size)),
        tuple(r[f"max{j}"] for j in range(size))) for r in rows}


def combine_ranges(parts: list[features.FeatureRanges]) -> features.FeatureRanges | None:
    """Ranges over a union of years: elementwise min of minima and max of maxima."""
    if not parts:
        return None
    lo = tuple(min(p.minimum[j] for p in parts) for j in range(len(parts[0].names)))
    hi = tuple(max(p.maximum[j] for p in parts) for j in range(len(parts[0].names)))
    return features.FeatureRanges(parts[0].names, lo, hi)


def train_models(flights: DataFrame, requests: DataFrame, catalog: DataFrame,
                 request_id: int, out_dir: str) -> DataFrame:
    """Fit the models one request selects on its training rows; fitted models are saved.

    Returns (model_key, task, cross_validated, training_rows); the models are under
    ``out_dir/models/<key>``.
    """
    spark = flights.sparkSession
    options = request_options(requests, catalog, request_id)
    selected = preparation.flights_for_years(flights, list(options.years))
    tables = standard_tables(selected, f"{out_dir}/work", options.class_interval)
    train = tables.train.cache()
    n_train = train.count()
    grids = models.catalog_grids(catalog)
    rows = []
    for key in options.model_keys:
        t = tuning.tune(key, train, grids, options.cross_validation)
        save_model(t.model, f"{out_dir}/models/{key}")
        rows.append((key, models.spec_for(key).task, options.cross_validation, n_train))
    train.unpersist()
    return spark.createDataFrame(
        rows, "model_key string, task string, cross_validated boolean, training_rows bigint")


def model_fit_summary(flights: DataFrame, requests: DataFrame, catalog: DataFrame, request_id: int,
                      out_dir: str) -> DataFrame:
    """Per model of one request: the winning grid point, training rows and seconds from search to final model.

    Models are fitted one after another, so that their times can be compared.
    """
    options = request_options(requests, catalog, request_id)
    selected = preparation.flights_for_years(flights, list(options.years))
    prepared = prepare_for_run(preparation.typed_rows(selected, f"{out_dir}/work"), f"{out_dir}/prepared")
    inputs = unit_inputs(prepared, options.class_interval).cache()
    training = inputs.where(F.col("split") == "train")
    n, grids, rows = training.count(), models.catalog_grids(catalog), []
    for key in options.model_keys:
        start = time.monotonic()
        tuned = tuning.tune(key, training, grids, options.cross_validation)
        seconds = time.monotonic() - start
        point = tuned.best_point if tuned.points else None
        rows.append((request_id, key, point, None if point is None else {k: float(v) for k, v in tuned.points[point].items()},
                     None if point is None else float(tuned.mean_metrics[point]), n, seconds))
    inputs.unpersist()
    return flights.sparkSession.createDataFrame(
        rows, "request_id bigint, model_key string, point int, params map<string,double>, mean_metric double, "
              "training_rows bigint, fit_seconds double")

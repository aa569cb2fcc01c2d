"""Ready-to-run jobs over a folder of on-time tables.

Each job takes a Spark session and the folder holding the tables (``ontime_rows``,
``ontime_csv_lines``, ``run_requests``, ``delay_predictions``, ``model_catalog``, one
Parquet file or directory each) and returns its result as a DataFrame. Jobs that also
write reports put them in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import config
from tarmac.operators import cleaning, error_bars, features, metrics, profiling, yearly
from tarmac.plans import (delay_models, experiment, forecasting, models, new_files, preparation, requests,
                          tuning)
from tarmac.session import run_folder, write_and_read
from tarmac.sources import csv_lines
from tarmac.sources.tables import read_table, stream_table
from tarmac.streaming import flights as stream_flights
from tarmac.streaming import ingest as stream_ingest
from tarmac.streaming import metrics as stream_metrics
from tarmac.streaming import segment_errors


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ontime_rows")


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.type_flight_columns(_rows(spark, folder))


# --- cleaning and typing --------------------------------------------------------------------

def drop_leakage_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_leakage_columns(_rows(spark, folder))


def filter_not_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_not_cancelled(_rows(spark, folder))


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_null_rows(_rows(spark, folder))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_table(_rows(spark, folder))


def clock_to_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clock_to_minutes(_rows(spark, folder))


def cast_ints_or_drop(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_ints_or_drop(_rows(spark, folder))


def type_flight_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder)


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_loss_report(_rows(spark, folder))


# --- features -------------------------------------------------------------------------------

def select_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    return features.select_training_columns(_typed(spark, folder))


def delay_class(spark: SparkSession, folder: str) -> DataFrame:
    return features.delay_class(_typed(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.assemble_features(_typed(spark, folder))


def feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_ranges(_typed(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return features.minmax_scale(features.assemble_features(_typed(spark, folder)))


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return features.category_vocabulary(_typed(spark, folder))


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    return features.index_categories(typed, features.category_vocabulary(typed))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    vocabulary = features.category_vocabulary(typed)
    indexed = features.index_categories(typed, vocabulary)
    return features.one_hot_encode(indexed, features.vocabulary_sizes(vocabulary))


def prepare_training_table(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.prepare_training_table(_rows(spark, folder),
                                              out_dir=run_folder(spark, "prepare_training_table"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.train_test_split(_typed(spark, folder))


def scale_from_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    prepared = preparation.with_split(preparation.prepare_training_table(_rows(spark, folder)))
    return features.scale_from_training_rows(prepared)


# --- profiling ------------------------------------------------------------------------------

def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_counts(_typed(spark, folder))


def hub_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.hub_delay_profile(_typed(spark, folder))


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.year_coverage(_rows(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(_typed(spark, folder))


def correlation_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_heatmap_cells(profiling.correlation_matrix(_typed(spark, folder)))


def delay_scatter_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.delay_scatter_density(_typed(spark, folder))


def explore_table(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.explore_table(_typed(spark, folder), run_folder(spark, "explore_table"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_feature_quantiles(_typed(spark, folder))


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_category_cardinality(_typed(spark, folder))


# --- years compared -------------------------------------------------------------------------

def request_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Split points of every request's years, merged from sketches that are stored once a year."""
    sketches = write_and_read(yearly.feature_sketches(_rows(spark, folder)),
                              f"{run_folder(spark, 'request_feature_quantiles')}/sketches")
    return yearly.request_feature_quantiles(sketches, requests.select_years(_requests(spark, folder)))


def new_values_by_year(spark: SparkSession, folder: str) -> DataFrame:
    sketches = write_and_read(yearly.value_sketches(_typed(spark, folder)),
                              f"{run_folder(spark, 'new_values_by_year')}/sketches")
    return yearly.new_values_by_year(sketches)


def feature_drift_by_year(spark: SparkSession, folder: str) -> DataFrame:
    counts = write_and_read(yearly.value_counts(_typed(spark, folder)),
                            f"{run_folder(spark, 'feature_drift_by_year')}/counts")
    return yearly.feature_drift_by_year(counts)


# --- raw yearly files -----------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ontime_csv_lines")


def ingest_year_files(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.ingest_year_files(_lines(spark, folder),
                                       out_dir=run_folder(spark, "ingest_year_files"))


def scan_year_csv(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """One year's files; by default the most recent year that has a file."""
    lines = _lines(spark, folder)
    if year is None:
        year = csv_lines.latest_file_year(lines)
    return csv_lines.scan_year_csv(lines, year)


def union_years(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    """Several years' files aligned by name; by default every year that has a file."""
    lines = _lines(spark, folder)
    if years is None:
        years = csv_lines.file_years(lines)
    return csv_lines.union_years(lines, years)


def validate_year_headers(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.validate_year_headers(_lines(spark, folder))


# --- run requests ---------------------------------------------------------------------------

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_catalog")


def parse_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.parse_run_requests(_requests(spark, folder), _catalog(spark, folder),
                                       quarantine_dir=run_folder(spark, "request_quarantine"))


def select_years(spark: SparkSession, folder: str) -> DataFrame:
    return requests.select_years(_requests(spark, folder))


def select_models(spark: SparkSession, folder: str) -> DataFrame:
    return requests.select_models(_requests(spark, folder), _catalog(spark, folder))


def run_input_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return requests.run_input_sizes(_requests(spark, folder), _catalog(spark, folder),
                                    _rows(spark, folder))


# --- logged predictions ---------------------------------------------------------------------

def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delay_predictions")


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_metrics(_predictions(spark, folder), _catalog(spark, folder)) \
        .select("run_id", "model", "rmse")


def metric_mse(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_metrics(_predictions(spark, folder), _catalog(spark, folder)) \
        .select("run_id", "model", "mse")


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_metrics(_predictions(spark, folder), _catalog(spark, folder)) \
        .select("run_id", "model", "r2")


def metric_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_metrics(_predictions(spark, folder), _catalog(spark, folder)) \
        .select("run_id", "model", "f1")


def metric_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_metrics(_predictions(spark, folder), _catalog(spark, folder)) \
        .select("run_id", "model", "accuracy")


def metric_weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_metrics(_predictions(spark, folder), _catalog(spark, folder)) \
        .select("run_id", "model", "weightedPrecision")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(_predictions(spark, folder), _catalog(spark, folder))


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.evaluate_models(_predictions(spark, folder), _catalog(spark, folder))


def prediction_errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.prediction_errors_by_segment(_predictions(spark, folder), _rows(spark, folder),
                                                _catalog(spark, folder))


def metric_error_bars(spark: SparkSession, folder: str) -> DataFrame:
    return error_bars.metric_error_bars(_predictions(spark, folder), _catalog(spark, folder))


def preview_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.preview_predictions(_predictions(spark, folder))


# --- models ---------------------------------------------------------------------------------

def _tables(spark: SparkSession, folder: str, job: str, many_passes: bool = False) -> experiment.ModelTables:
    return experiment.standard_tables(_rows(spark, folder), run_folder(spark, job), many_passes=many_passes)


def linear_regression(spark: SparkSession, folder: str, reg_param: float = 0.0) -> DataFrame:
    return experiment.linear_regression(_tables(spark, folder, "linear_regression").train, reg_param)


def naive_bayes_parameters(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    return experiment.naive_bayes_parameters(
        _tables(spark, folder, "naive_bayes_parameters").train, smoothing)


def _predict(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return experiment.predict_test(key, _tables(spark, folder, f"model_{key}", many_passes=key != "nbc"))


def naive_bayes_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "nbc")


def decision_tree_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "dtr")


def random_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "rfr")


def gbt_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "gbtr")


def logistic_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "mlr")


def decision_tree_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "dtc")


def random_forest_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "rfc")


def encoded_feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "encoded_feature_gain")
    return delay_models.encoded_feature_gain(preparation.typed_rows(_rows(spark, folder), out), out)


def early_stopped_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return delay_models.early_stopped_boosting(_tables(spark, folder, "early_stopped_boosting", many_passes=True),
                                               run_folder(spark, "early_stopped_boosting_model"))


def delay_forecast_ranges(spark: SparkSession, folder: str, percent: int = 90) -> DataFrame:
    return delay_models.delay_forecast_ranges(_tables(spark, folder, "delay_forecast_ranges"),
                                              run_folder(spark, "delay_forecast_errors"), percent)


def preflight_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "preflight_delay_forecast")
    return delay_models.preflight_delay_forecast(preparation.typed_rows(_rows(spark, folder), out), out)


def refresh_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed yearly files as a stream, then see whether the model gains from them."""
    out = run_folder(spark, "refresh_delay_model")
    return new_files.refresh_delay_model(_typed(spark, folder), stream_ingest_year_files(spark, folder, f"{out}/ingest"), out)


# --- tuning ---------------------------------------------------------------------------------

def _cross_validated(spark: SparkSession, folder: str, keys: list[str], job: str):
    tables = _tables(spark, folder, job, many_passes=True)
    grids = models.catalog_grids(_catalog(spark, folder))
    return tables, experiment.cross_validate_models(tables, keys, grids)


def cross_validate_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    _, tuned = _cross_validated(spark, folder, ["lr"], "cross_validate_linear_regression")
    rows = [(float(p["regParam"]), float(m)) for p, m in zip(tuned[0].points, tuned[0].mean_metrics)]
    return spark.createDataFrame(rows, "reg_param double, mean_rmse double")


def cross_validate_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    _, tuned = _cross_validated(spark, folder, ["nbc"], "cross_validate_naive_bayes")
    rows = [(float(p["smoothing"]), float(m)) for p, m in zip(tuned[0].points, tuned[0].mean_metrics)]
    return spark.createDataFrame(rows, "smoothing double, mean_f1 double")


def cross_validate_regression(spark: SparkSession, folder: str) -> DataFrame:
    _, tuned = _cross_validated(spark, folder, list(config.REGRESSION_MODELS),
                                "cross_validate_regression")
    return tuning.cv_frame(spark, [r for t in tuned for r in t.rows()], "mean_rmse")


def cross_validate_classification(spark: SparkSession, folder: str) -> DataFrame:
    _, tuned = _cross_validated(spark, folder, list(config.CLASSIFICATION_MODELS),
                                "cross_validate_classification")
    return tuning.cv_frame(spark, [r for t in tuned for r in t.rows()], "mean_f1")


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    _, tuned = _cross_validated(spark, folder, list(config.MODEL_ORDER), "best_params")
    return tuning.best_params_frame(spark, tuned)


def predict(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "predict")
    tables, tuned = _cross_validated(spark, folder, list(config.MODEL_ORDER), "predict")
    return write_and_read(experiment.predict_tuned(tuned, tables), f"{out}/predictions")


# --- whole runs -----------------------------------------------------------------------------

def _first_request_with_models(spark: SparkSession, folder: str) -> int:
    """The earliest valid request that selects at least one model."""
    parsed = requests.parse_run_requests(_requests(spark, folder), _catalog(spark, folder))
    row = (parsed.where(F.col("valid") & ((F.size("regressions") + F.size("classifications")) > 0))
           .orderBy("request_id").select("request_id").first())
    if row is None:
        raise ValueError("the request log holds no valid request that selects a model")
    return int(row["request_id"])


def train_models(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    rid = request_id if request_id is not None else _first_request_with_models(spark, folder)
    return experiment.train_models(_rows(spark, folder), _requests(spark, folder),
                                   _catalog(spark, folder), rid, run_folder(spark, "train_models"))


def model_fit_summary(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    rid = request_id if request_id is not None else _first_request_with_models(spark, folder)
    return experiment.model_fit_summary(_rows(spark, folder), _requests(spark, folder), _catalog(spark, folder), rid,
                                        run_folder(spark, "model_fit_summary"))


def walk_forward_evaluation(spark: SparkSession, folder: str, keys: tuple[str, ...] = ("lr",)) -> DataFrame:
    return forecasting.walk_forward_evaluation(_rows(spark, folder), run_folder(spark, "walk_forward_evaluation"), keys)


def score_saved_models(spark: SparkSession, folder: str, year: int = config.LAST_YEAR) -> DataFrame:
    """Train every catalog model on the years before ``year``, save them, then load them and score that year."""
    out, rows = run_folder(spark, "score_saved_models"), _rows(spark, folder)
    forecasting.save_models(rows, year, out)
    return forecasting.score_saved_models(rows, year, out)


def run_delay_experiment(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    rid = request_id if request_id is not None else _first_request_with_models(spark, folder)
    return experiment.run_delay_experiment(_rows(spark, folder), _requests(spark, folder),
                                           _catalog(spark, folder), rid,
                                           run_folder(spark, "run_delay_experiment"))


def run_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    return experiment.run_all_requests(_rows(spark, folder), _requests(spark, folder),
                                       _catalog(spark, folder), run_folder(spark, "run_all_requests"))


def linear_delay_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well does a linear model predict arrival delay? Fit on the training rows, then
    rmse, mse and r2 on the held-out rows, as (model_key, metric, value)."""
    out = run_folder(spark, "linear_delay_model_report")
    tables = experiment.standard_tables(_rows(spark, folder), out)
    model = models.build_estimator("lr").fit(tables.train)
    scores = write_and_read(tuning.score(model, "lr", tables.test), f"{out}/scores")
    return experiment.evaluate_scores(scores)


# --- streams --------------------------------------------------------------------------------
# A stream keeps its progress in its output folder: called again with the same ``out_dir``, a job
# takes up where it stopped and reads only what has landed since.

def _stream_result(spark: SparkSession, out: str) -> DataFrame:
    return stream_flights.latest_result(spark, f"{out}/result").drop("batch_id")


def stream_class_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_class_counts")
    stream_flights.run_once(stream_flights.start_class_counts(stream_table(spark, folder, "ontime_rows"), out))
    return _stream_result(spark, out).select(F.col(config.CLASS_LABEL).cast("int"), "n_rows")


def stream_delay_scatter_density(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_delay_scatter_density")
    stream_flights.run_once(
        stream_flights.start_delay_scatter_density(stream_table(spark, folder, "ontime_rows"), out))
    return _stream_result(spark, out)


def stream_correlation_matrix(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_correlation_matrix")
    stream_flights.run_once(
        stream_flights.start_correlation_matrix(stream_table(spark, folder, "ontime_rows"), out))
    return _stream_result(spark, out)


def stream_cleaning_loss_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_cleaning_loss_report")
    stream_flights.run_once(
        stream_flights.start_cleaning_loss_report(stream_table(spark, folder, "ontime_rows"), out))
    return _stream_result(spark, out)


def stream_score_flights(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the linear delay model on the table first, then score the rows as they stream in."""
    out = out_dir or run_folder(spark, "stream_score_flights")
    rows = _rows(spark, folder)
    tables = experiment.standard_tables(rows, run_folder(spark, "stream_score_flights_fit"))
    model = models.build_estimator("lr").fit(tables.train)
    # The prepared rows hold the features of every typed flight, so the raw text is not parsed again.
    ranges = features.fit_feature_ranges(tables.train.unionByName(tables.test), "featuresB4Scale")
    query = stream_flights.start_score_flights(
        stream_table(spark, folder, "ontime_rows"), out, float(model.intercept),
        [float(c) for c in model.coefficients.toArray()], ranges)
    stream_flights.run_once(query)
    return spark.read.parquet(f"{out}/result")


def stream_model_metrics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_model_metrics")
    stream_flights.run_once(stream_metrics.start_model_metrics(
        stream_table(spark, folder, "delay_predictions"), _catalog(spark, folder), out))
    return _stream_result(spark, out)


def stream_prediction_errors(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_prediction_errors")
    stream_flights.run_once(segment_errors.start_segment_errors(
        stream_table(spark, folder, "delay_predictions"), stream_table(spark, folder, "ontime_rows"), _catalog(spark, folder), out))
    return segment_errors.segment_errors(spark, out)


def stream_ingest_year_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "stream_ingest_year_files")
    stream_flights.run_once(stream_ingest.start_ingest(stream_table(spark, folder, "ontime_csv_lines"), out))
    return stream_ingest.ingested_flights(spark, out)

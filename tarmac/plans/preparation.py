"""From raw flights to the model-ready table: clean, type, profile, assemble, scale and label.

The typed rows are written once to the run's folder and read back, so the profile, the
class counts, the scaler fit and the prepared table all read the same durable rows and a
lost executor never forces a re-clean of the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import delay_class
from tarmac.operators import cleaning, features, profiling
from tarmac.session import write_and_read


class EmptyInputError(RuntimeError):
    """Raised when cleaning and typing leave no row; names the step that lost the last one."""


def flights_for_years(flights: DataFrame, years: list[int] | None) -> DataFrame:
    """Raw rows whose Year text is one of ``years`` (pushed to the Parquet scan as an IN filter)."""
    if years is None:
        return flights
    return flights.where(F.col("Year").isin([str(y) for y in years]))


def check_not_empty(typed: DataFrame, flights: DataFrame) -> None:
    """Fail with the name of the step that removed the last row when ``typed`` is empty."""
    if typed.limit(1).count() == 0:
        step = cleaning.first_emptying_step(cleaning.cleaning_loss_report(flights).collect())
        raise EmptyInputError(f"no flight row survives cleaning; the last row was lost at step '{step}'")


def typed_rows(flights: DataFrame, work_dir: str | None = None, columns: list | None = None) -> DataFrame:
    """Typed flights, or only these ``columns`` of them, written to ``work_dir/typed`` and read back when a folder is given."""
    typed = cleaning.type_flight_columns(flights)
    if columns:
        typed = typed.select(*columns)
    if work_dir:
        typed = write_and_read(typed, f"{work_dir}/typed")
    check_not_empty(typed, flights)
    return typed


def label_columns(width: int) -> list:
    return [F.col(config.TARGET).alias(config.REGRESSION_LABEL),
            delay_class(config.TARGET, width).alias(config.CLASS_LABEL)]


def prepare_from_typed(typed: DataFrame, width: int = config.DEFAULT_CLASS_WIDTH,
                       ranges: features.FeatureRanges | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared rows from typed rows: featuresB4Scale, regressionLabel, features, classLabel.

    Without ``ranges`` the scaler is fitted on all of ``typed`` (repeated rows counted).
    Columns named in ``keep`` come last, unchanged.
    """
    delay_class(config.TARGET, width)  # validates the width before any work
    assembled = typed.select(config.ROW_ID, features.feature_array().alias("featuresB4Scale"),
                             *label_columns(width), *keep)
    ranges = ranges or features.fit_feature_ranges(assembled, "featuresB4Scale")
    return assembled.select(config.ROW_ID, "featuresB4Scale", config.REGRESSION_LABEL,
                            ranges.scale("featuresB4Scale").alias("features"), config.CLASS_LABEL, *keep)


def prepare_training_table(flights: DataFrame, width: int = config.DEFAULT_CLASS_WIDTH,
                           out_dir: str | None = None) -> DataFrame:
    """Model-ready table from raw flights, with the profile and class counts of the same rows.

    With ``out_dir`` this writes ``profile/`` (correlation matrix, heatmap cells, scatter
    density), ``class_counts`` and ``prepared`` there, and returns the prepared table read
    back from it.
    """
    delay_class(config.TARGET, width)
    typed = typed_rows(flights, f"{out_dir}/work" if out_dir else None)
    if out_dir:
        profiling.explore_table(typed, f"{out_dir}/profile")
        profiling.class_counts(typed, width).write.parquet(f"{out_dir}/class_counts")
    prepared = prepare_from_typed(typed, width)
    if out_dir:
        prepared = write_and_read(prepared, f"{out_dir}/prepared")
    return prepared


def with_split(prepared: DataFrame) -> DataFrame:
    """Prepared rows with their split and fold (a hash of the row key; no shuffle)."""
    return prepared.select("*", *features.split_columns())

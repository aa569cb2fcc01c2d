"""Column roles and fixed settings of the flight-delay workload.

The on-time data is a wide text table; every job below refers to its columns by
role rather than by position, so the roles live here in one place.
"""

from __future__ import annotations

# The 29 columns of a yearly on-time file, in the order the publisher writes them.
RAW_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Record key carried next to the raw columns in the loaded table.
ROW_ID = "row_id"

# Columns only known after the flight landed; a model must not see them.
LEAKAGE_COLUMNS = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Cancellation flag and reason; the flag selects rows, then both are dropped.
CANCELLED = "Cancelled"
CANCELLATION_COLUMNS = ("Cancelled", "CancellationCode")

# Local clock times written as hhmm text, turned into minutes since midnight.
CLOCK_COLUMNS = ("DepTime", "CRSDepTime", "CRSArrTime")

# Numeric text columns turned into 32-bit integers; also the correlation set, in this order.
INT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSElapsedTime", "ArrDelay", "DepDelay",
    "Distance", "TaxiOut",
)

# Text columns kept as categories.
CATEGORICAL_COLUMNS = ("UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest")

# Model inputs, in vector order.
FEATURE_COLUMNS = (
    "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut",
)

# Regression target (arrival delay in minutes) and the two label columns.
TARGET = "ArrDelay"
REGRESSION_LABEL = "regressionLabel"
CLASS_LABEL = "classLabel"

# Delay classes: width in minutes, and the delay at which the top class starts.
DEFAULT_CLASS_WIDTH = 10
DELAY_CAP = 180

# Years the publisher provides.
FIRST_YEAR = 1987
LAST_YEAR = 2008

# Model keys in the order runs list them: regressors, then classifiers.
REGRESSION_MODELS = ("lr", "dtr", "rfr", "gbtr")
CLASSIFICATION_MODELS = ("mlr", "dtc", "rfc", "nbc")
MODEL_ORDER = REGRESSION_MODELS + CLASSIFICATION_MODELS

# Share of records in the training split, number of folds, and the salts of the split hash.
TRAIN_TENTHS = 7
NUM_FOLDS = 3
SPLIT_SALT = "split"
FOLD_SALT = "fold"

# Seed of every randomised estimator.
SEED = 42

# Metric names per task, in report order.
REGRESSION_METRICS = ("rmse", "mse", "r2")
CLASSIFICATION_METRICS = ("f1", "accuracy", "weightedPrecision")


def clean_columns() -> tuple[str, ...]:
    """Row key and the 17 raw columns left after dropping leakage and cancellation columns."""
    dropped = set(LEAKAGE_COLUMNS) | set(CANCELLATION_COLUMNS)
    return (ROW_ID,) + tuple(c for c in RAW_COLUMNS if c not in dropped)


def typed_columns() -> tuple[str, ...]:
    """Column order of the typed flight table (same order as the cleaned table)."""
    return clean_columns()

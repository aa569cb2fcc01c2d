"""Feature engineering: feature vectors, min-max scaling, category codes, labels and the split.

Fitting a scaler or a vocabulary is one distributed aggregate whose result is bounded by
the number of features or of distinct category values; applying it is a projection (or a
broadcast join against a vocabulary whose size has been checked), so no step shuffles the
flight rows themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import delay_class as delay_class_expr
from tarmac.functions import hash_bucket, sql_expr
from tarmac.session import run_folder, write_and_read


def feature_array(columns: tuple[str, ...] = config.FEATURE_COLUMNS) -> Column:
    """The model inputs as one ``array<double>`` in fixed order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(typed: DataFrame) -> DataFrame:
    """Row key and ``features``: DepTime .. TaxiOut of each typed flight, in that order."""
    return typed.select(config.ROW_ID, feature_array().alias("features"))


def select_training_columns(typed: DataFrame) -> DataFrame:
    """Row key, the unscaled feature vector and the arrival delay as ``regressionLabel``."""
    return typed.select(config.ROW_ID, feature_array().alias("features"),
                        F.col(config.TARGET).alias(config.REGRESSION_LABEL))


def delay_class(typed: DataFrame, width: int = config.DEFAULT_CLASS_WIDTH) -> DataFrame:
    """Row key, arrival delay and its delay class of the given width."""
    return typed.select(config.ROW_ID, config.TARGET,
                        delay_class_expr(config.TARGET, width).alias(config.CLASS_LABEL))


# --- min-max scaling -------------------------------------------------------------------

@dataclass(frozen=True)
class FeatureRanges:
    """A fitted min-max scaler: the smallest and largest value of each feature."""

    names: tuple[str, ...]
    minimum: tuple[float, ...]
    maximum: tuple[float, ...]

    def scale(self, vector: Column | str) -> Column:
        """``(x - min) / (max - min)`` per element; a constant feature maps to 0.5."""
        v = F.col(vector) if isinstance(vector, str) else vector
        parts = []
        for j, (lo, hi) in enumerate(zip(self.minimum, self.maximum)):
            x = v.getItem(j)
            parts.append(F.lit(0.5) if lo == hi else (x - F.lit(lo)) / F.lit(hi - lo))
        return F.array(*parts)

    def to_frame(self, spark) -> DataFrame:
        rows = [(n, j, lo, hi) for j, (n, lo, hi)
                in enumerate(zip(self.names, self.minimum, self.maximum))]
        return spark.createDataFrame(
            rows, "feature string, position int, min_value double, max_value double")


def range_aggregate(vectors: DataFrame, vector_col: str, size: int) -> DataFrame:
    """One row of min and max per vector element: a single partial-then-final aggregate."""
    v = F.col(vector_col)
    aggs = []
    for j in range(size):
        aggs += [F.min(v.getItem(j)).alias(f"min{j}"), F.max(v.getItem(j)).alias(f"max{j}")]
    return vectors.agg(*aggs)


def fit_feature_ranges(vectors: DataFrame, vector_col: str = "features",
                       names: tuple[str, ...] = config.FEATURE_COLUMNS) -> FeatureRanges:
    """Fit the scaler on ``vectors`` (repeated rows counted). Brings 2 × 7 numbers to the driver."""
    row = range_aggregate(vectors, vector_col, len(names)).first()
    lo = tuple(row[f"min{j}"] for j in range(len(names)))
    hi = tuple(row[f"max{j}"] for j in range(len(names)))
    if any(x is None for x in lo):
        raise ValueError("cannot fit feature ranges on an empty table")
    return FeatureRanges(names, lo, hi)


def feature_ranges(typed: DataFrame) -> DataFrame:
    """Seven rows (feature, position, min_value, max_value) over the typed flights."""
    agg = range_aggregate(assemble_features(typed), "features", len(config.FEATURE_COLUMNS))
    cells = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(j).alias("position"),
                 F.col(f"min{j}").alias("min_value"), F.col(f"max{j}").alias("max_value"))
        for j, n in enumerate(config.FEATURE_COLUMNS)])
    return agg.select(F.inline(cells))


def minmax_scale(assembled: DataFrame, ranges: FeatureRanges | None = None) -> DataFrame:
    """Row key, ``featuresB4Scale`` (unscaled) and ``features`` scaled into [0, 1].

    Without ``ranges`` the scaler is fitted on ``assembled`` itself (all rows).
    """
    ranges = ranges or fit_feature_ranges(assembled)
    return assembled.select(config.ROW_ID, F.col("features").alias("featuresB4Scale"),
                            ranges.scale("features").alias("features"))


def clamp01(vector: Column | str) -> Column:
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.transform(v, lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


# --- train / test split ------------------------------------------------------------------

def split_columns(key: str = config.ROW_ID) -> list[Column]:
    """``split`` (train about 70%, else test) and ``fold`` (0..2 for training rows, else NULL).

    Both are hashes of the record key, so copies of a record agree and the assignment does
    not depend on partitioning, ordering or re-execution.
    """
    train = hash_bucket(config.SPLIT_SALT, key, 10) < config.TRAIN_TENTHS
    split = F.when(train, F.lit("train")).otherwise(F.lit("test"))
    fold = F.when(train, hash_bucket(config.FOLD_SALT, key, config.NUM_FOLDS))
    return [split.alias("split"), fold.alias("fold")]


def train_test_split(prepared: DataFrame) -> DataFrame:
    """One row per distinct row key with its split and fold."""
    return prepared.select(config.ROW_ID).distinct().select(config.ROW_ID, *split_columns())


def scale_from_training_rows(prepared: DataFrame) -> DataFrame:
    """Features rescaled with ranges fitted on training rows only, plus a copy clamped to [0, 1].

    ``prepared`` carries ``featuresB4Scale`` and ``split``. Test rows may fall outside
    [0, 1]; the clamped copy feeds naive Bayes, which needs non-negative inputs.
    """
    train = prepared.where(F.col("split") == "train")
    ranges = fit_feature_ranges(train, "featuresB4Scale")
    scaled = ranges.scale("featuresB4Scale")
    return prepared.select(config.ROW_ID, "split", scaled.alias("features"),
                           clamp01(scaled).alias("features_clamped"))


# --- categories ------------------------------------------------------------------------

def _stack_categories(typed: DataFrame, columns: tuple[str, ...],
                      keep: tuple[str, ...] = ()) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    return typed.select(*keep, F.inline(cells))


def category_vocabulary(typed: DataFrame,
                        columns: tuple[str, ...] = config.CATEGORICAL_COLUMNS) -> DataFrame:
    """Every value of each categorical column with its frequency-rank code.

    Codes run 0..n-1 by descending count, ties by ascending value (code-point order). Values are
    counted in each task before the shuffle, then sorted over ranges, so that no task ranks a whole
    column: a value's place is its place in its range plus the sizes of the ranges before. The sorted
    values are written to the shared folder once, where every later use of the codes reads them.
    """
    order = ("column_name", F.desc("n_rows"), "value")
    counts = (_stack_categories(typed, columns)
              .groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    ranges = write_and_read(
        counts.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "*", F.spark_partition_id().alias("range"),
            # Spark numbers rows within a partition in the lower 33 bits.
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")),
        f"{run_folder(typed.sparkSession, 'category_vocabulary')}/values")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = ranges.join(starts, "range").withColumn("place", F.col("start") + F.col("place"))
    first = placed.groupBy("column_name").agg(F.min("place").alias("first"))
    return placed.join(first, "column_name").select(
        "column_name", "value", (F.col("place") - F.col("first")).cast("int").alias("code"), "n_rows")


def index_categories(typed: DataFrame, vocabulary: DataFrame,
                     columns: tuple[str, ...] = config.CATEGORICAL_COLUMNS,
                     keep: tuple[str, ...] = (config.ROW_ID,)) -> DataFrame:
    """Row key and ``<column>Index`` (the value's code as a double) for each categorical column.

    Rows whose value has no code are dropped. Spark ships the vocabulary to every task where
    its size allows; otherwise each lookup is a shuffle join whose skewed values are split.
    """
    out = typed.select(*keep, *columns)
    for c in columns:
        codes = vocabulary.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").cast("double").alias(f"{c}Index"))
        out = out.join(codes, on=c, how="inner")
    return out.select(*keep, *[f"{c}Index" for c in columns])


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, int]:
    """Distinct values per categorical column (one small aggregate, one row per column)."""
    rows = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["column_name"]: r["n"] for r in rows}


def one_hot_encode(indexed: DataFrame, sizes: dict[str, int],
                   columns: tuple[str, ...] = config.CATEGORICAL_COLUMNS) -> DataFrame:
    """One row per flight and categorical column: the vector size n and the position of its 1.

    The vector is as long as the column's vocabulary (n, not n - 1); a code outside
    0..n-1 gives position NULL, an all-zero vector.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(sizes.get(c, 0)).alias("size"),
                 F.col(f"{c}Index").alias("code"))
        for c in columns])
    stacked = indexed.select(config.ROW_ID, F.inline(cells))
    code = F.col("code")
    valid = (code >= 0) & (code < F.col("size")) & (code == F.floor(code))
    return stacked.select(config.ROW_ID, "column_name", F.col("size").cast("int").alias("size"),
                          F.when(valid, code.cast("int")).alias("position"))


# Reference SQL (DuckDB).
_TYPED = sql_expr.typed_cte_sql()
ASSEMBLE_FEATURES_SQL = (f"WITH {_TYPED} SELECT row_id, [" + ", ".join(
    f"CAST({c} AS DOUBLE)" for c in config.FEATURE_COLUMNS) + "] AS features FROM typed")
SELECT_TRAINING_COLUMNS_SQL = (f"WITH {_TYPED} SELECT row_id, [" + ", ".join(
    f"CAST({c} AS DOUBLE)" for c in config.FEATURE_COLUMNS)
    + "] AS features, ArrDelay AS regressionLabel FROM typed")
DELAY_CLASS_SQL = (f"WITH {_TYPED} SELECT row_id, ArrDelay, "
                   f"{sql_expr.delay_class_sql('ArrDelay')} AS classLabel FROM typed")
FEATURE_RANGES_SQL = f"WITH {_TYPED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {j} AS position, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM typed"
    for j, c in enumerate(config.FEATURE_COLUMNS))
_SCALED = ", ".join(
    f"CASE WHEN r.mx{j} = r.mn{j} THEN 0.5 ELSE (CAST(t.{c} AS DOUBLE) - r.mn{j}) / (r.mx{j} - r.mn{j}) END"
    for j, c in enumerate(config.FEATURE_COLUMNS))
_RANGES = ", ".join(f"CAST(min({c}) AS DOUBLE) AS mn{j}, CAST(max({c}) AS DOUBLE) AS mx{j}"
                    for j, c in enumerate(config.FEATURE_COLUMNS))
MINMAX_SCALE_SQL = (f"WITH {_TYPED}, r AS (SELECT {_RANGES} FROM typed) "
                    f"SELECT t.row_id, [" + ", ".join(f"CAST(t.{c} AS DOUBLE)" for c in config.FEATURE_COLUMNS)
                    + f"] AS featuresB4Scale, [{_SCALED}] AS features FROM typed t, r")
_STACKED = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM typed"
                              for c in config.CATEGORICAL_COLUMNS)
CATEGORY_VOCABULARY_SQL = (
    f"WITH {_TYPED}, counts AS (SELECT column_name, value, count(*) AS n_rows FROM ({_STACKED}) "
    f"GROUP BY column_name, value) SELECT column_name, value, CAST(row_number() OVER "
    f"(PARTITION BY column_name ORDER BY n_rows DESC, value ASC) - 1 AS INTEGER) AS code, n_rows FROM counts")
TRAIN_TEST_SPLIT_SQL = f"""
WITH {_TYPED}, k AS (SELECT DISTINCT row_id FROM typed),
h AS (SELECT row_id,
  CAST(('0x' || substr(md5('split:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) AS hs,
  CAST(('0x' || substr(md5('fold:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) AS hf FROM k)
SELECT row_id, CASE WHEN hs % 10 < 7 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN hs % 10 < 7 THEN CAST(hf % 3 AS INTEGER) END AS fold FROM h
"""
_FEATURE_LIST = "[" + ", ".join(f"CAST(t.{c} AS DOUBLE)" for c in config.FEATURE_COLUMNS) + "]"
PREPARE_TRAINING_TABLE_SQL = (
    f"WITH {_TYPED}, r AS (SELECT {_RANGES} FROM typed) "
    f"SELECT t.row_id, {_FEATURE_LIST} AS featuresB4Scale, t.ArrDelay AS regressionLabel, "
    f"[{_SCALED}] AS features, {sql_expr.delay_class_sql('t.ArrDelay')} AS classLabel FROM typed t, r")
_TRAIN = "CAST(('0x' || substr(md5('split:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10 < 7"
_TRAIN_RANGES = ", ".join(f"CAST(min({c}) FILTER (WHERE {_TRAIN}) AS DOUBLE) AS mn{j}, "
                          f"CAST(max({c}) FILTER (WHERE {_TRAIN}) AS DOUBLE) AS mx{j}"
                          for j, c in enumerate(config.FEATURE_COLUMNS))
_CLAMPED = ", ".join(
    f"least(greatest(CASE WHEN r.mx{j} = r.mn{j} THEN 0.5 ELSE (CAST(t.{c} AS DOUBLE) - r.mn{j}) / "
    f"(r.mx{j} - r.mn{j}) END, 0.0), 1.0)" for j, c in enumerate(config.FEATURE_COLUMNS))
SCALE_FROM_TRAINING_ROWS_SQL = (
    f"WITH {_TYPED}, r AS (SELECT {_TRAIN_RANGES} FROM typed) "
    f"SELECT t.row_id, CASE WHEN {_TRAIN.replace('row_id', 't.row_id')} THEN 'train' ELSE 'test' END AS split, "
    f"[{_SCALED}] AS features, [{_CLAMPED}] AS features_clamped FROM typed t, r")
_INDEXED = ", ".join(f"CAST(v{i}.code AS DOUBLE) AS {c}Index" for i, c in enumerate(config.CATEGORICAL_COLUMNS))
_JOINS = " ".join(f"JOIN vocab v{i} ON v{i}.column_name = '{c}' AND v{i}.value = t.{c}"
                  for i, c in enumerate(config.CATEGORICAL_COLUMNS))
INDEX_CATEGORIES_SQL = (
    f"WITH {_TYPED}, counts AS (SELECT column_name, value, count(*) AS n_rows FROM ({_STACKED}) "
    f"GROUP BY column_name, value), vocab AS (SELECT column_name, value, row_number() OVER "
    f"(PARTITION BY column_name ORDER BY n_rows DESC, value ASC) - 1 AS code FROM counts) "
    f"SELECT t.row_id, {_INDEXED} FROM typed t {_JOINS}")
ONE_HOT_ENCODE_SQL = (
    f"WITH {_TYPED}, counts AS (SELECT column_name, value, count(*) AS n_rows FROM ({_STACKED}) "
    f"GROUP BY column_name, value), vocab AS (SELECT column_name, value, row_number() OVER "
    f"(PARTITION BY column_name ORDER BY n_rows DESC, value ASC) - 1 AS code, "
    f"count(*) OVER (PARTITION BY column_name) AS size FROM counts), "
    f"stacked AS (" + " UNION ALL ".join(
        f"SELECT row_id, '{c}' AS column_name, {c} AS value FROM typed" for c in config.CATEGORICAL_COLUMNS)
    + ") SELECT s.row_id, s.column_name, CAST(v.size AS INTEGER) AS size, CAST(v.code AS INTEGER) AS position "
      "FROM stacked s JOIN vocab v ON v.column_name = s.column_name AND v.value = s.value")

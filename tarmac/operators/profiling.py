"""Profiles of the typed flights: class counts, correlations, delay density and sketches.

Each profile is one aggregate over the rows. Spark combines partial aggregates on the map
side, so only one small buffer per task (or per group) is shuffled, whatever the input size.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import delay_class as delay_class_expr
from tarmac.functions import sql_expr
from tarmac.session import write_and_read


def class_counts(typed: DataFrame, width: int = config.DEFAULT_CLASS_WIDTH) -> DataFrame:
    """Rows per arrival-delay class; classes without rows are absent."""
    label = delay_class_expr(config.TARGET, width).alias(config.CLASS_LABEL)
    return typed.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))


def hub_delay_profile(typed: DataFrame, width: int = config.DEFAULT_CLASS_WIDTH) -> DataFrame:
    """Rows per origin airport and arrival-delay class; a hub is combined in each task before the shuffle."""
    label = delay_class_expr(config.TARGET, width).alias(config.CLASS_LABEL)
    return typed.groupBy("Origin", label).agg(F.count(F.lit(1)).alias("n_rows"))


def _sum_key(a: str, b: str | None = None) -> str:
    return f"s__{a}" if b is None else f"p__{a}__{b}"


_EXACT = "decimal(38,0)"


def correlation_aggregates(columns: tuple[str, ...] = config.INT_COLUMNS) -> list[Column]:
    """Row count, sums and sums of pairwise products as exact decimals: one aggregate pass.

    The columns are integers, so these sums are exact whatever the order in which partial
    sums from different tasks are merged; the correlation is formed from them once at the
    end. Plain sums also cost a third of Spark's central-moment aggregates.
    """
    aggs = [F.count(F.lit(1)).cast(_EXACT).alias("n")]
    aggs += [F.sum(F.col(c).cast("long").cast(_EXACT)).alias(_sum_key(c)) for c in columns]
    for a, b in itertools.combinations_with_replacement(columns, 2):
        # The product of two 32-bit integers is exact in 64 bits; only the running sum needs decimals.
        product = F.col(a).cast("long") * F.col(b).cast("long")
        aggs.append(F.sum(product.cast(_EXACT)).alias(_sum_key(a, b)))
    return aggs


def correlation_cells(stats: DataFrame,
                      columns: tuple[str, ...] = config.INT_COLUMNS) -> DataFrame:
    """81 rows (col_a, col_b, corr) from the one-row output of ``correlation_aggregates``.

    With n rows, corr = (nΣab − ΣaΣb) / sqrt((nΣaa − Σa²)(nΣbb − Σb²)), numerator and both
    factors computed exactly; NULL when either column has zero variance; 1.0 on the diagonal.
    The one row is first unpivoted into one row of sums per cell, so a single formula is
    generated instead of 81.
    """
    def ordered(a: str, b: str) -> str:
        return _sum_key(*sorted((a, b), key=columns.index))

    cells = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(_sum_key(a)).alias("sa"), F.col(_sum_key(b)).alias("sb"),
                 F.col(ordered(a, a)).alias("saa"), F.col(ordered(b, b)).alias("sbb"),
                 F.col(ordered(a, b)).alias("sab"))
        for a in columns for b in columns])
    long = stats.select("n", F.inline(cells))
    n = F.col("n")
    va = (n * F.col("saa") - F.col("sa") * F.col("sa")).cast("double")
    vb = (n * F.col("sbb") - F.col("sb") * F.col("sb")).cast("double")
    cov = (n * F.col("sab") - F.col("sa") * F.col("sb")).cast("double")
    corr = (F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0))
            .when((va > 0) & (vb > 0), cov / F.sqrt(va * vb)))
    return long.select("col_a", "col_b", corr.cast("double").alias("corr"))


def correlation_matrix(typed: DataFrame) -> DataFrame:
    """Pearson correlation of the nine integer columns, as 81 (col_a, col_b, corr) rows."""
    return correlation_cells(typed.agg(*correlation_aggregates()))


def correlation_heatmap_cells(corr: DataFrame,
                              columns: tuple[str, ...] = config.INT_COLUMNS) -> DataFrame:
    """The heatmap's data: grid positions, labels and the correlation rounded half-to-even."""
    order = F.create_map(*itertools.chain.from_iterable(
        (F.lit(c), F.lit(i)) for i, c in enumerate(columns)))
    return corr.select(
        order[F.col("col_a")].cast("int").alias("row_pos"),
        order[F.col("col_b")].cast("int").alias("col_pos"),
        F.col("col_a").alias("row_label"), F.col("col_b").alias("col_label"),
        F.bround("corr", 2).alias("value"))


def delay_scatter_density(typed: DataFrame, width: int = 1) -> DataFrame:
    """Flights per (arrival delay, departure delay) cell of ``width`` minutes.

    Each row contributes its own pair of values, so the joint distribution is exact;
    with width 1 nothing is lost.
    """
    if not isinstance(width, int) or width < 1:
        raise ValueError(f"cell width must be a positive integer, got {width!r}")
    arr = F.floor(F.col("ArrDelay") / F.lit(width)).cast("bigint").alias("arr_bin")
    dep = F.floor(F.col("DepDelay") / F.lit(width)).cast("bigint").alias("dep_bin")
    return typed.groupBy(arr, dep).agg(F.count(F.lit(1)).alias("n_flights"))


def explore_table(typed: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Profile one set of typed rows: the correlation matrix, heatmap cells and delay density.

    With ``out_dir`` all three are written there as Parquet (``correlation_matrix``, ``heatmap_cells``
    and ``scatter_density``). The rows are kept in memory meanwhile, so both passes over them see the
    very same ones. The correlation matrix is returned.
    """
    if not out_dir:
        return correlation_matrix(typed)
    rows = typed.select("*").cache()
    try:
        corr = write_and_read(correlation_matrix(rows), f"{out_dir}/correlation_matrix")
        correlation_heatmap_cells(corr).write.parquet(f"{out_dir}/heatmap_cells")
        delay_scatter_density(rows).write.parquet(f"{out_dir}/scatter_density")
    finally:
        rows.unpersist()
    return corr


def approx_feature_quantiles(typed: DataFrame, points: int = 32,
                             relative_error: float = 0.0005) -> DataFrame:
    """Approximate k/points quantiles (k = 1..points-1) of each feature: candidate split points.

    One pass with a Greenwald-Khanna sketch per feature; each value is taken from the data
    and its rank is within ``relative_error × n`` of the target rank.
    """
    probs = [k / points for k in range(1, points)]
    accuracy = int(round(1.0 / relative_error))
    aggs = [F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
            for c in config.FEATURE_COLUMNS]
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("values"))
                      for c in config.FEATURE_COLUMNS])
    per_feature = typed.agg(*aggs).select(F.inline(cells))
    return per_feature.select(
        "feature", F.posexplode("values").alias("pos", "value")).select(
        "feature", (F.col("pos") + 1).cast("int").alias("k"), "value")


def approx_category_cardinality(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of each categorical column (one pass)."""
    aggs = [F.approx_count_distinct(c, rsd).alias(c) for c in config.CATEGORICAL_COLUMNS]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("bigint").alias("distinct_estimate"))
                      for c in config.CATEGORICAL_COLUMNS])
    return typed.agg(*aggs).select(F.inline(cells))


# Reference SQL (DuckDB).
_TYPED = sql_expr.typed_cte_sql()
CLASS_COUNTS_SQL = (f"WITH {_TYPED} SELECT {sql_expr.delay_class_sql('ArrDelay')} AS classLabel, "
                    f"count(*) AS n_rows FROM typed GROUP BY 1")

HUB_DELAY_PROFILE_SQL = (f"WITH {_TYPED} SELECT Origin, {sql_expr.delay_class_sql('ArrDelay')} AS classLabel, "
                         f"count(*) AS n_rows FROM typed GROUP BY 1, 2")


def _corr_sql() -> str:
    cols = config.INT_COLUMNS
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if a == b:
                parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS row_pos, {j} AS col_pos, "
                             f"CAST(1.0 AS DOUBLE) AS corr")
                continue
            else:
                v = (f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
                     f"covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS row_pos, {j} AS col_pos, "
                         f"CAST({v} AS DOUBLE) AS corr FROM typed")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"WITH {_TYPED} SELECT col_a, col_b, corr FROM ({_corr_sql()})"
CORRELATION_HEATMAP_CELLS_SQL = (
    f"WITH {_TYPED} SELECT CAST(row_pos AS INTEGER) AS row_pos, CAST(col_pos AS INTEGER) AS col_pos, "
    f"col_a AS row_label, col_b AS col_label, round_even(corr, 2) AS value FROM ({_corr_sql()})")
DELAY_SCATTER_DENSITY_SQL = (
    f"WITH {_TYPED} SELECT CAST(floor(ArrDelay / 1) AS BIGINT) AS arr_bin, "
    f"CAST(floor(DepDelay / 1) AS BIGINT) AS dep_bin, count(*) AS n_flights FROM typed GROUP BY 1, 2")
EXPLORE_TABLE_SQL = CORRELATION_MATRIX_SQL

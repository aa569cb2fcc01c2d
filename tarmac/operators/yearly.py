"""Years compared and combined: stored sketches of each year's values, and how far years differ.

A year is summarised once. Any set of years then needs only its summaries, whose size depends on
their accuracy and not on the number of flights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import sql_expr
from tarmac.operators import cleaning

# Sketch sizes. Ranks from quantile sketches are off by about 0.0002 of the rows and marks lie 0.00025 of them
# apart, together far below the 0.001 promised; distinct values are counted exactly up to 2^18 of them.
QUANTILE_K = 16384
MARKS = 4096
DISTINCT_LG_K = 18
QUANTILES = 32
NEW_VALUE_COLUMNS = ("TailNum", "Origin", "Dest")


def _stack(typed: DataFrame, columns: tuple[str, ...], *keep: str) -> DataFrame:
    """One row per flight and column: the kept columns, the column's ``feature`` name and its ``value``."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return typed.select(*keep, F.inline(cells))


# --- quantiles of any set of years ----------------------------------------------------------

def feature_sketches(flights: DataFrame) -> DataFrame:
    """(load_year, feature, sketch): a mergeable quantile sketch of every feature for each Year text."""
    typed = cleaning.type_flight_columns(flights.withColumn("load_year", F.col("Year")), keep=("load_year",))
    sketches = typed.groupBy("load_year").agg(
        *[F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), QUANTILE_K).alias(c) for c in config.FEATURE_COLUMNS])
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in config.FEATURE_COLUMNS])
    return sketches.select("load_year", F.inline(cells))


def request_feature_quantiles(sketches: DataFrame, request_years: DataFrame) -> DataFrame:
    """(request_id, feature, k, value): the k/32 quantiles of each feature over the years of every request.

    ``request_years(request_id, year)`` lists the years. Merging sketches anew for every set of years would take
    longest by far. Flights up to a value add up over years, so the marks of the selectable years, a few
    thousand numbers each, go to every task, which adds those that a request selects.
    """
    selectable = [str(y) for y in range(config.FIRST_YEAR, config.LAST_YEAR + 1)]
    steps = F.lit([i / MARKS for i in range(MARKS + 1)])
    found = sketches.filter(F.col("load_year").isin(selectable)).select(
        "load_year", "feature", F.kll_sketch_get_n_bigint("sketch").alias("n"),
        F.kll_sketch_get_quantile_bigint("sketch", steps).alias("marks")).collect()
    tables = []
    for feature in config.FEATURE_COLUMNS:
        own = [r for r in found if r["feature"] == feature]
        values = np.unique(np.array([r["marks"] for r in own], np.int64))
        upto = np.zeros((len(selectable), len(values)))
        for r in own:
            # The mark of a step is the first value that covers this share of the flights.
            covers = np.ceil(np.arange(-1, MARKS + 1).clip(0) * r["n"] / MARKS)
            upto[selectable.index(r["load_year"])] = covers[np.searchsorted(r["marks"], values, "right")]
        tables.append((values, upto))
    shares = np.arange(1, QUANTILES) / QUANTILES

    def quantiles(years: pa.Array) -> pa.Array:
        out = []
        for chosen in years.to_pylist():
            rows, cells = [y - config.FIRST_YEAR for y in chosen], []
            for values, upto in tables:
                covered = upto[rows].sum(axis=0)
                if len(covered) and covered[-1]:
                    cells.append(values[np.searchsorted(covered, shares * covered[-1])])
            out.append(np.concatenate(cells) if cells else None)
        return pa.array(out, pa.list_(pa.int64()))

    # Requests are few bytes but some work each, so they are spread over all tasks.
    tasks = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = request_years.filter(F.col("year").between(config.FIRST_YEAR, config.LAST_YEAR)).repartition(
        tasks, "request_id").groupBy("request_id").agg(F.collect_set("year").alias("years"))
    each = chosen.select("request_id", F.posexplode(F.arrow_udf(quantiles, "array<bigint>")("years")).alias("place", "value"))
    feature = F.element_at(F.lit(list(config.FEATURE_COLUMNS)), F.expr(f"CAST(place DIV {QUANTILES - 1} AS INT) + 1"))
    return each.select("request_id", feature.alias("feature"), (F.col("place") % (QUANTILES - 1) + 1).alias("k"),
                       F.col("value").cast("double"))


# --- values that no earlier year has ------------------------------------------------------------

def value_sketches(typed: DataFrame) -> DataFrame:
    """(Year, column_name, sketch): the distinct airports and aircraft of each year."""
    return _stack(typed, NEW_VALUE_COLUMNS, "Year").groupBy("Year", F.col("feature").alias("column_name")).agg(
        F.theta_sketch_agg(F.encode("value", "utf-8"), DISTINCT_LG_K).alias("sketch"))


def new_values_by_year(sketches: DataFrame) -> DataFrame:
    """Per year and column: estimates of its distinct values, and of those that no earlier year has.

    ``sketches`` is the output of ``value_sketches``, a row a year and column.
    """
    earlier = sketches.select("column_name", F.col("Year").alias("before"), F.col("sketch").alias("old"))
    seen = sketches.select("Year", "column_name").join(earlier, "column_name").filter("before < Year").groupBy(
        "Year", "column_name").agg(F.theta_union_agg("old", DISTINCT_LG_K).alias("seen"))
    new = F.when(F.col("seen").isNull(), F.theta_sketch_estimate("sketch")).otherwise(
        F.theta_sketch_estimate(F.theta_difference("sketch", "seen")))
    return sketches.join(seen, ["Year", "column_name"], "left").select(
        "Year", "column_name", F.theta_sketch_estimate("sketch").alias("distinct_estimate"), new.alias("new_estimate"))


# --- drift ------------------------------------------------------------------------------------------

def value_counts(typed: DataFrame) -> DataFrame:
    """(feature, value, Year, n): flights per value of every feature and of the arrival delay, by year."""
    return _stack(typed, (*config.FEATURE_COLUMNS, config.TARGET), "Year").groupBy("feature", "value", "Year").agg(
        F.count("*").alias("n"))


def feature_drift_by_year(counts: DataFrame) -> DataFrame:
    """(Year, feature, drift): the largest gap between the value shares of a year and of all earlier years.

    The gap is that of the two cumulative distributions (Kolmogorov-Smirnov). ``counts`` is the output of
    ``value_counts``, so the work depends on how many values there are, not on how many flights.
    """
    years = sorted(r["Year"] for r in counts.select("Year").distinct().collect())
    later = F.filter(F.lit(years[1:]).cast("array<int>"), lambda y: y >= F.col("Year"))
    own = F.col("target") == F.col("Year")
    sides = counts.withColumn("target", F.explode(later)).groupBy("target", "feature", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before"))
    whole = Window.partitionBy("target", "feature")
    upto = whole.orderBy("value")
    gap = F.abs(F.sum("own").over(upto) / F.sum("own").over(whole) - F.sum("before").over(upto) / F.sum("before").over(whole))
    return sides.withColumn("gap", gap).groupBy(F.col("target").alias("Year"), "feature").agg(F.max("gap").alias("drift"))


# Reference SQL (DuckDB).
FEATURE_DRIFT_BY_YEAR_SQL = (
    f"WITH {sql_expr.typed_cte_sql()}, cells AS (" + " UNION ALL ".join(
        f"SELECT Year, '{c}' AS feature, {c} AS value FROM typed" for c in (*config.FEATURE_COLUMNS, config.TARGET))
    + """), years AS (SELECT DISTINCT Year AS target FROM typed),
sides AS (SELECT target, feature, value, count(*) FILTER (WHERE Year = target) AS own,
  count(*) FILTER (WHERE Year < target) AS before FROM cells JOIN years ON Year <= target GROUP BY ALL),
sums AS (SELECT target, feature, sum(own) OVER upto / sum(own) OVER whole AS a,
  sum(before) OVER upto / nullif(sum(before) OVER whole, 0) AS b FROM sides
  WINDOW whole AS (PARTITION BY target, feature), upto AS (PARTITION BY target, feature ORDER BY value))
SELECT target AS Year, feature, max(abs(a - b)) AS drift FROM sums WHERE b IS NOT NULL GROUP BY ALL""")
NEW_VALUES_BY_YEAR_SQL = f"WITH {sql_expr.typed_cte_sql()} " + " UNION ALL ".join(
    f"SELECT Year, '{c}' AS column_name, count(*) AS distinct_estimate, count(*) FILTER (WHERE Year = first) AS new_estimate "
    f"FROM (SELECT DISTINCT Year, {c}, min(Year) OVER (PARTITION BY {c}) AS first FROM typed) GROUP BY Year"
    for c in NEW_VALUE_COLUMNS)

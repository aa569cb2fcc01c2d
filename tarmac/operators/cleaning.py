"""Cleaning and typing of the raw on-time table.

All steps are narrow transformations (projections and filters), so they fuse into the
Parquet scan's code-generated stage: no shuffle, and the cancellation filter reaches the
reader as a pushed predicate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions import clock_minutes, parse_int, sql_expr


def drop_leakage_columns(flights: DataFrame) -> DataFrame:
    """Remove the columns known only after landing; names absent from the table are ignored."""
    return flights.drop(*config.LEAKAGE_COLUMNS)


def not_cancelled(c: Column | str = config.CANCELLED) -> Column:
    """True only for the exact one-character text ``0`` (``0.0``, ``' 0'`` and NULL fail)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == F.lit("0"), F.lit(False))


def filter_not_cancelled(flights: DataFrame) -> DataFrame:
    """Keep flights whose Cancelled field is exactly ``0``, then drop both cancellation columns.

    Written as a plain equality so the Parquet reader receives it as a pushed filter.
    """
    return flights.where(F.col(config.CANCELLED) == "0").drop(*config.CANCELLATION_COLUMNS)


def drop_null_rows(flights: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or in ``subset``); the text ``NA`` is a value.

    Expressed as IS NOT NULL conjuncts, which reach the Parquet reader as pushed filters.
    """
    return flights.where(_all_present(list(subset or flights.columns)))


def clean_table(flights: DataFrame) -> DataFrame:
    """Leakage columns dropped, non-cancelled rows kept, then rows with a NULL left dropped.

    The order matters: a NULL in a column removed by the first two steps costs no row.
    """
    return (flights.transform(drop_leakage_columns)
            .transform(filter_not_cancelled)
            .transform(drop_null_rows))


def clock_to_minutes(flights: DataFrame) -> DataFrame:
    """Row key and the three clock columns as minutes since midnight (NULL when not hhmm text)."""
    return flights.select(
        config.ROW_ID, *[clock_minutes(c).alias(c) for c in config.CLOCK_COLUMNS])


def cast_ints_or_drop(flights: DataFrame) -> DataFrame:
    """Row key and the nine numeric columns as integers; rows where any fails are dropped."""
    typed = flights.select(
        config.ROW_ID, *[parse_int(c).alias(c) for c in config.INT_COLUMNS])
    return typed.dropna(how="any", subset=list(config.INT_COLUMNS))


def type_columns(cleaned: DataFrame, keep: tuple[str, ...] = (),
                 key: tuple[str, ...] = (config.ROW_ID,)) -> DataFrame:
    """Typed table from cleaned rows: clocks as minutes, nine integers, categorical text kept.

    Rows where any of the twelve conversions fails are dropped. ``key`` names the record
    key columns placed first; columns named in ``keep`` are carried along unchanged.

    The conversions are unpacked from one struct. As plain columns they would be computed twice,
    since Spark moves the filter on their results below them.
    """
    converted = [clock_minutes(c).alias(c) for c in config.CLOCK_COLUMNS] + [parse_int(c).alias(c) for c in config.INT_COLUMNS]
    names = [*config.CLOCK_COLUMNS, *config.INT_COLUMNS]
    body = [c for c in config.typed_columns() if c != config.ROW_ID]
    texts = [c for c in dict.fromkeys([*key, *body, *keep]) if c not in names]
    typed = cleaned.select(*texts, F.inline(F.array(F.struct(*converted))))
    return typed.where(_all_present(names)).select(*key, *body, *keep)


def conversions_ok() -> Column:
    """True when all twelve conversions of a raw row succeed."""
    return reduce(lambda a, b: a & b,
                  [clock_minutes(c).isNotNull() for c in config.CLOCK_COLUMNS]
                  + [parse_int(c).isNotNull() for c in config.INT_COLUMNS])


def type_flight_columns(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw flights to the typed table: clean, then convert and drop failed conversions."""
    return type_columns(clean_table(flights), keep)


def _all_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def loss_flags(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per raw row, whether it survives each cleaning step (columns not_cancelled, no_nulls, typed).

    Columns named in ``keep`` come first.
    """
    kept = list(config.clean_columns())
    nc = not_cancelled()
    no_nulls = nc & _all_present(kept)
    typed = no_nulls & conversions_ok()
    return flights.select(*keep, nc.alias("not_cancelled"), no_nulls.alias("no_nulls"),
                          typed.alias("typed"))


LOSS_STAGES = ("raw", "not_cancelled", "no_nulls", "typed")


def loss_counts(flags: DataFrame) -> DataFrame:
    """One row of survivor counts (raw, not_cancelled, no_nulls, typed) from ``loss_flags``."""
    return flags.agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count_if(F.col(s)).alias(s) for s in LOSS_STAGES[1:]])


def unpivot_loss_counts(counts: DataFrame) -> DataFrame:
    """Four rows (step, stage, rows) from the one-row survivor counts."""
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"),
                 F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
        for i, s in enumerate(LOSS_STAGES)])
    return counts.select(F.inline(steps))


def cleaning_loss_report(flights: DataFrame) -> DataFrame:
    """Rows surviving each step: raw, not_cancelled, no_nulls, typed. One scan, one tiny aggregate."""
    return unpivot_loss_counts(loss_counts(loss_flags(flights)))


def year_coverage(flights: DataFrame) -> DataFrame:
    """Per Year text: raw and typed rows, and the share of rows each cleaning step loses.

    A lost row counts for the first step that drops it, so the shares and the typed part sum to 1.
    """
    n = loss_flags(flights, keep=("Year",)).groupBy("Year").agg(
        F.count("*").alias("raw_rows"), *[F.count_if(F.col(s)).alias(s) for s in LOSS_STAGES[1:]])
    raw = F.col("raw_rows")
    return n.select("Year", "raw_rows", F.col("typed").alias("typed_rows"),
                    ((raw - F.col("not_cancelled")) / raw).alias("cancelled_share"),
                    ((F.col("not_cancelled") - F.col("no_nulls")) / raw).alias("null_share"),
                    ((F.col("no_nulls") - F.col("typed")) / raw).alias("untyped_share"))


def first_emptying_step(report_rows: list) -> str | None:
    """Name of the step that removed the last row, given collected loss-report rows."""
    for row in sorted(report_rows, key=lambda r: r["step"]):
        if row["rows"] == 0:
            return row["stage"]
    return None



# Reference SQL (DuckDB) for the cleaning and typing jobs.
_RAW = ", ".join(config.RAW_COLUMNS)
DROP_LEAKAGE_COLUMNS_SQL = "SELECT " + ", ".join(
    c for c in (config.ROW_ID,) + config.RAW_COLUMNS if c not in config.LEAKAGE_COLUMNS
) + " FROM ontime_rows"
FILTER_NOT_CANCELLED_SQL = "SELECT " + ", ".join(
    c for c in (config.ROW_ID,) + config.RAW_COLUMNS if c not in config.CANCELLATION_COLUMNS
) + " FROM ontime_rows WHERE Cancelled = '0'"
DROP_NULL_ROWS_SQL = (f"SELECT row_id, {_RAW} FROM ontime_rows WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in (config.ROW_ID,) + config.RAW_COLUMNS))
CLEAN_TABLE_SQL = (f"SELECT {', '.join(config.clean_columns())} FROM ontime_rows "
                   f"WHERE {sql_expr.clean_where_sql()}")
CLOCK_TO_MINUTES_SQL = ("SELECT row_id, " + ", ".join(
    f"{sql_expr.clock_sql(c)} AS {c}" for c in config.CLOCK_COLUMNS) + " FROM ontime_rows")
CAST_INTS_OR_DROP_SQL = ("SELECT * FROM (SELECT row_id, " + ", ".join(
    f"{sql_expr.parse_int_sql(c)} AS {c}" for c in config.INT_COLUMNS) + " FROM ontime_rows) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in config.INT_COLUMNS))
TYPE_FLIGHT_COLUMNS_SQL = f"WITH {sql_expr.typed_cte_sql()} SELECT * FROM typed"
_FLAGS = f"""
WITH flags AS (
  SELECT Year, coalesce(Cancelled = '0', false) AS nc,
         coalesce({sql_expr.clean_where_sql()}, false) AS nn,
         coalesce({sql_expr.clean_where_sql()}, false) AND {" AND ".join(
             f"{sql_expr.clock_sql(c)} IS NOT NULL" for c in config.CLOCK_COLUMNS)}
           AND {" AND ".join(f"{sql_expr.parse_int_sql(c)} IS NOT NULL" for c in config.INT_COLUMNS)} AS ty
  FROM ontime_rows)"""
CLEANING_LOSS_REPORT_SQL = _FLAGS + """
SELECT 1 AS step, 'raw' AS stage, count(*) AS "rows" FROM flags
UNION ALL SELECT 2, 'not_cancelled', count(*) FILTER (WHERE nc) FROM flags
UNION ALL SELECT 3, 'no_nulls', count(*) FILTER (WHERE nn) FROM flags
UNION ALL SELECT 4, 'typed', count(*) FILTER (WHERE coalesce(ty, false)) FROM flags
"""
YEAR_COVERAGE_SQL = _FLAGS + """
SELECT Year, count(*) AS raw_rows, count(*) FILTER (WHERE ty) AS typed_rows,
  count(*) FILTER (WHERE NOT nc) / count(*) AS cancelled_share,
  count(*) FILTER (WHERE nc AND NOT nn) / count(*) AS null_share,
  count(*) FILTER (WHERE nn AND NOT ty) / count(*) AS untyped_share
FROM flags GROUP BY Year
"""

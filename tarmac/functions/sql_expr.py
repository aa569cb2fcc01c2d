"""The same conversions written as portable SQL text (DuckDB dialect).

These build the reference SQL that states, independently of Spark, what several jobs
return; the test suite runs that SQL in DuckDB over the same Parquet tables and compares.
"""

from __future__ import annotations

from tarmac import config

_WS = r"[\t\n\x0B\f\r ]"


def parse_int_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    whole = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    sign = f"regexp_extract({t}, '^([+-]?)', 1)"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({sign} || CASE WHEN {whole} = '' THEN '0' ELSE {whole} END AS INTEGER) END)")


def clock_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,4}}') "
            f"THEN (CAST({c} AS INTEGER) // 100) * 60 + CAST({c} AS INTEGER) % 100 END)")


def clean_where_sql() -> str:
    kept = " AND ".join(f"{c} IS NOT NULL" for c in config.clean_columns())
    return f"Cancelled = '0' AND {kept}"


def typed_cte_sql(source: str = "ontime_rows") -> str:
    """``typed AS (...)``: the typed flight table, as a CTE over ``source``."""
    cols = []
    for c in config.typed_columns():
        if c in config.CLOCK_COLUMNS:
            cols.append(f"{clock_sql(c)} AS {c}")
        elif c in config.INT_COLUMNS:
            cols.append(f"{parse_int_sql(c)} AS {c}")
        else:
            cols.append(c)
    converted = " AND ".join(f"{c} IS NOT NULL"
                             for c in config.CLOCK_COLUMNS + config.INT_COLUMNS)
    return (f"converted AS (SELECT {', '.join(cols)} FROM {source} WHERE {clean_where_sql()}), "
            f"typed AS (SELECT * FROM converted WHERE {converted})")


def delay_class_sql(c: str, width: int = config.DEFAULT_CLASS_WIDTH) -> str:
    return (f"CAST(CASE WHEN {c} <= 0 THEN 0 ELSE least({c}, {config.DELAY_CAP}) // {width} + 1 END "
            f"AS INTEGER)")

"""Raw yearly CSV files, held as lines (path, line_no, text), parsed into text columns.

Line 1 of each file is its header; files may list the 29 columns in any order, so every
data line is aligned by the header of its own file, never by position. Fields are split at
commas; only a field wrapped in double quotes may hold commas. It loses its quotes, and a
doubled quote inside it is one quote. A quote anywhere else is a character like any other. Empty and empty-quoted fields are NULL; ``NA`` stays text.

Parsing is a projection over the lines plus a join with the headers, one row per file, which
Spark ships to every task where its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import config
from tarmac.session import write_and_read

# One field after its comma: wrapped in quotes from comma to comma, or anything up to the next comma.
_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'


def file_year(path: Column | str = "path") -> Column:
    """The four-digit year in a file name such as ``drop-001-2/1999.csv``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([0-9]{4})\.csv$", 1).try_cast("int")


def split_fields(text: Column | str = "text") -> Column:
    """The raw fields of one CSV line (quotes still on), trailing empty fields kept."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A field without its surrounding quotes; doubled quotes inside become one; empty → NULL."""
    inner = F.when(field.rlike(r'(?s)\A".*"\z'),
                   F.regexp_replace(F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1), '""', '"')) \
        .otherwise(field)
    return F.when(inner != "", inner)


def parsed_fields(text: Column | str = "text") -> Column:
    return F.transform(split_fields(text), unquote)


def headers(lines: DataFrame) -> DataFrame:
    """(path, header): the column names of each file's line 1."""
    return lines.where(F.col("line_no") == 1).select(
        "path", F.transform(split_fields("text"), lambda f: F.coalesce(unquote(f), F.lit("")))
        .alias("header"))


def header_is_complete(header: Column) -> Column:
    """The header names each of the 29 columns exactly once and nothing else."""
    expected = F.array(*[F.lit(c) for c in config.RAW_COLUMNS])
    return ((F.size(header) == len(config.RAW_COLUMNS))
            & (F.size(F.array_distinct(header)) == len(config.RAW_COLUMNS))
            & F.forall(header, lambda n: F.array_contains(expected, n)))


def aligned_columns(header: str = "header", fields: str = "fields") -> list[Column]:
    """The 29 columns, each taken from the field at its name's position in the header."""
    out = []
    for c in config.RAW_COLUMNS:
        position = F.array_position(F.col(header), F.lit(c)).cast("int")
        out.append(F.get(F.col(fields), position - 1).alias(c))
    return out


def _select_years(lines: DataFrame, years: list[int] | None) -> DataFrame:
    if years is None:
        years = list(range(config.FIRST_YEAR, config.LAST_YEAR + 1))
    return lines.where(file_year().isin(sorted(set(years))))


def check_headers(file_headers: DataFrame) -> None:
    """Fail when a header does not name exactly the 29 columns, naming every such file."""
    bad = file_headers.where(~header_is_complete(F.col("header"))).select("path").orderBy("path").collect()
    if bad:
        paths = ", ".join(r["path"] for r in bad)
        raise ValueError(f"header does not name exactly the {len(config.RAW_COLUMNS)} columns: {paths}")


def parse_lines(lines: DataFrame, years: list[int] | None = None) -> DataFrame:
    """path, line_no, file_year and the 29 text columns of every non-empty data line."""
    selected = _select_years(lines, years)
    file_headers = headers(selected)
    check_headers(file_headers)
    data = selected.where((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = data.join(file_headers, on="path")
    return joined.select("path", "line_no", file_year().alias("file_year"), "header",
                         parsed_fields("text").alias("fields")).select(
        "path", "line_no", "file_year", *aligned_columns())


def ingest_year_files(lines: DataFrame, years: list[int] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Rows of every file of the selected years (default 1987-2008), aligned by header name.

    With ``out_dir`` the rows are written there partitioned by ``file_year`` and read back.
    """
    rows = parse_lines(lines, years)
    if out_dir:
        # Rows of a year are brought together first, or every task would write a file for every year.
        rows = write_and_read(rows.hint("rebalance", "file_year"), out_dir, ("file_year",))
    return rows.select("path", "line_no", *config.RAW_COLUMNS)


def scan_year_csv(lines: DataFrame, year: int) -> DataFrame:
    """Rows of every file named for one year, in whatever drop folder it sits."""
    return parse_lines(lines, [year]).select("path", "line_no", *config.RAW_COLUMNS)


def union_years(lines: DataFrame, years: list[int]) -> DataFrame:
    """Bag union of the listed years' rows (a repeated year is read once), aligned by name."""
    return parse_lines(lines, sorted(set(years))).select(*config.RAW_COLUMNS)


def validate_year_headers(lines: DataFrame) -> DataFrame:
    """Per file: its year, whether the header is complete, and counts of data, blank, short,
    long and other-year lines (one aggregate per file after a broadcast header join)."""
    file_headers = headers(lines)
    joined = lines.join(file_headers, on="path", how="left").select(
        "path", "line_no", "header", parsed_fields("text").alias("fields"),
        ((F.col("line_no") > 1) & (F.col("text") == "")).alias("blank"),
        ((F.col("line_no") > 1) & (F.col("text") != "")).alias("data"))
    n_fields, n_header = F.size("fields"), F.size("header")
    year_field = F.get(F.col("fields"),
                       F.array_position(F.col("header"), F.lit("Year")).cast("int") - 1)
    year_text = file_year().cast("string")
    data = F.col("data")
    per_file = joined.groupBy("path").agg(
        F.any_value("header", True).alias("header"),
        F.count_if(data).alias("data_lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(data & (n_fields < n_header)).alias("short_lines"),
        F.count_if(data & (n_fields > n_header)).alias("long_lines"),
        F.count_if(data & ~F.coalesce(year_field == year_text, F.lit(False))).alias("other_year_lines"))
    return per_file.select(
        "path", file_year().alias("file_year"),
        F.coalesce(header_is_complete(F.col("header")), F.lit(False)).alias("header_ok"),
        *[F.col(c).cast("bigint").alias(c)
          for c in ("data_lines", "blank_lines", "short_lines", "long_lines", "other_year_lines")])


def file_years(lines: DataFrame) -> list[int]:
    """Distinct years named by the files (a handful of values)."""
    rows = (lines.where(F.col("line_no") == 1).select(file_year().alias("y")).distinct()
            .where(F.col("y").isNotNull()).collect())
    return sorted(r["y"] for r in rows)


def latest_file_year(lines: DataFrame) -> int:
    years = file_years(lines)
    if not years:
        raise ValueError("no yearly file found")
    return years[-1]

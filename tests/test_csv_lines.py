"""Parsing raw yearly CSV lines. The lines below are made up for the test."""

from __future__ import annotations

import pytest

from tarmac import config
from tarmac.sources import csv_lines

HEADER = ",".join(config.RAW_COLUMNS)
REORDERED = ",".join(reversed(config.RAW_COLUMNS))


def _line(values: dict, order=config.RAW_COLUMNS):
    return ",".join(values.get(c, "NA") for c in order)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, text string")


def test_alignment_quotes_and_odd_lines(spark):
    a = {"Year": "1999", "Month": "1", "UniqueCarrier": '"C5"', "TailNum": '"N1,2"', "Origin": '"A""B"',
         "Dest": '""', "Distance": ""}
    b = dict(a, Year="1999", Month="2")
    rows = [
        ("d0/1999.csv", 1, HEADER),
        ("d0/1999.csv", 2, _line(a)),
        ("d0/1999.csv", 3, ""),
        ("d0/1999.csv", 4, "1999,3"),
        ("d0/1999.csv", 5, _line(a) + ",extra"),
        ("d1/1999.csv", 1, REORDERED),
        ("d1/1999.csv", 2, _line(b, tuple(reversed(config.RAW_COLUMNS)))),
        ("d1/2000.csv", 1, HEADER),
        ("d1/2000.csv", 2, _line(dict(a, Year="1999"))),
    ]
    lines = _lines(spark, rows)
    got = {(r["path"], r["line_no"]): r.asDict() for r in csv_lines.scan_year_csv(lines, 1999).collect()}
    assert set(got) == {("d0/1999.csv", 2), ("d0/1999.csv", 4), ("d0/1999.csv", 5), ("d1/1999.csv", 2)}
    first = got[("d0/1999.csv", 2)]
    assert first["UniqueCarrier"] == "C5" and first["TailNum"] == "N1,2" and first["Origin"] == 'A"B'
    assert first["Dest"] is None and first["Distance"] is None and first["TaxiIn"] == "NA"
    short = got[("d0/1999.csv", 4)]
    assert short["Month"] == "3" and short["DayofMonth"] is None
    assert got[("d1/1999.csv", 2)]["Month"] == "2" and got[("d1/1999.csv", 2)]["TailNum"] == "N1,2"
    assert csv_lines.union_years(lines, [1999, 1999, 2000]).count() == 5
    assert csv_lines.scan_year_csv(lines, 1990).count() == 0

    checks = {r["path"]: r.asDict() for r in csv_lines.validate_year_headers(lines).collect()}
    d0 = checks["d0/1999.csv"]
    assert d0["header_ok"] and d0["file_year"] == 1999
    assert (d0["data_lines"], d0["blank_lines"], d0["short_lines"], d0["long_lines"]) == (3, 1, 1, 1)
    assert checks["d1/2000.csv"]["other_year_lines"] == 1
    assert checks["d1/1999.csv"]["other_year_lines"] == 0


def test_only_wrapped_fields_are_quoted(spark):
    texts = ['a,5" x,b,c', '"a,b",c', '"a""b",', ',,', '', '"open,b', '"a"b,c']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").orderBy("i")
    assert [r[0] for r in df.select(csv_lines.parsed_fields("text")).collect()] == [
        ["a", '5" x', "b", "c"], ["a,b", "c"], ['a"b', None], [None] * 3, [None], ['"open', "b"], ['"a"b', "c"]]


def test_a_year_without_a_file_gives_no_rows(spark, scratch):
    lines = _lines(spark, [("d0/2001.csv", 1, HEADER), ("d0/2001.csv", 2, "2001")])
    assert csv_lines.ingest_year_files(lines, [1990], f"{scratch}/none").count() == 0
    assert csv_lines.ingest_year_files(lines, [2001], f"{scratch}/one").count() == 1


def test_bad_header_fails_the_ingest(spark):
    lines = _lines(spark, [("d0/2001.csv", 1, HEADER.replace("Year", "year")),
                           ("d0/2001.csv", 2, "2001")])
    with pytest.raises(ValueError):
        csv_lines.ingest_year_files(lines, [2001]).count()
    row = csv_lines.validate_year_headers(lines).collect()[0]
    assert not row["header_ok"]


def test_ingest_covers_every_selected_file(spark, small):
    from tarmac.sources.tables import read_table
    lines = read_table(spark, small, "ontime_csv_lines")
    rows = csv_lines.ingest_year_files(lines)
    expected = (lines.where("line_no > 1 AND text != ''")
                .where(csv_lines.file_year().between(config.FIRST_YEAR, config.LAST_YEAR)).count())
    assert rows.count() == expected


@pytest.mark.parametrize("ending", ["\u2028", "\r", "\n", "\x85"])
def test_a_character_after_the_closing_quote_keeps_the_quotes(spark, ending):
    line = spark.createDataFrame([(f'"q"{ending},"r"',)], "text string")
    assert line.select(csv_lines.parsed_fields("text")).first()[0] == [f'"q"{ending}', "r"]

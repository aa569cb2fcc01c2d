"""Reading yearly CSV files from a folder. The flights are made up for the test."""

from __future__ import annotations

import os

import pytest
from conftest import canonical, spark_rows

from tarmac import config
from tarmac.sources import csv_files, csv_lines


def _write(folder, name, lines):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(lines) + "\n")


def test_files_with_any_column_order_read_like_their_lines(spark, scratch):
    columns, turned = config.RAW_COLUMNS, tuple(reversed(config.RAW_COLUMNS))
    flight = {"Year": "1999", "TailNum": '"N1,2"', "Origin": '"A""B"', "Dest": '""', "Distance": "", "UniqueCarrier": '5" x'}
    files = {
        "1999.csv": [",".join(columns), ",".join(flight.get(c, "NA") for c in columns), "", "1999,3"],
        "drop-1/2000.csv": [",".join(turned), ",".join(flight.get(c, "NA") for c in turned) + ",extra"],
        "drop-1/2001.csv": ["Year,Month", "2001,1"],
    }
    for name, lines in files.items():
        _write(scratch, name, lines)
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    want = csv_lines.union_years(spark.createDataFrame(rows, "path string, line_no bigint, text string"), [1999, 2000])
    got = csv_files.read_year_files(spark, scratch, [1999, 2000])
    assert got.columns == list(columns) and got.count() == 3
    assert canonical(spark_rows(got)) == canonical(spark_rows(want))
    assert csv_files.read_year_files(spark, scratch, [1990]).count() == 0
    with pytest.raises(ValueError, match="2001.csv"):
        csv_files.read_year_files(spark, scratch)

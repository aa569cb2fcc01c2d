"""Yearly CSV files as the publisher names them: ``<folder>/1999.csv``, or in drop folders below it.

Files may list the 29 columns in any order. Those with the same header are read in one scan by Spark's
CSV reader, and the scans are put together by column name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import config


def year_files(spark: SparkSession, folder: str, years: list[int]) -> list[str]:
    """Paths of the files of these years in ``folder`` and the folders directly below it."""
    names = "{" + ",".join(f"{year}.csv" for year in sorted(set(years))) + "}"
    jvm, found = spark.sparkContext._jvm, []
    for pattern in (f"{folder}/{names}", f"{folder}/*/{names}"):
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        statuses = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        found += [s.getPath().toString() for s in statuses or []]
    return sorted(found)


def read_year_files(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    """The 29 text columns of every row of the selected years' files (default 1987-2008).

    ``NA`` stays text and empty fields are NULL; short lines end in NULLs and surplus fields are
    dropped. A header that does not name exactly the 29 columns fails the read.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in year_files(spark, folder, years or list(range(config.FIRST_YEAR, config.LAST_YEAR + 1))):
        by_header.setdefault(tuple(reader.csv(path).columns), []).append(path)
    bad = [p for header, paths in by_header.items() if sorted(header) != sorted(config.RAW_COLUMNS) for p in paths]
    if bad:
        raise ValueError(f"header does not name exactly the {len(config.RAW_COLUMNS)} columns: {', '.join(bad)}")
    present = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in config.RAW_COLUMNS]
    scans = [reader.schema(", ".join(f"{c} string" for c in header)).csv(paths).select(*present)
             for header, paths in by_header.items()]
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in config.RAW_COLUMNS))
    return reduce(DataFrame.unionByName, scans) if scans else empty

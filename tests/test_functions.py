"""Scalar conversions of the on-time text fields, on small odd inputs built here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.functions import clock_minutes, delay_class, hash_bucket, parse_int


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_int_accepts_plain_decimals(spark):
    values = [" 12 ", "+5", "12.7", "-3.9", "7.", ".5", "-0.5", "\t42\n", "0007", "2147483647", "-2147483648"]
    assert _apply(spark, values, parse_int) == [12, 5, 12, -3, 7, 0, 0, 42, 7, 2147483647, -2147483648]


def test_parse_int_rejects_everything_else(spark):
    values = ["NA", "1e2", "1,024", "n/a", None, "", " ", ".", "+", "-", "99999999999", "2147483648",
              "1 2", "12a", "٣"]
    assert _apply(spark, values, parse_int) == [None] * len(values)


def test_parse_int_cuts_long_fractions(spark):
    assert _apply(spark, ["12.9999999999", "2147483647.9999999999", "-0.99999999999999999999"], parse_int) == [
        12, 2147483647, 0]


def test_line_ends_are_not_part_of_a_clock_time(spark):
    assert _apply(spark, ["930\n", "930\u2028", "930\u0085", "930\r\n"], clock_minutes) == [None] * 4


def test_clock_minutes(spark):
    values = ["5", "45", "930", "2359", "2400", "2575", "0", "NA", "-5", "12345", "24:00", " 930", "", None]
    assert _apply(spark, values, clock_minutes) == [5, 45, 570, 1439, 1440, 1575, 0] + [None] * 7


@pytest.mark.parametrize("width,cases", [
    (10, {-5: 0, 0: 0, 1: 1, 9: 1, 10: 2, 179: 18, 180: 19, 999: 19}),
    (50, {149: 3, 150: 4, 179: 4, 180: 4}),
    (1, {1: 2, 180: 181, 500: 181}),
])
def test_delay_class(spark, width, cases):
    got = _apply(spark, list(cases), lambda c: delay_class(c, width), "int")
    assert got == list(cases.values())


def test_delay_class_rejects_small_width():
    for bad in (0, -1, 2.5):
        with pytest.raises(ValueError):
            delay_class("ArrDelay", bad)


def test_hash_bucket_matches_md5_prefix(spark):
    keys = [0, 1, 4200001713, 9_000_000_000_123]
    got = _apply(spark, keys, lambda c: hash_bucket("split", c, 10), "bigint")
    want = [int(hashlib.md5(f"split:{k}".encode()).hexdigest()[:8], 16) % 10 for k in keys]
    assert got == want

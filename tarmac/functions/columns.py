"""Scalar conversions of the on-time text fields, as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import config

# The ASCII whitespace characters: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_CLOCK_TEXT = r"\A[0-9]{1,4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Number text to a 32-bit integer, or NULL when it is not a plain decimal number.

    Surrounding ASCII whitespace is ignored; an optional sign, digits and an optional
    fraction are accepted and the fraction is truncated toward zero (``12.7`` → 12,
    ``-3.9`` → -3, ``.5`` → 0). Exponents, thousands separators and values outside the
    32-bit range give NULL. Only the text before the point is converted, so fractions of any
    length are cut, never rounded.
    """
    text = F.trim(_col(c), F.lit(_ASCII_WHITESPACE))
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_DECIMAL_TEXT),
                  F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int")))


def clock_minutes(c: Column | str) -> Column:
    """``hhmm`` text (one to four ASCII digits) to minutes since midnight, else NULL.

    Short values count as left-padded (``5`` is 00:05). There is no range check, so
    ``2400`` gives 1440 and ``2575`` gives 1575.
    """
    text = _col(c)
    n = text.try_cast("int")
    return F.when(text.rlike(_CLOCK_TEXT), (F.floor(n / 100) * 60 + n % 100).cast("int"))


def delay_class(delay: Column | str, width: int = config.DEFAULT_CLASS_WIDTH) -> Column:
    """Arrival-delay class: 0 when on time or early, else ``min(delay, 180) div width + 1``."""
    if not isinstance(width, int) or isinstance(width, bool) or width < 1:
        raise ValueError(f"class width must be an integer of at least 1, got {width!r}")
    d = _col(delay)
    capped = F.least(d, F.lit(config.DELAY_CAP))
    return F.when(d <= 0, F.lit(0)).otherwise(F.floor(capped / width) + 1).cast("int")


def hash_bucket(salt: str, key: Column | str, buckets: int) -> Column:
    """Deterministic bucket of a record key: first 8 hex digits of md5("salt:key") mod buckets.

    Depends only on the key, so copies of a record always land in the same bucket and
    the result does not change with partitioning or re-execution.
    """
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % buckets).cast("int")


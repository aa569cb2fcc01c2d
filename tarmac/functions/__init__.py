"""Column expressions shared by the batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from tarmac.functions.columns import (
    clock_minutes,
    delay_class,
    hash_bucket,
    parse_int,
)

__all__ = ["clock_minutes", "delay_class", "hash_bucket", "parse_int"]

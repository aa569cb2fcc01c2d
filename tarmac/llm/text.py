"""What every text operator shares: the documents table, words, and calling Python on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import table_path

# A word is a run of anything but these ASCII blanks, which are also what bytes.split() cuts at.
BLANKS = b" \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(table_path(folder, "documents"))


def per_text(measure: Callable[[bytes], tuple], returns: str, text: Column | str = "text") -> Column:
    """A struct column of ``measure(text as UTF-8)`` for every row; a NULL text counts as empty.

    ``returns`` is the struct's DDL, such as ``"n long, ratio double"``. Texts arrive in Arrow
    batches, so memory holds one batch of whole texts at a time.
    """
    names = [part.split()[0] for part in returns.split(",")]

    def apply(texts: pa.Array) -> pa.Array:
        rows = [measure(t or b"") for t in texts.cast(_binary(texts)).to_pylist()]
        return pa.array([dict(zip(names, row)) for row in rows], type=kind)

    kind = arrow_struct(returns)
    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, f"struct<{','.join(':'.join(p.split()) for p in returns.split(','))}>")(text)


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(),
               "array<double>": pa.list_(pa.float64())}


def arrow_struct(ddl: str) -> pa.StructType:
    """The Arrow struct type of a flat DDL list of the types above."""
    return pa.struct([(name, ARROW_TYPES[kind]) for name, kind in (p.split() for p in ddl.split(","))])


def _binary(texts: pa.Array) -> pa.DataType:
    return pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8 bytes, NULL as empty."""
    texts = batch.column(column)
    return [t or b"" for t in texts.cast(_binary(texts)).to_pylist()]


def record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

"""Token ids as Parquet list columns, in order of document id, with indexes for selective reads.

Each file holds one range of ids in ascending order. Token lists are dictionary-encoded and ids
and offsets delta-encoded; small row groups and pages with column indexes let a reader fetch a few
documents, or only their lengths, without touching the other tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.encoding import default_tokenizer, encoded, shared_encoder
from tarmac.llm.text import read_documents
from tarmac.session import run_folder

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000

TOKENS = pa.schema([("doc_id", pa.int64()), ("segment_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("tokens", pa.list_(pa.int32()))])
PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    **{f"parquet.enable.dictionary#{column}": "false" for column in ("doc_id", "segment_start", "n_tokens")},
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` by ascending id.

    A row holds ``doc_id, segment, segment_start, n_tokens, tokens``: its segment is the file's
    place in the order and ``segment_start`` counts the ids before it in that segment. NULL texts
    are empty, NULL ids come first, repeated rows are written each, and an empty table gives an
    empty set of files. Other columns of ``docs`` are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = shared_encoder(tokenizer_file), 0
        for whole in batches:
            for i in range(0, whole.num_rows, PAGE_ROWS):
                batch = whole.slice(i, PAGE_ROWS)
                ids = list(encoded((t.as_py() for t in batch.column("text")), encoder, end_id))
                ends = np.cumsum([0, *map(len, ids)])
                tokens = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(start + ends[:-1]),
                     pa.array(np.diff(ends)), tokens], schema=TOKENS)
                start += int(ends[-1])

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, "doc_id long, segment_start long, n_tokens long, tokens array<int>"
    ).withColumn("segment", F.spark_partition_id()).write.options(**PARQUET).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids in the files before each document."""
    rows = spark.read.schema("doc_id long, segment_start long, n_tokens long, tokens array<int>, segment int"
                             ).parquet(path)
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row of two numbers for each file, so these fit in memory wherever the file list does.
    bases = rows.groupBy("segment").agg(F.sum("n_tokens").alias("n")).select(
        "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "segment").withColumn("start", F.col("base") + F.col("segment_start")).drop("base")


def tokens_crc32(tokens: pa.Array) -> pa.Array:
    """Checksum of each list of ids as little-endian unsigned 32-bit integers."""
    ends = tokens.offsets.to_numpy()
    ids = tokens.values.to_numpy().astype("<u4")
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents and report what they hold: one row per document."""
    path = f"{run_folder(spark, 'tokens')}/files"
    write_token_files(read_documents(spark, folder), path, tokenizer_file or default_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.arrow_udf(tokens_crc32, "long")("tokens").alias("ids_crc32"))

"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next, so that a lost executor costs one
stage's tasks at most: reject texts by their compression and repetition, keep one document of each
near-duplicate group, cut passages that earlier documents already hold, mix the sources to their
target weights in training order, and pack the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.compression_rules import keep_good_texts
from tarmac.llm.encoding import default_tokenizer
from tarmac.llm.mixing import mix_documents
from tarmac.llm.packing import pack_documents
from tarmac.llm.simhash import drop_near_copies
from tarmac.llm.suffix_dedup import cut_repeats
from tarmac.llm.text import read_documents
from tarmac.session import run_folder, write_and_read

# About 50 words: shorter repeats are common phrases and notices.
REPEATED_BYTES = 256
# Packing shares an executor's memory with the sort into training order, so its encoders remember less.
PACKING_PIECES = 60_000


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` after its texts changed, with their lengths brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(cut_repeats(docs, REPEATED_BYTES))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(mix_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack in training order, which is that of the mixture's files and of the rows in each."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long").alias("part")
    placed = docs.select("doc_id", "text", part, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return pack_documents(placed, default_tokenizer(), order=("part", "file", "row"), remembered=PACKING_PIECES)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the pieces of the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{folder}/stage_{number}")
    return docs

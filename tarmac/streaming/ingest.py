"""Ingest yearly CSV lines as they land: parse by their file's header, clean, type, append.

Each micro-batch of lines is parsed against the headers of every file seen so far (this
batch's line-1 rows are added to a header table first). Lines whose header has not arrived
yet wait in a pending table and are retried with the next batch. Survivors of cleaning and
typing are written to the flight table partitioned by ``Year`` and by ``batch_id``; every
write of a batch goes to that batch's own partitions with dynamic overwrite, so replaying a
batch after a stop rewrites the same files and no line is lost or repeated. A file whose
header does not name exactly the 29 columns stops the stream, as it fails the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tarmac import config
from tarmac.operators import cleaning
from tarmac.sources import csv_lines

KEY = ("path", "line_no")
HEADERS = "path string, header array<string>, batch_id bigint"
LINES = "path string, line_no bigint, text string"
FLIGHTS = ", ".join(
    ["path string", "line_no bigint", *(f"{c} {'string' if c in config.CATEGORICAL_COLUMNS else 'int'}"
                                        for c in config.typed_columns() if c != config.ROW_ID), "batch_id bigint"])


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Clean and type parsed lines keyed by (path, line_no), as the batch typing does."""
    return cleaning.type_columns(cleaning.clean_table(parsed), key=KEY)


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    lines = batch.select("path", "line_no", "text").cache()
    new_headers = csv_lines.headers(lines)
    csv_lines.check_headers(new_headers)
    (new_headers.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{out_dir}/headers"))
    known = spark.read.schema(HEADERS).parquet(f"{out_dir}/headers").select("path", "header") \
        .dropDuplicates(["path"])
    pending = _read_or_empty(spark, f"{out_dir}/pending/batch_id={batch_id - 1}", LINES)
    candidates = lines.where((F.col("line_no") > 1) & (F.col("text") != "")).unionByName(pending)
    matched = candidates.join(known, on="path", how="left").cache()

    waiting = matched.where(F.col("header").isNull()).select("path", "line_no", "text")
    waiting.write.mode("overwrite").parquet(f"{out_dir}/pending/batch_id={batch_id}")

    ready = matched.where(F.col("header").isNotNull())
    parsed = ready.select(
        "path", "line_no", "header", csv_lines.parsed_fields("text").alias("fields")).select(
        "path", "line_no", *csv_lines.aligned_columns())
    (typed_lines(parsed).withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "Year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Year", "batch_id").parquet(f"{out_dir}/flights"))
    matched.unpersist()
    lines.unpersist()


def start_ingest(lines: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Start ingesting a stream of (path, line_no, text) rows into ``out_dir/flights``."""
    writer = (lines.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flight table written so far, in the typed column order."""
    body = [c for c in config.typed_columns() if c != config.ROW_ID]
    return spark.read.schema(FLIGHTS).parquet(f"{out_dir}/flights").select(*KEY, *body)

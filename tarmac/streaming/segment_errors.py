"""Errors by carrier and airport while scores and the flights they belong to both stream in.

A score and its flight may arrive in any order and any time apart, and more than once. Both streams drop copies by
their key and are then joined, so each score comes out of the stream twice at most: when it is first seen, and when it
has met its flight. Running sums of both kinds are kept per model. What has been seen but not met has no flight yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import metrics
from tarmac.streaming.flights import latest_result, write_batch_result
from tarmac.streaming.metrics import start_on_disk

SUMS = "model string, segment string, value string, met boolean, n bigint, error double, squares double"


def _seen_and_met(scores: DataFrame, flights: DataFrame, regression_keys: list[str]) -> DataFrame:
    error = (F.col("prediction") - F.col("label").cast("double")).alias("error")
    usable = scores.filter(F.col("model").isin(regression_keys) & F.col("label").isNotNull() & F.col("prediction").isNotNull()
                           & ~F.isnan("prediction")).select("prediction_id", "model", "row_id", error).dropDuplicates(["prediction_id"])
    known = flights.select(F.col("row_id").alias("flight"), *metrics.SEGMENTS).dropDuplicates(["flight"])
    met = usable.join(known, F.expr("row_id = flight")).select("model", "error", F.lit(True).alias("met"), *metrics.SEGMENTS)
    nothing = [F.lit(None).cast("string").alias(c) for c in metrics.SEGMENTS]
    return usable.select("model", "error", F.lit(False).alias("met"), *nothing).unionByName(met)


def _add_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Sums up to this batch, from those up to the last one; a replayed batch writes the same again."""
    cells = F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).alias("value")) for c in metrics.SEGMENTS])
    new = batch.select("model", "met", "error", F.inline(cells)).select(
        "model", "segment", "value", "met", F.lit(1).cast("bigint").alias("n"), "error", (F.col("error") * F.col("error")).alias("squares"))
    spark = batch.sparkSession
    if batch_id:
        new = new.unionByName(spark.read.schema(SUMS).parquet(f"{out_dir}/sums/batch_id={batch_id - 1}"))
    sums = new.groupBy("model", "segment", "value", "met").agg(*[F.sum(c).alias(c) for c in ("n", "error", "squares")])
    write_batch_result(sums, f"{out_dir}/sums", batch_id)


def start_segment_errors(scores: DataFrame, flights: DataFrame, catalog: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Keep the sums behind ``segment_errors`` up to date in ``out_dir``."""
    rows = _seen_and_met(scores, flights, metrics.catalog_keys(catalog, "regression"))
    writer = (rows.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start_on_disk(scores.sparkSession, writer, once)


def segment_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """The errors of all scores so far, with the columns of ``prediction_errors_by_segment``.

    Scores whose flight has not arrived count under the value NULL.
    """
    sums = latest_result(spark, f"{out_dir}/sums")
    sign = F.when(F.col("met"), -1).otherwise(1)
    waiting = sums.groupBy("model", "segment").agg(*[F.sum(sign * F.col(c)).alias(c) for c in ("n", "error", "squares")]).filter("n > 0")
    values = sums.filter("met").select("model", "segment", "value", "n", "error", "squares").unionByName(
        waiting.withColumn("value", F.lit(None).cast("string")))
    total = values.groupBy("model", "segment", "value").agg(*[F.sum(c).alias(c) for c in ("n", "error", "squares")])
    return total.select("model", "segment", "value", F.col("n").alias("n_scores"), (F.col("error") / F.col("n")).alias("mean_error"),
                        F.sqrt(F.greatest(F.col("squares"), F.lit(0.0)) / F.col("n")).alias("rmse"))

"""Continuously maintained profiles and scores over flight rows as they arrive.

Each job is a Structured Streaming query over a folder of Parquet files. Aggregates keep
their running state in Spark's state store; the query's checkpoint records which input
files are done and the state after each micro-batch, so a stopped query resumes where it
left off without losing or double counting a row. Every micro-batch writes the complete
current aggregate to its own ``batch_id`` folder (idempotent when a batch is replayed);
``latest_result`` reads the newest one. Scores
are appended through the file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import config
from tarmac.operators import cleaning, features, profiling


def write_batch_result(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's complete result to ``path/batch_id=<id>``.

    Only that batch's own folder is replaced, so replaying the batch after a stop rewrites
    exactly what it wrote before and never touches earlier results.
    """
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def latest_result(spark, path: str) -> DataFrame:
    """The most recent complete result written by ``write_batch_result`` under ``path``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(folder)
           if st.getPath().getName().startswith("batch_id=")]
    if not ids:
        raise FileNotFoundError(f"no result has been written under {path}")
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")


def _overwrite(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_result(shape(batch) if shape else batch, path, batch_id)
    return write


def _start(aggregate: DataFrame, out_dir: str, shape=None, once: bool = True) -> StreamingQuery:
    writer = (aggregate.writeStream.outputMode("complete")
              .foreachBatch(_overwrite(f"{out_dir}/result", shape))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_class_counts(flights: DataFrame, out_dir: str, width: int = config.DEFAULT_CLASS_WIDTH,
                       once: bool = True) -> StreamingQuery:
    """Running rows per delay class of the typed rows seen so far, in ``out_dir/result``."""
    return _start(profiling.class_counts(cleaning.type_flight_columns(flights), width), out_dir,
                  once=once)


def start_delay_scatter_density(flights: DataFrame, out_dir: str, width: int = 1,
                                once: bool = True) -> StreamingQuery:
    """Running flights per (arrival, departure) delay cell, in ``out_dir/result``."""
    return _start(profiling.delay_scatter_density(cleaning.type_flight_columns(flights), width),
                  out_dir, once=once)


def start_correlation_matrix(flights: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Running 81-cell correlation matrix; the state is one row of merge-stable moments."""
    moments = cleaning.type_flight_columns(flights).agg(*profiling.correlation_aggregates())
    return _start(moments, out_dir, shape=profiling.correlation_cells, once=once)


def start_cleaning_loss_report(flights: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Running survivor counts per cleaning step (raw, not_cancelled, no_nulls, typed)."""
    counts = cleaning.loss_counts(cleaning.loss_flags(flights))
    return _start(counts, out_dir, shape=cleaning.unpivot_loss_counts, once=once)


def linear_score(intercept: float, coefficients: list[float],
                 ranges: features.FeatureRanges) -> F.Column:
    """intercept + Σ βj sj with sj the min-max scaled feature (0.5 for a constant feature)."""
    scaled = ranges.scale(features.feature_array())
    total = F.lit(float(intercept))
    for j, beta in enumerate(coefficients):
        total = total + F.lit(float(beta)) * scaled.getItem(j)
    return total


def start_score_flights(flights: DataFrame, out_dir: str, intercept: float,
                        coefficients: list[float], ranges: features.FeatureRanges,
                        once: bool = True) -> StreamingQuery:
    """Append (row_id, prediction) for every arriving row that survives cleaning and typing.

    The model (coefficients over scaled features, and the scaler's ranges) is fitted
    beforehand and enters the plan as literals, so scoring is a projection.
    """
    typed = cleaning.type_flight_columns(flights)
    scored = typed.select(config.ROW_ID,
                          linear_score(intercept, coefficients, ranges).alias("prediction"))
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/result")
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_once(query: StreamingQuery) -> None:
    """Block until an available-now query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Model metrics kept current while score records stream in.

Records can arrive late and twice. A streaming de-duplication on ``prediction_id`` (its
state is spread over the state-store partitions by id) drops every second copy, whichever
batch it comes in; no record is dropped for lateness. The survivors feed one streaming
aggregate keyed by (run, model, and for classifiers label and prediction), holding counts,
squared errors and the label's running variance. The six metrics are derived from that
small aggregate after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac import config
from tarmac.operators import metrics
from tarmac.streaming.flights import write_batch_result

# Joins keep one store a partition instead of four, each of which takes several megabytes even when it is empty.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 "spark.sql.streaming.join.stateFormatVersion": "3"}


def _sufficient_statistics(scores: DataFrame, regression_keys: list[str],
                           classification_keys: list[str]) -> DataFrame:
    usable = (scores.where(F.col("model").isin(regression_keys + classification_keys))
              .where(F.col("label").isNotNull() & F.col("prediction").isNotNull()
                     & ~F.isnan(F.col("prediction")) & ~F.isnan(F.col("label").cast("double")))
              .dropDuplicates(["prediction_id"]))
    is_cls = F.col("model").isin(classification_keys)
    err = F.col("prediction") - F.col("label").cast("double")
    return usable.groupBy(
        "run_id", "model",
        F.when(is_cls, F.col("label").cast("int")).alias("cls_label"),
        F.when(is_cls, F.col("prediction")).alias("cls_prediction")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(F.col("label").cast("double")).alias("label_var"))


def metrics_from_statistics(stats: DataFrame) -> DataFrame:
    """(run_id, model, metric, value) from the streaming aggregate's current rows."""
    reg = stats.where(F.col("cls_label").isNull())
    cols = metrics.regression_metric_columns(F.col("n"), F.col("sse"), F.col("label_var"))
    reg_long = metrics.long_metrics(
        reg.select("run_id", "model", *[v.alias(k) for k, v in cols.items()]),
        config.REGRESSION_METRICS)
    confusion = stats.where(F.col("cls_label").isNotNull()).select(
        "run_id", "model", F.col("cls_label").alias("label"),
        F.col("cls_prediction").alias("prediction"), "n")
    cls_long = metrics.long_metrics(metrics.classification_metrics_from_confusion(confusion),
                                    config.CLASSIFICATION_METRICS)
    return reg_long.unionByName(cls_long).select("run_id", "model", "metric",
                                                 F.col("value").cast("double"))


def start_model_metrics(scores: DataFrame, catalog: DataFrame, out_dir: str,
                        once: bool = True) -> StreamingQuery:
    """Keep ``out_dir/result`` equal to the evaluation of every distinct record seen so far."""
    reg = metrics.catalog_keys(catalog, "regression")
    cls = metrics.catalog_keys(catalog, "classification")
    stats = _sufficient_statistics(scores, reg, cls)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        write_batch_result(batch, f"{out_dir}/statistics", batch_id)
        write_batch_result(metrics_from_statistics(batch), f"{out_dir}/result", batch_id)
        batch.unpersist()

    writer = (stats.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start_on_disk(scores.sparkSession, writer, once)


def start_on_disk(spark: SparkSession, writer: DataStreamWriter, once: bool) -> StreamingQuery:
    """Start a stream whose state, such as the ids of all records seen, grows without end and so belongs on disk."""
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    # A query takes over the session's settings when it starts.
    # A query that stops when its input is read has no use for stores kept open for the next batch.
    settings = STATE_ON_DISK | {"spark.sql.streaming.stateStore.unloadOnCommit": str(once).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

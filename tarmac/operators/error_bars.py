"""How far logged metrics could be off by chance: a Poisson bootstrap in one pass over the records.

In each resample a record counts as often as a Poisson variable of mean 1 says that is drawn from a hash of
the resample and the record's id. So a rerun repeats the draws, and no record needs to know any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import config
from tarmac.operators import metrics

RESAMPLES = 100
TASKS_OF_GROUP = 8  # at most, so that one run with most of the records keeps several busy
_LOW_BITS = (1 << 31) - 1


def poisson_count(digest: Column) -> Column:
    """The smallest count that a Poisson variable of mean 1 stays within with more than this probability.

    The probability is the number that the first 8 hex digits of ``digest`` write, divided by 2^32. Hex
    texts sort like their numbers, so the digest is compared as it is.
    """
    shares = [math.exp(-1) / math.factorial(k) for k in range(13)]
    ends = [math.ceil(sum(shares[:k + 1]) * 2**32) for k in range(len(shares))]
    count = F.lit(len(ends) - 1)  # its end lies beyond every number of 8 digits
    for k in reversed(range(len(ends) - 1)):
        count = F.when(digest < f"{ends[k]:08x}", k).otherwise(count)
    return count


def resampled(scores: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Each record once for every resample in which it counts, with its ``times``.

    Digests are made while a record is multiplied, so that filter and count read the same one.
    """
    key = F.concat(F.lit(":"), F.col("prediction_id").cast("string"))
    draws = F.transform(F.sequence(F.lit(0), F.lit(resamples)), lambda b: F.struct(
        b.alias("resample"), F.md5(F.concat(b.cast("string"), F.col("key"))).alias("digest")))
    drawn = scores.withColumn("key", key).select(*scores.columns, F.inline(draws))
    # Resample 0 is the records as they are.
    return drawn.withColumn("times", F.when(F.col("resample") == 0, 1).otherwise(poisson_count(F.col("digest")))).filter("times > 0")


def _regression(scores: DataFrame, group: tuple[str, ...]) -> DataFrame:
    times, label, error = F.col("times"), F.col("label").cast("bigint"), F.col("prediction") - F.col("label")
    square = label * label
    # Squares are added up in two parts, which stay exact in 64 bits.
    exact = [F.sum(value.cast("bigint")).alias(name) for name, value in (
        ("n", times), ("s", times * label), ("high", times * F.shiftright(square, 31)),
        ("low", times * square.bitwiseAND(_LOW_BITS)))]
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("n", "s", "high", "low")}
    sums = scores.groupBy(*group).agg(F.sum(times * error * error).alias("sse"), *exact).select(
        *group, "sse", whole["n"].alias("n"), whole["s"].alias("s"),
        (whole["high"] * F.lit(_LOW_BITS + 1) + whole["low"]).cast("decimal(38,0)").alias("q"))
    n = F.col("n").cast("double")
    # Sums of whole numbers are exact, so labels that are all equal give a variance of exactly 0.
    variance = (F.col("n") * F.col("q") - F.col("s") * F.col("s")).cast("double") / n / n
    columns = metrics.regression_metric_columns(n, F.col("sse"), variance)
    return metrics.long_metrics(sums.select(*group, *[c.alias(name) for name, c in columns.items()]),
                                config.REGRESSION_METRICS, group)


def _classification(scores: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """As ``metrics.classification_metrics_from_confusion``, from sums by class.

    A resample's confusion table has nearly as many cells as records; its sums by class are far fewer.
    """
    times, none = F.col("times"), F.lit(0)
    label, prediction = F.col("label").cast("int").cast("double"), F.col("prediction").cast("double")
    parts = F.array(
        F.struct(label.alias("c"), times.alias("support"), F.when(label == prediction, times).otherwise(0).alias("tp"),
                 none.alias("predicted")),
        F.struct(prediction.alias("c"), none.alias("support"), none.alias("tp"), times.alias("predicted")))
    classes = scores.select(*group, F.inline(parts)).groupBy(*group, "c").agg(
        *[F.sum(name).alias(name) for name in ("support", "tp", "predicted")]).where("support > 0")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    # 2PR / (P + R) with P = tp / predicted and R = tp / support.
    f1 = 2 * F.col("tp") / (F.col("support") + F.col("predicted"))
    every = F.sum("support")
    return metrics.long_metrics(classes.groupBy(*group).agg(
        (F.sum(F.col("support") * f1) / every).alias("f1"), (F.sum("tp") / every).alias("accuracy"),
        (F.sum(F.col("support") * precision) / every).alias("weightedPrecision")), config.CLASSIFICATION_METRICS, group)


def metric_error_bars(predictions: DataFrame, catalog: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Every row of ``evaluate_models`` with the metric's standard error and a range that holds nine tenths of its resamples.

    Records are resampled in each task and summed before any shuffle. A resample in which the metric is
    undefined is left out; with fewer than two left, the three new columns are NULL.
    """
    group = (*metrics.GROUP, "resample")
    # Records of a group meet in few tasks, so that these sum up most of their draws before the next shuffle.
    # The number of tasks is given, since Spark merges partitions that are small in bytes.
    tasks = int(predictions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = [metrics.distinct_scores(predictions, metrics.catalog_keys(catalog, task)).repartition(
        tasks, *metrics.GROUP, F.pmod(F.col("prediction_id"), F.lit(TASKS_OF_GROUP)))
        .transform(resampled, resamples).transform(measure, group)
        for task, measure in (("regression", _regression), ("classification", _classification))]
    value = F.col("value").cast("double")
    drawn = F.when(F.col("resample") > 0, value)
    spread = parts[0].unionByName(parts[1]).groupBy(*metrics.GROUP, "metric").agg(
        F.max(F.when(F.col("resample") == 0, value)).alias("value"), F.stddev_samp(drawn).alias("std_error"),
        F.sort_array(F.collect_list(drawn)).alias("drawn"))  # at most one value a resample
    m = F.size("drawn")

    def place(twentieths: int) -> Column:
        return F.when(m > 1, F.get("drawn", F.ceil(m * twentieths / 20).cast("int") - 1))

    return spread.select(*metrics.GROUP, "metric", "value", F.when(m > 1, F.col("std_error")).alias("std_error"),
                         place(1).alias("low"), place(19).alias("high"))

"""Mixing sources to target weights that change while a model trains.

Every source has a weight at the start and one at the end of training and moves evenly between
them. Its share of all tokens follows from the area under that line. Inverting the area gives each
of its documents a training position: where the schedule will have asked for as many of the
source's words as come before it. Sorted by position, the documents form the training order.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.text import WORD_PATTERN, read_documents

# Weights at the start and end of training, dealt to the sources in turn. On average 3, 1 and 2:
# the first kind fades out, the second stays, the third grows.
SCHEDULES = ((4.5, 1.5), (1.0, 1.0), (1.0, 3.0))
SHARE = 1.5
MAX_REPEATS = 2
# Parts of a source that are summed up first, so that no task orders a whole source.
SLOTS = 1 << 16


def source_targets(sizes: DataFrame, schedules: tuple[tuple[float, float], ...] = SCHEDULES,
                   share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_key, source_size, target, first_weight, last_weight`` for ``sizes(source_key, size)``.

    Targets split ``share`` of all words by mean weight. None exceeds ``max_repeats`` times its
    source, and what that leaves over is shared by weight among the others. With sources in order of
    size per weight this has a closed form: the common level is the highest that any split into
    limited and unlimited sources gives.
    """
    weights = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in schedules])
    everything = Window.partitionBy()
    by_key, by_limit = Window.orderBy("source_key"), Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    # One row a source from here on.
    return sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")).withColumn(
        "turn", weights[(F.row_number().over(by_key) - 1) % len(schedules)]).select(
        "source_key", "source_size", F.col("turn.first").alias("first_weight"), F.col("turn.last").alias("last_weight"),
        ((F.col("turn.first") + F.col("turn.last")) / 2).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit")
    ).withColumn("level", (
        share * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))).select(
        "source_key", "source_size", "first_weight", "last_weight",
        F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def training_position(done: str, first: str = "first_weight", last: str = "last_weight") -> str:
    """SQL for the time, 0 to 1, at which a source's schedule has asked for the share ``done`` of its target."""
    area = f"({done}) * ({first} + {last}) / 2"
    return f"coalesce(2 * {area} / nullif({first} + sqrt({first} * {first} + 2 * ({last} - {first}) * {area}), 0), 0D)"


def plan_mixture(docs: DataFrame, schedules: tuple[tuple[float, float], ...] = SCHEDULES, share: float = SHARE,
                 max_repeats: int = MAX_REPEATS, slots: int = SLOTS, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``doc, size, source_size, target, copies``: which documents the mix takes, how often and when.

    ``doc`` holds the columns to ``keep`` of the row, ``size`` its words, and ``copies`` an array of
    ``{words, position}`` in order of use. A source is gone through in an order fixed by hashes of
    its ids, up to ``max_repeats`` times, until its target is reached; the copy that reaches it is
    cut after the last word wanted. NULL texts have no words, and texts without words are never taken.
    A NULL source is a source of its own, last in order. Repeated rows count each, and an empty table
    gives an empty table.
    """
    rows = docs.select(
        F.struct(*keep).alias("doc"), F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("source_key"),
        "doc_id", F.xxhash64("doc_id").alias("turn")).withColumn("slot", F.pmod("turn", F.lit(slots)))
    sums = rows.groupBy("source_key", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(sums.withColumnRenamed("slot_size", "size"), schedules, share, max_repeats)
    starts = sums.join(targets, "source_key").withColumn("slot_start", F.sum("slot_size").over(
        Window.partitionBy("source_key").orderBy("slot")) - F.col("slot_size")).drop("slot_size")
    before = Window.partitionBy("source_key", "slot").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = rows.join(starts, ["source_key", "slot"]).withColumn(
        "start", F.col("slot_start") + F.sum("size").over(before) - F.col("size"))
    words = "greatest(0L, least(size, CAST(round(target) AS BIGINT) - start - turn * source_size))"
    copies = F.expr(f"""filter(transform(sequence(0L, {max_repeats - 1}L), turn -> struct({words} AS words,
        {training_position('least(1D, (start + turn * source_size + size / 2) / nullif(target, 0))')} AS position)),
        copy -> copy.words > 0)""")
    return placed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``; settings as above."""
    taken = plan_mixture(docs, **settings).select("doc", "size", F.explode("copies").alias("copy"))
    # Cut before the blanks that follow the last wanted word.
    words = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("copy.words") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.col("copy.words").cast("int")), "")
                  ).otherwise(F.col("doc.text"))
    ordered = taken.withColumn("doc", F.col("doc").withField("text", text)).repartitionByRange("copy.position", "doc.doc_id")
    return ordered.sortWithinPartitions("copy.position", "doc.doc_id").select("doc.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: one row per document, in training order."""
    return plan_mixture(read_documents(spark, folder), keep=("doc_id",)).select(
        "doc.doc_id", "size", "source_size", "target",
        F.expr("aggregate(copies, 0L, (n, c) -> n + c.words)").alias("taken"),
        F.col("copies.position").alias("positions")).orderBy(F.expr("try_element_at(positions, 1)"), "doc_id")

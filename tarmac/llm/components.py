"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_folder, write_and_read


def _neighbours(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def dealt_anew(table: DataFrame, key: str) -> DataFrame:
    """``table`` after a shuffle of its own, so that a join on ``key`` starts from two plain shuffles.

    Spark splits a key with very many rows only in such joins, not where one side was just grouped
    by the same key. The join is a sort-merge join, as a broadcast would build the table on the driver.
    """
    return table.repartition(F.xxhash64(F.lit("deal"), key)).hint("merge")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour (or the node itself)."""
    around = _neighbours(links)
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return around.filter("b > a").join(dealt_anew(least, "a"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(dealt_anew(least, "a"), "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b")))


def label_components(links: DataFrame) -> DataFrame:
    """Every node of ``links(a, b)`` with the smallest node of its component: ``node, component``.

    Each round halves the depth of the remaining trees, so the number of rounds grows with the
    logarithm of the longest chain. A round is written to the shared folder before the next reads
    it, which keeps plans short and survives lost executors. Minima are combined before the
    shuffle, and joins leave a node with very many links to Spark's skew handling. Links of a node
    to itself are ignored; an empty table gives no nodes.
    """
    folder = run_folder(links.sparkSession, "components")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = write_and_read(links.filter("a <> b").select("a", "b"), f"{folder}/0")
    seen, now, turn = None, state(stars), 0
    while now[0] and now != seen:
        turn += 1
        stars = write_and_read(_small_star(_large_star(stars).distinct()).distinct(), f"{folder}/{turn}")
        seen, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())

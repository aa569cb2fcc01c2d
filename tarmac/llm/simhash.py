"""SimHash near-duplicates found through deletion variants of half fingerprints.

Every text gets a 64-bit fingerprint of its word shingles, and fingerprints that differ in at most
three bits are linked. Three differing bits spread over two 32-bit halves leave at most one in one
of them. So each half is indexed under its 32 variants with one bit blanked out: two halves that
differ in at most that bit share the variant. An equality join on the variants therefore meets every
linked pair, and the full distance is checked afterwards. Two halves need 64 keys per distinct
fingerprint; four exact quarters would need four, but their 16-bit keys hold 32,768 times as many
unrelated fingerprints each.

Copies are folded into one fingerprint before the join, and a variant's fingerprints yield links
that connect them, not all their pairs. All these tables grow with the documents, so their joins are
sort-merge joins: files of fingerprints are small enough to be broadcast long after their rows are
too many for the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import dealt_anew, label_components
from tarmac.llm.text import per_text, read_documents
from tarmac.session import run_folder, write_and_read

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Fingerprints of one variant compared at a time; larger groups are cut into blocks of this size
# whose pairs are spread over the cluster.
BLOCK = 4096
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingle hashes have it.

    A-Z are lower-cased. A text with fewer words than a shingle hashes as a whole; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.diff(ends, prepend=0))[:len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], stops[part])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a 64-bit integer; NULL counts as empty."""
    return per_text(lambda t: (simhash(t, shingle_words),), "bits long", text)["bits"]


def half_variants(fingerprints: DataFrame) -> DataFrame:
    """``key, bits``: 64 rows for each fingerprint, one for each bit blanked out of its half.

    The key holds the blanked bit's place above the 32 bits of the half.
    """
    return fingerprints.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place")).select(
        F.expr("shiftleft(CAST(place AS BIGINT), 32) | (shiftrightunsigned(bits, IF(place < 32, 0, 32))"
               " & 4294967295 & ~shiftleft(1L, place % 32))").alias("key"), "bits")


def connect_sets(left: list[int], right: list[int], max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the close pairs within ``left``, or between ``left`` and ``right`` if given.

    A pair that earlier links already connect needs no link of its own, so n fingerprints give
    fewer than n links however many pairs are close.
    """
    values = left + right
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    bits = np.array(values, np.int64)
    for i, value in enumerate(left):
        start = len(left) if right else i + 1
        close = np.flatnonzero(np.bitwise_count((bits[start:] ^ value).view(np.uint64)) <= max_distance)
        for j in (close + start).tolist():
            if (theirs := root(j)) != (mine := root(i)):
                parent[theirs] = mine
                yield value, values[j]


LINK = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (distinct ``bits``) within ``max_distance`` bits.

    ``max_distance`` is at most 3, so that one half differs by one bit at most. A variant shared
    by many fingerprints is cut into blocks, and every pair of blocks is compared in its own group.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one free bit each cover distances of 0 to 3")
    # 64 rows for each fingerprint: spread the few bytes they come from over all tasks first.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = half_variants(fingerprints.repartition(tasks, "bits"))
    shared = variants.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select(
        "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    groups = variants.join(dealt_anew(shared, "key"), "key").withColumn("own", F.expr("pmod(xxhash64(bits), blocks)")).select(
        "key", "bits", "own", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("other")
    ).select("key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
             F.when(F.expr("own <= other"), F.col("bits")).alias("left"),
             F.when(F.expr("own > other"), F.col("bits")).alias("right")
             ).groupBy("key", "first", "second").agg(
        F.collect_list("left").alias("left"), F.collect_list("right").alias("right"))

    def connect(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([[{"a": a, "b": b} for a, b in connect_sets(x, y, max_distance)]
                         for x, y in zip(left.to_pylist(), right.to_pylist())], type=LINK)

    connect.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    found = F.arrow_udf(connect, "array<struct<a:long,b:long>>")("left", "right")
    return groups.select(F.explode(found).alias("link")).select("link.*").distinct()


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, bits, component_id`` for every row: its fingerprint and the smallest id it links to.

    Texts link when their fingerprints differ in at most ``max_distance`` bits, directly or through
    others. Texts without words share the fingerprint 0. Rows with a NULL id take part and get
    their group's smallest id, or NULL if no row of the group has one. Repeated rows give repeated
    rows, an empty table gives none, and other columns of ``docs`` are not read.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = write_and_read(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("bits")),
                            f"{folder}/fingerprints")
    kinds = write_and_read(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), f"{folder}/kinds")
    components = label_components(near_links(kinds.select("bits"), max_distance))
    labelled = kinds.join(components.hint("merge"), kinds["bits"] == components["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = write_and_read(labelled.join(dealt_anew(smallest, "component"), "component").select(
        "bits", "component_id"), f"{folder}/groups")
    return prints.join(groups.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group left, the one with the smallest id.

    Rows that share an id count as one document and stay or go together; rows without an id stay.
    """
    copies = near_groups(docs, shingle_words, max_distance).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies.distinct().hint("merge"), "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document: one row per document."""
    return near_groups(read_documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")

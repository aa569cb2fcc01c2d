"""Document fingerprints by winnowing, and how alike two fingerprints are.

Of every window of neighbouring k-gram hashes the smallest is kept, the rightmost of equal ones.
Two texts that share a passage of at least ``GRAM_BYTES + WINDOW - 1`` bytes therefore share a kept
hash, wherever the passage stands, and the kept positions say where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.hashing import BlockHashes, smallest_in_window
from tarmac.llm.text import per_text, read_documents

GRAM_BYTES = 12
WINDOW = 32

NO_ID = -(1 << 63)  # stands for a NULL id while documents are put in order
_BLOCK = 1 << 19  # k-grams handled at a time
_PLACE = np.uint64((1 << 20) - 1)
_KEPT = np.dtype([("hash", ">u4"), ("step", "u1")])


def winnow(text: bytes, gram_bytes: int = GRAM_BYTES, window: int = WINDOW) -> np.ndarray:
    """Kept k-grams of a text in order: ``hash``, and the ``step`` from the one before.

    A text shorter than a window keeps its smallest k-gram, one shorter than a k-gram counts as a
    k-gram itself, and an empty text keeps none.
    """
    if not text:
        return np.empty(0, _KEPT)
    data, size = np.frombuffer(text, np.uint8), min(gram_bytes, len(text))
    grams = len(data) - size + 1
    window = min(window, grams)
    places, hashes = [], []
    for first in range(0, grams - window + 1, _BLOCK):
        found = BlockHashes(data[first:first + _BLOCK + window - 1 + size - 1]).each(size)
        ranked = (found & ~_PLACE) | (_PLACE - np.arange(len(found), dtype=np.uint64))
        kept = (_PLACE - (smallest_in_window(ranked, window) & _PLACE)).astype(np.int64)
        kept = kept[np.r_[True, kept[1:] != kept[:-1]]]
        places.append(kept + first)
        hashes.append(found[kept] >> np.uint64(32))
    place, first_of_block = np.unique(np.concatenate(places), return_index=True)
    out = np.empty(len(place), _KEPT)
    out["hash"] = np.concatenate(hashes)[first_of_block]
    out["step"] = np.diff(place, prepend=0)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of all kept hashes of two fingerprints, from 0 to 1; two empty ones are alike."""
    a, b = np.unique(a["hash"]), np.unique(b["hash"])
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprint_texts(docs: DataFrame, gram_bytes: int = GRAM_BYTES, window: int = WINDOW) -> DataFrame:
    """``docs`` with a ``fingerprint`` column: the kept k-grams of each text, ten hex digits each.

    Eight digits are the hash and two the distance from the one before, so positions can be added
    up from the start. NULL counts as empty, an existing ``fingerprint`` column is replaced, and an
    empty table gives an empty table. ``window`` is at most 255.
    """
    kept = per_text(lambda t: (winnow(t, gram_bytes, window).tobytes().hex(),), "fingerprint string", docs["text"])
    return docs.withColumn("fingerprint", kept["fingerprint"])


def with_successors(docs: DataFrame, ranges: int) -> DataFrame:
    """``doc_id, text, part, guest`` such that, sorted, each document stands before its successor.

    Documents are dealt into ranges of ids. The first document of a range is also the successor of
    the last one before it, so a second copy of it goes there as a ``guest``; the first of all goes
    to the last range. Only the range limits and one id a range pass through the driver.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    limits = np.unique(np.array(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges),
                                np.int64))

    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, ids.to_numpy(), side="right"), pa.int64())

    range_of.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    dealt = docs.withColumn("part", F.arrow_udf(range_of, "long")("doc_id"))
    order = Window.orderBy("part")
    firsts = docs.select("doc_id").withColumn("part", F.arrow_udf(range_of, "long")("doc_id")) \
        .groupBy("part").agg(F.min("doc_id").alias("first"))
    visits = firsts.select("first", F.coalesce(F.lag("part").over(order), F.max("part").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("visited"))
    return dealt.join(F.broadcast(visits), dealt["doc_id"] == visits["first"], "left").select(
        "doc_id", "text", F.explode(F.when(F.col("visited").isNull(), F.array(F.struct("part", F.lit(False).alias("guest"))))
                                    .otherwise(F.array(F.struct("part", F.lit(False).alias("guest")),
                                                       F.struct(F.col("visited").alias("part"), F.lit(True).alias("guest")))
                                               )).alias("place")).select("doc_id", "text", "place.*")


COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                      ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                      ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare_with_edits(docs: DataFrame, gram_bytes: int = GRAM_BYTES, window: int = WINDOW) -> DataFrame:
    """How far fingerprints follow an edit: each text against a half-replaced copy and its successor.

    The edited text has its last half (rounded down, in characters) replaced by the beginning of the
    next document by id, or by all of it if it is shorter; the first document follows the last.
    NULL texts are empty and NULL ids come first. Rows with equal ids follow one another, in order of
    text. An empty table gives an empty table; other columns of ``docs`` are not read.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, part, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "guest"))):
                text = text or ""
                kept = winnow(text.encode(), gram_bytes, window)
                if last and last[2] == part:
                    rows.append(_compare(last, text, kept))
                last = None if guest else (doc_id, text, part, kept)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), COMPARED)], schema=COMPARED)

    def _compare(row: tuple, following: str, following_kept: np.ndarray) -> tuple:
        doc_id, text, _, kept = row
        half = len(text) // 2
        edited = (text[:len(text) - half] + following[:half]).encode()
        edited_kept = winnow(edited, gram_bytes, window)
        return (None if doc_id == NO_ID else doc_id, len(text), hashlib.sha256(edited).hexdigest(), kept.tobytes().hex(),
                edited_kept.tobytes().hex(), likeness(kept, edited_kept), likeness(kept, following_kept))

    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = with_successors(docs, ranges).repartition("part").sortWithinPartitions("part", "guest", "doc_id", "text")
    return placed.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and the next document."""
    return compare_with_edits(read_documents(spark, folder))

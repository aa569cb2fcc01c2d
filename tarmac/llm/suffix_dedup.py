"""Removal of long passages that occur more than once, by longest previous factors.

In suffix order, all places where the same ``min_bytes`` bytes start stand next to each other. A
place has an earlier match of that length exactly if a smaller position stands before or after it
in its run, so its longest previous factor reaches ``min_bytes`` unless it is the run's smallest
position. A complete suffix array takes several times the space of the text, and most of it would
describe text that occurs once. So places are first taken together:

1. Of the short byte strings inside each stretch of ``min_bytes`` bytes, the one with the smallest
   hash is the stretch's anchor. Equal stretches have equal anchors, so neighbouring starts with
   the same anchor form one group with a core, the bytes that all its stretches share.
2. A group whose core occurs once has no match. Groups that agree on all bytes of their stretches
   match as a whole, which settles the inside of repeated passages with one row for hundreds of
   bytes. One of them goes on to represent the others.
3. Groups that share the core but not the rest, which lie at the ends of repeated passages, are
   split into smaller groups with longer cores and judged again, down to single places. There the
   core is the stretch itself, and equal cores form the runs of the suffix order.

Bytes are compared by 64-bit fingerprints of the core and of the whole together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.hashing import BlockHashes, scramble, smallest_in_window
from tarmac.llm.text import read_documents, record_batch, utf8_texts
from tarmac.session import run_folder, write_and_read

MIN_BYTES = 400
ANCHOR_BYTES = 64

# Most places in a group, step by step; the first groups are as wide as the anchor allows.
GROUP_SIZES = (48, 7, 1)

_BLOCK = 1 << 19  # starts handled at a time, so that long texts need little memory
_PLACE = np.uint64((1 << 20) - 1)


def _groups(hashes: BlockHashes, start: np.ndarray, count: np.ndarray, anchor: np.ndarray, size: int,
            min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """``core`` and ``whole`` fingerprints of groups of starts that lie 0 to ``size`` - 1 places apart.

    Groups are laid out by their distance to the anchor, so equal stretches fall in equal groups.
    """
    step = (anchor - start) // size
    last = anchor - step * size
    core = scramble(hashes.between(last, last - size + 1 + min_bytes) ^ scramble(step.astype(np.uint64)))
    shape = scramble(((anchor - start) << 32 | count).astype(np.uint64))
    whole = scramble(hashes.between(start, start + count - 1 + min_bytes) ^ shape)
    return core.view(np.int64), whole.view(np.int64)


def anchored_groups(text: bytes, min_bytes: int, anchor_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, count, anchor, core, whole`` arrays: ``count`` neighbouring starts share each anchor.

    Of equal anchors in a stretch the first counts, in every copy alike.
    """
    data, size = np.frombuffer(text, np.uint8), min_bytes - anchor_bytes + 1
    for first in range(0, len(data) - min_bytes + 1, _BLOCK):
        hashes = BlockHashes(data[first:first + _BLOCK + min_bytes - 1])
        grams = hashes.each(anchor_bytes)
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        chosen = (smallest_in_window(ranked, size) & _PLACE).astype(np.int64)
        start = np.r_[0, np.flatnonzero(np.diff(chosen)) + 1]
        count = np.diff(np.r_[start, len(chosen)])
        anchor = chosen[start]
        yield start + first, count, anchor + first, *_groups(hashes, start, count, anchor, size, min_bytes)


def split_groups(text: bytes, groups: list[dict], anchor: int, size: int, min_bytes: int) -> tuple[np.ndarray, ...]:
    """The groups ``{start, count}`` of one anchor split to ``size`` places: ``start, count, core, whole``."""
    places = np.concatenate([np.arange(g["start"], g["start"] + g["count"]) for g in groups])
    own = np.repeat(np.arange(len(groups)), [g["count"] for g in groups])
    begins = np.r_[0, np.flatnonzero((np.diff((anchor - places) // size) != 0) | (np.diff(own) != 0)) + 1]
    start, count = places[begins], np.diff(np.r_[begins, len(places)])
    hashes = BlockHashes(np.frombuffer(text, np.uint8))
    return start, count, *_groups(hashes, start, count, np.full(len(start), anchor), size, min_bytes)


ROW = ["row_id", "row_hash"]


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` in one struct, with its text and what tells its row from others: the id and the text's hash."""
    return docs.select(F.struct("*").alias("doc"), F.col("text").alias("row_text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("row_id"),
                       F.xxhash64("text").alias("row_hash"))


GROUPS = "row_id long, row_hash long, anchor long, start long, count long, core long, whole long"
EXCERPTS = pa.schema([("row_id", pa.int64()), ("row_hash", pa.int64()), ("anchor", pa.int64()), ("from", pa.int64()),
                      ("excerpt", pa.binary()), ("groups", pa.list_(pa.struct([("start", pa.int64()),
                                                                               ("count", pa.int64())])))])
GROUP_NAMES = [column.split()[0] for column in GROUPS.split(", ")]


def _columns(found: list[tuple[tuple, tuple[np.ndarray, ...]]]) -> Iterator[pa.RecordBatch]:
    """One batch of ``(values repeated on each row, columns)``."""
    if found:
        sizes = [len(columns[0]) for _, columns in found]
        keys = [np.repeat(np.array(k, np.int64), sizes) for k in zip(*(key for key, _ in found))]
        rest = [np.concatenate(c) for c in zip(*(columns for _, columns in found))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in keys + rest], names=GROUP_NAMES)


def _judge(groups: DataFrame, keep_first: bool, path: str) -> tuple[DataFrame, DataFrame]:
    """Groups that match as a whole, and those that are still open, one for each set of equals.

    The sets are written to ``path`` first. The join with them then starts from two plain shuffles,
    which Spark splits where a passage has very many copies.
    """
    kinds = write_and_read(groups.groupBy("core", "whole").agg(
        F.count("*").alias("places"), F.min(F.struct(*ROW, "start", "count", "anchor")).alias("first")), path)
    copied = kinds.filter("places > 1").select("core", "whole", "first")
    matched = groups.join(copied, ["core", "whole"])
    if keep_first:
        matched = matched.filter(F.struct(*ROW, "start") != F.struct("first.row_id", "first.row_hash", "first.start"))
    several = kinds.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    return matched.select(*ROW, "start", "count"), kinds.join(several, "core").select("first.*")


def repeated_spans(rows: DataFrame, min_bytes: int, anchor_bytes: int, keep_first: bool) -> DataFrame:
    """``row_id, row_hash, spans``: byte ranges of each row's text that its repeated stretches cover."""
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ROW))
            yield from _columns([
                (key, (anchor, start, count, core, whole)) for key, text in zip(keys, utf8_texts(batch, "row_text"))
                for start, count, anchor, core, whole in anchored_groups(text, min_bytes, anchor_bytes)])

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row_id, row_hash, text, asked in zip(*(batch.column(c).to_pylist() for c in ROW),
                                                     utf8_texts(batch, "row_text"), batch.column("asked").to_pylist()):
                anchors = defaultdict(list)
                for a in asked:
                    anchors[a["anchor"]].append({"start": a["start"], "count": a["count"]})
                for anchor, own in anchors.items():  # more than one group where a block ends between them
                    first, last = min(g["start"] for g in own), max(g["start"] + g["count"] - 1 for g in own)
                    found.append((row_id, row_hash, anchor, first, text[first:last + min_bytes], own))
            yield record_batch(found, EXCERPTS)

    def split(size: int):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for r in batch.to_pylist():
                    at = r["from"]
                    start, *others = split_groups(
                        r["excerpt"], [{"start": g["start"] - at, "count": g["count"]} for g in r["groups"]],
                        r["anchor"] - at, size, min_bytes)
                    found.append(((r["row_id"], r["row_hash"], r["anchor"]), (start + at, *others)))
                yield from _columns(found)
        return apply

    folder = run_folder(rows.sparkSession, "suffix_dedup")
    groups = write_and_read(rows.select(*ROW, "row_text").mapInArrow(anchored, GROUPS), f"{folder}/groups")
    matched, still_open = _judge(groups, keep_first, f"{folder}/sets")
    # Rows equal in id and text share what is found for any of them, which is therefore gathered once.
    asked = still_open.groupBy(*ROW).agg(F.collect_set(F.struct("start", "count", "anchor")).alias("asked"))
    texts = write_and_read(rows.select(*ROW, "row_text").join(asked, ROW).mapInArrow(
        excerpts, "row_id long, row_hash long, anchor long, from long, excerpt binary, "
                  "groups array<struct<start:long,count:long>>"), f"{folder}/excerpts")
    ask = texts
    for size in (s for s in GROUP_SIZES if s <= max(1, min_bytes // 4)):  # so that a core is most of its stretches
        groups = write_and_read(ask.mapInArrow(split(size), GROUPS), f"{folder}/groups_{size}")
        more, still_open = _judge(groups, keep_first, f"{folder}/sets_{size}")
        matched = matched.union(more)
        # A text has one excerpt for each anchor, which holds all groups of that anchor.
        ask = texts.drop("groups").join(still_open.groupBy(*ROW, "anchor").agg(
            F.collect_set(F.struct("start", "count")).alias("groups")), [*ROW, "anchor"])
    return matched.groupBy(*ROW).agg(F.collect_set(F.struct(
        "start", (F.col("start") + F.col("count") - 1 + min_bytes).alias("stop"))).alias("spans"))


def merge_spans(spans: list[dict]) -> list[dict]:
    """The spans as maximal runs, in order."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(dict(span))
    return merged


def outside(text: bytes, spans: list[dict]) -> list[bytes]:
    """The parts of the text that lie outside merged spans."""
    edges = [0, *(e for s in spans for e in (s["start"], s["stop"])), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2])]


SPANS = "array<struct<start:long,stop:long>>"
CUT = pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [(text, merge_spans(found or [])) for text, found in zip(
        utf8_texts(pa.record_batch([texts], names=["text"])), spans.to_pylist())]
    return pa.array([{"kept": b"".join(outside(text, found)), "removed": found} for text, found in rows], type=CUT)


def _cut_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the spans; a character that a span cuts in two goes as a whole."""
    return pa.array(["".join(part.decode(errors="ignore") for part in outside((text or "").encode(), merge_spans(found)))
                     for text, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def _with_spans(docs: DataFrame, min_bytes: int, anchor_bytes: int, keep_first: bool) -> DataFrame:
    rows = _with_row(docs)
    return rows.join(repeated_spans(rows, min_bytes, anchor_bytes, keep_first), ROW, "left")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES,
                   keep_first: bool = True) -> DataFrame:
    """``doc, kept, removed``: each row, the bytes left of its text, and the byte ranges taken out.

    A byte goes if a string of ``min_bytes`` bytes that covers it also starts at an earlier place
    (by id, then position), or with ``keep_first=False`` at any other place, the same text included.
    Matches lie within one text and are judged on the input, not on what is left of it. NULL and
    short texts lose nothing. Rows that share both id and text count as one text in ``keep_first``
    and as copies otherwise. An empty table gives an empty table; ``doc`` keeps every column.
    """
    return _with_spans(docs, min_bytes, anchor_bytes, keep_first).select(
        "doc", F.arrow_udf(_cut, f"struct<kept:binary,removed:{SPANS}>")("row_text", "spans").alias("cut")
    ).select("doc", "cut.*")


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES // 2) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``, as above; rows all stay."""
    found = _with_spans(docs, min_bytes, anchor_bytes, keep_first=True)
    text = F.when(F.col("spans").isNull(), F.col("row_text")).otherwise(
        F.arrow_udf(_cut_text, "string")("row_text", F.coalesce("spans", F.array().cast(SPANS))))
    return found.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere: one row per document."""
    cut = remove_repeats(read_documents(spark, folder).select("doc_id", "text"), keep_first=False)
    return cut.select(
        "doc.doc_id", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.stop - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

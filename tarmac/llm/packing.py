"""Packing of tokenized documents into fixed-length training sequences with bounded memory.

Each partition keeps a fixed number of open windows. What is left of a document after whole
sequences are cut from it goes into the open window that it fills best. If none has room, the
fullest is emitted and a new one opened. The windows still open at the end are closed up: their
tokens follow one another without gaps, which leaves one short window a partition, and those of
neighbouring partitions are merged in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.encoding import REMEMBERED_PIECES, default_tokenizer, encoded, shared_encoder
from tarmac.llm.text import read_documents
from tarmac.session import run_folder, write_and_read

SEQUENCE_TOKENS = 2048
END_ID = 1
OPEN_WINDOWS = 256
# Last windows of this many neighbouring partitions are merged in one task.
MERGED_PARTITIONS = 256
# Room for the sequences of one partition, so that sequence numbers of partitions never meet.
PARTITION_SEQUENCES = 1 << 32
# A batch of rows ends at this many pieces, or tokens if it carries them.
_BATCH_PIECES = 4000
_BATCH_TOKENS = 1 << 19


@dataclass
class Piece:
    """A run of one document's tokens: ``doc`` is its id and its number of tokens."""

    doc: tuple[int | None, int]
    start: int
    ids: np.ndarray


@dataclass
class OpenWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)


def refill(pieces: Iterable[Piece], size: int) -> Iterator[list[Piece]]:
    """The pieces one after another, cut into windows of ``size`` tokens; the last may be shorter."""
    window, room = [], size
    for piece in pieces:
        start, ids = piece.start, piece.ids
        while len(ids):
            window.append(Piece(piece.doc, start, ids[:room]))
            taken = len(window[-1].ids)
            start, ids, room = start + taken, ids[taken:], room - taken
            if not room:
                yield window
                window, room = [], size
    if window:
        yield window


def pack(documents: Iterable[tuple[int | None, np.ndarray]], size: int, open_windows: int) -> Iterator[list[Piece]]:
    """Windows of ``size`` tokens or less for a stream of ``(doc_id, ids)``; only the last has much room."""
    windows: list[OpenWindow] = []
    rooms = np.zeros(open_windows, np.int64)
    for doc_id, ids in documents:
        doc, whole = (doc_id, len(ids)), len(ids) // size * size
        for start in range(0, whole, size):
            yield [Piece(doc, start, ids[start:start + size])]
        rest = len(ids) - whole
        if not rest:
            continue
        fits = np.where(rooms[:len(windows)] >= rest, rooms[:len(windows)], size + 1)
        if len(fits) and fits.min() <= size:
            place = int(fits.argmin())
        elif len(windows) < open_windows:
            place = len(windows)
            windows.append(OpenWindow(size))
        else:
            place = int(rooms.argmin())
            yield windows[place].pieces
            windows[place] = OpenWindow(size)
        windows[place].pieces.append(Piece(doc, whole, ids[whole:]))
        windows[place].room -= rest
        rooms[place] = windows[place].room
        if not rooms[place]:
            yield windows[place].pieces
            windows[place] = OpenWindow(size)
            rooms[place] = size
    yield from refill((p for w in windows for p in w.pieces), size)


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("tokens", pa.list_(pa.int32())), ("short_of", pa.int64())])
DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
       "offset long, tokens array<int>, short_of long")


def _batches(windows: Iterable[tuple[int, list[Piece], int | None]], with_tokens: bool) -> Iterator[pa.RecordBatch]:
    """Piece rows of ``(sequence id, pieces, partition whose last short window it is)``."""
    rows: list[tuple] = []
    carried = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    for sequence, pieces, short_of in windows:
        offset = 0
        for p in pieces:
            tokens = p.ids.view(np.int32) if with_tokens or short_of is not None else None
            rows.append((p.doc[0], p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc[1], sequence, offset,
                         tokens, short_of))
            offset += len(p.ids)
            carried += 0 if tokens is None else len(tokens)
        if len(rows) >= _BATCH_PIECES or carried >= _BATCH_TOKENS:
            yield batch()
            rows.clear()
            carried = 0
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   open_windows: int = OPEN_WINDOWS, with_tokens: bool = True, order: tuple[str, ...] = (),
                   remembered: int = REMEMBERED_PIECES) -> DataFrame:
    """Pieces of packed sequences: where each run of a document's tokens lies in which sequence.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked
    for, the ``tokens`` themselves. Every token, the closing ``end_id`` included, lies in exactly
    one piece, and a sequence is filled from offset 0 without gaps; what it lacks to ``size`` is
    padding. A NULL text is an empty document of one token. Repeated rows are packed each, NULL ids
    are kept, an empty table gives no pieces, and other columns of ``docs`` are not read.

    With columns to ``order`` by, documents are packed in that order and sequence numbers follow it, but for the
    few sequences that are open at a time. Without, they are packed as they lie. ``remembered`` is how many
    pieces of text each encoder keeps the ids of: fewer take less memory and more time.
    """
    if order:
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = shared_encoder(tokenizer_file, remembered), TaskContext.get().partitionId()

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for b in batches:
                texts = (t.as_py() for t in b.column("text"))
                yield from zip((i.as_py() for i in b.column("doc_id")), encoded(texts, encoder, end_id))

        def numbered() -> Iterator[tuple[int, list[Piece], int | None]]:
            last = None
            for number, pieces in enumerate(pack(documents(), size, open_windows)):
                if last:
                    yield *last, None
                last = partition * PARTITION_SEQUENCES + number, pieces
            if last:
                yield *last, partition if sum(len(p.ids) for p in last[1]) < size else None

        yield from _batches(numbered(), with_tokens)

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["short_of"], r["offset"]))
        pieces = (Piece((r["doc_id"], r["doc_tokens"]), r["start"], np.array(r["tokens"], "<u4")) for r in rows)
        # A merged window takes over the number of one of the short windows, which are no fewer.
        numbers = dict.fromkeys(r["sequence_id"] for r in rows)
        windows = ((number, window, None) for number, window in zip(numbers, refill(pieces, size)))
        return pa.Table.from_batches(_batches(windows, with_tokens), schema=PIECES)

    packed = write_and_read(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, DDL),
                            f"{run_folder(docs.sparkSession, 'packing')}/pieces")
    merged = packed.filter("short_of IS NOT NULL").groupBy(
        F.floor(F.col("short_of") / MERGED_PARTITIONS)).applyInArrow(merge, DDL)
    pieces = packed.filter("short_of IS NULL").union(merged).drop("short_of")
    return pieces if with_tokens else pieces.drop("tokens")


def document_packing(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into training sequences: one row per piece."""
    return pack_documents(read_documents(spark, folder), tokenizer_file or default_tokenizer(), with_tokens=False)

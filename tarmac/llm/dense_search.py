"""Ranked lexical search: every document scored for each of a set of queries by dense matrix products.

Only the terms that queries hold matter. A first pass notes how often each document has them, from which follow
the rarity of a term and the impact of a term on a document, both whole numbers. A second pass multiplies tiles of
documents (a row a document, a column a term) by tiles of queries (a column a query) in 64-bit floats. A tile's
weights are bounded so that no partial sum reaches 2^53: all sums are exact, and equal scores are told apart by
document id. Each task keeps the best documents of each query so far, and the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.text import read_documents, utf8_texts
from tarmac.session import run_folder, write_and_read
from tarmac.sources.tables import read_table

TOP = 10
# Queries whose texts the driver holds at once; each such block costs two passes over the documents.
BLOCK_BYTES = 4 << 20
TILE_DOCS, TILE_QUERIES, TILE_TERMS = 1024, 256, 4096
# An impact is below a million, so a tile's sums stay below 2^53 if none of its weights exceeds this.
MOST_IMPACT = 1_000_000
MOST_WEIGHT = (1 << 53) // (MOST_IMPACT * TILE_TERMS)
NO_ID = (1 << 63) - 1

# Terms are runs of ASCII letters and digits, with A-Z lower-cased, and of all characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class QueryTerms:
    """One entry for each query and term of it: ``query`` ascending, and ``weight`` the term's weight in the query."""

    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def tiles(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First query, end, terms and weights (a row a term, a column a query) of every tile.

        A term whose weight exceeds the bound has several rows that share it.
        """
        for first in range(0, int(self.query[-1]) + 1 if len(self.query) else 0, TILE_QUERIES):
            here = slice(*np.searchsorted(self.query, [first, first + TILE_QUERIES]))
            vocabulary, row = np.unique(self.term[here], return_inverse=True)
            column, weight = self.query[here] - first, self.weight[here]
            heaviest = np.zeros(len(vocabulary), np.int64)
            np.maximum.at(heaviest, row, weight)
            shares = np.maximum(1, -(-heaviest // MOST_WEIGHT))
            place, part = np.repeat(np.arange(len(vocabulary)), shares), np.arange(shares.sum())
            part -= np.repeat(np.cumsum(shares) - shares, shares)
            for start in range(0, len(place), TILE_TERMS):
                rows = slice(start, start + TILE_TERMS)
                used, low = np.unique(place[rows]), place[rows][0]
                inside = (row >= low) & (row <= used[-1])
                whole = np.zeros((len(used), min(TILE_QUERIES, int(self.query[-1]) + 1 - first)), np.int64)
                whole[row[inside] - low, column[inside]] = weight[inside]
                shared = whole[place[rows] - low] - part[rows, None] * MOST_WEIGHT
                yield first, first + whole.shape[1], vocabulary[place[rows]], np.clip(shared, 0, MOST_WEIGHT).astype(float)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: its id, number of terms, and the vocabulary's terms in it with their counts."""
    places = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch)):
                if words := terms(text):
                    counts = Counter(map(place, words))
                    counts.pop(None, None)
                    rows.append((doc_id, len(words), list(counts), list(counts.values())))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The best documents of each query among those seen, equal scores by ascending document id."""

    def __init__(self, queries: int, top: int):
        self._top = top
        self._rows = np.empty((3, 0), np.int64)  # query, score, document
        self._floor = np.ones(queries, np.int64)

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores`` of documents (rows) for the queries from ``first`` on (columns)."""
        row, column = np.nonzero(scores >= self._floor[first:first + scores.shape[1]])
        found = np.stack([column + first, scores[row, column], docs[row]])
        query, score, doc = rows = np.concatenate([self._rows, found], axis=1)
        rows = rows[:, np.lexsort((doc, -score, query))]
        starts = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - starts
        self._rows = rows[:, rank < self._top]
        last = rows[:, rank == self._top - 1]
        self._floor[last[0]] = last[1]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in self._rows], names=["query", "score", "doc_id"])


def impacts(counts: np.ndarray, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
    """What a term that occurs so often adds to a document of that many terms, per unit of the term's weight."""
    scale = np.array([25 + 75 * n * n_docs // n_terms for n in lengths], np.int64)  # Python's integers never overflow
    return 1_000_000_000 * counts // (1000 * counts + 8 * scale)


def _best_of_tasks(counted: DataFrame, entries: QueryTerms, queries: int, n_docs: int, n_terms: int, top: int) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast(entries)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, size = Best(queries, top), int(shared.value.term.max(initial=-1)) + 1
        for batch in (b.slice(i, TILE_DOCS) for b in batches for i in range(0, b.num_rows, TILE_DOCS)):
            docs, held = batch.column("doc_id").to_numpy(), batch.column("terms")
            lengths = held.value_lengths().to_numpy()
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(docs)), lengths)
            impact = impacts(count, np.repeat(batch.column("n").to_numpy(), lengths).tolist(), n_docs, n_terms)
            column, scores, now = np.empty(size, np.int64), None, 0
            for first, end, used, weights in shared.value.tiles():
                column[:] = -1
                own = np.unique(used)
                column[own] = np.arange(len(own))
                inside = column[term] >= 0
                dense = np.zeros((len(docs), len(own)))
                dense[row[inside], column[term[inside]]] = impact[inside]
                part = ((dense if len(own) == len(used) else dense[:, column[used]]) @ weights).astype(np.int64)
                if scores is not None and first != now:
                    best.add(now, scores, docs)
                    scores = None
                scores, now = part if scores is None else scores + part, first
            if scores is not None:
                best.add(now, scores, docs)
        yield best.batch()

    return counted.mapInArrow(multiply, "query long, score long, doc_id long")


def _ranked(scores: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy("query", *group).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, queries: list[tuple[int | None, str]], top: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    held = [Counter(terms((text or "").encode())) for _, text in queries]
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*held)))}
    counted = write_and_read(count_terms(docs, vocabulary), folder)
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number a term of the queries in this block.
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pydict()
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in zip(found["term"], found["count"])}
    entries = [(q, t, n * weight[t]) for q, counts in enumerate(held) for term, n in counts.items() if (t := vocabulary[term]) in weight]
    columns = np.array(entries, np.int64).reshape(-1, 3).T
    best = _best_of_tasks(counted, QueryTerms(*columns), len(queries), n_docs, n_terms, top)
    names = spark.createDataFrame([(q, item_id) for q, (item_id, _) in enumerate(queries)], "query long, item_id long")
    # The best of all tasks meet in many small groups first, so that no task sorts those of a whole query.
    spread = _ranked(best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), top, "part").drop("rank", "part")
    return _ranked(spread, top).join(names, "query").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item with a score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs(doc_id, text)`` are searched whole; ``items(item_id, text)`` are the queries, of which equal rows count
    once. A document's score for an item sums, over the item's terms, repeats included, the term's rarity times its
    impact on the document. NULL and empty texts have no terms: such documents are never found, such items find
    nothing. Equal scores rank by ascending ``doc_id``, NULL last; repeated documents rank each by itself.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "dense_search")
    distinct = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        chosen = distinct.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        queries = sorted(((r["item_id"], r["text"]) for r in chosen.collect()), key=lambda q: (q[0] is None, q[0] or 0, q[1] or ""))
        if queries:
            found.append(_search_block(docs, queries, top, f"{folder}/{block}"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each item of the ``benchmark`` table."""
    return search(read_documents(spark, folder), read_table(spark, folder, "benchmark"))

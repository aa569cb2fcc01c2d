"""Language-model scores of texts by stupid backoff, with counts from the whole corpus.

The score of a token is how often it follows the two tokens before it; where that was never seen, how
often it follows the last one, times 0.4, and then how frequent it is, times 0.4 again. A document's
own n-grams are taken out of all counts, or every text would look familiar to the model.

Each text is encoded once, and its token ids are dealt into blocks of a few megabytes of text. A block counts its own n-grams and sends each
distinct one to the partition that its hash names. There the counts of all blocks are added up and
the totals go back to the blocks that asked, which score their documents. N-grams travel once for each
block, not once for each occurrence, as sorted and compressed lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.encoding import default_tokenizer, shared_encoder
from tarmac.llm.hashing import scramble
from tarmac.llm.text import read_documents

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20

_TOKEN_BITS = 21  # three tokens fit in one 63-bit number


def ngram_codes(ids: np.ndarray, order: int) -> np.ndarray:
    """One number for each run of ``order`` tokens; numbers of different orders never meet."""
    tokens, n = ids.astype(np.int64) + 1, max(0, len(ids) - order + 1)
    codes = np.zeros(n, np.int64)
    for i in range(order):
        codes = codes << _TOKEN_BITS | tokens[i:i + n]
    return codes


def count_ngrams(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all orders in ascending order, and their counts; number 0 counts the tokens."""
    codes, counts = np.unique(np.concatenate(
        [np.zeros(0, np.int64), *(ngram_codes(ids, n) for ids in documents for n in range(1, ORDER + 1))]),
        return_counts=True)
    return np.r_[0, codes], np.r_[sum(map(len, documents)), counts]


def score_tokens(ids: np.ndarray, codes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Natural logs of the scores of a document's tokens, its own n-grams not counted.

    ``codes`` and ``totals`` hold the corpus counts of all its n-grams. A token that no other document
    has counts as seen once.
    """
    if not len(ids):
        return np.zeros(0)
    grams = [ngram_codes(ids, n) for n in range(1, ORDER + 1)]
    own, place, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    # The document's n-grams are looked up once each and in order, which keeps the search local.
    elsewhere = (totals[np.searchsorted(codes, own)] - times).astype(np.float64)[place]
    seen = np.split(elsewhere, np.cumsum([len(g) for g in grams])[:-1])
    score = np.maximum(seen[0], 1) / max(1, totals[0] - len(ids))
    for n in range(1, ORDER):
        if len(seen[n]):
            known = seen[n] > 0
            score[n:] = np.where(known, seen[n] / np.where(known, seen[n - 1][:-1], 1), BACKOFF * score[n:])
    return np.log(score)


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers, or counts, as compressed differences."""
    return zstandard.compress(np.diff(numbers.astype(np.int64), prepend=0).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _narrow(ids: np.ndarray) -> bytes:
    """Token ids in two bytes each where they fit, or else in four."""
    return ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4").tobytes()


def _token_ids(block: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_py(), f"<u{len(ids.as_py()) // n.as_py()}") if n.as_py() else np.zeros(0, "<u2")
            for ids, n in zip(block.column("ids"), block.column("n_tokens"))]


TOKENS = pa.schema([("doc_id", pa.int64()), ("block", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
TOKENS_DDL = "doc_id long, block long, n_tokens long, ids binary"
MESSAGE = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())])
MESSAGE_DDL = "part long, block long, codes binary, counts binary"
SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("log_score", pa.float64())])


def score_documents(docs: DataFrame, tokenizer_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_tokens, log_score`` for every row; ``log_score`` is the sum over its tokens.

    NULL and empty texts have no tokens and score 0. Copies of a text count as other documents, so they
    make each other likelier; repeated rows do too. NULL ids are kept, an empty table gives an empty
    table, and other columns of ``docs`` are not read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("block"), pa.array(map(len, ids), pa.int64()),
                 pa.array(map(_narrow, ids), pa.binary())], schema=TOKENS)

    def ask(block: pa.Table) -> pa.Table:
        codes, counts = count_ngrams(_token_ids(block))
        # Numbers of 16 bits or fewer are sorted in linear time.
        part = (scramble(codes.view(np.uint64)) % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order])) + 1
        number = block.column("block")[0].as_py()
        rows = [(int(part[chosen[0]]), number, _pack(codes[chosen]), _pack(counts[chosen]))
                for chosen in np.split(order, starts)]
        return _table(rows, MESSAGE)

    def add_up(part: pa.Table) -> pa.Table:
        asked = [_unpack(c.as_py()) for c in part.column("codes")]
        counts = np.concatenate([_unpack(c.as_py()) for c in part.column("counts")])
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, counts).astype(np.int64)[place]
        answers = np.split(totals, np.cumsum([len(a) for a in asked])[:-1])
        return part.set_column(3, "counts", pa.array([_pack(a) for a in answers], pa.binary()))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return SCORES.empty_table()
        codes, totals = (np.concatenate([_unpack(a.as_py()) for a in answers.column(c)]) for c in ("codes", "counts"))
        order = np.argsort(codes)
        codes, totals = codes[order], totals[order]
        rows = [(doc_id.as_py(), len(ids), float(score_tokens(ids, codes, totals).sum()))
                for doc_id, ids in zip(block.column("doc_id"), _token_ids(block))]
        return _table(rows, SCORES)

    dealt = texts.mapInArrow(encode, TOKENS_DDL)
    answers = dealt.groupBy("block").applyInArrow(ask, MESSAGE_DDL).groupBy("part").applyInArrow(add_up, MESSAGE_DDL)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, log_score double")


def _table(rows: Iterator[tuple] | list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def document_lm_scores(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Language-model score of every document, in all and by token: one row per document."""
    scores = score_documents(read_documents(spark, folder), tokenizer_file or default_tokenizer())
    return scores.withColumn("mean_log_score", F.expr("log_score / nullif(n_tokens, 0)"))

"""Quality rules: reject texts that compress far better or far worse than prose of their length.

A text copied together from few phrases has a high zstandard ratio, and noise such as keys or
encoded data a low one. Whole-text ratios grow with length even for good prose, so the limits
depend on length. Chunks of a fixed size are judged too, because a repetitive or random part of a
long text hardly moves the ratio of the whole.

UTF-8 spends two or three bytes on each letter of Greek, Cyrillic, Arabic or Indic scripts, which
alone raises the ratio. Such letters count as one byte, so the same limits fit prose in all of them.
"""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import BLANKS, per_text, read_documents

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
LEVEL = 3
CHUNK_BYTES = 4096

# (texts up to this many bytes, lowest and highest accepted bytes per compressed byte)
WHOLE_BANDS = ((128, 0.0, 1.6), (256, 0.85, 2.1), (512, 1.1, 2.15), (1024, 1.3, 2.2), (2048, 1.5, 2.4),
               (4096, 1.65, 2.5), (8192, 1.75, 2.65), (32768, 1.8, 2.9), (float("inf"), 1.8, 3.3))
# The same limits for each full chunk of CHUNK_BYTES.
CHUNK_BAND = (1.65, 2.5)
# A text goes when more than this share of its full chunks lies outside CHUNK_BAND.
CHUNK_SHARE = 0.1

# Letters of alphabets that take several bytes each, from Greek to Thai and Tibetan, and Georgian ones.
WIDE_LETTERS = re.compile(rb"[\xCD-\xDF][\x80-\xBF]|\xE0[\xA4-\xBF][\x80-\xBF]|\xE1(?:\x82[\xA0-\xBF]|\x83[\x80-\xBF])")
# An alphabet's letters mostly lie within 128 code points, so the last seven bits tell them apart.
ONE_BYTE = {chr(point).encode(): bytes([0x80 | point & 0x7F])
            for point in (*range(0x340, 0x800), *range(0x900, 0x1000), *range(0x10A0, 0x1100))}

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of five words found at least twice in ``words``."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(ids[i:i + n] * _MIX[i] for i in range(REPEAT_WINDOW))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(REPEAT_WINDOW):
        covered[i:i + n] |= repeated
    return int(covered.sum())


def compression_verdict(text: bytes) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its full chunks outside their band, and whether both pass.

    All are taken with one byte for each letter of ``WIDE_LETTERS``.
    """
    if not text:
        return 0.0, 0.0, True
    text = WIDE_LETTERS.sub(lambda letter: ONE_BYTE[letter[0]], text)
    squeeze = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress
    ratio = len(text) / len(squeeze(text))
    low, high = next(band[1:] for band in WHOLE_BANDS if len(text) <= band[0])
    full = range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)
    outside = sum(not CHUNK_BAND[0] <= CHUNK_BYTES / len(squeeze(text[i:i + CHUNK_BYTES])) <= CHUNK_BAND[1]
                  for i in full)
    share = outside / len(full) if full else 0.0
    return ratio, share, low <= ratio <= high and share <= CHUNK_SHARE


def measure_text(text: bytes) -> tuple:
    """Word, symbol, line and repetition counts of one text, and its verdicts."""
    words = text.split()
    n_words = len(words)
    word_chars = len(text.translate(None, BLANKS + UTF8_CONTINUATION))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
    ratio, share, passed = compression_verdict(text)
    return (n_words, word_chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeats, base_failed, not base_failed and passed, ratio, share)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double")


def judge_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``rules`` of counts, compression ratios and the verdict ``kept``.

    Whole texts are measured in one pass without a shuffle. NULL and empty texts have no words
    and fail the base rule. Repeated rows are judged alike, and an existing ``rules`` column is
    replaced. An empty table gives an empty table.
    """
    return docs.withColumn("rules", per_text(measure_text, MEASURES))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns unchanged."""
    judged = docs.select(F.struct("*").alias("doc"), per_text(measure_text, MEASURES, docs["text"]).alias("rules"))
    return judged.filter("rules.kept").select("doc.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document: one row per document."""
    return judge_texts(read_documents(spark, folder)).select("doc_id", "rules.*")

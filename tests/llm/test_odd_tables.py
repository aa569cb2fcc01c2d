"""Every text operator on tables with NULLs, empty and long texts, repeated rows, clashing columns and no rows.

All texts here are made up for the test.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (compression_rules, lm_scoring, mixing, packing, quality_crf, simhash, suffix_dedup, token_files,
                        toxicity, winnowing)
from tarmac.llm.encoding import default_tokenizer
from tarmac.session import run_folder

SCHEMA = "doc_id long, text string, source string, rules string, score double, size string, tokens string, start string"
PLAIN = "One plain line.\nAnother plain line here, which is a little longer than the first one."
LONG = " ".join(f"word{i * 7919 % 10007}" for i in range(40_000))
ROWS = [(1, PLAIN, "a"), (2, "", "a"), (3, None, None), (4, LONG, "b"),
        (4, LONG, "b"), (5, " \n\t ", "b"), (None, "No id here.", "a"), (6, PLAIN, "c"),
        (7, "日本語のテキスト、空白なし。", "c")]


def token_rows(docs):
    path = f"{run_folder(docs.sparkSession, 'token-test')}/files"
    token_files.write_token_files(docs, path, default_tokenizer())
    return token_files.read_token_files(docs.sparkSession, path)


LINES = quality_crf.LineModel(np.full(27, 0.1), (0.5, 0.5))
SENTENCES = toxicity.SentenceModel(np.zeros(toxicity.FEATURES, np.float32), -5.0)
# Operators that give one row for each row of the input.
ROW_BY_ROW = {
    "compression rules": compression_rules.judge_texts,
    "quality": lambda docs: quality_crf.judge_texts(docs, LINES),
    "toxicity": lambda docs: toxicity.judge_texts(docs, SENTENCES),
    "fingerprints": winnowing.fingerprint_texts,
    "fingerprints of edits": winnowing.compare_with_edits,
    "near copies": simhash.near_groups,
    "repeated passages": suffix_dedup.remove_repeats,
    "cut passages": suffix_dedup.cut_repeats,
    "mixture": mixing.plan_mixture,
    "token files": token_rows,
    "language model": lambda docs: lm_scoring.score_documents(docs, default_tokenizer()),
}
OTHERS = {
    "good texts": compression_rules.keep_good_texts,
    "without near copies": simhash.drop_near_copies,
    "mixed": mixing.mix_documents,
    "packed": lambda docs: packing.pack_documents(docs, default_tokenizer()),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(*row, "r", 0.5, "s", "t", "u") for row in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "source")


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_each_row_gets_a_result(odd_docs, name):
    assert len(ROW_BY_ROW[name](odd_docs).collect()) == len(ROWS)


@pytest.mark.parametrize("name", [*ROW_BY_ROW, *OTHERS])
def test_no_rows_give_no_rows(odd_docs, name):
    assert (ROW_BY_ROW | OTHERS)[name](odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["good texts", "without near copies", "mixed"])
def test_filters_keep_the_columns(odd_docs, name):
    assert OTHERS[name](odd_docs).columns == odd_docs.columns


def test_filters_keep_the_right_rows(odd_docs):
    assert {r["doc_id"] for r in compression_rules.keep_good_texts(odd_docs).collect()} == {1, 6}
    # 2, 3 and 5 have no words and form one group; 6 copies 1; rows without an id stay.
    left = [r["doc_id"] for r in simhash.drop_near_copies(odd_docs).collect()]
    assert sorted(left, key=str) == [1, 2, 4, 4, 7, None]


def test_repeated_rows_are_packed_each(odd_docs):
    pieces = packing.pack_documents(odd_docs, default_tokenizer())
    tokens = {r["doc_id"]: r["n"] for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    whole = {r["doc_id"]: r["doc_tokens"] for r in pieces.select("doc_id", "doc_tokens").distinct().collect()}
    assert tokens[4] == 2 * whole[4] and tokens[2] == tokens[3] == 1 and set(tokens) == {r[0] for r in ROWS}

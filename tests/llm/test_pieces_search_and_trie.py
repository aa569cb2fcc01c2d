"""Piece encoding against its library, ranked search and the conversation trie against plain versions.

All texts, queries and conversations are made up for the test.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm import conversation_trie, dense_search, piece_encoding

CHARACTERS = "ab Z   \n\t\r\x00\x85\xa0 　'’stmd019²½Ⅷ٣,.!-éßñ中日本語́😀​﻿▁<s>the"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- SentencePiece ids --------------------------------------------------------------------------

@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_encoding.default_model())


def odd_texts() -> list[str | None]:
    rng = random.Random(2)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 40))) for _ in range(3000)]
    return [*texts, None, "", " ", "   ", "no blank " * 3000, "日本語のテキスト" * 20_000, "same", "same", "x" * 3000]


def test_pieces_are_those_of_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    got = piece_encoding.encode_texts(docs, piece_encoding.default_model()).collect()
    assert len(got) == len(texts) and piece_encoding.encode_texts(docs.limit(0), piece_encoding.default_model()).count() == 0
    for r in got:
        ids = library.encode(texts[r["doc_id"]] or "")
        assert r["tokens"] == ids and r["decoded"] == library.decode(ids) and r["agrees"]


def test_a_single_agenda_gives_the_same_pieces(library):
    vocabulary = piece_encoding.PieceVocabulary(library)
    for text in filter(None, odd_texts()):
        assert vocabulary.encode(library.normalize(text)) == library.encode(text)


def test_any_ids_are_decoded_like_the_library_does(library):
    vocabulary, rng = piece_encoding.PieceVocabulary(library), random.Random(3)
    for _ in range(5000):
        ids = [rng.choice([vocabulary.unknown, 35, rng.randint(3, 258), 259, rng.randint(259, 31999)]) for _ in range(rng.randint(0, 6))]
        assert vocabulary.decode(ids) == library.decode(ids)


# --- ranked search --------------------------------------------------------------------------------

def plain_ranking(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    held = [(doc_id, len(t), Counter(t)) for doc_id, text in docs if (t := terms(text))]
    n_docs, n_terms = len(held), sum(n for _, n, _ in held)
    holding, out = Counter(w for _, _, counts in held for w in counts), []
    for item_id, text in set(items):
        scores = []
        for doc_id, n, counts in held:
            scale, score = 25 + 75 * n * n_docs // n_terms, 0
            for w in terms(text):
                if counts[w]:
                    rarity = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                    score += rarity * (10**9 * counts[w] // (1000 * counts[w] + 8 * scale))
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(out, key=str)


def test_search_ranks_like_plain_sums(spark):
    rng, words = random.Random(4), ["the", "a", "Bee", "Q", "x9", "é", "É", "zz", "中文", "_", "-"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 9)))) for i in range(300)]
    docs += [(None, "the a"), (5, None), (7, ""), (7, "bee bee"), (7, "bee bee"), (900, "bee " * 50_000)]
    items = [(i, ".".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(9)] + [(20, None), (None, "a bee"), (3, "zz"), (3, "zz")]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, dense_search.search(frame, queries).collect()), key=str)
    assert got == plain_ranking(docs, items)
    assert dense_search.search(frame.limit(0), queries).count() == dense_search.search(frame, queries.limit(0)).count() == 0


def test_tiles_share_out_every_weight():
    rng = np.random.default_rng(5)
    query, term = np.nonzero(rng.random((600, 6000)) < 0.01)
    weight = rng.integers(1, dense_search.MOST_WEIGHT // 100, len(query))
    weight[:3] = [10 * dense_search.MOST_WEIGHT, dense_search.MOST_WEIGHT, 5000 * dense_search.MOST_WEIGHT]
    total = np.zeros((600, 6000))
    for first, end, terms, weights in dense_search.QueryTerms(query, term, weight).tiles():
        assert len(terms) <= dense_search.TILE_TERMS and end - first <= dense_search.TILE_QUERIES
        assert weights.sum(0).max() * dense_search.MOST_IMPACT <= 2**53 and weights.min() >= 0
        np.add.at(total.T, terms, np.pad(weights, ((0, 0), (first, 600 - end))))
    expected = np.zeros_like(total)
    expected[query, term] = weight
    assert (total == expected).all()


def test_the_best_are_kept_whatever_the_order_of_tiles():
    rng = np.random.default_rng(6)
    scores, docs = rng.integers(0, 5, (500, 7)), rng.permutation(500)
    best = dense_search.Best(7, 10)
    for start in range(0, 500, 30):
        best.add(0, scores[start:start + 30, :4], docs[start:start + 30])
        best.add(4, scores[start:start + 30, 4:], docs[start:start + 30])
    got = sorted(zip(*(c.to_pylist() for c in best.batch().columns)))
    assert got == sorted((q, -s, d) for q in range(7) for s, d in sorted((-s, d) for s, d in zip(scores[:, q].tolist(), docs.tolist()) if s)[:10])


# --- conversations --------------------------------------------------------------------------------

def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node])
        if node:
            saved[node] += (len(members[node]) - 1) * len(WORD.findall(node[-1][1]))
            children[node[:-1]].append(node)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [40, 1000, conversation_trie.SHARD_TURNS])
def test_trie_counts_what_conversations_share(spark, shard_turns):
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a", "a", "b c\x1fd", None])) for c in range(500) for t in range(rng.randint(0, 8))]
    rows += [(c, t, "user", f"copy {t}") for c in range(600, 800) for t in range(3)]  # many equal conversations
    rows += [(900, t, "user", "on and on") for t in range(3000)] + [(901, t, "user", "on and on") for t in range(2500)]
    conversations = {c: [] for c in range(500)}
    for c, _, role, text in rows:
        conversations.setdefault(c, []).append((role or "", text or ""))
    odd = [(None, 1, "user", "left out"), (950, None, "user", "first"), (950, 1, "user", "second")]
    conversations[950] = [("user", "first"), ("user", "second")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows + odd], "conv_id long, turn long, role string, text string, nodes string")
    named = spark.range(500).select(F.col("id").alias("conv_id"))
    got = conversation_trie.build_trie(turns.repartition(4), named, shard_turns)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(conversations)


def test_no_conversation_gives_no_node(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.build_trie(turns).count() == 0


def test_parentheses_close_where_subtrees_end():
    rng = random.Random(8)
    for size in (1, 2, 64, 700, 5000):
        for deeper in (0.1, 0.5, 0.95):
            depth = [0]
            while len(depth) < size:
                depth.append(depth[-1] + 1 if rng.random() < deeper else rng.randint(1, depth[-1] + 1))
            brackets = conversation_trie.Parentheses(np.array(depth))
            for node, (opens, closes) in enumerate(zip(brackets.opens, brackets.closes())):
                end = next((i for i in range(node + 1, size) if depth[i] <= depth[node]), size)
                assert (closes - opens + 1) // 2 == end - node

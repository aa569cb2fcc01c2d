"""Token ids, packing, mixing and language-model scores against plain versions. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tarmac.llm import lm_scoring, mixing, packing, token_files
from tarmac.llm.encoding import TextEncoder, default_tokenizer
from tarmac.session import run_folder

ODD = "ab Z   \n\t\r\x0b\x0c\x1c\x1f\x85\xa0 　'’stmdrelv019²½Ⅷ٣,.!_-éßñÀ×÷ªºµ中́😀​﻿<|endoftext|>"


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["the", "of", "lamp", "river,", "stone.", "walks", "Über", "so\nthen", "12", "don't"]
    return [" ".join(rng.choices(words, k=rng.choice([0, 1, 3, 40, 300]))) for _ in range(n)]


def documents(spark, n=60):
    rows = [(i * 3, t, "xyz"[i % 3] if i % 7 else None) for i, t in enumerate(texts(4, n))]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3, "doc_id")


def test_words_encode_like_whole_texts():
    encoder, plain = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    rng = random.Random(2)
    marked = ["".join(rng.choices([*"ab  \n'", "<|", "|>", "<|endoftext|>"], k=rng.randint(1, 9))) for _ in range(500)]
    for text in ["".join(rng.choices(ODD, k=rng.randint(0, 16))) for _ in range(4000)] + texts(1, 20) + marked:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_read_back(spark):
    rows, docs = documents(spark)
    path = f"{run_folder(spark, 'token-test')}/files"
    token_files.write_token_files(docs, path, default_tokenizer())
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["doc_id"])
    encoder, start = TextEncoder(default_tokenizer()), 0
    for (doc_id, text, _), r in zip(rows, got, strict=True):
        ids = [*encoder.encode(text).tolist(), token_files.END_ID]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["tokens"]) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_documents_go_where_they_fit_best():
    rng, size, open_windows = random.Random(12), 50, 4
    lengths = [rng.randint(1, 49) for _ in range(500)]
    windows, want = [[] for _ in range(open_windows)], []
    for doc, length in enumerate(lengths):
        rooms = [size - sum(lengths[d] for d in w) for w in windows]
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        place = min(fitting or range(open_windows), key=lambda i: rooms[i])
        if not fitting:
            want.append(windows[place])
            windows[place] = []
        windows[place].append(doc)
        if rooms[place] == length:
            want.append(windows[place])
            windows[place] = []
    packed = packing.pack(((d, np.zeros(n, np.uint32)) for d, n in enumerate(lengths)), size, open_windows)
    assert [[p.doc[0] for p in window] for _, window in zip(want, packed)] == want


def test_batches_of_packed_tokens_stay_small():
    ids = np.arange(packing.SEQUENCE_TOKENS, dtype="<u4")
    windows = [(n, [packing.Piece((n, len(ids)), 0, ids)], None) for n in range(1000)]
    batches = list(packing._batches(windows, with_tokens=True))
    assert [n for b in batches for n in b.column("sequence_id").to_pylist()] == list(range(1000))
    assert max(b.nbytes for b in batches) < 3_000_000


def test_packing_holds_every_token_once(spark):
    rows, docs = documents(spark)
    encoder, size = TextEncoder(default_tokenizer()), 64
    pieces = packing.pack_documents(docs, default_tokenizer(), size, open_windows=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text, _ in rows:
        parts = sorted(by_doc[doc_id], key=lambda p: p["start"])
        assert [t for p in parts for t in p["tokens"]] == [*encoder.encode(text).tolist(), packing.END_ID]
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p["length"] for p in parts) <= size
    tokens = sum(p["length"] for p in pieces)
    assert tokens >= 0.9 * size * len(by_sequence)


def test_mixture_reaches_its_targets(spark):
    rows, docs = documents(spark)
    got = {r["doc"]["doc_id"]: r for r in mixing.plan_mixture(docs, slots=4).collect()}
    sizes, taken, own = Counter(), Counter(), {}
    for doc_id, text, source in rows:
        r = got[doc_id]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert sum(c["words"] for c in r["copies"]) <= 2 * r["size"]
        assert all(0 <= c["position"] <= 1 for c in r["copies"])
        sizes[source] += r["size"]
        taken[source] += sum(c["words"] for c in r["copies"])
        own[source] = r["target"]
    level, weights = 0.0, dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2, 3)))
    for step in 2.0 ** -np.arange(-20, 40):  # the level of water that fills all sources together
        if sum(min(2 * sizes[s], (level + step) * weights[s]) for s in sizes) <= 1.5 * sizes.total():
            level += step
    for source in sizes:
        assert math.isclose(own[source], min(2 * sizes[source], level * weights[source]), rel_tol=1e-6)
        assert abs(taken[source] - own[source]) <= 0.5
    mixed = mixing.mix_documents(docs, slots=4).collect()
    assert sum(len(r["text"].split()) for r in mixed) == taken.total()


def test_positions_follow_the_schedule(spark):
    for first, last in ((3.0, 0.0), (0.0, 2.0), (1.0, 1.0), (4.5, 1.5)):
        for done in (0.0, 0.3, 1.0):
            t = spark.sql(f"SELECT {mixing.training_position(f'{done}D', f'{first}D', f'{last}D')}").first()[0]
            assert math.isclose(first * t + (last - first) * t * t / 2, done * (first + last) / 2, abs_tol=1e-12)


def test_language_model_scores_match_plain_counts(spark):
    rows, docs = documents(spark, 30)
    encoder = TextEncoder(default_tokenizer())
    tokens = {doc_id: encoder.encode(text).tolist() for doc_id, text, _ in rows}

    def grams(t: list[int]) -> Counter:
        return Counter(tuple(t[i:i + n]) for n in (1, 2, 3) for i in range(len(t) - n + 1))

    corpus = sum((grams(t) for t in tokens.values()), Counter())
    for r in lm_scoring.score_documents(docs, default_tokenizer(), block_bytes=4000).collect():
        t, total = tokens[r["doc_id"]], 0.0
        other = corpus - grams(t)
        for i in range(len(t)):
            score = 0.4 ** min(i, 2) * max(1, other[(t[i],)]) / (sum(map(len, tokens.values())) - len(t))
            for n in (2, 3):
                gram = tuple(t[max(0, i - n + 1):i + 1])
                if len(gram) == n and other[gram]:
                    score = 0.4 ** (min(i, 2) + 1 - n) * other[gram] / other[gram[:-1]]
            total += math.log(score)
        assert math.isclose(r["log_score"], total, rel_tol=1e-9, abs_tol=1e-9) and r["n_tokens"] == len(t)


def test_remembered_pieces_are_bounded_and_common_ones_stay():
    from tarmac.llm.encoding import _Pieces, default_tokenizer

    pieces = _Pieces(default_tokenizer(), most=4)
    first = pieces[" the"]
    for n in range(40):  # made-up words
        assert pieces[f" w{n}"] and pieces[" the"] == first
        assert len(pieces) + len(pieces._older) <= 8
        assert " the" in pieces

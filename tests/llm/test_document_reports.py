"""Every report on a folder's documents, column by column, against plain code over the same table."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tarmac.llm import (compression_rules, lm_scoring, mixing, packing, quality_crf, simhash, suffix_dedup, token_files,
                        toxicity, winnowing)
from tarmac.llm.encoding import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def table(odd) -> dict[int, dict]:
    """The documents by ascending id, a NULL text as an empty one."""
    rows = pq.read_table(os.path.join(odd, "documents.parquet")).to_pylist()
    return {r["doc_id"]: r | {"text": r["text"] or ""} for r in sorted(rows, key=lambda r: r["doc_id"])}


@pytest.fixture(scope="module")
def token_ids(table) -> dict[int, np.ndarray]:
    plain = Tokenizer.from_file(default_tokenizer())
    return {i: np.array(plain.encode(r["text"], add_special_tokens=False).ids, "<u4") for i, r in table.items()}


def report(rows, table) -> dict[int, dict]:
    found = {r["doc_id"]: r.asDict() for r in rows.collect()}
    assert sorted(found) == list(table)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeats(spark, odd, table):
    size, texts = 400, {i: r["text"].encode() for i, r in table.items()}
    strings = {i: [xxhash.xxh3_128_digest(t[p:p + size]) for p in range(len(t) - size + 1)] for i, t in texts.items()}
    times = Counter(s for found in strings.values() for s in found)
    for i, r in report(suffix_dedup.document_repeats(spark, odd), table).items():
        gone = np.zeros(len(texts[i]) + 1, bool)
        for place, string in enumerate(strings[i]):
            if times[string] > 1:
                gone[place:place + size] = True
        kept = bytes(b for b, cut in zip(texts[i], gone) if not cut)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (
            len(texts[i]), gone.sum(), np.count_nonzero(np.diff(gone.astype(int)) == -1), sha(kept))


@pytest.mark.parametrize("judge, label, parts, left_out", [
    (quality_crf.document_quality, "quality", 3, 1), (toxicity.document_toxicity, "toxic", 5, 0)])
def test_classifiers(spark, odd, table, judge, label, parts, left_out):
    labels = {r["doc_id"]: r[label] for r in pq.read_table(os.path.join(odd, "labels.parquet")).to_pylist()}
    right = []
    for i, r in report(judge(spark, odd), table).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % parts == left_out)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
        if r["held_out"] and labels.get(i) is not None:
            right.append(r["predicted"] == labels[i])
    assert np.mean(right) > 0.9


def test_quality_rules(spark, odd, table):
    for i, r in report(compression_rules.document_quality_rules(spark, odd), table).items():
        text = table[i]["text"]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[p:p + 5]) for p in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({q for p, w in enumerate(windows) if times[w] > 1 for q in range(p, p + 5)})
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert r["kept"] in ((False,) if r["base_failed"] else (False, True))


def test_fingerprints(spark, odd, table):
    found, ids = report(winnowing.document_fingerprints(spark, odd), table), list(table)
    by_text = {}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        r, text, half = found[i], table[i]["text"], len(table[i]["text"]) // 2
        edited = text[:len(text) - half] + table[following]["text"][:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha(edited.encode()))
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert by_text.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]


def test_mixture(spark, odd, table):
    sizes = {i: len(WORD.findall(r["text"])) for i, r in table.items()}
    of_source, taken, targets = Counter(), Counter(), {}
    for i, r in table.items():
        of_source[r["source"]] += sizes[i]
    for i, r in report(mixing.document_mixture(spark, odd), table).items():
        source = table[i]["source"]
        assert (r["size"], r["source_size"]) == (sizes[i], of_source[source]) and 0 <= r["taken"] <= 2 * sizes[i]
        taken[source] += r["taken"]
        assert targets.setdefault(source, r["target"]) == r["target"]
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_token_files(spark, odd, table, token_ids):
    start = 0
    for i, r in sorted(report(token_files.document_token_files(spark, odd), table).items()):
        ids = np.append(token_ids[i], np.uint32(2))
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_near_copies(spark, odd, table):
    bits = {}
    for i, r in table.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), r["text"]))
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[p:p + 3]).encode(), 42)
                           for p in range(max(1, len(words) - 2))] if words else [], np.uint64)
        bits[i] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    ids, numbers = np.array(list(bits)), np.array(list(bits.values()), np.uint64)
    near = np.bitwise_count(numbers[:, None] ^ numbers[None, :]) <= 3
    group = ids.copy()
    while not np.array_equal(group, smallest := np.where(near, group[None, :], ids.max()).min(axis=1)):
        group = smallest
    want = {int(i): (f"{bits[int(i)]:016x}", int(g)) for i, g in zip(ids, group)}
    found = report(simhash.document_near_copies(spark, odd), table)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == want


def test_language_model_scores(spark, odd, table, token_ids):
    found = report(lm_scoring.document_lm_scores(spark, odd), table)
    for i, r in found.items():
        assert r["n_tokens"] == len(token_ids[i]) and r["log_score"] <= 0
        assert r["mean_log_score"] == (r["log_score"] / r["n_tokens"] if r["n_tokens"] else None)


def test_packing(spark, odd, table, token_ids):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in packing.document_packing(spark, odd).collect():
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert sorted(by_doc) == list(table)
    for i, pieces in by_doc.items():
        ids, start = np.append(token_ids[i], np.uint32(1)), 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            part = ids[start:start + p["length"]]
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (start, len(ids), zlib.crc32(part.tobytes()))
            start += p["length"]
        assert start == len(ids)
    for pieces in by_sequence.values():
        ordered = sorted(pieces, key=lambda p: p["offset"])
        assert [p["offset"] for p in ordered] == np.cumsum([0, *(p["length"] for p in ordered)])[:-1].tolist()
    filled = sum(p["length"] for pieces in by_doc.values() for p in pieces)
    assert max(sum(p["length"] for p in s) for s in by_sequence.values()) <= 2048
    assert filled > 0.97 * 2048 * len(by_sequence)

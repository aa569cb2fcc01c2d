"""Repeated passages and near copies against plain, quadratic versions. All texts are made up for the test."""

from __future__ import annotations

import random

import xxhash

from tarmac.llm import components, simhash, suffix_dedup


def passages(seed: int, n: int = 40) -> list[bytes]:
    """Texts that share passages of many lengths, within and between them, and runs of one letter."""
    rng = random.Random(seed)
    shared = [bytes(rng.choices(b"abcdefgh ", k=rng.randint(20, 90))) for _ in range(6)] + [b"x" * 80]
    return [b"".join(rng.choice(shared)[rng.randint(0, 9):] if rng.random() < 0.5
                     else bytes(rng.choices(b"abcdefgh ", k=rng.randint(0, 60))) for _ in range(rng.randint(0, 7)))
            for _ in range(n)]


def covered(texts: list[bytes], size: int, keep_first: bool) -> list[bytes]:
    places: dict[bytes, list] = {}
    for d, text in enumerate(texts):
        for i in range(len(text) - size + 1):
            places.setdefault(text[i:i + size], []).append((d, i))
    gone = [set() for _ in texts]
    for found in places.values():
        for d, i in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[d].update(range(i, i + size))
    return [bytes(b for i, b in enumerate(t) if i not in gone[d]) for d, t in enumerate(texts)]


def test_repeated_passages_match_a_count_of_every_string(spark):
    for seed, size, anchor in ((1, 40, 16), (2, 25, 8)):
        texts = passages(seed)
        docs = spark.createDataFrame([(d, t.decode()) for d, t in enumerate(texts)], "doc_id long, text string")
        for keep_first in (True, False):
            rows = suffix_dedup.remove_repeats(docs, size, anchor, keep_first).collect()
            assert [bytes(r["kept"]) for r in sorted(rows, key=lambda r: r["doc"]["doc_id"])] == covered(
                texts, size, keep_first)


def test_cut_passages_leave_whole_characters(spark):
    shared = "äöü" * 30
    docs = spark.createDataFrame([(1, f"ab{shared}"), (2, f"é{shared}è")], "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in suffix_dedup.cut_repeats(docs, 51, 20).collect()}
    # The first byte of the last letter continues the pattern, so the letter goes with it.
    assert rows == {1: "abäöü", 2: "é"}


def test_blocks_of_long_texts_join_up(monkeypatch, spark):
    monkeypatch.setattr(suffix_dedup, "_BLOCK", 64)
    text = passages(3, 60)
    joined = b"".join(text)
    whole = [suffix_dedup.anchored_groups(joined, 40, 16)]
    starts = sorted(s for part in whole for start, count, *_ in part for a, n in zip(start, count) for s in range(a, a + n))
    assert starts == list(range(len(joined) - 39))


def test_texts_of_several_blocks_match_a_count_of_every_string(spark):
    rng, shared = random.Random(6), b"".join(passages(3, 60))
    texts = [bytes(rng.choices(b"abcdefgh ", k=suffix_dedup._BLOCK - before)) + shared for before in (100, 710)]
    docs = spark.createDataFrame([(d, t.decode()) for d, t in enumerate(texts)], "doc_id long, text string")
    for keep_first in (True, False):
        rows = suffix_dedup.remove_repeats(docs, 40, 16, keep_first).collect()
        assert [bytes(r["kept"]) for r in sorted(rows, key=lambda r: r["doc"]["doc_id"])] == covered(
            texts, 40, keep_first)


def plain_simhash(text: str, size: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_bit_by_bit_count():
    for text in ("", "One", "one TWO", "Ä a b c a b c a b c d", " ".join(map(str, range(300)))):
        assert simhash.simhash(text.encode()) & (1 << 64) - 1 == plain_simhash(text, 3)


def test_near_fingerprints_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)  # so that variants are cut into several blocks
    rng = random.Random(5)
    bits = [0]
    for _ in range(300):  # chains of fingerprints one to five bits apart
        base = rng.choice(bits) if rng.random() < 0.9 else rng.getrandbits(64)
        for place in rng.sample(range(64), rng.randint(1, 5)):
            base ^= 1 << place
        bits.append(base)
    signed = sorted({b - (b >> 63 << 64) for b in bits})
    links = simhash.near_links(spark.createDataFrame([(b,) for b in signed], "bits long"))
    found = {r["node"]: r["component"] for r in components.label_components(links).collect()}
    group = {b: b for b in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            low = min(group[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
            changed, group[a] = changed or low < group[a], min(low, group[a])
    assert {b: found.get(b, b) for b in signed} == group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 199)]
    rows = components.label_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {199: 199, 200: 199}
    assert {r["node"]: r["component"] for r in rows} == want and len(rows) == len(want)


def test_repeated_rows_share_their_spans(spark):
    text = " ".join(str(i * 7919 % 10007) for i in range(600))
    docs = spark.createDataFrame([(1, text)] * 200 + [(2, text)], "doc_id long, text string")
    rows = suffix_dedup._with_spans(docs, 400, suffix_dedup.ANCHOR_BYTES, False).select("spans").collect()
    assert len(rows) == 201 and all(len(r["spans"]) <= len(text) for r in rows)
    cut = suffix_dedup.remove_repeats(docs, keep_first=False).collect()
    assert all(r["kept"] == b"" for r in cut)
    assert sorted(len(r["kept"]) for r in suffix_dedup.remove_repeats(docs).collect()) == [0] + [len(text)] * 200


def test_near_copies_are_joined_without_tables_on_the_driver(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i // 2}") for i in range(20)], "doc_id long, text string")
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for result in (simhash.near_groups(docs), components._large_star(links), components._small_star(links)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_are_dropped_without_tables_on_the_driver(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i // 2}") for i in range(20)], "doc_id long, text string")
    kept = simhash.drop_near_copies(docs)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {i for i, in kept.select("doc_id").collect()} == set(range(0, 20, 2))

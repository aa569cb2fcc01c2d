"""Quality rules, fingerprints and the two classifiers. All texts, insults included, are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tarmac.llm import compression_rules, quality_crf, toxicity, winnowing
from tarmac.llm.hashing import BlockHashes
from tarmac.llm.winnowing import likeness, winnow

WORDS = "lamp river stone walks under seven quiet green houses while nobody watches the old road".split()

MADE = ["".join(random.Random(i).choices("abcdefghiklmnoprstuvw", k=2 + i % 8)) for i in range(3000)]


def prose(rng: random.Random, sentences: int) -> str:
    return " ".join(" ".join(rng.choices(WORDS * 100 + MADE, k=rng.randint(4, 12))) + rng.choice([".", ".", ".\n"])
                    for _ in range(sentences))


def test_counts_match_plain_ones():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices(["a ", "b ", "é", "#", "\n", "\t", "a b c d e ", "x\n"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        got = compression_rules.measure_text(text.encode())
        assert got[:5] == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_bands_keep_prose_and_reject_repetition_and_noise():
    rng = random.Random(2)
    for sentences in (3, 30, 300):
        assert compression_rules.measure_text(prose(rng, sentences).encode())[6]
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=20_000))
    copied = " ".join(f"{i} the same words come again and again" for i in range(500))
    assert not compression_rules.compression_verdict(noise.encode())[2]
    assert not compression_rules.compression_verdict(copied.encode())[2]


def test_bands_fit_letters_of_several_bytes():
    rng = random.Random(7)
    for first in "аαա\u0915ა":  # Cyrillic, Greek, Armenian, Devanagari and Georgian letters in place of Latin ones
        letters = {ord("a") + i: ord(first) + i for i in range(26)}
        for sentences in (10, 30, 100, 300, 1000):
            text = prose(rng, sentences).lower()
            assert compression_rules.compression_verdict(text.encode())[2]
            assert compression_rules.compression_verdict(text.translate(letters).encode())[2]
        copied = " ".join(f"{i} the same words come again and again" for i in range(500)).translate(letters)
        noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=20_000))
        assert not compression_rules.compression_verdict(copied.encode())[2]
        assert not compression_rules.compression_verdict(noise.translate(letters).encode())[2]


def test_chunks_reject_long_texts_with_a_bad_part():
    rng = random.Random(8)
    good = prose(rng, 2500)[:100_000]
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=20_000))
    copied = ("The same sentence comes again and again in this part. " * 400)[:15_000]
    whole = compression_rules.WHOLE_BANDS[-1]
    assert compression_rules.compression_verdict(good.encode())[1:] == (0, True)
    for part in (noise, copied):
        ratio, _, passed = compression_rules.compression_verdict((good[:40_000] + part + good[40_000:80_000]).encode())
        assert whole[1] <= ratio <= whole[2] and not passed


def test_winnowing_guarantees_shared_passages():
    rng, size = random.Random(3), winnowing.GRAM_BYTES + winnowing.WINDOW - 1
    for _ in range(50):
        shared = bytes(rng.choices(b"abcdefg", k=size))
        a, b = (bytes(rng.choices(b"abcdefg", k=rng.randint(0, 300))) + shared + bytes(rng.choices(b"hijk", k=50))
                for _ in range(2))
        assert set(winnow(a)["hash"]) & set(winnow(b)["hash"])
    text = prose(rng, 20).encode()
    places = np.cumsum(winnow(text)["step"].astype(int))
    assert likeness(winnow(text), winnow(text)) == 1 and places[-1] < len(text) and max(np.diff(places)) <= winnowing.WINDOW
    assert [int(p) for p in np.cumsum(winnow(b"z" * 50, 4, 8)["step"].astype(int))] == list(range(7, 47))  # rightmost of equals


def test_winnowing_keeps_the_smallest_of_every_window():
    rng, gram, window = random.Random(10), 5, 7
    for _ in range(100):
        text = bytes(rng.choices(b"ab", k=rng.randint(gram + window, 90)))
        hashes = [int(h) for h in BlockHashes(np.frombuffer(text, np.uint8)).each(gram)]
        grams = [text[i:i + gram] for i in range(len(hashes))]
        assert len(set(zip(grams, hashes))) == len(set(grams)) == len(set(hashes))
        # Of equal hashes the rightmost counts.
        kept = sorted({min(range(i, i + window), key=lambda j: (hashes[j] >> 20, -j)) for i in range(len(hashes) - window + 1)})
        got = winnow(text, gram, window)
        assert np.cumsum(got["step"].astype(int)).tolist() == kept
        assert got["hash"].tolist() == [hashes[j] >> 32 for j in kept]


def test_edits_follow_the_order_of_ids(spark):
    rng = random.Random(4)
    rows = [(i * i - 50, prose(rng, rng.randint(0, 6))) for i in range(1, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in winnowing.compare_with_edits(docs).collect()}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = (text[:len(text) - half] + following[:half]).encode()
        assert got[doc_id]["edited_fingerprint"] == winnow(edited).tobytes().hex()
        assert got[doc_id]["near_next"] == likeness(winnow(text.encode()), winnow(following.encode()))


def test_line_model_finds_bad_lines_and_texts():
    rng = random.Random(5)

    def text(good: bool) -> str:
        lines = [prose(rng, 3).replace("\n", " ") for _ in range(rng.randint(1, 5))]
        return "\n".join(lines if good else [lines[0], *(re.sub(r"(\w+)", r"\1$$$", line) for line in lines * 2)])

    labels = np.array([float(rng.random() < 0.7) for _ in range(400)])
    texts = [text(bool(y)) for y in labels]
    model = quality_crf.fit_lines(texts[:250], labels[:250])
    held_out = [(model.judge(t.encode())[0] >= 0.5) == bool(y) for t, y in zip(texts[250:], labels[250:])]
    assert np.mean(held_out) > 0.95
    lines = model.judge(text(False).encode())[1]
    assert lines[0] > lines[-1] and lines[-1] < 0.5


def test_chances_match_a_sum_over_all_labellings():
    model = quality_crf.LineModel(np.array([1.0]), (0.7, 1.3))
    odds = np.array([[0.5], [-2.0], [1.0], [0.2]])
    weight = {}
    for labels in np.ndindex(2, 2, 2, 2):
        score = sum(o[0] * y for o, y in zip(odds, labels))
        score += sum((1.3, 0.7)[a] for a, b in zip(labels, labels[1:]) if a == b)
        weight[labels] = np.exp(score)
    want = [sum(w for y, w in weight.items() if y[t]) / sum(weight.values()) for t in range(4)]
    assert np.allclose(model.good_lines(odds), want)


def test_toxicity_is_learned_from_texts_and_found_in_sentences():
    rng = random.Random(6)
    labels = np.array([float(rng.random() < 0.3) for _ in range(700)])
    texts = []
    for y in labels:
        words = prose(rng, 8).split(" ")
        if y:
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "dimwit"]))
        texts.append(" ".join(words))
    model = toxicity.fit_sentences(texts[:500], labels[:500])
    judged = [model.judge(t) for t in texts[500:]]
    assert np.mean([(score >= 0.5) == bool(y) for (score, _, _), y in zip(judged, labels[500:])]) > 0.97
    assert all(re.search("blockhead|dimwit", where) for (score, _, where), y in zip(judged, labels[500:]) if y and score > 0.5)


def test_a_text_is_toxic_if_any_sentence_is():
    rng = random.Random(11)
    weights = np.random.default_rng(11).gamma(0.1, 1.0, toxicity.FEATURES).astype(np.float32)
    model = toxicity.SentenceModel(weights, -4.0)
    for text in ["", "...", *(prose(rng, n) for n in (1, 2, 5, 9) * 10)]:
        odds = [-4.0 + sum(float(weights[f]) for w in re.findall(r"\w+", part) for f in toxicity.word_features(w))
                for part in re.split(r"[.!?\n]", text.lower())]
        chances = [1 / (1 + np.exp(-z)) for z in odds]
        score, worst, _ = model.judge(text)
        assert np.isclose(score, 1 - np.prod([1 - c for c in chances]), atol=1e-6) and np.isclose(worst, max(chances), atol=1e-6)

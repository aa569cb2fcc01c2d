"""Toxicity of texts and of their sentences, learned from labels of whole texts.

A text counts as toxic if any of its sentences does. So the model scores sentences, joins them by a
noisy-or, the chance that not all of them are harmless, and is fitted to the labels of the texts
(multiple-instance learning). Words only ever add to a sentence's offence: harmless company does not
excuse an insult, and a long sentence is not safer than a short one. Afterwards the sentence scores say where the offence is.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import labelled_texts, share_of_ids
from tarmac.llm.text import per_text, read_documents
from tarmac.sources.tables import read_table

MAX_TRAINING_TEXTS = 12_000
FEATURES = 1 << 18
STEPS = 150
RATE = 0.1
PENALTY = 3e-5

_TOKENS = re.compile(r"\w+|[.!?\n]")
_ENDS = frozenset(".!?\n")


def word_features(word: str) -> list[int]:
    """Hashed features: the word, its beginnings and its end, which inflected forms share."""
    parts = [f"={word}", *(f"{n}{word[:n]}" for n in (3, 4, 5, 6)), f"-{word[-4:]}"]
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


def _softplus(z: float) -> float:
    """Minus the log of the chance that a sentence of log odds ``z`` is harmless."""
    return z if z > 30 else math.log1p(math.exp(z))


@dataclass
class SentenceModel:
    """Weights of hashed word features, and what the words met so far add up to."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "known": {}}

    def _word(self, word: str) -> float:
        if (value := self.known.get(word)) is None:
            if len(self.known) > 300_000:
                self.known.clear()
            value = self.known[word] = float(self.weights[word_features(word)].sum())
        return value

    def judge(self, text: str) -> tuple[float, float, str]:
        """Chance that the text is toxic, the highest chance of a sentence, and that sentence."""
        harmless, worst, where, start, total = 0.0, -math.inf, (0, 0), 0, self.bias
        for token in _TOKENS.finditer(text):
            word, end = token.group().lower(), token.end()
            if word in _ENDS:
                harmless += _softplus(total)
                if total > worst:
                    worst, where = total, (start, end)
                start, total = end, self.bias
            else:
                total += self._word(word)
        harmless += _softplus(total)
        if total > worst:
            worst, where = total, (start, len(text))
        return -math.expm1(-harmless), -math.expm1(-_softplus(worst)), text[slice(*where)].strip()


def fit_sentences(texts: list[str], labels: np.ndarray) -> SentenceModel:
    """Fit sentence weights to the labels of whole texts by gradient steps on the noisy-or likelihood."""
    vocabulary: dict[str, int] = {}
    words, sentence_of, text_of, sentences = array("i"), array("i"), array("i"), 0
    for i, text in enumerate(texts):
        for part in re.split(r"[.!?\n]", text.lower()):
            found = {vocabulary.setdefault(w, len(vocabulary)) for w in re.findall(r"\w+", part)}
            words.extend(found)
            sentence_of.extend([sentences] * len(found))
            text_of.append(i)
            sentences += 1
    features = np.array([word_features(w) for w in vocabulary], np.int32).reshape(-1, 6)
    words, sentence_of, text_of = (np.array(x) for x in (words, sentence_of, text_of))
    weights, bias = np.zeros(FEATURES), -6.0
    slow, fast = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(sentence_of, weights[features].sum(axis=1)[words], sentences)
        chance = 1 / (1 + np.exp(-z))
        harmless = np.bincount(text_of, np.logaddexp(0.0, z), len(texts))
        pull = np.where(labels == 1, -1 / np.maximum(np.expm1(np.minimum(harmless, 50.0)), 1e-6), 1.0)
        slope = chance * pull[text_of] / max(1, len(texts))
        by_word = np.bincount(words, slope[sentence_of], len(vocabulary))
        gradient = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), FEATURES) + PENALTY
        gradient = np.append(gradient, slope.sum())
        slow = 0.9 * slow + 0.1 * gradient
        fast = 0.99 * fast + 0.01 * gradient ** 2
        move = RATE * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-7)
        weights, bias = np.maximum(weights - move[:-1], 0.0), bias - move[-1]
    return SentenceModel(weights.astype(np.float32), float(bias))


def judge_texts(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with a struct column ``toxicity``: ``score``, ``worst_score`` and ``worst_sentence``.

    Scores run from 0 to 1. NULL and empty texts have one empty sentence. Repeated rows get equal
    scores, an existing ``toxicity`` column is replaced, and an empty table gives an empty table.
    """
    judged = per_text(lambda text: model.judge(text.decode()),
                      "score double, worst_score double, worst_sentence string", docs["text"])
    return docs.withColumn("toxicity", judged)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them: one row per document."""
    docs, held_out = read_documents(spark, folder), share_of_ids(5, 0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = fit_sentences(*labelled_texts(docs, labels, "toxic", MAX_TRAINING_TEXTS))
    return judge_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.worst_score", "toxicity.worst_sentence")

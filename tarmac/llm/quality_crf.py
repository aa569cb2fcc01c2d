"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence is its own make-up and that of the lines next to it, and
neighbouring lines tend to share their label. Forward-backward sums give each line's chance of being
good in the light of the whole text, and their mean weighted by line length gives the text's quality.

Only whole texts have labels. The lines of good texts count as good, while a bad text may hold good
lines: they are relabelled by the model of the round before, its worst line staying bad.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import labelled_texts, share_of_ids
from tarmac.llm.text import per_text, read_documents
from tarmac.sources.tables import read_table

MAX_TRAINING_TEXTS = 4000
ROUNDS = 3
STEPS = 80
RATE = 0.1
PENALTY = 1e-4
CHAIN_LINES = 24  # longer texts are cut into chains of this many lines for training only

UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
LOWER, MARKS = bytes(range(97, 123)), b"#*$%&|<>!=~^@_{}[]\\/+"


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line is made of: length, words, repetition, capitals, digits and marks."""
    n, words = len(line), line.split()
    m = len(words) or 1
    upper, lower = n - len(line.translate(None, UPPER)), n - len(line.translate(None, LOWER))
    return (1.0, math.log1p(n) / 8, min(n / m, 40) / 10, len(set(words)) / m, sum(map(eq, words, words[1:])) / m,
            upper / (upper + lower + 1), (n - len(line.translate(None, DIGITS))) / (n + 1),
            min(1.0, 4 * (n - len(line.translate(None, MARKS))) / (n + 1)), float(line.rstrip().endswith(b".")))


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row for each line, its own features and those of its neighbours, and the lines' lengths."""
    lines = text.split(b"\n")
    own = np.array([line_features(line) for line in lines])
    none = np.zeros((1, own.shape[1]))
    return (np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]),
            np.array([len(line) + 1.0 for line in lines]))


@dataclass(frozen=True)
class LineModel:
    """Log odds of good by feature, of staying good and staying bad, and what turns quality into a score."""

    weights: np.ndarray
    stay: tuple[float, float]
    slope: float = 1.0
    offset: float = 0.0

    def good_lines(self, features: np.ndarray) -> list[float]:
        """Chance of each line to be good, by forward and backward sums kept as log odds."""
        odds = (features @ self.weights).tolist()
        ahead, back = [0.0] * len(odds), [0.0] * len(odds)
        for t in range(1, len(odds)):
            ahead[t] = self._pass(ahead[t - 1] + odds[t - 1])
            back[-t - 1] = self._pass(back[-t] + odds[-t])
        return [_chance(a + b + o) for a, b, o in zip(ahead, back, odds)]

    def _pass(self, odds: float) -> float:
        """What a neighbour with these log odds says of a line: log of (good to good + bad to good) to the rest."""
        good, bad = self.stay
        return _log_sum(odds + good, 0.0) - _log_sum(odds, bad)

    def quality(self, features: np.ndarray, lengths: np.ndarray) -> tuple[float, list[float]]:
        good = self.good_lines(features)
        return float(np.dot(good, lengths) / lengths.sum()), good

    def judge(self, text: bytes) -> tuple[float, list[float]]:
        """The text's score, 0 to 1, and the chance of each of its lines to be good."""
        quality, good = self.quality(*text_features(text))
        return _chance(self.slope * quality + self.offset), good


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _chance(odds: float) -> float:
    return 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0


def _fit_chains(x: np.ndarray, y: np.ndarray, mask: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Weights and the two stay values that make the line labels ``y`` likeliest; chains x lines x features."""
    theta, slow, fast = start.copy(), np.zeros(len(start)), np.zeros(len(start))
    chains, lines, _ = x.shape
    linked = mask[:, 1:] & mask[:, :-1]
    for step in range(1, STEPS + 1):
        odds = x @ theta[:-2]
        link = np.array([[theta[-1], 0.0], [0.0, theta[-2]]])  # from bad or good, to bad or good
        node = np.stack([np.zeros_like(odds), odds], axis=2)
        ahead, back = np.zeros((lines, chains, 2)), np.zeros((lines, chains, 2))
        for t in range(1, lines):
            moved = np.logaddexp.reduce((ahead[t - 1] + node[:, t - 1])[:, :, None] + link, axis=1)
            ahead[t] = np.where(linked[:, t - 1, None], moved, 0.0)
        for t in range(lines - 2, -1, -1):
            moved = np.logaddexp.reduce((back[t + 1] + node[:, t + 1])[:, None, :] + link, axis=2)
            back[t] = np.where(linked[:, t, None], moved, 0.0)
        ahead, back = ahead.transpose(1, 0, 2), back.transpose(1, 0, 2)
        both = ahead + node + back
        good = 1 / (1 + np.exp(both[..., 0] - both[..., 1]))
        pair = (ahead + node)[:, :-1, :, None] + link + (node + back)[:, 1:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair, axis=(2, 3), keepdims=True))
        stayed_good = ((y[:, 1:] * y[:, :-1] - pair[..., 1, 1]) * linked).sum()
        stayed_bad = (((1 - y[:, 1:]) * (1 - y[:, :-1]) - pair[..., 0, 0]) * linked).sum()
        gradient = np.r_[np.einsum("ctf,ct->f", x, (y - good) * mask), stayed_good, stayed_bad] / mask.sum()
        gradient -= PENALTY * theta
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient ** 2
        theta += RATE * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
    return theta


def fit_lines(texts: list[str], labels: np.ndarray) -> LineModel:
    """Fit the line model to the labels of whole texts, then the score to the qualities it gives them."""
    if not len(texts):
        return LineModel(np.zeros(3 * len(line_features(b""))), (0.0, 0.0), 0.0)
    parts = [text_features(t.encode()) for t in texts]
    chains = [(i, a, min(a + CHAIN_LINES, len(x))) for i, (x, _) in enumerate(parts) for a in range(0, len(x), CHAIN_LINES)]
    longest = max(b - a for _, a, b in chains)
    x = np.zeros((len(chains), longest, parts[0][0].shape[1]))
    mask = np.zeros((len(chains), longest), bool)
    for c, (i, a, b) in enumerate(chains):
        x[c, :b - a], mask[c, :b - a] = parts[i][0][a:b], True
    lines = [np.full(len(f), label) for (f, _), label in zip(parts, labels)]
    theta = np.zeros(x.shape[2] + 2)
    for turn in range(ROUNDS):
        y = np.zeros(mask.shape)
        for c, (i, a, b) in enumerate(chains):
            y[c, :b - a] = lines[i][a:b]
        theta = _fit_chains(x, y, mask, theta)
        model = LineModel(theta[:-2], (float(theta[-2]), float(theta[-1])))
        if turn < ROUNDS - 1:
            for i in np.flatnonzero(labels == 0):
                good = np.array(model.good_lines(parts[i][0]))
                lines[i] = (good > 0.5) & (good > good.min())
    quality = np.array([model.quality(*part)[0] for part in parts])
    return LineModel(model.weights, model.stay, *_fit_score(quality, labels))


def _fit_score(quality: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of a good label by quality (Newton steps, lightly held back)."""
    x, b = np.column_stack([quality, np.ones(len(quality))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * b)
    return float(b[0]), float(b[1])


def judge_texts(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with a struct column ``quality``: ``score``, and ``good_lines``, a chance for each line.

    Both run from 0 to 1. NULL and empty texts count as one empty line. Repeated rows get equal scores,
    an existing ``quality`` column is replaced, and an empty table gives an empty table.
    """
    return docs.withColumn("quality", per_text(model.judge, "score double, good_lines array<double>", docs["text"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels of two thirds of them: one row per document."""
    docs, held_out = read_documents(spark, folder), share_of_ids(3, 1)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = fit_lines(*labelled_texts(docs, labels, "quality", MAX_TRAINING_TEXTS))
    return judge_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "quality.score",
        (F.col("quality.score") >= 0.5).cast("int").alias("predicted"), "quality.good_lines")

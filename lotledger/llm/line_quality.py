"""Judge document quality line by line with a linear-chain conditional random field.

Every line is good or bad. Its features describe the line and both neighbours
(symbols, capitals, repetition, word shapes), and a transition weight lets
neighbouring lines agree. Training takes the document's label for each of its
lines; forward-backward sums give each line's probability given the whole
document, and the average over lines, weighted by length, gives the document's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import fit_logistic, labelled_sample

_SYMBOLS = b"#*$%&|<>{}[]\\^~=_@+"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:!?"
N_FEATURES = 12


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the text's non-blank lines; a text without any has one empty line."""
    rows, sizes, seen = [], [], set()
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        raw, n = line.encode("utf-8", "replace"), len(words)
        size = len(raw)
        count = [size - len(raw.translate(None, x)) for x in (_SYMBOLS, _UPPER, _DIGITS, _STOPS)]
        again = 1 - len(set(words)) / n
        rows.append([
            math.sqrt(count[0] / size), count[1] / size, count[2] / size, math.sqrt(count[3] / size),
            again * again, float(again > 0.6), min(size / n, 30) / 30, float(n < 4), raw.count(b"|") / n,
            raw.count(b"!") / n, float(line in seen), min(math.log1p(n) / 8, 1.0),
        ])
        sizes.append(size)
        seen.add(line)
    if not rows:
        return np.zeros((1, N_FEATURES)), np.ones(1)
    return np.array(rows), np.array(sizes, float)


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after, and a constant."""
    none = np.zeros((1, x.shape[1]))
    return np.hstack([x, np.vstack([none, x[:-1]]), np.vstack([x[1:], none]), np.ones((len(x), 1))])


@dataclass
class LineModel:
    """Weights for 'bad' per feature, log potentials of (previous, current) label, and the calibration."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(3 * N_FEATURES + 1))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    offset: float = 0.0

    def bad_share(self, text: str | None) -> float:
        """Length-weighted average probability that a line is bad."""
        x, sizes = line_features(text)
        marginals = 1 / (1 + np.exp(-np.clip(log_odds((with_neighbours(x) @ self.weights).tolist(), self.steps), -40, 40)))
        return float(marginals @ sizes / sizes.sum())

    def score(self, text: str | None) -> float:
        """Probability that the document is good."""
        return 1 / (1 + math.exp(min(40.0, self.slope * logit(self.bad_share(text)) + self.offset)))


def logit(p: float) -> float:
    p = min(max(p, 1e-4), 1 - 1e-4)
    return math.log(p / (1 - p))


def _pass_on(x: float, to_bad: tuple[float, float], to_good: tuple[float, float]) -> float:
    """Log-odds that a neighbour with log-odds ``x`` sends; the pairs hold (from bad, from good)."""
    x = min(max(x, -40.0), 40.0)
    up = math.exp(x)
    return math.log((up * to_bad[0] + to_bad[1]) / (up * to_good[0] + to_good[1]))


def log_odds(scores: list[float], steps: np.ndarray) -> np.ndarray:
    """Forward-backward over one document: each line's log-odds of being bad given all lines."""
    (gg, gb), (bg, bb) = np.exp(steps).tolist()
    forward, carry = [], 0.0
    for i, e in enumerate(scores):
        carry = e + (_pass_on(carry, (bb, gb), (bg, gg)) if i else 0.0)
        forward.append(carry)
    carry = 0.0
    for i in range(len(scores) - 2, -1, -1):
        carry = _pass_on(scores[i + 1] + carry, (bb, bg), (gb, gg))
        forward[i] += carry
    return np.array(forward)


def fit(docs: list[np.ndarray], bad: np.ndarray, rounds: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of all line labels by adaptive gradient steps.

    ``docs`` holds each document's line features. Documents are ordered by line
    count so that one step handles the n-th line of all documents still running.
    Each document weighs the same, however many lines it has.
    """
    order = sorted(range(len(docs)), key=lambda i: -len(docs[i]))
    bad = bad[order].astype(float)
    sizes = np.array([len(docs[i]) for i in order])
    x = np.vstack([with_neighbours(docs[i]) for i in order])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    alive = [int((sizes > t).sum()) for t in range(sizes[0])]
    share = np.repeat(1 / sizes, sizes) / len(docs)
    truth = np.repeat(bad, sizes)
    model = LineModel()
    theta = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, steps = theta[:-4], theta[-4:].reshape(2, 2)
        e = np.stack([np.zeros(len(x)), x @ weights], 1)
        forward, back = np.zeros_like(e), np.zeros_like(e)
        forward[first] = e[first]
        for t in range(1, len(alive)):
            at = first[: alive[t]] + t
            forward[at] = e[at] + np.logaddexp(forward[at - 1, :1] + steps[0], forward[at - 1, 1:] + steps[1])
        for t in range(len(alive) - 1, 0, -1):
            at = first[: alive[t]] + t
            ahead = e[at] + back[at]
            back[at - 1] = np.logaddexp(ahead[:, :1] + steps[:, 0], ahead[:, 1:] + steps[:, 1])
        whole = np.repeat(np.logaddexp(*forward[first + sizes - 1].T), sizes)
        p = np.exp(forward[:, 1] + back[:, 1] - whole)
        grad = np.zeros_like(theta)
        grad[:-4] = x.T @ ((truth - p) * share)
        later = np.ones(len(x), bool)
        later[first] = False
        at = np.flatnonzero(later)
        pair = forward[at - 1][:, :, None] + steps + (e[at] + back[at])[:, None, :] - whole[at][:, None, None]
        seen = np.zeros((len(at), 2, 2))
        seen[np.arange(len(at)), truth[at].astype(int), truth[at].astype(int)] = 1
        grad[-4:] = ((seen - np.exp(pair)) * share[at][:, None, None]).sum(0).ravel()
        grad -= penalty * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.steps = theta[:-4], np.clip(theta[-4:].reshape(2, 2), -20, 20)
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> LineModel:
    """Fit on at most ``sample_rows`` labelled documents (label 1 is good); without both labels every text scores 0.5."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py()) for t in batch.column(0)]
            parts = [pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*parts, batch.column(1)], names=["x", "sizes", "label"])

    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col=id_col, text_col=text_col)
    rows = sample.select("text", "label").mapInArrow(features, "x binary, sizes binary, label int").collect()
    good = np.array([r["label"] for r in rows], float)
    if len(set(good)) < 2:
        return LineModel()
    lines = [np.frombuffer(r["x"]).reshape(-1, N_FEATURES) for r in rows]
    model = fit(lines, 1 - good)
    shares = []
    for x, r in zip(lines, rows):
        sizes = np.frombuffer(r["sizes"])
        odds = np.clip(log_odds((with_neighbours(x) @ model.weights).tolist(), model.steps), -40, 40)
        shares.append(logit(float((1 / (1 + np.exp(-odds))) @ sizes / sizes.sum())))
    model.slope, model.offset = fit_logistic(np.array(shares), 1 - good)
    return model


def quality(text: Column, model: LineModel) -> Column:
    """Probability that the text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)

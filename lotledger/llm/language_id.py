"""Identify the language of texts.

A text becomes TF-IDF weights of its character n-grams (one to three
characters), hashed into a fixed number of features. A sparse multinomial
logistic regression is trained on a bounded sample with the
follow-the-regularised-leader method and elastic-net penalties; a temperature
fitted on held-back sample rows turns its scores into probabilities. The IDF
part counts every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
_MIX = [np.uint32(m) for m in (2654435761, 2246822519, 3266489917)]


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences of each hashed one- to three-character n-gram of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    mixed = np.zeros(len(codes), np.uint32)
    for n, factor in enumerate(_MIX):
        if len(codes) <= n:
            break
        mixed = (mixed[: len(codes) - n] ^ (mixed[: len(codes) - n] >> np.uint32(15))) + (codes[n:] + np.uint32(n + 1)) * factor
        counts += np.bincount(((mixed * _MIX[0]) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """Weights (features x languages) with the IDF folded in at prediction."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / max(float(np.sqrt(values @ values)), 1e-12)

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        p = softmax(self.logits(*self.vector(ngram_counts(text))) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit(model: LanguageModel, rows: list, epochs: int = 3, alpha: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """FTRL-proximal over (features, values, language number); every fifth row sets the temperature."""
    z = np.zeros((FEATURES, len(model.languages)), np.float32)
    n = np.zeros_like(z)
    train, check = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    for _ in range(epochs):
        for at, values, language in train:
            za, na = z[at], n[at]
            w = np.where(np.abs(za) > l1, (np.sign(za) * l1 - za) / ((1 + np.sqrt(na)) / alpha + l2), 0.0)
            p = softmax(values @ w + model.bias)
            p[language] -= 1
            g = values[:, None] * p
            grown = np.sqrt(na + g * g)
            z[at] = za + g - (grown - np.sqrt(na)) / alpha * w
            n[at] = na + g * g
            model.bias -= 0.01 * p
    for rows_of in np.array_split(np.arange(FEATURES), 64):
        za, na = z[rows_of], n[rows_of]
        model.weights[rows_of] = np.where(np.abs(za) > l1, (np.sign(za) * l1 - za) / ((1 + np.sqrt(na)) / alpha + l2), 0.0)
    scored = [(model.logits(at, values), language) for at, values, language in check]
    loss = {t: -sum(np.log(softmax(s / t)[y] + 1e-12) for s, y in scored) for t in np.geomspace(0.05, 5, 25)}
    model.temperature = float(min(loss, key=loss.get)) if scored else 1.0
    return model


def train(
    docs: DataFrame, sample_rows: int = 6000, least_rows: int = 20, seed: int = 3, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit on the given documents; rows without text or language teach nothing.

    Document frequencies cover all rows. The weights come from about
    ``sample_rows`` rows, spread evenly over all languages, but from ``least_rows``
    of each at least, if there are as many. The model takes 128 KB per language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    known = known.where("text is not null and lang is not null")
    per_lang = known.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in per_lang)
    model = LanguageModel(languages, np.ones(FEATURES), np.zeros((FEATURES, len(languages)), np.float32), np.zeros(len(languages)))
    if not languages:
        return model

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], rows))], names=["feature", "docs"])

    counted = known.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    found = {r["feature"]: r["docs"] for r in counted.collect()}
    total = found.pop(-1)
    with_feature = np.zeros(FEATURES)
    with_feature[list(found)] = list(found.values())
    model.idf = np.log((total + 1) / (with_feature + 1)) + 0.1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [model.vector(ngram_counts(t.as_py())) for t in batch.column(0)]
            parts = [pa.array([x.astype(k).tobytes() for x in xs], pa.binary()) for xs, k in zip(zip(*pairs), ("i4", "f4"))] if pairs else [pa.array([], pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([*parts, batch.column(1)], names=["at", "x", "lang"])

    each = max(sample_rows / len(languages), least_rows)
    share = {r["lang"]: each / r["count"] for r in per_lang}
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    wanted = F.broadcast(docs.sparkSession.createDataFrame(list(share.items()), "lang string, share double"))
    chosen = known.withColumn("place", place).join(wanted, "lang").where("place < share").select("text", "lang")
    number = {x: i for i, x in enumerate(languages)}
    rows = [
        (np.frombuffer(r["at"], "i4"), np.frombuffer(r["x"], "f4").astype(float), number[r["lang"]])
        for r in chosen.mapInArrow(features, "at binary, x binary, lang string").limit(int(2 * each * len(languages))).collect()
    ]
    return fit(model, [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for every text."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang", "score"]
        )

    return predict(text)

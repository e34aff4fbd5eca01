"""Find toxic passages as maximum-scoring runs of words, and score documents by them.

Words get log-odds between toxic and clean documents. Rare words lean on a
Dirichlet prior taken from their stem (first letters), so an unseen form of a
known toxic word still counts. Every other word costs a little, which makes a
passage's score a race between toxic words and the ordinary text between them.
One linear scan finds all maximal passages. By the statistics of extreme values,
the best passage of ``n`` clean words scores above ``s`` about ``n * exp(-rate * s)``
times; passages beyond that are significant, and their summed evidence becomes a
probability fitted on the labelled sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import fit_logistic, labelled_sample, saved

STEM = 4
#: Word forms a worker remembers before it starts afresh.
CACHED_WORDS = 300_000


def best_passages(places: list[int], gains: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as (first word, last word, score), in order.

    ``places`` are the positions of words with positive ``gains``; each word in
    between costs ``cost``. Passages are kept as a list with the running total
    before and after each; a new one joins earlier ones while that raises its score.
    Each passage also names the last one that started from a lower total. A search
    for such a passage follows these links and passes over any passage only once,
    so the time grows in proportion to the words.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, gain in zip(places, gains):
        total -= cost * (place - last - 1)
        start, before = place, total
        total += gain
        last, at = place, len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            start, before, lower = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = lower
        found.append((start, place, before, total, at))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _plain(word: str) -> str:
    """The word from its first to its last letter or digit."""
    a, b = 0, len(word)
    while a < b and not word[a].isalnum():
        a += 1
    while b > a and not word[b - 1].isalnum():
        b -= 1
    return word[a:b]


@dataclass
class ToxicityModel:
    """Positive log-odds of words and stems, the cost of other words, and the calibration."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    cost: float = 0.02
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def gain(self, word: str) -> float:
        plain = _plain(word)
        return self.words.get(plain, self.stems.get(plain[:STEM], 0.0) if len(plain) >= STEM else 0.0)

    def passages(self, text: str | None, known: dict[str, float]) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and every significant passage: (first word, last word, evidence)."""
        words = (text or "").lower().split()
        try:
            gains = np.fromiter(map(known.__getitem__, words), float, len(words))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            known.update((w, self.gain(w)) for w in set(words) if w not in known)
            gains = np.fromiter(map(known.__getitem__, words), float, len(words))
        places = np.flatnonzero(gains)
        found = best_passages(places.tolist(), gains[places].tolist(), self.cost) if len(places) else []
        likely = math.log(len(words) + 1)
        return len(words), [(a, b, self.rate * s - likely) for a, b, s in found if self.rate * s > likely]

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


def _log_odds(rows: DataFrame, tilt: Column, prior: float) -> DataFrame:
    """Add ``gain``, the log-odds between toxic and clean texts, and ``z``, its number of standard deviations.

    The Dirichlet prior gives every word ``prior`` occurrences, dealt to both
    kinds of text by their size and moved towards the toxic ones by ``tilt``.
    """
    toxic_part = F.col("all_toxic") * tilt / (F.col("all_toxic") * tilt + F.col("all_clean"))
    a, b = F.col("toxic") + prior * toxic_part, F.col("clean") + prior * (1 - toxic_part)
    gain = F.log(a / F.col("all_toxic")) - F.log(b / F.col("all_clean"))
    return rows.withColumns({"gain": gain, "z": gain / F.sqrt(1 / a + 1 / b)})


def word_scores(sample: DataFrame, prior: float = 1.0, sure: float = 3.5, least: float = 3.0) -> tuple[dict, dict]:
    """Log-odds of the words and stems that clearly mark toxic texts, from (text, label) rows.

    A word counts once per family of copies: texts whose sentences share their
    least hash. Only entries ``sure`` standard deviations above zero are
    returned, and words that are clean although their stem is toxic get 0. The
    sample bounds both.
    """
    sentences = F.filter(F.split("text", r"[.\n]+"), lambda s: F.length(s) > 20)
    family = F.coalesce(F.array_min(F.transform(sentences, lambda s: F.xxhash64(s))), F.xxhash64("text"))
    texts = sample.select("label", family.alias("family"), F.array_distinct(F.split(F.lower("text"), r"\s+")).alias("all"))
    raw = texts.select("label", "family", F.explode("all").alias("raw"))
    edges = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
    once = raw.select("label", "family", F.regexp_replace("raw", edges, "").alias("word")).where("word <> ''").distinct()

    def counts(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))

    words = saved(counts(once, "word"))
    totals = once.select("label", "family").distinct().agg(F.sum("label").alias("all_toxic"), F.sum(1 - F.col("label")).alias("all_clean"))
    totals = F.broadcast(saved(totals))
    stem = F.substring("word", 1, STEM)
    stems = counts(once.where(F.length("word") >= STEM).select("label", "family", stem.alias("stem")).distinct(), "stem").join(totals)
    stems = _log_odds(stems, F.lit(1.0), prior).where((F.col("z") > sure) & (F.col("gain") > least))
    stems = saved(stems.select("stem", F.col("gain").alias("stem_gain")))

    known = words.join(stems, (stem == F.col("stem")) & (F.length("word") >= STEM), "left").join(totals)
    scored = _log_odds(known, F.exp(F.coalesce(F.col("stem_gain"), F.lit(0.0))), prior)
    toxic = (F.col("z") > sure) & (F.col("gain") > least)
    spared = F.col("stem_gain").isNotNull() & (F.col("gain") < 0)
    kept = scored.where(toxic | spared).select("word", F.when(toxic, F.col("gain")).otherwise(0.0).alias("gain"))
    return {r["word"]: r["gain"] for r in kept.collect()}, {r["stem"]: r["stem_gain"] for r in stems.collect()}


def thinning_rate(gains: np.ndarray, share: np.ndarray, cost: float) -> float:
    """The rate at which clean text's passage scores thin out: where the mean of exp(rate * word score) is 1."""
    low, high = 0.0, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = float(np.exp(rate * gains) @ share) + (1 - share.sum()) * math.exp(-rate * cost)
        low, high = (low, rate) if mean > 1 else (rate, high)
    return max(low, 1e-3)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents; without toxic and clean ones nothing counts as toxic."""
    sample = saved(labelled_sample(docs, labels, label_col, sample_rows, id_col=id_col, text_col=text_col))
    if sample.agg(F.countDistinct("label")).first()[0] < 2:
        return ToxicityModel()
    words, stems = word_scores(sample)
    model = ToxicityModel(words, stems)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[g for w in t.as_py().lower().split() if (g := model.gain(w))] for t in batch.column(0)]
            sizes = [len(t.as_py().split()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=["n", "gains"])

    clean = sample.where("label = 0").select("text").mapInArrow(gains, "n long, gains array<double>")
    clean = saved(clean)
    n = clean.agg(F.sum("n")).first()[0]
    seen = clean.select(F.explode("gains").alias("g")).groupBy(F.round("g", 1).alias("g")).count().collect()
    # One more toxic word than was seen, so that the rate stays finite on clean samples.
    top = max([*model.words.values(), *model.stems.values(), 1.0])
    gained = np.array([r["g"] for r in seen] + [top])
    share = np.array([r["count"] for r in seen] + [1.0]) / (n + 1)
    model.cost = max(0.02, 2 * float(gained @ share))
    model.rate = thinning_rate(gained, share, model.cost)

    evidence = passage_evidence(F.col("text"), model)
    fitted = sample.select("label", evidence.alias("x")).collect()
    x, y = np.array([r["x"] for r in fitted]), np.array([r["label"] for r in fitted], float)
    model.slope, model.offset = fit_logistic(x, y)
    return model


def passage_evidence(text: Column, model: ToxicityModel) -> Column:
    """Summed evidence of the text's significant passages; 0 when it has none."""

    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pa.array([sum(p[2] for p in model.passages(t.as_py(), known)[1]) for t in texts], pa.float64())

    return evidence(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that the text is toxic; null and empty texts score like texts without toxic passages."""
    x = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), passage_evidence(text, model) * model.slope + model.offset))
    return 1 / (1 + F.exp(-x))


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """Array of the significant passages: first and last word (from 0) and evidence."""

    @F.arrow_udf("array<struct<first: long, last: long, evidence: double>>")
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("evidence", pa.float64())]))
        for texts in batches:
            found = [model.passages(t.as_py(), known)[1] for t in texts]
            yield pa.array([[dict(zip(("first", "last", "evidence"), p)) for p in ps] for ps in found], kind)

    return passages(text)

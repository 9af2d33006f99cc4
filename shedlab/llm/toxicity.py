"""Toxic passages by maximum-scoring segment search.

Labelled texts give every word a log-odds score.  In a text, the scores add up
along the words, and one scan finds all stretches whose sum is maximal.  How
high a sum clean text of the same length reaches by chance follows an
extreme-value distribution, which turns sums into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedlab.session import written_table

WORD = re.compile(r"[^\W\d_]+")
#: Words that begin alike share what is known about them: the prior of a word is the rate of its stem.
STEM = 6
#: Weight of a prior, in places.
PRIOR_PLACES = 1.0
#: Standard errors, and nats, that a score must be away from zero; others count as neutral.
LEAST_Z, LEAST_SCORE = 3.0, 1.0
#: Nats beyond chance from which a passage is reported; one clean text in a hundred has one.
SIGNIFICANT = math.log(100)
#: Labelled texts that a model is learned from, about.
SAMPLE_TEXTS = 12_000


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the words that tell, and what chance makes of them.

    ``charge`` is taken from every word, so that the sums of clean text fall.
    In it, a sum of s or more comes by chance about ``chance * words *
    exp(-decay * s)`` times.  ``base`` and ``slope`` turn the surprise at a
    text, in nats, into the log-odds that it is toxic.
    """

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    charge: float = 0.0
    decay: float = 1.0
    chance: float = 1.0
    base: float = -14.0
    slope: float = 0.0


class WordScores(dict):
    """Scores by word; a word that has none takes that of its stem."""

    def __init__(self, model: ToxicityModel):
        super().__init__(model.words)
        self.stems = model.stems

    def __missing__(self, word: str) -> float:
        return self.stems.get(word[:STEM], 0.0)


def segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal stretches: none gains by growing or
    shrinking, and they don't overlap.  Every score is looked at once.

    Each candidate holds the running sum before it and at its end.  A new one
    joins those before it back to the last that began lower, if it ends higher
    than that one did.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at end, last one that began lower
    for at in np.flatnonzero(np.asarray(scores) > 0).tolist():
        start, low, high = at, float(sums[at]), float(sums[at + 1])
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            start, low = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, at + 1, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


class Detector:
    """Applies a model to texts."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.scores = WordScores(model)

    def word_scores(self, text: str) -> np.ndarray:
        """The score of each word; its k-th time in a text counts a k-th, as words come in bursts."""
        words = WORD.findall(text.lower())
        scores = np.fromiter(map(self.scores.__getitem__, words), np.float64, len(words))
        times = Counter()
        for at in np.flatnonzero(scores).tolist():
            times[words[at]] += 1
            scores[at] /= times[words[at]]
        return scores

    def score(self, text: str) -> tuple[float, list[dict]]:
        """(probability that the text is toxic, its significant passages)."""
        beyond = self.beyond_chance(text)
        odds = self.model.base + self.model.slope * surprise([e for *_, e in beyond])
        return 1 / (1 + math.exp(-min(odds, 700.0))), self.passages(text, [b for b in beyond if b[2] > SIGNIFICANT])

    def beyond_chance(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, nats) of all maximal stretches of words: how far each sum
        lies beyond the highest that chance gives a text of this length."""
        scores = self.word_scores(text)
        expected = math.log(self.model.chance * max(1, len(scores)))
        found = segments(scores - self.model.charge) if (scores > self.model.charge).any() else []
        return [(start, end, self.model.decay * total - expected) for start, end, total in found]

    def passages(self, text: str, beyond: list[tuple[int, int, float]]) -> list[dict]:
        if not beyond:
            return []
        places = [m.span() for m in WORD.finditer(text)]
        whole = len(places) - 1  # lower-casing can split a word in rare scripts
        return [{"start": places[min(a, whole)][0], "end": places[min(b - 1, whole)][1], "evidence": e} for a, b, e in beyond]


def surprise(beyond: Sequence[float]) -> float:
    """-log of the probability that chance gives the r highest sums of a text,
    for the r where it is least.  Each further r is charged by one half."""
    least, total = 0.0, 0.0
    for r, x in enumerate(sorted(beyond, reverse=True), 1):
        total += x
        if x <= 0:
            break
        if r == 1:
            found = -math.log(-math.expm1(-math.exp(-x)))
        else:
            found = total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r)
        least = max(least, found - (r - 1) * math.log(2))
    return least


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """struct(score, passages) of each text: the probability that it is toxic,
    and the places (start, end, in characters) of every significant passage
    with its evidence in nats.  A null text is an empty one, and a text without
    a telling word scores no more than the share of toxic texts."""
    detector: list[Detector] = []

    def of_batch(texts: pa.Array) -> pa.Array:
        if not detector:
            detector.append(Detector(model))
        found = [detector[0].score(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([p for _, p in found], PASSAGES)], names=["score", "passages"])

    return F.arrow_udf(of_batch, "score double, passages array<struct<start:bigint,end:bigint,evidence:double>>")(text)


PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """(text, label) of about ``texts`` documents, chosen by a hash of their key.

    The labels are counted first, so that only the chosen ones, whose number is
    bounded, are sent to the documents.  Rows without a key, label or text are left out.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1) & F.col("_key").isNotNull())
    draw = F.pmod(F.xxhash64(F.lit(11), "_key"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.broadcast(known.filter(draw < texts / max(1, known.count())).distinct())
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).filter(F.col("text").isNotNull()).join(chosen, "_key").select("text", "label")


def fit(sample: DataFrame) -> ToxicityModel:
    """Learns from (text, label), where 1 is toxic; the sample must be bounded.

    Repeated texts count once.  Three quarters give the scores, and the last
    quarter tells how high sums get by chance and what they mean.  Without
    texts of both labels nothing is toxic.
    """
    rows = written_table(sample.groupBy("text").agg(F.max("label").alias("label")).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))), "labelled")
    texts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(texts) < 2:
        return ToxicityModel()
    # A passage that stands in many texts is counted once: what counts is between how many different neighbours a word stands.
    places = rows.filter("part > 0").mapInArrow(_word_places, "word string, place int, toxic int, clean int")
    counts = places.groupBy("word", "place").agg(F.max("toxic").alias("toxic"), F.max("clean").alias("clean"))
    counts = written_table(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words").withColumn("stem", F.substring("word", 1, STEM))
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ToxicityModel()
    root = toxic / (toxic + clean)
    stems = _with_score(counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), F.lit(root), root)
    stems = stems.select("stem", F.col("rate").alias("stem_rate"), F.col("score").alias("stem_score"))
    words = _with_score(counts.join(stems, "stem"), (F.col("stem_rate") + root) / 2, root).filter((F.col("score") != 0) | (F.col("stem_score") != 0))
    scores = ToxicityModel(
        {r["word"]: r["score"] for r in words.select("word", "score").collect()},
        {r["stem"]: r["stem_score"] for r in stems.filter("stem_score != 0").collect()},
    )
    return _calibrated(scores, rows.filter("part = 0").select("text", "label"))


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with a checksum of its two neighbours."""
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = WORD.findall(text.lower())
            places = [crc32(f"{a} {b}".encode()) >> 1 for a, b in zip(["", *words], [*words[1:], ""])]
            flags = [pa.array(np.full(len(words), label == n, np.int32)) for n in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(places, pa.int32()), *flags], names=["word", "place", "toxic", "clean"])


def _with_score(counts: DataFrame, prior: Column, root: float) -> DataFrame:
    """Adds ``rate``, the expected share of toxic texts under a Dirichlet prior
    of that mean, and ``score``, its log-odds over the root's; 0 where the
    counts are too small to tell."""
    toxic, clean = F.col("toxic") + PRIOR_PLACES * prior, F.col("clean") + PRIOR_PLACES * (1 - prior)
    score = F.log(toxic / clean) - math.log(root / (1 - root))
    certain = F.abs(score) >= F.greatest(F.lit(LEAST_SCORE), LEAST_Z * F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))
    return counts.withColumn("score", F.when(certain, score).otherwise(0.0)).withColumn("rate", toxic / (toxic + clean))


def _calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Sets ``charge`` so that exp(score - charge) is 1 on average in clean
    text, fits ``decay`` and ``chance`` to the highest sums of the clean texts,
    and then ``base`` and ``slope`` to the labels.  Each step reads two numbers
    of every text."""
    plain = Detector(model)

    def measured(measure) -> DataFrame:
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = [measure(t.as_py()) for t in batch.column(0)]
                columns = [pa.array([float(p[i]) for p in pairs], pa.float64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=["a", "b", "label"])

        return texts.mapInArrow(of_batches, "a double, b double, label int")

    def weight(text: str) -> tuple[float, float]:
        scores = plain.word_scores(text)
        return len(scores), np.exp(scores).sum()

    words, total = measured(weight).filter("label = 0").agg(F.sum("a"), F.sum("b")).first()
    charge = max(math.log(total / words), 1e-3) if words else 1e-3

    def highest(text: str) -> tuple[float, float]:
        scores = plain.word_scores(text)
        return len(scores), max((s for *_, s in segments(scores - charge)), default=0.0)

    clean = measured(highest).filter("label = 0").collect()
    decay, chance = extreme_value_fit([r["a"] for r in clean], [r["b"] for r in clean])
    judged = Detector(replace(model, charge=charge, decay=decay, chance=chance))
    rows = measured(lambda text: (surprise([e for *_, e in judged.beyond_chance(text)]), 0)).collect()
    base, slope = log_odds_fit([r["a"] for r in rows], [r["label"] for r in rows])
    return replace(judged.model, base=base, slope=slope)


def log_odds_fit(values: Sequence[float], labels: Sequence[int]) -> tuple[float, float]:
    """(base, slope) of the likeliest logistic curve.  Each label is taken as
    slightly unsure, so that the curve stays finite where a value parts them."""
    x, y = np.column_stack([np.ones(len(values)), np.asarray(values, float)]), np.asarray(labels, float)
    ones, zeros = y.sum(), len(y) - y.sum()
    y = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    found = np.array([math.log((ones + 1) / (zeros + 1)), 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (y - p))
        found += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return float(found[0]), max(0.0, float(found[1]))


def extreme_value_fit(words: Sequence[int], highest: Sequence[float]) -> tuple[float, float]:
    """(decay, chance) that make the highest sums likeliest if a text of n words
    stays below s with probability exp(-chance * n * exp(-decay * s)).  A sum of
    0 only tells that the text has none above.  Too few sums give (1, 1)."""
    n, s = np.asarray(words, float), np.asarray(highest, float)
    above = int((s > 0).sum())
    if above < 2:
        return 1.0, 1.0
    weight = lambda decay: n * np.exp(-decay * s)
    slope = lambda decay: above / decay - s.sum() + above * (weight(decay) * s).sum() / weight(decay).sum()
    low, high = 0.05, 5.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, above / weight(low).sum()

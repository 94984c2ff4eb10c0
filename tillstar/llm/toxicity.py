"""Toxicity scores: logistic regression trained by FTRL-proximal over hashed word sequences.

Features are the words of a text, its pairs of neighbouring words and its pairs
with one word skipped, each hashed to one of ``2 ** bits`` weights and counted
once per text. A feature's value is how much more often than others the labelled
texts that have it are toxic; for a training text that comes from the other
texts alone, so that a word seen once teaches nothing and a rare telling word
much. FTRL-proximal keeps a learning rate per weight and an L1 penalty that
leaves most weights at exactly zero, so the model is small enough to broadcast.
Scores are calibrated on training texts held back in turn. Training reads a
bounded sample of labelled texts; scoring reads all.

Null and empty texts have no features and get the score of the bias. Texts that
are repeated get equal scores. Documents without a label are not trained on.
Texts of any length are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillstar.llm.word_codes import WordCodes, word_hash

BITS = 20
MAX_TRAINING_TEXTS = 24_000
# Parts of the sample that are held back in turn to calibrate the scores.
FOLDS = 3
_WORD = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NEXT = np.uint64(0xBF58476D1CE4E5B9)
_SKIP = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Rates:
    """Settings of FTRL-proximal: learning rate, its offset, the L1 and L2 penalties, passes over the sample.

    ``average_texts`` is the number of average texts added to those that have a
    feature before its value is taken, which keeps chance out of rare features.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 1.0
    passes: int = 3
    average_texts: float = 5.0


@dataclass(frozen=True)
class Model:
    """Weights that are not zero, by feature, and the bias."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def features(text: str | None, codes: WordCodes, bits: int = BITS) -> np.ndarray:
    """Hashed words, neighbouring pairs and skip pairs of a text, repeats included."""
    h = codes.of(_WORD.findall((text or "").lower()))
    mixed = np.concatenate((h * _MIX, (h[:-1] * _MIX) ^ (h[1:] * _NEXT), (h[:-2] * _MIX) ^ (h[2:] * _SKIP)))
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * _MIX) >> np.uint64(64 - bits)).astype(np.int32)


def _values(toxic: np.ndarray, texts: np.ndarray, share: float, rates: Rates) -> np.ndarray:
    """Logarithm of how much more often than on average texts with a feature are toxic; zero if not more often."""
    if not share:
        return np.zeros(len(texts))
    found = (toxic + rates.average_texts * share) / (texts + rates.average_texts)
    return np.log(np.maximum(found / share, 1))


def _learn(samples: list[tuple[np.ndarray, int]], rates: Rates, size: int) -> tuple[np.ndarray, float]:
    """What each feature adds to the log-odds of a text, and the bias."""
    texts, toxic = np.zeros(size), np.zeros(size)
    for at, label in samples:
        texts[at] += 1
        toxic[at] += label
    share = sum(label for _, label in samples) / max(1, len(samples))
    # A feature's value to a text leaves out that text, so it depends on the label only. The last place is the bias.
    values = {
        label: np.append(_values(toxic - label, np.maximum(texts - 1, 0), share, rates), 1.0)
        for label in {label for _, label in samples}
    }

    def weight(z: np.ndarray, root: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z) - rates.l1, 0)
        return -np.sign(z) * pull / ((rates.beta + root) / rates.alpha + rates.l2)

    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(7)
    for _ in range(rates.passes):
        for k in order.permutation(len(samples)):
            found, label = samples[k]
            at = np.append(found, size)
            value = values[label][at]
            at, value = at[value > 0], value[value > 0]
            pulls, squares = z[at], n[at]
            root = np.sqrt(squares)
            w = weight(pulls, root)
            slope = (_chance(w @ value) - label) * value
            squares += slope * slope
            z[at] = pulls + (slope - (np.sqrt(squares) - root) / rates.alpha * w)
            n[at] = squares
    w = weight(z, np.sqrt(n))
    return w[:-1] * _values(toxic, texts, share, rates), float(w[-1])


def _chance(odds: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(odds, -35, 35)))


def calibration(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor and offset that turn log-odds into those of a calibrated score.

    A logistic fit by Newton steps. Labels are drawn in slightly from 0 and 1, so
    that it stays finite where the two kinds of texts separate completely.
    """
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack((np.clip(odds, -20, 20), np.ones(len(odds))), axis=1)

    def loss(line: np.ndarray) -> float:
        return float((np.logaddexp(0, x @ line) - target * (x @ line)).sum())

    line = np.array([1.0, 0.0])
    for _ in range(50):
        chance = _chance(x @ line)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (chance - target))
        while np.abs(step).max() > 1e-6 and loss(line - step) > loss(line):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        line -= step
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def train(samples: list[tuple[np.ndarray, int]], rates: Rates = Rates(), bits: int = BITS) -> Model:
    """Fits the weights on ``(distinct features, label)`` samples, in an order fixed by the sample itself."""
    size = 1 << bits
    labels = np.array([label for _, label in samples])
    factor, offset = 1.0, 0.0
    if 0 < labels.sum() < len(labels):
        fold, odds = np.random.default_rng(3).integers(0, FOLDS, len(samples)), np.zeros(len(samples))
        for held in range(FOLDS):
            weights, bias = _learn([s for s, f in zip(samples, fold) if f != held], rates, size)
            for k in np.flatnonzero(fold == held):
                odds[k] = bias + weights[samples[k][0]].sum()
        factor, offset = calibration(odds, labels)
    weights, bias = _learn(samples, rates, size)
    used = np.flatnonzero(weights)
    return Model(factor * bias + offset, used.astype(np.int32), factor * weights[used])


def bounded_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """All rows of ``doc_id, label``, or of more than ``max_rows`` those whose ids have the lowest hashes."""
    known = labels.filter("doc_id is not null and label is not null").select("doc_id", "label")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    rates: Rates = Rates(),
    max_texts: int = MAX_TRAINING_TEXTS,
    bits: int = BITS,
) -> Model:
    """Trains on the texts of ``docs`` that ``labels`` (``doc_id, label``) marks, at most ``max_texts`` of them.

    Features are made in parallel; the weights are learned by one task, whose
    input the sample bounds. Without labelled texts every score is one half.
    """
    codes = WordCodes(word_hash)

    @pandas_udf("array<int>")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t, codes, bits)) for t in texts], dtype=object)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        samples = sorted(
            ((row.doc_id, row.label, row.features) for frame in frames for row in frame.itertuples()),
            key=lambda s: s[:2],
        )
        if samples:
            model = train([(found, label) for _, label, found in samples], rates, bits)
            yield pd.DataFrame({"feature": [-1, *model.features], "weight": [model.bias, *model.weights]})

    sample = F.broadcast(bounded_sample(labels, max_texts))
    featured = docs.select("doc_id", "text").join(sample, "doc_id")
    rows = (
        featured.select("doc_id", "label", distinct_features("text").alias("features"))
        .repartition(1)
        .mapInPandas(learn, "feature int, weight double")
        .collect()
    )
    found = sorted((r["feature"], r["weight"]) for r in rows)
    bias = found[0][1] if found else 0.0
    return Model(bias, np.array([f for f, _ in found[1:]], np.int32), np.array([w for _, w in found[1:]]))


def scores(spark: SparkSession, text: Column, model: Model, bits: int = BITS) -> Column:
    """Probability that a text is toxic, for a column of texts."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, codes = shared.value, WordCodes(word_hash)
        weights = np.zeros(1 << bits)
        weights[model.features] = model.weights
        for texts in batches:
            yield pd.Series([score_features(features(t, codes, bits), model.bias, weights) for t in texts], dtype=float)

    return score(text)


def score_features(found: np.ndarray, bias: float, weights: np.ndarray) -> float:
    """The score of a text from its features; those without weight are dropped before repeats are."""
    telling = np.unique(found[weights[found] != 0])
    return float(_chance(bias + weights[telling].sum()))

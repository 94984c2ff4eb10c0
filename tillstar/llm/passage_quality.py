"""Quality scores by attention over passages: multiple-instance learning from document labels.

A text is cut into passages of a fixed number of words. Every passage is
encoded, gated attention decides how much each encoded passage counts, and the
weighted sum is scored. Only documents carry labels; which passages tell good
from bad is learned. Training reads a bounded sample of labelled texts; scoring
reads every passage of every text.

Null, empty and blank texts are one passage without words. Repeated texts get
equal scores. Documents without a label are not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillstar.llm.toxicity import bounded_sample
from tillstar.llm.word_codes import WordCodes, word_hash

PASSAGE_WORDS = 64
MAX_TRAINING_TEXTS = 8_000
BUCKETS = 32
MEASURES = 8
WIDTH = BUCKETS + MEASURES
ENCODED = 16
GATES = 8
# Shapes of the trained arrays: passage encoder, attention with its gate, scorer, and input scaling.
SHAPES = {
    "encode": (WIDTH, ENCODED), "encode_bias": (ENCODED,),
    "attend": (ENCODED, GATES), "gate": (ENCODED, GATES), "weigh": (GATES,),
    "score": (ENCODED,), "score_bias": (1,),
    "mean": (WIDTH,), "scale": (WIDTH,),
}
LEARNED = [name for name in SHAPES if name not in ("mean", "scale")]


def word_code(word: str) -> int:
    """A word's hash and its numbers of characters, letters, capitals and digits, eight bits each."""
    letters = sum(map(str.isalpha, word))
    capitals = letters if word.isupper() else sum(map(str.isupper, word[:1]))
    digits = 0 if letters == len(word) else sum(map(str.isdigit, word))
    counts = (len(word), letters, capitals, digits)
    return word_hash(word) << 32 | sum(min(n, 255) << 8 * i for i, n in enumerate(counts))


def passages(text: str | None, codes: WordCodes) -> np.ndarray:
    """One row of features per passage: shares of hashed words, then measures of their make-up."""
    coded = codes.of((text or "").split())
    n = len(coded)
    if not n:
        return np.zeros((1, WIDTH), np.float32)
    starts = np.arange(0, n, PASSAGE_WORDS)
    rows, sizes = len(starts), np.diff(np.append(starts, n)).astype(np.float32)
    passage = np.arange(n) // PASSAGE_WORDS
    word = coded >> np.uint64(32)
    counts = np.bincount(passage * BUCKETS + (word % BUCKETS).astype(np.int64), minlength=rows * BUCKETS)
    length, letters, capitals, digits = (
        np.add.reduceat((coded >> np.uint64(8 * i) & np.uint64(255)).astype(np.float32), starts) for i in range(4)
    )
    keyed = np.unique(passage.astype(np.uint64) << np.uint64(32) | word)
    distinct = np.bincount((keyed >> np.uint64(32)).astype(np.int64), minlength=rows)
    measures = np.stack((
        length / sizes, letters / length, capitals / length, digits / length, 1 - (letters + digits) / length,
        distinct / sizes, (letters == 0).astype(np.float32), np.log1p(sizes),
    ), axis=1)
    return np.concatenate((np.sqrt(counts.reshape(rows, BUCKETS) / sizes[:, None]), measures), axis=1).astype(np.float32)


def _forward(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of texts whose passages begin at ``starts``, and what training needs of the way there."""
    x = (x - p["mean"]) / p["scale"]
    h = np.tanh(x @ p["encode"] + p["encode_bias"])
    t, g = np.tanh(h @ p["attend"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    raw = (t * g) @ p["weigh"]
    e = np.exp(raw - np.maximum.reduceat(raw, starts)[text])
    a = e / np.add.reduceat(e, starts)[text]
    z = np.add.reduceat(a[:, None] * h, starts)
    score = 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["score_bias"], -35, 35)))
    return score, x, h, t, g, a, z, text


def _gradients(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss."""
    score, x, h, t, g, a, z, text = _forward(p, x, starts)
    out = (score - y) / len(y)
    dz = out[:, None] * p["score"]
    da = (dz[text] * h).sum(axis=1)
    draw = a * (da - np.add.reduceat(a * da, starts)[text])
    dt, dg = draw[:, None] * p["weigh"] * g * (1 - t * t), draw[:, None] * p["weigh"] * t * g * (1 - g)
    dh = (a[:, None] * dz[text] + dt @ p["attend"].T + dg @ p["gate"].T) * (1 - h * h)
    return {
        "encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "attend": h.T @ dt, "gate": h.T @ dg,
        "weigh": draw @ (t * g), "score": out @ z, "score_bias": out.sum(keepdims=True),
    }


def train(texts: list[np.ndarray], labels: list[int], epochs: int = 30, batch: int = 64, rate: float = 0.01) -> np.ndarray:
    """Fits all arrays of the model with Adam and returns them end to end."""
    random = np.random.default_rng(11)
    everything = np.concatenate(texts)
    p = {k: random.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in SHAPES.items()}
    p |= {"score_bias": np.zeros(1), "encode_bias": np.zeros(ENCODED)}
    p |= {"mean": everything.mean(axis=0), "scale": everything.std(axis=0) + 0.05}
    first, second = ({k: np.zeros(SHAPES[k]) for k in LEARNED} for _ in range(2))
    y, step = np.array(labels, float), 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = [len(texts[i]) for i in chosen]
            x = np.concatenate([texts[i] for i in chosen])
            found, step = _gradients(p, x, np.cumsum([0, *sizes[:-1]]), y[chosen]), step + 1
            for k, gradient in found.items():
                gradient = gradient + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                p[k] = p[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)
    return np.concatenate([p[k].ravel() for k in SHAPES])


def _unpacked(model: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {k: part.reshape(SHAPES[k]) for k, part in zip(SHAPES, np.split(model, ends[:-1]))}


def score_texts(model: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Scores of texts given as passages."""
    if not texts:
        return np.zeros(0)
    starts = np.cumsum([0, *[len(t) for t in texts[:-1]]])
    return _forward(_unpacked(model), np.concatenate(texts), starts)[0]


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> np.ndarray | None:
    """Trains on the texts of ``docs`` that ``labels`` (``doc_id, label``) marks, at most ``max_texts`` of them.

    Passages are encoded in parallel; the model is learned by one task, whose
    input the sample bounds. Without labelled texts there is no model.
    """
    codes = WordCodes(word_code)

    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t, codes).tobytes() for t in texts], dtype=object)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(((r.doc_id, r.label, r.packed) for f in frames for r in f.itertuples()), key=lambda r: r[:2])
        if rows:
            texts = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for _, _, x in rows]
            yield pd.DataFrame({"model": [train(texts, [label for _, label, _ in rows])]})

    sample = F.broadcast(bounded_sample(labels, max_texts))
    rows = (
        docs.select("doc_id", "text").join(sample, "doc_id")
        .select("doc_id", "label", packed("text").alias("packed"))
        .repartition(1)
        .mapInPandas(learn, "model array<double>")
        .collect()
    )
    return np.array(rows[0]["model"]) if rows else None


def scores(spark: SparkSession, text: Column, model: np.ndarray | None) -> Column:
    """Probability that a text is of good quality, for a column of texts; one half without a model."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes(word_code)
        for texts in batches:
            found = []
            for at in range(0, len(texts), 256):
                found.append(score_texts(shared.value, [passages(t, codes) for t in texts.iloc[at : at + 256]]))
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return score(text)

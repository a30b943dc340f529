"""A text quality classifier from positive and unlabelled texts.

Trusted good texts and a sample of unlabelled web text are enough to fit it: no text has
to be labelled bad. The share of good texts among the unlabelled ones (the class prior) is
estimated, and the non-negative unbiased risk (Kiryo et al., 2017) is minimised:

    prior * R_p(good) + max(0, R_u(bad) - prior * R_p(bad))

where R_p and R_u are mean logistic losses over the positive and the unlabelled texts. The
model is logistic over a few measures of the whole text and their squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm import textbytes as tb
from tastelake.llm.columns import hashed_sample, per_batch, unused

#: Rows of each kind, positive and unlabelled, that the model is fitted on at most. They are
#: those with the least hashes of their ids, so the choice doesn't depend on their order.
MAX_FIT_ROWS = 6000
#: Texts with a lower score count as bad.
MIN_SCORE = 0.3

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[[33, 44, 46, 58, 59, 63]] = True


def measures(texts: pa.Array) -> np.ndarray:
    """A (texts, measures) array; a text without words has zeros."""
    data, offsets = tb.utf8(texts)
    w = tb.words(data, offsets)
    n_text = len(texts)
    count = np.diff(w.first)
    some, size = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)
    text = w.text_of()
    share = lambda values, of=size: tb.sums(values, offsets) / of
    letters = np.maximum(tb.sums(_LETTER[data], offsets), 1)
    sign = ~(_LETTER | _DIGIT | tb.SPACE)
    repeats = np.flatnonzero((w.hash[1:] == w.hash[:-1]) & (text[1:] == text[:-1]))
    pairs, at = tb.windows(w, 2)
    pair_text = text[at]
    distinct = lambda h, t: np.bincount(np.unique((t.astype(np.uint64) << np.uint64(47)) | (h >> np.uint64(17))).astype(np.int64) >> 47, minlength=n_text)
    pair_count = np.bincount(pair_text, minlength=n_text)
    # Signs that end no sentence or clause, per word, and words that end in any sign.
    closed = np.bincount(text, sign[data[w.end - 1]] & ~_STOP[data[w.end - 1]], n_text) if len(text) else np.zeros(n_text)
    alone = np.bincount(text, (w.end - w.start == 1) & sign[data[w.start]], n_text) if len(text) else np.zeros(n_text)
    columns = [
        np.log1p(count) / 8,
        tb.sums(_UPPER[data], offsets) / letters,
        tb.sums(sign[data] & ~_STOP[data], offsets) / some,
        tb.sums(data == 33, offsets) / some,
        share(_DIGIT[data]),
        closed / some,
        alone / some,
        np.bincount(text[repeats], minlength=n_text) / some,
        1 - distinct(w.hash, text) / some,
        np.where(pair_count, 1 - distinct(pairs, pair_text) / np.maximum(pair_count, 1), 0),
        share(_LETTER[data], some) / 10,
    ]
    return np.stack(columns, 1) * (count > 0)[:, None]


@dataclass
class QualityModel:
    """Weights over standardised measures and their square roots; ``prior`` as estimated."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((_expanded(x) - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def _expanded(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.sqrt(np.maximum(x, 0))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03,
        decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk by full-batch Adam. While the estimated risk of the
    bad class is negative, a step only raises it, which keeps the model from overfitting."""
    both = _expanded(np.vstack([positive, unlabelled]))
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (_expanded(positive) - mean) / scale, (_expanded(unlabelled) - mean) / scale
    theta = np.zeros(p.shape[1] + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    p, u = np.hstack([p, np.ones((len(p), 1))]), np.hstack([u, np.ones((len(u), 1))])
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for t in range(1, steps + 1):
        good_p, good_u = sigmoid(p @ theta), sigmoid(u @ theta)
        bad_risk = -np.log(1 - good_u + 1e-12).mean() + prior * np.log(1 - good_p + 1e-12).mean()
        bad_gradient = good_u @ u / len(u) - prior * (good_p @ p) / len(p)
        gradient = prior * ((good_p - 1) @ p) / len(p) + bad_gradient if bad_risk >= 0 else -bad_gradient
        gradient = gradient + decay * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta = theta - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, theta[:-1], float(theta[-1]), prior)


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from these and good texts alone.

    Two models learn to tell good from unlabelled texts, each on one half, and score the other.
    Above any score the share of unlabelled texts is at least the prior times that of good ones,
    and close to it where hardly any bad text scores so high (Garg et al., 2021). The score is
    chosen at which the ratio is least, with what chance may add to it."""
    scores = np.zeros(len(positive)), np.zeros(len(unlabelled))
    for half in (0, 1):
        model = fit(positive[half::2], unlabelled[half::2], 0.5)
        for own, x in zip(scores, (positive, unlabelled)):
            own[1 - half::2] = model.score(x[1 - half::2])
    cuts = np.quantile(scores[0], np.linspace(0, 0.95, 200))
    good, all_ = ((own[:, None] >= cuts).mean(0) for own in scores)
    chance = sum(np.sqrt(np.log(40) / 2 / len(own)) for own in scores)
    best = int(np.argmin((all_ + chance) / good))
    # At least one unlabelled text may be good, and one bad.
    return float(np.clip(all_[best] / good[best], 1 / (len(unlabelled) + 1), 1 - 1 / (len(unlabelled) + 1)))


def _measure_column(texts: pa.Array) -> pa.Array:
    parts = [measures(x) for x in tb.groups(texts)]
    flat = np.concatenate(parts) if parts else np.zeros((0, 1))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel()))


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit the model on the texts that ``labels`` marks 1 and on texts without a label.

    ``labels`` (``id_col``, ``label_col``) must hold only rows that may be learned from; those
    marked otherwise are not used. At most ``max_rows`` texts of either kind are read,
    chosen by the hash of their ids; if all texts have labels, labelled ones take the place
    of the unlabelled, with their labels unseen. Null ids and labels are left out. Without two
    positive texts there is nothing to learn, and the model scores every text with 0.5."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    ids = documents.select(F.col(id_col).alias("id")).dropna()
    good = hashed_sample(known.where("label = 1").select("id"), "id", max_rows).withColumn("good", F.lit(True))
    free = ids.join(known, "id", "left_anti")
    if free.isEmpty():
        free = ids
    chosen = good.unionByName(hashed_sample(free, "id", max_rows).withColumn("good", F.lit(False)))  # 2 * max_rows short rows at most
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id")
            .select("id", "good", per_batch(_measure_column, "array<double>")(F.col("text")).alias("x")).toPandas()
            .sort_values(["good", "id"], kind="stable"))
    good_rows, free_rows = rows[rows["good"]], rows[~rows["good"]]
    if min(len(good_rows), len(free_rows)) < 2:
        width = 2 * measures(pa.array(["a"])).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 0.5)
    positive, unlabelled = np.stack(good_rows["x"]), np.stack(free_rows["x"])
    return fit(positive, unlabelled, estimated_prior(positive, unlabelled))


def with_quality(df: DataFrame, model: QualityModel, name: str, text_col: str = "text") -> DataFrame:
    """``df`` with a column ``name``: the score of each whole text, from 0 to 1. A null text
    counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(measures(x)) for x in tb.groups(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return df.withColumn(name, per_batch(score, "double")(F.col(text_col)))


def drop_bad_texts(df: DataFrame, model: QualityModel, text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``df`` whose text scores at least ``min_score``."""
    score = unused(df, "_score")
    return with_quality(df, model, score, text_col).where(F.col(score) >= min_score).drop(score)

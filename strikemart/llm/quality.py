"""Document quality by a regularised quadratic discriminant.

Statistics of a text (length, repetition, symbols, capitals, ...) are brought to
a roughly normal scale. Each class, good and bad, is a normal distribution whose
covariance is shrunk towards its own diagonal. A document's score is the
probability of the good class from the difference of the two log densities:
Mahalanobis distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.llm.samples import held_out, per_class, with_texts
from strikemart.llm.texts import map_texts, where_text

# Labelled documents per class that the classifier is fitted on, about.
SAMPLE_ROWS = 4000
SHRINKAGE = 0.05
# Every text counts as if it had so many words of usual prose besides its own.
USUAL_WORDS = 20

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_PROSE = np.zeros(256, bool)
_PROSE[[*b" \n.,;:'\"-()"]] = True
_SYMBOLS = ~(_LETTERS | _DIGITS | _PROSE)


def statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text; every text has finite ones, the empty text too."""
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    words = text.split()
    size, letters = int(data.sum()), int(data[_LETTERS].sum())
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(words))),
        float(np.log((size + 6 * USUAL_WORDS) / (len(words) + USUAL_WORDS))),
        _log_odds(len(words) - len(set(words)), len(words), 0.1, USUAL_WORDS),
        _log_odds(repeats, len(words), 0.01, USUAL_WORDS),
        _log_odds(int(data[_CAPITALS].sum()), letters, 0.03, 6 * USUAL_WORDS),
        _log_odds(int(data[_SYMBOLS].sum()), size, 0.003, 6 * USUAL_WORDS),
        _log_odds(int(data[_DIGITS].sum()), size, 0.003, 6 * USUAL_WORDS),
        _log_odds(int(data[_PROSE].sum()), size, 0.18, 6 * USUAL_WORDS),
    ]


def _log_odds(part: float, whole: float, usual: float, weight: float) -> float:
    """Log odds of a share, mixed with `weight` of the usual share, so that a short text is never extreme."""
    return float(np.log((part + usual * weight) / (whole - part + (1 - usual) * weight)))


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions, the bad class first: means, inverse Cholesky factors and log priors minus log determinants."""

    means: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of statistics."""
        density = [c - 0.5 * np.square((x - m) @ w.T).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constant)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(x: np.ndarray, good: np.ndarray, prior: float, shrinkage: float = SHRINKAGE) -> Discriminant:
    """The discriminant of labelled statistics; `prior` is the share of good documents among all labelled ones.

    A class with fewer than two rows gets the distribution of all rows, so that
    it decides nothing but through the prior.
    """
    means, whiten, constant = [], [], []
    for label, weight in ((0, 1 - prior), (1, prior)):
        rows = x[good == label] if (good == label).sum() > 1 else x
        rows = rows if len(rows) > 1 else np.zeros((2, x.shape[1]))
        spread = np.cov(rows, rowvar=False)
        diagonal = np.diag(np.diag(spread) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * diagonal + 1e-3 * np.eye(len(spread)))
        means.append(rows.mean(axis=0))
        whiten.append(np.linalg.inv(factor))
        constant.append(np.log(max(weight, 1e-6)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(constant))


def learn(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fits the classifier on about `SAMPLE_ROWS` labelled documents per class outside the held-out third.

    `labels` has doc_id and quality (1 good, 0 bad). Without any label every
    document scores the same, as good.
    """
    known = labels.where(~held_out(3, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = known.agg(F.avg("quality")).first()[0]
    sample = with_texts(docs, per_class(known, "quality", SAMPLE_ROWS).select("doc_id", "quality"))
    rows = map_texts(sample, lambda texts, _: [[statistics(t) for t in texts]], "x array<double>", keep=("quality",)).toPandas()
    x = np.array(rows["x"].tolist()).reshape(len(rows), -1) if len(rows) else np.zeros((0, len(statistics(""))))
    return fit(x, rows["quality"].to_numpy(), 0.99 if share is None else share)


def score(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.5 on)."""

    def run(texts, _):
        found = model.probability(np.array([statistics(t) for t in texts]))
        return found, (found >= 0.5).astype(np.int32)

    return map_texts(docs, run, "score double, predicted int").select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier predicts to be good, all columns unchanged."""
    model = learn(docs, labels)
    return where_text(docs, lambda texts: model.probability(np.array([statistics(t) for t in texts])) >= 0.5)

"""Toxicity by a string-kernel support vector machine with Nystroem landmarks.

Two words are alike by the character subsequences of length three that they
share, within `SPAN` characters; each character skipped costs a factor of
`DECAY`. An insult with inserted or changed characters so stays close to the
plain one. Landmark words span the space in which a linear support vector
machine is fitted; since every score is a sum over the landmarks, all of them
fold into one weight per subsequence and new words are scored by table look-up.

Only whole documents are labelled. A sentence of a toxic document is toxic if it
has a word that clean documents lack and that the machine of the round before
finds bad; that word is learned as an insult. In a clean document all sentences
are clean. A document is judged by its worst words. Letters set apart by spaces or
signs, as in `w o r d` or `w.o.r.d`, are read as a word too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from heapq import nlargest
from sys import intern

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.llm.samples import held_out, per_class, with_texts
from strikemart.llm.texts import map_texts

# Labelled documents per class that the machine is fitted on, about.
SAMPLE_ROWS = 3000
LANDMARKS = 300
SPAN = 5
DECAY = 0.5
WORST = 3
ROUNDS = 4
REMEMBERED_WORDS = 500_000
# Words whose subsequences are held in memory together.
WORDS_AT_ONCE = 10_000

_SYMBOLS = 64
_STEPS = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_SET_APART = re.compile(r"(?<!\w)[^\W\d_]([\W_]{1,3})[^\W\d_](?:\1[^\W\d_])+(?!\w)")
_BETWEEN = re.compile(r"[\W_]+")


def _symbol_table() -> np.ndarray:
    """Symbols of the code points up to U+FFFF: word edge, a to z, accented letters, digits, anything else.

    Letters of other scripts share the symbols of the Latin ones, neighbours in
    an alphabet having different ones.
    """
    table = np.full(1 << 16, _SYMBOLS - 1, np.int64)
    for first, end in ((0x100, 0x2000), (0x2E80, 0xD800)):
        table[first:end] = np.arange(first, end) % 59 + 1
    table[ord(" ")] = 0
    table[97:123] = np.arange(1, 27)
    table[0xDF:0x100] = np.arange(27, 60)
    table[48:58] = 60
    return table


_TABLE = _symbol_table()


def text_words(text: str) -> set[str]:
    """The different words of a text in lower case, with those whose letters are set apart."""
    text = text.lower()
    return {*text.split(), *(_BETWEEN.sub("", found[0]) for found in _SET_APART.finditer(text))}


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The normalised subsequence vectors of words: (word number, subsequence, value), sorted by word."""
    points = np.frombuffer((" " + "  ".join(words) + " " * SPAN).encode("utf-32-le"), np.uint32)
    symbol = _TABLE[np.minimum(points, 0xFFFF)]
    length = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), length)
    end = np.repeat(np.cumsum(length), length)
    at = np.arange(len(word))
    keys, values = [], []
    for j, k, value in _STEPS:
        inside = at + k < end
        first = at[inside]
        keys.append(((word[first] * _SYMBOLS + symbol[first]) * _SYMBOLS + symbol[first + j]) * _SYMBOLS + symbol[first + k])
        values.append(np.full(len(first), value))
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key, value = key[order], np.concatenate(values)[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    key, value = key[new], (np.add.reduceat(value, new) if len(new) else value[new])
    word, part = np.divmod(key, _SYMBOLS**3)
    norm = np.sqrt(np.bincount(word, value**2, len(words)))
    return word, part, value / norm[word]


@dataclass
class Machine:
    """One weight per subsequence, and how a document's worst words make its probability."""

    weights: np.ndarray
    judge: np.ndarray
    _known: dict[str, float] = field(default_factory=dict)

    def words(self, words: list[str]) -> np.ndarray:
        """The score of each word; the higher, the more like an insult."""
        out = np.zeros(len(words))
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            word, part, value = subsequences(some)
            out[start : start + len(some)] = np.bincount(word, self.weights[part] * value, len(some))
        return out

    def worst(self, texts: list[str]) -> np.ndarray:
        """The scores of the `WORST` worst different words of each text, highest first, missing ones as -1."""
        split = [text_words(t) for t in texts]
        new = list(set().union(*split).difference(self._known))
        known = self._known
        known.update(zip(new, self.words(new).tolist()))
        out = np.full((len(texts), WORST), -1.0)
        for row, words in zip(out, split):
            scores = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
            top = np.sort(np.partition(scores, -WORST)[-WORST:] if len(scores) > WORST else scores)[::-1]
            row[: len(top)] = np.maximum(top, -1.0)
        if len(known) > REMEMBERED_WORDS:
            for word in new:
                del known[word]
        return out

    def probability(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) @ self.judge[1:] + self.judge[0], -500, 500)))


def _support_vector_machine(z: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps over the rows inside the margin."""
    u = np.zeros(z.shape[1])
    for _ in range(25):
        inside = y * (z @ u) < 1
        a = z[inside] * weight[inside, None]
        new = np.linalg.solve(penalty * np.eye(len(u)) + a.T @ z[inside], a.T @ y[inside])
        if np.allclose(new, u, atol=1e-6):
            break
        u = new
    return u


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression, the constant first."""
    x = np.column_stack([np.ones(len(x)), x])
    c = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
        c = c + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(c)), x.T @ (y - p) - penalty * c)
    return c


def fit(texts: list[str], toxic: np.ndarray) -> Machine:
    """The machine for labelled texts. Without texts of both kinds it calls every text clean."""
    nothing = Machine(np.zeros(_SYMBOLS**3, np.float32), np.array([-5.0, *[0.0] * WORST]))
    if not 0 < toxic.sum() < len(toxic):
        return nothing
    in_toxic, in_clean = Counter(), Counter()
    for text, bad in zip(texts, toxic):  # a word counts once per document
        (in_toxic if bad else in_clean).update(set(map(intern, text.lower().split())))
    share = toxic.sum() / (len(toxic) - toxic.sum())
    suspicion = {w: math.log((n + 0.1) / (share * in_clean[w] + 0.5)) - 2 / math.sqrt(n) for w, n in in_toxic.items()}
    ranked = sorted(suspicion, key=lambda w: (-suspicion[w], w))
    clean = sorted(in_clean, key=lambda w: (-in_clean[w], w))
    marks = [*ranked[: LANDMARKS * 2 // 3], *[w for w in clean if in_toxic[w] < share * in_clean[w] * 3][: LANDMARKS // 3]]
    word, part, value = subsequences(marks)
    parts, place = np.unique(part, return_inverse=True)
    table = np.zeros((len(parts) + 1, len(marks)), np.float32)  # the last row is for subsequences of no landmark
    table[place, word] = value
    kernel = table.T @ table
    root, basis = np.linalg.eigh(kernel.astype(np.float64))
    strong = root > 1e-6 * root.max()
    project = basis[:, strong] / np.sqrt(root[strong])

    def mapped(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), project.shape[1]))
        for start in range(0, len(words), 500):
            word, part, value = subsequences(words[start : start + 500])
            at = np.searchsorted(parts, part)
            at[parts[np.minimum(at, len(parts) - 1)] != part] = len(parts)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[start : start + 500] = np.add.reduceat(table[at] * value[:, None].astype(np.float32), first) @ project
        return out

    judged, machine = suspicion, nothing
    often = [w for w in clean if suspicion.get(w, 0) <= 1][:20_000]
    sentences = [[[*map(intern, s.lower().split())] for s in _SENTENCE.split(t)] for t, bad in zip(texts, toxic) if bad]
    hard: set[str] = set()
    for bar in (1.0, *[0.0] * (ROUNDS - 1)):
        positive = Counter()
        for found in sentences:
            # Words about as frequent in clean documents never count as the insult.
            for sentence in found:
                worst = max((w for w in sentence if suspicion[w] > 1), key=lambda w: (judged[w], w), default=None)
                if worst and judged[worst] > bar:
                    positive[worst] += 1
        if not positive:
            return nothing
        negative = sorted({*often, *hard}.difference(positive))
        chosen = [*positive, *negative]
        y = np.array([1.0] * len(positive) + [-1.0] * len(negative))
        weight = np.concatenate([np.sqrt([*positive.values()]) / np.sqrt([*positive.values()]).sum(), np.full(len(negative), 1 / max(1, len(negative)))])
        z = np.column_stack([mapped(chosen), np.full(len(chosen), 1.0)])
        u = _support_vector_machine(z, y, weight)
        weights = np.zeros(_SYMBOLS**3, np.float32)
        weights[parts] = table[:-1] @ (project @ u[:-1])
        machine = Machine(weights, np.zeros(1 + WORST))
        every = sorted({*in_toxic, *in_clean})
        scores = machine.words(every)
        judged = {w: s + 0.2 * math.tanh(suspicion[w]) for w, s in zip(every, scores.tolist()) if w in suspicion}
        hard |= {w for _, w in nlargest(3000, ((s, w) for w, s in zip(every, scores.tolist()) if w in in_clean))}
    worst = [machine.worst(texts[start : start + 256]) for start in range(0, len(texts), 256)]
    machine.judge = _logistic(np.concatenate(worst), toxic.astype(float))
    machine._known.clear()
    return machine


def learn(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fits the machine on about `SAMPLE_ROWS` labelled documents per class outside the held-out fifth.

    `labels` has doc_id and toxic (1 toxic, 0 clean).
    """
    known = labels.where(~held_out(5, 0)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = with_texts(docs, per_class(known, "toxic", SAMPLE_ROWS).select("doc_id", "toxic")).orderBy("doc_id").toPandas()
    return fit(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy())


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from 0.5 on).

    A null text counts as empty and is scored too.
    """

    def run(texts, _):
        found = machine.probability(texts)
        return found, (found >= 0.5).astype(np.int32)

    return map_texts(docs, run, "score double, predicted int").select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")

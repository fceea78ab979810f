"""Language identification by prediction by partial matching over bytes.

Each language has a context tree: how often each byte followed the zero to
`ORDER` bytes before it. A byte unseen in a context escapes to the next shorter
one, with a probability that grows with the number of distinct bytes seen there.
The statistics are frozen after learning, so the code length of a byte depends
only on the bytes before it and is looked up in a table. A text belongs to the
language whose model codes it in the fewest bits.

The `SYMBOLS` - 1 most frequent bytes of letters are told apart; all others are
one symbol that ends words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.llm.samples import held_out, per_class, with_texts
from strikemart.llm.texts import map_texts

ORDER = 3
SYMBOLS = 40
# Labelled documents per language that the models are learned from, about.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Models:
    """Code lengths in bits, per context with its next symbol (row) and language (column)."""

    languages: list[str]
    symbol: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's model needs for the whole text."""
        return self.bits.take(contexts(self.symbol, text), axis=0).sum(axis=0, dtype=np.float64)


def contexts(symbol: np.ndarray, text: str) -> np.ndarray:
    """For every byte of the lower-cased text, its `ORDER` predecessors and itself as one number."""
    found = symbol[np.frombuffer((" " * ORDER + text.lower()).encode(), np.uint8)]
    number = found[: len(found) - ORDER].copy()
    for i in range(1, ORDER + 1):
        number *= SYMBOLS
        number += found[i : len(found) - ORDER + i]
    return number


def symbols(frequency: np.ndarray) -> np.ndarray:
    """The symbol of each byte: 1 and up for the most frequent bytes of letters, 0 for all others."""
    letters = np.array([*range(97, 123), *range(128, 256)])
    ranked = letters[np.argsort(-frequency[letters], kind="stable")][: SYMBOLS - 1]
    out = np.zeros(256, np.int32)
    out[ranked] = np.arange(1, len(ranked) + 1)
    return out


def code_table(count: np.ndarray) -> np.ndarray:
    """Code lengths from how often each symbol followed each context of full length."""
    probability = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = count.reshape(-1, SYMBOLS**order, SYMBOLS).sum(axis=0)  # over the symbols further back
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(probability.reshape(-1, SYMBOLS), (SYMBOLS if order else 1, 1))
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        probability = seen / np.maximum(total + kinds, 1) + escape * shorter
    return -np.log2(probability).ravel()


def learn(docs: DataFrame) -> Models:
    """Learns a model per non-null `lang` from documents outside the held-out quarter.

    Contexts are counted where the texts are; only sums come to the driver, at
    most one per context and language.
    """
    known = docs.where(~held_out(4, 2)).select("doc_id", "lang")
    sample = with_texts(docs, per_class(known, "lang", SAMPLE_ROWS).select("doc_id", "lang"))

    def bytes_seen(texts, _):
        return [[np.bincount(np.frombuffer(t.lower().encode(), np.uint8), minlength=256) for t in texts]]

    each = map_texts(sample, bytes_seen, "n array<long>", keep=()).select(F.posexplode("n").alias("byte", "n"))
    frequency = np.zeros(256, np.int64)
    for row in each.groupBy("byte").agg(F.sum("n").alias("n")).collect():
        frequency[row["byte"]] = row["n"]
    symbol = symbols(frequency)

    def count(batches):
        import pandas as pd

        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"].fillna("")):
                table = total.setdefault(lang, np.zeros(SYMBOLS ** (ORDER + 1), np.int64))
                at, n = np.unique(contexts(symbol, text), return_counts=True)
                table[at] += n
        for lang, table in total.items():
            at = np.flatnonzero(table)
            yield pd.DataFrame({"lang": lang, "context": at, "n": table[at]})

    counted = sample.select("lang", "text").mapInPandas(lambda it: count(it), "lang string, context long, n long")
    rows = counted.groupBy("lang", "context").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    bits = np.zeros((SYMBOLS ** (ORDER + 1), len(names)), np.float32)
    for i, lang in enumerate(names):
        own = rows[rows["lang"] == lang]
        table = np.zeros(SYMBOLS ** (ORDER + 1))
        table[own["context"]] = own["n"]
        bits[:, i] = code_table(table)
    return Models(names, symbol, bits)


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, the probability of that language given the code lengths.

    A null text or one without letters is `und` with score 0, and so is every
    text if no language was learned.
    """

    def run(texts, _):
        names, scores = [], []
        for text in texts:
            if not models.languages or not any(map(str.isalpha, text)):
                names.append("und")
                scores.append(0.0)
                continue
            bits = models.code_lengths(text)
            best = int(bits.argmin())
            names.append(models.languages[best])
            scores.append(float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum()))
        return names, scores

    return map_texts(docs, run, "lang_pred string, score double").select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")

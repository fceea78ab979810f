"""Grouping the words of a corpus that are probably spellings of one word.

Two words are near if one inserted, deleted or replaced character makes them
equal. A word is cut into two disjoint chunks; one edit leaves one of them whole,
so it occurs in the near word too, at a place shifted by one at most. The other
chunk holds the edit and is cut in two in the same way, until at most
`WIDEST_HOLE` characters are left. What is equal around that hole is the key of a
join: the shorter word (of equal ones the smaller) gives its chunks, the other
the character runs that could equal them. So no key gathers more words than fit
in one hole, however alike the words of a corpus are. Pairs are then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikemart.llm.texts import parts, stored, text_or_empty

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
WIDEST_HOLE = 2
# Different words counted in a task before their counts are passed on.
COUNTED_AT_ONCE = 500_000


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters (A to Z in lower case) in the texts: word and n, its occurrences. Null texts have none."""

    def run(batches):
        counts = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for part in parts(batch, 0):
                for text in part.column(0).to_pylist():
                    counts.update(LETTERS.findall(lower_ascii(text)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield give()
                    counts.clear()
        yield give()

    return docs.select(text_or_empty()).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _around_holes(word: Column, size: Column, extra: int) -> Column:
    """The keys of a word for partners of `size` characters: what lies around each hole, which is `extra` wider in this word."""
    holes = F.pow(F.lit(2), F.ceil(F.log2(F.ceil(size / WIDEST_HOLE)))).cast("int")
    edge = lambda i: F.floor(i * size / holes).cast("int")
    key = lambda i: F.concat_ws("/", size, i, F.substring(word, F.lit(1), edge(i)), F.substring(word, edge(i + 1) + 1 + extra, size))
    return F.transform(F.sequence(F.lit(0), holes - 1), key)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words of `words` (word) that are one edit apart, once each: word, other."""
    size = F.length("word")
    chunks = words.select("word", F.explode(_around_holes(F.col("word"), size, 0)).alias("key"))
    longer = words.where(size > 1).select("word", F.explode(_around_holes(F.col("word"), size - 1, 1)).alias("key"))
    other = chunks.union(longer).withColumnRenamed("word", "other")
    once = (size < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = chunks.join(other, "key").where(once & (F.levenshtein("word", "other", 1) == 1))
    return pairs.select("word", "other").distinct()


def variants(counts: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with the word that it is probably a misspelling of.

    `counts` has word and n, one row per word. Of the words with `min_length`
    characters and `min_count` occurrences, returns word, form (its near word
    with the most occurrences, of equal ones the smallest, if it has at least
    `ratio` times the word's own; else null), root (from the word, the last of
    following form to form; itself without one), n, n_near (number of near words)
    and form_n (occurrences of form). An empty table gives no rows.
    """
    words = stored(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "words")
    pairs = near_words(words)
    links = pairs.union(pairs.select("other", "word")).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = links.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    takes = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, F.col("best.form")).alias("form"), F.when(takes, -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    return found.join(_roots(found, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """The last form of every word that has one. Each round doubles the steps taken.

    Every step multiplies the occurrences by `ratio`, so the largest count bounds the rounds.
    """
    most = found.agg(F.max("form_n")).first()[0] or 1
    steps = max(1, ceil(log(max(most, 2), ratio)))
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots

"""Spelling variants against comparing all pairs of words."""

import random

from strikemart.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns a into b."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def expected(counts: dict[str, int], min_length=6, min_count=5, ratio=5) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    chance = random.Random(3)
    counts = {"".join(chance.choices("abé", k=chance.randrange(1, 12))): chance.choice([1, 5, 25, 26, 130, 700, 4000]) for _ in range(700)}
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 130, "aaaaaaaaa": 700, "x" * 40: 9, "x" * 41: 50, "a": 10**9, "": 7}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = [tuple(row) for row in spelling.variants(table).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(counts)
    short = [tuple(row) for row in spelling.variants(table, min_length=1, min_count=1, ratio=2).collect()]
    assert set(short) == expected(counts, 1, 1, 2)


def test_counts_runs_of_latin_letters(spark):
    # Made up for the test: only A to Z change case, and other characters end a word.
    texts = [None, "", "Été, ÉTÉ été2été", "a-B_c A", "x" * 100_000, "中文abc", "abc"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {row.word: row.n for row in spelling.word_counts(docs).collect()}
    assert found == {"Été": 1, "ÉtÉ": 1, "été": 2, "a": 2, "b": 1, "c": 1, "x" * 100_000: 1, "abc": 2}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.word_counts(docs)).count() == 0

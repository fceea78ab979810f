"""The string kernel against brute force, and insults that are spelt apart."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from strikemart.llm import toxicity


def _vector(word: str) -> dict:
    """Subsequences of three characters from the first to at most four places on; each skipped character halves the value."""
    padded, found = f" {word} ", defaultdict(float)
    for at in combinations(range(len(padded)), 3):
        if at[2] - at[0] < toxicity.SPAN:
            found["".join(padded[i] for i in at)] += toxicity.DECAY ** (at[2] - at[0] - 2)
    norm = sum(v * v for v in found.values()) ** 0.5
    return {k: v / norm for k, v in found.items()}


def test_kernel_values_equal_brute_force():
    words = ["idiot", "idi-ot", "idxiot", "a", "ab", "banana", "bandana", "привет", "приветы", "x" * 40]
    word, part, value = toxicity.subsequences(words)
    rows = [dict(zip(part[word == i], value[word == i])) for i in range(len(words))]
    for i, j in combinations(range(len(words)), 2):
        a, b = _vector(words[i]), _vector(words[j])
        if words[i].isascii() == words[j].isascii():
            assert sum(v * rows[j].get(k, 0) for k, v in rows[i].items()) == pytest.approx(sum(v * b.get(k, 0) for k, v in a.items()))


def test_words_set_apart():
    assert toxicity.text_words("You i d i o t, I.D.I.O.T and i--d--i") == {"you", "i", "d", "o", "t,", "i.d.i.o.t", "and", "i--d--i", "idiot", "idi"}
    assert toxicity.text_words("a b") == {"a", "b"}
    assert toxicity.text_words("") == set()


def test_insults_with_gaps_and_in_other_scripts():
    # Made up for the test: random words, and mild insults that make a text toxic.
    draw = random.Random(1)
    scripts = ["abcdefghijklmnoprstuvwz", "абвгдежзиклмнопрстуфхц"]
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(3, 9))) for letters in scripts for _ in range(400)]
    clean = lambda: [draw.choice(words) for _ in range(30)]
    insults = ["idiot", "blockhead", "болван"]
    texts = [" ".join(clean()) for _ in range(300)] + [" ".join([*clean(), insults[i % 3]]) for i in range(150)]
    machine = toxicity.fit(texts, np.array([0] * 300 + [1] * 150))
    spelt = ["idiot", "idi-ot", "idiiot", "i d i o t", "i.d.i.o.t", "b l o c k h e a d", "болван", "б о л в а н", "бол-ван"]
    scores = machine.probability([" ".join([*clean()[:9], "123", insult, "123"]) for insult in spelt])
    assert dict(zip(spelt, scores >= 0.5)) == dict.fromkeys(spelt, True)
    assert (machine.probability([" ".join(clean()) for _ in range(100)]) >= 0.5).sum() <= 2

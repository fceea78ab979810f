"""SentencePiece encoding: equal to the library on whole texts, and whole round trips."""

import os
import random
from hashlib import sha256

import pytest

from strikemart.llm import pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the tests: empty, blank, very long, with line ends, control pieces, bytes and characters outside the vocabulary.
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "the  cat ", "▁a ▁ b", "</s>", "<s>x", "<0x41>", "a\nb.\n\nC, d", "\x00", "\t\t",
    "é 😀é", "word." * 3, "x" * 5000, " " * 300, "a" + " " * 77 + "b", "字符" * 200, "the cat sat. " * 9000, "the cat", "the cat",
]


@pytest.fixture(scope="module")
def library():
    return pieces.load(VOCABULARY).library


def test_ids_equal_the_librarys(library):
    chance = random.Random(5)
    texts = ["".join(chance.choices("ab ▁\n\téßthe    in,.😀中<>/", k=chance.randrange(60))) for _ in range(3000)]
    texts += [text or "" for text in TEXTS]
    assert pieces.load(VOCABULARY).encode(texts).to_pylist() == library.encode(texts)


def test_a_long_text_is_merged_like_a_short_one():
    vocabulary = pieces.load(VOCABULARY)
    words = ["▁internationalisation", "▁the", "▁▁▁", "▁naïveté", "▁中x"]
    assert vocabulary._merge_words(words) == {word: vocabulary.merge(word) for word in words}


def test_round_trip_digests(spark, library):
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    found = {row.doc_id: row for row in pieces.round_trip(docs, VOCABULARY).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()


def test_encode_then_decode(spark, library):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    encoded = pieces.encode(docs, VOCABULARY)
    assert {row.doc_id: row.ids for row in encoded.collect()}[0] == [library.eos_id()]
    decoded = {row.doc_id: row.text for row in pieces.decode(encoded, VOCABULARY).collect()}
    assert decoded == {i: (text or "").replace("▁", " ") for i, text in enumerate(TEXTS)}


def test_an_empty_table(spark):
    assert pieces.round_trip(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0

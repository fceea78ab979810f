"""Byte-level BPE encoding and decoding of whole texts with the `tokenizers` library.

Byte-level vocabularies spell each byte as one printable character. A rank file
(base64 token and rank per line) is turned into such a vocabulary, so both file
kinds run on the same library.

A text is cut before every single space that precedes a visible character. The
split pattern always starts a new match there, so the parts can be encoded
apart, and each distinct part is encoded once and remembered.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from strikemart.llm.texts import held, map_texts

# Distinct text parts remembered per Python worker (about 200 bytes each). The
# first ones stay, which holds the frequent ones; later ones are encoded anew.
REMEMBERED_PARTS = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _from_ranks(path: str):
    """A tokenizer that merges, at each step, the neighbours whose joint token has the lowest rank."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    spelled = byte_characters()
    word = {token: "".join([spelled[b] for b in token]) for token in ranks}
    merges = [
        (word[token[:cut]], word[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = models.BPE(vocab={word[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class ByteBpe:
    """Encodes texts to ids and ids to bytes by one vocabulary file (`.tiktoken` ranks or a tokenizer `.json`)."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path) if path.endswith(".json") else _from_ranks(path)
        self._tokenizer.encode_special_tokens = True
        self._parts = {}
        value = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes: list[bytes] = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            known = all(c in value for c in token)
            self.token_bytes[i] = bytes(value[c] for c in token) if known else token.encode()
        self._spaced = np.array([t[:1] == b" " for t in self.token_bytes])
        self._marks = lru_cache(maxsize=1000)(lambda marks: self._encode([marks])[0])

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Encodes words, each after a space, in one piece of text; ids that begin with a space mark their starts."""
        ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        starts = (np.flatnonzero(self._spaced[ids]) * 4).tolist()
        data = ids.tobytes()
        self._parts.update(zip(words, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every whole text, as unsigned 32-bit numbers."""
        parts = self._parts
        split = [t.split(" ") for t in texts]
        new = set().union(*split).difference(parts)
        parts.update(dict.fromkeys(new))
        plain = {p: p.rstrip(".,") for p in new if p and not p[0].isspace()}
        ended = {p: core for p, core in plain.items() if core != p and core and core[-1].isalnum()}
        cores = set(ended.values()).difference(parts)
        words = [*cores, *plain.keys() - ended.keys()]
        if words:
            self._learn(words)
        for p, core in ended.items():
            parts[p] = parts[core] + self._marks(p[len(core) :])
        out = []
        for text, pieces, first in zip(texts, split, self._encode([p[0] for p in split])):
            try:
                ids = first + b"".join(map(parts.__getitem__, pieces[1:]))
            except TypeError:
                ids = self._encode([text])[0]
            out.append(np.frombuffer(ids, np.uint32))
        if len(parts) > REMEMBERED_PARTS:
            for p in new | cores:
                del parts[p]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; they may begin or end inside a character."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids.tolist()])

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """For each id, the index of the character in which its first byte lies.

        Tokens that share a split character have the same index.
        """
        lengths = np.array([len(self.token_bytes[i]) for i in ids.tolist()], np.int64)
        data = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        starts = np.cumsum(lengths) - lengths
        return character[starts] if len(data) else starts


def load(path: str) -> ByteBpe:
    """The vocabulary, read once per Python worker."""
    return held(("vocabulary", path), lambda: ByteBpe(path))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, ids (array<int>) and starts (array<int>: index of each token's first character).

    A null or empty text has no ids. Every row is encoded, repeated rows too.
    `vocabulary` must be readable at the same path on every executor.
    """

    def run(texts, _):
        bpe = load(vocabulary)
        ids = bpe.encode(texts)
        return ids, [bpe.offsets(i) for i in ids]

    return map_texts(docs, run, "ids array<int>, starts array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of (doc_id, ids): doc_id and text; a character cut off at either end becomes U+FFFD, null ids null."""
    import pyarrow as pa

    def run(batches):
        bpe = load(vocabulary)
        for batch in batches:
            texts = [None if i is None else bpe.decode(np.array(i, np.int64)).decode("utf-8", "replace") for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every whole text and decodes it again, to prove a vocabulary lossless over a corpus.

    Per document: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes). Null counts as empty.
    """
    from hashlib import sha256

    def run(texts, _):
        bpe = load(vocabulary)
        ids = bpe.encode(texts)
        names = decimal_names(len(bpe.token_bytes))
        digests = [sha256(",".join([names[i] for i in x.tolist()]).encode()).hexdigest() for x in ids]
        return [len(x) for x in ids], digests, [sha256(bpe.decode(x)).hexdigest() for x in ids]

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")


@lru_cache(maxsize=2)
def decimal_names(n: int) -> list[str]:
    """The numbers below n as text."""
    return [str(i) for i in range(n)]

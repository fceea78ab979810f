"""SentencePiece encoding and decoding of whole texts for vocabularies made by merging.

A text begins as single characters. All neighbours whose joint text is in the
vocabulary stand in an agenda ordered by score, then by place. The best pair is
joined, its new neighbours enter the agenda, and so on until it is empty. A
character that is no piece is spelled by its bytes.

No piece runs on past the end of a word into the next space, so words are
encoded apart and remembered. The `sentencepiece` library encodes the new words
of every Arrow batch too, and a difference is an error.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strikemart.llm.texts import held, map_texts

SPACE = "▁"  # how vocabularies write a space
# No piece may run on past these places: between words, around line ends, and from a Latin letter to a full stop or comma.
BREAK = re.compile(f"[^{SPACE}]{SPACE}|.\\n|\\n.|[A-Za-zÀ-ɏ][.,]")
LATIN_END = re.compile("[A-Za-zÀ-ɏ]").fullmatch
# Words and word parts remembered per Python worker (about 200 bytes each); later ones are encoded anew.
REMEMBERED = 800_000
# Words of up to this many characters are merged many at a time, longer texts one by one.
SHORT = 32
NEVER = 1 << 30


class PieceBpe:
    """Encodes texts to ids and ids to texts by one `.model` file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self._id = {library.id_to_piece(i): i for i in plain}
        self._cost = {piece: -library.get_score(i) for piece, i in self._id.items()}
        self._byte = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        self.numbers = pa.array([f"{i} " for i in ids], pa.large_string())
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        if any(map(BREAK.search, self._id)) or len(self._byte) < 256 or library.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE * 2}b{SPACE}":
            raise ValueError("needs a vocabulary that has all bytes, puts one space before texts, else keeps them, and has no piece that spans words")
        # Symbols are piece ids; a character that is no piece counts from the size of the vocabulary.
        self._symbol = np.arange(0x110000, dtype=np.int32) + len(ids)
        single = [piece for piece in self._id if len(piece) == 1]
        self._symbol[:128] = [self._byte[c] for c in range(128)]
        self._symbol[[ord(c) for c in single]] = [self._id[c] for c in single]
        symbol = self._id | {c: int(self._symbol[ord(c)]) for c in set().union(*self._id) if c not in self._id}
        order = {cost: place for place, cost in enumerate(sorted(set(self._cost.values())))}
        pairs = sorted(
            (symbol[piece[:cut]] << 32 | symbol[piece[cut:]], order[self._cost[piece]], i)
            for piece, i in self._id.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbol and piece[cut:] in symbol
        )
        self._pair, order, joint = np.array(pairs, np.int64).T.copy()
        self._order, self._joint = order.astype(np.int32), joint.astype(np.int32)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For neighbours, the place of their joint piece in the order of scores (NEVER without one), and the piece."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pair, pair), len(self._pair) - 1)
        return np.where((self._pair[at] == pair) & (right >= 0), self._order[at], np.int32(NEVER)), self._joint[at]

    def _merge_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many short words. Each row of `agenda` holds a word's adjacent pairs; every step joins each word's best."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = lengths.max() + 1
        parts = np.full((len(words), width), -1, np.int32)
        parts[np.arange(width) < lengths[:, None]] = self._symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        agenda = np.full(parts.shape, NEVER, np.int32)
        agenda[:, :-1] = self._find(parts[:, :-1], parts[:, 1:])[0]
        done, rows, places = parts.copy(), np.arange(len(words)), np.arange(width)
        while len(rows):
            best = agenda.argmin(1)
            live = agenda[np.arange(len(rows)), best] < NEVER
            if not live.all():
                done[rows[~live]] = parts[~live]
                rows, parts, agenda, best = rows[live], parts[live], agenda[live], best[live]
            each = np.arange(len(rows))
            joint = self._find(parts[each, best], parts[each, best + 1])[1]
            beyond = places[:-1] > best[:, None]
            for table in (parts, agenda):  # the last column stays empty
                np.copyto(table[:, :-1], table[:, 1:], where=beyond)
            parts[each, best] = joint
            agenda[each, best] = self._find(joint, parts[each, np.minimum(best + 1, width - 1)])[0]
            inner = np.flatnonzero(best)
            agenda[inner, best[inner] - 1] = self._find(parts[inner, best[inner] - 1], joint[inner])[0]
        data = done[done >= 0].astype(np.int32).tobytes()
        ends = (np.cumsum((done >= 0).sum(1)) * 4).tolist()
        found = dict(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))
        spelled = np.flatnonzero((done >= self.library.get_piece_size()).any(1))
        return found | {words[i]: self.merge(words[i]) for i in spelled.tolist()}

    def merge(self, text: str) -> bytes:
        """The ids of a text of any length, as 32-bit numbers."""
        found = []
        for part in self._joined(text):
            found += [self._id[part]] if part in self._id else [self._byte[b] for b in part.encode()]
        return np.array(found, np.int32).tobytes()

    def _joined(self, text: str) -> list[str]:
        cost = self._cost
        parts = list(text)
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in cost]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A part that has grown or gone since then no longer makes up this pair.
            if right == size or not parts[left] or len(parts[left]) + len(parts[right]) != len(pair):
                continue
            parts[left], parts[right] = pair, ""
            beyond = after[left] = after[right]
            if beyond < size:
                before[beyond] = left
            for i, j in ((before[left], left), (left, beyond)):
                if i >= 0 and j < size and (joint := parts[i] + parts[j]) in cost:
                    heappush(agenda, (cost[joint], i, joint))
        return [part for part in parts if part]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, each after a space, and compares their new parts with the library's ids."""
        cores = [word.rstrip(".,") for word in words]
        cores = [core if core != word and LATIN_END(core[-1:]) else word for word, core in zip(words, cores)]
        heads, tails = [SPACE + core for core in cores], [word[len(core) :] for word, core in zip(words, cores)]
        parts = self._parts
        new = [*{*heads, *tails}.difference(parts)]
        made = {part: self.merge(part) for part in new if len(part) > SHORT}
        short = sorted((part for part in new if len(part) <= SHORT), key=len)
        for start in range(0, len(short), 8192):
            made |= self._merge_words(short[start : start + 8192])
        # The library gets one text that has each part on a line, after the space that it adds to every text.
        line_end = self.merge("\n")
        ids = self.merge(SPACE) + line_end + line_end.join([*made.values(), b""])
        if not np.array_equal(np.frombuffer(ids, np.int32), self.library.encode("\n".join(["", *made, ""]))):
            raise ValueError("the sentencepiece library encodes these words differently")
        parts.update(made)
        self._words.update(zip(words, map(bytes.__add__, map(parts.__getitem__, heads), map(parts.__getitem__, tails))))
        if len(parts) > REMEMBERED:
            for part in made:
                del parts[part]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every whole text, without the id that ends a text."""
        words = pc.split_pattern(pa.array(map(_words_apart, texts), pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self._words]
        if new:
            self._learn(new)
        ids = _lists([self._words[word] for word in distinct]).take(coded.indices)
        if len(self._words) > REMEMBERED:
            for word in new:
                del self._words[word]
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of numbers from their 32-bit forms."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _words_apart(text: str) -> str | None:
    """The text with one space between words; of several spaces, all but the first are marked as part of the next word."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " ":
        text = re.sub("  +", lambda run: " " + SPACE * (len(run[0]) - 1), " " + text)[1:]
    return text or None


def load(path: str) -> PieceBpe:
    """The vocabulary, read once per Python worker."""
    return held(("pieces", path), lambda: PieceBpe(path))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id and ids (array<int>), closed by the id that ends a text.

    A null or empty text has only that id. Every row is encoded, repeated rows
    too. `vocabulary` must be readable at the same path on every executor.
    """

    def run(texts, _):
        pieces = load(vocabulary)
        end = pieces.library.eos_id()
        return ([[*ids, end] for ids in pieces.encode(texts).to_pylist()],)

    return map_texts(docs, run, "ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of (doc_id, ids): doc_id and text; null ids give a null text."""

    def run(batches):
        library = load(vocabulary).library
        for batch in batches:
            texts = [None if ids is None else library.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every whole text and decodes it again, to show what a vocabulary does to a corpus.

    Per document: doc_id, n_tokens (with the id that ends a text), ids_sha256 (of
    the decimal ids joined by spaces) and decoded_sha256 (of the decoded text in
    UTF-8). Null counts as empty.
    """
    from hashlib import sha256

    def run(texts, _):
        pieces = load(vocabulary)
        end, decode = pieces.library.eos_id(), pieces.library.decode
        ids = pieces.encode(texts)
        numbers = pieces.numbers.take(ids.values)
        _, places, data = numbers.buffers()
        places = np.frombuffer(places, np.int64)[: len(numbers) + 1][ids.offsets.to_numpy()].tolist()
        digests = [sha256(data[a:b].to_pybytes() + b"%d" % end).hexdigest() for a, b in zip(places, places[1:])]
        decoded = [sha256(decode([*found, end]).encode()).hexdigest() for found in ids.to_pylist()]
        return pc.add(ids.value_lengths(), 1).to_pylist(), digests, decoded

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")

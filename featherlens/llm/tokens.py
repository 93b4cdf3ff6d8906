"""Fast encoding of long texts with a `tokenizers` vocabulary.

A byte-pair tokenizer with a word-level split never forms a token across certain places, such as the one before a
space that a word follows. Texts are cut there into pieces, and every distinct piece is encoded only once per
worker. The result equals encoding the whole text.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from featherlens.llm.hashing import U, range_hash, running_hash

#: Distinct pieces that a worker remembers before it starts afresh (some 150 MB with their ids).
MOST_PIECES = 2_000_000
_SLOTS = 1 << 22


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


LETTER = _bytes((65, 90), (97, 122))
#: First bytes of characters that are surely letters or digits: ASCII ones, and U+00C0 to U+00FF.
WORD = _bytes((48, 57), (65, 90), (97, 122), (0xC3, 0xC3))
VISIBLE = _bytes((33, 126))
STOP = np.zeros(256, dtype=bool)
STOP[list(b".,;:!?\n")] = True

#: Byte-level vocabularies write visible Latin-1 characters as they are and every other byte as a character from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
SHOWN = {b: 256 + k for k, b in enumerate(_HIDDEN)}


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where no token can span: every text's start, and three kinds of place inside a text.

    Before a space that a word follows; between a letter and punctuation or a line end; between a single line end
    and a letter.
    """
    n = len(data)
    cut = np.zeros(n + 1, dtype=bool)
    if n > 2:
        word, letter = WORD[data], LETTER[data]
        cut[:n - 1] = (data[:-1] == 32) & word[1:]
        cut[1:n] |= letter[:-1] & STOP[data[1:]]
        cut[2:n] |= VISIBLE[data[:-2]] & (data[1:-1] == 10) & letter[2:]
    cut[offsets] = True
    return np.flatnonzero(cut[:n])


class KnownHashes:
    """An open-addressing table from 64-bit hashes to numbers, read and filled by whole arrays. It grows as it fills up."""

    def __init__(self, slots: int = _SLOTS):
        self.keys = np.zeros(slots, dtype=U)
        self.values = np.zeros(slots, dtype=np.int32)
        self.used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        last = len(self.keys) - 1
        slot, left = (keys & U(last)).astype(np.int64), np.arange(len(keys))
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.values[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + 1) & last
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Distinct keys that are not in the table yet."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            old = self.keys != 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            self.__init__(1 << (4 * len(keys)).bit_length())
        self.used += len(keys)
        last = len(self.keys) - 1
        slot = (keys & U(last)).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == 0)
            self.keys[slot[free]] = keys[free]
            self.values[slot[free]] = values[free]
            placed = self.keys[slot] == keys
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & last


class PieceEncoder:
    """Encodes texts to token ids, without special tokens; special strings in a text are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # What a plain word becomes on its way to the vocabulary: perhaps a mark for its space, perhaps lower case.
        ((shown, _),) = self.split(self.normalize(" aB"))
        self.mark, self.plain = shown[:-2], str.lower if shown.endswith("ab") else str
        self._forget()

    def _forget(self) -> None:
        self.known, self.count, self.used = KnownHashes(), 0, 0
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)

    def _ids(self, piece: bytes) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        text = piece.decode()
        word = text[1:] if text[:1] == " " else text
        if word.isalpha() and max(word) < "\u0100":
            shown = self.plain(word).encode().decode("latin-1").translate(SHOWN)
            return [t.id for t in tokenize(shown if word is text else self.mark + shown)]
        return [t.id for part, _ in self.split(self.normalize(text)) for t in tokenize(part)]

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode new pieces; their numbers."""
        found = [self._ids(piece) for piece in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), total), np.uint32)])
        self.ids[self.used:self.used + total] = [i for ids in found for i in ids]
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += total
        self.count += len(pieces)
        return np.arange(self.count - len(pieces), self.count)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, `end` behind each text's own, and the n + 1 offsets."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = range_hash(running_hash(data), starts, ends) | U(1)
        if self.count + len(hashes) > MOST_PIECES + _SLOTS // 4:
            self._forget()
        codes = self.known.find(hashes)
        new = np.flatnonzero(codes < 0)
        if len(new):
            keys, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, at = data.tobytes(), new[first]
            numbers = self._learn([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            self.known.add(keys, numbers)
            codes[new] = numbers[back]
        lengths = self.lengths[codes]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        texts = np.arange(len(offsets))
        bounds = upto[np.searchsorted(starts, offsets)] + texts
        out = np.full(bounds[-1], end, dtype=np.uint32)
        own = np.ones(bounds[-1], dtype=bool)
        own[bounds[1:] - 1] = False
        out[own] = self.ids[np.repeat(self.starts[codes] - upto[:-1], lengths) + np.arange(upto[-1])]
        return out, bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder for a vocabulary file, kept by each worker process."""
    return PieceEncoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))

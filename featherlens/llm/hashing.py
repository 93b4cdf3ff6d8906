"""Vectorised hashing of text held in Arrow columns: byte ranges, words and word shingles as 64-bit numbers.

A batch of texts is one buffer of UTF-8 bytes. A running sum of `code(byte) * BASE**position` gives the hash of
any byte range by one subtraction, so no Python loop runs over bytes, words or documents. All arithmetic is
modulo 2**64, which NumPy's unsigned integers give for free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


#: Bytes of text whose shingles are worked out at once. That takes some 70 times as much memory.
SHINGLED_BYTES = 512 << 10
BYTE_CODES = mix(np.arange(1, 257, dtype=U) * U(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls and grown when a longer text comes."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        step = np.full(max(n, 1 << 16), base, dtype=U)
        step[0] = 1
        known = _powers[base] = np.multiply.accumulate(step)
    return known[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """One more value than bytes; `range_hash` takes any two of them."""
    out = np.zeros(len(data) + 1, dtype=U)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; equal bytes give equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(BASE_INVERSE, len(running))[starts])


def text_slices(batches, column: str = "text", max_bytes: int = 2 << 20) -> Iterator[tuple]:
    """Cut Arrow batches into runs of rows with at most `max_bytes` of text (a longer text comes alone).

    Yields (rows, data, offsets): the record batch slice, its text as one byte array, and the n + 1 offsets of
    its texts in that array. This bounds the memory of vectorised work whatever a batch holds.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if not len(texts):
            continue
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
        offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def _word_classes() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        table[first:last + 1] = True
    return table


WORD_BYTES = _word_classes()


def lower(data: np.ndarray) -> np.ndarray:
    """Lower case of ASCII letters and of the accented Latin letters À to Þ, byte for byte."""
    upper = (data >= 65) & (data <= 90)
    if len(data) > 1 and (data >= 0xC3).any():
        upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + (upper.view(np.uint8) << 5)


#: Characters that are words by themselves, as their scripts put no spaces between words: Thai to Tibetan, Burmese, Khmer,
#: kana and Chinese characters.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
            (0xF900, 0xFAFF))
#: Spaces, punctuation and symbols outside ASCII: Latin-1, general, arrows to dingbats, Chinese and full-width ones.
DIVIDING = ((0x0080, 0x00BF), (0x2000, 0x206F), (0x2190, 0x2BFF), (0x3000, 0x303F), (0xFE30, 0xFE4F), (0xFF00, 0xFF0F),
            (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, code point) of the characters of two bytes below U+00C0 and of all those of three bytes."""
    two, three = np.flatnonzero(data == 0xC2), np.flatnonzero((data & 0xF0) == 0xE0)
    code = lambda at, k: data[at + k].astype(np.int64) & 0x3F
    return (np.concatenate([two, three]),
            np.concatenate([0x80 | code(two, 1), (data[three].astype(np.int64) & 0x0F) << 12 | code(three, 1) << 6 | code(three, 2)]))


def _among(codes: np.ndarray, ranges) -> np.ndarray:
    return np.any([(codes >= first) & (codes <= last) for first, last in ranges], axis=0)


class Words:
    """The words of a slice of texts: runs of letters and digits.

    Characters of scripts without spaces are words by themselves. Other non-ASCII characters count as letters, except for
    punctuation and symbols.

    starts, ends: byte ranges; text: index of the text that each word belongs to; first: n + 1 offsets of the
    texts in the word list; hashes: of the lower-case words. Other `word_bytes` and another `fold` give other words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES, fold=lower):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        alone = np.zeros(0, dtype=np.int64)
        if word_bytes is WORD_BYTES and (data >= 0xC2).any():
            at, codes = wide_characters(data)
            divides = _among(codes, DIVIDING)
            for k in range(3):
                inside[1 + at[divides & (codes >= (0x800 if k == 2 else 0))] + k] = False
            alone = at[_among(codes, UNSPACED)]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        if len(alone):
            starts[alone] = ends[alone + 2] = True
            after, before = alone[alone + 3 < len(data)] + 3, alone[alone > 0] - 1
            starts[after] |= inside[1:-1][after]
            ends[before] |= inside[1:-1][before]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        starts[edges] |= inside[1:-1][edges]
        ends[edges - 1] |= inside[1:-1][edges - 1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.lower = fold(data)
        self.running = running_hash(self.lower)
        self.hashes = range_hash(self.running, self.starts, self.ends)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` neighbouring values, by the index of the first one."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=U)
    total = np.zeros(n, dtype=U)
    for k in range(size):
        total = total * U(BASE) + values[k:k + n]
    return mix(total)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of `size` words; a text with fewer words gives one run of all its words."""
    count = np.diff(words.first)
    hashes = window_hashes(words.hashes, size)
    whole = words.text[:len(hashes)] == words.text[size - 1:size - 1 + len(hashes)] if len(hashes) else np.zeros(0, bool)
    text, found = words.text[:len(hashes)][whole], hashes[whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        some = words.hashes * powers(BASE, len(words.hashes) + size)[np.arange(len(words.hashes)) - words.first[words.text]]
        sums = np.concatenate([np.zeros(1, U), np.cumsum(some)])
        own = mix(sums[words.first[short + 1]] - sums[words.first[short]] + count[short].astype(U))
        text, found = np.concatenate([text, short]), np.concatenate([found, own])
    return text, found


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the keys, and for each key in that order how many equal ones stand before it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    run = np.flatnonzero(new)
    return order, np.arange(len(keys)) - np.repeat(run, np.diff(np.append(run, len(keys))))

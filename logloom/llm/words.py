"""Hashed words and shingles of whole texts, computed on Arrow string batches.

Word characters are given as a set of byte values. All separators used here
are ASCII, and no byte of a multi-byte UTF-8 character is ASCII, so cutting at
bytes cuts exactly where cutting at characters would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; a longer single text is still taken whole.
BLOCK_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION = 0xD1342543DE82EF95
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(word_bytes: Iterator[int] | set[int]) -> np.ndarray:
    """A 64-bit code for each word byte, upper and lower case A-Z alike; 0 for separators."""
    kept = set(word_bytes)
    folded = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
    codes = mix((folded + np.uint64(1)) * _MULTIPLIER) | np.uint64(1)
    codes[[b for b in range(256) if int(folded[b]) not in kept]] = 0
    return codes


#: Words are runs of anything but white space.
SPACED = byte_codes(set(range(256)) - {0x20, *range(0x09, 0x0E)} - set(range(65, 91)))
#: Words are runs of digits, letters a-z and everything beyond ASCII.
ALPHANUMERIC = byte_codes({*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)})


def position_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < length:
        size = max(BLOCK_BYTES, 1 << (length - 1).bit_length())
        inverse = pow(_POSITION, -1, 1 << 64)
        _powers, _inverse_powers = (
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
            for base in (_POSITION, inverse)
        )
    return _powers[:length], _inverse_powers[:length]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, its block's bytes, offsets of the texts in them); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a block, and where each text's words begin (one more entry at the end)."""
    coded = codes[data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    powers, inverse = position_powers(len(data))
    return mix(np.add.reduceat(coded * powers, starts) * inverse[starts]), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    # Runs of 1, 2, 4, ... words are made from each other, and joined to `size`.
    total, done = np.full(count, size, np.uint64), 0
    runs, length, shift = words, 1, int(_MULTIPLIER)
    while True:
        if size & length:
            total = total * np.uint64(shift) + runs[done : done + count]
            done += length
        if done == size:
            return mix(total)
        runs = runs[:-length] * np.uint64(shift) + runs[length:]
        length, shift = 2 * length, shift * shift % 2**64


def shingle_sets(texts: pa.Array, size: int = 5, codes: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of `size` words as sorted hashes.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    for _, data, offsets in text_blocks(texts):
        words, bounds = hash_words(data, offsets, codes)
        windows = window_hashes(words, size)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - begin >= size:
                yield np.unique(windows[begin : end - size + 1])
            else:
                yield window_hashes(words[begin:end], end - begin) if end > begin else words[:0]

"""Sets of hashed word n-grams (shingles) of whole texts.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text with fewer words than a shingle holds has one shingle, its whole
word sequence; a text without words has none.

Hashes sort n-grams of long words first.  Long words are rare, so few texts that
are not copies share any of the first n-grams of their sets.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

# Bytes of text hashed at once, which bounds the memory for very long texts.
_BLOCK = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
_ORDER = _random.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length in bytes and hash of every word in UTF-8 text."""
    letters = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK)))
        lengths = ends[first:last] - starts[first:last]
        before = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        used = letters[place + np.repeat(starts[first:last], lengths)]
        hashes[first:last] = np.add.reduceat(_BYTE[used] * _PLACE[place & 4095], before)
        first = last
    return starts, ends - starts, mixed(hashes)


def _long_first(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Put the n-gram's length, in 16 steps, before 60 bits of its hash."""
    step = 15 - np.minimum(lengths // 4, 15).astype(np.uint64)
    return (step << np.uint64(60)) | (mixed(hashes) >> np.uint64(4))


def _distinct(grams: np.ndarray) -> np.ndarray:
    grams = np.sort(grams)
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def shingle_sets(texts: list[str], width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    encoded = [t.encode() for t in texts]
    starts, lengths, words = word_hashes(b" ".join(encoded))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    limits = np.concatenate([[0], np.searchsorted(starts, ends)])
    count = len(words) - width + 1
    grams = np.zeros(max(count, 0), dtype=np.uint64)
    spans = np.zeros(len(grams), dtype=np.int64)
    for i in range(width):
        grams += words[i : i + len(grams)] * _ORDER[i]
        spans += lengths[i : i + len(grams)]
    grams = _long_first(grams, spans)
    sets = []
    for begin, end in zip(limits[:-1], limits[1:]):
        if end - begin >= width:
            sets.append(_distinct(grams[begin : end - width + 1]))
        elif end > begin:
            whole = (words[begin:end] * _ORDER[: end - begin]).sum(dtype=np.uint64)
            whole = np.array([whole + np.uint64(end - begin)], dtype=np.uint64)
            sets.append(_long_first(whole, lengths[begin:end].sum(keepdims=True)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets

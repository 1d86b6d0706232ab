"""Sets of hashed word n-grams, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Text bytes hashed together; a longer text is hashed on its own.
BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random number per byte, capital letters having those of small ones; 0 for white space.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[9, 10, 11, 12, 13, 32]] = 0


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base, and those of its inverse, modulo 2 ** 64."""
    both = []
    for factor in (int(_BASE), pow(int(_BASE), -1, 2**64)):
        values = np.full(length, factor, dtype=np.uint64)
        values[0] = 1
        both.append(np.multiply.accumulate(values))
    return both[0], both[1]


def word_hashes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words of a block, and each text's first word (with the number of words at the end)."""
    data = np.frombuffer(b"".join(block), dtype=np.uint8)
    values = _BYTES[data]
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    # A word's sum of value * base ** position, moved to position 0, doesn't depend on its place.
    powers, inverse = _powers(max(BLOCK_BYTES, 1 << (len(data) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:len(data)], dtype=np.uint64)])
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) for t in block])]))
    return starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts]), first


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8, each closed by a space, in lists of about BLOCK_BYTES; null counts as empty."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        encoded = (text or "").encode() + b" "
        if block and size + len(encoded) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(encoded)
        size += len(encoded)
    if block:
        yield block


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words, as unsigned 64-bit integers.

    Letters A-Z count as lower case; space, tab and line breaks separate words. A text with fewer words
    gives one hash of them all; a null text or one without words gives none.
    """
    for block in text_blocks(texts):
        yield from _block_sets(block, width)


def _block_sets(block: list[bytes], width: int) -> Iterator[np.ndarray]:
    _, _, words, first = word_hashes(block)
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        runs = mix(runs + words[i:i + len(runs)] + np.uint64(i + 1))
    for begin, end in zip(first, first[1:]):
        if end - begin >= width:
            yield np.unique(runs[begin:end - width + 1])
        elif end > begin:
            whole = np.array([end - begin], dtype=np.uint64)
            for word in words[begin:end]:
                whole = mix(whole + word)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)

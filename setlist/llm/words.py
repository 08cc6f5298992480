"""Hashes of the words and word sequences of a text, computed on whole arrays.

Words are runs of bytes other than space, tab, line and page breaks. The hashes depend on the
text alone, so every task and every run computes the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np

#: Characters of scripts written without spaces.
UNSPACED = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD1342543DE82EF95)


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word: a polynomial in the values of its bytes."""
    b = np.frombuffer(data, np.uint8)
    inside = (b != 32) & ((b < 9) | (b > 13))
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    b, inside, starts = b[starts[0]:], inside[starts[0]:], starts - starts[0]
    place = np.arange(len(b)) - np.repeat(starts, np.diff(starts, append=len(b)))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, BASE))
    values = np.where(inside, BYTE_VALUES[b] * powers[place], np.uint64(0))
    return scramble(np.add.reduceat(values, starts))


def shingle_hashes(data: bytes, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, as ascending signed integers. A text
    of fewer words has one: its whole sequence; a text without words has none."""
    words = word_hashes(data)
    width = min(size, len(words))
    if not width:
        return np.zeros(0, np.int64)
    mixed = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        mixed = scramble(mixed * BASE + words[i:len(words) - width + 1 + i])
    return np.unique(mixed.view(np.int64))


def look_up(
    texts: Sequence[Sequence[str]], known: dict[str, bytes], learn: Callable[[Iterable[str]], None]
) -> list[list[bytes]]:
    """The known code of every word of each text; ``learn`` adds those of new words first. Most
    words are known, and each is looked up once."""
    found = [list(map(known.get, words)) for words in texts]
    gaps = [
        [i for i, code in enumerate(codes) if code is None] if None in codes else () for codes in found
    ]
    learn({words[i] for words, missing in zip(texts, gaps, strict=True) for i in missing})
    for words, codes, missing in zip(texts, found, gaps, strict=True):
        for i in missing:
            codes[i] = known[words[i]]
    return found

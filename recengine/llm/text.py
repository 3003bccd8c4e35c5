"""Words, word hashes and shingles of whole texts, computed with numpy.

A word is a maximal run of bytes outside space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased first. Words are known by a
64-bit hash of their bytes, so the functions need no dictionary and no lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_VALUES = np.arange(1, 257, dtype=U64)  # of each byte; none is zero

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20  # bytes hashed at once

_powers = np.ones(1, U64)
_inverses = np.ones(1, U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        _powers, _inverses = np.full(size, _BASE, U64), np.full(size, _INVERSE, U64)
        for table in (_powers, _inverses):
            table[0] = 1
            np.cumprod(table, out=table)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null gives no bytes, lone surrogates become ``?``."""
    return b"" if text is None else text.encode("utf-8", "replace")


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Pieces of about ``_BLOCK`` bytes that end at white space, with their offsets."""
    start = 0
    while len(data) - start > _BLOCK:
        end = start + _BLOCK
        window = np.frombuffer(data, np.uint8, offset=end)
        while end < len(data):  # on to the next white space
            gap = np.flatnonzero(~_IS_WORD[window[:_BLOCK]])
            if len(gap):
                end += int(gap[0])
                break
            end += min(_BLOCK, len(window))
            window = window[_BLOCK:]
        yield start, data[start:end]
        start = end
    yield start, data[start:]


def words(data: bytes, letters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and end byte of every word of a text, in order.

    With ``letters``, ASCII punctuation ends a word as white space does.
    """
    inner = _IS_LETTER if letters else _IS_WORD
    found = []
    for offset, piece in _blocks(data):
        a = np.frombuffer(piece.lower(), np.uint8)
        inside = np.zeros(len(a) + 2, bool)
        inside[1:-1] = inner[a]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _power_tables(len(a) + 1)
        sums = np.zeros(len(a) + 1, U64)
        np.cumsum(_VALUES[a] * powers[:len(a)], out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * inverses[starts]), starts + offset, ends + offset))
    if len(found) == 1:
        return found[0]
    return tuple(np.concatenate(x) for x in zip(*found))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words."""
    if len(hashes) < n:
        return np.empty(0, U64)
    out = np.zeros(len(hashes) - n + 1, U64)
    for i in range(n):
        out = out * U64(0xD6E8FEB86659FD93) + hashes[i:len(hashes) - n + 1 + i]
    return mix(out + U64(n))


def shingles(data: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    found = words(data)[0]
    return np.unique(ngrams(found, min(n, len(found)))) if len(found) else np.empty(0, U64)

"""Vectorised 64-bit hashes of words and byte windows of UTF-8 text.

A text's bytes are mapped to random 64-bit values and summed with powers of
an odd base, so the hash of any stretch is a difference of two running sums.
One pass of numpy then hashes every word or every window of a text.
"""

from __future__ import annotations

import numpy as np

# Texts are hashed in blocks of this many bytes, so a very long text needs a
# bounded amount of working memory.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _SYMBOLS.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _SYMBOLS[ord("a") : ord("z") + 1]
_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def _running_sums(codes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(symbols[codes] * _UP[: len(codes)], out=sums[1:])
    return sums


class WordHasher:
    """Hashes of a text's words, ASCII upper case read as lower case.

    ``separators`` lists the bytes that part words. Long texts are cut into
    blocks between words; a word longer than a block is hashed in pieces
    counted from its own start, so equal words always hash alike.
    """

    def __init__(self, separators: bytes):
        self._inside = np.ones(256, dtype=np.int8)
        self._inside[list(separators)] = 0
        self._inside[ord("A") : ord("Z") + 1] = self._inside[ord("a") : ord("z") + 1]

    def __call__(self, text: bytes | None) -> np.ndarray:
        codes = np.frombuffer(text or b"", dtype=np.uint8)
        if len(codes) <= BLOCK_BYTES:
            return mix(self._words(codes))
        found: list[np.ndarray] = []
        at = 0
        while at < len(codes):
            block = codes[at : at + BLOCK_BYTES]
            if at + len(block) < len(codes):
                gaps = np.flatnonzero(self._inside[block] == 0)
                if len(gaps):
                    block = block[: gaps[-1] + 1]
                else:
                    word, at = self._long_word(codes, at)
                    found.append(word)
                    continue
            found.append(self._words(block))
            at += len(block)
        return mix(np.concatenate(found))

    def _words(self, codes: np.ndarray) -> np.ndarray:
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = self._inside[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = _running_sums(codes, _FOLDED)
        return (sums[ends] - sums[starts]) * _DOWN[starts]

    def _long_word(self, codes: np.ndarray, at: int) -> tuple[np.ndarray, int]:
        total = np.zeros(1, dtype=np.uint64)
        while at < len(codes):
            piece = codes[at : at + BLOCK_BYTES]
            gaps = np.flatnonzero(self._inside[piece] == 0)
            piece = piece[: gaps[0]] if len(gaps) else piece
            total = mix(total) + _running_sums(piece, _FOLDED)[-1]
            at += len(piece)
            if len(gaps):
                break
        return total, at


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


class WindowHasher:
    """Hashes of any stretches of one block of bytes, case kept."""

    def __init__(self, codes: np.ndarray):
        self._sums = _running_sums(codes, _SYMBOLS)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _DOWN[starts])

    def every(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position that has as many."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * _DOWN[:n]) if n > 0 else np.empty(0, dtype=np.uint64)

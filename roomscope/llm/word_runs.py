"""Words and runs of consecutive words of many texts at once.

Texts are joined into blocks of bounded size, in which numpy finds every
word. A long text is cut between words; each block then also holds the first
words of the next one, so that every run of words stands whole in the block
where it begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20

SPACE, BREAK = b" "[0], b"\n"[0]


def folding_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """Maps ASCII upper to lower case, ``spaces`` to a space and ``breaks``, which no run crosses, to a line feed."""
    table = bytearray(range(256))
    for byte in spaces:
        table[byte] = SPACE
    for byte in breaks:
        table[byte] = BREAK
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return bytes(table)


@dataclass
class WordBlock:
    """Words of some texts; between the words of a run stands one space.

    ``text`` numbers the text of each word, and ``stretch`` the part of it that
    runs must not leave. Runs that begin at a word that isn't ``own`` belong to
    the next block.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    stretch: np.ndarray
    own: np.ndarray

    def runs(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64)
        return np.flatnonzero(self.own[:n] & (self.stretch[:n] == self.stretch[size - 1 :]))


_SPACES = re.compile(rb"  +")
_GAP = re.compile(rb"[ \n]+")


def _parts(text: bytes, more: re.Pattern) -> Iterator[tuple[bytes, int]]:
    """A text in parts, with how many of a part's bytes are its own."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        gap = _GAP.search(text, at + BLOCK_BYTES // 2)
        if not gap or gap.end() == len(text):
            break
        yield text[at : more.match(text, gap.start()).end()], gap.start() - at
        at = gap.end()
    yield text[at:], len(text) - at


def word_blocks(texts: Iterable[bytes | None], table: bytes, longest_run: int) -> Iterator[WordBlock]:
    """All words of ``texts`` after ``table`` from `folding_table`, for runs of up to ``longest_run`` words."""
    more = re.compile(rb"(?:[ \n]+[^ \n]+){0,%d}" % (longest_run - 1))
    parts, own_bytes, numbers, size = [], [], [], 0
    for number, text in enumerate(texts):
        for part, own in _parts(_SPACES.sub(b" ", (text or b"").translate(table)), more):
            if parts and size + len(part) > BLOCK_BYTES:
                yield _block(parts, own_bytes, numbers)
                parts, own_bytes, numbers, size = [], [], [], 0
            parts.append(part)
            own_bytes.append(own)
            numbers.append(number)
            size += len(part) + 1
    if parts:
        yield _block(parts, own_bytes, numbers)


def _block(parts: list[bytes], own_bytes: list[int], numbers: list[int]) -> WordBlock:
    codes = np.frombuffer(b"\n".join(parts), dtype=np.uint8)
    breaks = codes == BREAK
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~(breaks | (codes == SPACE))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = np.array([len(part) + 1 for part in parts])
    first = np.cumsum(lengths) - lengths
    part = np.searchsorted(first, starts, side="right") - 1
    own = starts < (first + np.array(own_bytes))[part]
    return WordBlock(codes, starts, ends, np.array(numbers)[part], np.cumsum(breaks)[starts], own)

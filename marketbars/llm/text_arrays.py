"""Vectorised scans over the texts of an Arrow batch.

A batch's string column is one byte buffer with offsets, so words, shingles and
substrings of thousands of texts are hashed with a few NumPy passes and no
Python loop over words. Substring hashes are differences of a running
polynomial sum, which makes the hash of any span cost one subtraction and one
multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketbars.shipping import ship_by_value

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


class TextBlock(NamedTuple):
    """Consecutive rows of a batch: ``data`` holds their texts' UTF-8 bytes end
    to end, text i being ``data[starts[i]:starts[i + 1]]``. A null text is empty."""

    first: int
    count: int
    data: np.ndarray
    starts: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, rows: int = 1 << 14) -> Iterator[TextBlock]:
    """The texts in blocks of about ``block_bytes`` and at most ``rows``; none is cut."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, content = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    content = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + rows, len(texts))
        yield TextBlock(
            first, last - first, content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        )
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (in place)."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def byte_values(lower: bool = False) -> np.ndarray:
    """A 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


def byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = byte_set(b"\x09\x0a\x0b\x0c\x0d\x20")
PUNCTUATED = WHITE_SPACE | byte_set(bytes(c for c in range(33, 127) if not chr(c).isalnum()))


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 capitals in lower case."""
    out = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    out[1:][accented] += np.uint8(32)
    return out


class Hasher:
    """Hashes of spans of a block, comparable between blocks."""

    def __init__(self, lower: bool = False) -> None:
        self.values = byte_values(lower)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) <= n:
            n = max(n + 1, BLOCK_BYTES + BLOCK_BYTES // 4)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._powers(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """The hash of every run of ``width`` bytes."""
        return mix((sums[width:] - sums[:-width]) * self.down[: len(sums) - width])


class Words(NamedTuple):
    """Word spans of a block in text order; text i owns words ``of[i]:of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    of: np.ndarray


def split_words(block: TextBlock, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; a word never crosses texts."""
    solid = ~separators[block.data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edge = block.starts[1:-1]
    edge = edge[(edge > 0) & (edge < len(solid))]
    begins[edge] = solid[edge]
    ends[edge - 1] = solid[edge - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, block.starts))


def shingles(words: np.ndarray, of: np.ndarray, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with offsets by text.

    With ``short``, a text of fewer words counts as one run of all its words.
    """
    count = np.diff(of)
    keep = np.ones(len(words), bool)
    for back in range(1, width):
        keep[of[1:][count >= back] - back] = False
    folded = words.copy()
    for ahead in range(1, width):
        folded *= np.uint64(BASE)
        folded[: len(words) - ahead] += words[ahead:]
    if short:
        for n in range(1, width):
            at = of[:-1][count == n]
            run = words[at]
            for ahead in range(1, n):
                run = run * np.uint64(BASE) + words[at + ahead]
            folded[at] = run + np.uint64(n)
            keep[at] = True
    kept = np.zeros(len(words) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return mix(folded[keep]), kept[of]


ship_by_value(__name__)

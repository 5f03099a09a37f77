"""Hashes of words, shingles and byte windows for many texts at once, used inside Arrow tasks.

All hashes are 64 bits wide. Equal strings get equal hashes in every task, process and run.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so arrays stay small whatever a batch holds.
SLICE_BYTES = 2 << 20

#: Byte table that lower-cases A-Z and turns ASCII white space (tab to carriage return) into a space.
LOWER_AND_SPACE = bytes(0x20 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240311).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _scale(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd base modulo 2**64; few different lengths are kept."""
    return _powers(base, 1 << max(22, count.bit_length()))[:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of the bytes, from which any substring's hash follows."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _scale(_INVERSE, len(data)), out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each substring ``starts:ends``, the same wherever the substring stands."""
    return mix((prefix[ends] - prefix[starts]) * _scale(_BASE, len(prefix))[starts])


def slices(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """UTF-8 bytes of the texts (null: empty), a slice at a time, with the slice's first and last row bound."""
    values = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    first = held = 0
    for row, text in enumerate(values):
        held += len(text)
        if held >= SLICE_BYTES:
            yield first, row + 1, values[first : row + 1]
            first, held = row + 1, 0
    if first < len(values):
        yield first, len(values), values[first:]


def word_spans(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hashes of the joined texts, where words start and end there, and the index of each text's first word.

    ``table`` maps every byte that separates words to a space. The last index has one more for the end.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(table), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, data != 0x20, False]))
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return prefix_hashes(data), edges[::2], edges[1::2], np.searchsorted(edges[::2], bounds)


def word_hashes(texts: list[bytes], table: bytes = LOWER_AND_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the index of each text's first word (one more at the end)."""
    prefix, starts, ends, bounds = word_spans(texts, table)
    return substring_hashes(prefix, starts, ends), bounds


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` consecutive values, the index of its smallest (the first of equals)."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    # The upper half of each value decides and the lower half carries its index, so ties fall to the first in every text.
    packed = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    packed[: len(values)] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    grid = packed.reshape(blocks, width)
    to_end = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(grid, axis=1).ravel()
    lowest = np.minimum(to_end[:count], from_start[width - 1 : width - 1 + count])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)

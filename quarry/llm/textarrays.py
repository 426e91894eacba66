"""Text columns as numpy arrays: the words of a batch, their hashes and their documents.

A batch of texts is one buffer of UTF-8 bytes. Classifying every byte by a
table finds all words of all texts at once, which is exact for word classes
that treat all non-ASCII characters alike, because UTF-8 writes those with
bytes from 0x80 up only. Batches are cut into slices of a few megabytes, so the
arrays stay small whatever the batch holds; only a single longer text makes a
larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# Words between white space, and words of letters and digits (all non-ASCII characters count as letters).
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_powers = {}


@dataclass
class Words:
    """Words of consecutive texts: ``text[starts[i]:ends[i]]``; text d holds words first[d] to first[d + 1]."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.text, self.starts, self.ends)

    def documents(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of runs of consecutive texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(text: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes marked in the table ``inside``, never across two texts."""
    mask = inside[text]
    opens, closes = mask.copy(), mask.copy()
    opens[1:] &= ~mask[:-1]
    closes[:-1] &= ~mask[1:]
    borders = offsets[(offsets > 0) & (offsets < len(text))]
    opens[borders] = mask[borders]
    closes[borders - 1] = mask[borders - 1]
    starts = np.flatnonzero(opens)
    return Words(text, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def word_slices(texts: pa.Array, inside: np.ndarray, lower: bool = True,
                slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, slice by slice; ``lower`` maps A-Z to a-z first."""
    for text, offsets in text_slices(texts, slice_bytes):
        yield find_words(LOWER[text] if lower else text, offsets, inside)


def _power_table(factor: int, n: int) -> np.ndarray:
    """factor ** 0 .. factor ** n modulo 2 ** 64."""
    if len(_powers.get(factor, ())) <= n:
        table = np.full(max(n, SLICE_BYTES) + 1, factor, np.uint64)
        table[0] = 1
        _powers[factor] = np.multiply.accumulate(table)
    return _powers[factor]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands.

    A polynomial hash: differences of running sums, moved to power zero by the
    inverse of the factor. Never 0, which callers use as a separator.
    """
    n = len(text)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[text] * _power_table(_MULTIPLIER, n)[:n], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power_table(pow(_MULTIPLIER, -1, 2**64), n)[starts]
    return np.maximum(mix(h + (ends - starts).astype(np.uint64)), np.uint64(1))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` consecutive word hashes."""
    h = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        h = h * np.uint64(_MULTIPLIER) + words[k:k + len(h)]
    return mix(h)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, range after range."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` 64-bit hashes, the bits set in over half of them; 0 for an empty run."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Eight bits are counted at once in the eight bytes of a sum, over 255 hashes at most.
    first = np.cumsum(sizes)[full] - sizes[full]
    parts = (sizes[full] + 254) // 255
    cuts = np.repeat(first, parts) + 255 * ranges(np.zeros_like(parts), parts)
    counts = np.empty((len(cuts), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), cuts)
        counts[:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    ones = np.add.reduceat(counts.reshape(-1, 64), np.cumsum(parts) - parts, axis=0, dtype=np.int64)
    set_bits = 2 * ones > sizes[full][:, None]
    out[full] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out

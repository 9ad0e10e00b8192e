"""Split text columns into words and hash them, a whole Arrow batch at a time.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those separators are single bytes that
never occur inside a multi-byte UTF-8 character, so words are found on the raw
bytes with numpy and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Keeps the low n bytes of a little-endian 64-bit load, n from 0 to 8.
LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser); equal in, equal out."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of several texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return hash_spans(self.data, self.start, self.end - self.start)

    def owner(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    loads = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = mix(length.astype(np.uint64) * ODD
            + (loads[start] & LOW_BYTES[np.minimum(length, 8)]))
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        part = loads[start[more] + at] & LOW_BYTES[np.minimum(length[more] - at, 8)]
        h[more] = mix(h[more] * ODD + part)
        at += 8
        more = more[length[more] > at]
    return h


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a string array; NULL counts as an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = ~SEPARATOR[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    first = edges[:-1][np.diff(edges) > 0]
    last = edges[1:][np.diff(edges) > 0] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, edges))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice stay near ``max_bytes``.

    A single longer text is a slice of its own; texts are never cut.
    """
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string())
        offsets = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1,
                                sizes.offset * 8) if len(sizes) else np.zeros(1, np.int64)
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto

"""Pack tokenised documents into training sequences of one length.

Windows that a document fills alone are cut off first.  What is left of the
documents is gathered into batches and spread over windows by Karmarkar-Karp
differencing: partial partitions are merged so that the fullest window of one
meets the emptiest of the other, which leaves near-equal windows.  A window
that exceeds the capacity is cut, and its end moves to windows with room; only
if there is none does the window count rise.  Tokens beyond the last full
window of a batch wait for the next batch, so only the end of each partition is padded.

Packing needs no shuffle: a partition packs its own documents, and a lost task
packs the same rows again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.packed import binary

BATCH_WINDOWS = 256
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
# How the vocabulary splits a text before merging bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

Piece = tuple[int, int, int]  # document number in the batch, start, length


def pack_documents(docs: DataFrame, ranks: str, end_id: int = 1, capacity: int = 2048,
                   specials: dict[str, int] | None = None, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` per piece.

    ``ranks`` is a byte-pair vocabulary in tiktoken's format, given by a path
    that every executor can read.  A document's tokens are those of its text and
    ``end_id``; ``ids`` are little-endian unsigned 32-bit numbers.  The pieces
    of a document cover each token once, those of a sequence follow each other
    from offset 0, and no sequence exceeds ``capacity``.

    A NULL or empty text is the end token alone.  Rows that repeat an id, or have
    none, are packed as documents of their own.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_pack(ranks, end_id, capacity, specials or {}), PIECES)


def encoder(ranks: str, specials: dict[str, int]) -> Callable[[str], np.ndarray]:
    """A function from text to token ids; special strings in a text become their own ids."""
    import tiktoken
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    coding = tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=table,
                               special_tokens=specials)
    return lambda text: coding.encode_to_numpy(text, allowed_special="all")


def _pack(ranks: str, end_id: int, capacity: int, specials: dict[str, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, specials)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for number, words in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                     strict=True):
                packer.add(number, np.append(encode(words.as_py() or ""), end_id).astype("<u4"))
                if packer.waiting >= BATCH_WINDOWS * capacity or len(packer.rows) > 2000:
                    packer.pack()
                    yield packer.taken()
        packer.pack(last=True)
        yield packer.taken()
    return run


class Packer:
    """Gathers tokenised documents and packs them batch by batch."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.docs: list[tuple[int | None, np.ndarray]] = []
        self.pieces: list[Piece] = []
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut off the windows that the document fills alone; the rest waits."""
        self.docs.append((doc_id, ids))
        full = len(ids) // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            self._write([(len(self.docs) - 1, start, self.capacity)])
        if len(ids) > full:
            self.pieces.append((len(self.docs) - 1, full, len(ids) - full))
            self.waiting += len(ids) - full

    def pack(self, last: bool = False) -> None:
        """Pack what waits into windows; unless it is the last batch, all of them are full."""
        over = 0 if last else self.waiting % self.capacity
        kept: list[Piece] = []
        while over:
            doc, start, length = self.pieces.pop()
            cut = min(over, length)
            kept.append((doc, start + length - cut, cut))
            if length > cut:
                self.pieces.append((doc, start, length - cut))
            over -= cut
        for window in balance(self.pieces, self.capacity):
            self._write(window)
        held = sorted({doc for doc, _, _ in kept})
        self.docs = [self.docs[doc] for doc in held]
        self.pieces = [(held.index(doc), start, length) for doc, start, length in kept]
        self.waiting = sum(length for _, _, length in kept)

    def _write(self, window: list[Piece]) -> None:
        offset = 0
        for doc, start, length in window:
            doc_id, ids = self.docs[doc]
            self.rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                              self.sequence, offset))
            offset += length
        self.sequence += 1

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [binary(list(c)) if k == 3 else pa.array(c, pa.int64()) for k, c in enumerate(columns)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def balance(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Spread pieces over as few windows as can hold them, near-equally, cutting what exceeds."""
    windows = -(-sum(length for _, _, length in pieces) // capacity)
    if not windows:
        return []
    found: list[list[Piece]] = [[] for _ in range(windows)]
    for piece, window in zip(pieces, differencing([p[2] for p in pieces], windows), strict=True):
        found[window].append(piece)
    spare: list[Piece] = []
    room = []
    for window in found:
        free = capacity - sum(length for _, _, length in window)
        while free < 0:
            doc, start, length = window.pop()
            cut = min(-free, length)
            spare.append((doc, start + length - cut, cut))
            if length > cut:
                window.append((doc, start, length - cut))
            free += cut
        room.append(free)
    for number, free in enumerate(room):
        while free and spare:
            doc, start, length = spare.pop()
            cut = min(free, length)
            found[number].append((doc, start, cut))
            if length > cut:
                spare.append((doc, start + cut, length - cut))
            free -= cut
    return found


def differencing(sizes: list[int], ways: int) -> np.ndarray:
    """Karmarkar-Karp: which of ``ways`` subsets each size goes to, so that their sums are near-equal."""
    # A node is a partial partition with its subset sums in falling order.
    heap = []
    children: list[tuple] = [()] * len(sizes)
    for number, size in enumerate(sizes):
        sums = np.zeros(ways, np.int64)
        sums[0] = size
        heap.append((-size, number, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, one = heapq.heappop(heap)
        _, b, two = heapq.heappop(heap)
        sums = one + two[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        children.append((a, b, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(children) - 1, sums))
    # Walk back from the whole partition to the subset of each size.
    place: dict[int, np.ndarray] = {len(children) - 1: np.arange(ways)}
    subset = np.zeros(len(sizes), np.int64)
    for node in range(len(children) - 1, -1, -1):
        where = place.pop(node)
        if not children[node]:
            subset[node] = where[0]
            continue
        a, b, order = children[node]
        back = np.empty(ways, np.int64)
        back[order] = where
        place[a], place[b] = back, back[::-1]
    return subset

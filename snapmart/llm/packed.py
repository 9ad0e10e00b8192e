"""Exchange hash keys between slices of a corpus in packed form.

Some questions ("does this word sequence also occur elsewhere?") compare every
key of a corpus with every other.  One row per key would make the shuffle many
times larger than the texts, and a very frequent key would pile up in one task.
Here texts are grouped into slices of a few megabytes.  A slice names each of
its distinct keys once, packs the keys of one hash range into one row, and the
task that owns the range answers each slice with one packed row.  A key that
occurs in a third of all texts is then at most one entry per slice.

Slices and ranges are both counted from the corpus' size, so the rows that
meet in one task stay the same size however large the corpus grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Sliced:
    """Documents with a ``_slice`` column, and how many slices and ranges there are."""

    docs: DataFrame
    count: int


def slice_documents(docs: DataFrame, text: str, slice_bytes: int = SLICE_BYTES) -> Sliced:
    """Spread documents evenly over slices of about ``slice_bytes`` of text.

    All columns are hashed, so rows that share an id or a text still spread.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = int(total // slice_bytes) + 1
    spread = F.pmod(F.xxhash64(*[docs[c] for c in docs.columns if c == text or _hashable(docs, c)]),
                    F.lit(count)).cast("int")
    return Sliced(docs.withColumn("_slice", spread), count)


def _hashable(docs: DataFrame, column: str) -> bool:
    kind = docs.schema[column].dataType.simpleString()
    return "map<" not in kind and "variant" not in kind


def whole(table: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    column = table.column(name)
    if column.num_chunks == 1:
        return column.chunk(0)
    kind = pa.large_string() if pa.types.is_string(column.type) else column.type
    return pa.concat_arrays([c.cast(kind) for c in column.chunks]) if column.num_chunks \
        else pa.array([], kind)


def range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges begins in sorted 64-bit keys."""
    edges = [min(-(-(r << 64) // ranges), (1 << 64) - 1) for r in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)),
                           [len(keys)]]).astype(np.int64)


def short_keys(keys: np.ndarray, ranges: int) -> np.ndarray:
    """32 bits that tell the keys of one range apart.

    Two keys of one range agree by chance about once in ten thousand, so these
    serve only where a false match costs time and not correctness.
    """
    return (keys * np.uint64(ranges) >> np.uint64(32)).astype(np.uint32)


def binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def joined(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of packed rows end to end, and the bounds of each row."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), bounds

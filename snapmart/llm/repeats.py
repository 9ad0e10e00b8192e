"""Remove word sequences that an earlier document already holds.

Every document is parsed by recompression (:mod:`snapmart.llm.recompression`).
Symbols that lie inside a window of words must occur wherever the window
occurs, so a window that holds a symbol found in one document only is unique
and needs no further look.  The windows left are named by 96-bit hashes and
traced to the least document that holds them.  Both questions go through the
packed exchange of :mod:`snapmart.llm.packed`; the texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.packed import (
    binary, joined, range_bounds, short_keys, slice_documents, whole,
)
from snapmart.llm.recompression import parse
from snapmart.llm.words import ODD, Words, mix, split

PAIR_ROUNDS = 3
ASK = "_range int, _slice int, keys binary, marks binary, ids binary"
REPLY = "_slice int, _range int, step int, keys binary, marks binary"
NOWHERE = np.iinfo(np.int64).min


def remove_repeats(docs: DataFrame, window: int = 13, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut every word covered by a ``window``-word sequence of a document with a smaller id.

    Returns the columns of ``docs`` with ``text`` cut, plus ``n_words`` (before)
    and ``n_removed``.  White space before a cut word stays, so the words left
    keep their order, lines and separators.  Sequences are compared on the
    input, not on what is left of it.

    A NULL text stays NULL and has no words; a text shorter than the window
    stays whole.  Rows with the same id never cut each other.  A row without an
    id is neither cut nor a reason to cut others.  Columns named ``n_words`` or
    ``n_removed`` in the input are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    if "_slice" in docs.columns:
        # Put aside under a name that no column has.
        spare = "_slice" + "_" * max(len(c) for c in docs.columns)
        kept = remove_repeats(docs.withColumnRenamed("_slice", spare), window, doc_id, text)
        return kept.withColumnRenamed(spare, "_slice")
    sliced = slice_documents(docs, text)
    texts, ranges = sliced.docs, sliced.count
    ask_symbols = texts.groupBy("_slice").applyInArrow(
        _symbols_of_slice(doc_id, text, window, ranges), ASK)
    known_symbols = ask_symbols.groupBy("_range").applyInArrow(_shared_symbols, REPLY)
    ask_windows = _with_replies(texts, known_symbols, _windows_of_slice(doc_id, text, window, ranges),
                                ASK)
    known_windows = ask_windows.groupBy("_range").applyInArrow(_earlier_windows, REPLY)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return _with_replies(texts, known_windows, _cut_slice(doc_id, text, window, docs.columns), schema)


def _with_replies(texts: DataFrame, replies: DataFrame, function: Callable, schema) -> DataFrame:
    return texts.groupBy("_slice").cogroup(replies.groupBy("_slice")).applyInArrow(function, schema)


def _ids(table: pa.Table, doc_id: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids as integers, and which rows have one."""
    ids = whole(table, doc_id)
    return (ids.fill_null(0).cast(pa.int64()).to_numpy(zero_copy_only=False),
            ids.is_valid().to_numpy(zero_copy_only=False))


def _symbols(words: Words, ids: np.ndarray, valid: np.ndarray):
    """Symbols of the documents with an id: distinct names, which row holds which, and reach."""
    symbols = parse(words.hashes(), words.owner(), PAIR_ROUNDS)
    names, at = np.unique(symbols.name, return_inverse=True)
    return symbols, names, at


def _symbols_of_slice(doc_id: str, text: str, window: int, ranges: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, valid = _ids(table, doc_id)
        symbols, names, at = _symbols(split(whole(table, text)), ids, valid)
        # A symbol counts as shared at once when two documents of the slice hold it.
        owner, known = ids[symbols.text], valid[symbols.text]
        least = np.full(len(names), np.iinfo(np.int64).max)
        most = np.full(len(names), NOWHERE)
        np.minimum.at(least, at[known], owner[known])
        np.maximum.at(most, at[known], owner[known])
        return _ask(key[0].as_py(), names, ranges, marks=least < most)
    return run


def _ask(piece: int, names: np.ndarray, ranges: int, marks: np.ndarray) -> pa.Table:
    bounds, keys = range_bounds(names, ranges), short_keys(names, ranges)
    used = np.flatnonzero(np.diff(bounds))
    cut = [(bounds[r], bounds[r + 1]) for r in used]
    return pa.table({
        "_range": pa.array(used, pa.int32()), "_slice": pa.array([piece] * len(used), pa.int32()),
        "keys": binary([keys[a:b].tobytes() for a, b in cut]),
        "marks": binary([np.packbits(marks[a:b]).tobytes() for a, b in cut]),
        "ids": binary([b""] * len(used))})


def _bits(column: pa.Array, lengths: np.ndarray) -> np.ndarray:
    parts = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n).astype(bool)
             for x, n in zip(column, lengths, strict=True)]
    return np.concatenate(parts) if parts else np.zeros(0, bool)


def _shared_symbols(table: pa.Table) -> pa.Table:
    """Mark the symbols that two slices, or two documents of one slice, hold."""
    keys, bounds = joined(whole(table, "keys"), "u4")
    marks = _bits(whole(table, "marks"), np.diff(bounds))
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = (count > 1) | (np.bincount(at, marks, len(count)) > 0)
    cut = list(zip(bounds[:-1], bounds[1:], strict=True))
    return pa.table({
        "_slice": table.column("_slice"), "_range": table.column("_range"),
        "step": pa.array([0] * len(cut), pa.int32()), "keys": binary([b""] * len(cut)),
        "marks": binary([np.packbits(shared[at[a:b]]).tobytes() for a, b in cut])})


def window_names(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and a 32-bit name of each run of ``window`` consecutive words."""
    n = max(len(words) - window + 1, 0)
    first, second = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(window if n else 0):
        first = first * ODD + words[k:n + k]
        second = (second ^ words[k:n + k]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(first), (mix(second) >> np.uint64(32)).astype(np.uint32)


def _whole_windows(words: Words, valid: np.ndarray, window: int) -> np.ndarray:
    """Which window positions lie in one document that has an id."""
    owner = words.owner()
    n = max(len(owner) - window + 1, 0)
    return (owner[:n] == owner[len(owner) - n:]) & valid[owner[:n]]


def _windows_of_slice(doc_id: str, text: str, window: int, ranges: int) -> Callable:
    def run(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"_range": pa.array([], pa.int32()), "_slice": pa.array([], pa.int32()),
                             "keys": binary([]), "marks": binary([]), "ids": binary([])})
        ids, valid = _ids(table, doc_id)
        words = split(whole(table, text))
        symbols, names, at = _symbols(words, ids, valid)
        lengths = np.diff(range_bounds(names, ranges))
        replies = replies.sort_by("_range")
        shared = _bits(whole(replies, "marks"), lengths[lengths > 0])
        # Windows that hold a symbol of one document only are unique.
        alone = ~shared[at] & (symbols.last - symbols.first <= window)
        open_ = _whole_windows(words, valid, window)
        n = len(open_)
        change = np.zeros(len(words.start) + 2, np.int64)
        np.add.at(change, np.maximum(symbols.last[alone] - window, 0), 1)
        np.add.at(change, np.maximum(symbols.first[alone] + 1, 0), -1)
        open_ &= np.cumsum(change)[:n] == 0
        at = np.flatnonzero(open_)
        first, second = window_names(words.hashes(), window)
        owner = ids[words.owner()[at]]
        first, second = first[at], second[at]
        # Only the least holder in this slice asks.
        order, group, least = group_min(first, second, owner)
        heads = order[np.flatnonzero(np.diff(group, prepend=-1))]
        first, second = first[heads], second[heads]
        bounds = range_bounds(first, ranges)
        used = np.flatnonzero(np.diff(bounds))
        cut = [(bounds[r], bounds[r + 1]) for r in used]
        return pa.table({
            "_range": pa.array(used, pa.int32()),
            "_slice": pa.array([key[0].as_py()] * len(used), pa.int32()),
            "keys": binary([first[a:b].tobytes() for a, b in cut]),
            "marks": binary([second[a:b].tobytes() for a, b in cut]),
            "ids": binary([least[a:b].tobytes() for a, b in cut])})
    return run


def group_min(first: np.ndarray, second: np.ndarray,
              ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal names: an order that puts them together, group numbers in it, least id by group."""
    order = np.argsort(first)
    same = np.diff(first[order]) == 0
    if np.any(same & (np.diff(second[order].astype(np.int64)) != 0)):
        order = np.lexsort((second, first))
        same = np.diff(first[order]) == 0
    same &= np.diff(second[order].astype(np.int64)) == 0
    new = np.concatenate([[True], ~same])[:len(order)]
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new)) if len(order) else ids
    return order, group, least


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Tell each slice which of its windows a document with a smaller id holds elsewhere."""
    first, bounds = joined(whole(table, "keys"), "u8")
    second, _ = joined(whole(table, "marks"), "u4")
    ids, _ = joined(whole(table, "ids"), "i8")
    order, group, least = group_min(first, second, ids)
    earlier = np.zeros(len(ids), bool)
    earlier[order] = least[group] < ids[order]
    cut = [(a + np.flatnonzero(earlier[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({
        "_slice": table.column("_slice"), "_range": table.column("_range"),
        "step": pa.array([1] * len(cut), pa.int32()),
        "keys": binary([first[x].tobytes() for x in cut]),
        "marks": binary([second[x].tobytes() for x in cut])})


def _cut_slice(doc_id: str, text: str, window: int, columns: list[str]) -> Callable:
    def run(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        ids, valid = _ids(table, doc_id)
        texts = whole(table, text)
        words = split(texts)
        at = np.flatnonzero(_whole_windows(words, valid, window))
        first, second = window_names(words.hashes(), window)
        owner = ids[words.owner()[at]]
        told, _ = joined(whole(replies, "keys"), "u8")
        told_too, _ = joined(whole(replies, "marks"), "u4")
        order, group, least = group_min(
            np.concatenate([first[at], told]), np.concatenate([second[at], told_too]),
            np.concatenate([owner, np.full(len(told), NOWHERE)]))
        mine = order < len(at)
        where = order[mine]
        hit = at[where[least[group[mine]] < owner[where]]]
        change = np.zeros(len(words.start) + 1, np.int64)
        change[hit] += 1
        np.add.at(change, hit + window, -1)
        covered = np.cumsum(change)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.bounds])
        out = {c: table.column(c) for c in columns}
        out[text] = cut_words(texts, words, covered)
        return pa.table({**out, "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64())})
    return run


def cut_words(texts: pa.Array, words: Words, covered: np.ndarray) -> pa.Array:
    """Texts without the covered words; each cut reaches up to the next word or the text's end."""
    if not covered.any():
        return texts.cast(pa.string())
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    stop = np.append(words.start[1:], len(words.data))
    stop = np.minimum(stop, edges[1:][words.owner()])
    change = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(change, words.start[covered], 1)
    np.add.at(change, stop[covered], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    left = np.concatenate([[0], np.cumsum(keep)])[edges]
    data = words.data[keep]
    nulls = None
    if texts.null_count:
        nulls = pa.py_buffer(np.packbits(texts.is_valid().to_numpy(zero_copy_only=False),
                                         bitorder="little").tobytes())
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes()),
        nulls).cast(pa.string())

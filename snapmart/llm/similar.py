"""Group documents whose word shingles overlap, by T-occurrence search.

Two documents can only reach a Jaccard similarity of ``percent`` when they share
at least T of their shingles, T being that share of the larger set.  So in any
order of all shingles they share one of their first ``n - T + 1``.  Shingles are
ordered from rare to frequent, which leaves most documents without a candidate
and keeps passages found everywhere out of the candidate lists.

Each candidate list becomes a block around its least member.  Within a block,
DivideSkip answers the search: the short inverted lists of a document's
shingles are merged and counted, and documents that can still reach T are
probed for the frequent shingles by binary search.  Documents already known to
be connected are not compared again, so a block of near copies costs about one
comparison each.  Links are kept, pairs within a group are never listed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.packed import (
    binary, joined, range_bounds, short_keys, slice_documents, whole,
)
from snapmart.llm.words import ODD, Words, mix, split
from snapmart.operators.components import connected_components
from snapmart.session import work_root

BLOCK_ROWS = 1000
COPIES = 16
ASK = "_range int, _slice int, keys binary, counts binary"
REPLY = "_slice int, _range int, classes binary"
SETS = ("doc_id long, n_shingles long, node binary, lone boolean, shingles binary, "
        "rare array<long>")
LINKS = "src binary, dst binary, block binary"


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each document.

    Words are lower-cased in A-Z.  A document's set holds its distinct
    ``width``-word shingles, or its whole word sequence if it is shorter.  Two
    documents link when ``100 * intersection >= percent * union``; the component
    is the least id reachable by links.  Shingles are compared by 48-bit hashes.

    A NULL or wordless text has no shingles and links with nothing.  A row
    without an id gets a NULL component and links with nothing.  Rows that repeat an id
    are separate documents of that id.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = work_root(spark, "similar-documents")
    sliced = slice_documents(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                         F.col(text).alias("text")), "text")
    asked = sliced.docs.groupBy("_slice").applyInArrow(_count_shingles(width, sliced.count), ASK)
    told = asked.groupBy("_range").applyInArrow(_frequency_classes, REPLY)
    sets = sliced.docs.groupBy("_slice").cogroup(told.groupBy("_slice")).applyInArrow(
        _shingle_sets(width, percent, sliced.count), SETS)
    sets.write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    links = _links(sets, percent, f"{work}/links")
    copy = F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).alias("copy")
    return sets.select("doc_id", "n_shingles", "node", copy).join(
        _groups(sets, links), ["node", "copy"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, copy, component_id)`` of each set that several documents hold or that has links.

    Each row is there once for every ``copy``, so that the documents of a set
    held by a large part of the corpus are not all joined in one task.
    """
    held = sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count("doc_id").alias("n"))
    linked = links.select("src").union(links.select("dst")).distinct().toDF("node")
    grouped = (held.join(connected_components(linked, links), "node", "left")
               .where("n > 1 OR component IS NOT NULL")
               .select("node", "least", F.coalesce("component", "node").alias("component")))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return grouped.join(least, "component").select(
        "node", "component_id", F.explode(F.expr(f"sequence(0L, {COPIES - 1}L)")).alias("copy"))


def _links(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Links that connect all documents of a component, between classes of equal sets."""
    spark = sets.sparkSession
    # The hash of a set stands for all documents that hold it, so exact copies are searched once.
    posts = (sets.where(F.size("rare") > 0)
             .select("node", "lone", F.explode("rare").alias("shingle")).distinct())
    centre = (posts.groupBy("shingle").agg(F.min("node").alias("block"), F.count("node").alias("n"))
              .where("n > 1").drop("n"))
    member = posts.join(centre, "shingle").select("block", "node", "lone").distinct()
    parts = _parts(member, "parts")
    # A block too large for one task is dealt over parts; its centre goes to each of them.
    placed = member.join(parts, "block").withColumn("part", F.explode(
        F.when(F.col("node") == F.col("block"), F.sequence(F.lit(0), F.col("parts") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("node"), "parts").cast("int")))))
    shingles = sets.where(F.size("rare") > 0).groupBy("node").agg(
        F.any_value("shingles").alias("shingles"))
    rows = placed.join(shingles, "node").select(
        "block", "part", "node", "shingles", (F.col("parts") > 1).alias("ask"))
    rows.groupBy("block", "part").applyInArrow(_search(percent, False), LINKS).write.parquet(path)
    found = spark.read.parquet(path)
    # Members of a dealt block that did not reach its centre may match members of other parts.
    left = found.where("block IS NOT NULL").select("block", F.col("src").alias("node"))
    if not left.isEmpty():
        asking = left.join(sets.select("node", "lone").distinct(), "node")
        members = member.join(left.select("block").distinct(), "block", "left_semi")
        # Two lone sets never match, so these only meet the others.
        pairs = _crossed(asking.where("NOT lone"), members).withColumn("lone", F.lit(False)).union(
            _crossed(asking.where("lone"), members.where("NOT lone")).withColumn("lone", F.lit(True)))
        more = pairs.join(shingles, "node").groupBy("block", "lone", "asking", "part").applyInArrow(
            _search(percent, True), LINKS)
        more.write.mode("append").parquet(path)
        found = spark.read.parquet(path)
    return found.where("dst IS NOT NULL").select("src", "dst")


def _parts(rows: DataFrame, name: str) -> DataFrame:
    """Over how many parts the rows of each block are dealt."""
    return rows.groupBy("block").agg(F.ceil(F.count("node") / BLOCK_ROWS).cast("int").alias(name))


def _crossed(asking: DataFrame, members: DataFrame) -> DataFrame:
    """Groups in which each asking set of a block meets each member of it.

    Both sides are dealt over parts and each pair of parts is a group of its
    own, so no group grows with its block.
    """
    parts = _parts(asking, "askers").join(_parts(members, "parts"), "block")
    dealt = F.xxhash64("node")
    return asking.join(parts, "block").select(
        "block", F.pmod(dealt, "askers").cast("int").alias("asking"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node",
        F.lit(True).alias("ask")).union(members.join(parts, "block").select(
            "block", F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("asking"),
            F.pmod(dealt, "parts").cast("int").alias("part"), "node", F.lit(False).alias("ask")))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the text each belongs to."""
    hashes, owner, count = words.hashes(), words.owner(), np.diff(words.bounds)
    n = max(len(hashes) - width + 1, 0)
    name = np.zeros(n, np.uint64)
    for k in range(width if n else 0):
        name = name * ODD + hashes[k:n + k]
    inside = owner[:n] == owner[len(owner) - n:]
    name, text = mix(name[inside]), owner[:n][inside]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        start, whole_text = words.bounds[:-1][short], np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = count[short] > k
            whole_text[has] = whole_text[has] * ODD + hashes[start[has] + k]
        name = np.concatenate([name, mix(whole_text + count[short].astype(np.uint64))])
        text = np.concatenate([text, short])
    name >>= np.uint64(16)
    order = np.lexsort((name, text))
    name, text = name[order], text[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    return name[new], text[new]


def _count_shingles(width: int, ranges: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        name, _ = shingles(split(whole(table, "text"), lower=True), width)
        names, count = np.unique(name, return_counts=True)
        names = names << np.uint64(16)
        bounds, keys = range_bounds(names, ranges), short_keys(names, ranges)
        count = np.minimum(count, 255).astype(np.uint8)
        used = np.flatnonzero(np.diff(bounds))
        cut = [(bounds[r], bounds[r + 1]) for r in used]
        return pa.table({
            "_range": pa.array(used, pa.int32()),
            "_slice": pa.array([key[0].as_py()] * len(used), pa.int32()),
            "keys": binary([keys[a:b].tobytes() for a, b in cut]),
            "counts": binary([count[a:b].tobytes() for a, b in cut])})
    return run


def _frequency_classes(table: pa.Table) -> pa.Table:
    """How frequent each shingle is in the corpus, in eighths of a power of two."""
    keys, bounds = joined(whole(table, "keys"), "u4")
    counts, _ = joined(whole(table, "counts"), "u1")
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts)
    classes = np.minimum(8 * np.log2(total), 255).astype(np.uint8)[at]
    return pa.table({
        "_slice": table.column("_slice"), "_range": table.column("_range"),
        "classes": binary([classes[a:b].tobytes()
                           for a, b in zip(bounds[:-1], bounds[1:], strict=True)])})


def _shingle_sets(width: int, percent: int, ranges: int) -> Callable:
    def run(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        name, text = shingles(split(whole(table, "text"), lower=True), width)
        classes, _ = joined(whole(replies.sort_by("_range"), "classes"), "u1")
        frequency = classes[np.unique(name, return_inverse=True)[1]]
        size = np.bincount(text, minlength=table.num_rows)
        bounds = np.concatenate([[0], np.cumsum(size)])
        order = np.lexsort((name, frequency, text))
        place = np.arange(len(name)) - np.repeat(bounds[:-1], size)
        first = size - -(-percent * size // 100) + 1
        rare = order[place < np.repeat(first, size)]
        rare = rare[frequency[rare] > 0]
        ids = whole(table, "doc_id")
        valid = ids.is_valid().to_numpy(zero_copy_only=False)
        rare = rare[valid[text[rare]]]
        rare_bounds = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=len(size)))])
        packed = np.ascontiguousarray(name).view(np.uint8).reshape(-1, 8)[:, :6]
        one = np.add.reduceat(np.append(mix(name), np.uint64(0)), bounds[:-1]) if len(size) else name
        two = np.add.reduceat(np.append(mix(name + ODD), np.uint64(0)), bounds[:-1]) if len(size) else name
        has = valid & (size > 0)
        nodes = [one[i].tobytes() + two[i].tobytes() if has[i] else None for i in range(len(size))]
        searched = np.diff(rare_bounds) > 0
        # Shingles found nowhere else lie in the union with any other set, never in the common part.
        # With more than this share of them in both sets, no pair reaches ``percent``.
        alone = np.bincount(text[frequency == 0], minlength=len(size))
        lone = (100 + percent) * alone > (100 - percent) * size
        return pa.table({
            "doc_id": ids, "n_shingles": pa.array(size, pa.int64()), "node": binary(nodes),
            "lone": pa.array(lone),
            "shingles": binary([packed[bounds[i]:bounds[i + 1]].tobytes() if searched[i] else None
                                for i in range(len(size))]),
            "rare": pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()),
                                             pa.array(name[rare].astype(np.int64)))})
    return run


def unpack(column: pa.Array) -> list[np.ndarray]:
    """48-bit shingle hashes of each row, sorted."""
    sets = []
    for value in column:
        packed = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, 6)
        wide = np.zeros((len(packed), 8), np.uint8)
        wide[:, :6] = packed
        sets.append(wide.view("<u8").ravel())
    return sets


def _search(percent: int, answers_only: bool) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        nodes = whole(table, "node").to_pylist()
        ask = whole(table, "ask").to_numpy(zero_copy_only=False)
        block = table.column("block")[0].as_py()
        links, root = connect(unpack(whole(table, "shingles")), percent,
                              np.flatnonzero(ask) if answers_only else None)
        src, dst = [nodes[a] for a, _ in links], [nodes[b] for _, b in links]
        mark: list[bytes | None] = [None] * len(links)
        if ask[0] and not answers_only:
            centre = root[nodes.index(block)]
            apart = [n for n, r in zip(nodes, root, strict=True) if r != centre]
            src, dst = src + apart, dst + [None] * len(apart)
            mark += [block] * len(apart)
        return pa.table({"src": binary(src), "dst": binary(dst), "block": binary(mark)})
    return run


def connect(sets: list[np.ndarray], percent: int,
            queries: np.ndarray | None = None) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that join similar sets into components, and the component of each set.

    ``queries`` limits the search to these sets against all; by default every
    set is a query.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, lists = np.unique(np.concatenate(sets), return_inverse=True)
    postings = owner[np.argsort(lists, kind="stable")]
    length = np.bincount(lists)
    start = np.cumsum(length) - length
    begin = np.cumsum(size) - size
    group = np.arange(len(sets))

    links = []
    for x in (range(len(sets)) if queries is None else queries.tolist()):
        mine = lists[begin[x]:begin[x] + size[x]]
        reach = -(-percent * size[x] // 100)
        by_length = np.argsort(length[mine], kind="stable")
        # The longest lists are probed, fewer than T of them so that a match shows in the rest.
        # Merging by counting is cheap next to a probe, so only few lists are long ones.
        n_long = min(int(reach / (np.log2(length[mine].max()) + 1)), reach - 1) if len(sets) > 2 else 0
        short, long_ = np.split(mine[by_length], [size[x] - n_long])
        counts = length[short]
        at = np.repeat(start[short] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        seen = np.bincount(postings[at], minlength=len(sets))
        seen[x] = 0
        near = np.flatnonzero((seen >= reach - n_long) & (group != group[x]))
        common = seen[near]
        for k in long_.tolist() if len(near) else ():
            members = postings[start[k]:start[k] + length[k]]
            common += members[np.minimum(np.searchsorted(members, near), length[k] - 1)] == near
        for y in near[100 * common >= percent * (size[x] + size[near] - common)].tolist():
            if group[x] != group[y]:
                links.append((x, y))
                group[group == group[y]] = group[x]
    return links, group.tolist()

"""Find the openings that conversations share, as a tree of their turns.

Turns become fixed-width digests, so that a conversation is one byte string and
conversations with a common opening lie next to each other when sorted.  The
sorted conversations are cut into shards of even size.  Each shard numbers its
turns and puts its conversations into a ternary search tree, medians first, which
keeps the tree balanced.  A walk through it counts members, leaves and savings.

Only openings that go on across the edge of a shard occur in several shards.
All counts are sums in which a turn counts where it first occurs and a leaf where
it last does, so adding up the parts of those few nodes completes the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.session import work_root

SHARD_TURNS = 200_000
WIDTH = 16  # bytes of a turn's digest
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = np.iinfo(np.int64).max
ROOT = ""

PIECES = ("node_id string, parent_id string, depth int, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, shared boolean, parent_shared boolean")


def ordered_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation as an array of role and text.

    Turns are ordered by number, NULL first, then role, then text, repeated ones
    included.  A NULL role or text becomes empty.
    """
    turns = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("text"))
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(
        F.sort_array(F.collect_list(turns)).alias("turns")).select(
            "conv_id", F.transform("turns", lambda t: t.dropFields("turn")).alias("turns"))


def _node_id(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(ROOT), lambda above, d: F.md5(F.concat(above, d)))


def _shared_turns(path: Column, other: Column) -> Column:
    """How many turns two paths have in common; -1 if there is no other path."""
    most = (F.least(F.length(path), F.length(other)) / WIDTH).cast("int")
    lengths = F.when(most > 0, F.sequence(F.lit(1), most)).otherwise(F.array().cast("array<int>"))
    same = F.filter(lengths, lambda n: F.substring(path, F.lit(1), n * WIDTH) == F.substring(
        other, F.lit(1), n * WIDTH))
    return F.when(other.isNull(), -1).otherwise(F.size(same))


def prefix_tree(conversations: DataFrame, conv_id: str = "conv_id",
                turns: str = "turns") -> tuple[DataFrame, DataFrame]:
    """All openings of ``conversations``, and the node at which each of them ends.

    ``turns`` is an array of structs with ``role`` and ``text``.  A node stands for
    the conversations that begin with the same turns, its members; the root stands
    for all of them.  The first result has a row per node: ``node_id``, ``parent_id``,
    ``depth`` (number of turns), ``conv_id`` (the smallest member), ``parent_conv_id``
    (that of its parent), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included) and ``saved_tokens`` (the words of all
    turns in its subtree that needn't be computed again for further members).  The
    second has a row per conversation: ``conv_id``, ``node_id``.

    A conversation whose ``turns`` are NULL or empty ends at the root; a NULL turn,
    role or text counts as empty.  Rows with a NULL ``conv_id`` are members but never
    the smallest, unless there is no other.  Repeated rows are members of their own.
    An empty table gives no nodes.  Other columns are ignored.
    """
    spark = conversations.sparkSession
    work = work_root(spark, "prefix-tree")
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    said = F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType))
    digests = F.transform(said, lambda t: F.md5(F.concat(F.length(role(t)), F.lit(":"), role(t), text(t))))
    rows = conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"), digests.alias("digests"),
        F.transform(said, lambda t: F.regexp_count(text(t), F.lit(WORD))).alias("words"))
    rows.select("conv_id", _node_id(F.col("digests")).alias("node_id"),
                F.unhex(F.array_join("digests", "")).alias("path"), "words").write.parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")
    n_turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    (paths.repartitionByRange(int(n_turns // SHARD_TURNS) + 1, "path", "conv_id")
     .select("path", "conv_id", "words", F.spark_partition_id().alias("shard")).write.parquet(f"{work}/shards"))
    shards = spark.read.parquet(f"{work}/shards")
    # One row per shard.
    along = Window.orderBy("shard")
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", _shared_turns(F.col("first"), F.lag("last").over(along)).alias("before"),
        _shared_turns(F.col("last"), F.lead("first").over(along)).alias("after"))
    pieces = shards.join(F.broadcast(edges), "shard").groupBy("shard").applyInArrow(_grow, PIECES)
    pieces.write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    pieces.where("shared").groupBy("node_id", "parent_id", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts]).write.parquet(f"{work}/joined")
    joined = spark.read.parquet(f"{work}/joined")
    above = joined.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node_id", "parent_id", "depth", "conv_id", "parent_conv_id", *counts]
    inner = pieces.where(~F.col("shared"))
    nodes = (inner.where(~F.col("parent_shared")).select(columns)
             .unionByName(inner.where("parent_shared").drop("parent_conv_id").join(above, "parent_id", "left")
                          .select(columns))
             .unionByName(joined.join(above, "parent_id", "left").select(columns)))
    return nodes, paths.select("conv_id", "node_id")


class TernaryTree:
    """A search tree over number sequences: each node has smaller and greater siblings and children."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.child = [-1], [-1], [-1], [-1]

    def insert(self, codes: list[int]) -> list[int]:
        """Add a sequence; returns its nodes from the root on."""
        at, nodes = 0, [0]
        for code in codes:
            side, over, node = self.child, at, self.child[at]
            while node >= 0 and self.code[node] != code:
                side, over = (self.low if code < self.code[node] else self.high), node
                node = side[over]
            if node < 0:
                node = side[over] = len(self.code)
                for column, value in ((self.code, code), (self.low, -1), (self.high, -1), (self.child, -1)):
                    column.append(value)
            nodes.append(node)
            at = node
        return nodes

    def walk(self) -> Iterator[tuple[int, int]]:
        """Every node with its parent, parents first."""
        todo = [(0, -1)]
        while todo:
            node, parent = todo.pop()
            yield node, parent
            todo += [(n, p) for n, p in ((self.low[node], parent), (self.high[node], parent),
                                         (self.child[node], node)) if n >= 0]


def medians(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the median first, then those of both halves, and so on."""
    todo = [(0, count)]
    while todo:
        low, high = todo.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(low, middle), (middle + 1, high)]


def _grow(table: pa.Table) -> pa.Table:
    """The tree of one shard, with the parts of the nodes it shares with its neighbours."""
    table = table.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    paths, words = table.column("path").to_pylist(), table.column("words").to_pylist()
    ids = table.column("conv_id").fill_null(NO_ID).to_pylist()
    before, after = table.column("before")[0].as_py(), table.column("after")[0].as_py()
    starts = [n for n, path in enumerate(paths) if n == 0 or path != paths[n - 1]]
    turns = [[paths[n][at:at + WIDTH] for at in range(0, len(paths[n]), WIDTH)] for n in starts]
    digests = sorted({t for path in turns for t in path})
    codes = {digest: code for code, digest in enumerate(digests)}

    tree, length, ends = TernaryTree(), {0: 0}, {}
    for n in medians(len(starts)):
        nodes = tree.insert([codes[t] for t in turns[n]])
        length.update(zip(nodes[1:], words[starts[n]], strict=True))
        ends[nodes[-1]] = n
        if n == 0:
            known = set(nodes[:before + 1])
        if n == len(starts) - 1:
            goes_on = set(nodes[:after + 1])
    order = list(tree.walk())
    size = len(order)
    name, depth, parents = [ROOT] * size, [0] * size, [-1] * size
    members, smallest, children, leaves, saved = [0] * size, [NO_ID] * size, [0] * size, [0] * size, [0] * size
    for node, parent in order:
        if parent >= 0:
            parents[node], depth[node] = parent, depth[parent] + 1
            name[node] = hashlib.md5((name[parent] + digests[tree.code[node]].hex()).encode()).hexdigest()
        if node in ends:
            n = ends[node]
            upto = starts[n + 1] if n + 1 < len(starts) else len(paths)
            members[node], smallest[node] = upto - starts[n], ids[starts[n]]
    for node, parent in reversed(order):
        first = node not in known
        leaves[node] += tree.child[node] < 0 and node not in goes_on
        saved[node] += (members[node] - first) * length[node]
        if parent >= 0:
            members[parent] += members[node]
            smallest[parent] = min(smallest[parent], smallest[node])
            children[parent] += first
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    shared = known | goes_on
    conv = [None if i == NO_ID else i for i in smallest]
    return pa.table({
        "node_id": name, "parent_id": pa.array([name[p] if p >= 0 else None for p in parents], pa.string()),
        "depth": pa.array(depth, pa.int32()), "conv_id": pa.array(conv, pa.int64()),
        "parent_conv_id": pa.array([conv[p] if p >= 0 else None for p in parents], pa.int64()),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "shared": [n in shared for n in range(size)], "parent_shared": [p in shared for p in parents]})


def member_digests(ends: DataFrame) -> DataFrame:
    """``(node_id, ends_sha256)``: digest of the ids that end at a node, ascending and joined by commas.

    Ids are joined in ranges first; one task then hashes the ranges of a node in
    order, without ever holding all of them.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.where(F.col("conv_id").isNotNull()).groupBy(
        "node_id", F.floor(F.col("conv_id") / F.lit(1024)).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return ranges.repartition("node_id").sortWithinPartitions("node_id", "range").select("node_id", "ids").mapInArrow(
        _hash_ranges, "node_id string, ends_sha256 string")


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, None, []
    for batch in batches:
        for name, ids in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield _digests(done)
        done = []
    yield _digests([(node, digest.hexdigest())] if digest else [])


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.string()) for n in (0, 1)],
                                      ["node_id", "ends_sha256"])

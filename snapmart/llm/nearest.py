"""Exact nearest vectors by inner product, with a uniform threshold in three phases.

Vectors and queries are packed into blocks, and every block of queries meets
every block of vectors once.  A vector is a row of several lists, one for each
slice of its dimensions, and its score is the sum of its entries.  First each
pair of blocks reports the best totals among the vectors that lead a list; the
k-th best of all is a safe cutoff.  It goes back to all blocks, where a vector
can only reach it if one of its entries reaches an equal share of it.  Last,
the vectors left are scored exactly and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.packed import binary, whole

QUERY_ROWS = 512
VECTOR_ROWS = 4096
BLOCKS_IN_LANE = 64
LISTS = 4
NO_CUTOFF = np.iinfo(np.int64).min


def nearest(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024,
            vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors of each query.

    Components are turned into ``floor(scale * x)``; the score is the integer
    inner product, ties go to the smaller id.  ``is_query`` is an SQL condition
    that selects the queries among ``vectors``.

    Vectors that are NULL, empty, or hold NULL or non-finite components take no
    part, nor do rows without an id; vectors are compared with those of the same
    length.  A vector that is there twice is found twice; rows with the query's
    own id are never found, and a query id that is there twice is answered once.
    """
    x = F.transform(F.col(embedding).cast("array<double>"), lambda v: F.floor(v * scale).cast("double"))
    sound = F.forall(embedding, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & sound)
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.expr(is_query).alias("_ask"),
                       x.alias("x")).withColumn("width", F.size("x"))
    ask = rows.where("_ask").groupBy("vec_id").agg(F.min("x").alias("x")).withColumn("width", F.size("x"))
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("_ask")).first()
    groups = n_queries // QUERY_ROWS + 1
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(4 * spread, n_rows // (VECTOR_ROWS * BLOCKS_IN_LANE) + 1)
    blocks = rows.select("vec_id", "width", "x").mapInArrow(_pack_blocks, "width int, ids binary, x binary")
    blocks = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))

    def search(asked: DataFrame, resolve: bool) -> DataFrame:
        """Send every group of queries to all lanes of blocks; the blocks, which are far larger, stay single."""
        asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
        packed = asked.groupBy("part", "width").applyInArrow(
            _pack_group, "part int, width int, q_ids binary, q binary" + ", cutoff binary" * resolve)
        packed = packed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        # Sizes aren't known before the run, so nothing here may be gathered for a broadcast.
        pairs = blocks.join(packed.hint("merge"), ["lane", "width"]).drop("lane", "part")
        return pairs.mapInArrow(_score(k, resolve), "query_id long, vec_id long, score long")

    cutoff = _best(search(ask, False), k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score")
    found = search(ask.join(cutoff.hint("merge"), "vec_id", "left"), True)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.astype(np.float64)).reshape(-1, width)


def _pack_group(table: pa.Table) -> pa.Table:
    width = table.column("width")[0].as_py()
    out = {"part": table.column("part")[:1], "width": table.column("width")[:1],
           "q_ids": binary([whole(table, "vec_id").to_numpy().tobytes()]),
           "q": binary([_matrix(whole(table, "x"), width).tobytes()])}
    if "score" in table.column_names:
        limit = whole(table, "score").fill_null(NO_CUTOFF).to_numpy(zero_copy_only=False)
        out["cutoff"] = binary([limit.tobytes()])
    return pa.table(out)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            same = batch.filter(pa.array(widths == width))
            for at in range(0, same.num_rows, VECTOR_ROWS):
                part = same.slice(at, VECTOR_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width], pa.int32()), binary([part.column("vec_id").to_numpy().tobytes()]),
                     binary([_matrix(part.column("x"), width).tobytes()])], ["width", "ids", "x"])


def _score(k: int, resolve: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _score_blocks(batch.slice(row, 1), k, resolve)
    return run


def _score_blocks(row: pa.RecordBatch, k: int, resolve: bool) -> pa.RecordBatch:
    def read(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(row.column(name)[0].as_buffer(), dtype)

    width = row.column("width")[0].as_py()
    ids, query_ids = read("ids", "i8"), read("q_ids", "i8")
    x, q = read("x", "f8").reshape(-1, width), read("q", "f8").reshape(-1, width)
    # Sums of integers below 2**53 are exact in doubles; larger ones are scored as integers.
    if np.abs(x).max() * np.abs(q).max() * width >= 2.0 ** 53:
        x, q = x.astype(np.int64), q.astype(np.int64)
    cuts = np.linspace(0, width, min(LISTS, width) + 1).astype(int)
    lists = [q[:, a:b] @ x[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    limit = read("cutoff", "i8") if resolve else None
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for n, query in enumerate(query_ids):
        entries = [scores[n] for scores in lists]
        if limit is None:
            lead = min(k + 1, len(ids))
            seen = np.unique(np.concatenate([np.argpartition(-e, lead - 1)[:lead] for e in entries]))
        elif limit[n] == NO_CUTOFF:
            seen = np.arange(len(ids))
        else:
            share = limit[n] / len(entries)
            seen = np.flatnonzero(np.any([e >= share for e in entries], axis=0))
        seen = seen[ids[seen] != query]
        total = sum(e[seen] for e in entries).astype(np.int64)
        if limit is not None:
            seen, total = seen[total >= limit[n]], total[total >= limit[n]]
        best = np.lexsort((ids[seen], -total))[:k]
        out.append((np.full(len(best), query), ids[seen[best]], total[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["query_id", "vec_id", "score"])

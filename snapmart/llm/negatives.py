"""Mine hard negatives by a vertical scan that drops rows as soon as bounds allow.

Vectors are stored by dimension, in blocks, and every group of anchors meets
every block once.  An anchor reads the dimensions in descending order of its own
magnitudes.  The least and greatest value of each unread dimension bound what a
row's score can still gain or lose, so rows that can't reach the best ones, or
can't end within a wanted range of scores, are dropped from the candidates; only
the rest is read on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.packed import binary, whole
from snapmart.session import work_root

GROUP_ROWS = 512
BLOCKS_IN_LANE = 64
STEP = 8  # dimensions read between two looks at the bounds


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256, vec_id: str = "vec_id",
                   embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are turned into ``floor(scale * x)``; the score of two vectors is
    their integer inner product, ties go to the smaller id.  An anchor, a row for
    which the SQL condition ``is_anchor`` holds, has as positives the best
    ``positives`` other rows of its label.  Its negatives for one of them are the
    best ``negatives`` rows of other labels that score at least ``low_percent`` and
    at most ``high_percent`` of that positive's score.

    Rows without id or label, and vectors that are NULL, empty, or hold NULL or
    non-finite components take no part.  Vectors are compared with those of the
    same length.  A row that is there twice is found twice; rows with the
    anchor's own id are never found, and of anchors that share an id one counts.
    A positive without any such negative has no row.  Other columns are ignored.
    """
    x = F.transform(F.col(embedding).cast("array<double>"), lambda v: F.floor(v * scale))
    sound = F.forall(embedding, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (F.size(embedding) > 0) & sound)
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                       F.expr(is_anchor).alias("_anchor"), x.alias("x")).withColumn("width", F.size("x"))
    anchors = rows.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "x", "width")).alias("a"))
    anchors = anchors.select("vec_id", "a.*")
    shuffled = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch = int(vectors.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("_anchor")).first()
    lanes = max(shuffled, n_rows // (max(batch, 1) * BLOCKS_IN_LANE) + 1)
    groups = n_anchors // GROUP_ROWS + 1
    blocks = rows.select("vec_id", "label", "x", "width").mapInArrow(
        _store_by_dimension, BLOCKS)
    blocks = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))

    def search(asked: DataFrame, scan: Callable, schema: str) -> DataFrame:
        """Let every group of anchors, sent to all lanes of blocks, meet every block."""
        asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
        packed = asked.groupBy("part", "width").applyInArrow(_pack_anchors, ANCHORS)
        packed = packed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        return blocks.join(packed.hint("merge"), ["lane", "width"]).drop("lane").mapInArrow(scan, schema)

    near = search(anchors.withColumn("scores", F.array().cast("array<bigint>")), _scan(_nearest, positives),
                  "anchor_id long, score long, vec_id long, found long")
    near = _best(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("found").alias("positive_score"))
    # Used twice below, so written once.
    path = f"{work_root(vectors.sparkSession, 'hard-negatives')}/positives"
    near.write.parquet(path)
    near = vectors.sparkSession.read.parquet(path)
    # Positives of equal score want the same negatives, which are looked for once.  What was written
    # is small on disk only, so it is joined by sorting and never gathered for a broadcast.
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    far = search(anchors.join(scores.hint("merge"), "vec_id"), _scan(_in_ranges(low_percent, high_percent), negatives),
                 "anchor_id long, score long, vec_id long, found long")
    far = _best(far, ["anchor_id", "score"], negatives).select(
        "anchor_id", F.col("score").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("found").alias("negative_score"))
    return near.join(far.hint("merge"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("found"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


ANCHORS = ("part int, width int, a_ids binary, a_labels array<string>, a_x binary, "
           "scores array<array<bigint>>")
BLOCKS = "width int, ids binary, labels array<string>, edges binary, x binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _store_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each batch and width: rows in order of their labels, values by dimension."""
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            rows = batch.filter(pa.array(widths == width))
            names, code = np.unique(rows.column("label").to_numpy(zero_copy_only=False).astype(str),
                                    return_inverse=True)
            order = np.argsort(code, kind="stable")
            edges = np.searchsorted(code[order], np.arange(len(names) + 1))
            x = np.ascontiguousarray(_matrix(rows.column("x"), width)[order].T)
            ids = rows.column("vec_id").to_numpy()[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), binary([ids.tobytes()]),
                 pa.array([names.tolist()], pa.list_(pa.string())), binary([edges.astype("i8").tobytes()]),
                 binary([x.tobytes()])], ["width", "ids", "labels", "edges", "x"])


def _pack_anchors(table: pa.Table) -> pa.Table:
    width = table.column("width")[0].as_py()
    return pa.table({
        "part": table.column("part")[:1], "width": table.column("width")[:1],
        "a_ids": binary([whole(table, "vec_id").to_numpy().tobytes()]),
        "a_labels": pa.array([table.column("label").to_pylist()], pa.list_(pa.string())),
        "a_x": binary([_matrix(whole(table, "x"), width).tobytes()]),
        "scores": pa.array([table.column("scores").to_pylist()], pa.list_(pa.list_(pa.int64())))})


@dataclass
class Bounds:
    """Scores so far of the rows still in the running, and what unread dimensions can add."""

    so_far: np.ndarray
    least: float
    most: float


def _scan(choose: Callable, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _scan_block(batch.slice(row, 1), choose, k)
    return run


def _exact_type(x: np.ndarray, a: np.ndarray) -> type:
    """The fastest type in which all scores, and all sums on the way to them, are exact."""
    most = float((np.abs(x).max(axis=1) * np.abs(a).max(axis=0).astype(float)).sum())
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def _scan_block(row: pa.RecordBatch, choose: Callable, k: int) -> pa.RecordBatch:
    def read(name: str) -> np.ndarray:
        return np.frombuffer(row.column(name)[0].as_buffer(), "i8")

    width = row.column("width")[0].as_py()
    ids, edges = read("ids"), read("edges")
    x, anchors = read("x").reshape(width, -1), read("a_x").reshape(-1, width)
    kind = _exact_type(x, anchors)
    x, anchors = x.astype(kind), anchors.astype(kind)
    low, high = x.min(axis=1), x.max(axis=1)
    labels = {name: n for n, name in enumerate(row.column("labels")[0].as_py())}
    every = np.arange(len(ids))
    out: list[tuple] = []
    for anchor, a, label, scores in zip(read("a_ids"), anchors, row.column("a_labels")[0].as_py(),
                                        row.column("scores")[0].as_py(), strict=True):
        begin, end = edges[labels[label]:labels[label] + 2] if label in labels else (0, 0)
        same, other = every[begin:end], np.concatenate([every[:begin], every[end:]])
        rows, keep, report = choose(same, other, scores, k)
        rows = rows[ids[rows] != anchor]
        order = np.argsort(-np.abs(a), kind="stable")
        ends = np.stack([a * low, a * high])[:, order]
        least, most = (np.append(e[::-1].cumsum()[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        so_far = np.zeros(len(rows), kind)
        for at in range(0, width, STEP):
            read_now = order[at:at + STEP]
            so_far += a[read_now] @ x[np.ix_(read_now, rows)]
            upto = min(at + STEP, width)
            kept = keep(Bounds(so_far, least[upto], most[upto]))
            if not kept.all():
                rows, so_far = rows[kept], so_far[kept]
            if not len(rows):
                break
        for score, found in report(so_far):
            best = found[np.lexsort((ids[rows[found]], -so_far[found]))[:k]]
            out.append((np.full(len(best), anchor), np.full(len(best), score), ids[rows[best]], so_far[best]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 4
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "score", "vec_id", "found"])


def _nearest(same: np.ndarray, other: np.ndarray, scores: list[int], k: int) -> tuple:
    """Look for the ``k`` best rows of the anchor's label."""
    def keep(b: Bounds) -> np.ndarray:
        if len(b.so_far) <= k:
            return np.ones(len(b.so_far), bool)
        sure = np.partition(b.so_far, -k)[-k] + b.least  # k rows end at this score or above
        return b.so_far + b.most >= sure
    return same, keep, lambda so_far: [(0, np.arange(len(so_far)))]


def _in_ranges(low_percent: int, high_percent: int) -> Callable:
    """Look for the best rows of other labels within a share of each of the anchor's scores."""
    def choose(same: np.ndarray, other: np.ndarray, scores: list[int], k: int) -> tuple:
        ranges = [(s, -(-low_percent * s // 100), high_percent * s // 100) for s in scores]

        def keep(b: Bounds) -> np.ndarray:
            worst, best = b.so_far + b.least, b.so_far + b.most
            kept = np.zeros(len(worst), bool)
            for _, low, high in ranges:
                sure = worst[(worst >= low) & (best <= high)]
                if len(sure) >= k:  # k rows end within the range, at this score or above
                    low = np.partition(sure, -k)[-k]
                kept |= (best >= low) & (worst <= high)
            return kept

        def report(so_far: np.ndarray) -> list[tuple[int, np.ndarray]]:
            return [(s, np.flatnonzero((so_far >= low) & (so_far <= high))) for s, low, high in ranges]
        return other, keep, report
    return choose

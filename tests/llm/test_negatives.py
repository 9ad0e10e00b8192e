"""Hard negatives against a comparison of all vectors, on made-up rows."""

import math

import numpy as np
import pytest
from snapmart.llm import negatives
from snapmart.llm.negatives import hard_negatives

from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label string"


def _rows():
    """Made-up vectors around a few centres, with repeated, tied, missing and broken ones."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 24))
    rows = []
    for n in range(600):
        near = centres[n % 4] + rng.normal(size=24) * 0.8
        rows.append((n, [float(np.float32(v)) for v in near / 6], "abcd"[(n if n % 5 else n + 1) % 4]))
    rows += [(n + 600, rows[n][1], rows[n][2]) for n in range(0, 60, 7)]
    rows += [rows[10], rows[11], (None, rows[0][1], "a"), (700, rows[0][1], None), (710, None, "a"), (720, [], "a"),
             (730, [None] + rows[0][1][1:], "a"), (740, [math.nan] + rows[0][1][1:], "a"),
             (750, [math.inf] + rows[0][1][1:], "b"), (760, [0.5, 0.25], "a"), (770, [0.5, 0.5], "b"),
             (780, [0.25, 0.25], "a"), (790, [0.0] * 24, "c"), (800, [0.25, 0.125], "b")]
    return rows


def _expected(rows, ask, n_pos, n_neg, low, high, scale):
    sound = [(i, [math.floor(scale * v) for v in x], label) for i, x, label in rows
             if i is not None and label is not None and x and all(v is not None and math.isfinite(v) for v in x)]
    out = []
    for anchor, x, label in {r[0]: r for r in sound if r[0] % ask == 0}.values():
        others = [(-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in sound
                  if i != anchor and len(y) == len(x)]
        others.sort()
        for s, i, _ in [o for o in others if o[2] == label][:n_pos]:
            fit = [o for o in others if o[2] != label and -low * s <= -100 * o[0] <= -high * s][:n_neg]
            out += [(anchor, i, n + 1, o[1], -s, -o[0]) for n, o in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize(("n_pos", "n_neg", "low", "high", "scale"), [(5, 3, 50, 95, 256), (1, 1, 0, 100, 8),
                                                                      (12, 40, 70, 90, 2 ** 20),
                                                                      (3, 2, 50, 95, 2 ** 27)])
def test_negatives_equal_brute_force(spark, monkeypatch, n_pos, n_neg, low, high, scale):
    monkeypatch.setattr(negatives, "GROUP_ROWS", 20)
    rows = _rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4).select(
        "*", *[F.lit("other").alias(n) for n in ("x", "width", "_anchor", "lane", "part", "ids", "score", "found")])
    got = hard_negatives(frame, "vec_id % 10 = 0", n_pos, n_neg, low, high, scale)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, 10, n_pos, n_neg, low, high, scale)


def test_no_negatives_without_anchors_or_rows(spark):
    frame = spark.createDataFrame(_rows(), SCHEMA)
    assert hard_negatives(frame, "vec_id < 0").count() == 0
    assert hard_negatives(frame.limit(0), "vec_id % 10 = 0").count() == 0


def test_negatives_are_found_without_a_broadcast(spark):
    plan = hard_negatives(spark.createDataFrame(_rows(), SCHEMA), "vec_id % 10 = 0")._jdf.queryExecution()
    assert "Broadcast" not in plan.executedPlan().toString()

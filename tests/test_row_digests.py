"""Reports that compare whole rows do so by digests, so that texts stay out of their shuffles."""

import pytest

from snapmart.operators.snapshots import row_digest


def test_digests_tell_missing_from_empty_texts(spark):
    rows = spark.createDataFrame([("a", None), ("a", ""), (None, "a"), ("a" * 999, "a")], "x string, y string")
    found = [bytes(r[0]) for r in rows.select(row_digest(["x", "y"])).collect()]
    assert len(set(found)) == 4 and {len(d) for d in found} == {32}

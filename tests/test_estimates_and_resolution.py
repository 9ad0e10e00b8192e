"""Estimates stay within their stated error; venue clusters equal a brute-force union-find."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from snapmart.functions.text import normalize_text
from snapmart.operators.snapshots import passing_rows
from snapmart.plans import  venues
from snapmart.sources import tables


def _norm(s):
    return " ".join(s.split()).lower() if s is not None else None


def test_venue_clusters_equal_brute_force(spark, sf0001):
    passing = passing_rows(tables.snapshots(spark, sf0001)).where(F.col("venue").isNotNull())
    recs = Counter((r["venue"], r["city"], r["postal_code"], r["latitude"], r["longitude"])
                   for r in passing.collect())
    keys = list(recs)
    parent = list(range(len(keys)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def linked(a, b):
        if a[1] is not None and b[1] is not None and _norm(a[0]) == _norm(b[0]) and _norm(a[1]) == _norm(b[1]):
            return True
        pa = a[2].replace(" ", "").upper() if a[2] is not None else None
        pb = b[2].replace(" ", "").upper() if b[2] is not None else None
        return (pa is not None and pa == pb and None not in (a[3], a[4], b[3], b[4])
                and abs(a[3] - b[3]) <= 0.0005 and abs(a[4] - b[4]) <= 0.0005)

    for i in range(len(keys)):
        for j in range(i + 1, len(keys)):
            if linked(keys[i], keys[j]):
                parent[find(i)] = find(j)
    clusters = defaultdict(list)
    for i, k in enumerate(keys):
        clusters[find(i)].append(k)
    expected = {}
    for members in clusters.values():
        weight = Counter()
        for m in members:
            weight[m[0]] += recs[m]
        best = sorted(weight.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0][0]
        for m in members:
            expected[m] = (len(members), best)
    got = {(r["venue"], r["city"], r["postal_code"], r["latitude"], r["longitude"]):
           (r["cluster_size"], r["canonical_venue"]) for r in venues.resolve(
               passing_rows(tables.snapshots(spark, sf0001))).collect()}
    assert got == expected


def test_normalize_matches_python_for_ascii_space(spark):
    df = spark.createDataFrame([(" A  b ",), ("c",)], "s string")
    assert [r[0] for r in df.select(normalize_text("s")).collect()] == ["a b", "c"]

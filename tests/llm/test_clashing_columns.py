"""Operators keep extra columns whose names they use inside."""

import pytest
from snapmart.llm.mixing import mix_sources
from snapmart.llm.repeats import remove_repeats
from snapmart.llm.toxicity import score_toxicity
from snapmart.llm.url_filter import judge_addresses

from pyspark.sql import functions as F

NAMES = ["whole", "rest", "row", "_order", "_bucket", "_0", "_before", "_so_far", "n", "held", "rank", "digest",
         "full", "short", "suffix", "_id", "_doc", "_toxic", "_key", "_slice", "_range", "keys"]


def _operators(spark):
    labels = spark.createDataFrame([(n, n % 2) for n in range(20)], "doc_id long, toxic int")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    return {"mixing": lambda d: mix_sources(d, ["lang"], "size(split(text, ' '))", max_epochs=2, budget_share=1.5),
            "toxicity": lambda d: score_toxicity(d, labels), "addresses": lambda d: judge_addresses(d, rules),
            "repeats": remove_repeats}


@pytest.mark.parametrize("name", ["mixing", "toxicity", "addresses", "repeats"])
def test_extra_columns_change_nothing(spark, name):
    # Documents made up for the test; every second one holds words that count as toxic here.
    rows = [(n, "vile nasty awful " * 3 + f"w{n}" if n % 2 else f"kind words and more {n}", "ab"[n % 3 == 0],
             f"http://example.{'org' if n % 2 else 'com'}/{n}") for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, url string")
    extra = [F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")).alias(c) for c in NAMES]
    run = _operators(spark)[name]
    plain, got = run(docs), run(docs.select("*", *extra))
    assert set(got.columns) == {*plain.columns, *NAMES}
    kept = got.collect()
    assert all(r[c] == f"{c} {r['doc_id']}" for r in kept for c in NAMES)
    if name == "mixing":  # which documents are taken depends on all columns
        assert {r["lang"] for r in kept} == {"a", "b"}
    else:
        assert got.select(plain.columns).exceptAll(plain).count() == 0

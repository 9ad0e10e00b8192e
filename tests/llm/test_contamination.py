"""Benchmark passages in documents, against a comparison of all word sequences."""

import re

import numpy as np
import pytest
from snapmart.llm.contamination import covered_words, find_passages, split_words

from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _split(text):
    return LETTERS.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _rows():
    """Made-up documents and items that share passages, short items and repetitions."""
    rng = np.random.default_rng(3)

    def prose(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 500, n))
    long, other = prose(60), prose(12)
    items = [(1, long), (2, other + " " + " ".join(long.split()[20:40])), (3, "Über-Straße ÉCOLE"), (4, "solo"),
             (5, "na " * 30), (6, None), (7, " ... "), (None, prose(15)), (8, long), (1, "second text of item one"),
             (9, "one two three four five six seven eight nine")]
    nameless = items[7][1]
    docs = [(1, prose(40) + " " + long + "\n" + prose(9)), (2, " ".join(long.split()[:9])),
            (3, ", ".join(long.upper().split()[5:15])), (4, "die über straße École"), (5, "die über straße ÉCOLE"),
            (6, "So solo, SOLO"), (7, "na " * 9), (8, "na " * 300), (9, None), (10, ""), (11, "?!"),
            (None, other), (12, nameless), (13, "x " + "one two three four five six seven eight nine " * 2),
            (14, prose(3000) + " " + long + " " + long), (1, other), (15, "second text of item one"), (2, None)]
    return docs, items


def _expected(docs, items, span):
    windows = {}
    for item, text in items:
        words = _split(text)
        n = min(span, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[at:at + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = _split(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(words[at:at + n])]
        out.append((doc, len(words), len(hit), tuple(sorted(found - {None}))))
    return sorted(out, key=str)


def _found(frame):
    rows = frame.select("doc_id", "n_words", covered_words(F.col("passages")), "items").collect()
    return sorted(((a, b, c, tuple(d)) for a, b, c, d in rows), key=str)


@pytest.mark.parametrize("span", [1, 2, 3, 10, 13])
def test_passages_equal_brute_force(spark, span):
    docs, items = _rows()
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string"), span)
    assert _found(got) == _expected(docs, items, span)


def test_passages_with_other_columns_and_repeated_rows(spark):
    docs, items = _rows()
    names = ["run", "span", "start", "around", "known", "head", "tail", "items", "hashes", "chosen", "_text",
             "passages", "n_words", "p", "c", "_r10", "_c10"]
    extra = [F.lit("other").alias(n) for n in names]
    rows = spark.createDataFrame([*docs, docs[0], docs[0]], "doc_id long, text string").select("*", *extra)
    bench = spark.createDataFrame(items, "item_id long, text string").select("*", F.lit(0).alias("doc_id"), *extra)
    assert _found(find_passages(rows, bench)) == _expected(docs, items, 10)


def test_passages_of_empty_tables(spark):
    docs, items = _rows()
    full = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert find_passages(full.limit(0), bench).count() == 0
    assert _found(find_passages(full, bench.limit(0))) == _expected(docs, [], 10)


def test_only_ascii_letters_are_lower_cased(spark):
    text = "ÀÉ Straße, ΑΣ İI x_y 3.5"
    assert spark.range(1).select(split_words(F.lit(text))).first()[0] == _split(text)

"""Judge text quality by counts over words, lines and repeats, and by learned rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.decision_list import first_match, learn_rules
from snapmart.session import work_root

WHITE_SPACE = " \t\n\x0b\f\r"
SPLIT = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
# Shares that the learned rules compare with thresholds.
RATES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "distinct_share": "n_distinct_words / n_words",
    "repeat_share": "n_repeat_words / n_words",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeat_words(words: Column) -> Column:
    """How many words lie in a ``WINDOW``-word sequence that the text holds twice or more.

    The windows of a text are sorted by hash, so equal ones become neighbours.
    """
    named = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.struct(
        F.xxhash64(F.slice(words, i, WINDOW)).alias("name"), i.alias("at")))

    def repeated(sorted_windows: Column) -> Column:
        def same(i: Column, other: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, i)["name"] == F.get(sorted_windows, other)["name"],
                              F.lit(False))
        return F.transform(F.filter(sorted_windows, lambda w, i: same(i, i - 1) | same(i, i + 1)),
                           lambda w: w["at"])

    # Windows that overlap count their common words once.
    covered = F.aggregate(
        F.sort_array(let(F.sort_array(named), repeated)),
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda seen, at: F.struct(
            (at + WINDOW).alias("upto"),
            (seen["n"] + F.least(F.lit(WINDOW), at + WINDOW - seen["upto"])).alias("n")),
        lambda seen: seen["n"])
    return F.when(F.size(words) >= WINDOW, covered).otherwise(0)


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and what a text's words, lines and characters count up to; NULL counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))

    def removed(characters: str) -> Column:
        return F.length(body) - F.length(F.translate(body, characters, ""))

    words = F.filter(F.split(body, SPLIT), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    counts = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct_words"),
        repeat_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col(doc_id).alias("doc_id"), counts.alias("w"),
        F.length(F.translate(body, WHITE_SPACE, "")).alias("word_chars"),
        removed(SYMBOLS).alias("n_symbols"), removed("!?").alias("n_marks"),
        removed(CAPITALS).alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")).select(
            "doc_id", *[F.col(c).cast("long").alias(c) for c in (
                "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                "n_marks", "n_capitals", "w.n_distinct_words")]).toDF(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_marks", "n_capitals", "n_distinct_words")


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 10,
                  max_repeat_percent: int = 20) -> DataFrame:
    """The counts of each document, ``base_failed``, ``rule`` and ``kept``.

    A document fails the base test when it has fewer than ``min_words`` words or
    more than ``max_repeat_percent`` of its words lie in repeated windows.  The
    others are dropped by the first learned rule that fits; ``rule`` is its
    text.  Rules are learned from ``labels(doc_id, quality)``, 0 meaning bad, on
    documents that pass the base test; without such labels nothing more is dropped.

    A NULL text counts as empty.  Rows that repeat an id are judged one by one.
    """
    spark = docs.sparkSession
    path = f"{work_root(spark, 'text-quality')}/counts"
    text_counts(docs).write.parquet(path)
    counts = spark.read.parquet(path)
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    counts = counts.withColumn("base_failed", (F.col("n_words") < min_words) | repeats)
    rates = counts.withColumns({name: F.try_divide(*[F.col(c) for c in rate.split(" / ")])
                                for name, rate in RATES.items()})
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad"))
    learned = learn_rules(rates.where("NOT base_failed").join(marked, "doc_id"), list(RATES),
                          "bad", "doc_id")
    rule = F.when(~F.col("base_failed"), first_match(learned))
    return rates.withColumn("rule", rule).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*RATES)

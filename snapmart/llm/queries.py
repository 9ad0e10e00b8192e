"""Corpus queries: each applies one operator to a whole table below ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.contamination import covered_words, find_passages
from snapmart.llm.language_model import score_documents
from snapmart.llm.mixing import mix_sources
from snapmart.llm.nearest import nearest
from snapmart.llm.packing import pack_documents
from snapmart.llm.quality import judge_quality
from snapmart.llm.repeats import remove_repeats
from snapmart.llm.similar import similar_documents
from snapmart.llm.toxicity import score_toxicity
from snapmart.llm.url_filter import judge_addresses
from snapmart.sources.tables import read_table

WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"
# Which addresses a crawl takes in: host, start of the path, verdict.
ADDRESS_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once repeated 13-word passages are cut, as a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return similar_documents(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")


def address_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether a crawl may use each page, by the rules for its address."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_addresses(pages, rules).drop("url")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which piece of which document lies where in the packed training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, root, "documents"), ranks,
                            specials={"<|endoftext|>": 50256})
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts that describe each document's text, and whether it is good enough to keep."""
    found = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "rule")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a word-count model and under a recurrent one."""
    learn = "doc_id IS NULL OR crc32(CAST(doc_id AS STRING)) % 7 != 2"
    return score_documents(read_table(spark, root, "documents"), learn)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out to test the scores."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = read_table(spark, root, "labels").where(fold != 2)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def balanced_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen so that layouts, languages and sources reach their weights, up to twice each."""
    layout = F.when(F.col("text").contains(" | "), "table").otherwise("prose")
    docs = read_table(spark, root, "documents").withColumn("domain", layout)
    chosen = mix_sources(docs, ["domain", "lang", "source"], "size(split(text, ' '))", max_epochs=2,
                         weights={"domain": {"prose": 9.0}, "lang": {"en": 2.0}})
    return chosen.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", covered_words(F.col("passages")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))

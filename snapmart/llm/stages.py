"""Stages of the corpus pipeline: documents in, documents out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.mixing import mix_sources
from snapmart.llm.packing import pack_documents
from snapmart.llm.repeats import remove_repeats
from snapmart.llm.similar import similar_documents
from snapmart.llm.toxicity import score_toxicity
from snapmart.sources.tables import read_table

WORDS = "size(split(text, ' '))"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the labels below ``root`` teach to be toxic."""
    scored = score_toxicity(docs, read_table(spark, root, "labels"))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates.

    Rows without an id stay, as nothing can be said about them.
    """
    groups = similar_documents(docs)
    spare = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document already holds; every document stays."""
    return remove_repeats(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat small languages, and small sources within them, until they come near to equal weights.

    Every document stays.  The result has twice the words of ``docs``, as far as
    four readings of the small ones give them.
    """
    return mix_sources(docs, ["lang", "source"], WORDS, budget_share=2.0, min_epochs=1,
                       max_epochs=4).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks, specials={"<|endoftext|>": 50256})

"""Score documents by how well a recurrent language model predicts them.

Words fall into classes: each of the most frequent words is a class of its own,
all others are grouped by how they end.  A recurrent model
(:mod:`snapmart.llm.gru`) predicts the class and then the word within it.  Its
vocabulary grows with the square root of the corpus.  Rarer words share one
place in their class, and divide its probability by their corpus counts.  These
counts are exchanged in packed form between slices of the corpus, so the rare
words are never held in one place.

The model starts on a bounded sample of documents, then every partition of the
corpus trains it further on all its documents and the results are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm import gru
from snapmart.llm.packed import binary, joined, range_bounds, slice_documents, whole
from snapmart.llm.words import Words, slices, split
from snapmart.session import work_root

SINGLES = gru.GROUPED - 1
LEAST_WORDS = 2048
LEAST_GROUPS = 64
ASK = "_range int, _slice int, keys binary, counts binary"
REPLY = "_slice int, _range int, counts binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
SHARE = np.log10(np.e)
PART = 1 << 14  # weights that are averaged together


@dataclass(frozen=True)
class Vocabulary:
    """The words that the model knows, and counts of all learned words.

    ``keys`` order words by their ending, then by hash; each group of the model
    takes as many neighbours of that order as the others, and the rare words
    that lie between them.
    """

    singles: np.ndarray  # sorted hashes; class of the n-th is n + 1
    keys: np.ndarray
    groups: int
    tokens: int
    words: int
    ends: int

    @property
    def held(self) -> int:
        """Known words of a group; the place after them is for its rare words."""
        return max(-(-len(self.keys) // self.groups), 1)

    def places(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The model's token for each word."""
        held, key = self.held, _key(hashes, endings)
        at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
        known = self.keys[at] == key if len(self.keys) else np.zeros(len(key), bool)
        found = (gru.GROUPED + at // held) * (held + 1) + np.where(known, at % held, held)
        if len(self.singles):
            at = np.minimum(np.searchsorted(self.singles, hashes), len(self.singles) - 1)
            found = np.where(self.singles[at] == hashes, (at + 1) * (held + 1), found)
        return found

    def rare(self, tokens: np.ndarray) -> np.ndarray:
        """Which tokens stand for all rare words of a group."""
        return (tokens >= gru.GROUPED * (self.held + 1)) & (tokens % (self.held + 1) == self.held)


def _key(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return (endings.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))


def score_documents(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text",
                    sample_documents: int = 2000) -> DataFrame:
    """Log10 probabilities of each document under a unigram and under the recurrent model.

    ``learn`` is an SQL condition that selects the documents to learn from.
    Tokens are lower-cased words (A-Z) and one end token per document.
    ``base_score`` gives each token the share ``(count + 1) / (tokens + words + 1)``
    of the learned ones.  Words are told apart by 64-bit hashes.

    A NULL or empty text is the end token alone; a document for which ``learn``
    is NULL is not learned from.  Rows that repeat an id are scored one by one.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    learned = rows.where("learn").select("doc_id", "text")
    path = f"{work_root(spark, 'language-model')}/words"
    (learned.select("text").mapInArrow(_count_words, "word long, ending int, n long")
     .groupBy("word", "ending").agg(F.sum("n").alias("n")).write.parquet(path))
    vocabulary, counts = _vocabulary(spark.read.parquet(path), learned.count())
    weights = _first_weights(vocabulary, counts[0])
    start = learned.orderBy(F.xxhash64("doc_id", "text")).limit(sample_documents).coalesce(1)
    for part, rate, passes in ((start, 0.01, 3), (learned, 0.006, 1)):
        weights = _train(part.select("text"), vocabulary, weights, rate, passes)
    sliced = slice_documents(rows, "text")
    asked = sliced.docs.groupBy("_slice").applyInArrow(_ask_counts(sliced.count), ASK)
    told = asked.groupBy("_range").applyInArrow(_total_counts, REPLY)
    return sliced.docs.groupBy("_slice").cogroup(told.groupBy("_slice")).applyInArrow(
        _score_slice(vocabulary, counts, weights, sliced.count), SCORES)


def _endings(words: Words) -> np.ndarray:
    """The last two bytes of each word as a number."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    return ((last << np.uint64(8)) + before).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=16 << 20):
        words = split(batch.column("text"), lower=True)
        names, first, n = np.unique(words.hashes(), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(_endings(words)[first], pa.int32()), pa.array(n)],
            ["word", "ending", "n"])


def _vocabulary(counts: DataFrame, documents: int) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary, and how many tokens and distinct words each of its places stands for."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    size = max(LEAST_WORDS, math.isqrt(n_tokens))
    top = counts.orderBy(F.desc("n"), "word").limit(SINGLES + size).select("word", "ending").toPandas()
    hashes, endings = top["word"].to_numpy(np.int64).view(np.uint64), top["ending"].to_numpy(np.int64)
    vocabulary = Vocabulary(
        np.sort(hashes[:SINGLES]), np.sort(_key(hashes[SINGLES:], endings[SINGLES:])),
        max(LEAST_GROUPS, math.isqrt(size)), n_tokens, n_words, documents)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_numpy().view(np.uint64)
            at = vocabulary.places(words, batch.column("ending").to_numpy())
            tokens, n = np.bincount(at, batch.column("n").to_numpy()), np.bincount(at)
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(tokens[used].astype(np.int64)), pa.array(n[used])],
                ["at", "n", "words"])
    held = counts.mapInArrow(place, "at long, n long, words long").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas()
    found = np.zeros((2, (gru.GROUPED + vocabulary.groups) * (vocabulary.held + 1)))
    found[:, held["at"].to_numpy(np.int64)] = held["n"], held["words"]
    return vocabulary, found


def _first_weights(vocabulary: Vocabulary, tokens: np.ndarray) -> gru.Weights:
    """A model that predicts every token by its count, whatever came before."""
    width = vocabulary.held + 1
    weights = gru.fresh(gru.GROUPED + vocabulary.groups, width)
    by_class = tokens.reshape(-1, width).sum(axis=1)
    by_class[gru.END] = vocabulary.ends
    weights["bias"][0] = np.log((by_class + 1) / (by_class + 1).sum())
    within = tokens[gru.GROUPED * width:].reshape(-1, width) + 1
    weights["bias_word"][0] = np.log(within / within.sum(axis=1, keepdims=True)).ravel()
    return weights


def _stream(texts: pa.Array, vocabulary: Vocabulary) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, and the model's tokens for words and ends with document bounds."""
    words = split(texts, lower=True)
    hashes = words.hashes()
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], gru.END)
    tokens[np.arange(len(hashes)) + words.owner()] = vocabulary.places(hashes, _endings(words))
    return words, hashes, tokens, bounds


def _train(texts: DataFrame, vocabulary: Vocabulary, weights: gru.Weights, rate: float,
           passes: int) -> gru.Weights:
    """Train on every partition from the same weights; average the results by tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, n = gru.Trainer(weights, rate), 0
        for batch in slices(batches):
            tokens = _stream(batch.column("text"), vocabulary)[2]
            for _ in range(passes):
                trainer.learn(tokens)
            n += len(tokens)
        if n:
            vector = gru.to_vector(trainer.w)
            parts = [vector[a:a + PART].tobytes() for a in range(0, len(vector), PART)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), binary(parts), pa.array([n] * len(parts), pa.int64())],
                ["at", "w", "n"])

    def mean(table: pa.Table) -> pa.Table:
        n = table.column("n").to_numpy()
        total = sum(k * np.frombuffer(w.as_buffer(), np.float32).astype(float)
                    for k, w in zip(n, whole(table, "w"), strict=True))
        return pa.table({"at": table.column("at")[:1],
                         "w": binary([(total / n.sum()).astype(np.float32).tobytes()])})

    found = texts.mapInArrow(run, "at int, w binary, n long").groupBy("at").applyInArrow(
        mean, "at int, w binary").collect()
    vector = b"".join(bytes(r["w"]) for r in sorted(found, key=lambda r: r["at"]))
    return gru.from_vector(np.frombuffer(vector, np.float32), weights) if found else weights


def _ask_counts(ranges: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        words = split(whole(table, "text"), lower=True)
        names, at = np.unique(words.hashes(), return_inverse=True)
        learn = whole(table, "learn").to_numpy(zero_copy_only=False)
        counts = np.bincount(at, learn[words.owner()], len(names)).astype(np.uint32)
        bounds = range_bounds(names, ranges)
        used = np.flatnonzero(np.diff(bounds))
        cut = [(bounds[r], bounds[r + 1]) for r in used]
        return pa.table({
            "_range": pa.array(used, pa.int32()),
            "_slice": pa.array([key[0].as_py()] * len(used), pa.int32()),
            "keys": binary([names[a:b].tobytes() for a, b in cut]),
            "counts": binary([counts[a:b].tobytes() for a, b in cut])})
    return run


def _total_counts(table: pa.Table) -> pa.Table:
    keys, bounds = joined(whole(table, "keys"), "u8")
    counts, _ = joined(whole(table, "counts"), "u4")
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts).astype(np.int64)[at]
    return pa.table({
        "_slice": table.column("_slice"), "_range": table.column("_range"),
        "counts": binary([total[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])})


def _score_slice(vocabulary: Vocabulary, held: np.ndarray, weights: gru.Weights,
                 ranges: int) -> Callable:
    def run(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        words, hashes, stream, bounds = _stream(whole(table, "text"), vocabulary)
        told, _ = joined(whole(replies.sort_by("_range"), "counts"), "i8")
        counts = told[np.unique(hashes, return_inverse=True)[1]]
        size, owner, n_docs = np.diff(bounds), words.owner(), table.num_rows
        tokens = vocabulary.tokens + vocabulary.ends
        distinct = vocabulary.words + (vocabulary.ends > 0)
        base = np.bincount(owner, np.log10((counts + 1) / (tokens + distinct + 1)), n_docs)
        base += np.log10((vocabulary.ends + 1) / (tokens + distinct + 1))
        own = np.delete(stream, bounds[1:] - 1)
        rare = vocabulary.rare(own)
        share = np.zeros(len(own))
        share[rare] = np.log10((counts[rare] + 1) / (held[:, own[rare]].sum(axis=0) + 1))
        score = gru.score(weights, stream, bounds) * SHARE
        known = np.bincount(owner, counts > 0, n_docs).astype(np.int64) + (vocabulary.ends > 0)
        return pa.table({
            "doc_id": table.column("doc_id"),
            "held_out": pa.compute.invert(table.column("learn")),
            "n_tokens": pa.array(size), "n_known": pa.array(known),
            "train_tokens": pa.array([tokens] * n_docs, pa.int64()), "base_score": pa.array(base),
            "score": pa.array(score + np.bincount(owner, share, n_docs))})
    return run

"""Score texts for toxicity by weak supervision.

Voters are word lists and patterns.  The lists are found in a bounded sample of
labelled texts: words, and beginnings of words, that toxic texts use far more
often than others.  A generative model (:mod:`snapmart.llm.label_model`) weighs
the voters by their votes on the whole corpus, and a linear classifier learns
its posterior labels from how many hits each voter has in a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.label_model import posteriors
from snapmart.llm.words import LOWER, ODD, hash_spans, mix, slices
from snapmart.session import work_root

SAMPLE_PER_LABEL = 20_000
BEGINNING = 5  # bytes of a word that count as its beginning
LISTS = 8
FIRST_LIST = 16  # terms in the first list; each further one is twice as long
# The last voters are patterns: several different hits, and a hit in every twentieth word or more.
VOTERS = LISTS + 2
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1, higher: toxic is likelier) and ``predicted`` (0 or 1).

    ``labels(doc_id, toxic)`` holds the labels to learn from; at most
    ``SAMPLE_PER_LABEL`` of either kind are used.  Labels that contradict each
    other count as toxic.  Only the text decides about a score.

    A NULL text counts as empty, and rows that repeat an id are scored one by
    one.  Without toxic or without other labels, all scores are 0.  Columns
    named ``score`` or ``predicted`` in the input are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("score", "predicted")
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")))
    parts = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_PER_LABEL)
             for t in (0, 1)]
    known = [(r["doc_id"], r["toxic"]) for part in parts for r in part.collect()]
    if len({toxic for _, toxic in known}) < 2:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    # Two samples of bounded size: small enough to be sent to every task.
    sample = F.broadcast(spark.createDataFrame(known, "_id long, _toxic int"))
    labelled = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("text")).join(
        sample, F.col("_doc") == F.col("_id")).select("text", "_toxic")
    terms = _terms(labelled, known)
    path = f"{work_root(spark, 'toxicity')}/votes"
    names = [f"v{n}" for n in range(VOTERS)]
    docs.select(F.col(doc_id).alias("_key"), F.col(text).alias("text")).mapInArrow(
        _count_hits(*terms), "_key long, " + ", ".join(f"{n} double" for n in names)).write.parquet(path)
    votes = spark.read.parquet(path)
    model = _classifier(votes, sample, names, f"{path}-weighted")
    weights, bias = model.coefficients.toArray(), float(model.intercept)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(_score(text, terms, weights, bias, threshold), schema)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of whole words and of word beginnings, and the text of each word."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    inside = IS_LETTER[data]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = owner[1:] != owner[:-1]
    start = np.flatnonzero(inside & (apart[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (apart[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    data, size = LOWER[data], end - start
    return (hash_spans(data, start, size),
            mix(hash_spans(data, start, np.minimum(size, BEGINNING)) + ODD), owner[start])


def _terms(labelled: DataFrame, known: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of telling words and beginnings, sorted, and the list each belongs to."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic = batch.column("_toxic").to_numpy()
            words, begins, owner = _features(batch.column("text"))
            found = np.concatenate([words, begins])
            owner = np.concatenate([owner, owner])
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            names, at = np.unique(found[new], return_inverse=True)
            yes = np.bincount(at, toxic[owner[new]], len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(yes), pa.array(np.bincount(at, minlength=len(names)) - yes)],
                ["term", "yes", "no"])

    n_yes = sum(toxic for _, toxic in known)
    counts = labelled.mapInArrow(count, "term long, yes long, no long").groupBy("term").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    # Rates in both samples, as the sample may hold the kinds in other shares than the corpus.
    lift = (F.col("yes") / n_yes) / ((F.col("no") + 0.5) / (len(known) - n_yes))
    # The size of the sample bounds how many terms there can be.
    best = (counts.where((F.col("yes") >= 3) & (lift >= 10))
            .orderBy(F.desc(F.col("yes") * F.log(lift)), "term").collect())
    terms = np.array([r["term"] % (1 << 64) for r in best], np.uint64)
    # The strongest terms share the first, short lists, so that each list has an accuracy of its own.
    lists = np.minimum(np.log2(np.arange(len(terms)) / FIRST_LIST + 1), LISTS - 1).astype(np.int64)
    order = np.argsort(terms)
    return terms[order], lists[order]


def _hits(texts: pa.Array, terms: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """For each text: log hits of every list, whether several terms hit, and whether hits are dense."""
    words, begins, owner = _features(texts)
    n = len(texts)
    out = np.zeros((n, VOTERS))
    if len(terms):
        found = np.concatenate([words, begins])
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        hit = terms[at] == found
        at, text = at[hit], np.concatenate([owner, owner])[hit]
        out[:, :LISTS] = np.bincount(text * LISTS + lists[at], minlength=n * LISTS).reshape(n, LISTS)
        different = np.unique(text.astype(np.int64) * len(terms) + at) // len(terms)
        out[:, LISTS] = np.bincount(different, minlength=n) > 2
        out[:, LISTS + 1] = out[:, :LISTS].sum(axis=1) * 20 > np.bincount(owner, minlength=n)
    return np.log1p(out)


def _count_hits(terms: np.ndarray, lists: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hits = _hits(batch.column("text"), terms, lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").cast(pa.int64()), *[pa.array(hits[:, k]) for k in range(VOTERS)]],
                ["_key", *[f"v{k}" for k in range(VOTERS)]])
    return run


def _classifier(votes: DataFrame, sample: DataFrame, names: list[str], path: str):
    """A logistic regression on the label model's posteriors, over all texts."""
    pattern = sum((F.col(n) > 0).cast("int") * (1 << k) for k, n in enumerate(names))
    votes = votes.withColumn("pattern", pattern)
    counts = (votes.join(sample, F.col("_key") == F.col("_id"), "left").groupBy("pattern")
              .agg(F.count(F.when(F.col("_toxic").isNull(), 1)).alias("unknown"),
                   F.count(F.when(F.col("_toxic") == 1, 1)).alias("yes"),
                   F.count(F.when(F.col("_toxic") == 0, 1)).alias("no")).orderBy("pattern").collect())
    bits = np.array([[r["pattern"] >> k & 1 for k in range(VOTERS)] for r in counts])
    belief = posteriors(bits, *[np.array([r[c] for r in counts], float) for c in ("unknown", "yes", "no")])
    label = F.element_at(F.create_map(*[F.lit(x) for r, p in zip(counts, belief, strict=True)
                                        for x in (r["pattern"], float(p))]), F.col("pattern"))
    # A text counts as toxic with its posterior's weight, and as clean with the rest.
    # Equal votes become one row; read back, they lie in few partitions for the many passes over them.
    votes.select(*names, label.alias("p")).groupBy(*names, "p").agg(
        F.count("p").alias("n")).write.parquet(path)
    rows = votes.sparkSession.read.parquet(path)
    rows = rows.select(*names, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("p") * F.col("n")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("n")).alias("weight")))).alias("x"))
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select(*names, "x.*"))
    return LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(table)


def _score(text: str, terms: tuple[np.ndarray, np.ndarray], weights: np.ndarray, bias: float,
           threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            odds = _hits(batch.column(text), *terms) @ weights + bias
            score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])
    return run

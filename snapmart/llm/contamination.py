"""Find benchmark passages in documents by winnowing.

A passage of ``span`` words is told by one of its short word runs, the one with
the least hash.  Equal passages choose the same run wherever they stand, so
joining the runs chosen in documents with those chosen in the benchmark misses
no shared passage, while most runs of a document are never joined.  A run found
in both is then extended: the passages that chose it are compared as wholes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.session import work_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Runs of a-z, digits and non-ASCII characters, with A-Z lower-cased; none for NULL."""
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def _count_up(n: Column) -> Column:
    """0 to ``n`` - 1; empty unless ``n`` is positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


class Winnow:
    """How passages of ``span`` words choose a run of about half their length.

    The last bits of a run's hash hold its place, counted around, so that equal
    runs close to each other stay apart; ``clear`` takes them away.
    """

    def __init__(self, span: int):
        self.span = span
        self.size = (span + 1) // 2
        self.runs = span - self.size + 1  # runs in one passage
        self.places = 1 << self.runs.bit_length()

    def clear(self, run: Column) -> Column:
        return run.bitwiseAND(F.lit(-self.places).cast("long"))

    def hash_runs(self, hashes: Column) -> Column:
        """One hash for each run of words, from one hash per word."""
        return F.transform(_count_up(F.size(hashes) - (self.size - 1)), lambda i: self.clear(
            F.xxhash64(*[F.get(hashes, i + k) for k in range(self.size)])).bitwiseOR(
                i.bitwiseAND(F.lit(self.places - 1)).cast("long")))

    def choose(self, runs: Column) -> Column:
        """The least run of each passage."""
        least = F.least if self.runs > 1 else (lambda run: run)
        return F.transform(_count_up(F.size(runs) - (self.runs - 1)),
                           lambda i: least(*[F.get(runs, i + k) for k in range(self.runs)]))

    def chosen(self, runs: Column, choice: Column) -> Column:
        """Each chosen run once, with the first passage that chose it and the runs around it."""
        fresh = F.filter(_count_up(F.size(choice)), lambda i: (i == 0) | (F.get(choice, i) != F.get(choice, i - 1)))
        return F.transform(fresh, lambda i: F.struct(
            self.clear(F.get(choice, i)).alias("run"), F.lit(self.span).alias("span"), i.alias("start"),
            F.slice(runs, i + 1, 2 * self.runs - 1).alias("around")))

    def passages(self, around: Column, start: Column) -> Column:
        """The passages that begin within the first runs of ``around``, told by their first and last run."""
        last = self.runs - 1
        begins = _count_up(F.least(F.size(around) - last, F.lit(self.runs)))
        return F.transform(begins, lambda i: F.struct(
            F.lit(self.span).alias("span"), (start + i).alias("start"), self.clear(F.get(around, i)).alias("head"),
            self.clear(F.get(around, i + last)).alias("tail")))


def _fingerprints(texts: DataFrame, spans: list[int]) -> DataFrame:
    """Add ``chosen``, the chosen runs for passages of each length in ``spans``; needs ``hashes``."""
    kept = texts.columns
    ways = [Winnow(span) for span in spans]
    for way in ways:
        texts = texts.withColumn(f"_r{way.span}", way.hash_runs(F.col("hashes")))
        texts = texts.withColumn(f"_c{way.span}", way.choose(F.col(f"_r{way.span}")))
    return texts.select(*kept, F.concat(
        *[way.chosen(F.col(f"_r{way.span}"), F.col(f"_c{way.span}")) for way in ways]).alias("chosen"))


def _extend(spans: list[int]) -> Column:
    """The passages around a chosen run, whatever their length."""
    found = F.when(F.lit(False), Winnow(spans[0]).passages(F.col("around"), F.col("start")))
    for span in spans:
        found = found.when(F.col("span") == span, Winnow(span).passages(F.col("around"), F.col("start")))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, n_words, passages, items)``: benchmark passages in each document.

    A passage is ``span`` consecutive words of an item, or the whole item if it
    has fewer words.  ``passages`` holds the place of each one in the document
    (``start``, counted from 0, and ``span``), sorted; ``items`` the sorted ids of
    the items they come from.  Both are empty for a clean document.

    A NULL text has no words; a text without words holds no passage, and an item
    without words is found nowhere.  Rows with a NULL ``doc_id`` are documents
    like others.  Documents equal in id and text come once.  Items that share an
    id count as one; an item without id is found but not listed.  Other columns
    are ignored.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.transform(
        split_words(F.col(item_text)), lambda w: F.xxhash64(w)).alias("hashes")).where(F.size("hashes") > 0)
    items = items.withColumn("span", F.least(F.size("hashes"), F.lit(span)))
    # At most `span` different lengths, whatever the size of the benchmark.
    spans = sorted(r["span"] for r in items.select("span").distinct().collect()) or [span]
    # Written, so that the join below is planned by the known size of these tables.
    work = work_root(docs.sparkSession, "benchmark-passages")
    parts = [_fingerprints(items.where(F.col("span") == n).drop("span"), [n]) for n in spans]
    for n, part in enumerate(parts):
        # Never empty here; a plain explode would make Spark compute the array once more to test that.
        runs = part.select("item_id", F.explode_outer("chosen").alias("c")).select("item_id", "c.*")
        runs.select("item_id", "run", F.explode(_extend(spans)).alias("p")).select(
            "item_id", "run", "p.span", "p.head", "p.tail").write.parquet(f"{work}/passages/{n}")
    known = docs.sparkSession.read.parquet(*[f"{work}/passages/{n}" for n in range(len(parts))])
    known.select("run").distinct().write.parquet(f"{work}/runs")
    known.groupBy("span", "head", "tail").agg(F.sort_array(F.collect_set("item_id")).alias("items")).write.parquet(
        f"{work}/items")
    runs = docs.sparkSession.read.parquet(f"{work}/runs").withColumn("known", F.lit(True))
    passages = docs.sparkSession.read.parquet(f"{work}/items")

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("_text"), F.transform(
        split_words(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"))
    # The first entry of each document isn't a run but keeps its number of words.
    count = F.struct(F.col("_text").alias("run"), (-F.size("hashes") - 1).alias("span"), F.lit(0).alias("start"),
                     F.array().cast("array<bigint>").alias("around"))
    rows = _fingerprints(rows, spans).select(
        "doc_id", "_text", F.explode(F.concat(F.array(count), "chosen")).alias("c")).select("doc_id", "_text", "c.*")
    rows = rows.join(runs, "run", "left").where(F.col("known") | (F.col("span") < 0))
    itself = F.array(F.struct("span", "start", F.col("_text").alias("head"), F.col("_text").alias("tail")))
    rows = rows.select("doc_id", "_text", F.explode(
        F.when(F.col("span") < 0, itself).otherwise(_extend(spans))).alias("p")).select("doc_id", "_text", "p.*")
    rows = rows.join(passages, ["span", "head", "tail"], "left")
    found = rows.groupBy("doc_id", "_text").agg(
        (-F.min("span") - 1).cast("long").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "span")))).alias("passages"),
        F.collect_set("items").alias("items"))
    return found.select("doc_id", "n_words", "passages", F.array_sort(
        F.array_distinct(F.flatten("items"))).alias("items"))


def covered_words(passages: Column) -> Column:
    """How many words lie in any of the sorted ``passages``."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(passages, start, lambda at, p: F.struct(
        F.greatest(at["upto"], p["start"] + p["span"]).alias("upto"),
        (at["n"] + F.greatest(F.lit(0), p["start"] + p["span"] - F.greatest(at["upto"], p["start"]))).alias("n")),
        lambda at: at["n"])

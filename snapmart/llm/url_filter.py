"""Judge web addresses by host and path rules, as one equi-join.

A rule names a host and the start of a path; it fits that host, all its
subdomains and every path that starts so.  Each distinct address is expanded
into the host suffixes and path prefixes a rule could name, and these
expressions are joined with the rules on a short hash, then on the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 8  # hexadecimal digits of the digest that the join compares first


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a web address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    bare = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(bare, r"(?s)^[^/]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.substring(bare, F.length(host) + 1, F.length(bare))


def judge_addresses(pages: DataFrame, rules: DataFrame, url: str = "url",
                    otherwise: str = "allow") -> DataFrame:
    """Columns of ``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; the longest rule that fits
    decides, of equally long ones that with the longer host, and of rules that
    are given twice the one whose verdict sorts first.  Addresses that no rule
    fits have no ``rule`` and get the verdict ``otherwise``.  A NULL address, or
    one without ``://``, has an empty host and path.  Columns of ``pages`` with
    the names of the new ones are replaced.
    """
    host, path = address_parts(F.col(url))
    pages = (pages.withColumns({"_host": host, "_path": path})
             .drop("host", "path", "rule", "verdict")
             .withColumnsRenamed({"_host": "host", "_path": "path"}))
    digest = F.sha2(F.concat_ws("/", F.col("host"), F.col("path")), 256)
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL")
             .select("host", "path", "verdict").withColumn("digest", digest))
    known = rules.select(F.substring("digest", 1, SHORT).alias("short"), "digest",
                         F.struct((F.length("host") + F.length("path")).alias("length"),
                                  F.length("host").alias("host_length"),
                                  F.concat("host", "path").alias("rule")).alias("rank"), "verdict")
    # Only as many labels and path lengths as rules have can match: a list as short as a rule is long.
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths")).first()
    labels, lengths = ([F.lit(n) for n in sorted(sizes[k])] for k in ("labels", "lengths"))
    address = pages.select("host", "path").distinct()
    suffixes = address.withColumn("suffix", F.explode(F.transform(
        F.filter(F.array(*labels).cast("array<int>"), lambda n: n <= F.size(F.split("host", r"\."))),
        lambda n: _last_labels(F.col("host"), n))))
    asked = suffixes.withColumn("prefix", F.explode(F.transform(
        F.filter(F.array(*lengths).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n)))).select(
            "host", "path", F.sha2(F.concat_ws("/", "suffix", "prefix"), 256).alias("full"))
    asked = asked.withColumn("short", F.substring("full", 1, SHORT))
    best = (asked.join(known, "short").where("full = digest").groupBy("host", "path")
            .agg(F.max("rank").alias("rank"),
                 F.min_by("verdict", F.struct(-F.col("rank.length"), -F.col("rank.host_length"),
                                              "verdict")).alias("verdict")))
    best = best.select("host", "path", "rank.rule", "verdict")
    judged = pages.join(best, ["host", "path"], "left")
    kept = [c for c in pages.columns if c not in ("host", "path")]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def _last_labels(host: Column, n: Column) -> Column:
    """The last ``n`` dot-separated labels of a host."""
    return F.array_join(F.slice(F.split(host, r"\."), -n, n), ".")

"""Choose documents so that sources reach target weights of a token budget.

Sources form a tree, such as domain, language, source.  The budget flows from
the root down: children share their parent's budget by weight, and what a child
cannot fill, with all its documents read ``max_epochs`` times, goes to its
siblings first.  Only when a whole subtree is full does the rest reach the
subtree's siblings.  A leaf then takes its documents in seeded order, epoch by
epoch, until its budget is used.  With ``min_epochs`` no document is left out:
weights then only decide which sources are repeated.

The order is never sorted as a whole: documents are counted in buckets of their
hash, and only the bucket in which the budget runs out is looked at in detail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.session import work_root

BUCKET_BITS = 10


def mix_sources(docs: DataFrame, levels: list[str], tokens: str, budget_share: float = 1.0,
                max_epochs: int = 1, weights: dict[str, dict[str, float]] | None = None,
                seed: int = 0, min_epochs: int = 0) -> DataFrame:
    """``docs`` plus ``epoch`` (from 1) and ``n_tokens``; a document comes once per epoch that takes it.

    ``levels`` are the columns of the tree from the root down, ``tokens`` an SQL
    expression for a document's tokens.  The budget is ``budget_share`` of all
    tokens.  ``weights[level][value]`` is a child's weight among its siblings, 1
    where none is given; a weight of 0 leaves the child out.  The last document
    of a leaf may exceed its budget.  Every other leaf is read ``min_epochs`` times
    at least, for which the budget must suffice.

    A NULL level value is a child of its own, with the name NULL in ``weights``.
    Documents without tokens are taken as long as their leaf has budget left.
    Rows that repeat each other share one place in the order.  Columns named
    ``epoch`` or ``n_tokens`` are replaced.
    """
    docs = docs.drop("epoch", "n_tokens").withColumn(
        "n_tokens", F.coalesce(F.expr(tokens), F.lit(0)).cast("long"))
    place = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias(f"_{n}") for n, c in enumerate(levels)]
    names = [f"_{n}" for n in range(len(levels))]
    work = work_root(docs.sparkSession, "mixing")
    leaves = _stored(docs.groupBy(*place).agg(F.sum("n_tokens").alias("held")), f"{work}/leaves")
    total = leaves.agg(F.sum("held")).first()[0] or 0
    plan = _share(leaves, names, levels, total * budget_share, (min_epochs, max_epochs),
                  weights or {})
    # Whole epochs first; what is left of the budget takes part of the next.
    plan = plan.withColumn("whole", F.least(F.coalesce(F.floor(F.try_divide("budget", "held")), F.lit(0)),
                                            F.lit(max_epochs)).cast("int"))
    plan = _stored(plan.select(*names, "whole", (F.col("budget") - F.col("whole") * F.col("held"))
                               .alias("rest")), f"{work}/plan")
    stable = [F.col("row")[c] for c in docs.columns if not docs.schema[c].dataType.simpleString().startswith("map")]
    # A document's columns stay together, apart from the ones that are added here.
    placed = docs.select(F.struct(*docs.columns).alias("row"), "n_tokens", *place).join(plan, names).withColumn(
        "_order", F.xxhash64(F.lit(seed), "whole", *stable)).withColumn(
        "_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS))
    filled = placed.where("rest > 0").groupBy(*names, "_bucket").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = _stored(filled.select(*names, "_bucket", F.col("n").alias("_n"),
                                  F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")),
                    f"{work}/buckets")
    part = placed.where("rest > 0").join(start, [*names, "_bucket"])
    inside = F.col("_before") + F.col("_n") <= F.col("rest")
    within = Window.partitionBy(*names, "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    edge = part.where(~inside & (F.col("_before") < F.col("rest"))).withColumn(
        "_so_far", F.col("_before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).where(
        "_so_far < rest").drop("_so_far")
    next_epoch = (F.col("whole") + 1).alias("epoch")
    epochs = placed.where("whole > 0").select(
        "row.*", F.explode(F.sequence(F.lit(1), "whole")).alias("epoch"))
    return epochs.union(part.where(inside).select("row.*", next_epoch)).union(edge.select("row.*", next_epoch))


def _stored(table: DataFrame, path: str) -> DataFrame:
    """Write a small table and read it back, so that joins are planned by its true size."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _weight(level: str, name: str, weights: dict[str, dict[str, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    pairs = F.create_map(*[F.lit(x) for k, w in given.items() for x in (k, float(w))])
    return F.coalesce(F.try_element_at(pairs, F.col(name)), F.lit(1.0))


def _share(leaves: DataFrame, names: list[str], levels: list[str], budget: float, epochs: tuple[int, int],
           weights: dict[str, dict[str, float]]) -> DataFrame:
    """Leaves with their ``budget``, handed down level by level."""
    nodes = None
    for depth, (name, level) in enumerate(zip(names, levels, strict=True)):
        path = names[:depth + 1]
        below = leaves.groupBy(*path).agg(F.sum("held").alias("held"))
        below = below.withColumns({"least": F.col("held") * float(epochs[0]),
                                   "room": F.col("held") * float(epochs[1]),
                                   "weight": _weight(level, name, weights)}).where("weight > 0")
        below = below.withColumn("given", F.lit(float(budget))) if nodes is None else below.join(
            nodes.select(*names[:depth], F.col("budget").alias("given")), names[:depth])
        # All children share one level of tokens per weight, within the least and the most each can take.
        # As the level rises, a child starts to fill at its least and stops at its room.
        turns = below.select(*names[:depth], "given", F.explode(F.array(
            F.struct((F.col("least") / F.col("weight")).alias("at"), F.col("weight").alias("gain"),
                     F.col("least").alias("base")),
            F.struct((F.col("room") / F.col("weight")).alias("at"), (-F.col("weight")).alias("gain"),
                     F.lit(0.0).alias("base")))).alias("turn")).select(*names[:depth], "given", "turn.*")
        parent = Window.partitionBy("given", *names[:depth])
        rising = parent.orderBy("at", "gain")
        upto = rising.rowsBetween(Window.unboundedPreceding, 0)
        turns = turns.withColumns({"slope": F.sum("gain").over(upto), "next": F.lead("at").over(rising),
                                   "base": F.sum("base").over(parent)})
        turns = turns.withColumn("step", F.coalesce(F.col("next") - F.col("at"), F.lit(0.0)))
        turns = turns.withColumn("filled", F.col("base") + F.coalesce(F.sum(F.col("slope") * F.col("step")).over(
            rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        more = F.when(F.col("slope") > 1e-9, (F.col("given") - F.col("filled")) / F.col("slope")).otherwise(
            F.col("step"))
        level = turns.where("filled <= given").groupBy(*names[:depth]).agg(
            F.max(F.col("at") + F.least("step", more)).alias("level"))
        below = below.join(level, names[:depth], "left") if depth else below.crossJoin(level)
        nodes = below.withColumn("budget", F.least("room", F.greatest(
            "least", F.col("weight") * F.coalesce("level", F.lit(0.0)))))
    return nodes.select(*names, "held", "budget")

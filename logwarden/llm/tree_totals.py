"""Subtree totals of trees held as tables, by parallel tree contraction.

A round first rakes: nodes without children hand their totals to their parents and leave. Then it
compresses: of the nodes with a single child, those that don't touch each other are bypassed. Both
together halve long chains and wide crowns alike, so a tree of any shape is gone after a number of
rounds that grows with the logarithm of its size. Going through the rounds backwards, each bypassed
node gets its total from the child that bypassed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import ensure_checkpoint_dir


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum each of ``values`` over the subtree of every node, the node itself included.

    ``nodes(node, parent, depth, n_children, ...)`` holds each node once; a root's parent is null,
    and depths rise from parent to child. Values are whole numbers. Returns ``node`` and the totals
    under the names of ``values``. No parent's children are gathered: they are summed before they move.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    # ``passed_*`` sums up the nodes that were bypassed between a node and its present parent.
    active = nodes.select("node", "parent", "depth", F.col("n_children").alias("kids"), *values,
                          *[F.lit(0).cast("long").alias(f"passed_{v}") for v in values]).checkpoint()
    finished, bypassed, turn = [], [], 0
    while not active.isEmpty():
        leaves = active.where("kids = 0")
        finished.append(leaves.select("node", *values))
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(f"passed_{v}")).alias(f"add_{v}") for v in values])
        inner = active.where("kids > 0").join(raked, "node", "left")
        kids = F.col("kids") - F.coalesce("gone", F.lit(0))
        # Depths along a chain differ in some bit; neighbours with different bits are never bypassed together.
        single = (kids == 1) & F.col("parent").isNotNull() & (F.shiftright("depth", turn % 31).bitwiseAND(F.lit(1)) == 1)
        inner = inner.select(
            "node", "parent", "depth", kids.alias("kids"), single.alias("single"),
            *[(F.col(v) + F.coalesce(f"add_{v}", F.lit(0))).alias(v) for v in values],
            *[f"passed_{v}" for v in values]).checkpoint()
        above = inner.where("single").select(
            F.col("node").alias("parent"), F.col("parent").alias("next"),
            *[F.col(v).alias(f"own_{v}") for v in values], *[F.col(f"passed_{v}").alias(f"above_{v}") for v in values])
        joined = inner.join(above, "parent", "left").withColumn("skips", F.col("next").isNotNull() & ~F.col("single"))
        through = {v: F.col(f"passed_{v}") + F.col(f"own_{v}") for v in values}
        moved = joined.select(
            "node", F.when(F.col("skips"), F.col("next")).otherwise(F.col("parent")).alias("parent"), "depth", "kids",
            *values, *[F.when(F.col("skips"), through[v] + F.col(f"above_{v}")).otherwise(F.col(f"passed_{v}"))
                       .alias(f"passed_{v}") for v in values],
            F.when(F.col("skips"), F.struct(F.col("parent").alias("node"), F.col("node").alias("child"),
                                            *[through[v].alias(v) for v in values])).alias("bypassed")).checkpoint()
        skipped = moved.where("bypassed is not null").select("bypassed.*")
        bypassed.append(skipped)
        active = moved.drop("bypassed").join(skipped.select("node"), "node", "left_anti").checkpoint()
        turn += 1
    totals = finished[0] if finished else nodes.select("node", *values)
    for more in finished[1:]:
        totals = totals.unionByName(more)
    for skipped in reversed(bypassed):
        below = totals.select(F.col("node").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
        found = skipped.join(below, "child").select(
            "node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]).checkpoint()
        totals = totals.unionByName(found)
    return totals

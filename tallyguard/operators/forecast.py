"""Playing a refresh through the dependency graph before it runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.session import cut_lineage

#: So many layers of the graph are settled before their nodes are written; the plan doubles with each.
LAYERS_AT_ONCE = 3

#: So many written steps are joined into one, so that the last plan stays small for deep graphs.
STEPS_TOGETHER = 32


def play_refresh(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """What becomes of every node of a refresh, and when it can be done at the earliest.

    ``nodes`` has ``id``, ``throttled`` and ``seconds`` (its build time);
    ``edges`` has ``src`` (a parent) and ``dst``.  A node with parents is
    ``skipped`` when none of them builds; else it is ``throttled`` or it will
    ``build``.  It starts when its last parent is done, and takes time only if it
    builds.  Nodes on a dependency cycle or below one are ``blocked``.  Returns
    ``id``, ``outcome``, ``seconds`` and ``finish_seconds``; both are null for
    blocked nodes.

    A node is settled once all its parents are, layer by layer, several layers
    in one step.  Every edge is read when its parent settles, and each waiting
    node keeps one row of what its settled parents say.
    """
    links = cut_lineage(edges.select("src", "dst").distinct())
    parents = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("parents"))
    known = cut_lineage(nodes.join(parents, "id", "left").select("id", "throttled", "seconds", F.coalesce("parents", F.lit(0)).alias("parents")))
    node = known.columns
    below = cut_lineage(links.join(known.withColumnRenamed("id", "dst"), "dst").select("src", F.col("dst").alias("id"), *node[1:]))

    outcome = F.when((F.col("parents") > 0) & ~F.col("any_build"), "skipped").when(F.col("throttled"), "throttled").otherwise("build")
    seconds = F.when(outcome == "build", F.col("seconds")).otherwise(0.0)
    finish = seconds + F.col("latest")
    is_settled = F.col("settled") == F.col("parents")

    def next_layer(state: DataFrame) -> DataFrame:
        """Settled nodes tell their children, once; ``told`` marks those that have."""
        ready = state.where(is_settled & ~F.col("told")).select(F.col("id").alias("src"), (outcome == "build").alias("any_build"), finish.alias("latest"))
        news = ready.join(below, "src").select(*node, F.lit(1).cast("long").alias("settled"), "any_build", "latest", F.lit(False).alias("told"))
        return (
            state.withColumn("told", is_settled)
            .union(news)
            .groupBy(*node)
            .agg(F.sum("settled").alias("settled"), F.max("any_build").alias("any_build"), F.max("latest").alias("latest"), F.max("told").alias("told"))
        )

    nothing = {"settled": F.lit(0).cast("long"), "any_build": F.lit(False), "latest": F.lit(0.0), "told": F.lit(False)}
    state = known.where("parents = 0").withColumns(nothing)
    done = [state.limit(0)]
    steps: list[DataFrame] = []
    while not state.where(is_settled).isEmpty():
        for _ in range(LAYERS_AT_ONCE):
            state = next_layer(state)
        state = cut_lineage(state)
        steps.append(state.where("told"))
        state = state.where("not told")
        if len(steps) == STEPS_TOGETHER:
            done.append(cut_lineage(reduce(DataFrame.union, steps)))
            steps = []
    every = reduce(DataFrame.union, done + steps).select("id", outcome.alias("outcome"), seconds.alias("seconds"), finish.alias("finish_seconds"))
    return nodes.select("id").join(every, "id", "left").select("id", F.coalesce("outcome", F.lit("blocked")).alias("outcome"), "seconds", "finish_seconds")

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each linked node to the smallest node that its links reach.

    ``links`` has two columns of ids, in any order and direction.  The result
    has ``node`` and ``component``, one row per node other than the smallest
    of its component; unlinked nodes have no row.  Links to itself and links
    with a null end are ignored.

    Each step points the neighbours of every node at the smallest of them.
    The steps shrink paths exponentially and add no links, so the table stays
    as large as the input and a component of any size needs few steps.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = scratch.keep(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    state = _state(edges)
    while True:
        stars = scratch.keep(_small_star(_large_star(edges)))
        scratch.drop(edges)
        edges, before = stars, state
        state = _state(edges)
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    """A checksum of a link table; it stops changing when only stars are left."""
    mixed = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at its smallest neighbour or itself."""
    both = edges.union(edges.select("component", "node")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("least"))
    return (
        both.join(least, "at")
        .where(F.col("other") > F.col("at"))
        .select(F.col("other").alias("node"), F.least("at", "least").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    others = edges.join(least, "node").where(F.col("component") > F.col("least"))
    return others.select(F.col("component").alias("node"), F.col("least").alias("component")).union(least).distinct()

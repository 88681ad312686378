"""Near-duplicate embeddings by a forest of random-projection trees with overlapping halves."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.blocks import pair_blocks
from tallyguard.llm.components import connected_components
from tallyguard.llm.scratch import Scratch

#: Directions made for each tree. A leaf that is still large after so many splits is compared in blocks.
MAX_LEVELS = 40

#: A half that keeps more than this share of its leaf is not split further: its vectors are too much alike.
MAX_KEPT_SHARE = 0.75


def _directions(dimensions: int, trees: int) -> np.ndarray:
    """Random unit vectors, one for each tree and level."""
    made = np.random.default_rng(dimensions).standard_normal((trees * MAX_LEVELS, dimensions))
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def _project(trees: int) -> Callable:
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, part in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(part["vector"]).astype(np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                places = (vectors @ _directions(dimensions, trees).T).reshape(len(part), trees, MAX_LEVELS)
                for tree in range(trees):
                    yield part[["node", "label"]].assign(tree=tree, places=list(places[:, tree].astype(np.float32)))

    return project


def _link(threshold: float) -> Callable:
    """Compare the members of one leaf, or of two blocks of a large one."""

    def link(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("node", ignore_index=True)
        vectors = np.stack(members["vector"]).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        first, second = members["block_a"].iat[0], members["block_b"].iat[0]
        block = members["block"].to_numpy()
        if first != second:
            linked &= block[:, None] != block[None, :]
        groups = np.arange(len(members))
        while True:  # the smallest member that links reach within this leaf
            reached = np.minimum(groups, np.where(linked, groups, len(groups)).min(axis=1))
            reached = reached[reached]
            if (reached == groups).all():
                break
            groups = reached
        # A pair counts in the first of the leaves that it shares.
        leaf = members["leaf"].iat[0]
        rows = np.repeat(np.arange(len(members)), members["leaves"].map(len))
        earlier = np.concatenate(members["leaves"].to_list())
        rows, earlier = rows[earlier < leaf], earlier[earlier < leaf]
        if len(earlier) and linked.any():
            names, codes = np.unique(earlier, return_inverse=True)
            inside = np.zeros((len(members), len(names)), np.float32)
            inside[rows, codes] = 1
            linked &= inside @ inside.T == 0
        nodes = members["node"].to_numpy()
        out = pd.DataFrame({"node": nodes, "links": linked @ members["copies"].to_numpy(), "to": nodes[groups]})
        return out[(out["links"] > 0) | (out["to"] != out["node"])]

    return link


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    trees: int = 5,
    leaf_size: int = 1000,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group them.

    Returns a row per input row: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``
    (true for that row).  A vector that is null, empty, zero or holds null or
    non-finite components links with nothing, and so does one without label or
    id.  Vectors of different lengths never link.

    Equal vectors are counted and searched once.  Each tree halves its leaves
    at the median along a random direction until they hold ``leaf_size``
    vectors.  Both halves get what lies near the median, within the typical
    distance of a pair at the threshold, so a tree parts few such pairs and
    hardly one is parted by every tree.  All members of a leaf are compared in
    double precision.  A leaf that splitting cannot shrink is compared in
    blocks of ``leaf_size``, spread over tasks.
    """
    scratch = Scratch(vectors.sparkSession, "forest")
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    distinct = scratch.keep(usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    types = {f.name: f.dataType.simpleString() for f in distinct.schema}

    placed = distinct.mapInPandas(
        _project(trees), f"node {types['node']}, label {types['label']}, tree int, places array<float>"
    )
    # A leaf's number holds its tree, then a bit for each level after a leading one.
    growing = scratch.keep(placed.withColumn("leaf", F.expr("shiftleft(bigint(tree), 48) + 1")).drop("tree").withColumn("parent_n", F.lit(None).cast("long")))
    dimensions = F.size("vector")
    margin = (2 - 2 * threshold) ** 0.5
    half_width = distinct.select((margin / F.sqrt(F.max(dimensions))).alias("half_width"))
    width = half_width.first()["half_width"] or 0.0
    done = []
    leaf_key = ["label", "leaf"]
    for level in range(MAX_LEVELS):
        place = F.col("places")[level]
        sizes = growing.groupBy(*leaf_key).agg(F.count("*").alias("n"), F.percentile_approx(place, 0.5, 200).alias("cut"))
        sized = scratch.keep(growing.join(sizes, leaf_key))
        scratch.drop(growing)
        ended = (F.col("n") <= leaf_size) | F.coalesce(F.col("n") > MAX_KEPT_SHARE * F.col("parent_n"), F.lit(False))
        done.append(sized.where(ended).select("node", "label", "leaf", "n"))
        large = sized.where(~ended)
        if large.isEmpty():
            break
        path = F.expr("shiftleft(leaf & 281474976710655, 1)") + F.expr("shiftleft(shiftright(leaf, 48), 48)")
        sides = F.array(F.when(place <= F.col("cut") + width, path), F.when(place >= F.col("cut") - width, path + 1))
        growing = scratch.keep(
            large.withColumn("leaf", F.explode(F.array_compact(sides))).select("node", "label", "places", "leaf", F.col("n").alias("parent_n"))
        )
    else:
        done.append(growing.join(growing.groupBy(*leaf_key).agg(F.count("*").alias("n")), leaf_key).select("node", "label", "leaf", "n"))

    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.union(more)
    listed = leaves.groupBy("node", "label").agg(F.collect_set("leaf").alias("leaves"), F.collect_set(F.struct("leaf", "n")).alias("at"))
    members = (
        listed.join(distinct, ["node", "label"])
        .withColumn("at", F.explode("at"))
        .select("node", "label", "vector", "copies", "leaves", "at.*")
    )
    found = scratch.keep(
        pair_blocks(members, "node", "n", leaf_size).groupBy("label", "leaf", "block_a", "block_b").applyInPandas(
            _link(threshold), f"node {types['node']}, links long, to {types['node']}"
        )
    )
    copies = usable.join(distinct, ["label", "vector"]).select("id", "node", "copies")
    groups = connected_components(found.select("node", "to").union(copies.select("id", "node")), scratch)
    counted = (
        copies.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .groupBy("id")
        .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        rows.select("id")
        .join(counted, "id", "left")
        .join(groups.toDF("id", "component_id"), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
        )
    )

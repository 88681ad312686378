"""Model registry helpers: declared relations, eligibility and dependency edges.

The registry holds one row per project node (model, seed, snapshot, test)
with its relation name, materialization, tags and ``depends_on`` parents.
Edges run from each listed parent id to the node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CATALOG = "wh_main"
RELATION_TYPES = ("model", "seed", "snapshot")

# Tags that keep a node out of automatic refreshes.
MANUAL_ONLY_TAG = "updated_only_manually"
NO_EVENT_REFRESH_TAG = "not_updated_by_pubsub"


def buildable() -> Column:
    """Nodes that become relations: models, seeds and snapshots."""
    return F.col("resource_type").isin(*RELATION_TYPES)


def has_tag(tag: str) -> Column:
    """Whether the node's tags contain ``tag`` exactly; null tags are empty."""
    return F.coalesce(F.exists(F.col("tags"), lambda t: t == F.lit(tag)), F.lit(False))


def without_tag(*tags: str) -> Column:
    cond = F.lit(True)
    for tag in tags:
        cond = cond & ~has_tag(tag)
    return cond


def event_eligible() -> Column:
    """Nodes an event-driven refresh may rebuild."""
    return buildable() & without_tag(NO_EVENT_REFRESH_TAG, MANUAL_ONLY_TAG)


def relation_columns() -> list[Column]:
    """Catalog, schema and relation name a node declares."""
    alias = F.col("alias")
    return [
        F.coalesce(F.col("database"), F.lit(DEFAULT_CATALOG)).alias("catalog"),
        F.col("schema"),
        F.when(alias.isNotNull() & (alias != F.lit("")), alias).otherwise(F.col("name")).alias("relation"),
    ]


def declared_relations(registry: DataFrame) -> DataFrame:
    """Distinct (catalog, schema, relation) of models, seeds and snapshots, with node counts."""
    return (
        registry.where(buildable())
        .select(*relation_columns())
        .groupBy("catalog", "schema", "relation")
        .agg(F.count(F.lit(1)).alias("nodes"))
    )


def listed_edges(registry: DataFrame) -> DataFrame:
    """(child_id, parent_id) for every distinct id listed in ``depends_on``, known or not."""
    return registry.select(
        F.col("unique_id").alias("child_id"), F.explode(F.array_distinct("depends_on")).alias("parent_id")
    ).where(F.col("parent_id").isNotNull())


def parent_edges(registry: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Edges between registry nodes: listed parents that are themselves in the registry.

    ``nodes`` restricts both ends to a subset (for example eligible nodes).
    """
    nodes = registry if nodes is None else nodes
    ids = nodes.select(F.col("unique_id"))
    edges = listed_edges(nodes)
    return edges.join(ids.withColumnRenamed("unique_id", "parent_id"), "parent_id", "left_semi").select(
        "child_id", "parent_id"
    )

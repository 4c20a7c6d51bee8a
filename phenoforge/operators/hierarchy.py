"""Rebuilding the transitively closed concept hierarchy from direct parent links.

The closure is built by path length: frontier ``F_k`` holds the distinct (ancestor, descendant)
pairs joined by a path of exactly ``k`` edges, and ``F_{k+1}`` extends each of them by one parent
link. On a directed acyclic hierarchy every path is simple, so the shortest and longest path of a
pair are the first and last ``k`` at which it appears. Each frontier is checkpointed to the
shared checkpoint folder, so lineage stays one iteration deep and a lost executor costs at most
one step. The number of iterations is the depth of the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.session import cut_lineage, sized_lookup


class HierarchyCycleError(ValueError):
    """The parent links contain a cycle, so longest simple paths are not defined by iteration."""


def parent_links(concept_relationship: DataFrame) -> DataFrame:
    """Valid 'Is a' links as (child, parent)."""
    return (
        concept_relationship.where((F.col("relationship_id") == "Is a") & F.col("invalid_reason").isNull())
        .select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent"))
        .distinct()
    )


def closure_from_links(links: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (ancestor, descendant) pairs with shortest and longest path lengths; self pairs at 0.

    Raises :class:`HierarchyCycleError` when a concept reaches itself through one or more links.
    """
    nodes = links.select(F.col("child").alias("c")).union(links.select(F.col("parent").alias("c"))).distinct()
    edges, n_edges = sized_lookup(links)
    frontier = cut_lineage(nodes.select(F.col("c").alias("anc"), F.col("c").alias("desc")))
    levels = [frontier.select("anc", "desc", F.lit(0).alias("k"))]
    k = 0
    limit = max_depth if max_depth is not None else n_edges + 1
    while True:
        k += 1
        step = (
            frontier.join(edges, frontier["anc"] == edges["child"])
            .select(F.col("parent").alias("anc"), F.col("desc"))
            .distinct()
        )
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            break
        if frontier.where(F.col("anc") == F.col("desc")).limit(1).count() > 0:
            raise HierarchyCycleError("The parent links contain a cycle")
        if k > limit:
            raise HierarchyCycleError("The hierarchy is deeper than its number of links")
        levels.append(frontier.select("anc", "desc", F.lit(k).alias("k")))
    all_levels = levels[0]
    for level in levels[1:]:
        all_levels = all_levels.unionByName(level)
    return all_levels.groupBy("anc", "desc").agg(
        F.min("k").cast("int").alias("min_levels_of_separation"),
        F.max("k").cast("int").alias("max_levels_of_separation"),
    ).select(
        F.col("anc").alias("ancestor_concept_id"),
        F.col("desc").alias("descendant_concept_id"),
        "min_levels_of_separation",
        "max_levels_of_separation",
    )


def concept_closure_from_relationships(concept_relationship: DataFrame) -> DataFrame:
    return closure_from_links(parent_links(concept_relationship))


def hierarchy_closure_check(rebuilt: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Every pair on which the rebuilt closure and the supplied ancestor table disagree."""
    keys = ["ancestor_concept_id", "descendant_concept_id"]
    left = rebuilt.select(
        *keys,
        F.col("min_levels_of_separation").alias("rebuilt_min"),
        F.col("max_levels_of_separation").alias("rebuilt_max"),
        F.lit(True).alias("_l"),
    )
    right = concept_ancestor.select(
        *keys,
        F.col("min_levels_of_separation").cast("int").alias("given_min"),
        F.col("max_levels_of_separation").cast("int").alias("given_max"),
        F.lit(True).alias("_r"),
    )
    j = left.join(right, keys, "full_outer")
    issue = (
        F.when(F.col("_r").isNull(), F.lit("missing"))
        .when(F.col("_l").isNull(), F.lit("extra"))
        .when(
            ~F.col("rebuilt_min").eqNullSafe(F.col("given_min")) | ~F.col("rebuilt_max").eqNullSafe(F.col("given_max")),
            F.lit("levels"),
        )
    )
    return j.select(*keys, issue.alias("issue"), "rebuilt_min", "rebuilt_max", "given_min", "given_max").where(
        F.col("issue").isNotNull()
    )

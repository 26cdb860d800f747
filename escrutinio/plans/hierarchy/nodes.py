"""Tables and checks derived from the nodes of the ingested lists."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir
from escrutinio.functions.text import slug
from escrutinio.operators.groups import with_group_totals
from escrutinio.operators.hierarchy import (
    NODE_KEY,
    TREE_KEY,
    list_nodes,
    listed_names,
    triage_lists,
)
from escrutinio.plans.inputs import build_election_scope, read_hierarchy, read_lists
from escrutinio.sinks.quarantine import rejects, write_quarantine
from escrutinio.vocabulary import (
    COMUNA,
    FIRST_BALLOT,
    LEVELS,
    PRESIDENT,
    REGION,
    RUNOFF,
    TABLE,
    levels_between,
    path_columns,
)


def division_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten all root and child lists into one table of nodes, including unreachable ones."""
    columns = (
        "ronda",
        "address",
        "code",
        "election",
        "level",
        "parent_code",
        "name",
        "first_seen",
    )
    nodes, unreadable = triage_lists(read_lists(spark, data_dir), *columns)
    write_quarantine(
        resolve_output_dir(spark, output), rejects(unreadable, "list_docs")
    )
    return nodes


def hierarchy_paths(
    spark: SparkSession, data_dir: str, leaf: str | None = None, top: str | None = None
) -> DataFrame:
    """List every root-to-leaf path as codes and names, without reading result documents.

    Without `leaf`, each election is traversed to the lowest level at which it is published. Without `top`,
    paths start at the regions and, as on the legacy site, at the comunas. Levels missing from a path are null.
    """
    levels = levels_between(top or REGION, leaf or TABLE)
    hierarchy = read_hierarchy(spark, data_dir, F.col("level").isin(*levels))
    root_levels = (
        [top] if top else [root for root in (REGION, COMUNA) if root in levels]
    )
    path_dfs = (
        hierarchy.leaves(hierarchy.listed(root), root, leaf) for root in root_levels
    )
    paths = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), path_dfs
    )
    return paths.select(*TREE_KEY, *path_columns(levels[-1], levels[0]))


def node_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an ASCII slug for every node name. `n_names` above 1 indicates a slug collision."""
    names = listed_names(read_lists(spark, data_dir))
    slugs = materialize(names.withColumn("slug", slug("name")))
    return with_group_totals(slugs, ["slug"], n_names=F.count("*"))


def _collect_parent_codes() -> Column:
    return F.array_join(F.sort_array(F.collect_list("parent_code")), ",")


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes listed under multiple parents, whose votes a traversal would double-count."""
    children = list_nodes(read_lists(spark, data_dir, F.col("parent_code").isNotNull()))
    nodes = children.groupBy(*NODE_KEY).agg(
        F.count("*").alias("n_parents"),
        _collect_parent_codes().alias("parents"),
        F.size(F.collect_set("name")).cast("bigint").alias("n_names"),
    )
    return nodes.filter("n_parents > 1")


def hierarchy_round_changes(
    spark: SparkSession, data_dir: str, election: str = PRESIDENT
) -> DataFrame:
    """List the nodes that were added, removed, moved or renamed between first ballot and runoff."""
    scope = (
        build_election_scope(election)
        & F.col("ronda").isin(FIRST_BALLOT, RUNOFF)
        & F.col("parent_code").isNotNull()
    )
    nodes_by_ronda = (
        list_nodes(read_lists(spark, data_dir, scope))
        .groupBy("code", "level", "ronda")
        .agg(
            _collect_parent_codes().alias("parents"),
            F.min_by("name", "parent_code").alias("name"),
        )
    )
    pivot_columns = {
        f"{column}_{ronda}": F.max(F.when(F.col("ronda") == ronda, F.col(column)))
        for column in ("parents", "name")
        for ronda in (FIRST_BALLOT, RUNOFF)
    }
    change_type = (
        F.when(F.col("parents_pv").isNull(), "added")
        .when(F.col("parents_sv").isNull(), "removed")
        .when(F.expr("parents_pv != parents_sv"), "moved")
        .when(F.expr("name_pv IS DISTINCT FROM name_sv"), "renamed")
    )
    nodes = nodes_by_ronda.groupBy("code", "level").agg(
        *(expr.alias(name) for name, expr in pivot_columns.items())
    )
    return nodes.select(
        "level", "code", change_type.alias("change"), *pivot_columns
    ).filter("change IS NOT NULL")


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a closure table of every node's ancestors, so a subtree can be selected or aggregated with one join.

    `distance` counts the edges between ancestor and node, and `n_chains` the distinct paths. The table is built
    top-down from each level's parents and their ancestors, so each level is joined only once.
    """
    hierarchy = read_hierarchy(spark, data_dir, F.col("parent_code").isNotNull())
    ancestor_columns = ["ancestor_level", "ancestor_code"]
    closure_key = [*TREE_KEY, *ancestor_columns, "level", "code", "distance"]
    level_closures: list[DataFrame] = []
    for parent_level, level in pairwise(LEVELS):
        edges = hierarchy.nodes.filter(f"level = '{level}'").select(
            *NODE_KEY, "parent_code"
        )
        closure = edges.selectExpr(
            *NODE_KEY,
            f"'{parent_level}' AS ancestor_level",
            "parent_code AS ancestor_code",
            "1 AS distance",
            "1L AS n_chains",
        )
        if level_closures:
            parent_closure = level_closures[-1].selectExpr(
                *TREE_KEY,
                *ancestor_columns,
                "code AS parent_code",
                "distance + 1 AS distance",
                "n_chains",
            )
            indirect_ancestors = hierarchy.for_join(edges, level).join(
                parent_closure, ["parent_code", *TREE_KEY]
            )
            closure = closure.unionByName(
                indirect_ancestors.groupBy(*closure_key).agg(
                    F.sum("n_chains").alias("n_chains")
                )
            )
        level_closures.append(closure.select(*closure_key, "n_chains"))
    return reduce(DataFrame.union, level_closures)

"""Reconcile the hierarchy traversal with every ingested list, including whole-level and level-skipping lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, staged, run_concurrently
from escrutinio.functions.addresses import address_of, list_scope, root_list_address
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.operators.groups import join_summary, disable_broadcast
from escrutinio.operators.hierarchy import NODE_KEY, TREE_KEY, Hierarchy
from escrutinio.sinks.exports import write_table
from escrutinio.sources.json_documents import LIST, validate_json
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import COMUNA, PLACE, REGION, TABLE

_LIST_KEY = ["ronda", "address", "election", "level", "form"]
_SCOPE_KEY = [*TREE_KEY, "level", "parent_level", "parent_code"]
_MEMBERSHIP_SCHEMA = (
    "struct<level: string, code: string, parent_level: string, parent_code: string>"
)


def _extract_memberships(paths: DataFrame, level_pairs: Sequence[Row]) -> DataFrame:
    """For each path and (level, parent level) pair, return the `code` at that level and the scope that should list it."""
    membership_structs = (
        F.struct(
            F.lit(level),
            f"{level}_c",
            F.lit(parent),
            f"{parent}_c" if parent else F.lit(None),
        ).cast(_MEMBERSHIP_SCHEMA)
        for level, parent in level_pairs
    )
    memberships = paths.select(
        *TREE_KEY,
        F.inline(F.array(*membership_structs).cast(f"array<{_MEMBERSHIP_SCHEMA}>")),
    )
    return memberships.filter(
        "code IS NOT NULL AND (parent_level IS NULL OR parent_code IS NOT NULL)"
    )


def _get_reachable_memberships(
    hierarchy: Hierarchy, level_pairs: Sequence[Row]
) -> DataFrame:
    """Return the memberships on all paths from the regions and the legacy site's comunas, including incomplete paths."""
    comunas = hierarchy.descend(hierarchy.listed(REGION), REGION, COMUNA, "left")
    comunas = comunas.unionByName(hierarchy.listed(COMUNA), allowMissingColumns=True)
    places = hierarchy.descend(comunas, COMUNA, PLACE, "left")
    area_memberships = _extract_memberships(
        places, [pair for pair in level_pairs if pair.level != TABLE]
    )
    table_memberships = _extract_memberships(
        hierarchy.descend(places, PLACE, TABLE),
        [pair for pair in level_pairs if pair.level == TABLE],
    )
    return area_memberships.distinct().union(table_memberships)


def walk_list_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare every readable list with the nodes reachable by traversal at its level and under its parent.

    Exports follow only root and child lists, so they silently miss nodes found only in a `whole` or `skip`
    list. For each list, `n_nodes` counts its nodes, `n_not_walked` the unreachable ones, and `n_not_listed`
    the reachable codes it omits. Chunks and mirrors of a list are merged. Codes found on only one side are
    written to `<output>/differences` with their list and the `side` that has them: `list` or `walk`.
    """
    downloads = read_documents(spark, data_dir, "list_docs").withColumn(
        "address", address_of()
    )
    fetches = validate_json(
        with_columns_evaluated_once(downloads, **list_scope()).filter(
            "form IS NOT NULL"
        ),
        LIST,
    )
    # Append a null code as a sentinel so that every list has a row of its own, even if it is empty.
    codes = F.explode(F.array_append("doc.c", F.lit(None).cast("string"))).alias("code")
    entries = staged(
        fetches.filter("readable")
        .select("address", "form", *_SCOPE_KEY, codes)
        .distinct(),
        ["level"],
    )
    lists = entries.filter("code IS NULL").drop("code")
    listed = entries.filter("code IS NOT NULL")

    traversable = listed.filter(
        (F.col("form") == "child")
        | (F.col("address") == root_list_address("election", "level"))
    )
    nodes = traversable.selectExpr(*NODE_KEY, "string(null) AS name", "parent_code")
    # Seven levels give at most 28 (level, parent level) pairs. Paths are exploded only for the ingested pairs.
    hierarchy, level_pairs = run_concurrently(
        spark,
        lambda: Hierarchy.measured(nodes, fetches.filter("NOT readable")),
        lambda: lists.select("level", "parent_level").distinct().collect(),
    )
    reachable = join_summary(
        _get_reachable_memberships(hierarchy, level_pairs),
        disable_broadcast(lists),
        _SCOPE_KEY,
    )

    combined = listed.selectExpr(*_LIST_KEY, "code", "true AS is_listed").union(
        reachable.selectExpr(*_LIST_KEY, "code", "false")
    )
    side = F.when(F.bool_and("is_listed"), "list").when(~F.bool_or("is_listed"), "walk")
    differences = (
        combined.groupBy(*_LIST_KEY, "code")
        .agg(side.alias("side"))
        .filter("side IS NOT NULL")
    )
    differences = write_table(
        differences, f"{resolve_output_dir(spark, output)}/differences"
    )
    return (
        entries.select(*_LIST_KEY, "code")
        .unionByName(differences.drop("code"), allowMissingColumns=True)
        .groupBy(*_LIST_KEY)
        .agg(
            F.count("code").alias("n_nodes"),
            F.count_if(F.col("side") == "list").alias("n_not_walked"),
            F.count_if(F.col("side") == "walk").alias("n_not_listed"),
        )
    )

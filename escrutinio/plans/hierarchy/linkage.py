"""Record linkage for polling places and tables that were coded or merged differently across elections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, run_concurrently
from escrutinio.functions.columns import ColumnOrName
from escrutinio.functions.text import booths, normalize_name, null_as_empty
from escrutinio.operators.components import connected_components
from escrutinio.operators.groups import join_summary, with_group_totals
from escrutinio.operators.spelling import match_closest_spelling
from escrutinio.operators.standing import INGESTION_ORDER
from escrutinio.operators.versions import get_latest_records
from escrutinio.plans.inputs import build_election_scope, read_hierarchy
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import (
    COMUNA,
    FIRST_BALLOT,
    OLD_SITE,
    PLACE,
    PRESIDENT,
    REGION,
    TABLE,
)


def place_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each polling place on the legacy site to the current place with the most similar name.

    Only comunas kept their codes, so the blocking key is the comuna code and the unit name.
    Case, accents and punctuation are ignored. An unmatched place has a null `new_code`.
    """
    scope = (
        build_election_scope(PRESIDENT)
        & F.col("ronda").isin(OLD_SITE, FIRST_BALLOT)
        & (F.col("level") != TABLE)
    )
    hierarchy = read_hierarchy(spark, data_dir, scope)

    def get_places(ronda: str, root_level: str) -> DataFrame:
        paths = hierarchy.paths(PLACE, root_level).filter(F.col("ronda") == ronda)
        unit_name, place_name = (
            null_as_empty(normalize_name(column))
            for column in ("circ_electoral_d", "locales_d")
        )
        return materialize(
            paths.select(
                "comunas_c",
                unit_name.alias("unit"),
                place_name.alias("name"),
                "locales_c",
            )
        )

    old_places, new_places = run_concurrently(
        spark,
        lambda: get_places(OLD_SITE, COMUNA),
        lambda: get_places(FIRST_BALLOT, REGION),
    )
    blocking_key = ["comunas_c", "unit"]
    matches = match_closest_spelling(
        old_places, new_places.toDF(*blocking_key, "known", "code"), blocking_key
    )
    return (
        join_summary(old_places, matches, [*blocking_key, "name"], "left")
        .groupBy("comunas_c", F.col("locales_c").alias("old_code"))
        .agg(
            F.min(
                F.when(F.col("code").isNotNull(), F.struct("distance", "code"))
            ).alias("best")
        )
        .selectExpr("comunas_c", "old_code", "best.code AS new_code", "best.distance")
    )


def _build_node_id(*id_columns: ColumnOrName) -> Column:
    """Build a graph node ID for a polling table or booth that is unique across places."""
    return F.to_json(F.array("locales_c", *id_columns))


def fused_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest groups of polling tables that cover the same booths in every ronda.

    Booths are merged differently from one ronda to the next, so only such groups can be compared.
    They are the connected components of the graph that links each table to its booths.
    """
    table_key = ["ronda", "locales_c", "mesas_c"]
    latest = get_latest_records(
        read_table(spark, data_dir, "vote_rows"), table_key[::-1], INGESTION_ORDER
    )
    tables = latest.select(
        *table_key,
        _build_node_id("ronda", "mesas_c").alias("node"),
        booths("mesas_d").alias("booths")
    )
    # Co-locate each place's edges so its components resolve in one pass, unless the place is too large for one task.
    tables = materialize(
        tables.hint("rebalance", "locales_c").sortWithinPartitions("locales_c")
    )
    edges = tables.withColumn("booth", F.explode("booths")).select(
        "node", _build_node_id("booth").alias("booth")
    )

    nodes = tables.join(connected_components(edges), "node", "full")
    nodes = materialize(
        nodes.select(*table_key, F.coalesce("component", "node").alias("component"))
    )
    groups = with_group_totals(
        nodes,
        ["component"],
        group_id=F.min(F.concat("ronda", F.lit(":"), "mesas_c")),
        n_tables=F.count("mesas_c"),
        n_booths=F.count_if(F.col("mesas_c").isNull()),
    )
    return groups.filter("mesas_c IS NOT NULL").drop("component")

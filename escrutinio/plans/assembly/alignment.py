"""Voting alignment between members: pairwise agreement, voting blocs and one-dimensional ideal points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.functions.numbers import share
from escrutinio.operators.agreement import agreement_counts, ballot_masks
from escrutinio.operators.assembly import ballots
from escrutinio.operators.components import connected_components
from escrutinio.operators.groups import with_group_totals
from escrutinio.operators.ideal_points import estimate_ideal_points
from escrutinio.sources.tables import read_documents


def _read_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ballots(read_documents(spark, data_dir, "committee_docs"))


def member_agreement(
    spark: SparkSession, data_dir: str, min_shared: int = 10
) -> DataFrame:
    """Compute the agreement rate for each pair of members who share at least `min_shared` roll calls."""
    pairs = agreement_counts(ballot_masks(_read_ballots(spark, data_dir)), min_shared)
    return pairs.withColumn("agreement", share("n_agreed", "n_shared"))


def voting_blocs(
    spark: SparkSession, data_dir: str, min_shared: int = 10, min_percent: int = 90
) -> DataFrame:
    """Group members into blocs: connected components of pairs who agree in at least `min_percent` of shared roll calls.

    Each bloc is labelled with the member name that sorts first. A member with no edges forms a singleton bloc.
    """
    masks = ballot_masks(_read_ballots(spark, data_dir))
    aligned_pairs = agreement_counts(masks, min_shared).filter(
        100 * F.col("n_agreed") >= min_percent * F.col("n_shared")
    )
    edges = materialize(aligned_pairs.select("member_a", "member_b"))
    endpoints = edges.selectExpr(
        "explode(array(member_a, member_b)) AS node", "1 AS links"
    )
    degrees = (
        endpoints.union(masks.selectExpr("name", "0"))
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    blocs = degrees.join(connected_components(edges), "node", "left").selectExpr(
        "node AS convencional", "coalesce(component, node) AS bloc", "n_links"
    )
    blocs_with_size = with_group_totals(blocs, ["bloc"], bloc_size=F.count("*"))
    return blocs_with_size.select("convencional", "bloc", "bloc_size", "n_links")


def member_ideal_points(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Estimate each member's ideal point on an axis that separates `Si` from `No` votes in most roll calls."""
    return estimate_ideal_points(_read_ballots(spark, data_dir), seed)

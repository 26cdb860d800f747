"""Shared readers that load and prepare the ingested tables for jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import run_concurrently
from escrutinio.functions.addresses import leaf_level, unit_file_name
from escrutinio.operators.documents import result_fetches
from escrutinio.operators.groups import broadcast_if_small
from escrutinio.operators.hierarchy import (
    TREE_KEY,
    Hierarchy,
    unit_list_to_paths,
    list_fetches,
)
from escrutinio.operators.standing import (
    get_latest_candidate_votes,
    standing_turnout,
    standing_votes,
)
from escrutinio.sinks.quarantine import rejects, split_documents_and_rejects
from escrutinio.sources.csv_files import parse_csv_files
from escrutinio.sources.tables import read_documents, read_table

# A job's input filter: a predicate, or a DataFrame of the rondas and elections to include.
Scope = Column | DataFrame | None


def _filter_by_scope(df: DataFrame, scope: Scope) -> DataFrame:
    if isinstance(scope, DataFrame):
        return df.join(scope, list(TREE_KEY), "left_semi")
    return df if scope is None else df.filter(scope)


def build_election_scope(election: str, ronda: str | None = None) -> Column:
    """Build a predicate that matches one election, optionally limited to one ronda."""
    scope = F.col("election") == election
    return scope if ronda is None else scope & (F.col("ronda") == ronda)


def get_election_scope(df: DataFrame) -> DataFrame:
    """Return the distinct ronda and election pairs in `df` as a scope."""
    return broadcast_if_small(df.select(*TREE_KEY).distinct())


def read_lists(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    """Read and validate the fetches in `list_docs`."""
    return _filter_by_scope(
        list_fetches(read_documents(spark, data_dir, "list_docs")), scope
    )


def read_hierarchy(
    spark: SparkSession, data_dir: str, scope: Scope = None
) -> Hierarchy:
    """Build a traversable hierarchy from the nodes in `list_docs`."""
    return Hierarchy.of(read_lists(spark, data_dir, scope))


def read_results(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    """Read and validate the fetches in `result_docs`."""
    return _filter_by_scope(
        result_fetches(read_documents(spark, data_dir, "result_docs")), scope
    )


def read_unit_files(
    spark: SparkSession, data_dir: str, scope: Scope = None
) -> DataFrame:
    """Read and parse the CSV files in `unit_files`."""
    return _filter_by_scope(
        parse_csv_files(read_documents(spark, data_dir, "unit_files")), scope
    )


def read_saved_units(
    spark: SparkSession, data_dir: str, scope: Scope = None
) -> DataFrame:
    """Read the distinct units in `level_cache` as paths with their `file_name`."""
    cached_units = _filter_by_scope(read_table(spark, data_dir, "level_cache"), scope)
    return unit_list_to_paths(cached_units).withColumn("file_name", unit_file_name())


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest records in `vote_rows`, including summary rows."""
    return standing_votes(read_table(spark, data_dir, "vote_rows"))


def read_candidate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest candidate records in `vote_rows`."""
    return get_latest_candidate_votes(read_table(spark, data_dir, "vote_rows"))


def read_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest records in `turnout_rows`."""
    return standing_turnout(read_table(spark, data_dir, "turnout_rows"))


@dataclass(frozen=True)
class SiteData:
    """Inputs to a landing job: the hierarchy, the latest leaf documents and the rejected records."""

    hierarchy: Hierarchy
    documents: DataFrame
    rejects: DataFrame


def read_site(
    spark: SparkSession, data_dir: str, scope: Scope = None, leaf: str | None = None
) -> SiteData:
    """Parse the hierarchy and the documents at `leaf`, which defaults to each election's lowest level."""
    is_leaf = F.col("level") == (leaf or leaf_level())
    hierarchy, (documents, result_rejects) = run_concurrently(
        spark,
        lambda: read_hierarchy(spark, data_dir, scope),
        lambda: split_documents_and_rejects(
            read_results(spark, data_dir, scope).filter(is_leaf)
        ),
    )
    return SiteData(
        hierarchy,
        documents,
        rejects(hierarchy.unreadable, "list_docs").union(result_rejects),
    )

"""Crawl coverage reports: download inventory, pending addresses and orphaned documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir
from escrutinio.functions.addresses import (
    classify_address,
    address_of,
    child_list_address,
    leaf_level,
    result_address,
    build_url,
)
from escrutinio.functions.numbers import period_start, total
from escrutinio.operators.documents import candidate_votes, with_tally
from escrutinio.operators.hierarchy import NODE_KEY
from escrutinio.operators.versions import current
from escrutinio.plans.inputs import read_hierarchy, read_lists, read_results
from escrutinio.sinks.exports import write_table
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import LEVELS, TABLE

# 2^14 registers keep the HyperLogLog standard error below 1%.
_SKETCH_PRECISION = 14


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("list_docs", "result_docs", "legacy_docs")
    source_dfs = (
        read_table(spark, data_dir, table).withColumn("source", F.lit(table))
        for table in tables
    )
    return reduce(DataFrame.union, source_dfs).withColumn("address", address_of())


def fetch_frontier(
    spark: SparkSession,
    data_dir: str,
    host: str = "results.example",
    output: str | None = None,
) -> DataFrame:
    """Return the crawl frontier: the addresses required next that have no readable download yet.

    Every reachable node requires its child list or, at the leaf level, its results.
    `attempts` counts the failed downloads. `<output>/frontier` also includes the full URLs on `host`.
    """
    is_leaf = F.col("level") == leaf_level()
    node_columns = ("election", "level", "code")
    required_addresses = (
        read_hierarchy(spark, data_dir)
        .reached()
        .filter(is_leaf | (F.col("level") != TABLE))
        .withColumn("wanted", F.when(is_leaf, "result").otherwise("list"))
        .withColumn(
            "address",
            F.when(is_leaf, result_address(*node_columns)).otherwise(
                child_list_address(*node_columns)
            ),
        )
    )
    join_key = ["address", "ronda", "wanted"]
    downloads = {
        "list": read_lists(spark, data_dir),
        "result": read_results(spark, data_dir, is_leaf),
    }
    lists, results = (
        fetches.withColumn("wanted", F.lit(doc_type)).selectExpr(
            *join_key, "if(readable, null, fetch_id) AS failure"
        )
        for doc_type, fetches in downloads.items()
    )
    outcomes = lists.union(results).distinct()
    status = outcomes.groupBy(*join_key).agg(
        F.count("failure").alias("attempts"), F.expr("any(failure IS NULL) AS landed")
    )
    frontier = (
        required_addresses.join(status, join_key, "left")
        .filter("landed IS NOT TRUE")
        .withColumns({"attempts": F.zeroifnull("attempts"), "url": build_url(host)})
        .select("ronda", "address", *node_columns, "wanted", "attempts", "url")
    )
    return write_table(frontier, f"{resolve_output_dir(spark, output)}/frontier").drop(
        "url"
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all downloads by the election, action and level parsed from their addresses."""
    fetches = (
        _read_downloads(spark, data_dir)
        .select(
            "fetch_id",
            "source",
            "ronda",
            "address",
            "fetched_at",
            F.octet_length("body").alias("body_bytes"),
        )
        .distinct()
    )
    address_stats = fetches.groupBy("source", "ronda", "address").agg(
        F.count("*").alias("n_fetches"),
        total("body_bytes").alias("body_bytes"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return (
        address_stats.withColumns(classify_address())
        .groupBy("source", "ronda", "election", "action", "level")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.count("*").alias("n_addresses"),
            F.sum("body_bytes").alias("body_bytes"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def distinct_documents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly and cumulative number of distinct addresses requested.

    Each hour is aggregated map-side into a HyperLogLog sketch, so no addresses are shuffled.
    """
    hourly_sketches = (
        _read_downloads(spark, data_dir)
        .groupBy("ronda", period_start("fetched_at", 60).alias("hour_start"))
        .agg(F.hll_sketch_agg(F.xxhash64("address"), _SKETCH_PRECISION).alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("ronda").orderBy("hour_start")
    )
    return hourly_sketches.select(
        "ronda",
        "hour_start",
        F.hll_sketch_estimate("sketch").alias("in_hour"),
        F.hll_sketch_estimate(cumulative_sketch).alias("so_far"),
    )


def orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current result documents of unreachable nodes, with the votes that exports therefore omit."""
    fetches = with_tally(read_results(spark, data_dir, F.col("level").isin(*LEVELS)))
    documents = current(fetches.withColumn("votos", candidate_votes()), NODE_KEY[::-1])
    orphans = documents.join(
        read_hierarchy(spark, data_dir).reached(), list(NODE_KEY[::-1]), "left_anti"
    )
    return orphans.select(*NODE_KEY, "fetch_id", "votos")

"""Estimate the national result from a sample of polling tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir
from escrutinio.functions.numbers import share, total
from escrutinio.operators.groups import with_rank
from escrutinio.plans.inputs import read_candidate_votes
from escrutinio.sinks.exports import write_table

# Hashes are ranked in 2^12 range buckets, so each task sorts only a small fraction of a region.
_BAND_BITS = 12


def sample_tables_by_region(
    tables: DataFrame, seed: int, one_in_n: int = 10, min_samples: int = 30
) -> DataFrame:
    """Draw an exact-size sample of polling tables, stratified by region, and add the sampling `weight`.

    Tables are ranked by a seeded hash of their key and the lowest hashes are selected, so the
    sample is deterministic regardless of row order or task retries.
    """
    region_key = ["ronda", "regiones_c"]
    hashed = tables.withColumn(
        "ticket", F.xxhash64(F.lit(seed), *region_key, "mesas_c")
    )
    ranked = with_rank(
        hashed,
        region_key,
        F.shiftright("ticket", 64 - _BAND_BITS),
        ["ticket", "mesas_c"],
    )
    sample_size = F.least(
        "group_size",
        F.greatest(F.ceil(F.col("group_size") / one_in_n), F.lit(min_samples)),
    )
    return ranked.filter(F.col("rank") <= sample_size).select(
        *tables.columns, share("group_size", sample_size).alias("weight")
    )


def quick_count(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Estimate each candidate's national share from a 10% sample of each region's polling tables (minimum 30).

    The sampled tables are written to `<output>/sample` with their tallies and weights.
    """
    tables = materialize(
        read_candidate_votes(spark, data_dir)
        .groupBy("mesas_c", "regiones_c", "ronda")
        .agg(F.collect_list(F.struct("opcion", "votos")).alias("tally"))
    )
    sample = write_table(
        sample_tables_by_region(tables, seed),
        f"{resolve_output_dir(spark, output)}/sample",
    )
    # Include all tables with zero weight to retain unsampled candidates and to count the population.
    weighted = tables.withColumn("weight", F.lit(0.0)).unionByName(sample)
    table_counts = weighted.groupBy("ronda").agg(
        F.count_if(F.col("weight") == 0).alias("n_tables"),
        F.count_if(F.col("weight") > 0).alias("n_sampled"),
    )
    votes = (
        weighted.select("ronda", "weight", F.inline("tally"))
        .groupBy("ronda", "opcion")
        .agg(total(F.col("weight") * F.col("votos")).alias("votos"))
        .withColumn(
            "share", share("votos", F.sum("votos").over(Window.partitionBy("ronda")))
        )
    )
    return votes.join(table_counts, "ronda").select(
        "ronda", "opcion", "n_tables", "n_sampled", "share"
    )

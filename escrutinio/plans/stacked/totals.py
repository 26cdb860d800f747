"""Aggregate votes and turnout by area and polling table type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir
from escrutinio.functions.numbers import share, total
from escrutinio.functions.text import table_type
from escrutinio.operators.hierarchy import areas
from escrutinio.plans.inputs import read_candidate_votes, read_turnout, read_votes
from escrutinio.sinks.exports import write_table
from escrutinio.vocabulary import COMUNA, COUNTRY, PLACE, REGION, levels_between

_PERCENTILES = (5, 25, 50, 75, 95)


def level_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up votes at every level from polling place to country and write them to `<output>/totals`.

    Rows are pre-aggregated by polling place, so only those subtotals are exploded to all seven levels.
    `n_uncounted` is the number of polling tables without a valid vote count.
    """
    levels = levels_between(REGION, PLACE)
    metrics = {
        "votos": total("votos"),
        "n_tables": F.count("*"),
        "n_uncounted": F.count_if(F.col("votos").isNull()),
    }
    totals = (
        read_votes(spark, data_dir)
        .groupBy("ronda", *(f"{level}_c" for level in levels), "opcion")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .select("ronda", "opcion", *metrics, areas(COUNTRY, *levels))
        .groupBy("ronda", "level", "code", "opcion")
        .agg(*(total(name).alias(name) for name in metrics))
    )
    return write_table(
        totals, f"{resolve_output_dir(spark, output)}/totals", ["ronda", "level"]
    )


def votes_by_table_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's vote share at V, M and unmarked polling tables with their regional share."""
    region_key = ["ronda", "regiones_c"]
    totals = (
        read_candidate_votes(spark, data_dir)
        .groupBy(*region_key, table_type("mesas_d").alias("tipo_mesa"), "opcion")
        .agg(total("votos").alias("votos"))
    )
    type_votes, candidate_votes, region_votes = (
        F.sum("votos").over(Window.partitionBy(*region_key, *extra_keys))
        for extra_keys in (["tipo_mesa"], ["opcion"], [])
    )
    # Compute the region window first so that the two narrower windows reuse its shuffle.
    totals = totals.withColumn("region_votes", region_votes)
    shares = {
        "share": share("votos", type_votes),
        "region_share": share(candidate_votes, "region_votes"),
    }
    return totals.withColumns(shares).drop("region_votes")


def turnout_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout by comuna, region and country, per polling table type and overall (`all`)."""
    comuna_totals = (
        read_turnout(spark, data_dir)
        .dropna(subset=["electors", "voters"])
        .groupBy(
            "ronda", "regiones_c", "comunas_c", table_type("mesa").alias("tipo_mesa")
        )
        .agg(
            F.count("*").alias("n_tables"),
            F.sum("electors").alias("electors"),
            F.sum("voters").alias("voters"),
        )
    )
    totals = (
        comuna_totals.select("*", areas(COMUNA, REGION, COUNTRY))
        .withColumn("tipo_mesa", F.explode(F.array("tipo_mesa", F.lit("all"))))
        .groupBy("ronda", "level", "code", "tipo_mesa")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_tables", "electors", "voters")
            )
        )
    )
    return totals.withColumn("turnout", share("voters", "electors"))


def turnout_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Approximate five percentiles of polling table turnout per region, with relative rank error 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        share("voters", "electors"),
        [percent / 100 for percent in _PERCENTILES],
        accuracy,
    )
    region_quantiles = (
        read_turnout(spark, data_dir)
        .filter("voters IS NOT NULL AND electors > 0")
        .groupBy("ronda", "regiones_c")
        .agg(
            F.count("*").alias("n_tables"),
            F.map_from_arrays(F.lit(list(_PERCENTILES)), quantiles).alias("quantiles"),
        )
    )
    exploded_df = region_quantiles.select(
        "*", F.explode("quantiles").alias("percent", "turnout")
    )
    return exploded_df.select("ronda", "regiones_c", "percent", "n_tables", "turnout")

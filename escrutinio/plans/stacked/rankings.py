"""Candidate rankings and margins. Windows run over vote totals, so each partition holds one ballot's candidates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.functions.numbers import share, total
from escrutinio.plans.inputs import read_candidate_votes
from escrutinio.vocabulary import FIRST_BALLOT, RUNOFF


def national_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates in each round, with their vote share, majority flag and number of polling tables won."""
    table_window = Window.partitionBy("mesas_c", "ronda").orderBy(F.desc("votos"))
    is_winner = (F.row_number().over(table_window) == 1) & (
        F.col("votos") > F.zeroifnull(F.lead("votos").over(table_window))
    )
    totals = (
        read_candidate_votes(spark, data_dir)
        .withColumn("wins", is_winner)
        .groupBy("ronda", "opcion")
        .agg(total("votos").alias("votos"), F.count_if("wins").alias("tables_won"))
    )
    round_window = Window.partitionBy("ronda")
    valid_votes = F.sum("votos").over(round_window)
    return totals.select(
        "ronda",
        "opcion",
        "votos",
        share("votos", valid_votes).alias("share"),
        F.rank().over(round_window.orderBy(F.desc("votos"))).alias("place"),
        (2 * F.col("votos") > valid_votes).alias("majority"),
        "tables_won",
    )


def comuna_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner, runner-up and margin for each comuna, breaking ties by candidate name."""
    comuna_window = Window.partitionBy("ronda", "comunas_c")
    rank_window = comuna_window.orderBy(F.desc("votos"), "opcion")
    votes = read_candidate_votes(spark, data_dir)
    totals = votes.groupBy("ronda", "comunas_c", "opcion").agg(
        total("votos").alias("votos")
    )
    ranked = totals.select(
        "ronda",
        "comunas_c",
        F.col("opcion").alias("winner"),
        F.col("votos").alias("winner_votes"),
        F.lead("opcion").over(rank_window).alias("runner_up"),
        F.lead("votos").over(rank_window).alias("runner_up_votes"),
        F.sum("votos").over(comuna_window).alias("valid_votes"),
        F.row_number().over(rank_window).alias("place"),
    )
    margin = share(F.expr("winner_votes - runner_up_votes"), "valid_votes")
    return ranked.filter("place = 1").drop("place").withColumn("margin", margin)


def round_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runoff candidate's change in vote share from the first round, per comuna."""

    def sum_round_votes(ronda: str) -> Column:
        return F.sum(F.when(F.col("ronda") == ronda, F.zeroifnull("votos"))).alias(
            f"votes_{ronda}"
        )

    def compute_round_share(ronda: str) -> Column:
        return share(
            f"votes_{ronda}",
            F.sum(f"votes_{ronda}").over(Window.partitionBy("comunas_c")),
        )

    return (
        read_candidate_votes(spark, data_dir)
        .filter(F.col("ronda").isin(FIRST_BALLOT, RUNOFF))
        .groupBy("comunas_c", "opcion")
        .agg(sum_round_votes(FIRST_BALLOT), sum_round_votes(RUNOFF))
        .withColumns(
            {
                "share_pv": compute_round_share(FIRST_BALLOT),
                "share_sv": compute_round_share(RUNOFF),
            }
        )
        .filter("votes_sv IS NOT NULL")
        .withColumn("swing", F.expr("share_sv - share_pv"))
    )


def candidate_strongholds(
    spark: SparkSession, data_dir: str, top: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return each candidate's `top` polling places per region, ranked by vote share.

    Polling places with fewer than `min_votes` valid votes are excluded.
    """
    place_key = ["locales_c", "regiones_c", "ronda"]
    rank_window = Window.partitionBy("ronda", "regiones_c", "opcion").orderBy(
        F.desc("share"), F.desc("votos"), "locales_c"
    )
    return (
        read_candidate_votes(spark, data_dir)
        .groupBy(*place_key, "opcion")
        .agg(total("votos").alias("votos"))
        .withColumn("valid_votes", F.sum("votos").over(Window.partitionBy(*place_key)))
        .filter(F.col("valid_votes") >= min_votes)
        .withColumn("share", share("votos", "valid_votes"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            "ronda",
            "regiones_c",
            "opcion",
            "place",
            "locales_c",
            "votos",
            "valid_votes",
            "share",
        )
    )

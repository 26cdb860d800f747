"""Anomaly checks on the combined polling table results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.functions.numbers import share, total
from escrutinio.functions.text import is_candidate
from escrutinio.operators.groups import join_summary
from escrutinio.operators.turnout_join import TABLE_KEY
from escrutinio.plans.inputs import read_candidate_votes, read_turnout, read_votes
from escrutinio.vocabulary import TOTAL, VALID

# The 99th percentile of the chi-square distribution with nine degrees of freedom.
_CHI_SQUARE_CRITICAL_VALUE = 21.666


def turnout_vote_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose votes exceed their electors (`over_roll`) or differ from their voters (`voters_differ`)."""
    table_columns = ["ronda", "circ_electoral_c", "locales_c", "mesas_c", "mesas_d"]
    ballots = F.when(~F.col("opcion").isin(VALID, TOTAL), F.col("votos"))
    cast_votes = (
        read_votes(spark, data_dir)
        .groupBy(*table_columns)
        .agg(total(ballots).alias("cast_votes"))
    )
    cast_votes = cast_votes.withColumn("mesa", F.col("mesas_d"))
    problem = F.when(F.expr("cast_votes > electors"), "over_roll").when(
        F.expr("cast_votes != voters"), "voters_differ"
    )
    tables = join_summary(
        cast_votes,
        read_turnout(spark, data_dir).select(*TABLE_KEY, "electors", "voters"),
        TABLE_KEY,
    )
    check_results = tables.select(
        *table_columns, problem.alias("problem"), "cast_votes", "electors", "voters"
    )
    return check_results.filter("problem IS NOT NULL")


def outlier_tables(
    spark: SparkSession, data_dir: str, limit: float = 5.0, min_votes: int = 50
) -> DataFrame:
    """Flag polling tables where a candidate's vote share is an outlier within the polling place.

    `z` is the two-proportion test statistic. A place needs at least three tables, and both sides of
    the comparison need at least `min_votes`. Totals for the other tables are the place totals minus
    the table's own, which avoids a pairwise self-join.
    """
    place_key = ["locales_c", "ronda"]
    table_window = Window.partitionBy("mesas_c", *place_key)
    non_null_votes = read_candidate_votes(spark, data_dir).filter("votos IS NOT NULL")
    votes = materialize(
        non_null_votes.select(
            *place_key,
            "mesas_c",
            "opcion",
            "votos",
            F.sum("votos").over(table_window).alias("table_votes"),
            (F.col("opcion") == F.min("opcion").over(table_window)).alias(
                "stands_for_table"
            ),
        )
    )
    place_window = Window.partitionBy(*place_key)
    place_totals = (
        votes.groupBy(*place_key, "opcion")
        .agg(
            F.sum("votos").alias("candidate_votes"),
            F.count_if("stands_for_table").alias("n_tables"),
        )
        .withColumn("place_votes", F.sum("candidate_votes").over(place_window))
        .withColumn("n_tables", F.sum("n_tables").over(place_window))
        .filter(
            "n_tables >= 3 AND candidate_votes > 0 AND candidate_votes < place_votes"
        )
    )
    table_votes = F.col("table_votes")
    other_votes = F.expr("place_votes - table_votes")
    pooled_share = share("candidate_votes", "place_votes")
    std_error = F.sqrt(
        pooled_share
        * (1 - pooled_share)
        * (share(F.lit(1), table_votes) + share(F.lit(1), other_votes))
    )
    return (
        join_summary(votes, place_totals, [*place_key, "opcion"])
        .filter((table_votes >= min_votes) & (other_votes >= min_votes))
        .withColumns(
            {
                "share": share("votos", table_votes),
                "others_share": share(F.expr("candidate_votes - votos"), other_votes),
            }
        )
        .withColumn("z", share(F.expr("share - others_share"), std_error))
        .filter(F.abs("z") > limit)
        .select(
            "ronda",
            "locales_c",
            "mesas_c",
            "opcion",
            "votos",
            "share",
            "others_share",
            "z",
        )
    )


def copied_tallies(
    spark: SparkSession, data_dir: str, min_votes: int = 50
) -> DataFrame:
    """Find polling tables with identical tallies within a comuna, a sign of duplicate data entry.

    Tables are grouped by a hash of their full tally rather than compared pairwise. Those with fewer
    than `min_votes` are excluded, since small tallies can match by chance.
    """
    tables = (
        read_votes(spark, data_dir)
        .groupBy("mesas_c", "comunas_c", "ronda")
        .agg(
            F.sort_array(F.collect_list(F.struct("opcion", "votos"))).alias("tally"),
            total(F.when(is_candidate(), F.col("votos"))).alias("valid_votes"),
        )
        .filter(F.col("valid_votes") >= min_votes)
    )
    tables = materialize(tables.withColumn("tally", F.sha2(F.to_json("tally"), 256)))
    tally_key = ["tally", "comunas_c", "ronda"]
    groups = tables.groupBy(*tally_key).agg(
        F.min("mesas_c").alias("first_mesa"), F.count("*").alias("group_size")
    )
    duplicates = join_summary(tables, groups.filter("group_size > 1"), tally_key)
    return duplicates.select(
        "ronda", "comunas_c", "mesas_c", "first_mesa", "group_size", "valid_votes"
    )


def last_digit_test(
    spark: SparkSession, data_dir: str, min_tables: int = 50
) -> DataFrame:
    """Test the last digits of vote counts of ten or more for uniformity, per region and candidate.

    Fabricated counts tend to favour certain digits. A group is `uneven` if it has at least `min_tables`
    tables and fails the chi-square test at the 1% significance level.
    """
    digit_counts = F.array(
        *(F.expr(f"count_if(votos % 10 = {digit})") for digit in range(10))
    )
    groups = (
        read_candidate_votes(spark, data_dir)
        .filter("votos >= 10")
        .groupBy("ronda", "regiones_c", "opcion")
        .agg(F.count("*").alias("n_tables"), digit_counts.alias("digits"))
    )
    expected = F.col("n_tables") / 10
    chi_square = F.aggregate(
        "digits",
        F.lit(0.0),
        lambda acc, observed: acc + (observed - expected) ** 2 / expected,
    )
    is_non_uniform = (F.col("n_tables") >= min_tables) & (
        F.col("chi_square") > _CHI_SQUARE_CRITICAL_VALUE
    )
    return groups.withColumn("chi_square", chi_square).withColumn(
        "uneven", is_non_uniform
    )

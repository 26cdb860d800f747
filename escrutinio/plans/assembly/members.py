"""Match ballots, which identify the voter only by display name, to the listed members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, run_concurrently
from escrutinio.functions.text import normalize_name
from escrutinio.operators.assembly import CAST_OPTIONS, ballots, listed_members
from escrutinio.operators.groups import join_summary, with_group_totals
from escrutinio.operators.spelling import match_within_one_edit
from escrutinio.sources.tables import read_documents


def member_vote_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed member's ballots by option, across all committees.

    Members with the same name are indistinguishable: each is flagged `ambiguous` and gets all ballots under that name.
    """
    members = listed_members(read_documents(spark, data_dir, "assembly_lists")).select(
        "convencional_id", "nombre"
    )
    members = with_group_totals(
        materialize(members), ["nombre"], ambiguous=F.count("nombre") > 1
    )
    count_exprs = {
        f"n_{option.lower()}": F.count_if(F.col("opcion") == option)
        for option in CAST_OPTIONS
    }
    count_exprs["n_other"] = F.count("*") - F.count_if(
        F.col("opcion").isin(*CAST_OPTIONS)
    )
    vote_counts = (
        ballots(read_documents(spark, data_dir, "committee_docs"))
        .groupBy("comision_id", F.col("convencional").alias("nombre"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("nombre")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count("*").alias("n_committees"),
        )
    )
    return join_summary(members, vote_counts, ["nombre"], "left").fillna(0)


def voter_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ballot names that match no listed member, and suggest the closest member.

    Names are normalized to letters only and matched within an edit distance of 1. A member is suggested
    only if the closest match is unique.
    """

    def read_members() -> DataFrame:
        normalized_name = normalize_name(
            F.concat_ws("", "apellido_paterno", "apellido_materno", "nombres"), "A-Za-z"
        )
        member_rows = listed_members(read_documents(spark, data_dir, "assembly_lists"))
        name_columns = F.col("nombre").alias("convencional"), normalized_name.alias(
            "known"
        )
        return materialize(member_rows.select("convencional_id", *name_columns))

    def read_voters() -> DataFrame:
        ballots_by_name = ballots(
            read_documents(spark, data_dir, "committee_docs")
        ).groupBy("convencional")
        ballot_counts = ballots_by_name.agg(F.count("*").alias("n_ballots"))
        return materialize(
            ballot_counts.withColumn("name", normalize_name("convencional", "A-Za-z"))
        )

    members, voters = run_concurrently(spark, read_members, read_voters)
    unmatched_voters = voters.join(
        members.select("convencional").distinct(), "convencional", "left_anti"
    )
    members_by_name = members.groupBy("known").agg(
        F.count("*").alias("n_matches"), F.min("convencional_id").alias("member")
    )
    best_matches = (
        match_within_one_edit(unmatched_voters, members)
        .join(members_by_name, "known")
        .groupBy("name", "distance")
        .agg(F.sum("n_matches").alias("n_matches"), F.min("member").alias("member"))
        .groupBy("name")
        .agg(F.min(F.struct("distance", "n_matches", "member")).alias("best"))
    )
    return join_summary(unmatched_voters, best_matches, ["name"], "left").selectExpr(
        "convencional",
        "n_ballots",
        "best.distance",
        "coalesce(best.n_matches, 0) AS n_matches",
        "if(best.n_matches = 1, best.member, null) AS convencional_id",
    )

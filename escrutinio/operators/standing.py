"""Deduplicate stacked results, where a unit may have been ingested more than once, keeping the latest rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.text import count_of, is_candidate
from escrutinio.operators.profiles import votes_vector
from escrutinio.operators.turnout_join import TABLE_KEY
from escrutinio.operators.versions import get_latest_records
from escrutinio.vocabulary import BLANK, SPOILT, TURNOUT_TOTAL

INGESTION_ORDER = ("landed_at", "row_id")


def standing_votes(vote_rows: DataFrame) -> DataFrame:
    """Return the latest row for each round, polling table and `opcion`, with `votos` parsed as a count."""
    parsed = vote_rows.filter("opcion IS NOT NULL").withColumn(
        "votos", count_of("votos")
    )
    return get_latest_records(parsed, ("mesas_c", "opcion", "ronda"), INGESTION_ORDER)


def get_latest_tallies(vote_rows: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Aggregate one round's `standing_votes` by polling table into a candidate `votos` vector, `spoilt` and `blank`."""
    invalid_options = {"spoilt": SPOILT, "blank": BLANK}
    counts = (
        F.max(F.when(F.col("opcion") == option, F.col("votos"))).alias(name)
        for name, option in invalid_options.items()
    )
    votes = votes_vector(candidates, is_candidate()).alias("votos")
    return standing_votes(vote_rows).groupBy("mesas_c").agg(votes, *counts)


def get_latest_candidate_votes(vote_rows: DataFrame) -> DataFrame:
    """Return `standing_votes` excluding summary rows."""
    return standing_votes(vote_rows.filter(is_candidate()))


def standing_turnout(turnout_rows: DataFrame) -> DataFrame:
    """Return the latest turnout row for each labelled polling table, with parsed `electors` and `voters` counts."""
    latest = get_latest_records(
        turnout_rows.filter(F.col("mesa") != TURNOUT_TOTAL), TABLE_KEY, INGESTION_ORDER
    )
    return latest.withColumns(
        {"electors": count_of("total_electores"), "voters": count_of("total_votantes")}
    )

"""Write the validation report for the join between results and turnout."""

from pyspark.sql import DataFrame

from escrutinio.operators.turnout_join import summarize_join_checks, count_join_matches
from escrutinio.sinks.exports import write_table


class JoinMismatchError(ValueError):
    """Raised when a result row does not match exactly one turnout row."""


def write_join_check(
    results: DataFrame, turnout: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write `table_matches` and `join_verdict` under `output`, and return `table_matches`.

    If `strict` is set, a round that fails validation raises `JoinMismatchError`.
    """
    match_counts = write_table(
        count_join_matches(results, turnout), f"{output}/table_matches"
    )
    summary = write_table(summarize_join_checks(match_counts), f"{output}/join_verdict")
    if strict and (
        failed_round := summary.filter("NOT passed").orderBy("ronda").first()
    ):
        raise JoinMismatchError(
            f"In ronda {failed_round.ronda!r}, {failed_round.unmatched_tables} tables have no turnout row "
            f"and {failed_round.multiplied_tables} have several"
        )
    return match_counts

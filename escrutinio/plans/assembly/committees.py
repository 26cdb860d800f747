"""Jobs for the committee list and committee documents, including documents of unlisted committees."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir
from escrutinio.functions.numbers import share
from escrutinio.functions.text import count_of
from escrutinio.operators.assembly import (
    ABSENT,
    ATTENDANCE,
    CAST_OPTIONS,
    COMMITTEE_DOCUMENT_KEY,
    COMMITTEES,
    PRESENT,
    VOTES,
    attendance_marks,
    ballots,
    committee_rows,
    listed,
)
from escrutinio.operators.versions import split_fetches
from escrutinio.sinks.quarantine import rejects, write_quarantine
from escrutinio.sources.tables import read_documents
from escrutinio.sources.xml_documents import flatten_to_cells, screen_xml


def assembly_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the committees with the status of their vote and attendance documents: `landed`, `unreadable` or `missing`.

    A committee without a readable document adds no rows to the exports, and would go unnoticed there.
    """
    committees = listed(
        screen_xml(read_documents(spark, data_dir, "assembly_lists")), COMMITTEES
    )
    kinds = (VOTES, ATTENDANCE)

    def get_status(kind: str) -> Column:
        any_readable = F.bool_or(F.when(F.col("kind") == kind, F.col("readable")))
        return (
            F.when(any_readable, "landed").when(~any_readable, "unreadable").alias(kind)
        )

    fetches = screen_xml(read_documents(spark, data_dir, "committee_docs"))
    statuses = fetches.groupBy("comision_id").agg(*map(get_status, kinds))
    return committees.join(statuses, "comision_id", "left").fillna("missing", kinds)


def xml_flat_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the latest version of each committee document into tagged cells, for any tags and nesting depth."""
    validated = screen_xml(read_documents(spark, data_dir, "committee_docs"))
    fetches = split_fetches(validated, COMMITTEE_DOCUMENT_KEY, keep_bodies=True)
    write_quarantine(
        resolve_output_dir(spark, output), rejects(fetches.unreadable, "committee_docs")
    )
    return flatten_to_cells(fetches.current, ["kind", "comision_id"])


def roll_call_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount each roll call from its ballots and reconcile the counts with its declared totals.

    The status is `no_ballots`, `undeclared` (a total is missing), `differs` or `agrees`.
    """
    options = {option.lower(): option for option in CAST_OPTIONS}
    roll_call_key = ["comision_id", "votacion_id"]
    total_columns = [f"total_{name}" for name in options]
    documents = read_documents(spark, data_dir, "committee_docs")
    rows = committee_rows(
        documents, VOTES, "votacion_id", "convencional", "opcion", *total_columns
    )
    is_last = F.col("pos") == F.max("pos").over(
        Window.partitionBy(*roll_call_key, "convencional")
    )
    is_ballot = F.col("is_ballot")
    tallies = (
        rows.filter("votacion_id IS NOT NULL")
        .withColumn("is_ballot", F.col("convencional").isNotNull() & is_last)
        .groupBy(*roll_call_key)
        .agg(
            *(
                F.count_if(is_ballot & (F.col("opcion") == option)).alias(f"n_{name}")
                for name, option in options.items()
            ),
            *(
                count_of(F.min_by(f"total_{name}", "pos")).alias(f"declared_{name}")
                for name in options
            ),
            F.bool_or(is_ballot).alias("has_ballots"),
        )
    )
    status = (
        F.when(~F.col("has_ballots"), "no_ballots")
        .when(
            F.expr(" OR ".join(f"declared_{name} IS NULL" for name in options)),
            "undeclared",
        )
        .when(
            F.expr(" OR ".join(f"declared_{name} != n_{name}" for name in options)),
            "differs",
        )
        .otherwise("agrees")
    )
    return tallies.withColumn("status", status).drop("has_ballots")


def attendance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's attendance rate and longest absence streak per committee."""
    member_key = ["comision_id", "convencional"]
    by_date = Window.partitionBy(*member_key).orderBy(
        F.asc_nulls_last("fecha"), "sesion_id"
    )
    is_present = F.col("estado") == PRESENT
    is_absent = F.col("estado").eqNullSafe(ABSENT)
    last_not_absent = F.zeroifnull(
        F.max(F.when(~is_absent, F.col("number"))).over(by_date)
    )
    return (
        attendance_marks(read_documents(spark, data_dir, "committee_docs"))
        .withColumn("number", F.row_number().over(by_date).cast("bigint"))
        .withColumn("absent_for", F.col("number") - last_not_absent)
        .groupBy(*member_key)
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_if(is_present).alias("n_present"),
            F.count_if(is_absent).alias("n_absent"),
            F.count_if(is_absent & F.col("motivo").isNotNull()).alias("n_excused"),
            share(F.count_if(is_present), F.count("*")).alias("rate"),
            F.max("absent_for").alias("longest_absence"),
        )
    )


def voted_while_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who voted in a session where their last attendance record marks them absent."""
    documents = read_documents(spark, data_dir, "committee_docs")
    join_key = ["comision_id", "sesion_id", "convencional"]
    absences = (
        attendance_marks(documents)
        .filter(F.col("estado") == ABSENT)
        .select(*join_key, "motivo")
    )
    voters = (
        ballots(documents, "sesion_id")
        .filter(F.col("opcion").isin(*CAST_OPTIONS))
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("n_ballots"),
            F.min("votacion_id").alias("first_votacion_id"),
        )
    )
    return voters.join(absences, join_key)

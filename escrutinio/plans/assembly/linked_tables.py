"""Normalize committee records into four tables linked by foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, staged, run_concurrently
from escrutinio.functions.text import count_of, display_name, parse_utc_timestamp
from escrutinio.operators.assembly import (
    ATTENDANCE,
    COMMITTEES,
    MEMBERS,
    PRESENT,
    TAGS,
    VOTES,
    deduplicate_keep_last,
    listed,
)
from escrutinio.plans.assembly.exports import read_assembly
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.quarantine import write_quarantine
from escrutinio.sources.xml_documents import flatten_to_rows

_SESSION_KEY = ["comision_id", "sesion_id"]
_DECLARED_TOTAL_COLUMNS = ["total_si", "total_no", "total_abstencion"]
_FIELDS = [
    "sesion_id",
    "fecha",
    "votacion_id",
    "materia",
    *_DECLARED_TOTAL_COLUMNS,
    "convencional",
    "opcion",
    "estado",
    "motivo",
]


def _get_unambiguous_members(pages: DataFrame) -> DataFrame:
    """Return the display name (`convencional`) and id of each listed member whose display name is unique."""
    name = display_name("apellido_paterno", "apellido_materno", "nombres").alias(
        "convencional"
    )
    unambiguous_id = F.when(F.count("*") == 1, F.min("convencional_id")).alias(
        "convencional_id"
    )
    return listed(pages, MEMBERS).groupBy(name).agg(unambiguous_id).dropna()


def _build_roll_calls(votes: DataFrame) -> DataFrame:
    """Build one row per roll call with the session, timestamp, subject and declared totals of its first row."""
    header = F.min_by(
        F.struct("sesion_id", "fecha", "materia", *_DECLARED_TOTAL_COLUMNS), "pos"
    ).alias("heading")
    roll_calls = (
        votes.filter("votacion_id IS NOT NULL")
        .groupBy("comision_id", "votacion_id")
        .agg(header)
    )
    parsed_columns = {"fecha": parse_utc_timestamp("fecha")} | {
        name: count_of(name) for name in _DECLARED_TOTAL_COLUMNS
    }
    return roll_calls.select("comision_id", "votacion_id", "heading.*").withColumns(
        parsed_columns
    )


def _build_sessions(
    rows: DataFrame, ballots: DataFrame, attendance_marks: DataFrame
) -> DataFrame:
    """Build one row per session found in the vote or attendance rows, with its earliest timestamp and record counts."""
    roll_call_id = F.when(F.col("kind") == VOTES, F.col("votacion_id"))
    sessions = (
        rows.filter("sesion_id IS NOT NULL")
        .groupBy(*_SESSION_KEY)
        .agg(
            F.min(parse_utc_timestamp("fecha")).alias("fecha"),
            F.count_distinct(roll_call_id).alias("n_roll_calls"),
        )
    )
    records = ballots.unionByName(attendance_marks, allowMissingColumns=True)
    counts = records.groupBy(*_SESSION_KEY).agg(
        F.count("votacion_id").alias("n_ballots"),
        F.count_if(F.col("votacion_id").isNull()).alias("n_marks"),
        F.count_if(F.col("estado") == PRESENT).alias("n_present"),
        F.count_distinct("convencional_id").alias("n_members"),
        F.count_if(F.col("convencional_id").isNull()).alias("n_unlinked"),
    )
    return sessions.join(counts, _SESSION_KEY, "left").fillna(0)


def assembly_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the listed committees' votes and attendance into normalized tables, and return the sessions.

    Writes these tables under `output`, overwriting them on a rerun:

    - `sessions`: keyed by comision_id and sesion_id, with the earliest timestamp and record counts,
    - `roll_calls`: keyed by comision_id and votacion_id, with session, timestamp, subject and declared totals,
    - `ballots`: the last `opcion` per name and roll call,
    - `attendance_marks`: the last `estado` and `motivo` per name and session,
    - `quarantine`: fetches with malformed XML.

    Ballots and attendance marks keep the raw name. Their `convencional_id` is null unless exactly one listed
    member has that display name. A roll call that appears in multiple sessions is counted in each.
    """
    output = resolve_output_dir(spark, output)
    list_kinds = [COMMITTEES, MEMBERS]
    document_kinds = [VOTES, ATTENDANCE]
    pages, documents, rejected = read_assembly(
        spark, data_dir, list_kinds, document_kinds, list_tags=False
    )
    tags = {name: (TAGS[VOTES] | TAGS[ATTENDANCE])[name] for name in _FIELDS}
    rows, members, _ = run_concurrently(
        spark,
        lambda: staged(
            flatten_to_rows(documents, ["kind", "comision_id"], tags),
            partition_by=["kind"],
        ),
        lambda: staged(_get_unambiguous_members(pages)),
        lambda: write_quarantine(output, rejected),
    )
    votes, attendance = (rows.filter(F.col("kind") == kind) for kind in document_kinds)

    def write_with_member_ids(
        table_name: str, records: DataFrame, *columns: str
    ) -> DataFrame:
        joined = records.join(members, "convencional", "left")
        return write_table(
            joined.select(*_SESSION_KEY, "convencional", "convencional_id", *columns),
            f"{output}/{table_name}",
        )

    ballots, attendance_marks, _ = run_concurrently(
        spark,
        lambda: write_with_member_ids(
            "ballots",
            deduplicate_keep_last(votes, "votacion_id"),
            "votacion_id",
            "opcion",
        ),
        lambda: write_with_member_ids(
            "attendance_marks",
            deduplicate_keep_last(attendance, "sesion_id"),
            "estado",
            "motivo",
        ),
        lambda: write_table(_build_roll_calls(votes), f"{output}/roll_calls"),
    )
    return write_table(
        _build_sessions(rows, ballots, attendance_marks), f"{output}/sessions"
    )

"""Convert the assembly's XML documents to tables and CSV datasets."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.numbers import total
from escrutinio.functions.text import count_of, display_name, parse_utc_timestamp
from escrutinio.operators.assembly import (
    ATTENDANCE,
    COMMITTEE_DOCUMENT_KEY,
    COMMITTEES,
    MEMBERS,
    SESSIONS,
    TAGS,
    VOTES,
    listed,
)
from escrutinio.operators.labelled import Layout, unique_names
from escrutinio.operators.versions import FETCH_ORDER, split_fetches
from escrutinio.sinks.exports import write_csv
from escrutinio.sinks.quarantine import (
    rejects,
    get_unreadable_fetches,
    write_quarantine,
)
from escrutinio.sources.tables import read_documents
from escrutinio.sources.xml_documents import flatten_to_rows, screen_xml

_DISPLAY_NAME_TAG = "Nombre"
_WORKING_COLUMNS = (*FETCH_ORDER, "comision_id", "pos", "depth", "recency")


def _read_list_pages(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    pages = read_documents(spark, data_dir, "assembly_lists").filter(
        F.col("kind").isin(*kinds)
    )
    return materialize(screen_xml(pages, list_tags=True))


def _build_column_mapping(
    documents: DataFrame, kind: str, required_tags: Iterable[str] = ()
) -> dict[str, str]:
    """Map a unique, tag-derived column name to each scalar tag in documents of this kind, known tags first."""
    layout = Layout.of(documents.filter(F.col("kind") == kind), named_only=False)
    all_tags = [*required_tags, *(label.text for label in layout.labels)]
    tags = list(
        dict.fromkeys(
            [tag for tag in TAGS[kind].values() if tag in all_tags] + all_tags
        )
    )
    return dict(zip(unique_names(tags, _WORKING_COLUMNS), tags))


def _write_list(pages: DataFrame, kind: str, output: str) -> DataFrame:
    entries = listed(
        pages,
        kind,
        _build_column_mapping(pages, kind, [*TAGS[kind].values(), _DISPLAY_NAME_TAG]),
    )
    if kind == MEMBERS:
        entries = entries.withColumn(
            _DISPLAY_NAME_TAG,
            display_name("ApellidoPaterno", "ApellidoMaterno", "Nombres"),
        )
    return write_csv(entries, f"{output}/{kind}")


def _write_flat(
    documents: DataFrame, kind: str, output: str, numbered: bool = False
) -> DataFrame:
    rows = flatten_to_rows(
        documents.filter(F.col("kind") == kind),
        ["comision_id"],
        _build_column_mapping(documents, kind),
    ).drop("depth")
    return write_csv(rows if numbered else rows.drop("pos"), f"{output}/{kind}")


def read_assembly(
    spark: SparkSession,
    data_dir: str,
    list_kinds: list[str],
    document_kinds: list[str],
    list_tags: bool = True,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the validated list pages, the listed committees' latest documents, and both sources' rejected records.

    Jobs that need only known tags can disable `list_tags` to avoid building an XML tree for every fetch.
    """

    def read_lists() -> tuple[DataFrame, DataFrame]:
        validated = _read_list_pages(spark, data_dir, *list_kinds)
        return validated, materialize(
            listed(validated, COMMITTEES).select("comision_id")
        )

    raw_fetches = read_documents(spark, data_dir, "committee_docs").filter(
        F.col("kind").isin(document_kinds)
    )
    (pages, committees), fetches = run_concurrently(
        spark,
        read_lists,
        lambda: split_fetches(
            screen_xml(raw_fetches, list_tags), COMMITTEE_DOCUMENT_KEY, keep_bodies=True
        ),
    )
    rejected = get_unreadable_fetches(pages, "assembly_lists").union(
        rejects(fetches.unreadable, "committee_docs")
    )
    return pages, fetches.current.join(committees, "comision_id", "left_semi"), rejected


def _known_column_exprs(df: DataFrame, kind: str) -> list[str]:
    return [
        f"{tag if tag in df.columns else 'string(null)'} AS {column}"
        for column, tag in TAGS[kind].items()
    ]


def assembly_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `committees`, `members`, `votes` and `attendance` as CSV under `output`, with a column per tag found.

    Returns one row per dataset with counts of rows, distinct ids and non-null values, read back from the output.
    """
    output = resolve_output_dir(spark, output)
    pages, documents, rejected = read_assembly(
        spark, data_dir, [COMMITTEES, MEMBERS], [VOTES, ATTENDANCE]
    )
    id_columns = {
        COMMITTEES: "ComisionID",
        MEMBERS: "ConvencionalId",
        VOTES: "comision_id",
        ATTENDANCE: "comision_id",
    }

    def export_dataset(kind: str) -> DataFrame:
        is_list = kind in (COMMITTEES, MEMBERS)
        exported = (
            _write_list(pages, kind, output)
            if is_list
            else _write_flat(documents, kind, output)
        )
        n_values = F.expr(
            " + ".join(f"count(`{column}`)" for column in exported.columns)
        )
        counts_by_id = exported.groupBy(id_columns[kind]).agg(
            F.count("*").alias("n_rows"), n_values.alias("n_values")
        )
        return counts_by_id.select(
            F.lit(kind).alias("dataset"),
            total("n_rows").alias("n_rows"),
            F.count("*").alias("n_ids"),
            total("n_values").alias("n_values"),
        )

    *summaries, _ = run_concurrently(
        spark,
        *(partial(export_dataset, kind) for kind in id_columns),
        lambda: write_quarantine(output, rejected),
    )
    return reduce(DataFrame.union, summaries)


def assembly_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the members with the display name used in vote records, and write `<output>/members`."""
    output, pages = resolve_output_dir(spark, output), _read_list_pages(
        spark, data_dir, MEMBERS
    )
    exported, _ = run_concurrently(
        spark,
        lambda: _write_list(pages, MEMBERS, output),
        lambda: write_quarantine(
            output, get_unreadable_fetches(pages, "assembly_lists")
        ),
    )
    return exported.selectExpr(
        *_known_column_exprs(exported, MEMBERS), f"{_DISPLAY_NAME_TAG} AS nombre"
    )


def plenary_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the plenary sessions with a parsed session number and UTC timestamp; invalid dates become null."""
    pages = _read_list_pages(spark, data_dir, SESSIONS)
    write_quarantine(
        resolve_output_dir(spark, output),
        get_unreadable_fetches(pages, "assembly_lists"),
    )
    return listed(pages, SESSIONS).withColumns(
        {"numero": count_of("numero"), "fecha": parse_utc_timestamp("fecha")}
    )


def _committee_table(
    spark: SparkSession, data_dir: str, kind: str, output: str | None
) -> DataFrame:
    output = resolve_output_dir(spark, output)
    _, documents, rejected = read_assembly(spark, data_dir, [COMMITTEES], [kind])
    exported, _ = run_concurrently(
        spark,
        lambda: _write_flat(documents, kind, output, numbered=True),
        lambda: write_quarantine(output, rejected),
    )
    return exported.selectExpr(
        "comision_id", "pos", *_known_column_exprs(exported, kind)
    )


def committee_votes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the listed committees' voting documents into one table, and write `<output>/votes`.

    Returns one row per ballot, denormalized with its roll call, session and committee fields.
    """
    return _committee_table(spark, data_dir, VOTES, output)


def committee_attendance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the listed committees' attendance documents into one table, and write `<output>/attendance`.

    Returns one row per member or guest in each session.
    """
    return _committee_table(spark, data_dir, ATTENDANCE, output)

"""Extract assembly lists, committee ballots and committee attendance from XML documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.text import display_name
from escrutinio.operators.versions import FETCH_ORDER, current, get_latest_records
from escrutinio.sources.xml_documents import (
    flatten_to_rows,
    extract_list_entries,
    screen_xml,
)

COMMITTEES = "committees"
MEMBERS = "members"
SESSIONS = "sessions"
VOTES = "votes"
ATTENDANCE = "attendance"

# Maps column names to the known scalar XML tags of each document kind. For lists, the first column is the id.
TAGS = {
    COMMITTEES: {"comision_id": "ComisionID", "nombre": "Nombre"},
    MEMBERS: {
        "convencional_id": "ConvencionalId",
        "nombres": "Nombres",
        "apellido_paterno": "ApellidoPaterno",
        "apellido_materno": "ApellidoMaterno",
    },
    SESSIONS: {
        "sesion_id": "SesionID",
        "numero": "Numero",
        "fecha": "Fecha",
        "tipo": "Tipo",
    },
    VOTES: {
        "id": "ID",
        "nombre": "Nombre",
        "sesion_id": "SesionID",
        "fecha": "Fecha",
        "votacion_id": "VotacionID",
        "materia": "Materia",
        "total_si": "TotalSi",
        "total_no": "TotalNo",
        "total_abstencion": "TotalAbstencion",
        "convencional": "Convencional",
        "opcion": "Opcion",
        "titulo": "Titulo",
    },
    ATTENDANCE: {
        "id": "ID",
        "nombre": "Nombre",
        "sesion_id": "SesionID",
        "fecha": "Fecha",
        "convencional": "Convencional",
        "estado": "Estado",
        "motivo": "Motivo",
        "organizacion": "Organizacion",
    },
}

# The options that count as a cast vote, and the two attendance statuses.
YES, NO, ABSTAIN = "Si", "No", "Abstencion"
CAST_OPTIONS = (YES, NO, ABSTAIN)
PRESENT, ABSENT = "Presente", "Ausente"

COMMITTEE_DOCUMENT_KEY = ("comision_id", "kind")


def listed(
    pages: DataFrame, kind: str, columns: dict[str, str] | None = None
) -> DataFrame:
    """Return one list entry per id from `screen_xml` output: its first occurrence in the latest page containing it.

    `columns` maps output columns to XML tags, with the id first. It defaults to `TAGS[kind]`.
    """
    columns = columns or TAGS[kind]
    id_col = next(iter(columns))
    entries = extract_list_entries(
        pages.filter("readable").filter(F.col("kind") == kind), FETCH_ORDER, columns
    )
    entries = entries.filter(F.col(id_col).isNotNull()).withColumn("pos", -F.col("pos"))
    return get_latest_records(entries, [id_col], [*FETCH_ORDER, "pos"]).drop(
        *FETCH_ORDER, "pos"
    )


def listed_members(assembly_lists: DataFrame) -> DataFrame:
    """Return the listed members with their display name in `nombre`."""
    name = display_name("apellido_paterno", "apellido_materno", "nombres")
    return listed(screen_xml(assembly_lists), MEMBERS).withColumn("nombre", name)


def committee_rows(committee_docs: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Flatten each committee's current document of the given kind into rows with the requested columns.

    The result is partitioned by committee so downstream per-committee aggregations can reuse the
    partitioning. A committee's rows come from a single document, which bounds the group size.
    """
    documents = current(
        screen_xml(committee_docs.filter(F.col("kind") == kind)), COMMITTEE_DOCUMENT_KEY
    )
    df = flatten_to_rows(
        documents, ["comision_id"], {column: TAGS[kind][column] for column in columns}
    )
    return df.repartition("comision_id")


def deduplicate_keep_last(df: DataFrame, event_col: str) -> DataFrame:
    """Keep the last row per committee, event (roll call or session) and member; later rows correct earlier ones."""
    return get_latest_records(
        df.dropna(subset=[event_col, "convencional"]),
        ["comision_id", event_col, "convencional"],
        ["pos"],
    )


def ballots(committee_docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each member's vote (`opcion`) in each roll call."""
    df = committee_rows(
        committee_docs, VOTES, "votacion_id", "convencional", "opcion", *extra_columns
    )
    return deduplicate_keep_last(df, "votacion_id")


def attendance_marks(committee_docs: DataFrame) -> DataFrame:
    """Return each member's attendance status (`estado`) and reason (`motivo`) for each session."""
    df = committee_rows(
        committee_docs,
        ATTENDANCE,
        "sesion_id",
        "fecha",
        "convencional",
        "estado",
        "motivo",
    )
    return deduplicate_keep_last(df, "sesion_id")

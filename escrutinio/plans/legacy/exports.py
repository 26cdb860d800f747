"""Export the legacy site's results by polling table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, run_concurrently
from escrutinio.functions.text import count_of
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.legacy import (
    legacy_fetches,
    pact_candidates,
    runner,
    standalone_candidates,
)
from escrutinio.operators.versions import split_fetches
from escrutinio.plans.inputs import build_election_scope, read_hierarchy
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.quarantine import rejects, write_quarantine
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import COMUNA, COUNCIL, PRESIDENT, TABLE

# The export's first sixteen columns: the election, the hierarchy path and the table's counting board.
_CONTEXT_COLUMNS = {
    "tipo_eleccion": "election",
    "cod_com": "comunas_c",
    "nom_com": "comunas_d",
    "cod_circ": "circ_electoral_c",
    "nom_circ": "circ_electoral_d",
    "cod_local": "locales_c",
    "nom_local": "locales_d",
    "cod_mesa": "board.cm",
    "nom_mesa": "board.nm",
    "c": "board.c",
    "cod_colegio_escrutador": "board.cc",
    "d": "board.d",
    "dv": "board.dv",
    "nev": "board.nev",
    "nr": "board.nr",
    "r": "board.r",
}

# Export labels, keyed by index in a document's summary array.
_SUMMARY_NAMES = {1: "Votos Nulos", 2: "Votos en Blancos"}


def _build_summary_rows() -> Column:
    entries = (
        F.expr(
            f"struct('{name}' AS a, string(null) AS b, get(doc.resumen, {position}).c AS c, string(null) AS f)"
        )
        for position, name in _SUMMARY_NAMES.items()
    )
    return F.array(*map(runner, entries))


def export_legacy_election(
    spark: SparkSession,
    data_dir: str,
    election: str,
    layout: str,
    output: str | None = None,
) -> DataFrame:
    """Traverse a legacy election from comunas to polling tables and write `<output>/<election>/export`.

    `layout` is `flat` if the documents list candidates, as for president or mayor, and `pacts` if they
    list pacts. Each table produces one row per candidate, plus two for spoilt and blank votes. Any mark
    other than the empty string, including null, counts as elected.
    """
    if layout not in ("flat", "pacts"):
        raise ValueError(f"Unknown layout {layout!r}; choose flat or pacts")
    election_dir = f"{resolve_output_dir(spark, output)}/{election}"
    if layout == "flat":
        candidates = standalone_candidates()
        name_exprs = ["nombre AS candidato", "partido AS blanco"]
    else:
        candidates = pact_candidates()
        name_exprs = ["pacto", "subpacto", "partido", "nombre"]

    hierarchy, fetches = run_concurrently(
        spark,
        lambda: read_hierarchy(spark, data_dir, build_election_scope(election)),
        lambda: split_fetches(
            legacy_fetches(read_documents(spark, data_dir, "legacy_docs"), election)
        ),
    )
    documents = fetches.current.select(
        *TREE_KEY,
        "mesas_c",
        F.col("doc.colegioEscrutador").alias("board"),
        F.concat(_build_summary_rows(), candidates).alias("rows"),
    )
    is_candidate = F.col("pos") >= len(_SUMMARY_NAMES)
    export_df = (
        hierarchy.paths(TABLE, top=COMUNA)
        .join(disable_broadcast(documents), ["mesas_c", *TREE_KEY])
        .select(
            *(F.col(source).alias(name) for name, source in _CONTEXT_COLUMNS.items()),
            F.posexplode("rows"),
        )
        .select(*_CONTEXT_COLUMNS, "pos", "col.*")
        .withColumns(
            {
                "votos": count_of("votos"),
                "electo": F.when(is_candidate, ~F.col("mark").eqNullSafe("")),
            }
        )
        .selectExpr(*_CONTEXT_COLUMNS, *name_exprs, "votos", "electo")
    )
    reject_dfs = rejects(hierarchy.unreadable, "list_docs"), rejects(
        fetches.unreadable, "legacy_docs"
    )
    written, _ = run_concurrently(
        spark,
        lambda: write_table(export_df, f"{election_dir}/export"),
        lambda: write_quarantine(election_dir, *reject_dfs),
    )
    return written


def legacy_president_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the legacy site's presidential votes in its twenty-column schema."""
    return export_legacy_election(spark, data_dir, PRESIDENT, "flat", output)


def legacy_council_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the legacy site's council votes, with each candidate's pact and subpact."""
    return export_legacy_election(spark, data_dir, COUNCIL, "pacts", output)

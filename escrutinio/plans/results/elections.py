"""Land, clean and export one election."""

from pyspark.sql import DataFrame, SparkSession

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.text import count_of
from escrutinio.operators.cleaning import clean, rules_for
from escrutinio.operators.documents import lines
from escrutinio.operators.labelled import Layout
from escrutinio.operators.landing import UNIT_KEY, unit_sheets, exclude_landed_units
from escrutinio.plans.inputs import build_election_scope, read_site
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.landing import land_sheets, get_landing_store
from escrutinio.sinks.quarantine import write_quarantine
from escrutinio.vocabulary import (
    COUNT_FIELDS,
    FIELD_LABELS,
    PLACE,
    PRESIDENT,
    TABLE,
    TURNOUT,
    UNIT,
    levels_between,
    path_columns,
)

_DERIVED_COLUMNS = ("tipo_mesa", "reg_cod")


def export_election(
    spark: SparkSession,
    data_dir: str,
    election: str,
    run_name: str,
    leaf: str = TABLE,
    overwrite: bool = False,
    output: str | None = None,
    ronda: str | None = None,
) -> DataFrame:
    """Land an election by unit, clean and export it, and return the cleaned rows.

    Documents are read at the `leaf` level. Units already landed by a run with the same name
    are skipped unless `overwrite` is set. Outputs under `<output>/<run_name>`:

    - `landing`: the raw lines,
    - `cleaned`: the cleaned table, partitioned by `ronda`, with one column per document label,
    - `empty_units`: the units with no data to land,
    - `quarantine`: unreadable lists and documents, and overlong entries.
    """
    rules_for(election)
    levels_between(UNIT, leaf)
    output_dir = f"{resolve_output_dir(spark, output)}/{run_name}"
    site = read_site(spark, data_dir, build_election_scope(election, ronda), leaf)
    store = get_landing_store(spark, output_dir, UNIT_KEY)
    units = materialize(site.hierarchy.units())
    pending_units = (
        units if overwrite else exclude_landed_units(units, store.read(), UNIT_KEY)
    )
    sheets = unit_sheets(pending_units, site.hierarchy, site.documents, leaf)
    run_concurrently(
        spark,
        lambda: land_sheets(store, sheets, "replace" if overwrite else "add"),
        lambda: write_quarantine(output_dir, site.rejects),
    )
    landed = store.read()

    def clean_and_export() -> DataFrame:
        layout = Layout.of(landed)
        rows = clean(lines(layout.locate(landed), *FIELD_LABELS), election)
        write_table(
            layout.widen(rows, ["ronda", *path_columns(leaf), "pos"], _DERIVED_COLUMNS),
            f"{output_dir}/cleaned",
            ["ronda"],
        )
        return rows.select(
            "ronda", *path_columns(leaf), "pos", *FIELD_LABELS, *_DERIVED_COLUMNS
        )

    empty_units = exclude_landed_units(units, landed, UNIT_KEY)
    cleaned, _ = run_concurrently(
        spark,
        clean_and_export,
        lambda: write_table(empty_units, f"{output_dir}/empty_units"),
    )
    return cleaned


def _select_typed_columns(cleaned: DataFrame, leaf: str, *fields: str) -> DataFrame:
    columns = (
        count_of(name).alias(name) if name in COUNT_FIELDS else name for name in fields
    )
    return cleaned.select(
        "ronda", *path_columns(leaf), "pos", *columns, *_DERIVED_COLUMNS
    )


def president_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the presidential results, with one row per polling table and candidate, spoilt or blank line."""
    cleaned = export_election(
        spark, data_dir, PRESIDENT, "president", TABLE, overwrite, output
    )
    return _select_typed_columns(
        cleaned, TABLE, "opcion", "partido", "votos", "porcentaje", "electo"
    )


def turnout_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export turnout from the polling place documents, with one row per polling table."""
    cleaned = export_election(
        spark, data_dir, TURNOUT, "turnout", PLACE, overwrite, output
    )
    return _select_typed_columns(
        cleaned, PLACE, "mesa", "total_electores", "total_votantes", "participacion"
    )

"""End-to-end pipeline for one round that joins presidential votes to each polling table's elector count."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, staged, run_concurrently
from escrutinio.functions.text import count_of, empty_as_null
from escrutinio.operators.cleaning import clean
from escrutinio.operators.documents import lines
from escrutinio.operators.hierarchy import paths_to_unit_list
from escrutinio.operators.labelled import Layout
from escrutinio.operators.landing import (
    PATH,
    file_records,
    unit_sheets,
    nullify_empty_strings,
    exclude_landed_units,
)
from escrutinio.operators.turnout_join import join_turnout
from escrutinio.plans.hierarchy.levels import save_levels
from escrutinio.plans.inputs import (
    build_election_scope,
    read_saved_units,
    read_site,
    read_unit_files,
)
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.join_report import write_join_check
from escrutinio.sinks.landing import land_sheets, get_landing_store
from escrutinio.sinks.quarantine import get_damaged_files, write_quarantine
from escrutinio.vocabulary import FIELD_LABELS, FIRST_BALLOT, PRESIDENT, RUNOFF, TURNOUT

_RESULT_FIELDS = ("opcion", "partido", "votos", "porcentaje", "electo")
_TURNOUT_FIELDS = ("mesa", "total_electores")


def _land_full_refresh(
    spark: SparkSession, data_dir: str, scope: Column, output_dir: str
) -> tuple[DataFrame, None]:
    """Rebuild and save the unit list, then land all units, overwriting existing data. Unit files are ignored."""
    site = read_site(spark, data_dir, scope)
    units = materialize(site.hierarchy.units())
    landed, *_ = run_concurrently(
        spark,
        lambda: land_sheets(
            get_landing_store(spark, output_dir),
            unit_sheets(units, site.hierarchy, site.documents),
            "replace",
        ),
        lambda: save_levels(paths_to_unit_list(units), output_dir),
        lambda: write_quarantine(output_dir, site.rejects),
    )
    return landed, None


def _land_incremental(
    spark: SparkSession, data_dir: str, scope: Column, output_dir: str, walk: bool
) -> tuple[DataFrame, DataFrame]:
    """Land the units missing from both the unit files and the landing store, and return the sheets and files."""
    site, files = run_concurrently(
        spark,
        lambda: read_site(spark, data_dir, scope),
        lambda: staged(
            read_unit_files(spark, data_dir, scope), partition_by=["election"]
        ),
    )
    store = get_landing_store(spark, output_dir)
    existing_sheets = exclude_landed_units(store.read(), files)
    units = site.hierarchy.units() if walk else read_saved_units(spark, data_dir, scope)
    pending_units = exclude_landed_units(
        exclude_landed_units(units, files), existing_sheets
    )
    new_sheets, _ = run_concurrently(
        spark,
        lambda: land_sheets(
            store, unit_sheets(pending_units, site.hierarchy, site.documents)
        ),
        lambda: write_quarantine(output_dir, site.rejects, get_damaged_files(files)),
    )
    return existing_sheets.unionByName(new_sheets), files


def _build_cleaned_records(
    sheets: DataFrame,
    files: DataFrame | None,
    election: str,
    fields: Sequence[str],
    extra_labels: Layout,
) -> DataFrame:
    """Return an election's cleaned lines, normalized to match unit file records and ready to widen by `extra_labels`."""
    columns = [*PATH, *fields]
    passthrough_cols = ["ronda", "cells", "positions"]
    rows = lines(
        extra_labels.locate(sheets.filter(build_election_scope(election))), *fields
    ).select(*passthrough_cols, *columns)
    rows = nullify_empty_strings(rows, columns)
    if files is not None:
        file_rows = file_records(
            extra_labels.locate(files.filter(build_election_scope(election))), *columns
        )
        rows = rows.union(file_rows.select(*passthrough_cols, *columns))
    return clean(rows, election)


def _get_extra_labels(sheets: DataFrame, files: DataFrame | None) -> Layout:
    """Return a layout of the presidential labels that are not among the report's standard columns."""
    headers = (
        df.filter(build_election_scope(PRESIDENT)).select("labels")
        for df in (sheets, files)
        if df is not None
    )
    return Layout.of(reduce(DataFrame.union, headers)).without(
        [*PATH, *map(FIELD_LABELS.get, _RESULT_FIELDS)]
    )


def ronda_report(
    spark: SparkSession,
    data_dir: str,
    ronda: str,
    overwrite: bool = False,
    output: str | None = None,
    strict: bool = False,
    walk: bool = False,
) -> DataFrame:
    """Land and clean a round's results and turnout, join them by polling table and write the report.

    With `overwrite`, the job traverses the hierarchy and reloads every unit. Otherwise it keeps `unit_files`
    and previously landed data, and adds the remaining units from `level_cache`; set `walk` to discover them
    from the hierarchy if the round has no saved unit list. All output is written under `<output>/<ronda>`:

    - `report`: one row per result line and matching turnout row, with the returned columns followed by one
      column per extra label in the presidential documents and files,
    - `table_matches` and `join_verdict`: whether the join dropped or duplicated rows; with `strict`,
      either raises `JoinMismatchError`,
    - `landing`, `quarantine` and, with `overwrite`, the unit list in `levels`.
    """
    output_dir = f"{resolve_output_dir(spark, output)}/{ronda}"
    scope = (F.col("ronda") == ronda) & F.col("election").isin(PRESIDENT, TURNOUT)
    if overwrite:
        landed = _land_full_refresh(spark, data_dir, scope, output_dir)
    else:
        landed = _land_incremental(spark, data_dir, scope, output_dir, walk)
    turnout = _build_cleaned_records(*landed, TURNOUT, _TURNOUT_FIELDS, Layout([]))

    def write_report() -> DataFrame:
        extra_labels = _get_extra_labels(*landed)
        columns = [*PATH, *_RESULT_FIELDS, "tipo_mesa", "reg_cod", *_TURNOUT_FIELDS]
        joined = join_turnout(
            _build_cleaned_records(*landed, PRESIDENT, _RESULT_FIELDS, extra_labels),
            turnout,
            "total_electores",
        )
        joined = joined.withColumns(
            {name: count_of(name) for name in ("votos", "total_electores")}
        )
        return write_table(
            extra_labels.widen(joined, columns, convert=empty_as_null),
            f"{output_dir}/report",
        ).select(*columns)

    def validate_join() -> None:
        write_join_check(
            _build_cleaned_records(*landed, PRESIDENT, ["opcion"], Layout([])),
            turnout,
            output_dir,
            strict,
        )

    report, _ = run_concurrently(spark, write_report, validate_join)
    return report


def first_round_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the first-ballot report after an interrupted run, keeping all unit files already landed."""
    return ronda_report(spark, data_dir, FIRST_BALLOT, overwrite=False, output=output)


def second_round_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the runoff report from the source documents only, overwriting any previously landed data."""
    return ronda_report(spark, data_dir, RUNOFF, overwrite=True, output=output)

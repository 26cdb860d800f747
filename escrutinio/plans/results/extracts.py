"""Raw extracts of the published documents, by level or subtree and in wide or long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, staged, run_concurrently
from escrutinio.functions.addresses import unit_file_name
from escrutinio.functions.text import count_of
from escrutinio.operators.documents import SHEET_COLUMNS, lines, with_documents
from escrutinio.operators.groups import broadcast_if_small
from escrutinio.operators.hierarchy import NODE_KEY
from escrutinio.operators.labelled import Layout, is_named, occurrences
from escrutinio.operators.landing import FILE_KEY, PATH, file_records, unit_sheets
from escrutinio.operators.versions import current
from escrutinio.plans.inputs import (
    build_election_scope,
    read_hierarchy,
    read_results,
    read_saved_units,
    read_site,
)
from escrutinio.sinks.exports import (
    safe_file_name,
    write_csv,
    write_csv_file,
    write_table,
)
from escrutinio.sinks.quarantine import split_documents_and_rejects, write_quarantine
from escrutinio.sinks.unit_files import read_exported_unit_files, write_unit_files
from escrutinio.sources.csv_files import parse_csv_files
from escrutinio.sources.tables import create_empty_table, build_string_schema
from escrutinio.vocabulary import (
    COMUNA,
    COUNT_FIELDS,
    COUNTRY,
    FIELD_LABELS,
    FIRST_BALLOT,
    LEVELS,
    PLACE,
    PRESIDENT,
    REGION,
    TABLE,
    TURNOUT,
    UNIT,
    levels_between,
    lowest_level,
    path_columns,
)

_TURNOUT_FIELDS = ("mesa", "total_electores", "total_votantes", "participacion")


def _read_paths_to_level(
    spark: SparkSession, data_dir: str, election: str, level: str
) -> DataFrame:
    """Read the hierarchy paths down to `level` without parsing the lists of lower levels."""
    scope = build_election_scope(election) & F.col("level").isin(
        *levels_between(REGION, level)
    )
    hierarchy = read_hierarchy(spark, data_dir, scope)
    return hierarchy.leaves(hierarchy.listed(), REGION, level)


def _read_documents_at_level(
    spark: SparkSession, data_dir: str, election: str, level: str
) -> DataFrame:
    documents = current(
        read_results(
            spark, data_dir, build_election_scope(election) & (F.col("level") == level)
        )
    )
    return documents.select(*NODE_KEY, *SHEET_COLUMNS)


def results_at_level(
    spark: SparkSession, data_dir: str, level: str = COMUNA, election: str = PRESIDENT
) -> DataFrame:
    """Return the published results for each node at `level`, including summary lines.

    `level` can be any level from `regiones` to `mesas`, or `pais` for the national totals, which have no path.
    Turnout has a different schema. Use `raw_election_export` to get all labels of any election.
    """
    sheets = _read_documents_at_level(spark, data_dir, election, level)
    path_cols = []
    if level != COUNTRY:
        sheets = with_documents(
            _read_paths_to_level(spark, data_dir, election, level), sheets
        )
        path_cols = path_columns(level)
    fields = (
        _TURNOUT_FIELDS
        if election == TURNOUT
        else ("opcion", "partido", "votos", "porcentaje")
    )
    rows = lines(sheets, *fields).withColumns(
        {name: count_of(name) for name in fields if name in COUNT_FIELDS}
    )
    return rows.select("ronda", *path_cols, "pos", "is_summary", *fields)


def _read_leaf_sheets(
    spark: SparkSession, data_dir: str, election: str, leaf: str
) -> tuple[DataFrame, Layout]:
    """Return the paths to `leaf` joined to their documents, and a layout covering all document labels."""

    def read_documents() -> tuple[DataFrame, Layout]:
        leaf_documents = materialize(
            _read_documents_at_level(spark, data_dir, election, leaf)
        )
        return leaf_documents, Layout.of(leaf_documents, named_only=False)

    nodes, (documents, layout) = run_concurrently(
        spark,
        lambda: _read_paths_to_level(spark, data_dir, election, leaf),
        read_documents,
    )
    return with_documents(nodes, documents), layout


def raw_election_export(
    spark: SparkSession,
    data_dir: str,
    election: str = PRESIDENT,
    leaf: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export an election's raw data as one wide table, using the document labels as column names.

    No cleaning rules are required, which makes this useful for exploring a new election.
    Documents with different headers are unioned by label. The table is written to `<output>/<election>/raw`.
    """
    leaf = leaf or lowest_level(election)
    sheets, layout = _read_leaf_sheets(spark, data_dir, election, leaf)
    table = layout.widen(
        lines(layout.locate(sheets)),
        ["ronda", "election", *path_columns(leaf), "pos", "is_summary"],
    )
    return write_table(
        table, f"{resolve_output_dir(spark, output)}/{election}/raw", ["ronda"]
    )


def export_unit_files(
    spark: SparkSession,
    data_dir: str,
    elections: Sequence[str] = (),
    overwrite: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write one raw CSV file per unit for the given `elections` (all by default).

    Files are written to `<output>/units/<ronda>/<election>`, each with the labels of its own documents. A
    rerun writes only the missing files unless `overwrite` is set. Returns the records read back from
    the files, so empty strings become null.
    """
    output = resolve_output_dir(spark, output)
    site = read_site(
        spark, data_dir, F.col("election").isin(*elections) if elections else None
    )
    sheets, _ = run_concurrently(
        spark,
        lambda: staged(
            unit_sheets(site.hierarchy.units(), site.hierarchy, site.documents)
        ),
        lambda: write_quarantine(output, site.rejects),
    )
    files = read_exported_unit_files(
        write_unit_files(sheets, f"{output}/units", overwrite), f"{output}/units"
    )
    return file_records(parse_csv_files(files), *PATH, *FIELD_LABELS).select(
        *FILE_KEY, *PATH, *FIELD_LABELS
    )


def result_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten every current result document into one row per line and named column.

    The long format supports any document layout. Duplicate labels within a header are suffixed with
    `_2`, `_3` and so on.
    """
    documents, rejected = split_documents_and_rejects(read_results(spark, data_dir))
    write_quarantine(resolve_output_dir(spark, output), rejected)

    def disambiguate_label(label: Column, occurrence: Column) -> Column:
        return F.when(
            is_named(label),
            F.when(occurrence == 1, label).otherwise(
                F.concat_ws("_", label, occurrence)
            ),
        )

    documents = documents.withColumn(
        "labels", F.zip_with("labels", occurrences(), disambiguate_label)
    )
    id_cols = ["fetch_id", "ronda", "address", "pos", "is_summary"]
    cells = lines(documents).select(
        *id_cols, "cells", F.posexplode("labels").alias("col_no", "label")
    )
    return cells.filter("label IS NOT NULL").select(
        *id_cols, "col_no", "label", F.get("cells", "col_no").alias("value")
    )


def export_subtree(
    spark: SparkSession,
    data_dir: str,
    ronda: str,
    election: str,
    start: str,
    code: str,
    ancestor_path: Sequence[str | None],
    leaf: str = TABLE,
    output: str | None = None,
) -> DataFrame:
    """Export the subtree under one node as CSV and return its rows with the known fields.

    Traversal begins at the nodes of level `start` whose parent is `code`. `ancestor_path` holds the
    code and name of each ancestor level and is copied to the rows without a lookup. A subtree
    within one unit is written to `<output>/units` as a single file with the unit's file name. A larger
    subtree is written there as a directory of part files, named after the node.
    """
    subtree_levels = levels_between(start, leaf)
    if start == REGION:
        raise ValueError(
            "A subtree starts below the regions; use raw_election_export for a whole election"
        )
    parent = LEVELS[LEVELS.index(start) - 1]
    if len(ancestor_path) != len(path_columns(parent)):
        raise ValueError(f"The upper path must give {', '.join(path_columns(parent))}")
    ancestor_cols = {
        name: F.lit(value).cast("string")
        for name, value in zip(path_columns(parent), ancestor_path)
    }

    scope = build_election_scope(election, ronda)
    list_filter = F.when(
        F.col("level") == start, F.col("parent_code") == code
    ).otherwise(F.col("level").isin(*subtree_levels))
    hierarchy = read_hierarchy(spark, data_dir, scope & list_filter)
    leaves = materialize(
        hierarchy.leaves(hierarchy.listed(start, code), start, leaf).withColumns(
            ancestor_cols
        )
    )
    codes = broadcast_if_small(leaves.select("code"))
    leaf_results = read_results(spark, data_dir, scope & (F.col("level") == leaf)).join(
        codes, "code", "left_semi"
    )

    is_single_unit = start in (PLACE, TABLE)
    file_name = unit_file_name() if is_single_unit else F.lit(f"{parent}-{code}.csv")
    sheets = materialize(
        with_documents(leaves, current(leaf_results)).withColumn("file_name", file_name)
    )
    first_row, layout = run_concurrently(
        spark,
        sheets.select("file_name").first,
        lambda: Layout.of(sheets, named_only=False),
    )
    if first_row:
        sorted_lines = lines(layout.locate(sheets)).orderBy(
            *(f"{level}_c" for level in subtree_levels), "pos"
        )
        table = layout.widen(sorted_lines, path_columns(leaf))
        output_dir = f"{resolve_output_dir(spark, output)}/units"
        if is_single_unit:
            write_csv_file(table, output_dir, first_row.file_name)
        else:
            write_csv(table, f"{output_dir}/{safe_file_name(first_row.file_name)}")
    return lines(sheets, *FIELD_LABELS).select(
        "file_name", *path_columns(leaf), "pos", *FIELD_LABELS
    )


def single_unit_export(
    spark: SparkSession,
    data_dir: str,
    unit: str | None = None,
    ronda: str = FIRST_BALLOT,
    output: str | None = None,
) -> DataFrame:
    """Export one unit's turnout to its CSV file, as a smoke test before a full run or to repair the unit.

    `unit` is the unit code and defaults to the first unit in the saved list.
    """
    fields = _TURNOUT_FIELDS
    path_cols = path_columns(UNIT)
    units = read_saved_units(spark, data_dir, build_election_scope(TURNOUT, ronda))
    if unit is not None:
        units = units.filter(F.col(f"{UNIT}_c") == unit)
    unit_row = (
        units.select(*path_cols)
        .orderBy(*map(F.asc_nulls_last, path_cols[0::2] + path_cols[1::2]))
        .first()
    )
    if unit_row is None:
        schema = f"{build_string_schema('file_name', *path_columns(PLACE))}, pos int, {build_string_schema(*fields)}"
        return create_empty_table(spark, schema)
    rows = export_subtree(
        spark,
        data_dir,
        ronda,
        TURNOUT,
        PLACE,
        unit_row[f"{UNIT}_c"],
        unit_row,
        PLACE,
        output,
    )
    return rows.select("file_name", *path_columns(PLACE), "pos", *fields)

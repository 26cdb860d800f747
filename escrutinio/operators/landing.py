"""Build a unit's landing data: the raw lines from its documents or its CSV file.

Lines are landed as sheets, so the fourteen path columns and the header are stored once per document
rather than once per line. `documents.lines` explodes the sheets into rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.text import count_of
from escrutinio.operators.documents import SHEET_COLUMNS, with_documents
from escrutinio.operators.hierarchy import TREE_KEY, Hierarchy
from escrutinio.operators.labelled import is_named, explode_labelled_rows
from escrutinio.sources.tables import build_string_schema
from escrutinio.vocabulary import FIELD_LABELS, TABLE, TURNOUT, UNIT, path_columns

# A unit is keyed either by its file name, which changes when the unit is renamed, or by its code.
FILE_KEY = (*TREE_KEY, "file_name")
UNIT_KEY = (*TREE_KEY, f"{UNIT}_c")

PATH = path_columns(TABLE)
LANDED_SCHEMA = f"""{build_string_schema(*FILE_KEY, *PATH)},
    labels array<string>, entries array<array<string>>, n_data int, n_lines int"""


def unit_sheets(
    units: DataFrame,
    hierarchy: Hierarchy,
    documents: DataFrame,
    leaf: str | None = None,
) -> DataFrame:
    """Build the landing sheets for `units`: one per path to a leaf whose document has lines."""
    leaves = hierarchy.leaves(units, UNIT, leaf)
    leaves = leaves.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in PATH
            if name not in leaves.columns
        }
    )
    return with_documents(leaves, documents.filter("n_lines > 0")).select(
        *FILE_KEY, *PATH, *SHEET_COLUMNS
    )


def nullify_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null for consistency with unit files, which cannot distinguish the two."""
    return df.selectExpr(
        *(
            f"if({name} = '', null, {name}) AS {name}" if name in columns else name
            for name in df.columns
        )
    )


def file_records(parsed_files: DataFrame, *fields: str) -> DataFrame:
    """Explode parsed CSV files into one labelled row per record, with the `fields` as columns."""
    return nullify_empty_strings(
        explode_labelled_rows(
            parsed_files.drop("csv_text", "status"), "records", fields
        ),
        fields,
    )


def file_rows(parsed_files: DataFrame, *fields: str) -> DataFrame:
    """Like `file_records`, but `labels` and `cells` keep only the named columns that are not `fields`."""
    field_labels = [FIELD_LABELS.get(field, field) for field in fields]

    def position_if_other(label: Column, index: Column) -> Column:
        is_field = label.isin(field_labels) & (
            F.array_position("labels", label) == index + 1
        )
        return F.when(is_named(label) & ~is_field, index)

    files = parsed_files.withColumn(
        "others", F.array_compact(F.transform("labels", position_if_other))
    )
    files = files.withColumn(
        "other_labels", F.expr("transform(others, index -> labels[index])")
    )
    other_cells = "transform(others, index -> nullif(get(cells, index), ''))"
    return file_records(files, *fields).selectExpr(
        *FILE_KEY, "pos", *fields, "other_labels AS labels", f"{other_cells} AS cells"
    )


def file_sheets(parsed_files: DataFrame) -> DataFrame:
    """Convert unit files to landing sheets. Each record has its own path, so it becomes a single-line sheet."""
    return file_rows(parsed_files, *PATH).selectExpr(
        *FILE_KEY,
        *PATH,
        "labels",
        "array(cells) AS entries",
        "int(null) AS n_data",
        "1 AS n_lines",
    )


def exclude_landed_units(
    units: DataFrame, landed: DataFrame, join_keys: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return the units that have no match in `landed`."""
    return units.join(
        landed.select(*join_keys).distinct(), list(join_keys), "left_anti"
    )


def votes_or_voters() -> Column:
    """Parse a landed row's count: `total_votantes` for turnout rows, otherwise `votos`."""
    return count_of(
        F.when(F.col("election") == TURNOUT, F.col("total_votantes")).otherwise(
            F.col("votos")
        )
    )

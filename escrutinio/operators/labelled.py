"""Operations on sheets: tabular data whose schema is known only at runtime.

A sheet stores a document or file in one row: its header in `labels`, and an array of its rows. Once exploded,
each row has its values in `cells` alongside that header. Sheets with different schemas can be unioned in this
form. Columns are selected by label, and only an export needs the full set of labels.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.columns import ColumnOrName, collection_literal
from escrutinio.functions.text import null_as_empty
from escrutinio.vocabulary import FIELD_LABELS


def is_named(label: ColumnOrName) -> Column:
    """Return whether a label is neither empty nor a spreadsheet placeholder such as `Unnamed: 0`."""
    label = null_as_empty(label)
    return (label != "") & ~label.startswith("Unnamed")


def occurrences(labels: ColumnOrName = "labels") -> Column:
    """Return the 1-based occurrence number of each label in a header."""

    def running_count(label: Column, index: Column) -> Column:
        return F.size(
            F.filter(F.slice(labels, 1, index + 1), lambda other: other == label)
        )

    return F.transform(labels, running_count)


def field_position(name: str) -> Column:
    """Return the first index in `labels` of a path column or a known field such as `votos`; -1 if absent."""
    return F.expr(f"int(array_position(labels, '{FIELD_LABELS.get(name, name)}')) - 1")


def explode_labelled_rows(
    sheets: DataFrame, array_column: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Explode each sheet's `array_column` into `pos` and `cells`, and extract `fields` as columns.

    A field is looked up in the header once per sheet. It is null if the header lacks it or the
    row is too short.
    """
    passthrough = [name for name in sheets.columns if name != array_column]
    indexed_sheets = sheets.select(
        "*", *(field_position(name).alias(name) for name in fields)
    )
    exploded = indexed_sheets.select(
        "*", F.posexplode(array_column).alias("pos", "cells")
    )
    return exploded.selectExpr(
        *passthrough,
        "pos",
        "cells",
        *(f"get(cells, {name}) AS {name}" for name in fields),
    )


def unique_names(base_names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Suffix column names as needed to avoid case-insensitive collisions with each other or with `reserved`."""
    used = {name.lower() for name in reserved}
    names = []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names


class Label(NamedTuple):
    """A header label, identified by its text and 1-based occurrence number."""

    text: str
    occurrence: int = 1


def label_positions(
    sheets: DataFrame, named_only: bool, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum `position` of each label (`text`, `occurrence`) across headers, optionally per key."""
    headers = (
        sheets.select(*keys, "labels")
        .distinct()
        .withColumn("occurrence", occurrences())
    )
    return (
        headers.select(
            *keys, "occurrence", F.posexplode("labels").alias("position", "text")
        )
        .filter(is_named("text") if named_only else F.col("text") != "")
        .groupBy(*keys, "text", F.get("occurrence", "position").alias("occurrence"))
        .agg(F.min("position").alias("position"))
    )


def positions_in_header(target_labels: Column) -> Column:
    """Return the index in `labels` of each target label (`text`, `occurrence`); null or -1 if absent."""

    def find_position(label: Column) -> Column:
        first_index = F.array_position("labels", label["text"]).cast("int") - 1
        matches = F.transform(
            "labels", lambda text, index: F.when(text == label["text"], index)
        )
        nth_index = F.get(F.array_compact(matches), label["occurrence"] - 1)
        return F.when(label["occurrence"] == 1, first_index).otherwise(nth_index)

    return F.transform(target_labels, find_position)


@dataclass(frozen=True)
class Layout:
    """The columns of a wide export. Call `locate` on the sheets, explode them, then call `widen` on the rows."""

    labels: Sequence[Label]

    @classmethod
    def of(cls, sheets: DataFrame, named_only: bool = True) -> "Layout":
        """Infer a layout from all headers, ordering the labels by their minimum position.

        Headers are aggregated in Spark; only the export's column names are collected to the driver.
        """
        label_rows = (
            label_positions(sheets, named_only)
            .select("position", "text", "occurrence")
            .collect()
        )
        return cls(
            [Label(text, occurrence) for _, text, occurrence in sorted(label_rows)]
        )

    def without(self, label_texts: Iterable[str]) -> "Layout":
        """Return a layout that excludes the first occurrence of each given label."""
        excluded = set(map(Label, label_texts))
        return Layout([label for label in self.labels if label not in excluded])

    def locate(self, sheets: DataFrame) -> DataFrame:
        """Add the `positions` of the labels in each sheet's header; null or -1 for missing labels."""
        labels = collection_literal(
            [label._asdict() for label in self.labels],
            "array<struct<text: string, occurrence: int>>",
        )
        return sheets.withColumn("positions", positions_in_header(labels))

    def widen(
        self,
        df: DataFrame,
        leading: Sequence[str],
        trailing: Sequence[str] = (),
        convert: Callable[[Column], Column] = lambda value: value,
    ) -> DataFrame:
        """Select one column per label, between the `leading` and `trailing` columns.

        A duplicate label, or one that collides with another column, is suffixed `_2`, `_3` and so on.
        """
        names = unique_names(
            (label.text for label in self.labels), [*leading, *trailing]
        )
        values = (
            convert(F.expr(f"get(cells, get(positions, {n}))")).alias(name)
            for n, name in enumerate(names)
        )
        return df.select(*leading, *values, *trailing)

"""Helpers for referencing columns and controlling how often they are evaluated."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names derived from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of any size from one JSON string, avoiding `lit`'s per-element JVM calls."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, so that they are evaluated only once per row.

    The optimizer inlines a plain expression into every downstream filter that uses it, but does not inline
    a generator. Filters on other columns are still pushed down.
    """
    columns_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))

"""Validate and flatten XML documents whose element names and depth are not known in advance.

Spark's XML reader needs a fixed-depth schema and loses the order of siblings with different tags, so
the standard library's parser runs inside Arrow tasks, one document at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, XMLParser, fromstring

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from escrutinio.cluster import limit_arrow_batches
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.functions.text import null_as_empty

_ROWS_PER_BATCH = 10_000
# By default every Python worker would receive 64 MB of documents at a time and hold two such batches in memory.
_BYTES_PER_BATCH = 4 * 2**20

Scalars = dict[str, str | None]


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _extract_scalars(element: Element) -> Scalars:
    """Map each leaf child's tag to its text, keeping the first occurrence of a duplicate tag."""
    return {
        _local_name(child.tag): (child.text or "").strip(" \t\r\n") or None
        for child in reversed(element)
        if not len(child)
    }


def _iter_innermost_elements(root: Element) -> Iterator[tuple[int, Scalars]]:
    stack = [(root, 0, {})] if len(root) else []
    while stack:
        element, depth, inherited = stack.pop()
        values = inherited | _extract_scalars(element)
        branches = [
            (child, depth + 1, values) for child in reversed(element) if len(child)
        ]
        stack += branches
        if not branches:
            yield depth, values


def _extract_scalar_tags(body: str | None, list_tags: bool) -> list[str] | None:
    """Return a document's scalar tags (an empty list unless `list_tags` is set), or None if it is malformed."""
    try:
        if not list_tags:
            fromstring(body or "", XMLParser(target=object()))
            return []
        descendants = islice(fromstring(body or "").iter(), 1, None)
    except ParseError:
        return None
    return [
        _local_name(tag)
        for tag in dict.fromkeys(
            element.tag for element in descendants if not len(element)
        )
    ]


def screen_xml(fetches: DataFrame, list_tags: bool = False) -> DataFrame:
    """Add `readable` and, for bodies that are not well-formed, a `reason`: `empty` or `malformed`.

    With `list_tags`, `labels` holds each document's scalar tags; without it no element tree is built.
    """

    def extract_tags(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_scalar_tags(body.as_py(), list_tags) for body in bodies],
            pa.list_(pa.string()),
        )

    limit_arrow_batches(fetches.sparkSession, _BYTES_PER_BATCH)
    tags = F.array_distinct(F.arrow_udf(extract_tags, ArrayType(StringType()))("body"))
    is_readable = F.col("labels").isNotNull()
    reason = (
        F.when(is_readable, None)
        .when(null_as_empty("body") == "", "empty")
        .otherwise("malformed")
    )
    return with_columns_evaluated_once(fetches, labels=tags).withColumns(
        {"readable": is_readable, "reason": reason}
    )


def _explode_documents(
    documents: DataFrame,
    keys: Sequence[str],
    value_fields: Sequence[StructField],
    extract_rows: Callable[[Element], Iterable[tuple]],
) -> DataFrame:
    """Explode each `body` in batches using `extract_rows(root)`, which yields position, depth and `value_fields`."""
    position_fields = [StructField(name, IntegerType()) for name in ("pos", "depth")]
    schema = StructType(
        [*(documents.schema[key] for key in keys), *position_fields, *value_fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (i, *row)
                for i, body in enumerate(batch["body"])
                for row in extract_rows(fromstring(body.as_py()))
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                source_indices, *columns = zip(*chunk)
                key_columns = (
                    batch.select(list(keys)).take(pa.array(source_indices)).columns
                )
                yield pa.RecordBatch.from_arrays(
                    [*key_columns, *columns], schema=arrow_schema
                )

    limit_arrow_batches(documents.sparkSession, _BYTES_PER_BATCH)
    return documents.select(*keys, "body").mapInArrow(explode_batches, schema)


def _build_string_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def flatten_to_rows(
    documents: DataFrame, keys: Sequence[str], columns: dict[str, str]
) -> DataFrame:
    """Flatten each readable `body` to one row per non-leaf element whose children are all scalars.

    A row holds the element's scalars and those of its ancestors. If a tag repeats, the innermost value
    takes precedence, even if empty. `columns` maps output columns to tags. `keys` are passed through,
    `pos` is the row index in document order and `depth` is the number of ancestors.
    """
    tags = list(columns.values())

    def extract_rows(root: Element) -> Iterator[tuple]:
        for pos, (depth, values) in enumerate(_iter_innermost_elements(root)):
            yield pos, depth, *map(values.get, tags)

    return _explode_documents(
        documents, keys, _build_string_fields(columns), extract_rows
    )


def flatten_to_cells(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `flatten_to_rows`, but in long format for arbitrary tags: one `tag`/`value` row per non-empty value."""

    def extract_rows(root: Element) -> Iterator[tuple]:
        for pos, (depth, values) in enumerate(_iter_innermost_elements(root)):
            yield pos, depth, values

    rows = _explode_documents(
        documents,
        keys,
        [StructField("cells", MapType(StringType(), StringType()))],
        extract_rows,
    )
    return rows.select(
        *keys, "pos", F.explode("cells").alias("tag", "value"), "depth"
    ).where("value IS NOT NULL")


def extract_list_entries(
    documents: DataFrame, keys: Sequence[str], columns: dict[str, str]
) -> DataFrame:
    """Return one row per child of the root, with only its own scalars; otherwise like `flatten_to_rows`."""
    tags = list(columns.values())

    def extract_rows(root: Element) -> Iterator[tuple]:
        for pos, entry in enumerate(root):
            yield pos, 1, *map(_extract_scalars(entry).get, tags)

    return _explode_documents(
        documents, keys, _build_string_fields(columns), extract_rows
    ).drop("depth")

"""Strict, typed parsing of downloaded JSON inside the JVM."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.functions.text import null_as_empty

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_PRE_CONTENT_PATTERN = (
    r"(?i)<pre(?:\s[^>]*)?>([^<]*+(?:<(?!/pre\s*>)[^<]*+)*+)</pre\s*>"
)


@dataclass(frozen=True)
class JsonDocumentSpec:
    """A document type's Spark schema, plus a predicate (`holds`) for rules a schema cannot express.

    If `essential` is set, only that minimal schema must match; other mistyped fields are read as null.
    """

    schema: str
    holds: Callable[[Column], Column]
    essential: str | None = None


def _has_no_null_elements(array: Column) -> Column:
    """Return true if the array has no null elements or is itself null."""
    return F.coalesce(F.forall(array, lambda element: element.isNotNull()), F.lit(True))


_OBJECT_ARRAY_SCHEMA = "array<map<string, string>>"
_ENTRY_FIELDS = "a: string, b: string, c: string, f: string"

# Keys of the counting board in the legacy site's documents.
BOARD_KEYS = ("cm", "nm", "c", "cc", "d", "dv", "nev", "nr", "r")

# `activo` is a variant to distinguish the boolean true from the string "true".
MENU = JsonDocumentSpec(
    f"array<struct<activo: variant, data: {_OBJECT_ARRAY_SCHEMA}>>",
    lambda groups: F.forall(
        groups, lambda group: group.isNotNull() & _has_no_null_elements(group["data"])
    ),
)
LIST = JsonDocumentSpec(
    "array<struct<c: string, d: string>>",
    lambda nodes: nodes.isNotNull() & _has_no_null_elements(nodes),
)
RESULT = JsonDocumentSpec(
    f"struct<title: map<string, string>, data: {_OBJECT_ARRAY_SCHEMA}, resumen: {_OBJECT_ARRAY_SCHEMA}>",
    lambda doc: doc["title"].isNotNull()
    & _has_no_null_elements(doc["data"])
    & _has_no_null_elements(doc["resumen"]),
)
LEGACY_RESULT = JsonDocumentSpec(
    f"""struct<
        colegioEscrutador: struct<{", ".join(f"{key}: string" for key in BOARD_KEYS)}>,
        resumen: array<struct<c: string>>,
        data: array<struct<{_ENTRY_FIELDS}, sd: array<struct<{_ENTRY_FIELDS}, sd: array<struct<{_ENTRY_FIELDS}>>>>>>
    >""",
    lambda doc: doc["data"].isNotNull() & _has_no_null_elements(doc["data"]),
    essential="struct<data: array<struct<a: string>>>",
)


def extract_json_text(body: Column) -> Column:
    """Extract the JSON text from a download. Browsers save it HTML-escaped in the first `pre` element."""
    content = F.regexp_extract(body, _PRE_CONTENT_PATTERN, 1)
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        content = F.replace(content, F.lit(entity), F.lit(character))
    return F.when(body.startswith("<"), content).otherwise(body)


def _parse_single_value(text: Column, schema: str) -> Column:
    """Parse `text` into a one-element array, or an empty one if it is not a single JSON value matching `schema`.

    On its own, `from_json` ignores trailing content and coerces a single object to an array. To catch both,
    the text is wrapped as the first of two array elements, followed by a checksum that it cannot spoof.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',null],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )

    def is_valid(parsed: Column) -> Column:
        items = parsed["items"]
        return (
            parsed["error"].isNull()
            & (parsed["seal"] == checksum)
            & (F.size(items) == 2)
            & F.get(items, 1).isNull()
        )

    parsed = F.from_json(
        wrapped_json,
        f"items array<{schema}>, seal bigint, error string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.filter(F.array(parsed), is_valid), lambda wrapper: wrapper["items"][0]
    )


def _parse_permissively(text: Column, data_type: DataType) -> Column:
    """Parse valid JSON one level at a time, so that a type mismatch nulls only the affected value."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, ArrayType):
        elements = F.when(text.startswith("["), F.from_json(text, "array<string>"))
        return F.transform(
            elements,
            lambda element: _parse_permissively(element, data_type.elementType),
        )

    def parse_fields(raw: Column) -> Column:
        return F.struct(
            *(
                _parse_permissively(raw[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )

    raw_fields = F.from_json(
        text, ", ".join(f"{name} string" for name in data_type.names)
    )
    return F.when(
        text.rlike(r"\A\s*\{"), F.transform(F.array(raw_fields), parse_fields)[0]
    )


def _parse_document(text: Column, spec: JsonDocumentSpec) -> Column:
    strict_result = F.get(_parse_single_value(text, spec.schema), 0)
    if not spec.essential:
        return strict_result
    matches_essential = F.size(_parse_single_value(text, spec.essential)) > 0
    return F.coalesce(
        strict_result,
        F.when(
            matches_essential, _parse_permissively(text, DataType.fromDDL(spec.schema))
        ),
    )


def validate_json(fetches: DataFrame, spec: JsonDocumentSpec) -> DataFrame:
    """Parse each `body` once, adding `readable`, the typed `doc` and a `reason` for unreadable rows.

    The reason is `empty`, `malformed` (not a single strict JSON value) or `shape` (does not match `spec`).
    """
    text, doc = F.col("json"), F.col("doc")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(fetches, json=extract_json_text(F.col("body"))),
        doc=_parse_document(text, spec),
    )
    reason = (
        F.when(F.col("readable"), None)
        .when(null_as_empty("body") == "", "empty")
        .when(F.size(_parse_single_value(text, "string")) > 0, "shape")
        .otherwise("malformed")
    )
    return (
        parsed.withColumn("readable", F.coalesce(spec.holds(doc), F.lit(False)))
        .withColumns({"doc": F.when(F.col("readable"), doc), "reason": reason})
        .drop("json")
    )

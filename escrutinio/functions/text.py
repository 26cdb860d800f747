"""Column expressions that parse counts, timestamps, polling table labels and names from published text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from escrutinio.functions.columns import ColumnOrName, as_column
from escrutinio.vocabulary import BLANK, SPOILT, TOTAL, VALID

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def count_of(text: ColumnOrName) -> Column:
    """Parse a published count: `1.204` becomes 1204, while `-`, `-1` and `12,5` become null."""
    digits = F.replace(F.replace(text, F.lit(".")), F.lit(" "))
    return F.when(digits.rlike(r"\A[0-9]{1,12}\z"), digits.cast("bigint"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """The UTC time in a text of exactly the form `2024-05-31T09:30:00`; null for others and for impossible dates."""
    return F.when(
        as_column(text).rlike(_ISO_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_as_empty(text: ColumnOrName) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_candidate(opcion: ColumnOrName = "opcion") -> Column:
    """Return whether a result line is a candidate rather than a summary figure; null if `opcion` is null."""
    return ~as_column(opcion).isin(VALID, SPOILT, BLANK, TOTAL)


def table_type(label: ColumnOrName) -> Column:
    """Return a table label's `V` or `M` suffix, or an empty string if it has neither."""
    suffix = F.substring(label, -1, 1)
    return F.when(suffix.isin("V", "M"), suffix).otherwise("")


def first_booth(label: ColumnOrName) -> Column:
    """Return the part of a merged table's label before the first hyphen."""
    return F.substring_index(label, "-", 1)


def booths(label: ColumnOrName) -> Column:
    """Extract the distinct booth numbers from a table label as strings: `7-8M` gives 7 and 8."""
    return F.array_distinct(
        F.regexp_extract_all(null_as_empty(label), F.lit("[0-9]+"), 0)
    )


def region_number(code: ColumnOrName = "regiones_c") -> Column:
    """Return a region's official number (its code modulo 100), or null if the code is not an integer."""
    code = as_column(code)
    return F.when(
        code.rlike(r"\A-?[0-9]{1,18}\z"), F.pmod(code.cast("bigint"), 100).cast("int")
    )


def display_name(
    paternal: ColumnOrName, maternal: ColumnOrName, given: ColumnOrName
) -> Column:
    """Format a member's name as it appears in vote records; null if any part is null."""
    return F.concat(paternal, F.lit(" "), maternal, F.lit(", "), given)


def is_placeholder(label: Column) -> Column:
    """Return whether a drop-down label is a placeholder such as `Comuna...` rather than a real option."""
    return null_as_empty(label).endswith("...")


def _nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def normalize_name(name: ColumnOrName, allowed_chars: str = "A-Za-z0-9") -> Column:
    """Apply NFKD to a name, remove characters outside the regex class `allowed_chars`, and lowercase it.

    Spark has no built-in Unicode normalisation, so that step runs as a vectorised Arrow kernel.
    """
    decomposed = F.arrow_udf(_nfkd, StringType())(name)
    return F.lower(F.regexp_replace(decomposed, f"[^{allowed_chars}]+", ""))


def slug(name: ColumnOrName) -> Column:
    """Convert a name to a lowercase, hyphen-separated ASCII slug for URLs and file names."""
    normalized = F.btrim(normalize_name(name, r"A-Za-z0-9_ \t\r\n-"), F.lit(" \t\r\n"))
    return F.regexp_replace(normalized, r"[- \t\r\n]+", "-")

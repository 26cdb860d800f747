"""Parse CSV text into a header and records inside the JVM.

Spark's CSV reader maps columns by position across all files, which mislabels files with a different
column order, and it cannot flag an entire file as malformed. This parser keeps each file's header
with its records, so files can be unioned by column name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.columns import with_columns_evaluated_once

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# An opening quote is only recognized at the start of a value, and embedded quotes are doubled.
# All quantifiers are possessive, so matching takes linear time.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Matches everything up to the next unquoted line break.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_QUOTED_CONTENT_PATTERN}"?|")++'
_VALUE_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_CLOSED_RECORD_PATTERN = rf"\A{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+\z"
# Fast path: in most records quotes only enclose whole values, so one regex can both split and unquote them.
_SIMPLE_RECORD_PATTERN = r'\A[^"]*+(?:(?<![^,])"[^"]*+"(?![^,])[^"]*+)*+\z'
_SIMPLE_VALUE_PATTERN = r'"?+((?<=")[^"]*+|[^,]*+)"?'


def _unquote(value: Column) -> Column:
    quoted_text, trailing_text = (
        F.regexp_extract(value, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        value.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text),
    ).otherwise(value)


def _split_record(record: Column) -> Column:
    def extract_values(value_pattern: str) -> Column:
        return F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(rf"\G{value_pattern},"), 1
        )

    fallback_values = F.transform(extract_values(f"({_VALUE_PATTERN})"), _unquote)
    return F.when(
        record.rlike(_SIMPLE_RECORD_PATTERN), extract_values(_SIMPLE_VALUE_PATTERN)
    ).otherwise(fallback_values)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each file's `csv_text` into `labels` (the header), `records` and `status` columns.

    The status is `damaged` (an unclosed quote, or a record with more fields than the header), `empty`,
    `header_only`, `short` (a record with missing fields) or `ok`. Damaged files have no labels or
    records, and are the only ones that retain `csv_text`.
    """
    text = F.col("csv_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    parsed_df = with_columns_evaluated_once(
        files, lines=F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, rows=F.transform("lines", _split_record)
    )

    header = F.get("rows", 0)
    field_counts = F.transform("rows", lambda row: F.size(row))
    # An unclosed quote consumes the rest of the file, so only the last record needs checking.
    has_unclosed_quote = ~F.try_element_at("lines", F.lit(-1)).rlike(
        _CLOSED_RECORD_PATTERN
    )
    status = (
        F.when(header.isNull(), "empty")
        .when(
            has_unclosed_quote | (F.array_max(field_counts) > F.size(header)), "damaged"
        )
        .when(F.size("rows") == 1, "header_only")
        .when(F.array_min(field_counts) < F.size(header), "short")
        .otherwise("ok")
    )
    is_damaged = F.col("status") == "damaged"
    output_columns = {
        "labels": F.when(~is_damaged, header),
        "records": F.slice("rows", 2, F.when(is_damaged, 0).otherwise(F.size("rows"))),
        "csv_text": F.when(is_damaged, F.col("csv_text")),
    }
    return (
        parsed_df.withColumn("status", status)
        .withColumns(output_columns)
        .drop("lines", "rows")
    )

"""Helpers for adding result columns to a DataFrame while preserving its other columns, nulls and duplicates."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from escrutinio.llm.texts import slices_by_size

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_CHUNK_SIZE = 2**20


def row_key() -> Column:
    """Return a null-safe join key for a document: a struct of its id and a hash of its text."""
    # Match the key's type when read from Parquet, so that joins need no cast and can reuse a partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results`, which must have at most one row per `row_key`. Unmatched documents get nulls."""
    struct_col = unused_column_name(docs, "findings")
    packed = results.select(F.struct("*").alias(struct_col))
    new_columns = {
        name: F.col(struct_col)[name] for name in results.columns if name != "row_key"
    }
    return (
        docs.join(packed, row_key() == F.col(struct_col)["row_key"], "left")
        .withColumns(new_columns)
        .drop(struct_col)
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may drop rows or rewrite `text`, returning the input columns otherwise unchanged."""
    original_col = unused_column_name(docs, "original")
    result = transform(docs.withColumn(original_col, F.struct("*").dropFields("text")))
    columns = (
        F.col(name) if name == "text" else F.col(original_col)[name].alias(name)
        for name in docs.columns
    )
    return result.select(*columns)


def _sanitize_texts(texts: pa.Array) -> pa.Array:
    if pa.types.is_nested(texts.type):
        return texts.fill_null([])
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


def apply_batched(
    func: Callable[..., Sequence],
    schema: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply `func` to aligned chunks of `text` and `extra_cols` in an Arrow UDF, returning a struct column.

    A text is a string or an array of tokens. Null texts are passed as empty, and invalid UTF-8 is replaced
    with U+FFFD. Each chunk contains whole texts totalling about a million bytes or tokens, regardless of
    Spark's batch size, which bounds the memory use of vectorised code.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(texts.type)
                else pc.binary_length
            )
            for chunk in slices_by_size(
                length_func(texts).fill_null(0).to_numpy() + 1, _CHUNK_SIZE
            ):
                results = func(
                    _sanitize_texts(texts[chunk]),
                    *(column[chunk] for column in extra_arrays)
                )
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(process_batches, spark_type)(F.struct(text, *extra_cols))


def with_batched_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text: Column | str,
    *extra_cols: Column | str
) -> DataFrame:
    """Add the struct fields returned by `apply_batched` as top-level columns."""
    result = apply_batched(func, schema, text, *extra_cols)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )

"""Write and read one named CSV file per unit on the executors.

Spark's writer supports neither custom file names nor per-file headers, so records are formatted in the JVM
and each task streams them through Arrow's file system API. Files are moved to their final path once complete.
"""

import uuid
from collections.abc import Iterable, Iterator
from io import BufferedReader
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.file_system import qualified_uri
from escrutinio.functions.text import null_as_empty
from escrutinio.operators.documents import is_line
from escrutinio.operators.groups import join_summary
from escrutinio.operators.labelled import label_positions, positions_in_header
from escrutinio.operators.landing import FILE_KEY, PATH
from escrutinio.sinks.exports import safe_file_name
from escrutinio.sources.tables import build_string_schema
from escrutinio.vocabulary import PLACE, TURNOUT, path_columns

_CHUNK_BYTES = 2**20


def _format_csv_record(path_fields: Iterable[Column], values: Column) -> Column:
    """Format a CSV record from the election's hierarchy path fields followed by `values`."""

    def escape_field(value: Column) -> Column:
        quoted_value = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike('[",\r\n]'), quoted_value).otherwise(
            null_as_empty(value)
        )

    path_length = F.when(
        F.col("election") == TURNOUT, len(path_columns(PLACE))
    ).otherwise(len(PATH))
    fields = F.transform(
        F.concat(F.slice(F.array(*path_fields), 1, path_length), values), escape_field
    )
    return F.concat(F.array_join(fields, ","), F.lit("\n"))


def _build_file_contents(sheets: DataFrame) -> DataFrame:
    """Build the CSV `text` for each header and sheet, partitioned and sorted by file with the header first."""
    sorted_labels = F.sort_array(
        F.collect_list(F.struct("position", "text", "occurrence"))
    )
    headers = materialize(
        label_positions(sheets, False, FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(sorted_labels.alias("header"))
    )

    def format_record(cells: Column) -> Column:
        return _format_csv_record(
            map(F.col, PATH),
            F.transform("positions", lambda position: F.get(cells, position)),
        )

    sheets_with_positions = join_summary(sheets, headers, FILE_KEY).withColumn(
        "positions", positions_in_header(F.col("header"))
    )
    records = F.array_join(F.transform(F.filter("entries", is_line), format_record), "")
    header_lines = headers.select(
        *FILE_KEY, F.lit(0), _format_csv_record(map(F.lit, PATH), F.col("header.text"))
    )
    contents = sheets_with_positions.select(
        *FILE_KEY, F.lit(1).alias("part"), records.alias("text")
    ).union(header_lines)
    return (
        contents.repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, "part", "text")
        .drop("part")
    )


def _build_file_path(root: str, key: Iterable[str]) -> str:
    return "/".join([root, *map(safe_file_name, key)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def write_unit_files(sheets: DataFrame, directory: str, overwrite: bool) -> DataFrame:
    """Write landed sheets to `<directory>/<ronda>/<election>/<file_name>` and return the file keys.

    Each file has one column per label in its own sheets. Existing files are skipped, or fully replaced if
    `overwrite` is set. An interruption or executor failure leaves at most a hidden `.part` file, never a partial `.csv`.
    """
    uri = qualified_uri(sheets.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for key, rows in groupby(_rows(batches), lambda row: row[:-1]):
            if (
                overwrite
                or fs.get_file_info(_build_file_path(root, key)).type
                == FileType.NotFound
            ):
                fs.create_dir(_build_file_path(root, key[:-1]))
                temp_path = (
                    f"{_build_file_path(root, key[:-1])}/.{uuid.uuid4().hex}.part"
                )
                with fs.open_output_stream(temp_path, buffer_size=_CHUNK_BYTES) as file:
                    file.writelines(row[-1].encode() for row in rows)
                fs.move(temp_path, _build_file_path(root, key))
            yield pa.record_batch([[value] for value in key], list(FILE_KEY))

    return materialize(
        _build_file_contents(sheets).mapInArrow(
            write_partition, build_string_schema(*FILE_KEY)
        )
    )


def _pieces(file: BufferedReader) -> Iterator[bytes]:
    """Split a CSV file on record boundaries into chunks of about 1 MB, each prefixed with the header."""

    def read_to_record_boundary(buffer: bytes) -> bytes:
        while (line := file.readline()) and (buffer + line).count(b'"') % 2:
            buffer += line
        return buffer + line

    header = read_to_record_boundary(b"")
    while records := read_to_record_boundary(file.read(_CHUNK_BYTES)):
        yield header + records


def read_exported_unit_files(file_keys: DataFrame, directory: str) -> DataFrame:
    """Read the files whose keys `write_unit_files` returned, as one or more `csv_text` rows per file."""
    uri = qualified_uri(file_keys.sparkSession, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for key in _rows(batches):
            with BufferedReader(
                fs.open_input_stream(_build_file_path(root, key))
            ) as file:
                for chunk in _pieces(file):
                    yield pa.record_batch(
                        [[value] for value in (*key, chunk.decode())],
                        [*FILE_KEY, "csv_text"],
                    )

    return file_keys.mapInArrow(
        read_partition, build_string_schema(*FILE_KEY, "csv_text")
    )

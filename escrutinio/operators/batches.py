"""Aids for the numerical steps that run on Arrow batches inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix with a row for each, and NaN for null."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of `rows` to twice `rows`, so that its memory is bounded."""
    held = None
    for batch in batches:
        arrived = pa.Table.from_batches([batch])
        held = arrived if held is None else pa.concat_tables([held, arrived])
        while len(held) >= 2 * rows:
            yield held.slice(0, rows)
            held = held.slice(rows)
    if held:
        yield held


def sum_over_batches(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add up the array that `summarise` makes of each batch: first within tasks, then cell by cell."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(map(summarise, batches), np.zeros(shape)).ravel()
        filled = np.flatnonzero(cells)
        yield pa.record_batch([filled, cells[filled]], ["cell", "value"])

    cells, values = (
        rows.mapInArrow(add_up, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .columns
    )
    totals = np.zeros(shape)
    totals.flat[cells.to_numpy()] = values.to_numpy()
    return totals

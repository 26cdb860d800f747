"""Run vectorised code over many small groups at once."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _bucket_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = _bucket_offsets(combined, keys)[-2]
        pending = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from filter(len, pending)


def map_buckets(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func(batch, bucket_offsets)` to batches of complete buckets and return the columns it produces.

    A bucket is a group of rows with equal integer `keys`, sorted by `order`. The caller must bound the
    bucket size. Unlike `applyInArrow`, this processes thousands of buckets per call.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches, keys):
            yield pa.record_batch(
                list(func(batch, _bucket_offsets(batch, keys))), schema=arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )

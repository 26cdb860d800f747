"""Range-partition rows into shards of similar byte size using histogram sort (Kale and Krishnan, 1993).

Each pass scans a table of keys and sizes for exact row and byte counts between candidate boundaries,
called probes. New probes are added only in cells that contain an unresolved splitter or would overload
a task. The full rows are shuffled once, after all boundaries are known.

Only the histogram is collected to the driver. Its size scales with the shard and task counts, not the data.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.functions.columns import collection_literal
from escrutinio.llm.rows import unused_column_name

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_PROBES_PER_CELL = 32
_CELLS_PER_TASK = 4

# A row's position in the sort order: (key, tie-breaker).
Position = tuple[int, int]


class HistogramCell(NamedTuple):
    """Row and byte counts between two adjacent probes, with the min and max key and tie-breaker."""

    start: Position
    n_rows: int
    n_bytes: int
    keys: tuple[int, int]
    ties: tuple[int, int]

    def probes(self, n_parts: int) -> list[Position]:
        """Return boundaries that split the cell by key, or by tie-breaker if it contains a single key."""
        has_one_key = self.keys[0] == self.keys[1]
        low, high = self.ties if has_one_key else self.keys
        boundaries = {
            high - (high - low) * part // n_parts for part in range(n_parts)
        } - {low}
        return [
            (self.keys[0], boundary) if has_one_key else (boundary, _LOWEST)
            for boundary in boundaries
        ]


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def _struct_array_literal(rows: Sequence[tuple[int, ...]], *names: str) -> Column:
    fields = ", ".join(f"{name}: bigint" for name in names)
    return collection_literal(
        [dict(zip(names, row)) for row in rows], f"array<struct<{fields}>>"
    )


def _binary_search(starts: Sequence[Position], position: Column) -> Column:
    """Return the index of the last entry in the sorted `starts` that is less than or equal to `position`."""
    boundaries = _struct_array_literal(starts, "key", "tie")
    last_index = len(starts) - 1

    def advance(index: Column, step: Column) -> Column:
        candidate = F.least(index + step, F.lit(last_index))
        return F.when(boundaries[candidate] <= position, candidate).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(len(starts).bit_length()))]),
        F.lit(0),
        advance,
    )


def _build_histogram(
    sizes: DataFrame, probes: Sequence[Position]
) -> list[HistogramCell]:
    starts = sorted({(_LOWEST, _LOWEST), *probes})
    min_max_exprs = (
        F.array(F.min(name), F.max(name)) for name in ("position.key", "position.tie")
    )
    by_cell = sizes.groupBy(_binary_search(starts, F.col("position")).alias("cell"))
    cell_stats = by_cell.agg(F.count("*"), F.sum("size"), *min_max_exprs)
    return [
        HistogramCell(starts[cell], *stats)
        for cell, *stats in sorted(cell_stats.collect())
    ]


def _choose_splitters(
    cells: Sequence[HistogramCell], n_shards: int, tolerance: float
) -> tuple[list[int], set[int]]:
    """Return the indices of each shard's first cell and of the cells with a splitter not yet within tolerance."""
    byte_offsets = [0, *accumulate(cell.n_bytes for cell in cells)]
    target_bytes = byte_offsets[-1] / n_shards
    shard_starts, cells_to_refine = [0], set()
    for shard in range(1, n_shards):
        upper = max(bisect_left(byte_offsets, shard * target_bytes), 1)
        error, nearest = min(
            (abs(byte_offsets[edge] - shard * target_bytes), edge)
            for edge in (upper - 1, upper)
        )
        shard_starts.append(nearest)
        if error > tolerance * target_bytes / 2:
            cells_to_refine.add(upper - 1)
    return shard_starts, cells_to_refine


def _estimate_loads(cells: Sequence[HistogramCell], n_tasks: int) -> list[float]:
    """Estimate each cell's load relative to an average task, by rows or by bytes, whichever is greater."""
    n_rows = sum(cell.n_rows for cell in cells)
    n_bytes = max(sum(cell.n_bytes for cell in cells), 1)
    return [
        n_tasks * max(cell.n_rows / n_rows, cell.n_bytes / n_bytes) for cell in cells
    ]


def _task_ranges(
    cells: Sequence[HistogramCell], shard_starts: Sequence[int], n_tasks: int
) -> list[tuple[Position, int, int]]:
    """Merge each shard's cells into roughly task-sized ranges, returned as (start, shard, first slot) tuples."""
    loads = _estimate_loads(cells, n_tasks)
    ranges = []
    for shard, (start, stop) in enumerate(
        zip(shard_starts, [*shard_starts[1:], len(cells)])
    ):
        load, slot = 1.0, 0
        for index in range(start, stop):
            if load >= 1:
                ranges.append((cells[index].start, shard, slot))
                load = 0.0
            load = load + loads[index]
            slot = slot + cells[index].n_rows
    return ranges


def _refine_ranges(
    sizes: DataFrame, n_shards: int, tolerance: float
) -> list[tuple[Position, int, int]]:
    """Refine the probes until the splitters converge. Each pass narrows the cells it splits, so this terminates."""
    n_tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full_range = HistogramCell(
        (_LOWEST, _LOWEST), 0, 0, (_LOWEST, _HIGHEST), (_LOWEST, _HIGHEST)
    )
    probes = full_range.probes(
        _CELLS_PER_TASK * max(n_tasks, n_shards, _PROBES_PER_CELL)
    )
    while cells := _build_histogram(sizes, probes):
        shard_starts, cells_to_refine = _choose_splitters(cells, n_shards, tolerance)
        cells_to_refine.update(
            index
            for index, load in enumerate(_estimate_loads(cells, n_tasks))
            if load > 1
        )
        new_probes = [
            probe
            for index in cells_to_refine
            for probe in cells[index].probes(_PROBES_PER_CELL)
        ]
        if not new_probes:
            return _task_ranges(cells, shard_starts, n_tasks)
        probes = [*(cell.start for cell in cells), *new_probes]
    return [(full_range.start, 0, 0)]


def shard_by_bytes(
    df: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tie_breaker: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Sort rows by a key and add `size`, a zero-based `shard`, and `slot`, the zero-based index within the shard.

    Shards are contiguous ranges of the sort order. Each is within the relative `tolerance` of the mean
    byte size, or as close as row boundaries allow. `key` and `tie_breaker` are integer columns. `key`
    defaults to a hash of `text`, which randomises the corpus order but keeps duplicates adjacent.
    `tie_breaker` defaults to `doc_id`, and `size` to `text_size`. Rows with the same key are split across
    shards only where the tolerance requires it. Each shard, and each hot key, can span multiple tasks.

    Null keys and tie-breakers sort first, and a null size counts as 0. Rows with the same key and tie-breaker,
    such as duplicates, get adjacent slots in one shard. Some shards stay empty if there are too few rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    key = F.xxhash64("text") if key is None else key
    tie_breaker = F.col("doc_id") if tie_breaker is None else tie_breaker
    size = F.coalesce(text_size() if size is None else size, F.lit(0)).cast("bigint")
    sort_cols = {"key": key, "tie": tie_breaker}
    position = F.struct(
        *(
            F.coalesce(col.cast("bigint"), F.lit(_LOWEST)).alias(name)
            for name, col in sort_cols.items()
        )
    )

    ranges = _refine_ranges(
        staged(df.select(position.alias("position"), size.alias("size"))),
        n_shards,
        tolerance,
    )
    pos_col = unused_column_name(df, "position")
    task_col = unused_column_name(df, "task")
    assigned = df.withColumn(pos_col, position).withColumn(
        task_col, _binary_search([start for start, *_ in ranges], F.col(pos_col))
    )
    task_range = _struct_array_literal(
        [rest for _, *rest in ranges], "shard", "first_slot"
    )[F.col(task_col)]
    slot = (
        task_range["first_slot"]
        + F.row_number().over(Window.partitionBy(task_col).orderBy(pos_col))
        - 1
    )
    new_columns = {"size": size, "shard": task_range["shard"].cast("int"), "slot": slot}
    return (
        assigned.repartitionById(len(ranges), F.col(task_col))
        .withColumns(new_columns)
        .drop(pos_col, task_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_by_bytes` to a new Parquet table, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

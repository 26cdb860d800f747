"""Tests that final streaming output is independent of batching, arrival order, duplicates and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from escrutinio.jobs import all_jobs
from escrutinio.sources.tables import read_stream
from escrutinio.streaming.count import stream_live_totals
from escrutinio.streaming.downloads import (
    get_documents_store,
    stream_current_documents,
    stream_fetch_health,
)
from escrutinio.streaming.rows import stream_turnout_join
from escrutinio.streaming.runner import (
    get_quarantine_store,
    run_stream,
    repartition_batch,
)
from tests.builders import VOTE_LABELS, after_polls_close, build_result_body
from tests.compare import assert_rows_equal, to_sorted_rows

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


def remove_last_batch_commit(output_dir: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(output_dir) / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_live_totals_apply_corrections_and_ignore_stale_fetches(spark, tables, output):
    tables.unit("7", {"9": [("1", "1V"), ("2", "2V")]})
    tables.result("1", {"Ana": "5", "Luis": "7"}, minute=1)
    tables.result("2", build_result_body(VOTE_LABELS, [("Ana", "1"), ("Ana", "2")]))
    totals_df = stream_live_totals(spark, tables.save(), output)
    assert to_sorted_rows(totals_df, "opcion", "votos", "n_tables") == [
        ("Ana", 8, 2),
        ("Luis", 7, 1),
    ]

    tables.result("1", {"Ana": "-"}, minute=2)
    tables.result("2", {"Ana": "99"}, minute=-5_000)
    tables.result("2", "", minute=3)
    assert to_sorted_rows(
        stream_live_totals(spark, tables.save(), output), "opcion", "votos", "n_tables"
    ) == [("Ana", 3, 2)]
    assert to_sorted_rows(get_quarantine_store(spark, output).read(), "reason") == [
        ("empty",)
    ]


def test_valid_bodies_are_stored_and_duplicate_failures_are_quarantined_once(
    spark, tables, output
):
    valid_doc = tables.result("1", {"Ana": "5"})
    invalid_doc = tables.result("1", "<html>503</html>", minute=1)
    tables.save()
    tables.add("result_docs", **invalid_doc)
    stream_current_documents(spark, tables.save(), output, files_per_batch=1)
    assert to_sorted_rows(get_documents_store(spark, output).read(), "body") == [
        (valid_doc["body"],)
    ]
    assert to_sorted_rows(get_quarantine_store(spark, output).read(), "content") == [
        (invalid_doc["body"],)
    ]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_stream_join_matches_within_twelve_hours_inclusive(
    spark, tables, files_per_batch
):
    tables.votes("1", {"Ana": 5}, mesas_d="1V")
    for electors, minute in enumerate((-721, -720, 720, 720.01)):
        tables.turnout("1V", electors, 0, minute=minute)
        data_dir = tables.save()
    assert to_sorted_rows(
        stream_turnout_join(spark, data_dir, files_per_batch=files_per_batch),
        "total_electores",
    ) == [(1,), (2,)]


def test_late_and_duplicate_fetches_are_counted_once_without_state_store(
    spark, tables, output
):
    recent_fetch = tables.result("1", {}, minute=600_000)
    tables.save()
    tables.result("1", None, minute=14.99)
    tables.add("result_docs", **recent_fetch)
    health_df = stream_fetch_health(spark, tables.save(), output, files_per_batch=1)
    assert_rows_equal(
        health_df.select("window_start", "n_fetches", "failure_rate"),
        [(after_polls_close(0), 1, 1.0), (after_polls_close(600_000), 1, 0.0)],
    )
    assert not (Path(output) / "progress" / "state").exists()


def test_partition_count_scales_with_micro_batch_size(spark, tables, output):
    tables.result("1", {})
    stream_df = read_stream(spark, tables.save(), "result_docs", files_per_batch=1)
    partition_counts = []
    cores = spark.sparkContext.defaultParallelism
    for seed in range(100 * cores):
        tables.result("1", random.Random(seed).randbytes(5_000).hex())
    tables.save()

    def record_partition_count(batch_df, _batch_id):
        partition_counts.append(
            len(
                repartition_batch(batch_df)
                .groupBy(F.spark_partition_id())
                .agg(F.max("body"))
                .collect()
            )
        )

    run_stream(stream_df.writeStream.foreachBatch(record_partition_count), output)
    assert sorted(partition_counts) == [
        1,
        min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    ]

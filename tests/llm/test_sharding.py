"""Tests that shards are balanced, follow key order and have contiguous slots, regardless of key skew."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from escrutinio.llm.jobs import document_shards
from escrutinio.llm.sharding import shard_by_bytes, write_shards
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    plan_of,
    read_sample_rows,
)


def bytes_by_shard(sharded_df) -> Counter:
    rows = to_sorted_rows(sharded_df, "shard", "slot", "size")
    shard_sizes = Counter()
    for shard, _, size in rows:
        shard_sizes[shard] += size
    for shard in shard_sizes:
        slots = sorted(slot for row_shard, slot, _ in rows if row_shard == shard)
        assert slots == list(range(len(slots)))
    return shard_sizes


def test_sample_shards_are_balanced_within_max_row_size(spark, sample):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    result_df = document_shards(spark, str(sample))
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    shard_sizes = bytes_by_shard(result_df)
    max_row_size = max(size for _, size, *_ in expected)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= max_row_size
        for shard in range(8)
    )


def test_hot_key_is_split_across_shards_and_partitions(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 10000, 'a copy', concat('text', id)) AS text"
    )
    sharded_df = shard_by_bytes(docs_df, 3, tolerance=0.001)
    shard_sizes = bytes_by_shard(sharded_df)
    assert all(
        abs(shard_sizes[shard] * 3 / shard_sizes.total() - 1) <= 0.001
        for shard in range(3)
    )
    assert (
        max(n for _, n in sharded_df.groupBy(F.spark_partition_id()).count().collect())
        < 5_000
    )


def test_duplicates_are_colocated_when_tolerance_allows(spark):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "concat('text', id % 2000) AS text"
    )
    assert (
        shard_by_bytes(docs_df, 4, tolerance=0.01)
        .select("text", "shard")
        .distinct()
        .count()
        == 2_000
    )


def test_written_shards_are_sorted_and_balanced_with_skewed_key(spark, output):
    keys = [-(2**63), *(n**5 for n in range(2_000)), 2**63 - 1]
    write_shards(
        shard_by_bytes(
            create_dataframe(spark, [(key, "x") for key in keys[::-1]]),
            5,
            key=F.col("doc_id"),
        ),
        output,
    )
    shards = [
        pq.read_table(f"{output}/shard={shard}")["doc_id"].to_pylist()
        for shard in range(5)
    ]
    assert sum(shards, []) == keys and {len(shard) for shard in shards} == {400, 401}


def test_assigns_slots_to_all_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "y"), *[(7, "again")] * 3]
    sharded_df = shard_by_bytes(create_dataframe(spark, rows), 20)
    assert bytes_by_shard(sharded_df).total() == sum(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert len(set(to_sorted_rows(sharded_df.filter("text = 'again'"), "shard"))) == 1


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, sample):
    plan = plan_of(document_shards(spark, str(sample)))
    assert plan.count("Exchange") == 1 and "Python" not in plan

"""Contract tests for all operators and jobs: reference SQL parity, empty inputs and column name collisions."""

import inspect

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from escrutinio.llm import jobs
from escrutinio.llm.__main__ import main
from escrutinio.llm.bpe import decode, encode
from escrutinio.llm.decontamination import flag_contaminated
from escrutinio.llm.html_extraction import extract_main_text
from escrutinio.llm.line_dedup import dedup_lines
from escrutinio.llm.quality_classifier import fit_classifier, score_texts
from escrutinio.llm.quality_rules import apply_policy, evaluate_rules
from escrutinio.llm.sharding import shard_by_bytes
from escrutinio.llm.simhash import drop_near_duplicates
from escrutinio.llm.suffix_dedup import dedup_passages
from escrutinio.llm.url_filter import filter_urls
from escrutinio.statements import load_job_sql
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    plan_of,
    prose,
    read_sample_rows,
    save_corpus,
)

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
]
OPERATORS = {
    "sharding": lambda df: shard_by_bytes(df, 2),
    "extraction": extract_main_text,
    "passages": dedup_passages,
    "lines": dedup_lines,
    "urls": filter_urls,
    "classifier": lambda df: score_texts(
        df, fit_classifier(df, df.selectExpr("doc_id", "1 AS label"))
    ),
    "tokens": lambda df: decode(
        encode(df, jobs.load_vocabulary()), jobs.load_vocabulary()
    ),
    "leaks": lambda df: flag_contaminated(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "rules": lambda df: apply_policy(evaluate_rules(df)),
    "simhash": drop_near_duplicates,
}
# Column names that the operators add or use internally.
CONFLICTING_COLUMNS = """size shard slot position task matches n_words wanted seed key lines dropped n_lines host path rule
    weight word evidence count score label lot ids decoded tokens words hash item_id n_items failures kept
    fingerprint component_id row_key findings Findings_ a.b""".split()


@pytest.mark.parametrize("job", [job for job in JOBS if load_job_sql(job)])
def test_job_matches_reference_sql_on_sample_and_edge_case_texts(
    spark, sample, tmp_path, job
):
    documents = [
        *read_sample_rows(sample, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS * 2, start=-100),
    ]
    data_dir = save_corpus(tmp_path, documents=documents)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = pa.table(conn.sql(load_job_sql(job)))
    result_df = job(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, save_corpus(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, sample, output, monkeypatch):
    monkeypatch.setattr("escrutinio.__main__.build_session", lambda: spark)
    main(["document_shards", str(sample), "--n-shards", "3", "--save", output])
    assert_rows_equal(
        spark.read.parquet(output).select("shard").distinct(), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_and_are_preserved_unless_overwritten(
    spark, name
):
    text = prose(60, seed=1)
    docs = [
        (1, text, "http://casino.test/a", f"<p>{text}"),
        (2, text, "http://a.test/", ""),
        (3, None, None, None),
    ]
    docs = create_dataframe(
        spark, docs, "doc_id bigint, text string, url string, html string"
    )
    baseline_df = OPERATORS[name](docs)
    extra_columns_df = OPERATORS[name](
        docs.withColumns({column: F.lit("mine") for column in CONFLICTING_COLUMNS})
    )
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan_of(extra_columns_df)
    ]
    result = extra_columns_df.toArrow()
    assert sorted(result.column_names) == sorted(
        {*baseline_df.columns, *CONFLICTING_COLUMNS}
    )
    assert_rows_equal(result.select(baseline_df.columns), baseline_df)
    assert all(
        set(result[column].to_pylist()) == {"mine"}
        for column in set(CONFLICTING_COLUMNS) - set(baseline_df.columns)
    )

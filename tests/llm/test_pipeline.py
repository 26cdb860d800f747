"""Tests that each pipeline stage applies its filter and preserves all other data."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_dataframe, prose, save_corpus

FOOTER = "A line at the foot of several documents."
ITEM = prose(30, seed=9)


def test_each_stage_drops_expected_documents(spark, tmp_path, output):
    first_text = prose(100, 1)
    second_text = prose(100, 2)
    long_text = prose(60_000, 3)
    texts = [
        f"{first_text}\n{FOOTER}",
        f"{second_text}\n{FOOTER}",
        long_text,
        long_text.replace(" ", "  "),
        f"{prose(80, 4)} {ITEM}",
    ]
    documents = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*texts, first_text.upper(), *EDGE_CASE_TEXTS])
    ]
    tokens_df = run(
        spark,
        save_corpus(
            tmp_path, documents=[*documents, documents[1]], benchmark=[(1, ITEM)]
        ),
        output,
    )

    stage_tables = [pq.read_table(f"{output}/{name}") for name, _ in STAGES]
    retained_ids = [sorted(table["doc_id"].to_pylist()) for table in stage_tables]
    assert retained_ids == [
        [0, 1, 1, 2, 3, 4],
        [0, 1, 1, 2, 3, 4],
        [0, 1, 2, 4],
        [0, 1, 2],
        [0, 1, 2],
    ]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in stage_tables[:-1]
    )
    assert_rows_equal(
        stage_tables[3],
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in enumerate([texts[0], second_text, long_text])
        ],
    )
    assert (
        tokens_df.filter(
            "round_trip AND n_tokens = size(ids) AND n_tokens > 100"
        ).count()
        == 3
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert run(spark, save_corpus(tmp_path)).count() == 0


def test_stages_preserve_extra_columns(spark, tmp_path):
    extra_columns = [
        "kept",
        "n_words",
        "N_LINES",
        "lines",
        "dropped",
        "original",
        "row_key",
        "fingerprint",
        "leaked",
        "a.b",
    ]
    docs_df = create_dataframe(spark, [(None, prose(60, 1))]).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    for _, stage in STAGES[:-1]:
        result_df = stage(spark, docs_df, save_corpus(tmp_path))
        assert result_df.columns == docs_df.columns
        assert_rows_equal(result_df, docs_df)

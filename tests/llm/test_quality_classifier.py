"""Tests that the quality classifier is accurate on held-out data, with no label leakage."""

import zlib

import numpy as np
import pytest

from escrutinio.llm.jobs import quality_scores
from escrutinio.llm.quality_classifier import fit_classifier, score_texts
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_dataframe,
    prose,
    read_sample_rows,
    save_corpus,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, sample):
    return collect_by_id(quality_scores(spark, str(sample)))


def test_held_out_recall_is_high_for_both_classes(scores, sample):
    for doc_id, row in scores.items():
        assert row["held_out"] == held_out(doc_id) and row["predicted"] == (
            row["score"] >= 0.3
        )
    labels = [
        row
        for row in read_sample_rows(sample, "labels", "doc_id", "quality")
        if held_out(row[0])
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores[doc_id]["predicted"] == label
                    for doc_id, quality in labels
                    if quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, scores, sample, tmp_path
):
    labels = [
        (doc_id, quality ^ held_out(doc_id))
        for doc_id, quality in read_sample_rows(sample, "labels", "doc_id", "quality")
    ]
    data_dir = save_corpus(
        tmp_path,
        documents=read_sample_rows(sample, "documents", "doc_id", "text")[::-1],
        labels=labels,
    )
    assert collect_by_id(quality_scores(spark, data_dir)) == scores


def test_subwords_generalize_to_unseen_words_and_full_text_is_scored(spark):
    def make_corrupted_text(n_words: int, seed: int) -> str:
        return prose(n_words, seed).replace(" ", "xqz ")

    docs = [
        (n, prose(60, n) if n % 2 else make_corrupted_text(60, n)) for n in range(60)
    ] + [(60, None), (61, ""), (None, "x")]
    labels = [(n, n % 2) for n in range(62)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    model = fit_classifier(
        create_dataframe(spark, docs), create_dataframe(spark, labels, LABELS_SCHEMA)
    )
    texts = [
        "helloxqz worldxqz",
        prose(30, 100),
        f"{prose(20_000, 101)} {make_corrupted_text(200_000, 102)}",
        *EDGE_CASE_TEXTS,
    ]
    text_scores = [
        row["score"]
        for _, row in sorted(
            collect_by_id(
                score_texts(create_dataframe(spark, enumerate(texts)), model)
            ).items()
        )
    ]
    assert max(text_scores[0], text_scores[2]) < 0.2 and text_scores[1] > 0.8
    assert text_scores[3] == text_scores[4] and all(
        0 <= score <= 1 for score in text_scores
    )


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_bytes": 10}])
def test_score_is_one_half_when_limits_exclude_all_training_examples(spark, bound):
    docs_df = create_dataframe(spark, [(1, prose(20, 1))])
    model = fit_classifier(
        docs_df, create_dataframe(spark, [(1, 1)], LABELS_SCHEMA), **bound
    )
    assert to_sorted_rows(score_texts(docs_df, model), "score") == [(0.5,)]

"""Tests that sparse suffix array deduplication matches a brute-force sliding window reference."""

import random
from collections import defaultdict
from itertools import groupby

import pytest

from escrutinio.llm.jobs import repeated_passages
from escrutinio.llm.suffix_dedup import dedup_passages
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_dataframe,
    prose,
    read_sample_rows,
    split_words,
)


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0][1], "stop": run[-1][1] + 1} for run in runs]


def assert_matches_all_windows(
    results_by_id: dict, rows: list[tuple], window_size: int
) -> None:
    def iter_windows(words: list[str]):
        return enumerate(
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )

    doc_ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        for _, window in iter_windows(split_words(text)):
            doc_ids_by_window[window].add(doc_id)
    assert len(results_by_id) == len(rows)
    for doc_id, text in rows:
        words, row, repeated_positions, removed_positions = (
            split_words(text),
            results_by_id[doc_id],
            set(),
            set(),
        )
        for start, window in iter_windows(words):
            if len(doc_ids_by_window[window]) > 1:
                repeated_positions.update(range(start, start + window_size))
            if min(doc_ids_by_window[window]) < doc_id:
                removed_positions.update(range(start, start + window_size))
        assert (row["repeated_spans"], row["removed_spans"]) == (
            positions_to_spans(repeated_positions),
            positions_to_spans(removed_positions),
        )
        counts = row["n_words"], row["n_repeated_words"], row["n_removed_words"]
        assert counts == (len(words), len(repeated_positions), len(removed_positions))
        if "text" in row:
            assert split_words(row["text"]) == [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]


@pytest.mark.parametrize(
    ("seed_words", "bucket_rows"), [(3, 1_000), (5, 40), (3, 1), (12, 1_000)]
)
def test_matches_reference_on_two_word_vocabulary(spark, seed_words, bucket_rows):
    rng = random.Random(seed_words)
    texts = [
        " ".join(rng.choices(["a", "a\x01"], k=rng.randrange(60))) for _ in range(150)
    ]
    rows = list(
        enumerate(
            [*texts, *texts[:5], "a " * 300, "a " * 12, "a " * 11, *EDGE_CASE_TEXTS],
            start=-20,
        )
    )
    assert_matches_all_windows(
        collect_by_id(
            dedup_passages(create_dataframe(spark, rows), 12, seed_words, bucket_rows)
        ),
        rows,
        12,
    )


def test_matches_reference_on_sample_documents(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    assert_matches_all_windows(
        collect_by_id(repeated_passages(spark, str(sample))), rows, 50
    )


def test_keeps_passage_in_first_document_and_preserves_remaining_whitespace(spark):
    passage = prose(50, seed=1)
    long_text = prose(150_000, seed=2)
    unshared_text = prose(70, seed=3)
    short_passage = passage.rsplit(" ", 1)[0]
    rows = [
        (1, f"One {passage}"),
        *[(2, f" Dós\t\n{'  '.join(passage.split())} end\n")] * 2,
        (2, unshared_text),
        (3, short_passage),
    ]
    rows += [
        (None, passage),
        (4, long_text),
        (5, f"{long_text} tail"),
        (6, None),
        (2, unshared_text),
    ]
    expected = [
        (1, f"One {passage}", 50, 0),
        *[(2, " Dós\t\nend\n", 50, 50)] * 2,
        *[(2, unshared_text, 0, 0)] * 2,
    ]
    expected += [
        (3, short_passage, 0, 0),
        (None, passage, 0, 0),
        (4, long_text, 150_000, 0),
        (5, "tail", 150_000, 150_000),
    ]
    result_df = dedup_passages(create_dataframe(spark, rows)).select(
        "doc_id", "text", "n_repeated_words", "n_removed_words"
    )
    assert_rows_equal(result_df, [*expected, (6, "", 0, 0)])

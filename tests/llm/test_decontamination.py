"""Tests that decontamination flags exact and templated matches but not near misses. All benchmark items are synthetic."""

import re

import pytest

from escrutinio.cluster import staged
from escrutinio.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    with_templates,
)
from escrutinio.llm.jobs import benchmark_leaks
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_dataframe,
    plan_of,
    prose,
    read_sample_rows,
)

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and then {m} {unit} more to visit {b}. "
    "If {b} walks the first {n} {unit} back with {a}, how far have they walked in all?"
)
TEMPLATE_VALUES = {"a": "Tom", "b": "Ana", "n": "12", "m": "3.5", "unit": "km"}
ASKED = QUESTION_TEMPLATE.format(**TEMPLATE_VALUES)
PASSAGE = prose(60, seed=1)
BENCHMARK_ITEMS = [
    (1, ASKED),
    (1, ASKED),
    (2, PASSAGE),
    (3, "What is the capital of Freedonia?"),
    (4, None),
    (5, "the end"),
]
BENCHMARK_ITEMS += [
    (6, "Add 1 2 3 4 5 6 7 8 9"),
    (7, "小明有三个苹果又买了五个一共有几个"),
]

# Case name -> (text, expected benchmark item ID, expected number of changed slots).
CASES = {
    "copy": (ASKED, 1, 0),
    "capitals": (ASKED.upper(), 1, 0),
    "title case and other punctuation": (ASKED.title().replace(" ", " -\n"), 1, 0),
    "other values": (
        QUESTION_TEMPLATE.format(a="María", b="Li", n="seven", m="1,200", unit="miles"),
        1,
        5,
    ),
    "two versions": (
        " ".join(
            QUESTION_TEMPLATE.format(**TEMPLATE_VALUES | {"n": n}) for n in (5, 6)
        ),
        1,
        2,
    ),
    "one name for two people": (
        QUESTION_TEMPLATE.format(a="Li", b="Li", n="7", m="2", unit="miles"),
        None,
        0,
    ),
    "a number that changes": (
        QUESTION_TEMPLATE.format(a="Bo", b="Li", n=7, m=2, unit="m").replace(
            "7", "9", 1
        ),
        None,
        0,
    ),
    "a slot of another type": (
        QUESTION_TEMPLATE.format(a="4", b="5", n="Bo", m="Li", unit="6"),
        None,
        0,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[20:33]), 2, 0),
    "twelve words": (" ".join(PASSAGE.split()[20:32]), None, 0),
    "with an insertion": (PASSAGE.replace(". ", " so to speak. "), 2, 0),
    "short item": ("what is the capital of freedonia", 3, 0),
    "short item with another name": ("What is the capital of Sylvania?", 3, 1),
    "item too short to tell": ("the end", None, 0),
    "only numbers, copied": ("Add 1 2 3 4 5 6 7 8 9", 6, 0),
    "only numbers, all different": ("Call 9 9 8 1 7 2 6 3 5", None, 0),
    "script without spaces": ("问题：小明有三个苹果又买了五个一共有几个呢", 7, 0),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    texts = (
        f"{prose(40, seed=2)} so {text} so {prose(40, seed=3)}"
        for text, _, _ in CASES.values()
    )
    rows_by_id = collect_by_id(
        flag_contaminated(create_dataframe(spark, enumerate(texts)), benchmark)
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_contamination_flags_match_expected(flagged, name):
    _, item_id, changed_slots = CASES[name]
    row = flagged[name]
    assert (row["contaminated"], row["item_id"], row["changed_slots"]) == (
        bool(item_id),
        item_id,
        changed_slots,
    )


def test_placeholders_are_typed(spark):
    ((template,),) = to_sorted_rows(
        with_templates(
            create_dataframe(spark, [(1, "Éva paid $1,200.50 for two 5kg BAGS.")])
        ),
        "template",
    )
    assert (
        " ".join(template)
        == "<name> paid <unit> <number> for <number> <number> <unit> bags"
    )


def test_edge_case_rows_are_filtered_by_text_regardless_of_id(spark, benchmark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (50, prose(100_000, seed=5)),
        (4, "x"),
    ]
    contaminated_rows = [
        (None, ASKED),
        (4, ASKED),
        (4, ASKED),
        (51, f"{prose(100_000, seed=6)} {ASKED}"),
    ]
    assert_rows_equal(
        drop_contaminated(
            create_dataframe(spark, clean_rows + contaminated_rows), benchmark
        ),
        clean_rows,
    )


def test_query_plans_have_no_python_udfs(spark, benchmark, monkeypatch):
    stage_dfs = []
    monkeypatch.setattr(
        "escrutinio.llm.decontamination.staged",
        lambda df: stage_dfs.append(df) or staged(df),
    )
    stage_dfs.append(
        flag_contaminated(create_dataframe(spark, [(1, ASKED)]), benchmark)
    )
    plans = "".join(map(plan_of, stage_dfs))
    assert "regexp_extract_all" in plans and not re.search("Python|Arrow|Pandas", plans)


def test_passage_shared_by_many_documents_and_items_avoids_join_fanout(spark):
    items = [
        (item_id, f"{PASSAGE} then {prose(20, seed=1_000 + item_id)}")
        for item_id in range(200)
    ]
    docs_df = create_dataframe(
        spark,
        [
            (doc_id, f"{prose(doc_id % 40, doc_id + 2)} so {PASSAGE} so")
            for doc_id in range(300)
        ],
    )
    benchmark = create_dataframe(spark, items, "item_id bigint, text string")
    doc_matches_df, item_matches_df = find_benchmark_matches(docs_df, benchmark)
    assert (doc_matches_df.count(), item_matches_df.count()) == (300, 200)
    assert (
        to_sorted_rows(
            flag_contaminated(docs_df, benchmark), "n_items", "item_id", "matched_words"
        )
        == [(200, 0, 60)] * 300
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_sample_rows(sample, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        benchmark_leaks(spark, str(sample)).select("doc_id", "contaminated"), expected
    )

"""Tests for the column functions that handle counts, labels, slugs and URL paths."""

import pytest

from escrutinio.functions.addresses import (
    classify_address,
    address_of,
    child_list_address,
    list_address_parts,
    result_address,
    result_address_parts,
)
from escrutinio.functions.text import (
    booths,
    count_of,
    first_booth,
    region_number,
    slug,
    table_type,
)
from escrutinio.vocabulary import LEVELS
from tests.brute_force import slugify
from tests.compare import assert_rows_equal, to_sorted_rows


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            count_of,
            {
                "1.204": 1204,
                " 40 ": 40,
                "007": 7,
                "9" * 12: 10**12 - 1,
                "9" * 13: None,
                None: None,
            },
        ),
        (
            count_of,
            dict.fromkeys(
                [
                    "-",
                    "s/i",
                    "-1",
                    "+1",
                    "12,5",
                    "",
                    ".",
                    "5\n",
                    "\N{ARABIC-INDIC DIGIT THREE}",
                ]
            ),
        ),
        (
            table_type,
            {
                "12V": "V",
                "7-8M": "M",
                "7": "",
                "7v": "",
                "7V ": "",
                "7V\n": "",
                "": "",
                None: "",
            },
        ),
        (first_booth, {"7-8M": "7", "7V -8V": "7V ", "12": "12", "-3": "", None: None}),
        (booths, {"7-8M": ["7", "8"], "07V-7-7": ["07", "7"], "V": [], None: []}),
        (
            region_number,
            {
                "3015": 15,
                "0301": 1,
                "-7": 93,
                "x": None,
                " 1": None,
                "1" * 19: None,
                None: None,
            },
        ),
        (
            slug,
            {
                " Ñuñoa -- L'Alto_1 ": "nunoa-lalto_1",
                "a\r\nb": "a-b",
                "¿?": "",
                "- a": "-a",
                None: None,
            },
        ),
        (
            address_of,
            {
                "https://a.example/x/y.json": "/x/y.json",
                "https://a.example": "",
                "a/b/c/d\ne": "/d\ne",
            },
        ),
    ],
)
def test_text_function(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


def test_slug_follows_unicode_decomposition_and_is_idempotent(spark):
    names = [
        f"a{chr(code_point)} b"
        for code_point in [*range(1, 0xA000), *range(0xF900, 0xFFF0)]
    ]
    slugs = apply_to_texts(spark, slug, names)
    assert slugs == {name: slugify(name) for name in names}
    assert all(
        text == slugified
        for text, slugified in apply_to_texts(spark, slug, set(slugs.values())).items()
    )


def test_url_path_building_and_parsing_round_trip(spark):
    nodes_df = spark.createDataFrame(
        [("e", level, "03.json") for level in LEVELS], "e string, l string, c string"
    )
    results_df = nodes_df.withColumn(
        "address", result_address("e", "l", "c")
    ).withColumns(result_address_parts())
    assert_rows_equal(results_df.select("election", "level", "code"), nodes_df)
    assert ("/data/e/computomesas/03.json.json",) in to_sorted_rows(
        results_df, "address"
    )

    lists_df = nodes_df.withColumn(
        "address", child_list_address("e", "l", "c")
    ).withColumns(list_address_parts())
    expected = [("e", level, "03.json") for level in LEVELS[1:]] + [(None, None, None)]
    assert_rows_equal(lists_df.select("election", "level", "parent_code"), expected)
    assert ("/data/e/filters/comunas/bydistrito/03.json.json",) in to_sorted_rows(
        lists_df, "address"
    )


def test_skip_level_list_is_classified_but_not_traversed(spark):
    url_paths = [
        "/data/e/filters/distritos/byregion/1.json",
        "/data/e/filters/distritos/all.json",
    ]
    assert set(
        apply_to_texts(
            spark, lambda text: list_address_parts(text)["level"], url_paths
        ).values()
    ) == {None}
    assert set(
        apply_to_texts(
            spark, lambda text: classify_address(text)["level"], url_paths
        ).values()
    ) == {"distritos"}
    assert apply_to_texts(
        spark, lambda text: classify_address(text)["action"], ["/robots.txt"]
    ) == {"/robots.txt": ""}

"""Tests that rules take precedence and unmatched URLs are classified by their segmented words. All hosts are synthetic."""

import math
import random
from collections import Counter

import pytest

from escrutinio.llm.jobs import URL_RULES, url_verdicts
from escrutinio.llm.url_filter import (
    filter_urls,
    fit_url_model,
    classify_urls,
    segment_names,
    url_key,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import collect_by_id, create_dataframe

PAGES_SCHEMA = "url string, html string"


def test_viterbi_finds_most_likely_segmentation(spark):
    rng = random.Random(1)
    word_counts = Counter(
        "".join(rng.choices("abñ", k=rng.randint(1, 4))) for _ in range(60)
    )
    names = {"".join(rng.choices("aabbñx", k=rng.randint(1, 9))) for _ in range(80)}

    def list_segmentations(name: str) -> list[list[str]]:
        return [
            [name[:end], *rest]
            for end in range(1, len(name) + 1)
            for rest in list_segmentations(name[end:])
        ] or [[]]

    def likelihood(words) -> float:
        return math.prod(
            word_counts.get(word, 0.1 ** len(word)) / word_counts.total()
            for word in words
        )

    vocabulary_df = create_dataframe(
        spark, word_counts.items(), "word string, count bigint"
    )
    words_by_name = dict(
        to_sorted_rows(
            segment_names(
                create_dataframe(spark, zip([*names, None, ""]), "name string"),
                vocabulary_df,
            )
        )
    )
    assert words_by_name.keys() == names
    for name, words in words_by_name.items():
        assert "".join(words) == name and math.isclose(
            likelihood(words), max(map(likelihood, list_segmentations(name)))
        )


def test_scores_match_hand_computed_naive_bayes(spark):
    words_df = create_dataframe(
        spark,
        zip("aabbc", ["win", "win", "win", "news", "news"]),
        "url string, word string",
    )
    labels_df = create_dataframe(
        spark,
        zip("aabcc", [True, True, False, False, None]),
        "url string, blocked boolean",
    )
    words_df, labels_df = (df.select("*", url_key()) for df in (words_df, labels_df))
    model = fit_url_model(words_df, labels_df, smoothing=5)
    scores = collect_by_id(
        classify_urls(
            create_dataframe(spark, zip("abd"), "url string"), words_df, model
        )
    )
    prior_odds = 2 / 3
    win_ratio = (2 + 2) / 2 / ((1 + 3) / 3)
    news_ratio = (0 + 2) / 2 / ((2 + 3) / 3)
    for url, odds in {
        "a": prior_odds * win_ratio * win_ratio,
        "b": prior_odds * win_ratio * news_ratio,
        "d": prior_odds,
    }.items():
        assert scores[url]["block_score"] == pytest.approx(odds / (1 + odds))


def test_keywords_match_within_hostnames_but_not_within_other_words(spark):
    page_html = "<p>The best downloads and crossroads: a bonus for the town library</p>"
    blocked_urls = [
        "http://bestcasinobonus.test/",
        "http://bonuspoker.test/a",
        "http://townads.test/",
    ]
    allowed_urls = ["http://bestdownloads.test/", "http://crossroadslibrary.test/"]
    allowed_urls += [f"http://school.test/{number}" for number in range(30)]
    verdicts_df = filter_urls(
        create_dataframe(
            spark,
            [(url, page_html) for url in blocked_urls + allowed_urls],
            PAGES_SCHEMA,
        )
    )
    assert_rows_equal(
        verdicts_df.filter("verdict = 'block'").select("url"), zip(blocked_urls)
    )


def test_model_generalizes_from_provided_labels_to_unseen_hostnames(spark):
    names = ("fastloan", "townlibrary", "loanloan", "town")
    pages = [(f"http://{name}.test/", "loan fast town library") for name in names]
    labels_df = create_dataframe(
        spark,
        [(pages[0][0], True), (pages[1][0], False)],
        "url string, blocked boolean",
    )
    verdicts_df = filter_urls(
        create_dataframe(spark, pages, PAGES_SCHEMA), labels=labels_df
    )
    assert_rows_equal(
        verdicts_df.select("url", "verdict"),
        zip((url for url, _ in pages), ["block", "allow"] * 2),
    )


def test_longest_rule_matching_host_and_path_takes_precedence(spark):
    long_path = "/" + "x" * 50_000 + "/ab" * 200_000
    expected = [
        (
            "https://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?x=/en/", "example.com", "", None, "allow"),
        ("https://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        *[("x://net/fr/http://a.com/", "net", "/fr/http://a.com/", "net/fr/", "block")]
        * 2,
        ("http://ÑU.test/%zz\n#/es/", "Ñu.test", "/%zz\n", None, "allow"),
        (f"://{long_path}", "", long_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/es/")],
    ]
    verdicts_df = filter_urls(
        create_dataframe(spark, [(url, None) for url, *_ in expected], PAGES_SCHEMA),
        URL_RULES,
    )
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_sample_hosts_without_matching_rule_are_blocked_only_if_spam(spark, sample):
    spam_names = (
        "casino-win",
        "free-bets",
        "cheap-pills",
        "ads-track",
        "spam-farm",
        "adult-x",
    )
    verdicts = to_sorted_rows(
        url_verdicts(spark, str(sample)).filter("rule IS NULL"), "host", "verdict"
    )
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
    assert all(
        (verdict == "block") == any(name in host for name in spam_names)
        for host, verdict in verdicts
    )

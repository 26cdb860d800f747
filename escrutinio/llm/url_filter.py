"""Allow or block URLs using host and path rules, falling back to a word-based classifier.

Names such as `bestcasinobonus` have no word delimiters, so each distinct letter sequence is segmented
with the Viterbi algorithm using unigram counts. A multinomial naive Bayes model then scores the words
in the host and path. The counts and the model are joined as DataFrames, so neither has to be small.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.llm.rows import unused_column_name

ALLOW, BLOCK = "allow", "block"
# Words that mark a host as gambling, adult content, drug sales, advertising or spam.
BLOCKLIST_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "roulette"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "popunder"),
    *("spam", "warez", "keygen", "phishing"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A hostname label has at most 63 characters; longer letter sequences are split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
# An out-of-vocabulary word gets the probability of a word seen once, multiplied by this factor per letter.
_UNKNOWN_LETTER = 0.1


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Naive Bayes model of the log odds of blocking: a `prior` plus a `weight` for each `word` in `weights`."""

    prior: float
    weights: DataFrame


def _extract_host(url: Column | str) -> Column:
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1),
        _UPPER,
        _LOWER,
    )


def _extract_path(url: Column | str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def url_key() -> Column:
    """Hash `url` into a compact join key, to avoid repeating a long URL for each of its words."""
    return F.unhex(F.md5("url")).alias("url_key")


def _extract_names(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_NAME_PATTERN), 0)


def count_words(
    pages: DataFrame, known_words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Return the `count` of each delimited `word` in page text, URL paths and hyphenated hostnames.

    Each of `known_words` gets one extra count, so it is recognised even if it never appears on its own.
    """
    visible_text = F.regexp_replace("html", r"<[^<>]*+>|&#?\w++;", " ")
    hyphenated = F.filter(
        F.split(_extract_host("url"), r"\."), lambda label: label.contains("-")
    )
    words = pages.select(
        F.explode(
            _extract_names(
                F.concat_ws(" ", visible_text, _extract_path("url"), hyphenated)
            )
        ).alias("word")
    )
    extra_words = pages.sparkSession.range(1).select(
        F.explode(F.lit(list(known_words)).cast("array<string>"))
    )
    return staged(
        words.union(extra_words)
        .filter(F.length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )


def _viterbi(name: Column, candidates: Column) -> Column:
    """Segment `name` at minimum cost. `candidates[i]` holds the `start` and `cost` of words ending at letter i."""

    def extend_paths(best: Column, step_candidates: Column) -> Column:
        def score_candidate(word: Column) -> Column:
            return F.struct(
                (best[word["start"]]["cost"] + word["cost"]).alias("cost"),
                word["start"].alias("start"),
            )

        def build_path(last_word: Column) -> Column:
            word = name.substr(
                last_word["start"] + 1, F.size(best) - last_word["start"]
            )
            words = F.array_append(best[last_word["start"]]["words"], word)
            return F.struct(last_word["cost"].alias("cost"), words.alias("words"))

        return F.concat(
            best,
            F.transform(
                F.array(F.array_min(F.transform(step_candidates, score_candidate))),
                build_path,
            ),
        )

    initial_state = F.expr(
        "cast(array(struct(0, array())) AS array<struct<cost: double, words: array<string>>>)"
    )
    return F.aggregate(
        candidates,
        initial_state,
        extend_paths,
        lambda best: F.element_at(best, -1)["words"],
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct `name` (lowercase letters) into its most likely `words`, using `count_words` output."""
    log_total = math.log(word_counts.agg(F.sum("count")).first()[0] or 1)
    substrings = (
        names.select("name")
        .filter("name != ''")
        .distinct()
        .selectExpr("name", "explode(sequence(1, length(name))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {_MAX_WORD_LENGTH}, 0), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(name, start + 1, stop - start) AS word")
    )
    cost = log_total - F.coalesce(
        F.log("count"), F.length("word") * math.log(_UNKNOWN_LETTER)
    )
    candidates = substrings.join(word_counts, "word", "left").groupBy("name")
    candidates = candidates.agg(
        F.collect_list(F.struct("start", "stop", cost.alias("cost"))).alias("parts")
    )
    candidates_by_end = F.expr(
        "transform(sequence(1, length(name)), stop -> filter(parts, part -> part.stop = stop))"
    )
    return candidates.select(
        "name", _viterbi(F.col("name"), candidates_by_end).alias("words")
    )


def tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return one row per `word` of each distinct URL, with its `url_key` and `in_host` (false for path words)."""
    decoded_path = F.coalesce(
        F.try_url_decode(_extract_path("url")), _extract_path("url")
    )
    fields = F.stack(
        F.lit(2), F.lit(True), _extract_host("url"), F.lit(False), decoded_path
    ).alias("in_host", "field")
    names = urls.select("url").distinct().select(url_key(), fields)
    names = staged(
        names.select(
            "url_key",
            "in_host",
            F.explode(_extract_names(F.col("field"))).alias("name"),
        )
    )
    segmented = names.join(staged(segment_names(names, word_counts)), "name")
    return staged(
        segmented.select("url_key", "in_host", F.explode("words").alias("word"))
    )


def label_by_words(
    words: DataFrame, blocklist: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Label an unlabelled crawl from `tokenize_urls` output: a URL is `blocked` if its host has a blocklisted word."""
    return words.groupBy("url_key").agg(
        F.bool_or(F.col("in_host") & F.col("word").isin(*blocklist)).alias("blocked")
    )


def fit_url_model(
    words: DataFrame, labels: DataFrame, smoothing: float = 0.1
) -> UrlModel:
    """Fit naive Bayes on `tokenize_urls` output joined to `labels` (url_key, blocked), ignoring null labels.

    Each word's `smoothing` pseudo-count is split in proportion to class size, so rare words are not biased
    towards the minority class. If either class has no words, all weights are zero and only the prior applies.
    """
    labels = labels.select("url_key", "blocked").dropna().distinct()
    counts = words.join(labels, "url_key").groupBy("word")
    counts = staged(
        counts.agg(
            F.count_if("blocked").alias("bad"),
            F.count_if(~F.col("blocked")).alias("good"),
        )
    )
    n_blocked_urls, n_urls = labels.agg(F.count_if("blocked"), F.count("*")).first()
    prior = math.log((n_blocked_urls + 1) / (n_urls - n_blocked_urls + 1))
    n_blocked_words, n_allowed_words = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not n_blocked_words or not n_allowed_words:
        return UrlModel(prior, counts.select("word", F.lit(0.0).alias("weight")))
    epsilon = smoothing / (n_blocked_words + n_allowed_words)
    weight = F.log(
        (F.col("bad") / n_blocked_words + epsilon)
        / (F.col("good") / n_allowed_words + epsilon)
    )
    return UrlModel(prior, counts.select("word", weight.alias("weight")))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`. Block rules win ties."""
    cases = [F.lit(None).cast("struct<name: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        cases.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(*cases)


def classify_urls(
    pages: DataFrame, words: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add each page's `host` and `path`, the model's `block_score`, any overriding `rule` and the `verdict`.

    `words` is the pages' `tokenize_urls` output. The host runs from the first `://` to the next `/`, `?` or `#`,
    with A-Z lowercased; the path continues to the next `?` or `#`. Both are empty if the URL is null or has no
    `://`. Such URLs, like any without known words, are scored by the prior. Duplicate rows each get a verdict.
    """
    temp_col = unused_column_name(pages, "evidence")
    # Decimal sums are order-independent, which keeps scores deterministic across runs.
    weight = F.sum(F.col("weight").cast("decimal(20,10)")).alias("weight")
    url_weights = staged(
        words.join(model.weights, "word").groupBy("url_key").agg(weight)
    )
    log_odds = model.prior + F.coalesce(
        F.col(temp_col)["weight"].cast("double"), F.lit(0.0)
    )
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(rule["verdict"], F.when(log_odds > 0, BLOCK).otherwise(ALLOW))
    return (
        pages.join(
            url_weights.select(F.struct("*").alias(temp_col)),
            url_key() == F.col(temp_col)["url_key"],
            "left",
        )
        .withColumns({"host": _extract_host("url"), "path": _extract_path("url")})
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": verdict,
                "block_score": 1 / (1 + F.exp(-log_odds)),
            }
        )
        .drop(temp_col)
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), labels: DataFrame | None = None
) -> DataFrame:
    """Fit a model using `labels` (url, blocked), or `label_by_words` if omitted, then apply `classify_urls`."""
    words = tokenize_urls(pages, count_words(pages))
    labels = (
        label_by_words(words) if labels is None else labels.select(url_key(), "blocked")
    )
    return classify_urls(pages, words, fit_url_model(words, labels), rules)

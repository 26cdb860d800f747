"""Detect benchmark items in documents, even if their numbers, names and units have been changed.

Text is tokenized into lowercase words, without punctuation. Its *template* replaces each number, unit
and capitalised word with a typed placeholder; the replaced words are its *slots*. Sliding windows
(n-grams) over the words and the template are hashed and joined with the benchmark's. Template windows
aligned with an item count only if their slots are consistent: each value in the item must map to a
single value in the document, and distinct names must remain distinct.

The windows that a document shares with the benchmark are its *trace*. Traces are deduplicated before
matching, so a passage that appears in N documents and M items costs O(N + M) rather than O(N * M).
Everything runs in the JVM, and full document texts are never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.llm.rows import row_key, unused_column_name, join_on_row_key
from escrutinio.operators.groups import join_summary

# Number words, unit names and unit symbols that are replaced by placeholders.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
_UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro peso rupee degree watt volt joule calorie""".split()
_UNIT_SYMBOLS = (
    """$ € £ ¥ % ° mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph
    inch inches foot feet yen percent celsius fahrenheit""".split()
)
_UNITS = [*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS), *_UNIT_SYMBOLS]

# A token is a word, a number with its separators, or a unit symbol. In scripts without spaces, each character is a token.
# The first alternative is only a fast path for all-ASCII words.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"\p{{Alpha}}++(?!\P{{ASCII}})|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|\p{{N}}++(?:[.,]\p{{N}}++)*+|[$€£¥%°{_CJK_RANGES}]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"

# The benchmark's Bloom filter is capped at 2**20 64-bit words, regardless of the benchmark's size.
_FILTER_ADDRESS_BITS = 20


class BenchmarkMatches(NamedTuple):
    """Benchmark matches grouped by trace. Join the two tables on `trace` to get every (document, item) pair.

    `holders` maps each document (`row_key`) to its `trace`, if any. `leaks` has one row per trace and leaked item.
    """

    holders: DataFrame
    leaks: DataFrame


def _placeholder(token: Column, word: Column) -> Column:
    return (
        F.when(word.isin(_UNITS), _UNIT)
        .when(word.isin(_NUMBER_WORDS) | word.between("0", ":"), _NUMBER)
        .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), _NAME)
        .otherwise(word)
    )


def with_templates(df: DataFrame) -> DataFrame:
    """Replace `text` with `words` and `template`, two array columns of the same length."""
    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
    )
    df = with_columns_evaluated_once(df, tokens=tokens).drop("text")
    df = with_columns_evaluated_once(
        df, words=F.transform("tokens", lambda token: F.lower(token))
    )
    return with_columns_evaluated_once(
        df, template=F.zip_with("tokens", "words", _placeholder)
    ).drop("tokens")


def _explode_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode the words and the template into one row per sliding window, with its `width`, `start` and `hash`."""
    token_hashes = (
        F.transform(col_name, lambda word: F.xxhash64(word))
        for col_name in ("words", "template")
    )

    def window_hash(width: int) -> Column:
        return F.when(
            F.col("width") == width,
            F.xxhash64(*(F.get("keys", F.col("start") + i) for i in range(width))),
        )

    return (
        df.withColumn("keys", F.explode(F.array(*token_hashes)))
        .withColumn("width", F.explode(F.lit(list(widths))))
        .filter("width <= size(keys)")
        .withColumn("start", F.expr("explode(sequence(0, size(keys) - width))"))
        .withColumn("hash", F.coalesce(*map(window_hash, widths), F.lit(0)))
    )


def _bloom_word_index() -> Column:
    return F.shiftrightunsigned("hash", 64 - _FILTER_ADDRESS_BITS)


def _bloom_bit_mask() -> Column:
    return F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )


def _item_windows(
    benchmark: DataFrame, window_words: int, min_item_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark's windows and their distinct widths. An item shorter than `window_words` is one window."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = with_templates(
        items.select(F.struct("item_id", F.xxhash64("text")).alias("item"), "text")
    )
    items = items.filter(F.size("words") >= min_item_words)
    item_width = F.least(F.size("words"), F.lit(window_words))
    widths = sorted(
        {
            window_words,
            *(width for (width,) in items.select(item_width).distinct().collect()),
        }
    )
    windows = (
        _explode_windows(items, widths)
        .filter(F.col("width") == item_width)
        .selectExpr(
            "hash",
            "item",
            "size(words) AS item_words",
            "start AS item_start",
            "slice(words, start + 1, width) AS wanted",
            "slice(template, start + 1, width) AS kinds",
        )
    )
    return staged(windows.distinct()), widths


def _build_traces(
    docs: DataFrame, item_windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Collect, per document (`row_key`), the `windows` whose hashes occur in the benchmark and their digest, `trace`.

    Offsets are relative to the first matching window, so the trace does not depend on the surrounding text.
    """
    bloom = item_windows.groupBy(_bloom_word_index().alias("address")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    may_match = (_bloom_word_index() == F.col("address")) & (
        F.col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
    )
    windows = _explode_windows(
        with_templates(docs.select(row_key().alias("row_key"), "text")), widths
    )
    windows = windows.join(F.broadcast(bloom), may_match, "left_semi").selectExpr(
        "hash",
        "row_key",
        "start",
        "slice(words, start + 1, width) AS found",
        "slice(template, start + 1, width) AS shape",
    )
    matched = windows.join(item_windows, "hash", "left_semi").groupBy("row_key")
    matched = matched.agg(
        F.sort_array(F.collect_set(F.struct("start", "hash", "found", "shape"))).alias(
            "windows"
        )
    )
    first_start = F.col("windows")[0]["start"]
    relative_windows = F.transform(
        "windows",
        lambda window: window.withField("start", window["start"] - first_start),
    )
    return matched.withColumn("windows", relative_windows).withColumn(
        "trace", F.unhex(F.sha2(F.to_json("windows"), 256))
    )


def _match_windows(traces: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join each distinct trace's windows to item windows with equal words or templates, and add their `slots`.

    A window that is mostly placeholders would produce false positives, so it must match verbatim.
    """
    windows = (
        traces.select("trace", "windows")
        .distinct()
        .select("trace", F.inline("windows"))
    )
    slots = F.filter(
        F.arrays_zip("kinds", "wanted", "found"),
        lambda slot: slot["kinds"] != slot["wanted"],
    )
    candidates = windows.join(item_windows, "hash").withColumns(
        {"slots": slots, "verbatim": F.expr("found = wanted")}
    )
    return candidates.filter(
        "verbatim OR shape = kinds AND 2 * size(slots) <= size(kinds)"
    )


def _union_arrays(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_conflicts(slots: Column) -> Column:
    """Count mapping conflicts in distinct slots: each item value must map to one value, and names one-to-one."""
    name_slots = F.filter(slots, lambda slot: slot["kinds"] == _NAME)
    one_to_many_conflicts = F.size(slots) - F.size(F.array_distinct(slots["wanted"]))
    return (
        one_to_many_conflicts
        + F.size(name_slots)
        - F.size(F.array_distinct(name_slots["found"]))
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_words: int = 13,
    min_share: float = 0.7,
    min_item_words: int = 5,
    max_conflicts: int = 0,
) -> BenchmarkMatches:
    """Find the items of `benchmark` (item_id, text) that have leaked into each document.

    `matched_words` counts the item's words covered by windows of `window_words` that match the document
    verbatim, or by template with at most `max_conflicts` slot conflicts in that occurrence. An item is
    leaked if this count reaches `min_words` or the fraction `min_share` of its `item_words`.
    `changed_slots` counts the substituted values. Items with fewer than `min_item_words` words, including
    null and empty ones, are skipped because their matches are indistinguishable from chance.
    """
    item_windows, widths = _item_windows(benchmark, window_words, min_item_words)
    traces = staged(_build_traces(docs, item_windows, widths))
    window_matches = _match_windows(traces, item_windows)
    covered_positions = F.sequence(
        "item_start", F.col("item_start") + F.size("wanted") - 1
    )
    occurrences = window_matches.groupBy(
        "trace", "item", "item_words", F.expr("start - item_start")
    ).agg(
        _union_arrays(covered_positions).alias("covered"),
        _union_arrays(F.when(F.col("verbatim"), covered_positions)).alias("copied"),
        _union_arrays("slots").alias("slots"),
    )
    is_consistent = _count_conflicts(F.col("slots")) <= max_conflicts
    changed_slots = F.filter("slots", lambda slot: slot["wanted"] != slot["found"])
    matches = occurrences.groupBy("trace", "item", "item_words").agg(
        F.size(
            _union_arrays(
                F.when(is_consistent, F.col("covered")).otherwise(F.col("copied"))
            )
        ).alias("matched_words"),
        F.size(_union_arrays(F.when(is_consistent, changed_slots))).alias(
            "changed_slots"
        ),
    )
    leaks = matches.filter(
        F.col("matched_words")
        >= F.least(F.lit(min_words), min_share * F.col("item_words"))
    )
    leaks = leaks.select(
        "trace", "item.item_id", "item_words", "matched_words", "changed_slots"
    )
    return BenchmarkMatches(traces.select("row_key", "trace"), leaks)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Add a `contaminated` flag, the number of leaked items and the longest match's metrics to each document.

    `match_options` are passed to `find_benchmark_matches`. Ties are broken by the smallest item_id.
    Null or empty texts are never flagged, and an empty benchmark flags nothing. Each row is evaluated on
    its own text, even if it is a duplicate or its id is null. Benchmark items are deduplicated by text.
    """
    metrics = F.struct("item_id", "matched_words", "changed_slots")
    best_match = F.min_by(metrics, F.struct(-F.col("matched_words"), metrics))
    doc_traces, leaks = find_benchmark_matches(docs, benchmark, **match_options)
    trace_summary = leaks.groupBy("trace").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    doc_matches = join_summary(doc_traces, trace_summary, ["trace"]).select(
        "row_key", "n_items", "best.*"
    )
    flagged = join_on_row_key(docs, staged(doc_matches))
    count_cols = ["n_items", "matched_words", "changed_slots"]
    return flagged.fillna(0, count_cols).withColumn(
        "contaminated", F.col("n_items") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving the input schema."""
    key_col = unused_column_name(docs, "leaked")
    doc_traces, leaks = find_benchmark_matches(docs, benchmark, **match_options)
    contaminated = join_summary(doc_traces, leaks.select("trace").distinct(), ["trace"])
    contaminated_keys = staged(contaminated.select(F.col("row_key").alias(key_col)))
    return docs.join(contaminated_keys, row_key() == F.col(key_col), "left_anti")

"""Fuzzy name matching by exact edit distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.operators.groups import join_summary, join_tiles, disable_broadcast

# Names are indexed by character 4-grams.
_NGRAM_PATTERN = "(?s:.{4})"


def _with_deletion_hashes(names: DataFrame, column: str) -> DataFrame:
    """Explode each distinct name into hashes of the name and all its single-character deletions."""
    hashes_sql = f"transform(sequence(1, length({column}) + 1), at -> xxhash64(overlay({column}, '', at, 1)))"
    distinct_names = names.select(column).filter(F.col(column) != "").distinct()
    return distinct_names.withColumn(
        "shortening", F.explode(F.array_distinct(F.expr(hashes_sql)))
    )


def match_within_one_edit(names: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the pairs of non-empty `name` and `known` strings with an edit `distance` of 0 or 1.

    Such strings become equal after deleting at most one character from each, so an equi-join
    finds the candidates without comparing all pairs.
    """
    pairs = _with_deletion_hashes(names, "name").join(
        disable_broadcast(_with_deletion_hashes(reference, "known")), "shortening"
    )
    scored = pairs.select(
        "name", "known", F.levenshtein("name", "known", 1).alias("distance")
    )
    return scored.filter("distance >= 0").distinct()


def _select_closest_match(pairs: DataFrame, block_key: list[str]) -> DataFrame:
    """Select the closest `known` match for each `name`, among pairs within their distance threshold `reach`."""
    # levenshtein exits early and returns -1 when the threshold is exceeded.
    scored = pairs.withColumn("distance", F.expr("levenshtein(name, known, reach)"))
    best = F.min(F.when(F.col("distance") >= 0, F.struct("distance", "code"))).alias(
        "best"
    )
    return (
        scored.groupBy(*block_key, "name")
        .agg(best)
        .filter("best IS NOT NULL")
        .select(*block_key, "name", "best.*")
    )


def _max_edit_distance(reference_length: Column) -> Column:
    return F.floor(F.greatest(F.length("name"), reference_length) / 3).cast("int")


def _char_bitmasks(column: str) -> Column:
    """Encode a string as two 64-bit masks: one bit for each of the first four occurrences in 32 character buckets."""

    def to_bitmasks(buckets: Column) -> Column:
        slots = F.transform(
            buckets,
            lambda bucket, i: 4 * bucket
            + F.least(i + 1 - F.array_position(buckets, bucket), F.lit(3)),
        )
        return F.array(
            *(
                _slots_to_bitmask(
                    F.filter(slots, lambda slot: F.floor(slot / 64) == word)
                )
                for word in (0, 1)
            )
        )

    sorted_buckets = F.sort_array(
        F.transform(F.split(column, ""), lambda char: F.ascii(char) % 32)
    )
    return F.transform(F.array(sorted_buckets), to_bitmasks)[0]


def _slots_to_bitmask(slots: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        slots,
        zero,
        lambda mask, slot: mask.bitwiseOR(F.call_function("shiftleft", one, slot % 64)),
    )


def _count_missing_chars(left: str, right: str) -> Column:
    """Count the characters in `left` but not `right`, both `_char_bitmasks` columns. Each one requires an edit."""
    return F.expr(
        f"bit_count({left}[0] & ~{right}[0]) + bit_count({left}[1] & ~{right}[1])"
    )


def _match_by_rare_ngrams(
    names: DataFrame, reference: DataFrame, block_key: list[str], max_doc_freq: int
) -> DataFrame:
    """Match on n-grams found in at most `max_doc_freq` reference strings, flagging guaranteed best matches as `proven`.

    A name is split into non-overlapping n-grams, so an edit changes at most one. A string containing none
    of the name's k rare n-grams is therefore at least k edits away and cannot beat a match closer than that.
    """
    name_key = [*block_key, "name"]
    ngram_key = [*block_key, "piece"]
    overlapping_ngrams = F.regexp_extract_all(
        "known", F.lit(f"(?=({_NGRAM_PATTERN}))"), 1
    )
    index = reference.withColumn(
        "piece", F.explode(F.array_distinct(overlapping_ngrams))
    )
    common_ngrams = (
        index.groupBy(*ngram_key).count().filter(F.col("count") > max_doc_freq)
    )
    name_ngrams = names.withColumn(
        "piece", F.explode(F.regexp_extract_all("name", F.lit(_NGRAM_PATTERN), 0))
    )
    rare_ngrams = materialize(name_ngrams.join(common_ngrams, ngram_key, "left_anti"))
    pairs = rare_ngrams.join(disable_broadcast(index), ngram_key).withColumn(
        "reach", _max_edit_distance(F.length("known"))
    )
    matches = _select_closest_match(pairs, block_key).join(
        rare_ngrams.groupBy(*name_key).count(), name_key
    )
    return matches.withColumn("proven", F.expr("distance < count")).drop("count")


def find_candidate_pairs(
    names: DataFrame, reference: DataFrame, block_key: list[str], tile_size: int
) -> DataFrame:
    """Return the `name` and `known` pairs in each block that pass the length and character filters.

    `reach` is the maximum edit distance, capped by the name's `bound` if a match at that distance exists.
    Reference strings are tiled by length, and a name probes only tiles within `reach` of its own length.
    """
    length_key = [*block_key, "length"]
    reference = with_columns_evaluated_once(
        reference, length=F.length("known"), known_bits=_char_bitmasks("known")
    )
    tile_counts = reference.groupBy(*length_key).agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    targets = join_summary(reference, tile_counts, length_key).withColumn(
        "tile", F.pmod(F.xxhash64("known"), "n_tiles")
    )
    probes = (
        join_summary(
            with_columns_evaluated_once(names, name_bits=_char_bitmasks("name")),
            tile_counts,
            block_key,
        )
        .withColumn("reach", F.least(_max_edit_distance(F.col("length")), "bound"))
        .filter("abs(length(name) - length) <= reach")
        .withColumn("tile", F.expr("explode(sequence(0, n_tiles - 1))"))
    )
    min_distance = F.greatest(
        _count_missing_chars("name_bits", "known_bits"),
        _count_missing_chars("known_bits", "name_bits"),
    )
    return join_tiles(probes, targets, [*length_key, "tile"]).filter(
        min_distance <= F.col("reach")
    )


def match_closest_spelling(
    names: DataFrame,
    reference: DataFrame,
    block_key: Sequence[str],
    tile_size: int = 200,
) -> DataFrame:
    """Return the `code` and edit `distance` of the closest `known` string in the same block for each `name`.

    The distance may be at most a third of the longer string's length, and ties go to the smaller code.
    Each of three stages handles only unresolved names: an equi-join on the full name, a join on rare n-grams
    in blocks with more than `tile_size` strings, and a search of the block, which keeps the result exact.
    """
    block_key, name_key = list(block_key), [*block_key, "name"]
    reference = materialize(
        reference.filter("known != ''")
        .groupBy(*block_key, "known")
        .agg(F.min("code").alias("code"))
    )
    names = names.filter("name != ''").select(*name_key).distinct()
    large_blocks = (
        reference.groupBy(*block_key).count().filter(F.col("count") > tile_size)
    )

    resolved = names.join(
        reference.selectExpr(*block_key, "known AS name", "0 AS distance", "code"),
        name_key,
    )
    names = names.join(
        reference.selectExpr(*block_key, "known AS name"), name_key, "left_anti"
    )
    if large_blocks.isEmpty():
        names = names.withColumn("bound", F.lit(None).cast("int"))
    else:
        ngram_matches = materialize(
            _match_by_rare_ngrams(
                names,
                reference.join(large_blocks, block_key, "left_semi"),
                block_key,
                tile_size,
            )
        )
        resolved = resolved.unionByName(ngram_matches.filter("proven").drop("proven"))
        names = (
            names.join(ngram_matches, name_key, "left")
            .filter("proven IS NOT TRUE")
            .selectExpr(*name_key, "distance AS bound")
        )
    return resolved.unionByName(
        _select_closest_match(
            find_candidate_pairs(names, reference, block_key, tile_size), block_key
        )
    )

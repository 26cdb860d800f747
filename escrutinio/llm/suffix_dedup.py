"""Find and remove passages duplicated verbatim across documents, using a sparse suffix array.

A *window* is a sequence of `min_words` words. Its *minimiser* is its n-gram of `seed_words` words with
the lowest hash, and that hash is the *seed*. Identical windows select the same minimiser, so only the
suffixes starting at minimisers are needed, about one word in twenty (Grabowski and Raniszewski, 2015).

1. Count documents per seed. Suffixes whose seed occurs in only one document cannot match and are skipped.
2. Trim the remaining suffixes to the windows that selected them, and sort them by text within each seed.
3. Compare adjacent suffixes to get each match's length to the right. Extend the matches to the left
   one word at a time, and keep those whose combined length covers a window.
4. Handle frequent seeds separately, since the skew would overload a task: deduplicate their suffixes
   and match their windows with an aggregation.

The result is exact: a word is covered if and only if it is in a window that occurs in another document.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.llm.buckets import map_buckets
from escrutinio.llm.rows import (
    ROW_KEY_TYPE,
    apply_batched,
    row_key,
    unused_column_name,
    with_batched_columns,
    join_on_row_key,
)
from escrutinio.llm.texts import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from escrutinio.operators.groups import join_summary

# `left` precedes the minimiser and `right` starts at it. `positions` lists the minimiser's word offsets in the text.
_SUFFIX_TYPE = "struct<seed: bigint, crowded: boolean, left: string, right: string, positions: array<int>>"
# A match spans [`low`, `high`) relative to the minimiser. `later` means a document with a smaller id also contains it.
_MATCH_SCHEMA = "low int, high int, later boolean"
_OWNER_SCHEMA = f"row_key {ROW_KEY_TYPE}, positions array<int>"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_RESULT_SCHEMA = f"""text string, n_words bigint, n_repeated_words bigint, n_removed_words bigint,
    repeated_spans {_SPANS_TYPE}, removed_spans {_SPANS_TYPE}"""
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _minimisers(
    words: Words, min_words: int, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return each minimiser's seed and position, and the start and stop of the windows that select it."""
    seeds = window_hashes(words.hashes(), seed_words)
    # Store the position in the low 32 bits to break ties leftwards and recover the index of each minimum.
    minima = seeds & ~_LOW_32_BITS_MASK | np.arange(len(seeds), dtype=np.uint64)
    span = 1
    width = min_words - seed_words + 1
    while step := min(span, width - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    windows = words.windows(min_words)
    positions = (minima[windows] & _LOW_32_BITS_MASK).astype(np.int64)
    first_idx = np.flatnonzero(np.diff(positions, prepend=-1))
    last_idx = np.flatnonzero(np.diff(positions, append=-1))
    return (
        seeds[positions[first_idx]].view(np.int64),
        positions[first_idx],
        windows[first_idx],
        windows[last_idx] + min_words,
    )


def _extract_seeds(texts: pa.Array, min_words: int, seed_words: int) -> list[pa.Array]:
    words = Words(texts)
    seeds, positions, _, _ = _minimisers(words, min_words, seed_words)
    return [pa.ListArray.from_arrays(np.searchsorted(positions, words.first), seeds)]


def _extract_suffixes(
    texts: pa.Array, wanted: pa.Array, min_words: int, seed_words: int
) -> list[list]:
    """Return each text's distinct suffixes at the minimisers whose seeds are in `wanted`."""
    words = Words(texts)
    is_frequent = dict(
        zip(*(field.to_numpy(False).tolist() for field in wanted.flatten().flatten()))
    )
    minimisers = np.stack(_minimisers(words, min_words, seed_words))
    seeds, *bounds = minimisers[:, np.isin(minimisers[0], list(is_frequent))]
    rows = words.row[bounds[0]]
    word_bytes = words.spaced.tobytes()
    fields = np.stack(
        [rows, seeds, bounds[0] - words.first[rows], *words.offsets[bounds]], axis=1
    )
    positions_by_suffix = defaultdict(list)
    for row, seed, position, middle, start, stop in fields.tolist():
        positions_by_suffix[
            row, seed, word_bytes[start:middle], word_bytes[middle:stop]
        ].append(position)
    suffixes = [[] for _ in texts]
    for (row, seed, left, right), positions in positions_by_suffix.items():
        suffixes[row].append((seed, is_frequent[seed], left, right, positions))
    return [suffixes]


def _word_matrix(texts: pa.Array, width: int, backwards: bool = False) -> np.ndarray:
    """Build a matrix of word ids with one column per text, padded with a sentinel unique to that column."""
    words = Words(texts)
    matrix = np.tile(np.arange(len(texts)) + len(words.vocabulary), (width, 1))
    positions = np.arange(len(words.row)) - words.first[words.row]
    matrix[
        words.counts[words.row] - 1 - positions if backwards else positions, words.row
    ] = words.ids
    return matrix


def _extend_matches(
    suffixes: pa.RecordBatch, _offsets: np.ndarray, min_words: int, seed_words: int
) -> list[pa.Array]:
    """Find matches among sorted suffixes. A suffix's windows all overlap, so they form one span per `later` value."""
    doc_ids = suffixes["row_key"].field("doc_id").to_numpy()
    right = _word_matrix(suffixes["right"], min_words + 1)
    left = _word_matrix(suffixes["left"], min_words - seed_words + 1, backwards=True)
    common_prefix_len = np.concatenate(
        [[0], (right[:, 1:] == right[:, :-1]).argmin(axis=0)]
    )

    # Suffixes share a `left_group` while they match on their seed and the `left_len` words before it.
    left_group = np.cumsum(common_prefix_len < seed_words)
    base = int(left.max()) + 2
    min_left_len = np.full((2, len(suffixes)), -1)
    max_left_len = np.full((2, len(suffixes)), -1)
    for left_len, next_left in enumerate(left):
        right_group = np.cumsum(common_prefix_len < min_words - left_len)
        window_ids = np.unique(right_group * base + left_group, return_inverse=True)[1]
        min_doc_ids = np.full(len(window_ids), doc_ids.max())
        max_doc_ids = np.full(len(window_ids), doc_ids.min())
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        np.maximum.at(max_doc_ids, window_ids, doc_ids)
        matched = np.stack(
            [doc_ids < max_doc_ids[window_ids], doc_ids > min_doc_ids[window_ids]]
        )
        min_left_len[matched & (min_left_len < 0)] = left_len
        max_left_len[matched] = left_len
        left_group = np.unique(left_group * base + next_left, return_inverse=True)[1]

    later, suffix_idx = np.nonzero(max_left_len >= 0)
    owner_columns = (
        suffixes[name].take(suffix_idx) for name in ("row_key", "positions")
    )
    return [
        *owner_columns,
        -max_left_len[later, suffix_idx],
        min_words - min_left_len[later, suffix_idx],
        later == 1,
    ]


def _match_frequent_seeds(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Find matches among the suffixes of frequent seeds, aggregating before each shuffle."""
    suffixes = suffixes.withColumn(
        "suffix", F.unhex(F.md5(F.concat_ws("\n", "left", "right")))
    )
    doc_id = F.col("row_key.doc_id")
    distinct = suffixes.groupBy("suffix", "left", "right").agg(
        F.min(doc_id).alias("lowest"), F.max(doc_id).alias("highest")
    )
    distinct = with_columns_evaluated_once(
        distinct,
        words=F.split(F.rtrim(F.concat("left", "right")), " "),
        lead=F.regexp_count("left", F.lit(" ")),
    )
    windows = distinct.selectExpr(
        "*", f"explode(sequence(0, size(words) - {min_words})) AS start"
    ).selectExpr(
        f"unhex(md5(array_join(slice(words, start + 1, {min_words}), ' '))) AS window",
        "suffix",
        "start - lead AS low",
        "lowest",
        "highest",
    )
    windows = staged(windows)
    id_bounds = windows.groupBy("window").agg(
        F.min("lowest").alias("owner"), F.max("highest").alias("last")
    )
    shared = join_summary(
        windows.select("window", "suffix", "low"),
        id_bounds.filter("owner < last"),
        ["window"],
    )
    spans = shared.groupBy("suffix", "owner").agg(
        F.min("low").alias("low"), (F.max("low") + min_words).alias("high")
    )
    matches = join_summary(
        suffixes.select("row_key", "positions", "suffix"), spans, ["suffix"]
    )
    return matches.select(
        "row_key", "positions", "low", "high", (doc_id > F.col("owner")).alias("later")
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, seed_words: int, bucket_rows: int
) -> DataFrame:
    """Return the word spans [`start`, `stop`) that each `row_key` shares with other documents. Spans may overlap."""
    size_args = {"min_words": min_words, "seed_words": seed_words}
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    seeds = apply_batched(
        partial(_extract_seeds, **size_args), "seeds array<bigint>", "text"
    )["seeds"]
    seeds = staged(
        texts.select("doc_id", F.explode(F.array_distinct(seeds)).alias("seed"))
    )
    shared_seeds = (
        seeds.groupBy("seed")
        .count()
        .filter("count > 1")
        .selectExpr("seed", f"count > {bucket_rows} AS crowded")
    )
    doc_seeds = join_summary(seeds, shared_seeds, ["seed"]).groupBy("doc_id")
    doc_seeds = doc_seeds.agg(
        F.collect_set(F.struct("seed", "crowded")).alias("wanted")
    )

    extracted = apply_batched(
        partial(_extract_suffixes, **size_args),
        f"suffixes array<{_SUFFIX_TYPE}>",
        "text",
        "wanted",
    )["suffixes"]
    suffixes = join_summary(texts, doc_seeds, ["doc_id"]).select(
        row_key().alias("row_key"), extracted.alias("cut")
    )
    suffixes = staged(suffixes.select("row_key", F.inline_outer("cut")))
    extend = partial(_extend_matches, **size_args)
    sparse = map_buckets(
        suffixes.filter("NOT crowded"),
        ["seed"],
        extend,
        f"{_OWNER_SCHEMA}, {_MATCH_SCHEMA}",
        order=["right"],
    )
    matches = sparse.unionByName(
        _match_frequent_seeds(suffixes.filter("crowded"), min_words)
    )
    occurrences = matches.withColumn("position", F.explode("positions"))
    return staged(
        occurrences.selectExpr(
            "row_key", "position + low AS start", "position + high AS stop", "later"
        )
    )


def _merge_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    size = len(words.row) + 1
    covered = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
        > 0
    )
    continues_span = covered & np.roll(covered, 1)
    continues_span[words.first] = False
    return np.flatnonzero(covered & ~continues_span), np.flatnonzero(
        np.roll(covered, 1) & ~continues_span
    )


def _remove_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove disjoint word spans and their trailing whitespace from the texts."""
    data, bounds = flatten_bytes(texts)
    rows = words.row[starts]
    word_starts = np.append(bounds[words.row] + words.starts, len(data))
    lengths = np.minimum(word_starts[stops], bounds[rows + 1]) - word_starts[starts]
    removed_bytes = lengths_to_offsets(lengths)[np.searchsorted(starts, words.first)]
    return unflatten_bytes(
        np.delete(data, concat_ranges(word_starts[starts], lengths)),
        bounds - removed_bytes,
    )


def _deduplicate_texts(texts: pa.Array, matches: pa.Array) -> list:
    words = Words(texts)
    start, stop, later = (
        field.to_numpy(False) for field in matches.flatten().flatten()
    )
    first_word = words.first[pc.list_parent_indices(matches).to_numpy()]
    repeated = _merge_spans(words, first_word + start, first_word + stop)
    removed = _merge_spans(
        words, (first_word + start)[later], (first_word + stop)[later]
    )
    counts, spans = [], []
    for starts, stops in (repeated, removed):
        offsets = np.searchsorted(starts, words.first)
        first_word = words.first[words.row[starts]]
        counts.append(segment_sums(stops - starts, offsets))
        bounds = [
            (starts - first_word).astype(np.int32),
            (stops - first_word).astype(np.int32),
        ]
        spans.append(
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
            )
        )
    return [_remove_spans(texts, words, *removed), words.counts, *counts, *spans]


def dedup_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12, bucket_rows: int = 500
) -> DataFrame:
    """Remove passages of at least `min_words` words from `text` if a document with a smaller id contains them.

    Words must match exactly; the whitespace between them may differ. Adds `n_words`, plus counts and
    spans (zero-based word positions, stop exclusive) for the words `repeated` in any other document
    and for those `removed`. Repeats within a document are ignored. `seed_words` and `bucket_rows` (the
    document count above which a seed is not sorted in a single task) affect only performance.

    A null text becomes an empty string. Rows with the same id count as one document, so duplicate rows
    do not match each other and get the same result. Rows with a null id are neither matched nor trimmed.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    match_col = unused_column_name(docs, "matches")
    matches = _find_repeated_spans(docs, min_words, seed_words, bucket_rows)
    doc_matches = matches.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "stop", "later")).alias(match_col)
    )
    return with_batched_columns(
        join_on_row_key(docs, doc_matches),
        _deduplicate_texts,
        _RESULT_SCHEMA,
        "text",
        match_col,
    ).drop(match_col)

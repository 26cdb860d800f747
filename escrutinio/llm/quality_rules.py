"""Heuristic quality rules, with results stored in a ledger table of metrics and failure bitmasks.

The texts are scanned once. Each rule has its own bit, and a policy is a named, versioned set of rules
represented as a bitmask. Policy changes and rule ablations read only the ledger, not the texts.
The thresholds follow Rae et al., "Scaling Language Models" (2021), where those are language-independent.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.llm.rows import with_batched_columns
from escrutinio.llm.texts import WHITESPACE, Words, flatten_bytes, segment_sums

_SYMBOLS = b"#*$%&|<>"
_BULLETS = ("-", "*", "•", "‣", "◦", "▪")
_ELLIPSES = ("...", "…")
_SENTENCE_ENDINGS = (".", "!", "?", '"', "”", "»", "。", "！", "？")

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_repeat_words": "words in 3-word windows that come twice or more, the first included",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with capitals and no small letter",
    "n_top_word": "occurrences of the most frequent word",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_closed_lines": "lines that end like a sentence",
}

# The failure condition of each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "stuffed_word": "100 * n_top_word > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_sentences": "100 * n_closed_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


class Policy(NamedTuple):
    """The rules that a document must pass. Never edit a policy that is in use; add a new version instead."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def label(self) -> str:
        return f"{self.name}@{self.version}"

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[rule] for rule in self.rules})

    def passes(self) -> Column:
        """Return whether a ledger row passes every rule in the policy."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE = Policy("base", 1, ("too_short", "repetitive"))
PROSE_1 = Policy(
    "prose",
    1,
    (*BASE.rules, "odd_word_length", "many_symbols", "repeated_lines", "few_letters"),
)
PROSE_2 = Policy(
    "prose", 2, (*PROSE_1.rules, "shouting", "stuffed_word", "bullet_list", "teasers")
)
STRICT = Policy(
    "strict", 1, (*PROSE_2.rules, "too_long", "some_repeated_lines", "few_sentences")
)
POLICIES = {policy.label: policy for policy in (BASE, PROSE_1, PROSE_2, STRICT)}


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, with equal keys sharing a code."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    ids = words.ids
    vocabulary = words.vocabulary
    vocab_size = len(words.vocabulary)
    doc_word_ids = _factorize(words.row * vocab_size + ids)
    starts = words.windows(3)
    trigrams = _factorize(
        _factorize(doc_word_ids[starts] * vocab_size + ids[starts + 1]) * vocab_size
        + ids[starts + 2]
    )
    in_repeat = np.zeros(len(ids), bool)
    in_repeat[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, words.row, np.bincount(doc_word_ids)[doc_word_ids])

    vocab_bytes, offsets = flatten_bytes(vocabulary)
    word_metrics = {
        "word_chars": pc.utf8_length(vocabulary).to_numpy() - 1,
        "n_symbols": segment_sums(np.isin(vocab_bytes, list(_SYMBOLS)), offsets),
        "n_letter_words": _to_numpy_mask(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": _to_numpy_mask(pc.utf8_is_upper(vocabulary)),
    }
    sums = {
        name: segment_sums(values[ids], words.first)
        for name, values in word_metrics.items()
    }
    return sums | {
        "n_words": words.counts,
        "n_repeat_words": segment_sums(in_repeat, words.first),
        "n_top_word": max_counts,
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    rows = pc.list_parent_indices(lines_by_text).to_numpy()
    trimmed = pc.ascii_trim(lines, WHITESPACE)
    has_word = _to_numpy_mask(pc.not_equal(trimmed, ""))
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            rows * len(lines) + lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    line_flags = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": np.any(
            [_to_numpy_mask(pc.starts_with(trimmed, prefix)) for prefix in _BULLETS],
            axis=0,
        ),
        "n_ellipsis_lines": np.any(
            [_to_numpy_mask(pc.ends_with(trimmed, suffix)) for suffix in _ELLIPSES],
            axis=0,
        ),
        "n_closed_lines": np.any(
            [
                _to_numpy_mask(pc.ends_with(trimmed, suffix))
                for suffix in _SENTENCE_ENDINGS
            ],
            axis=0,
        ),
    }
    return {
        name: np.bincount(rows[flags], minlength=len(texts))
        for name, flags in line_flags.items()
    }


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    metrics = _compute_word_metrics(texts) | _compute_line_metrics(texts)
    return [metrics[name] for name in METRICS]


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the `METRICS` of each whole text, and `failures`, a bitmask of the `RULES` that it fails.

    A null text is treated as empty: all its metrics are 0, and it fails only `too_short`. Rows are
    evaluated independently, so duplicate rows and null ids need no special handling.
    """
    metrics_df = with_batched_columns(
        docs, _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS), "text"
    )
    failure_bits = (
        F.expr(condition).cast("bigint") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )


def store_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write `doc_id`, the metrics and `failures` to a new table at `path` (or a temporary one) and read it back."""
    ledger = evaluate_rules(docs).select("doc_id", *METRICS, "failures")
    if path is None:
        return staged(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_2) -> DataFrame:
    """Add a `kept` flag, the `policy` label, and `reasons`, the policy's rules that each row fails."""
    failed_rules = (
        F.when(F.col("failures").bitwiseAND(RULE_BITS[rule]) != 0, F.lit(rule))
        for rule in policy.rules
    )
    reasons = F.array_compact(F.array(*failed_rules)).cast("array<string>")
    return ledger.withColumns(
        {"kept": policy.passes(), "policy": F.lit(policy.label), "reasons": reasons}
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (PROSE_2,)
) -> DataFrame:
    """For each policy and rule, compute the effect of removing the rule, or of adding it if it is absent.

    `n_kept` counts the documents that pass the policy, and `n_failed` those that fail the rule. `n_decided`
    counts those that fail this rule but no other rule in the policy, and `words_decided` is their word count.
    The ledger is pre-aggregated by failure bitmask. An empty ledger produces no rows.
    """
    mask_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    combinations = mask_counts.select(
        "*",
        F.explode(
            F.create_map(*(F.lit(v) for p in policies for v in (p.label, p.mask)))
        ).alias("policy", "mask"),
    ).select(
        "*",
        F.explode(
            F.create_map(*(F.lit(v) for pair in RULE_BITS.items() for v in pair))
        ).alias("rule", "bit"),
    )
    count_exprs = {
        "n_kept": "if(failures & mask = 0, n_docs, 0)",
        "n_failed": "if(failures & bit != 0, n_docs, 0)",
        "n_decided": "if(failures & (mask | bit) = bit, n_docs, 0)",
        "words_decided": "if(failures & (mask | bit) = bit, n_words, 0)",
    }
    by_rule = combinations.groupBy(
        "policy", "rule", F.expr("mask & bit != 0").alias("in_policy")
    )
    return by_rule.agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in count_exprs.items())
    )

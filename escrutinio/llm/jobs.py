"""Jobs that run each operator with its production settings on the tables in a directory.

Jobs return one row per document or page. Texts and token ids are reported as digests so that two runs
can be compared; call the operator directly for the full output.
"""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.llm.bpe import Vocabulary, encode_and_decode, read_ranks
from escrutinio.llm.decontamination import flag_contaminated
from escrutinio.llm.html_extraction import extract_main_text
from escrutinio.llm.line_dedup import dedup_lines
from escrutinio.llm.quality_classifier import fit_classifier, is_held_out, score_texts
from escrutinio.llm.quality_rules import (
    BASE,
    POLICIES,
    compute_ablations,
    apply_policy,
    store_ledger,
)
from escrutinio.llm.sharding import shard_by_bytes
from escrutinio.llm.simhash import near_duplicate_groups
from escrutinio.llm.suffix_dedup import dedup_passages
from escrutinio.llm.tables import read_table, read_texts
from escrutinio.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


@cache
def _read_vocabulary(folder: str) -> Vocabulary:
    return Vocabulary(read_ranks(f"{folder}/{RANKS_FILE}"))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from a directory on the submitting machine, defaulting to $TOKENIZER_DIR."""
    return _read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Partition the documents into shards of roughly equal byte size.

    The sharding strategy (`law`) is `bytes`. Changing the shard count recomputes all assignments, so
    `grown_shard`, the shard that a document would move to, is always null.
    """
    return shard_by_bytes(read_table(spark, data_dir, "documents"), n_shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Deduplicate passages across documents, keeping each only in the first document that contains it."""
    return dedup_passages(read_texts(spark, data_dir), min_words).select(
        "doc_id",
        (F.col("n_repeated_words") > 0).alias("has_repeat"),
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "repeated_spans",
        "removed_spans",
        _sha256("text").alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document that contains it."""
    deduplicated = dedup_lines(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every page's URL against the allow and block rules."""
    evaluated = filter_urls(read_texts(spark, data_dir, "pages"), URL_RULES)
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "block_score")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier on the labels outside the held-out fold and score every document."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .withColumnRenamed("quality", "label")
    )
    model = fit_classifier(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= threshold).cast("int")
    scored = score_texts(read_texts(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to token ids, decode them back to text, and return digests of both."""
    return encode_and_decode(
        read_texts(spark, data_dir), load_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    flagged = flag_contaminated(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "matched_words", "changed_slots"
    )


def rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: str = "prose@2",
    ledger: str | None = None,
) -> DataFrame:
    """Evaluate every document against a policy's quality rules. Pass a new path as `ledger` to persist the ledger."""
    evaluated = apply_policy(
        store_ledger(read_texts(spark, data_dir), ledger), POLICIES[policy]
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *metric_cols,
        (~BASE.passes()).alias("base_failed"),
        "kept",
        "failures",
        "reasons",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and quality rule, count the documents and words whose filter outcome depends on that rule."""
    return compute_ablations(
        store_ledger(read_texts(spark, data_dir)), list(POLICIES.values())
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )

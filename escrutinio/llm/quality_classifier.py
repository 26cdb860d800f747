"""A fastText-style classifier using averaged subword embeddings (Joulin et al., "Bag of Tricks", 2016).

A text's features are its words, word bigrams and within-word character n-grams, hashed into buckets.
Each bucket has a learned embedding. The embeddings are mean-pooled and passed through a softmax layer.

The model is trained with stochastic gradient descent on a bounded sample, then scores every text in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.llm.rows import with_batched_columns
from escrutinio.llm.texts import (
    Words,
    code_points,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    window_hashes,
)

_NGRAM_LENGTHS = (3, 4, 5)
_BYTES_PER_STEP = 2**17
# Small samples are trained for extra epochs, since a few hundred steps would underfit.
_MIN_STEPS = 3_000


def _hash_features(
    words: Words, n_buckets: int
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Return (word ids, buckets) for each distinct word's features and (row indices, buckets) for word bigrams."""
    # The spaces around a word are boundary markers that distinguish prefix and suffix n-grams.
    codepoints, offsets = code_points(
        pc.binary_join_element_wise("", words.vocabulary, " ")
    )
    vocab_ids = np.arange(len(words.vocabulary))
    word_hashes = words.hashes()
    word_ids = [vocab_ids]
    hashes = [np.empty(len(vocab_ids), np.uint64)]
    hashes[0][words.ids] = word_hashes
    for length in _NGRAM_LENGTHS:
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        word_ids.append(np.repeat(vocab_ids, counts))
        hashes.append(
            window_hashes(codepoints, length)[concat_ranges(offsets[:-1], counts)]
        )
    # Hash a bigram by its word hash difference, so all doubled words share a bucket and repetition is learned once.
    bigram_starts = words.windows(2)
    bigram_hashes = mix_hashes(
        word_hashes[bigram_starts] - word_hashes[bigram_starts + 1]
    )

    def bucketize(values: np.ndarray) -> np.ndarray:
        return ((values >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
            np.int64
        )

    return (np.concatenate(word_ids), bucketize(np.concatenate(hashes))), (
        words.row[bigram_starts],
        bucketize(bigram_hashes),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: one embedding per bucket, and the output weights and biases for classes 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def _feature_bags(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in slices_by_size(
        pc.binary_length(texts).to_numpy() + 1, _BYTES_PER_STEP
    ):
        words = Words(texts[chunk])
        (word_ids, word_buckets), (rows, bigram_buckets) = _hash_features(
            words, n_buckets
        )
        sizes = np.bincount(word_ids)
        word_buckets = word_buckets[np.argsort(word_ids, kind="stable")]
        token_buckets = word_buckets[
            concat_ranges(lengths_to_offsets(sizes)[words.ids], sizes[words.ids])
        ]
        keys = np.append(
            np.repeat(words.row, sizes[words.ids]), rows
        ) * n_buckets + np.append(token_buckets, bigram_buckets)
        keys, counts = np.unique(keys, return_counts=True)
        split_indices = np.searchsorted(
            keys, np.arange(1, len(words.counts)) * n_buckets
        )
        for buckets, bucket_counts in zip(
            np.split(keys % n_buckets, split_indices), np.split(counts, split_indices)
        ):
            yield buckets.astype(np.int32), (
                bucket_counts / bucket_counts.sum()
            ).astype(np.float32)


def _train_sgd(
    examples: pa.Table,
    n_buckets: int,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    biases = np.zeros(2, np.float32)
    weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    bags = list(_feature_bags(examples["text"].combine_chunks(), n_buckets))
    targets = np.eye(2, dtype=np.float32)[examples["label"].to_numpy()]
    epochs = max(epochs, _MIN_STEPS // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for index, step_size in zip(
        order.tolist(),
        np.linspace(learning_rate, 0, len(order), endpoint=False).tolist(),
    ):
        buckets, frequencies = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = step_size * (targets[index] - _softmax(weights @ mean + biases))
        # Divide by the squared norm so that the update to the mean embedding is independent of text length.
        embeddings[buckets] = vectors + np.outer(
            frequencies / (frequencies @ frequencies), error @ weights
        )
        weights += np.outer(error, mean)
        biases += error
    return QualityModel(embeddings, weights, biases)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample whole labelled texts deterministically by id hash, up to `max_examples` and `max_bytes`."""
    labelled = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    labelled = labelled.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = labelled.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label"
    ).limit(max_examples)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    examples = examples.filter(F.octet_length("text") <= max_bytes // 10)
    examples = staged(
        examples.distinct().withColumn(
            "lot", F.xxhash64("doc_id", "text", "label", F.lit(seed))
        )
    )
    sort_keys, sizes = (
        examples.select("lot", F.octet_length("text"))
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
        .columns
    )
    sort_keys = sort_keys.to_numpy()[
        np.cumsum(sizes.to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return (
        examples.filter(
            F.col("lot") <= int(sort_keys[-1]) if len(sort_keys) else F.lit(False)
        )
        .toArrow()
        .sort_by("lot")
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 24 * 2**20,
    n_buckets: int = 2**18,
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier on text alone. `labels` assigns a `label` of 0 or 1 to a subset of `doc_id`s.

    Collects at most `max_examples` whole texts totalling at most `max_bytes`, skipping any text larger than
    a tenth of that budget. Null and other labels are ignored, duplicate rows count once, and a document
    with both labels counts once per label. With no training examples, the model scores every text 0.5.
    """
    return _train_sgd(
        _sample_examples(docs, labels, max_examples, max_bytes, seed),
        n_buckets,
        dimensions,
        epochs,
        learning_rate,
        seed,
    )


def _predict_scores(
    texts: pa.Array, logits: np.ndarray, biases: np.ndarray
) -> list[np.ndarray]:
    words = Words(texts)
    (word_ids, word_buckets), (rows, bigram_buckets) = _hash_features(
        words, logits.shape[1]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        by_word = np.bincount(word_ids, values.take(word_buckets)).take(words.ids)
        return np.bincount(words.row, by_word, len(texts)) + np.bincount(
            rows, values.take(bigram_buckets), len(texts)
        )

    n_features = np.maximum(sum_per_text(np.ones(logits.shape[1], np.float32)), 1)
    return [
        _softmax(
            np.stack([sum_per_text(class_logits) for class_logits in logits])
            / n_features
            + biases[:, None]
        )[1]
    ]


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1 for each whole text. Null and empty texts use only the biases.

    The model is linear before the softmax, so tasks receive two logits per bucket instead of its embedding.
    """
    predict = partial(
        _predict_scores, logits=model.weights @ model.embeddings.T, biases=model.biases
    )
    return with_batched_columns(docs, predict, "score double", "text")


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether `doc_id` is in the holdout fold, which is excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0

"""A fastText-style text classifier with supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, character n-grams and word bigrams are hashed into one embedding table. A word's embedding is the mean of its
own vector and its n-gram vectors. A document's embedding is the mean over its words, its bigrams and one end-of-text
marker, whose relative weight encodes the text length. The embeddings and a softmax output layer are trained jointly
with stochastic gradient descent. The model is fitted on a bounded sample; scoring is a scan without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendline.llm.words import (
    SMALL_SLICE_BYTES,
    sizes_to_offsets,
    iter_slices,
    expand_ranges,
    release_memory,
    split_words,
    window_hashes,
    word_hashes,
)
from spendline.llm.workspace import configure_workers

_NUM_CLASSES = 2
# Reserved buckets that no hash maps to. Repeated-word bigrams share one bucket so repetition generalises across words.
_CLOSING_MARK, _REPEATED_WORD = _RESERVED = range(2)


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. Training uses at most ``sample_rows`` untruncated texts and ``sample_bytes`` in total."""

    sample_rows: int = 6_000
    sample_bytes: int = 48 << 20
    buckets: int = 1 << 18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 4
    min_steps: int = 6_000
    learning_rate: float = 1.0
    seed: int = 0


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Each word contributes its subwords and a bigram or end-of-text marker."""

    subwords: np.ndarray
    subword_bounds: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    text_bounds: np.ndarray


def _extract_features(texts: pa.Array, config: TrainingConfig) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        scaled = (hashes >> np.uint64(32)) * np.uint64(
            config.buckets - len(_RESERVED)
        ) >> np.uint64(32)
        return scaled.astype(np.int32) + len(_RESERVED)

    words = split_words(texts)
    hashes = word_hashes(words.vocabulary)
    delimited_words = "".join(
        map("<{}>".format, words.vocabulary.to_numpy(zero_copy_only=False))
    )
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
    ends = np.cumsum(lengths)
    remaining_chars = np.repeat(ends, lengths) - np.arange(len(code_points))

    subword_table = np.full(
        (len(code_points), len(config.gram_sizes) + 1), -1, np.int32
    )
    subword_table[ends - 1, -1] = to_buckets(hashes)
    for column, size in enumerate(config.gram_sizes):
        ngrams = to_buckets(window_hashes(code_points, size))
        subword_table[: len(ngrams), column] = np.where(
            remaining_chars[: len(ngrams)] >= size, ngrams, -1
        )
    subword_counts = 1 + sum(
        np.maximum(lengths - size + 1, 0) for size in config.gram_sizes
    )

    bigrams = np.empty(len(words.indices), np.int32)
    is_repeated = words.indices[1:] == words.indices[:-1]
    bigrams[:-1] = np.where(
        is_repeated, _REPEATED_WORD, to_buckets(window_hashes(hashes[words.indices], 2))
    )
    bigrams[words.bounds[words.bounds > 0] - 1] = _CLOSING_MARK
    return _Features(
        subword_table[subword_table >= 0],
        sizes_to_offsets(subword_counts),
        words.indices,
        bigrams,
        words.bounds,
    )


def _iter_feature_bags(
    texts: pa.Array, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their weights in its mean embedding."""
    for batch in iter_slices(texts):
        features = _extract_features(batch, config)
        subword_counts = np.diff(features.subword_bounds)
        for start, end in pairwise(features.text_bounds.tolist()):
            words, frequencies = np.unique(
                features.words[start:end], return_counts=True
            )
            subwords = features.subwords[
                expand_ranges(features.subword_bounds[words], subword_counts[words])
            ]
            bigrams = (
                features.pairs[start:end]
                if end > start
                else np.array([_CLOSING_MARK], np.int32)
            )
            weights = np.append(
                np.repeat(frequencies / subword_counts[words], subword_counts[words]),
                np.ones(len(bigrams)),
            )
            buckets = pa.array(np.append(subwords, bigrams)).dictionary_encode()
            bucket_weights = (
                np.bincount(buckets.indices.to_numpy(), weights) / weights.sum()
            )
            yield buckets.dictionary.to_numpy(), bucket_weights.astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Classifier:
    training: TrainingConfig
    vectors: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. The output layer is linear, so it is applied before averaging."""
        log_odds = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(
            float
        )
        batch_logits = []
        for batch in iter_slices(texts, SMALL_SLICE_BYTES):
            features = _extract_features(batch, self.training)
            subword_bounds = features.subword_bounds
            sizes = np.diff(features.text_bounds)
            word_logits = np.add.reduceat(
                log_odds[features.subwords], subword_bounds[:-1]
            ) / np.diff(subword_bounds)
            token_logits = word_logits[features.words] + log_odds[features.pairs]
            text_logits = np.full(len(sizes), log_odds[_CLOSING_MARK])
            text_logits[sizes > 0] = np.add.reduceat(
                token_logits, features.text_bounds[:-1][sizes > 0]
            ) / (2 * sizes[sizes > 0])
            batch_logits.append(text_logits)
        return _softmax(
            np.concatenate(batch_logits)[:, None] * np.arange(_NUM_CLASSES)
        )[:, 1]


def _init_classifier(config: TrainingConfig) -> Classifier:
    output = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, (config.dimensions, _NUM_CLASSES)
    )
    vectors = np.zeros((config.buckets, config.dimensions), np.float32)
    return Classifier(config, vectors, output.astype(np.float32))


def _fit_sgd(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Classifier:
    """Fit with per-example SGD, decaying the learning rate linearly to 0. Small samples train for more epochs."""
    rng = np.random.default_rng(config.seed)
    model = _init_classifier(config)
    vectors, output = model.vectors, model.output
    bags = list(_iter_feature_bags(texts, config))
    epochs = max(config.epochs, config.min_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example in enumerate(order.tolist()):
        buckets, bucket_weights = bags[example]
        bucket_vectors = vectors.take(buckets, axis=0)
        text_vector = bucket_weights @ bucket_vectors
        error = _softmax(text_vector @ output)
        error[labels[example]] -= 1
        error *= config.learning_rate * (1 - step / len(order))
        vectors[buckets] = bucket_vectors - np.outer(bucket_weights, output @ error)
        output -= np.outer(text_vector, error)
    bags.clear()
    release_memory()
    return model


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts into one partition by seeded hash. Ids are sampled first to avoid shuffling the corpus."""
    sort_key = F.xxhash64("id", F.lit(config.seed))
    sampled_labels = (
        labels.join(texts.select("id"), "id", "left_semi")
        .orderBy(sort_key, "label")
        .limit(config.sample_rows)
    )
    running_window = Window.orderBy(sort_key, "label", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    candidates = texts.filter(F.octet_length("text") <= config.sample_bytes).join(
        F.broadcast(sampled_labels), "id"
    )
    with_totals = candidates.withColumns(
        {
            "bytes": F.sum(F.octet_length("text")).over(running_window),
            "rows": F.count("*").over(running_window),
        }
    )
    within_limits = (F.col("bytes") <= config.sample_bytes) & (
        F.col("rows") <= config.sample_rows
    )
    return with_totals.filter(within_limits).select("text", "label")


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Classifier:
    """Train a binary classifier on the text alone. The sample is fitted deterministically in a single executor task.

    Labels other than 0 and 1, null ids and other columns are ignored. Null text is treated as empty, and duplicate
    rows count as separate examples. With no training examples, every text scores 0.5.
    """
    configure_workers(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    int_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sample = pa.concat_batches(batches)
            model = _fit_sgd(sample["text"], sample["label"].to_numpy(), config)
            yield pa.record_batch(
                {
                    "vectors": [model.vectors.tobytes()],
                    "output": [model.output.tobytes()],
                }
            )

    sample = _sample_training_data(texts, int_labels.filter("label IN (0, 1)"), config)
    model_rows = sample.mapInArrow(fit, "vectors binary, output binary").collect()
    if not model_rows:
        return _init_classifier(config)
    vectors, output = (np.frombuffer(weights, np.float32) for weights in model_rows[0])
    return Classifier(
        config, vectors.reshape(config.buckets, -1), output.reshape(-1, _NUM_CLASSES)
    )


def label_probability(model: Classifier, text: Column) -> Column:
    """Return the probability of label 1 for the untruncated text. Null or blank text uses only the end-of-text marker."""
    spark = SparkSession.active()
    configure_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    return probability(text)

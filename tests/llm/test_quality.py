import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendline.llm import quality
from spendline.llm.quality import TrainingConfig, label_probability, train_classifier
from tests.llm.support import generate_words
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, label int"
LABELS_SCHEMA = "doc_id long, good int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "😀",
    "a\x00b",
    "x" * 300_000,
    "long text " * 200_000,
]


def generate_documents() -> list[tuple]:
    """Generate documents, corrupting every other one. Words rarely recur, so only subwords and bigrams carry signal."""
    rng, rows = random.Random(1), []
    corruption_fns = [
        lambda word: f"{word}$$$",
        str.upper,
        lambda word: f"{word} {word} {word}",
    ]
    for doc_id in range(600):
        words = generate_words(rng, rng.randint(20, 60))
        rows.append(
            (
                doc_id,
                " ".join(
                    words if doc_id % 2 else map(rng.choice(corruption_fns), words)
                ),
                doc_id % 2,
            )
        )
    return rows


def score_documents(model, documents_df) -> list[float]:
    return [
        row[0]
        for row in documents_df.select(
            label_probability(model, F.col("text"))
        ).collect()
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rows = generate_documents()
    labels = [(doc_id, label) for doc_id, _, label in rows[:400]] + [
        (None, 1),
        (400, None),
        (401, 7),
        (-1, 0),
        (999, 1),
    ]
    return make_df(
        spark, [*rows, rows[0], (None, "no id", 1), (-1, None, 0)], DOCUMENTS_SCHEMA
    ), make_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_classifier(*examples, "good")


def test_held_out_accuracy(spark, model):
    held_out = generate_documents()[402:]
    predictions = (
        np.array(score_documents(model, make_df(spark, held_out, DOCUMENTS_SCHEMA)))
        >= 0.5
    )
    assert np.mean(predictions == [label for _, _, label in held_out]) >= 0.98


def test_score_is_softmax_of_mean_embedding_regardless_of_batching(spark, model):
    texts = [*EDGE_CASE_TEXTS, "same same", "same end", ""]
    feature_bags = [
        next(quality._iter_feature_bags(pa.array([text], pa.string()), model.training))
        for text in texts
    ]
    expected_scores = [
        quality._softmax(weights @ model.vectors[buckets] @ model.output)[1]
        for buckets, weights in feature_bags
    ]
    batch_df = make_df(spark, [(text,) for text in texts], "text string").coalesce(1)
    assert score_documents(model, batch_df) == pytest.approx(expected_scores, abs=1e-4)


def test_training_is_independent_of_partitioning(examples, model):
    documents_df, labels_df = examples
    assert (
        train_classifier(
            documents_df.repartition(5), labels_df.repartition(3), "good"
        ).vectors
        == model.vectors
    ).all()


def test_training_sample_respects_row_and_byte_limits(spark):
    texts_df = spark.range(100).select("id", F.lit("ten bytes.").alias("text"))
    labels_df = spark.range(-100, 100).select("id", F.lit(1).alias("label"))
    assert (
        quality._sample_training_data(
            texts_df, labels_df, TrainingConfig(sample_rows=30)
        ).count()
        == 30
    )
    assert (
        quality._sample_training_data(
            texts_df, labels_df, TrainingConfig(sample_bytes=125)
        ).count()
        == 12
    )


def test_empty_training_set_yields_uniform_probabilities(spark):
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    untrained_model = train_classifier(
        empty_df, make_df(spark, [], LABELS_SCHEMA), "good"
    )
    assert score_documents(
        untrained_model,
        make_df(spark, [(1, "some text", 1), (2, None, 0)], DOCUMENTS_SCHEMA),
    ) == [0.5, 0.5]
    assert score_documents(untrained_model, empty_df) == []


def test_scoring_peak_memory_grows_sublinearly_with_batch_size():
    rng = random.Random(2)
    model = quality._init_classifier(TrainingConfig())
    peak_bytes = []
    texts = pa.array(
        " ".join(f"{rng.getrandbits(36):09x}" for _ in range(100)) for _ in range(4_000)
    )
    for batch in (texts[:1_000], texts):
        tracemalloc.start()
        model.probabilities(batch)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 2 * peak_bytes[0]

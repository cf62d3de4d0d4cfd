import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, nullif

from kerbflow.llm import queries
from kerbflow.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    chunk_texts,
    fit_network,
    compute_gradients,
    score_quality,
)
from kerbflow.llm.corpus import read_labels
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpora import make_documents_df, generate_text


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(rng.normal(0, 0.3, shape) for shape in [(3, 257, 4), (5, 3), 4])
    )


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 255])
def test_overlapping_chunks_cover_every_byte_window(length):
    text = bytes(range(length))
    chunks, offsets = chunk_texts(pa.array([b"before", text, b"after"]))
    text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + 16] in chunk for chunk in text_chunks) for i in range(length)
    )


def test_end_of_long_text_affects_score(network):
    text = generate_text(0, 50_000)
    first, second = network.probabilities(
        pa.array([text + char * CHUNK_BYTES for char in "a#"])
    )
    assert first != second


def test_gradients_match_finite_differences(network):
    texts = pa.array([generate_text(seed, 40)[:CHUNK_BYTES] for seed in range(4)])
    labels = np.arange(4) % 2

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    gradients = compute_gradients(network, chunk_texts(texts)[0][:, None], labels)
    for weights, gradient in zip(
        (network.filters, network.hidden, network.output), gradients
    ):
        delta = np.random.default_rng(1).normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_held_out_documents_meet_minimum_recall_per_class(spark, large_city_data):
    scores_df = queries.quality_scores(spark, large_city_data)
    rows = to_records(scores_df.join(read_labels(spark, large_city_data), "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    for label, min_recall in ((0, 0.95), (1, 0.98)):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_held_out_labels_are_excluded_from_training(
    spark, city_data, monkeypatch, network
):
    captured_labels = []
    monkeypatch.setattr(
        queries,
        "fit_network",
        lambda _, labels: captured_labels.append(labels) or network,
    )
    queries.quality_scores(spark, city_data)
    assert {
        zlib.crc32(b"%d" % row["doc_id"]) % 4 for row in to_records(captured_labels[0])
    } == {0, 1, 3}


@pytest.mark.parametrize("label", ["doc_id % 2", "1", "NULL"])
def test_edge_case_scores_depend_only_on_text(spark, odd_rows, label):
    docs_df = make_documents_df(spark, odd_rows)
    labels_df = spark.range(12).select(nullif("id", lit(0)).alias("doc_id"))
    model = fit_network(
        docs_df, labels_df.withColumn("label", expr(label)), TrainingConfig(steps=5)
    )
    scores = to_sorted_tuples(score_quality(docs_df, model), "score")
    expected = [
        model.probabilities(pa.array([row["text"] or ""]))[0] for row in odd_rows
    ]
    assert [score for (score,) in scores] == pytest.approx(sorted(expected))
    assert all(0 < score < 1 for score in expected)
    assert label != "NULL" or set(expected) <= {0.5}

"""A small byte-level convolutional network for text quality classification.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved with
each chunk and max-pooled within it. The mean over chunks passes through one hidden layer to give a
probability, so the score of a long text reflects all of its content rather than its worst line.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    positions,
    slice_text_batches,
)
from kerbflow.llm.corpus import ROW_KEY_COLUMNS, sample_texts, select_texts

CHUNK_BYTES = 128
OVERLAP_BYTES = 16

# Padding token for texts shorter than one chunk.
_PAD_ID = 256
# Sized so that the activations of one batch fit in the CPU cache.
_CHUNK_BATCH_SIZE = 24


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and size limits for the labelled training sample."""

    max_rows: int = 4000
    max_bytes: int = 32 * 2**20
    filters: int = 32
    width: int = 5
    hidden: int = 16
    steps: int = 500
    texts_per_step: int = 32
    chunks_per_text: int = 8
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights: ``filters[tap, byte, filter]`` and two dense layers (last row is the bias)."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = chunk_texts(texts)
        pooled = [self.responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        features = np.add.reduceat(
            np.concatenate(pooled), offsets[:-1], dtype=np.float64
        )
        return self.head(features / np.diff(offsets)[:, None])[1]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter."""
        num_positions = CHUNK_BYTES - len(self.filters) + 1
        by_position = np.ascontiguousarray(chunks.T, np.intp)
        activations = self.filters[0].take(by_position[:num_positions], axis=0)
        for tap in range(1, len(self.filters)):
            activations += self.filters[tap].take(
                by_position[tap : tap + num_positions], axis=0
            )
        return activations

    def head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden layer activations and output probabilities."""
        hidden = np.tanh(_with_bias(features) @ self.hidden)
        return hidden, (1 + np.tanh(_with_bias(hidden) @ self.output / 2)) / 2


def fit_network(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train on a bounded sample of texts to predict ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null labels and labels without a matching document are dropped. If either class is missing, the
    network predicts the smoothed prior of label 1 for every text, or 0.5 if there are no labels.
    """
    labels = labels.select("doc_id", col("label").cast("int")).filter("label IN (0, 1)")
    labels = labels.join(select_texts(docs).select("doc_id"), "doc_id", "left_semi")
    sample = sample_texts(docs, labels, config.max_rows, config.max_bytes, config.seed)
    return _train(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Compute each row's ``score``, the probability of label 1, using only its own full text.

    No shuffle is required. Null text is scored as empty text, which is one chunk of padding.
    Rows with null or duplicate ids are scored normally.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = pa.array(network.probabilities(batch["text"]))
            yield batch.select(ROW_KEY_COLUMNS).append_column("score", scores)

    return select_texts(docs).mapInArrow(
        score_batches, "doc_id long, row_hash long, score double"
    )


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks as rows, with per-text offsets. A text's last chunk is aligned to its end."""
    data, byte_offsets = flatten_bytes(texts)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    lengths = np.diff(byte_offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    offsets = lengths_to_offsets(-(-last_start // stride) + 1)
    text_indices = segment_ids(offsets)
    starts = byte_offsets[text_indices] + np.minimum(
        positions(offsets) * stride, last_start[text_indices]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PAD_ID
    return chunks, offsets


def _train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ByteNetwork:
    """Train with Adam on class-balanced batches, sampling random chunks from each text."""
    rng = np.random.default_rng(config.seed)
    weights = (
        rng.normal(0, 0.05, (config.width, _PAD_ID + 1, config.filters)).astype(
            "float32"
        ),
        rng.normal(0, config.filters**-0.5, (config.filters + 1, config.hidden)),
        np.zeros(config.hidden + 1),
    )
    network = ByteNetwork(*weights)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    chunks, offsets = chunk_texts(texts)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, config.steps + 1) if all(map(len, class_indices)) else ():
        batch_indices = np.concatenate(
            [rng.choice(c, config.texts_per_step // 2) for c in class_indices]
        )
        shape = (len(batch_indices), config.chunks_per_text)
        batch_chunks = chunks[
            rng.integers(
                offsets[batch_indices, None], offsets[batch_indices + 1, None], shape
            )
        ]
        step_size = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        grads = compute_gradients(network, batch_chunks, labels[batch_indices])
        for weight, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    # Batches were class-balanced, so add the prior log-odds back to the output bias.
    network.output[-1] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def compute_gradients(
    network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return per-layer gradients of the mean cross-entropy for ``chunks[text, chunk, byte]``."""
    num_texts, chunks_per_text, _ = chunks.shape
    chunks = chunks.reshape(-1, CHUNK_BYTES)
    activations = [network.responses(batch) for batch in _batch_chunks(chunks)]
    max_positions = np.concatenate([batch.argmax(axis=0) for batch in activations])
    pooled = np.concatenate([batch.max(axis=0) for batch in activations])
    features = pooled.reshape(num_texts, chunks_per_text, -1).mean(axis=1)
    hidden, probabilities = network.head(features)

    grad_logits = (probabilities - labels) / num_texts
    grad_hidden = np.outer(grad_logits, network.output[:-1]) * (1 - hidden**2)
    grad_pooled = np.repeat(
        grad_hidden @ network.hidden[:-1].T / chunks_per_text, chunks_per_text, axis=0
    )
    grad_filters = np.zeros(network.filters.shape)
    for tap, grad_tap in enumerate(grad_filters):
        input_bytes = np.take_along_axis(chunks, max_positions + tap, axis=1)
        np.add.at(
            grad_tap, (input_bytes, np.arange(max_positions.shape[1])), grad_pooled
        )
    return (
        grad_filters,
        _with_bias(features).T @ grad_hidden,
        _with_bias(hidden).T @ grad_logits,
    )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])

"""Count tokens without materializing ids, by weighting each pre-token's piece count by frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from kerbflow.llm.arrays import (
    to_list_array,
    segment_ids,
    segment_sums,
    slice_text_batches,
)
from kerbflow.llm.corpus import ROW_KEY_COLUMNS, select_texts
from kerbflow.llm.tables import materialize
from kerbflow.llm.tokenizing import BytePairEncoder

# Longer pre-tokens are never broadcast, so the row limit also bounds the broadcast size in bytes.
MAX_COMMON_BYTES = 32

_PARTIAL_COUNTS_SCHEMA = """doc_id long, row_hash long, n_bytes long, common_tokens long,
    rare array<struct<pre_token: string, frequency: long>>"""


def count_tokens(
    docs: DataFrame, encoder: BytePairEncoder, max_common: int = 2**19
) -> DataFrame:
    """Return each row's ``n_bytes`` and ``n_tokens``, matching the tokenizer's count exactly.

    Each distinct pre-token in the corpus is tokenized once, and its piece count is joined to the
    per-document pre-token frequencies. Up to ``max_common`` of the most frequent pre-tokens are
    broadcast, which keeps hot keys out of the shuffle join used for the rest.

    Null and empty texts have zero bytes and tokens. Duplicate rows and rows with null ids each
    produce an output row.
    """
    texts = select_texts(docs)
    vocabulary = materialize(count_pre_tokens(texts, encoder))
    common_vocab_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_common_pre_tokens(vocabulary, max_common)
    )

    def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_common_tokens(batch, encoder, common_vocab_bc.value)
            for batch in slice_text_batches(batches)
        )

    partial_counts = texts.mapInArrow(count_common, _PARTIAL_COUNTS_SCHEMA)
    partial_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_counts = partial_counts.select("row", inline("rare")).join(
        vocabulary.drop("frequency"), "pre_token"
    )
    rare_counts = rare_counts.groupBy("row").agg(
        expr("sum(frequency * pieces)").alias("rare_tokens")
    )
    n_tokens = (col("common_tokens") + zeroifnull("rare_tokens")).alias("n_tokens")
    return partial_counts.join(rare_counts, "row", "left").select(
        *ROW_KEY_COLUMNS, "n_bytes", n_tokens
    )


def count_pre_tokens(texts: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``frequency`` and number of ``pieces``."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                encoder.pre_tokenize(sub_batch["text"])[0]
                for sub_batch in slice_text_batches([batch])
            ]
            if chunks:
                merged = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
                counts = np.bincount(merged.indices.to_numpy())
                yield pa.record_batch(
                    {"pre_token": merged.dictionary, "frequency": counts}
                )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pieces", encoder.pieces(batch["pre_token"]).value_lengths()
            )

    partial_freqs = texts.select("text").mapInArrow(
        count_frequencies, "pre_token string, frequency long"
    )
    total_freqs = partial_freqs.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return total_freqs.mapInArrow(
        add_piece_counts, "pre_token string, frequency long, pieces int"
    )


def _collect_common_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short pre-tokens, using a power of two as the minimum frequency."""
    candidates = vocabulary.filter(octet_length("pre_token") <= MAX_COMMON_BYTES)
    candidates = candidates.withColumn("power", floor(log2("frequency")))
    histogram = dict(candidates.groupBy("power").count().collect())
    selected_powers = [
        p for p in histogram if sum(n for q, n in histogram.items() if q >= p) <= limit
    ]
    return (
        candidates.filter(col("power").isin(selected_powers))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_common_tokens(
    batch: pa.RecordBatch, encoder: BytePairEncoder, common_vocab: pa.Table
) -> pa.RecordBatch:
    """Sum each row's piece counts for pre-tokens in ``common_vocab``; list the rest as ``rare``."""
    pre_tokens, offsets = encoder.pre_tokenize(batch["text"])
    batch_vocab = pre_tokens.dictionary
    row_boundaries = np.arange(len(batch) + 1)
    packed_keys = segment_ids(offsets) << 32 | pre_tokens.indices.to_numpy()
    packed_keys, freqs = np.unique(packed_keys, return_counts=True)
    row_idx = packed_keys >> 32
    vocab_idx = packed_keys & (2**32 - 1)

    piece_counts = common_vocab["pieces"].take(
        pc.index_in(batch_vocab, common_vocab["pre_token"])
    )
    piece_counts = piece_counts.fill_null(0).to_numpy()[vocab_idx]
    is_rare = piece_counts == 0
    rare_entries = [batch_vocab.take(vocab_idx[is_rare]), pa.array(freqs[is_rare])]
    rare_entries = pa.StructArray.from_arrays(rare_entries, ["pre_token", "frequency"])
    return pa.record_batch(
        {
            **{name: batch[name] for name in ROW_KEY_COLUMNS},
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "common_tokens": segment_sums(
                freqs * piece_counts, np.searchsorted(row_idx, row_boundaries)
            ),
            "rare": to_list_array(
                rare_entries, np.searchsorted(row_idx[is_rare], row_boundaries)
            ),
        }
    )

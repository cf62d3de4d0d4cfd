"""Hash word n-grams to 64 bits and count them exactly over a corpus of any size.

A *block* is a row holding a few megabytes of documents as arrays. Each block extracts and
pre-aggregates its n-grams, then shuffles the distinct hashes to hash range partitions (``part``).
Each partition sums the counts and joins the totals back to its input. An n-gram is shuffled once
per block regardless of its frequency, and as an 8-byte array element rather than a row.

An n-gram present in every block would still make its partition grow with the corpus. To limit this
skew, blocks are bucketed into *sections* of bounded size, each with its own partitions. Section
counts are then aggregated the same way as block counts, shuffling each n-gram once per section.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    decode_varints,
    to_list_array,
    positions,
    release_memory,
    run_offsets,
    mix_hashes,
    slice_text_batches,
    encode_varints,
)
from kerbflow.llm.tables import materialize

# Target number of n-grams per hash range partition, which determines the partition count.
NGRAMS_PER_PART = 2**20
# Target number of n-grams per section: about 100 GB of prose, or roughly 35,000 blocks.
NGRAMS_PER_SECTION = 2**34

Block = Mapping[str, pa.Array]

_REQUEST_SCHEMA = "block long, part long, hashes array<long>, counts binary"
_RESPONSE_SCHEMA = "block long, part long, counts binary"


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and per-text word offsets.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return hashes.view(np.int64), encoded.indices.to_numpy()[is_word], offsets


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of the hashed ``words`` in order, skipping any that span multiple texts."""
    hashes = words
    for shift in range(1, n):
        hashes = mix_hashes(hashes[:-1]) + words[shift:]
    return hashes[positions(offsets)[n - 1 :] >= n - 1]


def materialize_blocks(
    texts: DataFrame,
    build_arrays: Callable[[pa.RecordBatch], Mapping],
    element_types: Mapping[str, str],
) -> DataFrame:
    """Materialize one block with a unique id per slice of ``texts``, using ``build_arrays``."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            arrays = build_arrays(batch)
            yield pa.record_batch(
                {
                    k: to_list_array(arrays[k], [0, len(arrays[k])])
                    for k in element_types
                }
            )

    blocks = texts.mapInArrow(
        to_blocks, ", ".join(f"{k} array<{v}>" for k, v in element_types.items())
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def count_ngrams(
    blocks: DataFrame,
    extract_hashes: Callable[[Block], np.ndarray],
    estimated_ngrams: int,
) -> DataFrame:
    """Compute corpus-wide counts of the hashes that ``extract_hashes`` returns for each block.

    ``estimated_ngrams`` is the approximate number of hashes across all blocks. A block with a
    ``weight`` of 0 receives counts without contributing to them. Pass the result to ``join_counts``.
    """
    n_sections = max(1, math.ceil(estimated_ngrams / NGRAMS_PER_SECTION))
    range_width = _hash_range_width(blocks.sparkSession, estimated_ngrams // n_sections)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _get_block(batch, i) for batch in batches for i in range(len(batch))
        ):
            hashes, counts = np.unique(extract_hashes(block), return_counts=True)
            yield _partition_by_hash_range(
                block["block"], hashes, counts * block.get("weight", 1), range_width
            )
        release_memory()

    requests = blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)
    return (
        _aggregate_counts(requests)
        if n_sections == 1
        else _aggregate_counts_by_section(requests, n_sections, estimated_ngrams)
    )


def join_counts(
    blocks: DataFrame,
    counts: list[DataFrame],
    process_block: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Join each block to its n-gram counts and return the rows produced by ``process_block``.

    The callback receives the block and one array per DataFrame in ``counts``. Each array holds the
    counts of the block's distinct hashes, in ascending hash order.
    """
    n_tables = len(counts)
    responses = counts[0].withColumn("table", lit(0))
    for i in range(1, n_tables):
        responses = responses.unionByName(counts[i].withColumn("table", lit(i)))

    def join_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        count_tables = (
            block_responses.filter(pc.equal(block_responses["table"], i))
            for i in range(n_tables)
        )
        rows = process_block(
            _get_block(block, 0), [_decode_counts(table) for table in count_tables]
        )
        release_memory()
        return rows

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(join_block, schema)
    )


def _aggregate_counts(requests: DataFrame) -> DataFrame:
    """Sum the partial counts by hash and return the totals for each request's hashes."""

    def aggregate_partition(part: pa.Table) -> pa.Table:
        _, counts, inverse_indices = _count_table(part)
        return _with_counts(part, counts[inverse_indices])

    return materialize(
        requests.groupBy("part").applyInArrow(aggregate_partition, _RESPONSE_SCHEMA)
    )


def _aggregate_counts_by_section(
    requests: DataFrame, n_sections: int, estimated_ngrams: int
) -> DataFrame:
    """Aggregate like ``_aggregate_counts``, in two stages so a task reads one section's blocks."""
    range_width = _hash_range_width(requests.sparkSession, estimated_ngrams)
    section_part = col("part") * n_sections + pmod(xxhash64("block"), lit(n_sections))
    partitions = materialize(requests.withColumn("section_part", section_part)).groupBy(
        "section_part"
    )

    def build_section_requests(part: pa.Table) -> pa.Table:
        hashes, counts, _ = _count_table(part)
        return pa.table(
            _partition_by_hash_range(
                part["section_part"][0].as_py(), hashes, counts, range_width
            )
        )

    def build_block_responses(part: pa.Table, section_responses: pa.Table) -> pa.Table:
        _, _, inverse_indices = _count_table(part)
        return _with_counts(part, _decode_counts(section_responses)[inverse_indices])

    totals = _aggregate_counts(
        partitions.applyInArrow(build_section_requests, _REQUEST_SCHEMA)
    )
    return materialize(
        partitions.cogroup(totals.groupBy("block")).applyInArrow(
            build_block_responses, _RESPONSE_SCHEMA
        )
    )


def _hash_range_width(spark: SparkSession, ngrams: int) -> int:
    return 2**64 // max(
        4 * spark.sparkContext.defaultParallelism, ngrams // NGRAMS_PER_PART
    )


def _partition_by_hash_range(
    sender_id: int, hashes: np.ndarray, counts: np.ndarray, range_width: int
) -> pa.RecordBatch:
    """Split ascending ``hashes`` and their ``counts`` into one row per non-empty hash range."""
    offsets = run_offsets(hashes // range_width)
    return pa.record_batch(
        {
            "block": np.full(len(offsets) - 1, sender_id),
            "part": hashes[offsets[:-1]] // range_width,
            "hashes": to_list_array(hashes, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _count_table(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's distinct hashes, their totals, and each input hash's index into them."""
    hashes, inverse_indices = np.unique(
        pc.list_flatten(part["hashes"]).to_numpy(), return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse_indices, decode_varints(part["counts"])).astype(np.int64),
        inverse_indices,
    )


def _with_counts(part: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.list_value_length(part["hashes"]).to_numpy())
    return part.select(["block", "part"]).append_column(
        "counts", encode_varints(counts, offsets)
    )


def _decode_counts(responses: pa.Table) -> np.ndarray:
    return decode_varints(responses.sort_by("part")["counts"])


def _get_block(rows: pa.Table | pa.RecordBatch, row_index: int) -> Block:
    scalars = {name: rows[name][row_index] for name in rows.column_names}
    return {
        k: v.values if isinstance(v, pa.ListScalar) else v.as_py()
        for k, v in scalars.items()
    }

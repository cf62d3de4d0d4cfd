"""Represent documents as sets of word shingles, vertically partitioned into fragments.

Shingles are globally ordered by 64-bit hash, and the hash space is split into equal *fragments*.
A *segment* is the subset of a set's shingles that falls in one fragment.
"""

import functools
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    positions,
    mix_hashes,
    segment_sums,
)
from kerbflow.llm.corpus import ROW_KEY_COLUMNS
from kerbflow.llm.ngrams import (
    Block,
    count_ngrams,
    join_counts,
    ngram_hashes,
    split_words,
    materialize_blocks,
)

# Number of 64-bit longs in a set's bitmap signature. Each shingle flips one bit.
SIGNATURE_LONGS = 8

_SUMMARY_TYPES = {
    "doc_id": "long",
    "row_hash": "long",
    "n_shingles": "long",
    "digest_low": "long",
    "digest_high": "long",
}
_INDEX_SCHEMA = """set_id long, n_shingles long, signature array<long>, segments array<array<long>>,
    prefix array<struct<shingle: long, rest: long>>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings. Two sets match if ``100 * intersection >= percent * union``.

    A text shorter than ``shingle_words`` yields one shingle. ``fragments`` does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self):
        if self.shingle_words < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "needs a word per shingle, a fragment, and 1 to 100 percent"
            )

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that a matching set can be missing."""
        return sizes * (100 - self.percent) // 100

    def fragment_of(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) + 2**31) * self.fragments) >> 32


def summarise_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``n_shingles``, 128-bit set digest and ``may_link`` candidate flag.

    Document frequencies are computed only for the leading fragments. A set with more corpus-unique
    shingles there than the threshold allows cannot match any other, which prunes most documents.
    """
    n_leading_fragments = max(
        1, math.ceil(similarity.fragments * 1.5 * (100 - similarity.percent) / 100)
    )

    def build_block(batch: pa.RecordBatch) -> dict:
        hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        is_leading = similarity.fragment_of(hashes) < n_leading_fragments
        return {
            **{name: batch[name] for name in ROW_KEY_COLUMNS},
            "n_shingles": np.diff(offsets),
            "digest_low": segment_sums(mix_hashes(hashes), offsets),
            "digest_high": segment_sums(mix_hashes(~hashes), offsets),
            "lengths": segment_sums(is_leading, offsets),
            # Rehash across the full 64-bit range, because counting partitions by hash range.
            "hashes": mix_hashes(hashes[is_leading]),
        }

    def flag_candidates(block: Block, counts: list[np.ndarray]) -> pa.Table:
        n_singletons = segment_sums(
            _document_frequencies(block, counts) == 1,
            lengths_to_offsets(block["lengths"].to_numpy()),
        )
        sizes = block["n_shingles"].to_numpy()
        is_candidate = (sizes > 0) & (n_singletons <= similarity.spare(sizes))
        return pa.table(
            {**{name: block[name] for name in _SUMMARY_TYPES}, "may_link": is_candidate}
        )

    blocks = materialize_blocks(
        texts, build_block, {**_SUMMARY_TYPES, "lengths": "long", "hashes": "long"}
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SUMMARY_TYPES.items())
    return _join_document_frequencies(
        blocks, flag_candidates, f"{schema}, may_link boolean"
    )


def build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the similarity join index for the distinct sets in ``texts`` (``set_id``, ``text``).

    ``segments`` holds the shingles shared with another set. ``prefix`` holds the shared shingles
    among the set's ``similarity.spare(size) + 1`` rarest, so matching sets have overlapping
    prefixes. Each prefix entry includes ``rest``, the number of shingles from that position onward
    in ascending frequency order. Sets with an empty prefix are dropped.
    """

    def build_block(batch: pa.RecordBatch) -> dict:
        hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "set_id": batch["set_id"],
            "n_shingles": np.diff(offsets),
            "hashes": hashes,
        }

    blocks = materialize_blocks(
        texts, build_block, {"set_id": "long", "n_shingles": "long", "hashes": "long"}
    )
    return _join_document_frequencies(
        blocks, functools.partial(_index_block, similarity=similarity), _INDEX_SCHEMA
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    vocabulary, word_ids, offsets = split_words(texts)
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    padded = np.insert(vocabulary[word_ids], np.repeat(offsets[1:], pad_lengths), 0)
    hashes = ngram_hashes(
        padded, lengths_to_offsets(lengths + pad_lengths), shingle_words
    )
    offsets = lengths_to_offsets(
        np.maximum(lengths + pad_lengths - shingle_words + 1, 0)
    )
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = positions(offsets) == 0
    is_first_occurrence[1:] |= hashes[1:] != hashes[:-1]
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _join_document_frequencies(
    blocks: DataFrame, process_block, schema: str
) -> DataFrame:
    n_hashes = blocks.agg(F.sum(size("hashes"))).first()[0] or 0
    counts = count_ngrams(blocks, lambda block: block["hashes"].to_numpy(), n_hashes)
    return join_counts(blocks, [counts], process_block, schema)


def _document_frequencies(block: Block, counts: list[np.ndarray]) -> np.ndarray:
    """Return the number of sets in the corpus that contain each hash in the block."""
    return counts[0][np.unique(block["hashes"].to_numpy(), return_inverse=True)[1]]


def _index_block(
    block: Block, counts: list[np.ndarray], similarity: SimilarityConfig
) -> pa.Table:
    hashes = block["hashes"].to_numpy()
    sizes = block["n_shingles"].to_numpy()
    doc_freqs = _document_frequencies(block, counts)
    offsets = lengths_to_offsets(sizes)
    set_idx = segment_ids(offsets)
    rank = positions(offsets)

    # The sort is stable, so shingles with equal document frequency stay in hash order.
    freq_order = np.lexsort((doc_freqs, set_idx))
    in_prefix = (rank <= similarity.spare(sizes)[set_idx]) & (doc_freqs[freq_order] > 1)
    prefix = [hashes[freq_order][in_prefix], (sizes[set_idx] - rank)[in_prefix]]
    prefix = pa.StructArray.from_arrays(prefix, ["shingle", "rest"])

    segment_idx = (set_idx * similarity.fragments + similarity.fragment_of(hashes))[
        doc_freqs > 1
    ]
    segment_sizes = np.bincount(
        segment_idx, minlength=len(sizes) * similarity.fragments
    )
    segments = to_list_array(hashes[doc_freqs > 1], lengths_to_offsets(segment_sizes))

    signatures = np.zeros(len(sizes) * SIGNATURE_LONGS, np.int64)
    signature_idx = set_idx * SIGNATURE_LONGS + (hashes >> 6) % SIGNATURE_LONGS
    np.bitwise_xor.at(signatures, signature_idx, 1 << (hashes & 63))

    row_offsets = np.arange(len(sizes) + 1)
    columns = {
        "set_id": block["set_id"],
        "n_shingles": sizes,
        "signature": to_list_array(signatures, row_offsets * SIGNATURE_LONGS),
        "segments": to_list_array(segments, row_offsets * similarity.fragments),
        "prefix": to_list_array(prefix, lengths_to_offsets(in_prefix)[offsets]),
    }
    return pa.table(columns).filter(segment_sums(in_prefix, offsets) > 0)

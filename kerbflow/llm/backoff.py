"""Document scoring using an n-gram model with stupid backoff (Brants et al., 2007)."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, try_divide

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    decode_varints,
    segment_ids,
    positions,
    encode_varints,
)
from kerbflow.llm.corpus import ROW_KEY_COLUMNS, select_texts
from kerbflow.llm.ngrams import (
    Block,
    count_ngrams,
    join_counts,
    ngram_hashes,
    split_words,
    materialize_blocks,
)

_BLOCK_TYPES = {
    **dict.fromkeys((*ROW_KEY_COLUMNS, "n_words", "hashes"), "long"),
    "words": "binary",
}


def score_documents(
    docs: DataFrame,
    model_corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Compute ``n_words``, ``n_unseen``, ``log_score`` and ``perplexity`` for each row.

    The model consists of the unpruned n-gram counts of ``model_corpus``. If that is omitted,
    leave-one-out counts from ``docs`` are used so that a row does not match its own n-grams.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context and multiplied by ``backoff`` for each context word dropped. An unseen
    word backs off once more, to a count of one. ``log_score`` sums the natural logs of the word
    scores. Only ASCII letters are lowercased, and the first words use the available context.

    Null and empty texts have a score of 0 and null perplexity. Rows with null ids and duplicate
    rows each produce a result row, and a duplicate counts as a separate document.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "needs an order of at least 1 and a backoff above 0 and at most 1"
        )
    doc_blocks = all_blocks = materialize_blocks(
        select_texts(docs), _pack_words, _BLOCK_TYPES
    )
    total_words = model_words = _count_words(doc_blocks)
    if model_corpus is not None:
        model_blocks = materialize_blocks(
            select_texts(model_corpus), _pack_words, _BLOCK_TYPES
        )
        model_words = _count_words(model_blocks)
        total_words += model_words
        model_blocks = model_blocks.withColumns(
            {"block": -1 - col("block"), "weight": lit(1)}
        )
        all_blocks = doc_blocks.withColumn("weight", lit(0)).unionByName(model_blocks)

    counts = [
        count_ngrams(
            all_blocks, functools.partial(_hash_block_ngrams, n=n), total_words
        ).filter("block >= 0")
        for n in range(1, order + 1)
    ]
    score_fn = functools.partial(
        _score_block,
        model_words=model_words,
        backoff=backoff,
        leave_out=model_corpus is None,
    )
    schema = "doc_id long, row_hash long, n_words long, n_unseen long, log_score double"
    perplexity = exp(-try_divide("log_score", "n_words"))
    return join_counts(doc_blocks, counts, score_fn, schema).withColumn(
        "perplexity", perplexity
    )


def _count_words(blocks: DataFrame) -> int:
    return blocks.select(explode("n_words")).agg(F.sum("col")).first()[0] or 0


def _pack_words(rows: pa.RecordBatch) -> dict:
    hashes, word_ids, offsets = split_words(rows["text"])
    word_ids = encode_varints(word_ids, [0, len(word_ids)])
    key_columns = {name: rows[name] for name in ROW_KEY_COLUMNS}
    return {
        **key_columns,
        "n_words": np.diff(offsets),
        "words": word_ids,
        "hashes": hashes,
    }


def _unpack_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes = block["hashes"].to_numpy()[decode_varints(block["words"])]
    return hashes, lengths_to_offsets(block["n_words"].to_numpy())


def _hash_block_ngrams(block: Block, n: int) -> np.ndarray:
    return ngram_hashes(*_unpack_words(block), n)


def _score_block(
    block: Block,
    counts: list[np.ndarray],
    model_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    word_hashes, offsets = _unpack_words(block)
    lengths = np.diff(offsets)
    doc_indices = segment_ids(offsets)
    context_lengths = positions(offsets)

    def get_counts_by_last_word(n: int) -> np.ndarray:
        is_ngram_end = context_lengths >= n - 1
        result = np.zeros(len(doc_indices), np.int64)
        _, inverse = np.unique(
            ngram_hashes(word_hashes, offsets, n), return_inverse=True
        )
        result[is_ngram_end] = counts[n - 1][inverse]
        if leave_out:
            doc_ngram_keys = doc_indices[is_ngram_end] * len(inverse) + inverse
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            result[is_ngram_end] -= in_doc_counts[inverse]
        return result

    lower_order_counts = get_counts_by_last_word(1)
    is_unseen = lower_order_counts == 0
    corpus_sizes = np.maximum(model_words - lengths * leave_out, 1)
    scores = (
        np.where(is_unseen, backoff, lower_order_counts) / corpus_sizes[doc_indices]
    )
    for n in range(2, len(counts) + 1):
        ngram_counts = get_counts_by_last_word(n)
        scores[context_lengths >= n - 1] *= backoff
        matched = np.flatnonzero(ngram_counts)
        scores[matched] = ngram_counts[matched] / lower_order_counts[matched - 1]
        lower_order_counts = ngram_counts
    return pa.table(
        {
            **{name: block[name] for name in (*ROW_KEY_COLUMNS, "n_words")},
            "n_unseen": np.bincount(doc_indices[is_unseen], minlength=len(lengths)),
            "log_score": np.bincount(doc_indices, np.log(scores), len(lengths)).astype(
                float
            ),
        }
    )

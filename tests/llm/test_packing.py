import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.packing import PackingConfig, pack_sequences
from kerbflow.llm.packing_plan import (
    exact_fit_combinations,
    non_negative_least_squares,
    plan_sequences,
)
from kerbflow.llm.queries import packed_pieces
from tests.comparing import to_records
from tests.llm.corpora import make_documents_df, make_documents, generate_text


def test_exact_fit_combinations_match_brute_force():
    candidates = (
        c for k in (1, 2, 3) for c in combinations_with_replacement(range(12, 0, -1), k)
    )
    assert sorted(exact_fit_combinations(12, 3, 12)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.normal(1, 1, 12)
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and negative_gradient.max() < 1e-7
    assert negative_gradient[solution > 0] == pytest.approx(0, abs=1e-7)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=40))
def test_plan_packs_each_piece_once_without_exceeding_window(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in plan_sequences(histogram, depth=3):
        assert sum(pattern.elements()) <= len(counts)
        np.add.at(packed_counts, list(pattern.elements()), repeats)
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_finds_optimal_packing_missed_by_greedy():
    plan = plan_sequences(np.bincount([4] * 1000 + [3] * 2000, minlength=11), depth=3)
    assert plan == [({4: 1, 3: 2}, 1000)]


def test_each_token_is_packed_once_with_little_padding(
    spark, city_data, documents, ids_of
):
    pieces = to_records(packed_pieces(spark, city_data))
    tokens_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 1], "<u4") for row in documents
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = tokens_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sequence_lengths.total() >= 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_padded_sequences(
    spark, encoder, ids_of, odd_rows
):
    config = PackingConfig(window=64, steps=16)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for sequence in to_records(
        pack_sequences(make_documents_df(spark, odd_rows), encoder, config, pad_id=300)
    ):
        token_ids = np.frombuffer(sequence["ids"], "<u2")
        *pieces, padding = np.split(token_ids, np.cumsum(sequence["lengths"]))
        assert padding.tolist() == [300] * (64 - sequence["n_tokens"])
        for doc_id, start, piece in zip(
            sequence["doc_ids"], sequence["starts"], pieces
        ):
            actual[doc_id, start].append(piece.tolist())
    for row in odd_rows:
        token_ids = [*ids_of(row["text"]), 1]
        for start in range(0, len(token_ids), 64):
            expected[row["doc_id"], start].append(token_ids[start : start + 64])
    assert {k: sorted(v) for k, v in actual.items()} == {
        k: sorted(v) for k, v in expected.items()
    }


def test_sequences_are_independent_of_partitioning(spark, encoder):
    rows = make_documents(generate_text(seed % 7, 5 + seed % 7) for seed in range(200))
    config = PackingConfig(window=64, steps=64)
    single_partition_df, multi_partition_df = (
        pack_sequences(make_documents_df(spark, rows, n), encoder, config)
        for n in (1, 6)
    )
    assert to_records(single_partition_df.orderBy("sequence_id")) == to_records(
        multi_partition_df.orderBy("sequence_id")
    )

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.mixing import fit_budget, mix_sources
from kerbflow.llm.queries import MIXTURE_CONFIG, source_mix
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpora import make_document, make_documents_df, split_words


def compute_expected_targets(rows) -> dict:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * word_counts.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * word_counts[source]
            for source in uncapped
            if targets[source] > 2 * word_counts[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), max_size=5), st.floats(0, 1)
)
def test_fit_budget_finds_closest_subset_sum(histogram, fraction):
    sizes, counts = (
        np.array(sorted(histogram.items(), reverse=True), np.int64).reshape(-1, 2).T
    )
    budget = int(fraction * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    choices = product(*(range(count + 1) for count in counts))
    assert all((0 <= selected_counts) & (selected_counts <= counts))
    assert abs(sizes @ selected_counts - budget) == min(
        abs(sizes @ choice - budget) for choice in choices
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(20_000, 0, -1)
    counts = 10**13 // sizes**2
    budget = 31_415_926_535_897
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(
        budget / (sizes @ counts), rel=0.01
    )


def test_every_source_meets_its_target(spark, city_data, documents):
    rows_by_id = {
        row["doc_id"]: row for row in to_records(source_mix(spark, city_data))
    }
    targets = compute_expected_targets(documents)
    sampled_words = Counter()
    assert len(rows_by_id) == len(documents)
    for doc in documents:
        row = rows_by_id[doc["doc_id"]]
        assert row["size"] == len(split_words(doc["text"]))
        assert row["target"] == pytest.approx(targets[doc["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[doc["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, rel=1e-3)


def test_mix_sources_handles_edge_case_rows(spark, odd_rows):
    mixed_rows = to_records(
        mix_sources(make_documents_df(spark, odd_rows), **MIXTURE_CONFIG)
    )
    assert len(mixed_rows) == len(odd_rows)
    targets = {row["source"]: row["target"] for row in mixed_rows}
    assert targets == pytest.approx(compute_expected_targets(odd_rows))
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2 + 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [
        make_document(i, "one two three", source=[None, "a", "b"][i % 3])
        for i in range(300)
    ]

    def collect_copy_counts(num_partitions, seed):
        mixed_df = mix_sources(
            make_documents_df(spark, rows, num_partitions),
            {"a": 1, None: 3},
            0.6,
            seed=seed,
        )
        return to_sorted_tuples(mixed_df, "doc_id", "source", "copies")

    baseline = collect_copy_counts(1, seed=5)
    assert baseline == collect_copy_counts(7, seed=5) != collect_copy_counts(1, seed=6)
    expected = {("a", 0): 55, ("a", 1): 45, (None, 1): 65, (None, 2): 35, ("b", 0): 100}
    assert Counter(row[1:] for row in baseline) == expected

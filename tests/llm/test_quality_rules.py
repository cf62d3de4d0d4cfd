import random
import unicodedata
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm.corpus import read_labels, select_texts
from kerbflow.llm.outliers import RobustScatter, chi_square_quantile
from kerbflow.llm.quality_rules import evaluate_quality_rules, compute_text_statistics
from kerbflow.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    make_documents,
    generate_text,
    split_words,
)


def compute_expected_statistics(row: dict) -> dict:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_points_df(spark, groups):
    group_ids = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    x, y = np.concatenate(groups).T
    return spark.createDataFrame(pa.table({"group": group_ids, "x": x, "y": y}))


def test_text_statistics_match_reference_implementation(spark, documents):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "#\r\n", "\n"]
    rows = (
        EDGE_CASE_ROWS
        + documents
        + make_documents("".join(rng.choices(fragments, k=k)) for k in range(80))
    )
    stats_df = compute_text_statistics(
        select_texts(make_documents_df(spark, rows))
    ).drop("row_hash")
    assert_same_rows(stats_df, [compute_expected_statistics(row) for row in rows])


def test_robust_scatter_tolerates_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1600)
    # These points are in range for each column and are outliers only given the correlation.
    outliers = rng.normal([1.5, -1.5], 0.05, (400, 2))
    points_df = make_points_df(
        spark, [np.concatenate([inliers, outliers]), inliers + 100]
    )
    estimator = RobustScatter({"x": 0.01, "y": 0.01})
    estimates_df = estimator.fit(points_df)
    contaminated, clean = to_records(estimates_df.orderBy("group"))
    assert contaminated["centre"] == pytest.approx([0, 0], abs=0.1)
    assert np.linalg.inv(np.reshape(clean["precision"], (2, 2))) == pytest.approx(
        covariance, abs=0.12
    )
    distances_df = estimator.with_distances(points_df, estimates_df, "inner")
    outliers_df = distances_df.filter(
        distances_df.distance > chi_square_quantile(1 - 1e-6, 2)
    )
    assert to_sorted_tuples(outliers_df, "x", "y") == sorted(map(tuple, outliers))


def test_estimate_matches_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(0, 1, (9, 2)), rng.normal(8, 2, (3, 2))])
    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(np.cov(np.array(subset).T)),
    )
    (estimate,) = to_records(
        RobustScatter({"x": 0.01, "y": 0.01}).fit(make_points_df(spark, [points]))
    )
    assert estimate["centre"] == pytest.approx(np.mean(best_subset, axis=0))


def test_outlier_baseline_is_per_source_and_unaffected_by_duplicates(spark):
    def generate_table_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [make_document(seed, generate_text(seed, 100)) for seed in range(40)]
    rows += [
        make_document(100 + seed, generate_table_text(seed), source=None)
        for seed in range(40)
    ]
    rows += [make_document(200 + i, generate_table_text(0)) for i in range(400)]
    accepted_df = evaluate_quality_rules(make_documents_df(spark, rows)).filter("kept")
    assert to_sorted_tuples(accepted_df, "doc_id") == [
        (row["doc_id"],) for row in rows[:80]
    ]


def test_rejects_low_quality_and_keeps_clean_documents(spark, city_data):
    rows = to_records(
        quality_verdicts(spark, city_data).join(read_labels(spark, city_data), "doc_id")
    )
    for row in rows:
        fails_base_rules = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert row["base_failed"] == fails_base_rules and not (
            fails_base_rules and row["kept"]
        )
    clean_accepted = [
        row["kept"] for row in rows if row["quality"] and not row["base_failed"]
    ]
    low_quality_accepted = [row["kept"] for row in rows if not row["quality"]]
    assert np.mean(clean_accepted) >= 0.99 and np.mean(low_quality_accepted) <= 0.2


def test_quality_rules_handle_edge_case_rows(spark, odd_rows):
    result_df = evaluate_quality_rules(make_documents_df(spark, odd_rows)).select(
        "doc_id", "kept"
    )
    expected = [
        {"doc_id": r["doc_id"], "kept": len(split_words(r["text"])) >= 10}
        for r in odd_rows
    ]
    assert_same_rows(result_df, expected)

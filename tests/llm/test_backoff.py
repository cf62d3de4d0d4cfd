import math
import random
from collections import Counter

import pytest

from kerbflow.llm import arrays, ngrams
from kerbflow.llm.backoff import score_documents
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    make_documents,
)


def count_ngrams(row: dict, order: int) -> Counter:
    """Count a document's n-grams up to ``order``. The empty n-gram holds the word count."""
    words = split_lowercase_words(row["text"])
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def compute_expected_scores(rows, order, training_rows=None) -> list[dict]:
    corpus = rows if training_rows is None else training_rows
    corpus_counts = sum((count_ngrams(row, order) for row in corpus), Counter())

    def score_ngram(ngram, counts):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * (
            score_ngram(ngram[1:], counts) if ngram[1:] else 1 / max(counts[()], 1)
        )

    scores = []
    for row in rows:
        words = split_lowercase_words(row["text"])
        counts = (
            corpus_counts - count_ngrams(row, order)
            if training_rows is None
            else corpus_counts
        )
        doc_ngrams = (
            tuple(words[max(0, i - order + 1) : i + 1]) for i in range(len(words))
        )
        log_score = math.fsum(
            math.log(score_ngram(ngram, counts)) for ngram in doc_ngrams
        )
        scores.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(words),
                "n_unseen": sum(not counts[word,] for word in words),
                "log_score": log_score,
                "perplexity": math.exp(-log_score / len(words)) if words else None,
            }
        )
    return scores


def test_score_matches_hand_computed_example(spark):
    training_df = make_documents_df(spark, make_documents(["a b c", "a b d b"]))
    (row,) = to_records(
        score_documents(
            make_documents_df(spark, make_documents(["A b c b d z"])), training_df
        )
    )
    word_scores = [2 / 7, 2 / 2, 1 / 2, 0.4 * 0.4 * 3 / 7, 0.4 * 1 / 3, 0.4**3 / 7]
    assert row["log_score"] == pytest.approx(math.log(math.prod(word_scores)))
    assert (row["n_words"], row["n_unseen"]) == (6, 1)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_recursive_reference_across_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 200)
    rng = random.Random(order)
    rows = make_documents(
        " ".join(rng.choices("aaaabbcdE", k=rng.randrange(30))) for _ in range(120)
    )
    scores = score_documents(make_documents_df(spark, rows), order=order)
    assert_same_rows(scores.drop("row_hash"), compute_expected_scores(rows, order))


@pytest.mark.parametrize(
    "model", [None, [], EDGE_CASE_ROWS[:8]], ids=["itself", "empty", "other"]
)
def test_scores_match_reference_on_edge_cases(spark, odd_rows, model):
    scores = score_documents(
        make_documents_df(spark, odd_rows),
        None if model is None else make_documents_df(spark, model),
    )
    assert_same_rows(
        scores.drop("row_hash"), compute_expected_scores(odd_rows, 3, model)
    )


@pytest.mark.parametrize("model", [None, EDGE_CASE_ROWS[:8]], ids=["itself", "other"])
def test_scores_are_independent_of_section_size(spark, monkeypatch, model):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 200)
    monkeypatch.setattr(ngrams, "NGRAMS_PER_SECTION", 15_000)
    scores = score_documents(
        make_documents_df(spark, EDGE_CASE_ROWS),
        None if model is None else make_documents_df(spark, model),
    )
    assert_same_rows(
        scores.drop("row_hash"), compute_expected_scores(EDGE_CASE_ROWS, 3, model)
    )

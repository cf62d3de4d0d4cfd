import random
from itertools import combinations

import pytest

from kerbflow.llm import arrays, jaccard
from kerbflow.llm.components import merge_components
from kerbflow.llm.jaccard import cluster_near_duplicates, find_similar_pairs
from kerbflow.llm.shingle_sets import SimilarityConfig
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    make_documents,
    generate_text,
)


def compute_expected_components(
    rows: list[dict], similarity: SimilarityConfig
) -> list[dict]:
    n, shingles = similarity.shingle_words, []
    for words in (split_lowercase_words(row["text"]) for row in rows):
        starts = range(max(len(words) - n + 1, 1) if words else 0)
        shingles.append({tuple(words[i : i + n]) for i in starts})
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    ids = [row["doc_id"] for row in rows]
    roots = [
        min(component, key=lambda i: (ids[i] is None, ids[i] or 0, i))
        for component in components
    ]
    return [
        {
            "doc_id": ids[i],
            "n_shingles": len(shingles[i]),
            "component_id": ids[root],
            "kept": i == root,
        }
        for i, root in enumerate(roots)
    ]


def assert_matches_brute_force(spark, rows, similarity):
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), similarity)
    assert_same_rows(
        clusters_df.drop("row_hash"), compute_expected_components(rows, similarity)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"edit{rng.randrange(5)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 85, 3),
        SimilarityConfig(2, 50, 1),
        SimilarityConfig(1, 100),
    ],
)
def test_clusters_match_brute_force_for_chained_edits(spark, monkeypatch, similarity):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 5000)
    monkeypatch.setattr(jaccard, "TILE_MEMBERS", 4)
    rng = random.Random(similarity.percent)
    texts = [
        generate_text(seed, 20 * seed) + " " + generate_text(0, 30)
        for seed in range(1, 8)
    ]
    while len(texts) < 250:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 5)))
    rng.shuffle(texts)
    assert_matches_brute_force(spark, make_documents(texts[:200]), similarity)


def test_clusters_match_brute_force_for_small_vocabulary(spark):
    rng = random.Random(0)
    texts = (
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(250)
    )
    assert_matches_brute_force(spark, make_documents(texts), SimilarityConfig(1, 70))


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(1)
    word_sets = [set(rng.sample("abcdefghij", rng.randint(0, 7))) for _ in range(150)]
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, make_documents(map(" ".join, word_sets))),
        SimilarityConfig(1, 60),
    )
    expected_pairs = {
        (a, b): len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b])
        for a, b in combinations(range(len(word_sets)), 2)
        if word_sets[a]
        and 100 * len(word_sets[a] & word_sets[b])
        >= 60 * len(word_sets[a] | word_sets[b])
    }
    class_ids = [
        word_sets.index(words) if words else i for i, words in enumerate(word_sets)
    ]
    assert to_sorted_tuples(members_df, "doc_id", "class_id", "n_links") == [
        (i, class_id, sum(i in pair for pair in expected_pairs))
        for i, class_id in enumerate(class_ids)
    ]
    assert sorted(
        (min(a, b), max(a, b), score) for a, b, score in to_sorted_tuples(pairs_df)
    ) == [
        (a, b, score)
        for (a, b), score in expected_pairs.items()
        if (a, b) == (class_ids[a], class_ids[b])
    ]


def test_similarity_threshold_is_inclusive(spark):
    word_ranges = [range(20), range(17), range(100, 120), range(100, 116)]
    rows = make_documents(" ".join(map(str, word_range)) for word_range in word_ranges)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(1, 85)
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_clusters_match_brute_force_for_edge_case_rows(spark, odd_rows):
    assert_matches_brute_force(spark, odd_rows, SimilarityConfig())


def test_large_cluster_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    compare_pairs = jaccard._links_among

    def count_and_compare(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return compare_pairs(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links_among", count_and_compare)
    words = generate_text(0, 200).split()
    near_duplicates = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    boilerplate_texts = [
        generate_text(seed, 40) + " " + generate_text(1, 100) for seed in range(2, 1502)
    ]
    rows = to_records(
        cluster_near_duplicates(
            make_documents_df(
                spark, make_documents(near_duplicates + boilerplate_texts)
            )
        )
    )
    assert all(
        row["component_id"] == row["doc_id"] * (row["doc_id"] >= 1500) for row in rows
    )
    assert sum(pair_counts) < 5 * len(near_duplicates)


def test_long_shuffled_chain_merges_into_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (501, 500)], "a long, b long"
    )
    assert to_sorted_tuples(merge_components(edges_df)) == [
        *((node, 0) for node in range(1, 100)),
        (501, 500),
    ]

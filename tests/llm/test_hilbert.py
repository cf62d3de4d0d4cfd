import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from kerbflow.llm.hilbert import assign_shards, hilbert_index, write_shards
from kerbflow.llm.queries import hilbert_shards
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_documents,
    generate_text,
)


def assert_balanced_contiguous_shards(assignments, rows, num_shards):
    encoded_docs = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert (
        Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in assignments)
        == expected
    )
    counts = [
        sum(row["shard"] == shard for row in assignments) for shard in range(num_shards)
    ]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    positions = sorted(
        (row["shard"], row["slot"], row["curve_index"]) for row in assignments
    )
    assert [p[:2] for p in positions] == [
        (s, n) for s in range(num_shards) for n in range(counts[s])
    ]
    assert all(previous[2] <= current[2] for previous, current in pairwise(positions))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index([col(name) for name in cells_df.columns], bits)
    path = to_sorted_tuples(cells_df.select(index.alias("index"), "*"))
    assert [step[0] for step in path] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_shards_are_balanced_by_row_count(spark, city_data, documents):
    assignments = to_records(hilbert_shards(spark, city_data))
    assert_balanced_contiguous_shards(assignments, documents, 24)
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {("rows", None)}


def test_all_edge_case_rows_are_assigned_to_shards(spark, odd_rows):
    assert_balanced_contiguous_shards(
        to_records(assign_shards(make_documents_df(spark, odd_rows), 20)), odd_rows, 20
    )


def test_hot_cell_is_split_into_shards_balanced_by_bytes(spark):
    rows = make_documents(generate_text(seed, 5 + seed % 40) for seed in range(300))
    assignments = to_records(
        assign_shards(
            make_documents_df(spark, rows), 6, ["source", "lang"], balance="bytes"
        )
    )
    shard_sizes = [
        sum(row["size"] for row in assignments if row["shard"] == shard)
        for shard in range(6)
    ]
    max_row_size = max(row["size"] for row in assignments)
    assert all(abs(size - sum(shard_sizes) / 6) <= max_row_size for size in shard_sizes)


def test_written_shards_allow_data_skipping_on_each_dimension(spark, folder):
    values = product(range(8), "abcdefgh", "stuvwxyz")
    rows = [
        make_document(i, "x" * n, lang, source)
        for i, (n, lang, source) in enumerate(values)
    ]
    docs_df = make_documents_df(spark, rows)
    write_shards(docs_df, assign_shards(docs_df, 64), folder)
    written_df = spark.read.parquet(folder)
    metadata_by_shard = defaultdict(list)
    assert len(written_df.inputFiles()) == 64
    for row in to_records(written_df):
        assert row["text"] == rows[row["doc_id"]]["text"]
        metadata_by_shard[row["shard"]].append(row["metadata"])
    for dimension, filter_value in {"n_chars": 3, "lang": "f", "source": "s"}.items():
        shard_values = [
            sorted(metadata[dimension] for metadata in shard)
            for shard in metadata_by_shard.values()
        ]
        assert (
            sum(ordered[0] <= filter_value <= ordered[-1] for ordered in shard_values)
            == 16
        )

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from kerbflow.llm import ngrams
from kerbflow.llm.tables import materialize
from tests.comparing import to_records

HOT_HASH = 7


def make_skewed_block_hashes() -> dict[int, list[int]]:
    """Generate blocks sharing a hot hash, plus one with the int64 limits and one empty block."""
    rng = random.Random(0)
    hash_pool = [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    blocks = {
        block_id: [HOT_HASH, *rng.choices(hash_pool, k=20)] for block_id in range(200)
    }
    return blocks | {200: [-(2**63), 2**63 - 1, 2**63 - 1], 201: []}


def collect_block_counts(
    spark, block_hashes: dict[int, list[int]]
) -> dict[int, list[int]]:
    table = pa.table(
        {"block": list(block_hashes), "hashes": list(block_hashes.values())}
    )
    blocks_df = materialize(spark.createDataFrame(table).repartition(3))
    num_ngrams = sum(map(len, block_hashes.values()))
    counts = ngrams.count_ngrams(
        blocks_df, lambda block: block["hashes"].to_numpy(), num_ngrams
    )

    def build_counts_table(block, block_counts):
        counts_array = pa.array(block_counts, pa.list_(pa.int64()))
        return pa.table({"block": np.array([block["block"]]), "counts": counts_array})

    joined_df = ngrams.join_counts(
        blocks_df, [counts], build_counts_table, "block long, counts array<long>"
    )
    return {row["block"]: list(row["counts"]) for row in to_records(joined_df)}


@pytest.fixture
def little_memory(monkeypatch):
    """Raise MemoryError when a hash partition receives more than 50 input rows."""
    count_table = ngrams._count_table

    def count_with_row_limit(partition):
        if len(partition) > 50:
            raise MemoryError("too many senders")
        return count_table(partition)

    monkeypatch.setattr(ngrams, "_count_table", count_with_row_limit)


def test_sections_split_hot_hash_to_avoid_out_of_memory(
    spark, monkeypatch, little_memory
):
    block_hashes = make_skewed_block_hashes()
    with pytest.raises(PythonException, match="too many senders"):
        collect_block_counts(spark, block_hashes)

    monkeypatch.setattr(ngrams, "NGRAMS_PER_SECTION", 400)
    monkeypatch.setattr(ngrams, "NGRAMS_PER_PART", 30)
    totals = Counter(value for hashes in block_hashes.values() for value in hashes)
    expected = {
        block: [totals[v] for v in sorted(set(hashes))]
        for block, hashes in block_hashes.items()
    }
    assert collect_block_counts(spark, block_hashes) == expected

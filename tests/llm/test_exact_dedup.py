import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, sha2, unhex

from kerbflow.llm.exact_dedup import deduplicate, deduplicate_batch
from kerbflow.llm.fuse_filter import FuseFilter
from kerbflow.llm.snapshots import Snapshot
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import make_document, make_documents_df, make_documents


def compute_expected_duplicates(rows: list[dict]) -> list[dict]:
    ids_by_digest = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        normalized_text = re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")
        ids_by_digest[hashlib.sha256(normalized_text.encode()).hexdigest()].append(
            row["doc_id"]
        )
    return [
        {
            "doc_id": doc_id,
            "keep_id": ids[0],
            "group_size": len(ids),
            "kept": not rank,
            "text_sha256": digest,
        }
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 5000, 500_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(2**63, size=size + 50_000), [size]
    )
    fuse_filter = FuseFilter.of(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert size < 500_000 or 8 * fuse_filter.fingerprints.nbytes < 9.3 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_deduplicates_edge_case_rows_regardless_of_batch_count(
    spark, odd_rows, folder, batches
):
    result_df = deduplicate(make_documents_df(spark, odd_rows), folder, batches)
    assert_same_rows(result_df.drop("row_hash"), compute_expected_duplicates(odd_rows))


def test_filter_false_positives_do_not_drop_documents(spark, folder):
    rows = make_documents(
        f"text {n % 2900}" if n % 3 else "a hot text" for n in range(6000)
    )
    assert_same_rows(
        deduplicate(make_documents_df(spark, rows), folder).drop("row_hash"),
        compute_expected_duplicates(rows),
    )


def test_deduplicates_new_batch_against_reopened_snapshot(spark, folder):
    deduplicate_batch(
        make_documents_df(spark, [make_document(9, "old  text")]), [], f"{folder}/first"
    )
    batch_df = make_documents_df(
        spark, make_documents(["old\ntext", "new", "new", " old text"])
    )
    result_df, _ = deduplicate_batch(
        batch_df, [Snapshot(spark, f"{folder}/first")], f"{folder}/second"
    )
    expected = [(0, 9, False), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert to_sorted_tuples(result_df, "doc_id", "keep_id", "kept") == expected
    snapshot_df = spark.read.parquet(f"{folder}/second/texts")
    assert to_sorted_tuples(snapshot_df, "keep_id", "text") == [
        (1, "new"),
        (3, " old text"),
    ]
    with pytest.raises(FileExistsError):
        deduplicate_batch(batch_df, [], f"{folder}/first")


def test_snapshot_prefilters_by_digest_and_confirms_by_exact_text(
    spark, folder, with_settings
):
    def make_texts_df(num_rows, text_expr):
        digest = unhex(sha2(col("id").cast("string"), 256)).alias("digest")
        return spark.range(num_rows).select(
            digest, col("id").alias("keep_id"), expr(text_expr)
        )

    snapshot = Snapshot.write(make_texts_df(500, "'held' AS text"), 500, folder)
    # Inflate the row count so the batch gets more partitions than the snapshot has buckets.
    candidates_df = snapshot.screen(make_texts_df(5000, "'' AS text"), count=30_000_000)
    assert (
        candidates_df.count() < 540
        and candidates_df.join(make_texts_df(500, "''"), "digest").count() == 500
    )

    # Simulate hash collisions: every digest is in the snapshot, but only the first text matches.
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        confirmed_df = snapshot.confirm(
            make_texts_df(3, "if(id = 0, 'held', 'Held') AS text")
        )
        assert (
            confirmed_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )
        assert to_sorted_tuples(confirmed_df, "keep_id") == [(0,)]
    assert not spark.catalog.listTables()

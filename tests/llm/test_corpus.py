from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, expr, lit

from kerbflow.llm import arrays
from kerbflow.llm.corpus import sample_texts, replicate_rows, select_texts
from kerbflow.llm.tables import materialize, with_running_sums
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_documents,
    generate_text,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_materialize_leaves_no_active_stages_after_shuffle_cleanup(spark):
    slow_df = (
        spark.range(4)
        .repartition(2)
        .filter("reflect('java.lang.Thread', 'sleep', 1000L) != ''")
    )
    materialize(slow_df.join(spark.range(4).filter("id < 0").hint("merge"), "id"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert not spark.sparkContext.statusTracker().getActiveStageIds()


def test_running_sums_continue_across_partitions_within_group(spark, with_settings):
    df = spark.range(300).withColumn("group", expr("if(id % 10 < 8, 1, id % 3)"))
    with with_settings(NO_COALESCE_CONF):
        sums_df = with_running_sums(df, ["id"], {"before": col("id")}, within=["group"])
        totals = Counter()
        for row_id, group, prefix_sum in to_sorted_tuples(sums_df):
            assert prefix_sum == totals[group]
            totals[group] += row_id
    assert totals.total() == sum(range(300))


def test_replicate_rows_applies_copy_counts_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [make_document(i, "text") for i in (None, 0, 1, 3, 3)]
    )
    replicated_df = replicate_rows(
        docs_df, select_texts(docs_df), coalesce("doc_id", lit(2))
    )
    assert replicated_df.columns == docs_df.columns
    assert Counter(row[0] for row in replicated_df.collect()) == {None: 2, 1: 1, 3: 6}


def test_replicate_rows_distributes_copies_across_identical_rows(spark):
    docs_df = make_documents_df(
        spark, [make_document(1, "same")] * 3 + [make_document(1, "other")]
    )
    decisions_df = select_texts(docs_df).withColumn(
        "turn", expr("row_number() OVER (PARTITION BY text ORDER BY text)")
    )
    replicated_df = replicate_rows(docs_df, decisions_df, col("turn") <= 2)
    assert Counter(row[1] for row in replicated_df.collect()) == {"same": 2, "other": 1}


def test_sample_returns_whole_texts_within_limits_regardless_of_partitioning(spark):
    rows = make_documents(
        [generate_text(seed, 20) for seed in range(50)] + [generate_text(0, 5000)]
    )
    samples = []
    for num_partitions in (1, 5):
        docs_df = make_documents_df(spark, rows, num_partitions)
        samples.append(
            to_records(
                sample_texts(
                    docs_df, select_texts(docs_df).select("doc_id"), 40, 2000, 7
                )
            )
        )
    assert samples[0] == samples[1]
    assert 1800 < sum(len(row["text"]) for row in samples[0]) <= 2000
    assert all(row["text"] == rows[row["doc_id"]]["text"] for row in samples[0])


def test_batch_slicing_splits_by_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = ["", "abcd", "efgh", "ijkl", "m" * 50, "", "n"]
    slices = arrays.slice_text_batches([pa.record_batch({"text": texts})])
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:4],
        texts[4:5],
        texts[5:],
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varints_round_trip_with_reordered_rows(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = arrays.lengths_to_offsets(list(map(len, rows)))
    encoded_reversed = arrays.encode_varints(values, offsets)[::-1]
    assert arrays.decode_varints(encoded_reversed).tolist() == sum(rows[::-1], [])

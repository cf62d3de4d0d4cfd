from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import to_records
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_documents,
    generate_text,
)


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path, ids_of):
    clean = [generate_text(seed, 100 + seed) for seed in range(40)]
    low_quality = [
        None,
        "too short",
        generate_text(50, 100).replace(" ", "### "),
        "again and " * 50,
    ]
    duplicates = [
        clean[0],
        clean[1].replace(" ", "  "),
        clean[2] + " and more",
        "Intro " + clean[3],
    ]
    table = pa.Table.from_pylist(
        make_documents(clean + low_quality + duplicates), DOCUMENT_SCHEMA
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    copy_counts = Counter()
    for sequence in to_records(corpus_pipeline.run(spark, str(tmp_path))):
        token_ids = np.frombuffer(sequence["ids"], "<u2")
        assert len(token_ids) == 2048
        pieces = np.split(token_ids, np.cumsum(sequence["lengths"]))
        for doc_id, piece in zip(sequence["doc_ids"], pieces):
            assert piece.tolist() == [*ids_of(clean[doc_id]), 1]
            copy_counts[doc_id] += 1
    assert sorted(copy_counts) == list(range(40)) and set(copy_counts.values()) == {
        1,
        2,
    }
    assert sum(100 + doc_id for doc_id in copy_counts.elements()) == 1.5 * sum(
        range(100, 140)
    )


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality_rules", 8),
        ("exact_dedup", 10),
        ("near_dedup", 11),
        ("source_mixing", None),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_rows, name, rows_left
):
    docs_df = make_documents_df(spark, odd_rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    input_rows = Counter(map(tuple, docs_df.collect()))
    output_rows = Counter(map(tuple, result_df.collect()))
    assert result_df.dtypes == docs_df.dtypes and bool(output_rows) == bool(input_rows)
    assert output_rows <= (input_rows if rows_left else input_rows + input_rows)
    assert not (odd_rows and rows_left) or output_rows.total() == rows_left

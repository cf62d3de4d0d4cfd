import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kerbflow.llm import arrays, tokenizing
from kerbflow.llm.queries import stored_token_ids, token_counts
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.token_store import read_tokens, write_tokens
from kerbflow.llm.tokenizing import BytePairEncoder, resolve_tokenizer_path
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpora import make_documents_df, make_documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.<|>_aZ1é語😀\x00\x7f",
    "  ",
    "'s",
    "'ll",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "in", "<|endoftext|>"]), max_size=25
).map("".join)


@settings(max_examples=1000, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(EDGE_CASE_TEXTS | st.text(), max_size=6))
@example(texts=["\n\n", "0", "a\n <|endoftext|>", "", " "])
def test_token_ids_match_reference_tokenizer(encoder, ids_of, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets)[1:-1]
    ] == [[*ids_of(text), 2] for text in texts]


def test_full_cache_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100)
    for text in (generate_text(seed, 100) for seed in range(4)):
        assert encoder.encode(pa.array([text]), end_id=2)[0].tolist() == [
            *ids_of(text),
            2,
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


def compute_expected_token_counts(rows, tokenize) -> list[dict]:
    texts = ((row["doc_id"], row["text"] or "") for row in rows)
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(tokenize(text)),
        }
        for doc_id, text in texts
    ]


def test_token_counts_match_reference_tokenizer(spark, city_data, documents, ids_of):
    expected = [
        row | {"over_limit": row["n_tokens"] > 1024}
        for row in compute_expected_token_counts(documents, ids_of)
    ]
    assert_same_rows(token_counts(spark, city_data), expected)


@pytest.mark.parametrize("max_common", [0, 100, 2**19])
def test_token_counts_are_independent_of_broadcast_size(
    spark, encoder, ids_of, odd_rows, max_common
):
    counts_df = count_tokens(make_documents_df(spark, odd_rows), encoder, max_common)
    assert_same_rows(
        counts_df.drop("row_hash"), compute_expected_token_counts(odd_rows, ids_of)
    )


def test_token_ids_round_trip_across_multiple_files(
    spark, city_data, documents, ids_of, with_settings
):
    expected, start = [], 0
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        token_ids = np.array([*ids_of(row["text"]), 2], "<u4")
        summary = {"n_tokens": len(token_ids), "ids_crc32": zlib.crc32(token_ids)}
        expected.append({"doc_id": row["doc_id"], "start": start, **summary})
        start += len(token_ids)
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(stored_token_ids(spark, city_data), expected)


def test_edge_case_rows_round_trip_through_token_store(
    spark, encoder, ids_of, odd_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 300)
    store_dir = str(tmp_path / "störe 100%")
    write_tokens(make_documents_df(spark, odd_rows), store_dir, encoder, end_id=70_000)
    stored_rows = to_records(read_tokens(spark, store_dir).orderBy("start"))
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(r["n_tokens"] for r in stored_rows),
    ][:-1]
    sorted_doc_ids = sorted(
        (row["doc_id"] for row in odd_rows), key=lambda i: (i is not None, i or 0)
    )
    assert [row["doc_id"] for row in stored_rows] == sorted_doc_ids
    expected = [
        (r["doc_id"], np.array([*ids_of(r["text"]), 70_000], "<u4")) for r in odd_rows
    ]
    assert_same_rows(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in stored_rows],
        [
            {"doc_id": doc_id, "ids": token_ids.tobytes()}
            for doc_id, token_ids in expected
        ],
    )


def test_short_document_is_stored_as_one_dictionary_compressed_frame(
    spark, encoder, ids_of, documents, folder
):
    rows = make_documents(row["text"] for row in documents if len(row["text"]) < 1500)
    write_tokens(make_documents_df(spark, rows), folder, encoder, end_id=2)
    (dict_path,) = Path(folder).glob("dictionary-*")
    assert dict_path.name.endswith(hashlib.sha256(dict_path.read_bytes()).hexdigest())
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dict_path.read_bytes())
    )
    index = to_records(spark.read.parquet(f"{folder}/index"))
    bytes_without_dict = 0
    for entry in index:
        token_bytes = np.array(
            [*ids_of(rows[entry["doc_id"]]["text"]), 2], "<u2"
        ).tobytes()
        with open(Path(folder, "frames", entry["file"]), "rb") as file:
            file.seek(entry["offset"])
            assert decompressor.decompress(file.read(entry["length"])) == token_bytes
        bytes_without_dict += len(zstandard.compress(token_bytes))
    assert sum(entry["length"] for entry in index) < 0.9 * bytes_without_dict

    filtered_rows = to_records(
        read_tokens(spark, folder, "doc_id IN (3, 4, 90)").orderBy("doc_id")
    )
    assert [row["n_tokens"] - 1 for row in filtered_rows] == [
        len(ids_of(rows[doc_id]["text"])) for doc_id in (3, 4, 90)
    ]
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, rows), folder, encoder, end_id=2)
    # Simulate a corrupted dictionary file.
    dict_path.write_bytes(b"damaged")
    with pytest.raises(PythonException, match="does not match its hash"):
        read_tokens(spark, folder).collect()

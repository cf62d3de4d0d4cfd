"""On-disk token store that compresses each document separately with a shared zstandard dictionary.

Short documents compress poorly on their own, and compressing many as one stream prevents random
access. With a trained dictionary, any document can be fetched with one small range read.

    dictionary-SHA256   the dictionary, named by its hash; usable with `zstd -D`
    frames/*.zst        one zstandard frame of little-endian token ids per document, in doc_id order
    index/              Parquet: each document's file, offset, length and token count
    files/              Parquet: each file's token offset, id width and dictionary hash; written last
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from kerbflow.llm.arrays import lengths_to_offsets, slice_text_batches
from kerbflow.llm.corpus import ROW_KEY_COLUMNS, sample_texts, select_texts
from kerbflow.llm.tokenizing import BytePairEncoder
from kerbflow.workspace import SharedPath

_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, file_start long, n_tokens long"
)
_FILES_SCHEMA = "file string, first_token long, id_bytes int, dictionary_sha256 string"
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard settings: dictionary size, training sample limits and compression level."""

    dictionary_bytes: int = 2**16
    sample_rows: int = 2000
    sample_bytes: int = 8 * 2**20
    level: int = 3
    seed: int = 0


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: BytePairEncoder,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new ``folder``.

    Executors write frames through pyarrow, so the folder must be on a shared disk, HDFS, S3 or GCS.
    Each task attempt writes its own file, and the index references only the successful attempt.

    A null or empty text is stored as just ``end_id``. Null document ids sort first, and duplicate
    rows are all written. An empty input produces an empty store.
    """
    spark = docs.sparkSession
    if SharedPath(spark, folder).children():
        raise FileExistsError(f"{folder} is not empty")
    SharedPath(spark, folder).make_folder("frames")
    uri = _arrow_uri(spark, folder)
    id_type = encoder.id_type(end_id)

    def encode_batch(
        batch: pa.RecordBatch, local_encoder: BytePairEncoder
    ) -> list[bytes]:
        ids, offsets = local_encoder.encode(batch["text"], end_id)
        ids = ids.astype(id_type)
        return [ids[start:end].tobytes() for start, end in pairwise(offsets)]

    sample_limits = compression.sample_rows, compression.sample_bytes
    sample = sample_texts(
        docs, select_texts(docs).select("doc_id"), *sample_limits, compression.seed
    )
    encoded_samples = (
        encode_batch(batch, encoder)
        for batch in slice_text_batches(sample.to_batches())
    )
    dictionary = _train_dictionary(
        list(chain.from_iterable(encoded_samples)), compression
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    with _open_output(uri, f"dictionary-{digest}") as file:
        file.write(dictionary)
    encoder_bc = encoder.broadcast(spark)

    def write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        encoded_batches = (
            (batch["doc_id"], encode_batch(batch, encoder_bc.value)) for batch in slices
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression.level, zstd_dict, write_checksum=True
        )
        if first_batch := next(encoded_batches, None):
            yield from _write_file(
                uri, chain([first_batch], encoded_batches), compressor, id_type.itemsize
            )

    sorted_texts = (
        select_texts(docs)
        .repartitionByRange(*ROW_KEY_COLUMNS)
        .sortWithinPartitions(*ROW_KEY_COLUMNS)
    )
    sorted_texts.mapInArrow(write_frames, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    # File names sort in doc_id order, and this unpartitioned window sees only one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("file")
        .sum("n_tokens")
    )
    file_totals.select(
        "file",
        zeroifnull(F.sum("sum(n_tokens)").over(preceding_files)).alias("first_token"),
        lit(id_type.itemsize).alias("id_bytes"),
        lit(digest).alias("dictionary_sha256"),
    ).write.parquet(f"{folder}/files")


def read_tokens(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the stored documents whose ``doc_id``, ``start`` and ``n_tokens`` satisfy ``where``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
    integers. Only the frames of matching documents are read. The read fails on a dictionary hash
    mismatch or a frame checksum mismatch.
    """
    uri = _arrow_uri(spark, folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    index = index.join(
        spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files"), "file"
    )
    filtered_index = index.withColumn(
        "start", col("first_token") + col("file_start")
    ).filter(where)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (name, digest), file_entries in groupby(entries, _file_key):
            decompressor = _load_decompressor(uri, digest)
            with _open_input(uri, f"frames/{name}") as file:
                for _, chunk in groupby(
                    file_entries, lambda entry: entry["start"] // _TOKENS_PER_READ
                ):
                    yield _read_frames(file, list(chunk), decompressor)

    # The index is far smaller than the data it references, so Spark would use too few partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_index = filtered_index.repartition(
        n_partitions, expr(f"start DIV {_TOKENS_PER_READ}")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return partitioned_index.sortWithinPartitions("start").mapInArrow(
        read_partition, schema
    )


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    size = compression.dictionary_bytes
    level = compression.level
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the samples as a raw content dictionary.
        return b"".join(samples)[:size]


def _write_file(
    uri: str, encoded_batches, compressor, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write this task's documents as compressed frames and yield their index entries."""
    name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.zst"
    byte_offsets = token_offsets = [0]
    with _open_output(uri, f"frames/{name}") as file:
        for doc_ids, payloads in encoded_batches:
            frames = [compressor.compress(payload) for payload in payloads]
            file.write(b"".join(frames))
            byte_offsets = byte_offsets[-1] + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = token_offsets[-1] + lengths_to_offsets(
                [len(payload) // id_bytes for payload in payloads]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": pa.repeat(name, len(frames)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "file_start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    file: pa.NativeFile, entries: list[dict], decompressor
) -> pa.RecordBatch:
    """Decompress one file's ``entries``, coalescing contiguous frames into a single range read."""
    starts = np.array([entry["offset"] for entry in entries])
    ends = starts + [entry["length"] for entry in entries]
    id_type = f"<u{entries[0]['id_bytes']}"
    token_arrays = []
    for lo, hi in pairwise(
        [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(entries)]
    ):
        base_offset = starts[lo]
        data = file.read_at(ends[hi - 1] - base_offset, base_offset)
        for start, end in zip(starts[lo:hi] - base_offset, ends[lo:hi] - base_offset):
            token_arrays.append(
                np.frombuffer(decompressor.decompress(data[start:end]), id_type)
            )
    return pa.record_batch(
        {
            "doc_id": pa.array([entry["doc_id"] for entry in entries], pa.int64()),
            "start": [entry["start"] for entry in entries],
            "n_tokens": [len(ids) for ids in token_arrays],
            "ids": [ids.astype("<u4").tobytes() for ids in token_arrays],
        }
    )


def _file_key(entry: dict) -> tuple[str, str]:
    return entry["file"], entry["dictionary_sha256"]


def _load_decompressor(uri: str, digest: str) -> zstandard.ZstdDecompressor:
    with _open_input(uri, f"dictionary-{digest}") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary in {uri} does not match its hash")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", SharedPath(spark, folder).uri())


def _open_output(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_output_stream(f"{path}/{name}", compression=None)


def _open_input(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{path}/{name}")

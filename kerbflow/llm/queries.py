"""Queries that run each corpus operator on the full ``documents`` table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from kerbflow.llm.backoff import score_documents
from kerbflow.llm.byte_network import fit_network, score_quality
from kerbflow.llm.corpus import read_documents, read_labels
from kerbflow.llm.exact_dedup import deduplicate
from kerbflow.llm.hilbert import assign_shards
from kerbflow.llm.jaccard import cluster_near_duplicates
from kerbflow.llm.mixing import mix_sources
from kerbflow.llm.packing import PackingConfig, split_into_pieces, assign_to_sequences
from kerbflow.llm.quality_rules import evaluate_quality_rules
from kerbflow.llm.shingle_sets import SimilarityConfig
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.token_store import read_tokens, write_tokens
from kerbflow.llm.tokenizing import BytePairEncoder, resolve_tokenizer_path
from kerbflow.workspace import new_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
MIXTURE_CONFIG = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}
PACKING_CONFIG = PackingConfig(window=2048, end_id=1)


def default_encoder() -> BytePairEncoder:
    return BytePairEncoder(resolve_tokenizer_path(TOKENIZER_FILENAME))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 24 equal-count shards, clustered by source, language and length."""
    shards = assign_shards(read_documents(spark, data_dir), shards=24, balance="rows")
    shards = shards.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte-level network with a 25% holdout, then score every document."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).select(
        "doc_id", col("quality").alias("label")
    )
    return score_quality(docs, fit_network(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sources by weight to 1.5x the corpus size, with at most two epochs per source."""
    mixed = mix_sources(read_documents(spark, data_dir), **MIXTURE_CONFIG)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, repetitive, or outliers for their language and source."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality_rules(read_documents(spark, data_dir))
    return results.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, percent=85)
    components = cluster_near_duplicates(read_documents(spark, data_dir), similarity)
    return components.select("doc_id", "n_shingles", "component_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as compressed frames, then read each document back."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), folder, default_encoder(), end_id=2)
    documents = read_tokens(spark, folder)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's sequence and offset."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), default_encoder(), PACKING_CONFIG
    )
    packed = assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), PACKING_CONFIG
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and mark the first of each as kept."""
    results = deduplicate(
        read_documents(spark, data_dir), new_folder(spark, "snapshots")
    )
    return results.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_documents(read_documents(spark, data_dir)).drop("row_hash")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents with more than 1024."""
    counts = count_tokens(read_documents(spark, data_dir), default_encoder())
    return counts.drop("row_hash").withColumn("over_limit", col("n_tokens") > 1024)

"""Five-stage pipeline that converts a document table into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are written to shared storage and
read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.llm.corpus import read_documents, replicate_rows
from kerbflow.llm.exact_dedup import deduplicate
from kerbflow.llm.jaccard import cluster_near_duplicates
from kerbflow.llm.mixing import mix_sources
from kerbflow.llm.packing import pack_sequences
from kerbflow.llm.quality_rules import evaluate_quality_rules
from kerbflow.llm.queries import MIXTURE_CONFIG, PACKING_CONFIG, default_encoder
from kerbflow.llm.shingle_sets import SimilarityConfig
from kerbflow.workspace import new_folder, scratch_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by the quality rules. Drops null and empty texts but keeps duplicate rows."""
    return replicate_rows(docs, evaluate_quality_rules(docs), col("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id (nulls last). Null text is treated as empty."""
    with scratch_folder(spark, "snapshots") as folder:
        return replicate_rows(docs, deduplicate(docs, folder), col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster.

    Rows without words never match another row and are all kept.
    """
    clusters = cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )
    return replicate_rows(docs, clusters, col("kept"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to meet the per-source targets.

    Each row appears at most twice and keeps its id. Null is treated as a separate source.
    """
    return replicate_rows(docs, mix_sources(docs, **MIXTURE_CONFIG), col("copies"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2048 token ids, one row per sequence.

    Duplicate rows are all packed. Null text produces only the end-of-text token.
    """
    return pack_sequences(docs, default_encoder(), PACKING_CONFIG)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_by_source),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the sequences.

    Every stage except the last preserves its input columns. Empty input produces empty output.
    """
    folder = new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

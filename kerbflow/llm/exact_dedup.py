"""Incremental exact deduplication of a corpus that grows in batches.

Each batch is grouped by the SHA-256 of its texts. Distinct digests are checked against the filters
of earlier snapshots, and only candidate matches are compared with the stored texts. New texts are
written to the next immutable snapshot.
"""

import functools
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from kerbflow.llm.corpus import ROW_KEY_COLUMNS, row_key, select_texts
from kerbflow.llm.snapshots import Snapshot
from kerbflow.llm.tables import materialize
from kerbflow.workspace import SharedPath

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def deduplicate(docs: DataFrame, output_dir: str, num_batches: int = 2) -> DataFrame:
    """Deduplicate ``docs`` in batches of ascending ids, writing snapshots to ``output_dir``.

    Regardless of ``num_batches``, the result matches a single ``deduplicate_batch`` call on all
    rows, plus a ``group_size`` column counting the rows with the same text.
    """
    texts = _normalise_and_hash(docs)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        texts.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    doc_id = col("doc_id")
    snapshots = []
    results = []
    for low, high in pairwise([None, *sorted(set(boundaries or ())), None]):
        batch = texts if low is None else texts.filter((doc_id > low) | doc_id.isNull())
        batch = batch if high is None else batch.filter(doc_id <= high)
        result, snapshot = _deduplicate(
            batch, snapshots, f"{output_dir}/snapshot-{len(snapshots)}"
        )
        results.append(result)
        snapshots.append(snapshot)
    df = functools.reduce(DataFrame.unionByName, results)
    group_sizes = df.groupBy("text_sha256").agg(count("*").alias("group_size"))
    df = df.join(
        materialize(group_sizes.filter("group_size > 1")), "text_sha256", "left"
    )
    return df.fillna(1, ["group_size"])


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot], output_dir: str
) -> tuple[DataFrame, Snapshot]:
    """Return per-row deduplication results and a snapshot of new texts in a new ``output_dir``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Each result has the ``text_sha256`` of the normalised text and the ``keep_id`` of the
    canonical row: the one in a snapshot, or else the batch row with the lowest id, nulls last.
    Exactly one row per new text is marked ``kept``, even among identical rows. An empty batch
    produces an empty snapshot.
    """
    return _deduplicate(_normalise_and_hash(batch), snapshots, output_dir)


def _normalise_and_hash(docs: DataFrame) -> DataFrame:
    df = select_texts(docs).withColumn(
        "text", regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return df.withColumn("digest", unhex(sha2("text", 256)))


def _deduplicate(
    texts: DataFrame, snapshots: Sequence[Snapshot], output_dir: str
) -> tuple[DataFrame, Snapshot]:
    if SharedPath(texts.sparkSession, output_dir).children():
        raise FileExistsError(
            f"{output_dir} is not empty, and a snapshot is never changed"
        )
    row_digests = materialize(
        texts.select(
            *ROW_KEY_COLUMNS, "digest", monotonically_increasing_id().alias("row")
        )
    )
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), *ROW_KEY_COLUMNS, "row")
    ).alias("first")
    new_digests = materialize(
        row_digests.groupBy("digest").agg(first_row).select("digest", "first.*")
    )

    snapshot_matches = []
    for snapshot in snapshots:
        candidates = new_digests.join(
            materialize(snapshot.screen(new_digests, new_digests.count())), "digest"
        )
        snapshot_matches.append(
            materialize(snapshot.confirm(_lookup_texts(candidates, texts)))
        )
        new_digests = materialize(
            new_digests.join(snapshot_matches[-1], "digest", "left_anti")
        )
    new_texts = _lookup_texts(new_digests, texts).select(
        "digest", col("doc_id").alias("keep_id"), "text"
    )
    new_snapshot = Snapshot.write(new_texts, new_digests.count(), output_dir)

    canonical = new_digests.select(
        "digest", col("doc_id").alias("keep_id"), col("row").alias("kept_row")
    )
    for matches in snapshot_matches:
        canonical = canonical.unionByName(matches, allowMissingColumns=True)
    results = row_digests.join(canonical, "digest").select(
        *ROW_KEY_COLUMNS,
        "keep_id",
        col("row").eqNullSafe(col("kept_row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    return materialize(results), new_snapshot


def _lookup_texts(keys: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.withColumn("row_key", row_key()).join(
        keys.select(row_key()), "row_key", "semi"
    )

"""Pack tokenized documents into training sequences with little padding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from kerbflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    positions,
    slice_text_batches,
)
from kerbflow.llm.corpus import ROW_KEY_COLUMNS, select_texts
from kerbflow.llm.packing_plan import plan_sequences
from kerbflow.llm.tables import materialize, with_ranks
from kerbflow.llm.tokenizing import BytePairEncoder

_PIECE_SCHEMA = (
    "doc_id long, row_hash long, start long, length long, doc_tokens long, ids binary"
)
_RUN_COLUMNS = ("steps", "first_rank", "end_rank", "first_sequence", "per_sequence")


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` ending each document.

    The planner rounds lengths up into ``steps`` equal-width buckets, wasting half a bucket per
    piece on average, and considers combinations of up to ``depth`` lengths.
    """

    window: int = 2048
    end_id: int = 1
    steps: int = 256
    depth: int = 3

    def __post_init__(self):
        if min(self.window, self.steps, self.depth) < 1 or self.window % self.steps:
            raise ValueError(
                "needs a depth, and a window that is a multiple of its steps"
            )


def pack_sequences(
    docs: DataFrame,
    encoder: BytePairEncoder,
    config: PackingConfig = PackingConfig(),
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence, with the ``doc_ids``, ``starts`` and ``lengths`` of its pieces.

    ``ids`` holds ``n_tokens`` token ids, right-padded to the window with ``pad_id``, as
    little-endian integers of the encoder's ``id_type``. See ``split_into_pieces`` for how nulls,
    empty texts and duplicates are handled. Planning sorts only lengths; token ids are joined to
    the sequence assignments afterwards.
    """
    id_type = encoder.id_type(config.end_id, pad_id)
    pieces = materialize(split_into_pieces(docs, encoder, config, id_type))
    join_key = struct(*ROW_KEY_COLUMNS, "start")
    assignments = assign_to_sequences(pieces.drop("ids"), config).withColumn(
        "piece", join_key
    )
    piece_tokens = pieces.select(join_key.alias("piece"), "ids").dropDuplicates(
        ["piece"]
    )

    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = assignments.join(piece_tokens, "piece").groupBy("sequence_id")
    sequences = sequences.agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, id_type).tobytes())
    return sequences.select(
        "sequence_id",
        *(
            col("pieces")[name].alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ),
        "n_tokens",
        rpad(ids, config.window * id_type.itemsize, padding).alias("ids"),
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: BytePairEncoder,
    config: PackingConfig,
    id_type: np.dtype | str = "<u4",
) -> DataFrame:
    """Tokenize each document and split it into full-window pieces plus a remainder.

    Documents that fit in one window are not split. Each piece has its ``start`` offset in the
    document, its ``length``, the document's token count (``doc_tokens``) and its token ``ids``.
    Null or empty texts encode to just ``end_id``. Rows with null ids and duplicate rows each
    produce their own pieces.
    """
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, doc_offsets = broadcast_encoder.value.encode(
                batch["text"], config.end_id
            )
            piece_offsets = lengths_to_offsets(
                -(-np.diff(doc_offsets) // config.window)
            )
            row_indices, starts = (
                segment_ids(piece_offsets),
                positions(piece_offsets) * config.window,
            )
            split_offsets = np.append(doc_offsets[row_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in ROW_KEY_COLUMNS},
                    "start": starts,
                    "length": np.diff(split_offsets),
                    "doc_tokens": np.diff(doc_offsets)[row_indices],
                    "ids": to_binary_array(ids.astype(id_type), split_offsets),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def assign_to_sequences(pieces: DataFrame, config: PackingConfig) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    Only the length histogram is collected to the driver. The plan assigns each pattern a contiguous
    rank range for each of its lengths. Pieces are ranked by document, so the result is independent
    of partitioning. Empty input produces no sequences.
    """
    bucket_width = config.window // config.steps
    bucketed = materialize(
        pieces.withColumn(
            "steps", expr(f"(length + {bucket_width - 1}) DIV {bucket_width}")
        )
    )
    histogram = np.zeros(config.steps + 1, np.int64)
    for steps, count in bucketed.groupBy("steps").count().collect():
        histogram[steps] = count
    # The plan is small enough to broadcast: at most a few patterns per length bucket.
    plan = broadcast(
        pieces.sparkSession.createDataFrame(_build_plan_table(histogram, config.depth))
    )

    ranked = with_ranks(bucketed, [*ROW_KEY_COLUMNS, "start"], within=["steps"])
    assigned = ranked.join(plan, "steps").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    window_spec = Window.partitionBy("sequence_id").orderBy(desc("steps"), "rank")
    offset = (F.sum("length").over(window_spec) - col("length")).alias("offset")
    return assigned.withColumn("sequence_id", sequence_id).select(
        *pieces.columns, "sequence_id", offset
    )


def _build_plan_table(histogram: np.ndarray, depth: int) -> pa.Table:
    plan_rows = []
    next_rank = np.zeros_like(histogram)
    first_sequence = 0
    for pattern, repeats in plan_sequences(histogram, depth):
        for steps, per_sequence in pattern.items():
            first_rank = next_rank[steps]
            next_rank[steps] += repeats * per_sequence
            plan_rows.append(
                (steps, first_rank, next_rank[steps], first_sequence, per_sequence)
            )
        first_sequence += repeats
    return pa.table(
        list(np.array(plan_rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        list(_RUN_COLUMNS),
    )

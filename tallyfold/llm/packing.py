"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length histogram, which has
at most one row per possible length. The plan maps rank ranges within each length to sequences and offsets. Spark then
ranks the pieces and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import isolate_columns, restore_columns
from tallyfold.llm.packing_plan import Plan, plan_packing
from tallyfold.operators.core.ranking import assign_shuffled_positions
from tallyfold.workspace import materialize

RUN_COLUMNS = (
    "length",
    "first_place",
    "last_place",
    "first_sequence",
    "first_offset",
    "copies",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Each row gets its own slot, including duplicates and rows with null IDs. Pieces of equal length are ordered by a hash
    of ID, piece and ``seed``. Rows whose length is null or outside 1 to ``capacity`` are not packed and get nulls.
    """
    input_df = materialize(isolate_columns(pieces, "doc_id", "piece", "length"))
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    histogram = dict(
        input_df.filter(has_valid_length).groupBy("length").count().collect()
    )
    runs = pa.array(
        _iter_plan_runs(plan_packing(histogram, capacity)),
        pa.struct(dict.fromkeys(RUN_COLUMNS, pa.int64())),
    )
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the number of pieces.
    runs = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_struct_array(runs))
    )

    ranked_df = assign_shuffled_positions(
        input_df.filter(has_valid_length), ["length"], ["doc_id", "piece"], seed=seed
    )
    assigned_df = ranked_df.join(runs, "length").filter(
        "place BETWEEN first_place AND last_place"
    )
    output_columns = {
        "sequence_id": F.expr("first_sequence + (place - first_place) div copies"),
        "offset": F.expr("first_offset + (place - first_place) % copies * length"),
    }
    result_df = assigned_df.withColumns(output_columns).unionByName(
        input_df.filter(~has_valid_length), allowMissingColumns=True
    )
    return restore_columns(result_df, pieces, *output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated token ``ids`` and the ``offsets`` at which attention resets."""
    # The collected list is bounded: a sequence has at most as many pieces as tokens.
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _iter_plan_runs(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the rank range assigned to each length in each configuration, as a tuple of ``RUN_COLUMNS``."""
    next_rank, first_sequence = Counter(), 0
    for configuration, n_sequences in plan:
        offset = 0
        for length, copies in configuration:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_sequences - 1, first_sequence, offset, copies
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences

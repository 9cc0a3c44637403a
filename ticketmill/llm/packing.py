"""Pack tokenised documents into fixed-capacity training sequences, with little padding and no unnecessary splits.

The whole corpus is treated as one bin packing problem. Spark counts the pieces of each length, `bin_plan` packs that
histogram, and each piece is assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ticketmill.errors import InputError
from ticketmill.llm.arrays import Ragged, concat_ranges
from ticketmill.llm.bin_plan import BinGroup, plan_bins
from ticketmill.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    named,
    slice_batches,
)
from ticketmill.llm.tokenizing import compute_checksums, broadcast_file, text_encoder
from ticketmill.operators.ranking import with_position
from ticketmill.workspace import checkpoint

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "fixed")
_SLOTS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "slot_length",
            "first_rank",
            "end_rank",
            "copies",
            "first_bin",
            "first_offset",
        )
    ]
    + [("fixed", pa.bool_())]
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and split them into pieces of `capacity` tokens, with any remainder in the first piece.

    Returns `doc_id`, `piece` (zero-based), `start` (offset within the document), `length`, `ids_crc32` and, if
    `with_ids` is set, `ids`. Every row is treated as a document, even if its id is null or duplicated. `end_id` is
    appended to each document, so null or empty text yields a single one-token piece.
    """
    tokenizer_broadcast = broadcast_file(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids = text_encoder(tokenizer_broadcast.value).encode(batch["text"], end_id)
            piece_counts = -(-ids.lengths // capacity)
            row_indices = np.repeat(np.arange(ids.size), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            starts = np.maximum(
                0,
                ids.lengths[row_indices]
                - (piece_counts[row_indices] - piece_indices) * capacity,
            )
            pieces = Ragged(
                ids.values,
                np.append(ids.offsets[row_indices] + starts, len(ids.values)),
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": pieces.lengths,
                "ids_crc32": compute_checksums(pieces),
            }
            yield pa.record_batch(
                columns | {"ids": pieces.to_lists()} if with_ids else columns
            )

    return map_batches(
        select_id_and_text(documents),
        tokenize_and_split,
        _PIECES_SCHEMA + (", ids array<int>" if with_ids else ""),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`; both start at 0 and leave no gaps.

    `fixed` flags the sequences that the dominance reduction proved to be part of an optimal packing. Input
    columns with these three names are replaced and all others pass through. Duplicate rows each get their own
    slot, ties are broken by row hash, and empty input returns an empty result. Raises `InputError` if a length is
    null or not between 1 and `capacity`.
    """
    payload = struct(
        *[
            named(name)
            for name in pieces.columns
            if name.lower() not in _PLACEMENT_COLUMNS
        ]
    )
    items = checkpoint(
        pieces.select(
            col("length").cast("long"),
            payload.alias("payload"),
            xxhash64(payload).alias("draw"),
            monotonically_increasing_id().alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(items.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: at most five bin groups per length, and sqrt(2 * capacity) distinct lengths per bin.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(*plan_bins(histogram, capacity))
        )
    )
    ranked = with_position(items, ["length"], ["draw", "row"], "rank")
    assigned = ranked.join(
        slots, expr("length = slot_length AND rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "payload.*",
        "first_bin + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
        "fixed",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets` ordered by offset."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_slot_table(
    fixed_groups: list[BinGroup], fitted_groups: list[BinGroup]
) -> pa.Table:
    """Build a lookup table of the rank range assigned to each piece length in each bin group."""
    rows = []
    assigned_counts = Counter()
    first_bin = 0
    for group_index, group in enumerate(fixed_groups + fitted_groups):
        offset = 0
        for length, copies in group.content:
            end_rank = assigned_counts[length] + copies * group.count
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    end_rank,
                    copies,
                    first_bin,
                    offset,
                    group_index < len(fixed_groups),
                )
            )
            assigned_counts[length] = end_rank
            offset += copies * length
        first_bin += group.count
    return pa.Table.from_pylist(
        [dict(zip(_SLOTS_SCHEMA.names, row, strict=True)) for row in rows],
        _SLOTS_SCHEMA,
    )

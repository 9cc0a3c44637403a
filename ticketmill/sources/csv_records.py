"""Assemble CSV records from text lines so that large files can be read in parallel.

Spark's CSV reader cannot split a file that has line breaks inside quotes, nor parse each file with its
own header. The exports are therefore read as plain text, block by block, and reassembled here.

Whether a line continues a record depends on all preceding lines, but only through the quote state:
inside quotes (1) or outside (0). A line preserves, flips or resets that state, and so does any sequence
of lines. Each block can thus be scanned locally for both incoming states, after which a prefix scan over
the file's blocks determines which one applies. Only the few records at block boundaries are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    row_number,
    shiftleft,
    split,
    struct,
    translate,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from ticketmill.functions.csv_syntax import ends_inside_quotes
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.workspace import checkpoint, upload_package

RECORD_BYTES_SETTING = "spark.ticketmill.csv.maxRecordBytes"
DEFAULT_RECORD_BYTES = 16 << 20

# An export written by multiple tasks is a directory of part files, named like a partition.
EXPORT_PARTITION_COLUMN = "export"
PART_FILE_PATTERN = rf"/{EXPORT_PARTITION_COLUMN}=([^/]*)\.csv/[^/]*$"
_BLOCK_KEYS = ["path", "block"]
_RECORD_KEYS = ["file_name", "position"]
_SEGMENT_SCHEMA = "path string, block long, line_no long, text binary, start_0 long, exit_0 long, start_1 long, exit_1 long"


def export_partition_value(file_name: Column | str) -> Column:
    """Encode any export name as a path-safe partition value for its part files."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(translate(encoded, "%", "~"), lit(".csv"))


def export_name(path: Column | str, root_depth: int) -> Column:
    """Return a file's export name, from its partition directory or else its path relative to the root."""
    relative_path = regexp_replace(
        path, rf"\A[^:/]+:(?://[^/]*+)?+(?:/[^/]+){{{root_depth}}}/", ""
    )
    encoded = when(
        rlike(path, lit(PART_FILE_PATTERN)),
        translate(regexp_extract(path, PART_FILE_PATTERN, 1), "~", "%"),
    ).otherwise(replace(relative_path, lit("+"), lit("%2B")))
    return url_decode(encoded)


def select_lines_with_location(text_df: DataFrame) -> DataFrame:
    """Select (path, block, line) from a text file scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def assemble_records(
    lines: DataFrame, root_depth: int, is_reused: bool = True
) -> DataFrame:
    """Assemble lines into non-empty records (file_name, position, record, is_too_long).

    `lines` must come from `select_lines_with_location` and still be in scan order.

    An unclosed quote would turn the rest of its file into one record. Lines whose combined size exceeds the
    session's record size limit are therefore returned individually and flagged as too long.
    """
    max_bytes = int(
        lines.sparkSession.conf.get(RECORD_BYTES_SETTING, str(DEFAULT_RECORD_BYTES))
    )
    upload_package(lines.sparkSession)
    exit_states = [
        ends_inside_quotes(col("line"), bool(state)).cast("int").alias(f"exit_{state}")
        for state in (0, 1)
    ]
    segments = lines.select(
        *_BLOCK_KEYS, col("line").cast("binary"), *exit_states
    ).mapInArrow(_build_segments, _SEGMENT_SCHEMA)
    segments = checkpoint(segments) if is_reused else segments
    positioned_df = segments.join(
        broadcast_if_small(checkpoint(_compute_block_offsets(segments, root_depth))),
        _BLOCK_KEYS,
    ).selectExpr(
        "file_name",
        "coalesce(offset + if(incoming = 1, start_1, start_0), open_record) AS position",
        "offset + line_no AS line_position",
        "if(incoming = 1, exit_1, exit_0) = 0 AS is_closed",
        "CAST(text AS string) AS record",
    )
    is_complete = expr(
        f"position = line_position AND is_closed AND octet_length(record) <= {max_bytes}"
    )
    complete_df = positioned_df.where(is_complete).select(
        *_RECORD_KEYS, "record", lit(False).alias("is_too_long")
    )
    record = col("record")
    has_windows_ending = record.endswith("\r") & ~ends_inside_quotes(record, False)
    return (
        complete_df.union(
            _merge_fragments(checkpoint(positioned_df.where(~is_complete)), max_bytes)
        )
        .withColumn(
            "record",
            when(has_windows_ending, left(record, length(record) - 1)).otherwise(
                record
            ),
        )
        .where(record != "")
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines that belong to the same record regardless of their block's incoming quote state.

    For each incoming state, a segment stores the line number where its record starts (null if it starts before
    the block) and its exit state.
    """
    block_key = None
    for batch in batches:
        block_changes = np.diff(batch["path"].dictionary_encode().indices) | np.diff(
            batch["block"]
        )
        for start, end in pairwise([0, *np.flatnonzero(block_changes) + 1, len(batch)]):
            lines = batch.slice(start, end - start)
            if block_key != [lines[name][0] for name in _BLOCK_KEYS]:
                block_key = [lines[name][0] for name in _BLOCK_KEYS]
                line_offset = 0
                exit_states = np.array([[0], [1]])
                record_starts = np.array([[-1], [-1]])
            states = np.hstack(
                [exit_states[:, -1:], _compute_exit_states(exit_states[:, -1:], lines)]
            )
            entry_states = states[:, :-1]
            exit_states = states[:, 1:]
            line_numbers = line_offset + np.arange(len(lines))
            record_starts = np.maximum.accumulate(
                np.where(entry_states == 0, line_numbers, record_starts[:, -1:]), axis=1
            )
            boundaries = np.union1d(
                [0, len(lines)], np.flatnonzero((entry_states == 0).any(axis=0))
            )
            first_indices, last_indices = boundaries[:-1], boundaries[1:] - 1
            columns = {
                name: lines[name].take(first_indices) for name in _BLOCK_KEYS
            } | {"line_no": line_numbers[first_indices]}
            columns["text"] = pc.binary_join(
                pa.ListArray.from_arrays(boundaries, lines["line"]), b"\n"
            )
            for state in (0, 1):
                columns[f"start_{state}"] = pa.array(
                    record_starts[state, first_indices],
                    mask=record_starts[state, first_indices] < 0,
                )
                columns[f"exit_{state}"] = exit_states[state, last_indices]
            yield pa.record_batch(columns)
            line_offset += len(lines)


def _compute_exit_states(
    incoming_states: np.ndarray, lines: pa.RecordBatch
) -> np.ndarray:
    """Return the quote state after each line, one row per incoming state: the last reset value, toggled by later flips."""
    exit_0 = lines["exit_0"].to_numpy()
    exit_1 = lines["exit_1"].to_numpy()
    flips = np.cumsum(exit_0 > exit_1)
    last_reset = np.maximum.accumulate(
        np.where(exit_0 == exit_1, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset >= 0, (exit_0 + flips)[last_reset], incoming_states) + flips
    ) % 2


def _compute_block_offsets(segments: DataFrame, root_depth: int) -> DataFrame:
    """Compute each block's export name, line offset, incoming quote state and the position of the record it continues."""
    summaries = segments.groupBy(_BLOCK_KEYS).agg(
        *[
            max_by(f"exit_{state}", "line_no").alias(f"exit_{state}")
            for state in (0, 1)
        ],
        *[F.max(f"start_{state}").alias(f"last_start_{state}") for state in (0, 1)],
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    export_window = Window.partitionBy("file_name").orderBy(_BLOCK_KEYS)
    last_reset = last(
        expr("CASE WHEN exit_0 = exit_1 THEN exit_0 + flips END"), ignorenulls=True
    ).over(preceding_window)
    last_start = expr("offset + if(incoming = 1, last_start_1, last_start_0)")
    return (
        summaries.withColumn("file_name", export_name("path", root_depth))
        .withColumn(
            "offset", shiftleft(row_number().over(export_window).cast("bigint"), 32)
        )
        .withColumn(
            "flips",
            zeroifnull(F.sum(expr("int(exit_0 > exit_1)")).over(preceding_window)),
        )
        .withColumn("incoming", (zeroifnull(last_reset) + col("flips")) % 2)
        .select(
            *_BLOCK_KEYS,
            "file_name",
            "offset",
            "incoming",
            F.max(last_start).over(preceding_window).alias("open_record"),
        )
    )


def _merge_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate each record's fragments. Records over `max_bytes` are returned as individual flagged lines."""
    record_bytes = F.sum(octet_length("record") + 1) - 1
    oversized_df = (
        fragments.groupBy(_RECORD_KEYS)
        .agg(record_bytes.alias("length"))
        .where(col("length") > max_bytes)
    )
    sorted_fragments = array_sort(collect_list(struct("line_position", "record")))
    merged_df = (
        fragments.join(oversized_df, _RECORD_KEYS, "left_anti")
        .groupBy(_RECORD_KEYS)
        .agg(array_join(sorted_fragments.record, "\n"))
    )
    unmerged_df = (
        fragments.join(oversized_df, _RECORD_KEYS, "left_semi")
        .select("*", posexplode(split("record", "\n")).alias("number", "line"))
        .selectExpr("file_name", "line_position + number", "line", "true")
    )
    return merged_df.withColumn("is_too_long", lit(False)).union(unmerged_df)

"""Operations on an export split into consecutive fixed-size chunks of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, min_by

from ticketmill.operators.identity import PARSED_ID, with_parsed_id
from ticketmill.operators.outliers import clip_within_chunks
from ticketmill.operators.ranking import (
    first_per_key,
    with_position,
    with_running_total,
)
from ticketmill.operators.values import parsed, with_parsed_values
from ticketmill.rules import CHUNK_ROWS
from ticketmill.schema import KEY, NUMERIC_FIELDS


def _assign_chunks(
    raw_df: DataFrame, fields: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Return each row's parsed ID and `fields` with a 1-based `chunk_no`."""
    parsed_df = with_parsed_values(with_parsed_id(raw_df), fields).select(
        "row_no",
        col(PARSED_ID).alias(KEY),
        *[parsed(field).alias(field) for field in fields],
    )
    numbered = with_position(parsed_df, [], ["row_no"], "position")
    return numbered.withColumn("chunk_no", expr(f"position div {chunk_rows:d} + 1"))


def summarize_progress_by_chunk(
    raw_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Count the rows read, dropped and retained per chunk. Each ID is retained in the first chunk that contains it."""
    chunked = _assign_chunks(raw_df, [], chunk_rows)
    read_counts = chunked.groupBy("chunk_no").agg(
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        count("*").alias("rows_read"),
        count(KEY).alias("valid_ids"),
    )
    retained_counts = (
        chunked.where(isnotnull(KEY))
        .groupBy(KEY, "chunk_no")
        .agg(count("*").alias("copies"))
        .groupBy(KEY)
        .agg(
            F.min("chunk_no").alias("chunk_no"),
            min_by("copies", "chunk_no").alias("copies"),
        )
        .groupBy("chunk_no")
        .agg(
            count("*").alias("rows_retained"),
            F.sum(col("copies") - 1).alias("repeats_within"),
        )
    )
    chunk_stats = read_counts.join(retained_counts, "chunk_no", "left").fillna(
        0, ["rows_retained", "repeats_within"]
    )
    return with_running_total(
        chunk_stats, [], ["chunk_no"], col("rows_retained")
    ).selectExpr(
        "chunk_no",
        "first_row_no",
        "last_row_no",
        "rows_read",
        "rows_read - valid_ids AS bad_ids",
        "repeats_within",
        "valid_ids - rows_retained - repeats_within AS repeats_earlier",
        "rows_retained",
        "weight_before + rows_retained AS retained_so_far",
    )


def clip_numbers_by_chunk(raw_df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Keep the first row per ticket and clip its numeric fields to the outlier bounds of its chunk."""
    valid_df = _assign_chunks(raw_df, NUMERIC_FIELDS, chunk_rows).where(isnotnull(KEY))
    return clip_within_chunks(
        first_per_key(valid_df, [KEY], ["row_no"]).select(
            KEY, "chunk_no", *NUMERIC_FIELDS
        )
    )

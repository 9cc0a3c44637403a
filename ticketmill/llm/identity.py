"""Deduplication, filtering and holdout splitting by document id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, desc, isnotnull, struct

from ticketmill.llm.tasks import named
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.operators.ranking import first_per_key
from ticketmill.workspace import checkpoint


def is_held_out() -> Column:
    """Return a column that is true for the 20% of ids held out for evaluation, and null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the text that sorts last.

    Duplicates are found by scanning only the id column, and only rows with duplicate ids are ranked.
    """
    documents = documents.where(isnotnull("doc_id"))
    duplicate_ids = checkpoint(
        documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicate_rows = documents.join(duplicate_ids, "doc_id", "semi").select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = first_per_key(duplicate_rows, ["doc_id"], [desc("row.text")]).select(
        "row.*"
    )
    return (
        documents.join(duplicate_ids, "doc_id", "anti")
        .union(deduplicated)
        .select(*map(named, documents.columns))
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Keep the documents in `ids`, or drop them with `how="anti"`. Small id lists are broadcast to avoid a shuffle."""
    ids = broadcast_if_small(checkpoint(ids.select("doc_id")))
    return documents.join(ids, "doc_id", how).select(*map(named, documents.columns))

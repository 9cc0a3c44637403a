"""Build training sequences from raw documents: filter by toxicity and language, deduplicate, then pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Texts are never truncated,
the three filters preserve extra columns regardless of their names, and empty input produces empty output.
The language stage drops null or empty texts. The deduplication stage drops null ids and collapses duplicate rows.
A null language or label only excludes a document from model training.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.llm import jaccard, language, toxicity
from ticketmill.llm.identity import is_held_out
from ticketmill.llm.queries import build_sequence_layout, load_training_labels
from ticketmill.sources.tables import (
    read_table,
    repartition_for_parallelism,
    write_table,
)
from ticketmill.workspace import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on labelled documents and drop documents scoring 0.5 or more. Empty texts are kept."""
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(repartition_for_parallelism(docs, "doc_id"), model)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier and drop documents that have no letters or match no known language."""
    docs = repartition_for_parallelism(docs, "doc_id")
    return language.drop_unidentified(
        docs, language.fit_languages(docs.where(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster (Jaccard similarity >= 0.8 on five-word shingles). Null ids are dropped."""
    return jaccard.drop_near_duplicates(
        repartition_for_parallelism(docs, "doc_id"), width=5, threshold=0.8
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, returning one row per document piece."""
    return build_sequence_layout(
        repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs

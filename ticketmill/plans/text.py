"""Text processing jobs: normalization, junk detection and TF-IDF weighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from ticketmill.functions.text import normalize
from ticketmill.ml.tfidf import TermWeights, top_terms
from ticketmill.ml.triage import fit_vocabulary
from ticketmill.operators.junk import JunkDetector
from ticketmill.plans.preparation import read_training_texts
from ticketmill.schema import KEY, TEXT
from ticketmill.sources.stored import has_commits, load_artifacts, save_artifacts
from ticketmill.sources.tables import (
    model_path,
    read_complaints,
    read_table,
    repartition_for_parallelism,
)

TERMS_PER_CATEGORY = 10


def load_junk_detector(spark: SparkSession, data_dir: str) -> JunkDetector:
    """Create a junk detector from the English dictionary and support keyword tables."""
    return JunkDetector(
        read_table(spark, data_dir, "english_words"),
        read_table(spark, data_dir, "support_keywords"),
    )


def normalize_issue_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each ticket's text to lowercase ASCII words with URLs removed, and add a word count."""
    return (
        repartition_for_parallelism(read_table(spark, data_dir, "ticket_history"), KEY)
        .select(KEY, normalize(TEXT).alias("clean_text"))
        .withColumn("word_count", regexp_count("clean_text", lit("[^ ]+")))
    )


def junk_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each complaint as `empty`, `no_words`, `gibberish`, `off_topic` or `ok`, with supporting metrics."""
    classified = load_junk_detector(spark, data_dir).evidence(
        read_complaints(spark, data_dir, "complaint_text")
    )
    return classified.select(
        "complaint_id",
        "word_count",
        "unknown_count",
        "known_ratio",
        "has_keyword",
        "verdict",
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List words missing from the dictionary. Those frequent in accepted complaints are good candidates to add."""
    return load_junk_detector(spark, data_dir).unknown_words(
        read_complaints(spark, data_dir, "complaint_text")
    )


def _fit_ticket_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TermWeights]:
    tickets = read_training_texts(spark, data_dir)
    return tickets, fit_vocabulary(tickets, read_table(spark, data_dir, "stop_words"))


def _vocabulary_path(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    return model_path(
        spark, data_dir, output_dir, "vocabulary", "ticket_history", "stop_words"
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the 5,000 most frequent unigrams and bigrams in the labelled tickets, with their IDF weights."""
    artifacts = _fit_ticket_vocabulary(spark, data_dir)[1].artifacts(spark)
    save_artifacts(spark, _vocabulary_path(spark, data_dir, output_dir), artifacts)
    return artifacts["vocabulary"]


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled ticket's L2-normalized TF-IDF weights, the input features of the text models."""
    tickets, weights = _fit_ticket_vocabulary(spark, data_dir)
    return weights.explode(tickets, TEXT, KEY).drop("term_index")


def vectorize_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for each complaint using the saved vocabulary, fitting it first if none exists."""
    path = _vocabulary_path(spark, data_dir, output_dir)
    if not has_commits(spark, path):
        tfidf_vocabulary(spark, data_dir, output_dir)
    weights = TermWeights.from_artifacts(
        load_artifacts(spark, path, TermWeights.ARTIFACTS)
    )
    complaints = read_complaints(spark, data_dir, "complaint_text")
    return weights.explode(complaints, "complaint_text", "complaint_id").drop(
        "term_count"
    )


def top_terms_by_category(
    spark: SparkSession, data_dir: str, count: int = TERMS_PER_CATEGORY
) -> DataFrame:
    """Return each category's top terms by mean TF-IDF weight, showing the signal available to a classifier."""
    tickets, weights = _fit_ticket_vocabulary(spark, data_dir)
    return top_terms(tickets, TEXT, "category", weights, count)


JOBS = (
    normalize_issue_text,
    junk_complaints,
    unknown_words,
    tfidf_vocabulary,
    tfidf_weights,
    vectorize_complaints,
    top_terms_by_category,
)

"""TF-IDF weights, fitted in one aggregation and applied to batch or streaming DataFrames without a shuffle."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    inline,
    posexplode,
    size,
    unwrap_udt,
)

from ticketmill.functions.literals import array_literal, create_local_df
from ticketmill.functions.text import (
    normalized_tokens,
    tokens,
    with_bigrams,
    remove_words,
)
from ticketmill.ml.blocks import collect_model_part
from ticketmill.ml.vectors import count_vectors
from ticketmill.operators.ranking import top_per_key, top_rows
from ticketmill.workspace import concurrently

VOCABULARY_SCHEMA = (
    "term string, term_index int, doc_count bigint, total_count bigint, idf double"
)


class Term(NamedTuple):
    """A vocabulary entry."""

    term: str
    term_index: int
    doc_count: int
    total_count: int
    idf: float


class Analyzer(NamedTuple):
    """Settings for tokenizing text into terms."""

    stop_words: tuple[str, ...] = ()
    word_pairs: bool = False
    ascii_only: bool = False

    @classmethod
    def without(cls, stop_words: DataFrame, word_pairs: bool = False) -> "Analyzer":
        """Create an analyzer that removes `stop_words`. The list is stored in every model fitted with it."""
        words = collect_model_part(stop_words.select("word"), "stop words")[
            "word"
        ].to_pylist()
        return cls(tuple(sorted(words)), word_pairs)

    def with_terms(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Add a `terms` array column, which is empty for null text."""
        tokenized = df.withColumn(
            "terms",
            normalized_tokens(text_col) if self.ascii_only else tokens(text_col),
        )
        if self.stop_words:
            tokenized = tokenized.withColumn(
                "terms", remove_words("terms", self.stop_words)
            )
        return (
            tokenized.withColumn("terms", with_bigrams("terms"))
            if self.word_pairs
            else tokenized
        )


@dataclass(frozen=True)
class TermWeights:
    """A fitted vocabulary with smoothed inverse document frequencies, in code-point order."""

    analyzer: Analyzer
    vocabulary: tuple[Term, ...]

    ARTIFACTS = ("vocabulary", "analyzer")

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: Column | str,
        analyzer: Analyzer,
        max_terms: int,
        min_doc_frequency: int = 1,
    ) -> "TermWeights":
        """Fit weights for the `max_terms` most frequent terms found in at least `min_doc_frequency` documents."""
        # Concatenate each document's distinct terms with all of its terms, so that one aggregation by term
        # gives both the document frequency and the total count without a shuffle by document.
        occurrences = (
            analyzer.with_terms(documents, text_col)
            .withColumn("different", array_distinct("terms"))
            .select(size("different").alias("boundary"), "different", "terms")
            .select(
                "boundary",
                posexplode(concat("different", "terms")).alias("place", "term"),
            )
        )
        counts = occurrences.groupBy("term").agg(
            expr("count_if(place < boundary) AS doc_count"),
            expr("count_if(place >= boundary) AS total_count"),
        )
        frequent_terms = top_rows(
            counts.where(col("doc_count") >= min_doc_frequency),
            [desc("total_count"), "term"],
            max_terms,
        )
        term_rows, num_docs = concurrently(
            documents.sparkSession, frequent_terms.collect, documents.count
        )
        vocabulary = [
            Term(
                term,
                index,
                doc_count,
                total_count,
                math.log((1 + num_docs) / (1 + doc_count)) + 1,
            )
            for index, (term, doc_count, total_count) in enumerate(sorted(term_rows))
        ]
        return cls(analyzer, tuple(vocabulary))

    @property
    def terms(self) -> list[str]:
        """The vocabulary terms in index order."""
        return [entry.term for entry in self.vocabulary]

    def with_vectors(
        self, df: DataFrame, text_col: Column | str, output_col: str = "features"
    ) -> DataFrame:
        """Add an L2-normalised TF-IDF vector column. Text with no vocabulary terms gets a zero vector."""
        return self._weighted(df, text_col, output_col).drop("_counts")

    def explode(self, df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
        """Return one row (*keep_cols, term, term_index, term_count, weight) per vocabulary term in each document."""
        vectors = self._weighted(df, text_col, "_weights").select(
            *keep_cols,
            unwrap_udt("_counts").alias("counts"),
            unwrap_udt("_weights").alias("weights"),
        )
        entries = arrays_zip(
            col("counts.indices"), col("counts.values"), col("weights.values")
        )
        return vectors.select(
            *keep_cols, inline(entries).alias("term_index", "term_count", "weight")
        ).select(
            *keep_cols,
            get(array_literal(self.terms), "term_index").alias("term"),
            "term_index",
            col("term_count").cast("int"),
            "weight",
        )

    def artifacts(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the vocabulary and analyzer to DataFrames that `from_artifacts` can restore."""
        return {
            "vocabulary": create_local_df(spark, self.vocabulary, VOCABULARY_SCHEMA),
            "analyzer": create_local_df(
                spark,
                [self.analyzer],
                "stop_words array<string>, word_pairs boolean, ascii_only boolean",
            ),
        }

    @classmethod
    def from_artifacts(cls, artifacts: Mapping[str, DataFrame]) -> "TermWeights":
        """Restore saved term weights."""
        stop_words, *options = artifacts["analyzer"].first()
        vocabulary = sorted(Term(*row) for row in artifacts["vocabulary"].collect())
        return cls(Analyzer(tuple(stop_words), *options), tuple(vocabulary))

    def _weighted(
        self, df: DataFrame, text_col: Column | str, output_col: str
    ) -> DataFrame:
        term_counts = count_vectors(
            self.analyzer.with_terms(df, text_col), col("terms"), self.terms, "_counts"
        )
        idf = [entry.idf for entry in self.vocabulary] or [0.0]
        scaled = ElementwiseProduct(
            scalingVec=idf, inputCol="_counts", outputCol="_scaled"
        ).transform(term_counts)
        return (
            Normalizer(inputCol="_scaled", outputCol=output_col)
            .transform(scaled)
            .drop("terms", "_scaled")
        )


def top_terms(
    documents: DataFrame,
    text_col: str,
    group_col: str,
    weights: TermWeights,
    top_n: int,
) -> DataFrame:
    """Return each group's `top_n` terms by mean TF-IDF weight, counting documents without the term as 0."""
    group_sizes = documents.groupBy(group_col).agg(count("*").alias("documents"))
    mean_weights = (
        weights.explode(documents, text_col, group_col)
        .groupBy(group_col, "term")
        .agg(count("*").alias("tickets"), F.sum("weight").alias("weight"))
        .join(group_sizes, group_col)
        .withColumn("mean_weight", col("weight") / col("documents"))
    )
    ranked = top_per_key(
        mean_weights,
        [group_col],
        [F.round("mean_weight", 9).desc(), "term"],
        top_n,
        "term_rank",
    )
    return ranked.select(group_col, "term_rank", "term", "tickets", "mean_weight")

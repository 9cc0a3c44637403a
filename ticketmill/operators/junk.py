"""Junk detection: a valid complaint consists mostly of dictionary words and has at least one support keyword."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from ticketmill.functions.text import dictionary_words, has_content
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.rules import MIN_KNOWN_RATIO


class JunkDetector:
    """Classifies complaints using a dictionary and keyword list. Both are joined as tables, so they can be any size."""

    def __init__(self, dictionary_df: DataFrame, keywords_df: DataFrame):
        self._dictionary = broadcast_if_small(
            dictionary_df.select("word", lit(True).alias("is_known"))
        )
        self._keywords = broadcast_if_small(
            keywords_df.select("word", lit(True).alias("is_keyword"))
        )

    def evidence(
        self, complaints_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Return word counts and a detailed `verdict` for each `complaint_id`, which must be unique.

        `passthrough_columns` are included in the output and should hold only short values.
        """
        group_columns = ["complaint_id", *passthrough_columns, "has_content"]
        words_df = self._looked_up(
            complaints_df.withColumn("has_content", has_content("complaint_text")),
            group_columns,
        )
        word_stats_df = words_df.groupBy(group_columns).agg(
            *[agg_expr.alias(name) for name, agg_expr in _word_aggregates().items()]
        )
        verdict = when(col("has_content"), col("verdict")).otherwise("empty")
        return (
            _with_junk_classification(word_stats_df)
            .withColumn("verdict", verdict)
            .drop("has_content")
        )

    def verdicts(
        self, complaints_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Return each `complaint_id` with its `passthrough_columns` and a `verdict` of empty, junk or ok."""
        verdict_expr = "if(verdict IN ('empty', 'ok'), verdict, 'junk') AS verdict"
        return self.evidence(complaints_df, *passthrough_columns).selectExpr(
            "complaint_id", *passthrough_columns, verdict_expr
        )

    def unknown_words(self, complaints_df: DataFrame) -> DataFrame:
        """Count occurrences, complaints and accepted complaints for each word that is not in the dictionary."""
        complaint_window = Window.partitionBy("complaint_id")
        words_df = self._looked_up(complaints_df, ["complaint_id"])
        return (
            _with_junk_classification(
                words_df.withColumns(
                    {
                        name: agg_expr.over(complaint_window)
                        for name, agg_expr in _word_aggregates().items()
                    }
                )
            )
            .where("is_unknown")
            .groupBy("word")
            .agg(
                F.sum("uses").alias("occurrences"),
                count("*").alias("complaints"),
                count_if(col("verdict") == "ok").alias("accepted_complaints"),
            )
        )

    def _looked_up(
        self, complaints_df: DataFrame, group_columns: list[str]
    ) -> DataFrame:
        """Join each complaint's distinct words to both word lists. A complaint without words gets one null-word row."""
        return (
            complaints_df.select(
                *group_columns,
                explode_outer(dictionary_words("complaint_text")).alias("word")
            )
            .groupBy(*group_columns, "word")
            .agg(count("word").alias("uses"))
            .join(self._dictionary, "word", "left")
            .join(self._keywords, "word", "left")
            .withColumn("is_unknown", isnotnull("word") & isnull("is_known"))
        )


def _word_aggregates() -> dict[str, Column]:
    return {
        "word_count": F.sum("uses"),
        "unknown_count": count_if("is_unknown"),
        "has_keyword": bool_or(isnotnull("is_keyword")),
    }


def _with_junk_classification(word_stats_df: DataFrame) -> DataFrame:
    verdict = (
        when(col("word_count") == 0, "no_words")
        .when(col("known_ratio") < MIN_KNOWN_RATIO, "gibberish")
        .when(~col("has_keyword"), "off_topic")
        .otherwise("ok")
    )
    return (
        word_stats_df.withColumns(
            {name: col(name).cast("int") for name in ("word_count", "unknown_count")}
        )
        .withColumn("known_ratio", 1 - try_divide("unknown_count", "word_count"))
        .withColumn("verdict", verdict)
    )

"""Lexical top-k search using exact TF-IDF cosine similarity over an unbounded vocabulary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from ticketmill.ml.tfidf import Analyzer
from ticketmill.operators.joins import LookupTable
from ticketmill.search.matching import Members
from ticketmill.search.scoring import similarity
from ticketmill.workspace import checkpoint

# Scores are ranked at nine decimal places, so a slightly lower score can still tie.
_TIE_MARGIN = 1e-8
# Terms below this document frequency, such as typos or order numbers, are unlikely to yield k good hits.
_RARE_DOC_FREQUENCY = 32
_PAIR_KEYS = ["query_id", "member_id"]


class WordIndex:
    """TF-IDF index over documents with `id` and `text` columns. Terms are identified by their 64-bit hash."""

    def __init__(self, documents: DataFrame, analyzer: Analyzer, k: int):
        self._analyzer = analyzer
        doc_terms = analyzer.with_terms(documents, "text").select(
            explode(array_distinct("terms")).alias("term")
        )
        idf = log((1 + documents.count()) / (1 + count("*"))) + 1
        by_term = doc_terms.groupBy(xxhash64("term").alias("word"))
        self._idf = LookupTable(
            checkpoint(by_term.agg(count("*").alias("documents"), idf.alias("idf"))),
            "word",
        )
        self._members = Members.thinned(
            self._unit_vectors(documents).drop("rare_words"), similarity, k
        )

    def most_similar(self, query_texts: DataFrame) -> DataFrame:
        """Return (query_id, hit_rank, member_id, score) for the top k documents sharing a term with each `text`.

        A large index is searched as an inverted index, with one cell (posting list) per term. Each query first probes
        its rarest terms. A document sharing only the more frequent terms scores at most the L2 norm of their query
        weights, so they are skipped once that bound falls below the current k-th score (the prefix filter
        of Bayardo, Ma and Srikant 2007). This lets nearly all queries skip the cells of the most frequent terms.
        """
        members = self._members
        queries = self._unit_vectors(query_texts)
        if members.fit_in_a_task:
            hits = members.match_all(queries)
        else:
            queries = checkpoint(queries)
            postings = members.rows.withColumn("cell", explode("indices"))
            prefix_probes = queries.withColumn(
                "cell", explode(F.slice("indices", 1, col("rare_words") + 1))
            )
            prefix_hits = checkpoint(
                members.ranked(
                    members.match_cells(prefix_probes, postings).dropDuplicates(
                        _PAIR_KEYS
                    )
                )
            )
            extra_hits = members.match_cells(
                queries.join(self._words_still_needed(queries, prefix_hits), "id"),
                postings,
            )
            hits = (
                prefix_hits.drop("hit_rank")
                .unionByName(extra_hits)
                .dropDuplicates(_PAIR_KEYS)
            )
        return members.result(hits)

    def _words_still_needed(
        self, queries: DataFrame, prefix_hits: DataFrame
    ) -> DataFrame:
        query_terms = self._members.with_cost_to_beat(queries, prefix_hits).select(
            "id",
            "to_beat",
            "rare_words",
            posexplode(arrays_zip("indices", "values")).alias("place", "entry"),
        )
        suffix_window = Window.partitionBy("id").orderBy(desc("place"))
        score_upper_bound = sqrt(F.sum(col("entry.values") ** 2).over(suffix_window))
        return checkpoint(
            query_terms.withColumn(
                "needed", score_upper_bound + _TIE_MARGIN >= -zeroifnull("to_beat")
            )
            .where("place > rare_words AND needed")
            .selectExpr("id", "entry.indices AS cell")
        )

    def _unit_vectors(self, texts: DataFrame) -> DataFrame:
        """Return L2-normalized TF-IDF vectors as (id, rare_words, indices, values), rarest term first.

        Texts with no in-vocabulary terms are dropped.
        """
        entry = struct("documents", "word", expr("count * idf AS weight"))
        term_counts = (
            self._analyzer.with_terms(texts.repartition("id"), "text")
            .select(
                "id",
                explode(transform("terms", lambda term: xxhash64(term))).alias("word"),
            )
            .groupBy("id", "word")
            .count()
        )
        return (
            self._idf.attach_to(term_counts, "id")
            .groupBy("id")
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .selectExpr(
                "id",
                "entries.word AS indices",
                "entries.weight AS weights",
                "entries.documents",
            )
            .selectExpr(
                "id",
                f"size(filter(documents, found -> found < {_RARE_DOC_FREQUENCY})) AS rare_words",
                "indices",
                "aggregate(weights, 0D, (total, weight) -> total + weight * weight,"
                " total -> transform(weights, weight -> weight / sqrt(total))) AS values",
            )
        )

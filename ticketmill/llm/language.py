"""Nearest-centroid language identification with rejection of low-similarity texts.

Each text is represented as an L2-normalized TF-IDF vector of the hashed byte n-grams of its words. Spherical
k-means fits several centroids per language to cover multiple scripts or registers. Document frequencies and
rejection thresholds are computed from all training documents; only the clustering uses a sample.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from ticketmill.errors import InputError
from ticketmill.llm.arrays import Ragged, run_lengths, run_starts
from ticketmill.llm.tasks import (
    Batches,
    map_column,
    map_groups,
    filter_by_text,
    sum_counts,
)
from ticketmill.llm.words import LETTERS, to_space_padded_bytes, translate_bytes
from ticketmill.operators.joins import get_broadcast_limit
from ticketmill.operators.ranking import top_per_key

UNDETERMINED_LANGUAGE = "und"
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_ROWS = 500
NGRAM_BYTES = (2, 3)

_BUCKET_BITS = 14
_BUCKETS = 1 << _BUCKET_BITS
_SIZE_BANDS = _BUCKET_BITS + 2
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(byte if byte in LETTERS else _SPACE for byte in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    `centroids` has one column per centroid, and `owners` maps each centroid to its index in `languages`.
    `least_similarity` holds the cosine similarity rejection threshold for each language and text size band.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    least_similarity: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, size band, and cosine similarity to the nearest centroid."""
        buckets, weights = _unit_vectors(texts, self.idf)
        scores = np.array(
            [
                weights.row(row) @ self.centroids.take(buckets.row(row), 0)
                for row in range(len(texts))
            ]
        )
        bands = np.frexp(buckets.lengths)[1]
        return (
            self.owners[scores.argmax(axis=1)],
            bands,
            scores.max(axis=1).astype(np.float64).clip(0, 1),
        )

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's predicted language, cosine similarity, and rejection flag."""
        if not self.languages:
            return (
                pa.repeat(UNDETERMINED_LANGUAGE, len(texts)),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        language_ids, bands, scores = self.nearest(texts)
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = pc.if_else(
            has_letter,
            pa.array(self.languages).take(language_ids),
            UNDETERMINED_LANGUAGE,
        )
        return (
            labels,
            scores * has_letter,
            ~has_letter | (scores <= self.least_similarity[language_ids, bands]),
        )


def fit_languages(
    documents: DataFrame,
    num_centroids: int = CENTROIDS_PER_LANGUAGE,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Each language is clustered on at most `sample_rows` distinct texts, sampled by hash. At prediction time, a
    text is rejected if its cosine similarity is both under half the median for its language and size band and
    more than four robust standard deviations below that median. Requiring both avoids rejecting very short texts
    and texts that quote another language.
    """
    spark = documents.sparkSession
    texts = documents.select(col("text").cast("string"), col("lang").cast("string"))
    texts = texts.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    max_languages = (
        max(1000, get_broadcast_limit(texts) // (4 * _BUCKETS)) // num_centroids
    )
    text_counts = dict(
        texts.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > max_languages:
        raise InputError(
            f"The centroids of more than {max_languages} languages are too large to broadcast"
        )
    languages = sorted(text_counts)
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)
    texts = texts.select(
        "text",
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("language"),
    )

    idf = _inverse_document_frequencies(texts)
    sample_rates = lit(
        [2 * sample_rows / max(1, text_counts[language]) for language in languages]
    )
    sampled = texts.withColumn("draw", pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52))
    sampled = sampled.where(col("draw") < sample_rates[col("language")])
    language_ids, centroids = _fit_centroids(sampled, idf, num_centroids, sample_rows)
    model = LanguageModel(
        languages, idf, centroids, language_ids, np.zeros((len(languages), _SIZE_BANDS))
    )
    return replace(
        model,
        least_similarity=_compute_rejection_thresholds(
            texts, spark.sparkContext.broadcast(model)
        ),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity, 0 to 1) and `rejected` for every row.

    Predictions use the full text and nothing else. Rejected texts still report their nearest language, with ties
    broken alphabetically. Texts that are null or contain no letters are labelled `und`, scored 0 and rejected, as
    are all texts if the model is empty. Null and duplicate ids pass through, other columns are ignored, and empty
    input returns an empty result.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    text = col("text").cast("string")
    return map_column(
        documents,
        text,
        lambda texts: model_bc.value.identify(texts),
        schema,
        ["doc_id"],
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return filter_by_text(documents, lambda texts: ~model_bc.value.identify(texts)[2])


def _count_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's n-gram hash buckets and their counts, with word separators normalized to one space."""
    data, offsets = to_space_padded_bytes(pc.utf8_lower(texts))
    data = translate_bytes(data, _LETTERS_ONLY)
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep_mask[offsets[:-1]] = True
    words = Ragged(data, offsets).where(keep_mask)
    rows = np.repeat(
        np.arange(words.size, dtype=np.uint32) << _BUCKET_BITS, words.lengths
    )
    keys, ngrams = [], words.values.astype(np.uint32)
    for size in range(2, max(NGRAM_BYTES) + 1):
        ngrams = ngrams[:-1] << 8 | words.values[size - 1 :]
        if size in NGRAM_BYTES:
            buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
            keys.append(
                (rows[size - 1 :] | buckets)[rows[size - 1 :] == rows[: len(ngrams)]]
            )
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    offsets = np.searchsorted(
        distinct_keys, np.arange(words.size + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return Ragged((distinct_keys & _BUCKETS - 1).astype(np.intp), offsets), run_lengths(
        starts, len(keys)
    )


def _unit_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, Ragged]:
    """Return each text's sparse TF-IDF vector as hash buckets and L2-normalized `sqrt(count) * idf` weights."""
    buckets, counts = _count_ngrams(texts)
    weights = np.sqrt(counts.astype(np.float32)) * idf[buckets.values]
    norms = np.sqrt(
        np.add.reduceat(
            np.append(weights * weights, np.float32(0)), buckets.offsets[:-1]
        )
    )
    return buckets, Ragged(weights / np.repeat(norms, buckets.lengths), buckets.offsets)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_document_frequencies(batch: pa.Array) -> np.ndarray:
        return np.append(
            np.bincount(_count_ngrams(batch)[0].values, minlength=_BUCKETS), len(batch)
        )

    counts = sum_counts(texts, count_document_frequencies, _BUCKETS + 1)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_centroids(
    sampled: DataFrame, idf: np.ndarray, num_centroids: int, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each language in its own task; return each centroid's language index and the centroids as columns."""

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        buckets, weights = _unit_vectors(texts, idf)
        return [
            Ragged(buckets.values.astype(np.uint16), buckets.offsets).to_binary(),
            weights.to_binary(),
        ]

    def cluster_language(sample: pa.Table) -> Batches:
        sample = sample.sort_by("draw")
        buckets = Ragged.of_bytes(sample["buckets"], np.uint16)
        vectors = np.zeros((len(sample), _BUCKETS), np.float32)
        vectors[buckets.owners(), buckets.values] = Ragged.of_bytes(
            sample["weights"], np.float32
        ).values
        centroids = _spherical_k_means(vectors, num_centroids)
        yield pa.record_batch(
            {"language": [sample["language"][0]], "centroids": [centroids.tobytes()]}
        )

    vectors = map_column(
        sampled,
        col("text"),
        vectorize,
        "buckets binary, weights binary",
        ["language", "draw"],
    )
    sample = top_per_key(
        vectors.distinct(), ["language"], ["draw"], sample_rows, "rank"
    )
    fitted = (
        map_groups(
            sample, ["language"], cluster_language, "language int, centroids binary"
        )
        .toArrow()
        .sort_by("language")
    )
    centroids_by_language = Ragged.of_bytes(fitted["centroids"], np.float32)
    language_ids = np.repeat(
        fitted["language"].to_numpy(), centroids_by_language.lengths // _BUCKETS
    )
    return language_ids, np.ascontiguousarray(
        centroids_by_language.values.reshape(-1, _BUCKETS).T
    )


def _spherical_k_means(vectors: np.ndarray, k: int, iterations: int = 12) -> np.ndarray:
    """Fit up to `k` unit centroids, reassigning the members of clusters smaller than half of `len(vectors) / k`.

    Otherwise, mislabelled texts could form their own centroid and cause texts of their true language to be
    misclassified.
    """
    assignments = np.arange(len(vectors)) % max(1, min(k, len(vectors) // 16))
    for _ in range(iterations):
        cluster_sizes = np.bincount(assignments)
        valid_clusters = np.flatnonzero(cluster_sizes >= len(vectors) / k / 2)
        centroids = (assignments == valid_clusters[:, None]).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _compute_rejection_thresholds(
    texts: DataFrame, model_bc: Broadcast[LanguageModel]
) -> np.ndarray:
    schema = "nearest int, band int, cosine double"
    scored = map_column(
        texts,
        col("text"),
        lambda batch: model_bc.value.nearest(batch),
        schema,
        ["language"],
    )
    quartiles = percentile_approx("cosine", [0.25, 0.5, 0.75], 1000)
    thresholds = np.full_like(model_bc.value.least_similarity, np.nan)
    for language, band, (q1, median, q3) in (
        scored.where("nearest = language")
        .groupBy("language", "band")
        .agg(quartiles)
        .collect()
    ):
        thresholds[language, band] = max(
            0, min(median / 2, median - 4 * (q3 - q1) / 1.349)
        )
    # Similarity increases with text size, so bands without examples can safely be forward-filled from the band below.
    for band in range(_SIZE_BANDS):
        thresholds[:, band] = np.where(
            np.isnan(thresholds[:, band]),
            thresholds[:, band - 1] if band else 0,
            thresholds[:, band],
        )
    return thresholds

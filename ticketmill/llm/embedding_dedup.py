"""Near-duplicate detection for embeddings: prune pairs with binary codes, then verify with exact cosine similarity.

1. Deduplicate identical vectors and encode each distinct vector with `binary_codes`.
2. Assign the codes, without their vectors, to LSH buckets. Bits per band grow with the number of vectors to keep
   bucket sizes stable; the number of bands is derived from the allowed miss rate.
3. Within each bucket, use similarity estimates and confidence bounds to find pairs that may reach the threshold.
4. Join back only the vectors in those candidate pairs and verify the pairs in double precision.

Buckets skewed by dense clusters of near-duplicates are split into `tiles`. These clusters are located by sampling
so that their cores can skip pairwise comparison. The sample affects only run time, never the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lit, md5, unhex

from ticketmill.errors import ConfigurationError
from ticketmill.llm import tiles
from ticketmill.llm.arrays import Ragged
from ticketmill.llm.binary_codes import CODE_SCHEMA, Bands, Quantizer, normalize_rows
from ticketmill.llm.tasks import Batches, map_column, map_groups
from ticketmill.llm.vectors import binary_to_matrix, sample_rows, prepare_vectors
from ticketmill.operators.joins import salted_join
from ticketmill.workspace import checkpoint

TARGET_BUCKET_ROWS = 512
MISS_RATE = 1e-4
CLUSTER_SAMPLE_ROWS = 2048
_MIN_CLUSTER_SUPPORT = 4
_PAIRS_PER_STEP = 2048


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = MISS_RATE,
    bucket_rows: int = TARGET_BUCKET_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold` and keep the smallest id per connected component.

    Returns one row per id with `vec_id`, `n_links`, `component_id` and `kept`. Pairs below the threshold are never
    linked. A pair exactly at the threshold is missed with probability `miss_rate`, and more similar pairs far less
    often. Vectors that `prepare_vectors` marks invalid have no links and are kept. Rows with a null id are dropped,
    and duplicate ids count once. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ConfigurationError(
            "The threshold must lie above 0 and up to 1, and the miss rate between 0 and 1"
        )
    vectors, count, width = prepare_vectors(embeddings)
    vectors = vectors.withColumn("digest", unhex(md5(col("vector").cast("string"))))
    distinct_vectors = checkpoint(
        vectors.where("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("member"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    rng = np.random.default_rng(seed)
    quantizer = Quantizer.draw(width, rng)
    band_bits = math.ceil(math.log2(max(2, count / bucket_rows)))
    bands = Bands.draw(quantizer.bits, band_bits, threshold, miss_rate, rng)
    sample = sample_rows(
        vectors.where("vector IS NOT NULL").drop("digest"), count, CLUSTER_SAMPLE_ROWS
    )
    centroids = _find_dense_centroids(
        normalize_rows(sample["vector"]) if count else np.zeros((0, width)), threshold
    )
    links = tiles.merge_summaries(
        _compute_link_summaries(
            distinct_vectors, quantizer, bands, centroids, threshold, 2 * bucket_rows
        )
    )
    digest_groups = distinct_vectors.drop("vector").join(links, "member", "left")
    valid_rows = salted_join(vectors, digest_groups, "digest", "vec_id").selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, member) AS component_id",
    )
    invalid_rows = vectors.where("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _find_dense_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster the sample around its most-linked vectors and return each dense cluster's unit centroid."""
    is_link = sample @ sample.T >= threshold
    is_unassigned = np.ones(len(sample), bool)
    centroids = []
    for row in np.argsort(-is_link.sum(axis=1), kind="stable"):
        if (in_cluster := is_link[row] & is_unassigned).sum() >= _MIN_CLUSTER_SUPPORT:
            cluster_sum = sample[in_cluster].sum(axis=0)
            centroids.append(cluster_sum / np.linalg.norm(cluster_sum))
            is_unassigned &= ~in_cluster
    return np.reshape(centroids, (-1, sample.shape[1]))


def _assign_cores(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> pa.Array:
    """Return each vector's nearest centroid index, or null unless it is safely within half the threshold angle."""
    if not len(centroids):
        return pa.nulls(len(unit_vectors), pa.int64())
    cosines = unit_vectors @ centroids.T
    return pa.array(
        cosines.argmax(axis=1),
        mask=cosines.max(axis=1) < math.sqrt((1 + threshold) / 2) + 1e-9,
    )


def _compute_link_summaries(
    distinct_vectors: DataFrame,
    quantizer: Quantizer,
    bands: Bands,
    centroids: np.ndarray,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Compute link summaries for every cluster core and every tile of every bucket."""
    tile_keys = ["bucket", *tiles.TILE_KEYS]

    def encode(vectors: pa.Array) -> list:
        unit_vectors = normalize_rows(vectors)
        columns = quantizer.encode(unit_vectors)
        buckets = bands.buckets(binary_to_matrix(columns[0]))
        bucket_lists = Ragged(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
        ).to_lists()
        return [
            *columns,
            bucket_lists,
            _assign_cores(unit_vectors, centroids, threshold),
        ]

    def find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        low, high, is_candidate = tiles.tile_pairs(tile)
        if is_candidate.any():
            is_candidate &= quantizer.may_reach(
                tile.take(low), tile.take(high), threshold
            )
        left, right = np.nonzero(is_candidate)
        return bands.first_meetings(
            tile["bucket"][0].as_py(),
            binary_to_matrix(tile["code"]),
            low[left],
            high[right],
        )

    def filter_candidates(tile: pa.Table) -> Batches:
        tile = tile.sort_by("member")
        yield from tile.select([*tile_keys, "is_low", "member"]).take(
            np.union1d(*find_candidate_pairs(tile))
        ).to_batches()

    def verify_candidates(tile: pa.Table) -> Batches:
        tile = tile.sort_by("member")
        (left, right), unit_vectors = find_candidate_pairs(tile), normalize_rows(
            tile["vector"]
        )
        is_link = np.zeros(len(left), bool)
        for start in range(0, len(left), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            is_link[chunk] = (
                np.einsum(
                    "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
                )
                >= threshold
            )
        members = tile["member"].to_numpy()
        copies = tile["copies"].to_numpy()
        yield tiles.summarize_links(members, copies, left[is_link], right[is_link])

    schema = f"{CODE_SCHEMA}, buckets array<long>, core long"
    encoded = checkpoint(
        map_column(
            distinct_vectors,
            col("vector"),
            encode,
            schema,
            ["member", "copies", "vector"],
        )
    )
    entries = encoded.withColumn("bucket", explode("buckets")).drop(
        "buckets", "copies", "vector"
    )
    candidate_schema = (
        "bucket long, low_part long, high_part long, is_low boolean, member long"
    )
    candidates = map_groups(
        tiles.assign_tiles(entries, "bucket", lit(1), tile_rows),
        tile_keys,
        filter_candidates,
        candidate_schema,
    )
    summaries = map_groups(
        candidates.join(encoded.drop("buckets"), "member"),
        tile_keys,
        verify_candidates,
        tiles.LINK_SUMMARY_SCHEMA,
    )
    return summaries.union(tiles.summarize_cores(encoded))

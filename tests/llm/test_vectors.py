"""Tests for nearest-neighbour search and embedding deduplication against brute-force results."""

import math

import numpy as np
import pyarrow as pa

from tests.helpers import assert_matches_sql, collect_sorted_rows, read_table_rows
from tests.llm.corpus import embeddings, reference_components
from ticketmill.llm import queries, queries_sql
from ticketmill.llm.binary_codes import Bands, Quantizer
from ticketmill.llm.embedding_dedup import cluster_duplicate_embeddings
from ticketmill.llm.permutation_index import PermutationIndex
from ticketmill.llm.vectors import binary_to_matrix


def make_invalid_vectors(width):
    rest = [1.0] * (width - 1)
    return [
        None,
        [],
        [0.0] * width,
        [None, *rest],
        [math.nan, *rest],
        [-math.inf, *rest],
        rest,
    ]


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector for each input vector, with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(rng, count, width):
    vectors = rng.standard_normal((count, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(hits_df, vectors, query_ids, k):
    """Return recall@k, asserting that the hits have exact distances and are ranked correctly."""
    hits = sorted(hits_df.collect())
    true_positives = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vector, vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        query_hits = [hit for hit in hits if hit.query_id == query_id]
        assert [hit.rank for hit in query_hits] == list(
            range(1, k + 1)
        ) and query_hits == sorted(query_hits, key=lambda hit: hit[:1:-1])
        np.testing.assert_allclose(
            [hit.score for hit in query_hits],
            [distances[hit.vec_id] for hit in query_hits],
            rtol=1e-12,
        )
        true_positives += len(
            {hit.vec_id for hit in query_hits}
            & set(sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:k])
        )
    assert len(hits) == k * len(query_ids)
    return true_positives / len(hits)


def test_reloaded_sharded_index_maintains_recall_and_prunes_candidates(spark, tmp_path):
    rng = np.random.default_rng(12)
    matrix = (
        rng.standard_normal((3000, 12)) * rng.uniform(0.5, 2, (3000, 1)) + 50
    ).astype(np.float32)
    matrix[2000:] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(
        spark,
        [
            *vectors.items(),
            *[
                (5000 + 50 * i, vector)
                for i, vector in enumerate(make_invalid_vectors(12))
            ],
        ],
    )
    PermutationIndex.build(df, shard_rows=1000).save(str(tmp_path))
    index = PermutationIndex.load(spark, str(tmp_path))
    queries_df = df.where("vec_id % 50 = 0")
    assert (
        compute_recall(
            index.search(queries_df, block_rows=25), vectors, range(0, 3000, 50), 10
        )
        >= 0.9
    )
    probes = pa.table({"vec_id": range(1, 101), "vector": matrix[1:101].tolist()})
    assert index.size == 3000 and index.share_to_rerank(probes, 10, 0.95) < 0.2


def test_sample_data_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    hits_df = queries.find_nearest_neighbours(spark, sample_dir)
    assert (
        compute_recall(
            hits_df, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
        >= 0.9
    )


def test_search_handles_few_candidates_ties_duplicates_and_empty_input(spark):
    df = embeddings(
        spark,
        [(0, [1, 1]), (0, [1, 1]), (7, [1, 2]), (3, [2, 1]), (3, None), (None, [1, 1])],
    )
    assert collect_sorted_rows(
        PermutationIndex.build(df).search(df.where("vec_id = 0"))
    ) == [(0, 1, 3, 1.0), (0, 2, 7, 1.0)]
    for rows in ([], [(0, [1.0])]):
        assert (
            PermutationIndex.build(embeddings(spark, rows))
            .search(embeddings(spark, rows))
            .isEmpty()
        )


def encode_as_table(quantizer, unit_vectors):
    return pa.table(
        quantizer.encode(unit_vectors), names=["code", "factor", "levels", "step"]
    )


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(13)
    left = np.array([[0.96, 0.28, *[0.0] * 13]])
    right = make_vectors_at_cosine(rng, left, 0.7)
    quantizers = [Quantizer.draw(15, rng) for _ in range(1500)]
    estimates = [
        quantizer.estimates(
            encode_as_table(quantizer, left), encode_as_table(quantizer, right)
        ).item()
        for quantizer in quantizers
    ]
    assert abs(np.mean(estimates) - 0.7) < 4 * np.std(estimates) / math.sqrt(
        len(estimates)
    )


def test_bounds_and_lsh_bands_keep_pairs_at_threshold_and_prune_distant_pairs():
    rng = np.random.default_rng(14)
    unit_vectors = random_unit_vectors(rng, 2000, 64)
    quantizer = Quantizer.draw(64, rng)
    left = encode_as_table(quantizer, unit_vectors)
    right = encode_as_table(quantizer, make_vectors_at_cosine(rng, unit_vectors, 0.9))
    is_candidate = quantizer.may_reach(left, right, 0.9)
    assert is_candidate.diagonal().all() and is_candidate.sum() < 2100
    bands = Bands.draw(quantizer.bits, 16, 0.9, 0.01, rng)
    shares_bucket = (
        bands.buckets(binary_to_matrix(left["code"]))
        == bands.buckets(binary_to_matrix(right["code"]))
    ).any(axis=1)
    assert shares_bucket.mean() >= 0.985


def test_dedup_matches_brute_force_for_dense_clusters_chains_and_borderline_pairs(
    spark, as_if_large
):
    rng = np.random.default_rng(15)
    unit_vectors = random_unit_vectors(rng, 200, 31)
    chain = [unit_vectors[1:2]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    dense_cluster = make_vectors_at_cosine(
        rng,
        unit_vectors[:1].repeat(240, axis=0),
        np.repeat([[0.95], [0.98]], 120, axis=0),
    )
    near_threshold = make_vectors_at_cosine(
        rng, unit_vectors[100:], rng.uniform(0.89, 0.91, (100, 1))
    )
    matrix = rng.permutation(
        np.vstack(
            [
                unit_vectors,
                *chain,
                dense_cluster,
                3 * near_threshold,
                dense_cluster[:1].repeat(40, axis=0),
            ]
        )
    )
    matrix = matrix.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]

    invalid_rows = list(enumerate(make_invalid_vectors(31) * 2, start=1000))
    rows = [
        *enumerate(matrix.tolist()),
        (0, matrix[0].tolist()),
        (None, matrix[0].tolist()),
        *invalid_rows,
    ]
    actual_df = cluster_duplicate_embeddings(embeddings(spark, rows), bucket_rows=24)
    assert sorted(actual_df.collect()) == expected + [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows
    ]


def test_sample_data_duplicates_match_all_pairs_sql(spark, sample_dir):
    actual_df = queries.find_duplicate_embeddings(spark, sample_dir)
    assert_matches_sql(
        actual_df, queries_sql.FIND_DUPLICATE_EMBEDDINGS, sample_dir, ["embeddings"]
    )


def test_empty_input_has_no_duplicates(spark):
    assert cluster_duplicate_embeddings(embeddings(spark, [])).isEmpty()

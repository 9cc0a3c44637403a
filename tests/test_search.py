"""Tests for nearest-neighbour search and embeddings against brute-force results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import read_table_rows
from ticketmill import sparse
from ticketmill.plans import replies
from ticketmill.rules import EMBEDDING_SIZE, NO_SOLUTION
from ticketmill.search.matching import search_distinct_queries


def get_valid_vectors(rows, id_column):
    vectors = {row[id_column]: np.array(row["embedding"] or [], float) for row in rows}
    return {
        row_id: vector
        for row_id, vector in vectors.items()
        if np.isfinite(vector).sum() == len(vector) == EMBEDDING_SIZE
    }


def test_batched_sparse_products_match_dense_products(monkeypatch):
    def to_postings(matrix):
        return sparse.Postings.from_arrow(
            pa.array([np.flatnonzero(row) for row in matrix]),
            pa.array([row[row != 0] for row in matrix]),
        )

    monkeypatch.setattr(sparse, "STEP_CELLS", 900)
    monkeypatch.setattr(sparse, "_PAIRS_PER_STEP", 7)
    rng = np.random.default_rng(4)
    left, right = (
        rng.normal(size=(num_rows, 80))
        * (rng.random((num_rows, 80)) < 1 / np.arange(2, 82))
        for num_rows in (70, 200)
    )
    np.testing.assert_allclose(
        to_postings(left).dot(to_postings(right)), left @ right.T, atol=1e-12
    )
    np.testing.assert_allclose(
        to_postings(right).gram(np.arange(80)), right.T @ right, atol=1e-12
    )
    assert not to_postings(left * 0).dot(to_postings(right)).any()


def test_duplicate_queries_are_searched_once(spark, as_if_large):
    def search(distinct_df):
        assert distinct_df.count() == 3
        return distinct_df.selectExpr(
            "id AS query_id", "1 AS hit_rank", "id AS member_id", "vector[0] AS score"
        )

    hits_df = search_distinct_queries(
        spark.range(90).selectExpr("id", "array(double(id % 3)) AS vector"), search
    )
    assert sorted(hits_df.collect()) == [
        (query_id, 1, query_id % 3, query_id % 3) for query_id in range(90)
    ]


def test_computed_embeddings_retrieve_case_matching_complaint_text(
    spark, sample_dir, tmp_path
):
    prompts = replies.suggest_resolutions_from_text(
        spark, sample_dir, str(tmp_path)
    ).collect()
    issues = {
        row["issue_description"] for row in read_table_rows(sample_dir, "kb_cases")
    }
    is_retrieved = [
        f"Issue: {row.question}\n" in row.context
        for row in prompts
        if row.question in issues
    ]
    assert len(is_retrieved) >= 10 and np.mean(is_retrieved) >= 0.8
    assert {(len(row.sources), row.fallback_answer) for row in prompts} == {
        (3, None),
        (0, NO_SOLUTION),
    }

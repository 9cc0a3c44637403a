"""Test connected components against a reference implementation, and skew handling for hub nodes."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components
from ticketmill.llm.components import (
    BATCH_EDGES,
    connected_components,
    contract_edge_batches,
)


def assert_components_match_reference(spark, edges, batch_edges):
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), batch_edges
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("batch_edges", [1, BATCH_EDGES])
def test_shuffled_chain_hub_and_self_loop_match_reference(spark, batch_edges):
    chain = random.Random(11).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 140)],
        (500, 500),
        (100, 999),
    ]
    assert_components_match_reference(spark, edges, batch_edges)


def test_sparse_random_graph_with_extreme_ids_matches_reference(spark):
    rng = random.Random(5)
    nodes = [-(2**63), 2**63 - 1, *range(-300, 300)]
    edges = [
        (nodes[0], 0),
        (nodes[1], 1),
        *[tuple(rng.choices(nodes, k=2)) for _ in range(330)],
    ]
    assert_components_match_reference(spark, edges + edges[:50], batch_edges=20)


@pytest.mark.parametrize("edges", [[], [(3, 3), (None, 4)]])
def test_ignores_self_loops_and_null_endpoints(spark, edges):
    assert connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).isEmpty()


@pytest.mark.parametrize("ends", [("id", "0L"), ("99999L", "id")])
def test_hub_node_causes_no_batch_or_key_skew(spark, ends):
    contracted_df = contract_edge_batches(
        spark.range(1, 20_001).selectExpr(*ends).toDF("node", "root"), batches=20
    )
    assert contracted_df.groupBy("batch").count().agg(F.max("count")).first()[0] < 1200
    assert contracted_df.groupBy("node").count().agg(F.max("count")).first()[0] == 20

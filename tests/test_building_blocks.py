"""Tests for skew-safe running totals, quantiles and joins, which must not require a whole group in one task."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.helpers import assert_same_rows
from ticketmill.errors import ConfigurationError
from ticketmill.functions.literals import create_local_df
from ticketmill.operators.joins import (
    BROADCAST_SETTING,
    LookupTable,
    broadcast_if_small,
    with_group_minimum,
)
from ticketmill.operators.quantiles import compute_exact_quantiles
from ticketmill.operators.ranking import top_rows, with_running_total
from ticketmill.plans import cleaning
from ticketmill.workspace import get_shared_dir

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 12 + ["warm", "cold", None]
    return [
        (rng.choice(keys), number, float(rng.choice([7, rng.randrange(900)])))
        for number in range(ROW_COUNT)
    ]


@pytest.fixture
def skewed(spark, skewed_rows, as_if_large):
    return create_local_df(
        spark, skewed_rows, "key string, number bigint, value double"
    )


def largest_task_share(rows):
    return max(Counter(row.task for row in rows).values()) / len(rows)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_running_total_splits_hot_key_across_partitions(skewed, skewed_rows):
    totals_df = with_running_total(
        skewed, ["key"], ["number"], col("value"), {"highest": "value"}
    )
    actual = totals_df.withColumn("task", spark_partition_id()).collect()
    sum_by_key = Counter()
    max_by_key = {}
    expected = []
    for key, number, value in skewed_rows:
        expected.append(
            (key, number, value, float(sum_by_key[key]), max_by_key.get(key))
        )
        sum_by_key[key] += value
        max_by_key[key] = max(value, max_by_key.get(key, value))
    assert_same_rows(
        [row[:-1] for row in actual],
        [(*row[:4], sum_by_key[row[0]], row[4]) for row in expected],
    )
    assert largest_task_share(actual) < 0.6


def test_group_minimum_splits_hot_key_across_partitions(skewed, skewed_rows):
    group_min_df = with_group_minimum(
        skewed, "key", "number", "first", unique_column="number"
    )
    actual = group_min_df.withColumn("task", spark_partition_id()).collect()
    min_by_key = {key: number for key, number, _ in reversed(skewed_rows) if key}
    assert len(actual) == ROW_COUNT and all(
        row.first == min_by_key.get(row.key) for row in actual
    )
    assert largest_task_share(actual) < 0.6


def test_top_rows_with_two_stage_merge_matches_full_sort(
    skewed, skewed_rows, monkeypatch
):
    monkeypatch.setattr("ticketmill.operators.ranking.MERGE_WIDTH", 2)
    actual = top_rows(
        skewed.repartition("number"), [desc("value"), "number"], 100
    ).collect()
    assert actual == sorted(skewed_rows, key=lambda row: (-row[2], row[1]))[:100]


def test_exact_quantiles_match_numpy(skewed, skewed_rows):
    probabilities = {"lowest": 0.0, "q1": 0.25, "p99": 0.99, "highest": 1.0}
    expected = []
    for key in ("hot", "warm", "cold", None):
        values = [value for row_key, _, value in skewed_rows if row_key == key]
        expected.append(
            (
                key,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
        )
    assert_same_rows(
        compute_exact_quantiles(skewed, ["key"], probabilities).collect(), expected
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1000", False), ("1000000", True)]
)
def test_broadcasts_only_tables_within_size_limit(
    spark, skewed, settings, capsys, limit, is_broadcast
):
    settings({BROADCAST_SETTING: limit})
    joined_df = (
        spark.range(10).toDF("number").join(broadcast_if_small(skewed), "number")
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == is_broadcast


def test_partial_dedup_runs_before_shuffle_and_text_column_is_pruned(
    spark, sample_dir, capsys
):
    plan = get_query_plan(cleaning.outlier_fences_approx(spark, sample_dir), capsys)
    assert "row_number(), 1, Partial" in plan
    assert "issue_description" not in plan and "Python" not in plan


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_non_broadcast_lookup_splits_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(8000).selectExpr("id", "if(id % 10 < 9, 0, id) AS key")
    joined_df = LookupTable(
        spark.range(8000).selectExpr("id AS key", "-id AS value"), "key"
    ).attach_to(df, "id")
    partition_sizes = joined_df.where("value + key = 0").rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 4000

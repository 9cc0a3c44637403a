"""Tests for training column selection and train/test splits."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import collect_sorted_rows
from ticketmill.errors import SchemaError
from ticketmill.functions.literals import create_local_df
from ticketmill.ml.training_data import (
    select_labelled_tickets,
    with_random_split,
    with_stratified_split,
)
from ticketmill.plans import preparation
from ticketmill.sources.tables import read_table


def test_column_aliases_are_resolved_in_precedence_order(spark):
    schema = "ticket_id bigint, text string, description string, ticket_type string, Priority string, status string"
    df = create_local_df(
        spark,
        [(1, "b", "a", "Bug", "Low", "Open"), (2, "b", None, "Bug", "Low", "Open")],
        schema,
    )
    assert [row.asDict() for row in select_labelled_tickets(df).collect()] == [
        {
            "ticket_id": 1,
            "text": "b",
            "issue_description": "a",
            "category": "Bug",
            "priority": "Low",
        }
    ]
    with pytest.raises(SchemaError, match="category .* priority"):
        select_labelled_tickets(df.select("text"))


def test_stratified_split_holds_out_20_percent_per_category(spark, mixed_dir):
    rows = preparation.stratified_split(spark, mixed_dir).collect()
    category_counts = Counter(
        row.category for row in preparation.training_rows(spark, mixed_dir).collect()
    )
    test_counts = Counter(row.category for row in rows if row.split == "test")
    assert Counter(row.category for row in rows) == category_counts
    for row in rows:
        assert row.category_rows == category_counts[row.category]
        assert (
            row.category_test_rows
            == test_counts[row.category]
            == round(row.category_rows / 5)
        )


def test_stratified_split_is_random_and_independent_of_partitioning(spark, as_if_large):
    label = expr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 3 THEN 'two' WHEN id < 6 THEN 'three' ELSE 'hot' END"
    )
    tickets_df = spark.range(5006).select(
        col("id").alias("ticket_id"), label.alias("category")
    )
    test_rows, repartitioned_test_rows = (
        collect_sorted_rows(
            with_stratified_split(df, "category").where("split = 'test'")
        )
        for df in (tickets_df, tickets_df.repartition(7))
    )
    assert test_rows == repartitioned_test_rows
    assert Counter(row[1] for row in test_rows) == {"hot": 1000, "three": 1}
    assert 400 < sum(row[0] < 2500 for row in test_rows) < 600


def test_random_split_is_stable_when_tickets_are_added(spark, sample_dir):
    rows = collect_sorted_rows(preparation.random_split(spark, sample_dir))
    assert sum(split == "test" for _, split in rows) == pytest.approx(
        len(rows) / 5, abs=2 * len(rows) ** 0.5
    )
    subset_df = (
        read_table(spark, sample_dir, "ticket_history")
        .where("channel = 'Email'")
        .select("ticket_id")
    )
    assert set(collect_sorted_rows(with_random_split(subset_df))) < set(rows)

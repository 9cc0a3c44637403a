"""Tests for tiling oversized blocks: candidate pair coverage and row replication."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ticketmill.llm.tiles import (
    TILE_KEYS,
    assign_tiles,
    assign_parts_by_keys,
    assign_tiles_by_keys,
)


def build_keyed_tiles(df, capacity):
    return assign_tiles_by_keys(
        assign_parts_by_keys(df, "block", lit(1), capacity),
        "block",
        df.select("member"),
    )


def get_max_and_total_tile_rows(tiled_df):
    return (
        tiled_df.groupBy("block", *TILE_KEYS)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )


def test_core_rows_are_tiled_only_against_non_core_rows_in_same_block(spark):
    core_expr = "if(id % 2 = 0 AND id < 100, NULL, 7) AS core"
    df = spark.range(20_000).selectExpr("id AS member", "id % 2 AS block", core_expr)
    tiled_df = assign_tiles(df, "block", lit(1), 100)
    max_rows, total_rows = get_max_and_total_tile_rows(tiled_df)
    assert max_rows < 200 and total_rows == 9950 + 50 * 101


def test_members_sharing_a_key_are_paired_once_unless_both_are_core(spark):
    rng = random.Random(3)
    rows = [
        (member, member % 2, rng.choice([None, None, 7]), rng.sample(range(150), 2))
        for member in range(400)
    ]
    df = spark.createDataFrame(
        rows, "member long, block long, core long, keys array<long>"
    )
    rows_by_tile = defaultdict(list)
    for row in sorted(build_keyed_tiles(df, 10).collect(), key=lambda row: row.member):
        rows_by_tile[row.block, row.low_part, row.high_part].append(row)
    pair_counts = Counter(
        (a.member, b.member)
        for (_, low_part, high_part), tile_rows in rows_by_tile.items()
        for a, b in combinations(tile_rows, 2)
        if low_part == high_part or a.is_low != b.is_low
    )
    candidates = [
        (a, b)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and set(a[3]) & set(b[3])
    ]
    assert all(pair_counts[a[0], b[0]] == (None in (a[2], b[2])) for a, b in candidates)
    assert max(pair_counts.values()) == 1 and max(map(len, rows_by_tile.values())) <= 20


def test_long_chain_of_clusters_avoids_all_pairs_comparison(spark):
    keys_expr = (
        "if(id % 20 = 0, array(id DIV 20, id DIV 20 + 1), array(id DIV 20)) AS keys"
    )
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS member", "1L AS block", "bigint(NULL) AS core", keys_expr
    )
    max_rows, total_rows = get_max_and_total_tile_rows(build_keyed_tiles(df, 100))
    # Each cluster is paired with its own part, one bridging row's part on average, and rarely a third.
    # Pairing all parts would replicate each row 200 times.
    assert max_rows <= 200 and total_rows < 3 * 20_000


def test_only_non_core_members_sharing_a_key_are_replicated_to_core_tiles(spark):
    columns = [
        "id AS member",
        "1L AS block",
        "if(id < 50, NULL, 7L) AS core",
        "array(if(id < 40, 1L, 2L)) AS keys",
    ]
    assert get_max_and_total_tile_rows(
        build_keyed_tiles(spark.range(10_050).selectExpr(*columns), 100)
    ) == (110, 50 + 100 * 110)

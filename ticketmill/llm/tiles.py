"""Pairwise comparison within groups, tiled so that task size stays bounded for any group size.

An oversized group is split into parts, and each pair of parts forms a tile, so every pair of rows is compared in
exactly one tile. Tiles do not emit pairs: they output one row per member, with a link count and one spanning edge.

Rows in the same `core` lie within half the distance threshold of a common centre, so by the triangle inequality
they are all linked. These links are counted without comparisons, and parts of a core are not paired with each
other. A dense cluster of near-duplicates therefore takes linear rather than quadratic time.

When rows can only link if their `keys` overlap, each row is sent only to the parts that contain one of its keys.
A sparse group, such as a chain of revisions or many loosely connected small clusters, then takes linear time too.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ticketmill.llm.components import connected_components, find_local_roots
from ticketmill.operators.joins import LookupTable, broadcast_if_small
from ticketmill.operators.ranking import with_running_total
from ticketmill.workspace import checkpoint

TILE_KEYS = ("low_part", "high_part")
LINK_SUMMARY_SCHEMA = "member long, links long, root long"
_TILE_ASSIGNMENT_EXPRS = (
    "least(part, other_part) AS low_part",
    "greatest(part, other_part) AS high_part",
    "part <= other_part AS is_low",
)


def assign_tiles(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Replicate each `member` to the tiles of its part (total weight about `capacity`); `is_low` marks its side."""
    core_weights = df.groupBy(group_col, "core").agg(F.sum(weight).alias("weight"))
    largest_core = F.max(when(isnotnull("core"), struct("weight", "core")))
    oversized_groups = (
        core_weights.groupBy(group_col)
        .agg(F.sum("weight").alias("total"), largest_core.alias("main"))
        .where(col("total") > capacity)
        .selectExpr(
            group_col,
            "main.core AS main_core",
            f"ceil(main.weight / {capacity}) AS core_parts",
            f"ceil((total - coalesce(main.weight, 0)) / {capacity}) AS loose_parts",
        )
    )
    in_core = expr("coalesce(core = main_core, false)")
    member_hash = xxhash64("member", lit("part"))
    part = when(in_core, pmod(member_hash, "core_parts")).otherwise(
        col("core_parts") + pmod(member_hash, "loose_parts")
    )
    other_parts = sequence(
        when(in_core, col("core_parts")).otherwise(0),
        expr("core_parts + loose_parts - 1"),
    )
    return (
        df.join(broadcast_if_small(checkpoint(oversized_groups)), group_col, "left")
        .fillna({"core_parts": 0, "loose_parts": 1})
        .where("loose_parts > 0")
        .select(
            *df.columns, part.alias("part"), explode(other_parts).alias("other_part")
        )
        .selectExpr(*df.columns, *_TILE_ASSIGNMENT_EXPRS)
    )


def assign_parts_by_keys(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Assign each `member` to a `part` of its group and checkpoint the result.

    Each group must have at most one core, whose parts get negative numbers. Parts are filled in min-hash order of
    `keys` to co-locate likely matches. A part exceeds `capacity` by less than the weight of one member.
    """
    with_minhash = df.withColumn(
        "anchor", array_min(transform("keys", lambda key: xxhash64(key)))
    )
    with_totals = with_running_total(
        with_minhash, [group_col, "core"], ["anchor", "member"], weight
    )
    part_index = expr(f"weight_before DIV {capacity}")
    part = when(isnull("core"), part_index).otherwise(-1 - part_index)
    return checkpoint(with_totals.select(*df.columns, part.alias("part")))


def assign_tiles_by_keys(
    parts: DataFrame, group_col: str, payloads: DataFrame
) -> DataFrame:
    """Assign tiles to `assign_parts_by_keys` output. Only members with a common key are guaranteed to share a tile.

    The large per-member `payloads` are joined last. A non-core member is matched with the core as a whole, and is
    replicated to the core's parts only after that join has distributed the members across all tasks.
    """
    part_keys = parts.select(group_col, explode("keys").alias("key"), "part").distinct()
    part_pairs = (
        part_keys.join(
            part_keys.where("part >= 0").toDF(group_col, "key", "higher"),
            [group_col, "key"],
        )
        .where("part < higher")
        .selectExpr(
            group_col, "key", "stack(2, part, higher, higher, part) AS (part, other)"
        )
        .groupBy(group_col, "part", greatest("other", lit(-1)))
        .agg(
            collect_set("key").alias("shared"),
            F.min("other").alias("first"),
            F.max("other").alias("last"),
        )
    )
    columns = parts.drop("keys", "part").columns
    cross_part = parts.join(part_pairs, [group_col, "part"]).where(
        arrays_overlap("keys", "shared")
    )
    same_part = parts.where("part >= 0").selectExpr(
        *columns, "part", "part AS first", "part AS last"
    )
    return (
        same_part.union(cross_part.select(same_part.columns))
        .join(payloads, "member")
        .withColumn("other_part", explode(sequence("first", "last")))
        .selectExpr(*columns, *_TILE_ASSIGNMENT_EXPRS, *payloads.drop("member").columns)
    )


def tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both sides of a tile, and a mask that selects each candidate pair once."""
    is_low = tile["is_low"].to_numpy()
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(~is_low)
    pair_mask = np.ones((len(low), len(high)), bool)
    if tile["low_part"][0] == tile["high_part"][0]:
        high = low
        pair_mask = ~np.tri(len(low), dtype=bool)
    if tile["core"].null_count < len(tile):
        # A null core becomes NaN, which compares unequal to everything.
        cores = (
            tile["core"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy(zero_copy_only=False)
        )
        pair_mask &= cores[low, None] != cores[high]
    return low, high, pair_mask


def summarize_cores(members: DataFrame) -> DataFrame:
    """Summarize links within cores as `LINK_SUMMARY_SCHEMA`, given materialized `member`, `copies` and `core`."""
    core_members = members.select("member", "copies", "core").where("core IS NOT NULL")
    cores = checkpoint(
        core_members.groupBy("core").agg(
            F.sum("copies").alias("size"), F.min("member").alias("root")
        )
    )
    return (
        LookupTable(cores, "core")
        .attach_to(core_members, "member")
        .selectExpr("member", "size - copies AS links", "root")
    )


def summarize_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize a tile's links `(left[i], right[i])` as `LINK_SUMMARY_SCHEMA`, weighting each row by `copies`."""
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    linked = np.flatnonzero(link_counts)
    roots = find_local_roots(len(ids), left, right)
    return pa.record_batch(
        {
            "member": ids[linked],
            "links": link_counts[linked].astype(np.int64),
            "root": ids[roots[linked]],
        }
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Return each linked `member` with its total `links` across tiles and the smallest id in its `component`."""
    summaries = checkpoint(summaries)
    components = connected_components(summaries.select("member", "root")).toDF(
        "member", "component"
    )
    totals = summaries.groupBy("member").agg(F.sum("links").alias("links"))
    return totals.join(components, "member", "left").withColumn(
        "component", coalesce("component", "member")
    )

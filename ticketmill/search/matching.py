"""Distributed top-k matching of queries against members. Each task returns k hits per query, never all pairs.

A member table within the size limits is broadcast. A larger one is partitioned into cells by its index, queries
are routed to their candidate cells, and large cells are split into tiles of bounded size.
For exhaustive searches, or when both sides of a cell exceed the tile size, replication across tiles would grow
with the product of the two sides. Those rows are instead stored once and matched block by block.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from ticketmill.functions.literals import create_local_df
from ticketmill.operators.joins import (
    LookupTable,
    broadcast_if_small,
    get_broadcast_limit,
    get_shuffle_partitions,
)
from ticketmill.operators.ranking import first_per_key, top_per_key
from ticketmill.search.blocks import match_blocks, store_blocks
from ticketmill.search.scoring import (
    HIT_COLUMNS,
    HIT_SCHEMA,
    Measure,
    Points,
    best_hits,
)
from ticketmill.workspace import checkpoint, upload_package

TILE_SETTING = "spark.ticketmill.search.tileRows"
DEFAULT_TILE_ROWS = 32_768
# Members are replicated for every probe slice, so smaller slices are not worth the overhead.
_MIN_SLICE_ROWS = 2048
# Approximate bytes per task: queries held in memory, and members scanned when there are few queries.
_HELD_BYTES, _STRIPE_BYTES = 32 << 20, 512 << 20
_TASKS_PER_CORE = 4


def _content_hash(rows: DataFrame) -> Column:
    """Return a 128-bit hash of all columns except `id`, aliased as `point`."""
    return struct(
        *[xxhash64(lit(seed), *rows.drop("id").columns) for seed in (0, 1)]
    ).alias("point")


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of a row's id and vector columns."""
    widths = {
        name: 4 if dtype in ("array<float>", "array<int>") else 8
        for name, dtype in rows.drop("id", "cell").dtypes
    }
    return sum((size(name) * width for name, width in widths.items()), lit(16))


def _measure_rows(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated total size in bytes."""
    return rows.agg(count("*"), zeroifnull(F.sum(_row_bytes(rows)))).first()


def _min_id_per_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by `point`, keeping the lowest id, so a frequent hash does not skew the shuffle."""
    for batch in batches:
        id_order = batch["id"].to_numpy().argsort()
        hashes = np.column_stack(
            [hash_part.to_numpy() for hash_part in batch["point"].flatten()]
        )
        yield batch.take(
            id_order[np.unique(hashes[id_order], axis=0, return_index=True)[1]]
        )


def search_distinct_queries(
    queries: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `search` on the deduplicated queries and propagate each `Members.result` to the duplicates."""
    hashed = queries.select("*", _content_hash(queries))
    representatives = first_per_key(hashed, ["point"], ["id"]).withColumn(
        "leads", lit(True)
    )
    # Checkpoint both branches in one plan so they reuse the queries' upstream shuffles.
    combined = checkpoint(
        representatives.unionByName(
            hashed.select("id", "point"), allowMissingColumns=True
        )
    )
    distinct = combined.where("leads").drop("leads")
    query_hashes = combined.where("leads IS NULL").select("id", "point")
    return _propagate_to_duplicates(
        search(distinct.drop("point")), distinct, query_hashes
    )


def _propagate_to_duplicates(
    result: DataFrame, distinct: DataFrame, query_hashes: DataFrame
) -> DataFrame:
    """Copy each `distinct` query's hits to all queries with the same `point` in the checkpointed `query_hashes`."""
    hit = struct("hit_rank", "member_id", "score")
    hits = result.groupBy(col("query_id").alias("id")).agg(
        collect_list(hit).alias("hits")
    )
    hits_by_hash = LookupTable(
        checkpoint(hits.join(distinct, "id").select("point", "hits")), "point"
    )
    return hits_by_hash.attach_wide(query_hashes, "id", is_stored=True).selectExpr(
        "id AS query_id", "inline(hits)"
    )


class Members:
    """The indexed side of a top-k search: rows with an `id` and the columns that `measure` compares."""

    def __init__(self, rows: DataFrame, measure: Measure, k: int):
        self.spark = rows.sparkSession
        self.rows = rows
        self.measure = measure
        self.k = k
        upload_package(self.spark)
        self.tile_rows = int(self.spark.conf.get(TILE_SETTING, str(DEFAULT_TILE_ROWS)))
        self.count, self._size = _measure_rows(rows)
        self.fit_in_a_task = (
            self.count <= self.tile_rows and self._size <= get_broadcast_limit(rows)
        )

    @classmethod
    def thinned(cls, rows: DataFrame, measure: Measure, k: int) -> "Members":
        """Build members from the k lowest ids per distinct vector. Duplicates always tie, so no others can rank."""
        pruned = top_per_key(
            rows.select("*", _content_hash(rows)), ["point"], ["id"], k, "_copy"
        )
        return cls(checkpoint(pruned.select(rows.columns)), measure, k)

    @cached_property
    def _broadcast(self):
        return self.spark.sparkContext.broadcast(self.rows.toArrow())

    @cached_property
    def _blocks(self) -> DataFrame:
        return store_blocks(self.rows.withColumn("cell", lit(0)), self.tile_rows)

    def match_all(self, queries: DataFrame) -> DataFrame:
        """Match queries against all members, broadcast if they `fit_in_a_task` and otherwise read in blocks."""
        if not self.count:
            return create_local_df(self.spark, [], HIT_COLUMNS)
        if not self.fit_in_a_task:
            return self._match_stripes(
                queries.withColumn("cell", lit(0)), self._blocks, self._size
            )
        members = self._broadcast
        measure = self.measure
        k = self.k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            points = Points.from_arrow(members.value)
            for batch in batches:
                yield from best_hits(pa.table(batch), points, measure, k)

        return queries.repartition(get_shuffle_partitions(queries), "id").mapInArrow(
            search_partition, HIT_COLUMNS
        )

    def search_blocks(self, queries: DataFrame) -> DataFrame:
        """Return the `result` over all members, searching duplicate queries once. Evaluates `queries` twice.

        A single shuffle of the query vectors both co-locates duplicates and distributes the queries across tasks.
        """
        hashed = queries.select("*", _content_hash(queries))
        query_hashes = checkpoint(
            hashed.select("id", "point", _row_bytes(queries).alias("bytes"))
        )
        distinct = checkpoint(
            query_hashes.groupBy("point", "bytes").agg(F.min("id").alias("id"))
        )
        probe_count, probe_bytes = distinct.agg(count("*"), F.sum("bytes")).first()
        if not probe_count:
            return self.result(create_local_df(self.spark, [], HIT_COLUMNS))
        num_slices = self._slices(probe_count, probe_bytes)
        partitioned = hashed.mapInArrow(_min_id_per_hash, hashed.schema).repartition(
            num_slices, "point"
        )
        probes = first_per_key(partitioned, ["point"], ["id"]).select(
            lit(0).alias("cell"), *self.rows.columns
        )
        hits = self._match_slices(probes, num_slices, self._blocks, self._size)
        return _propagate_to_duplicates(
            self.result(hits), distinct, query_hashes.drop("bytes")
        )

    def _slices(self, probe_count: int, probe_bytes: int) -> int:
        """Return the number of equal probe slices needed for each to fit in a task and to keep all cores busy."""
        min_slices = math.ceil(probe_bytes / _HELD_BYTES)
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            min_slices,
            min(
                cores * math.ceil(min_slices / cores),
                probe_count // min(_MIN_SLICE_ROWS, self.tile_rows),
            ),
        )

    def _match_slices(
        self, probes: DataFrame, num_slices: int, blocks: DataFrame, member_bytes: int
    ) -> DataFrame:
        """Match `probes`, already in `num_slices` partitions sorted by `cell`, against each stripe of `blocks`.

        Every stripe adds k hits per probe to the shuffle, so the stripe count is capped at what keeps the cores busy.
        """
        target_tasks = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        stripes = blocks.coalesce(
            math.ceil(min(member_bytes / _STRIPE_BYTES, target_tasks / num_slices))
        )
        return match_blocks(
            store_blocks(probes, self.tile_rows), stripes, self.measure, self.k
        )

    def _match_stripes(
        self, probes: DataFrame, blocks: DataFrame, member_bytes: int
    ) -> DataFrame:
        """Match `probes` against the stored member `blocks`. Evaluates `probes` several times."""
        probes = probes.select("cell", *self.rows.columns)
        probe_count, probe_bytes = _measure_rows(probes)
        if not probe_count:
            return create_local_df(self.spark, [], HIT_COLUMNS)
        num_slices = self._slices(probe_count, probe_bytes)
        partitioned = probes.repartitionByRange(
            num_slices, "cell", "id"
        ).sortWithinPartitions("cell")
        return self._match_slices(partitioned, num_slices, blocks, member_bytes)

    def match_cells(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Match `probes` against the `members` in the same `cell`. Both inputs are evaluated several times."""
        grid = self._grid(probes, members)
        hits = self._match_tiles(
            probes,
            members,
            broadcast_if_small(grid.where("NOT crowded").drop("crowded")),
        )
        hot_cells = grid.where("crowded").select("cell")
        if hot_cells.isEmpty():
            return hits
        # Safe to broadcast: there is at most one hot cell per full tile of members.
        hot_cells = broadcast(hot_cells)
        probes, members = (
            df.join(hot_cells, "cell").select("cell", *self.rows.columns)
            for df in (probes, members)
        )
        _, member_bytes = _measure_rows(members)
        partitioned = members.repartitionByRange(
            math.ceil(member_bytes / _HELD_BYTES), "cell", "id"
        ).sortWithinPartitions("cell")
        return hits.unionByName(
            self._match_stripes(
                probes, store_blocks(partitioned, self.tile_rows), member_bytes
            )
        )

    def _match_tiles(
        self, probes: DataFrame, members: DataFrame, grid: DataFrame
    ) -> DataFrame:
        measure, k = self.measure, self.k

        def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
            """Group rows by tile, hashing each to one slice of its own side and replicating it across the other's."""
            tile_columns = {
                f"tile_{hash_axis}": pmod(xxhash64("id"), hash_axis),
                f"tile_{replicate_axis}": explode(
                    sequence(lit(0), col(replicate_axis) - 1)
                ),
            }
            keys = ["cell", *sorted(tile_columns)]
            rows = (
                df.join(grid, "cell")
                .withColumns(tile_columns)
                .select(*keys, *self.rows.columns)
            )
            return rows.repartition(get_shuffle_partitions(df), *keys).groupBy(keys)

        def search_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
            hits = (
                best_hits(tile_queries, Points.from_arrow(tile_members), measure, k)
                if len(tile_members)
                else []
            )
            return pa.Table.from_batches(hits, HIT_SCHEMA)

        tiles = group_by_tile(probes, "across", "down").cogroup(
            group_by_tile(members, "down", "across")
        )
        return tiles.applyInArrow(search_tile, HIT_COLUMNS)

    def _grid(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Compute the number of probe slices (`across`) and member slices (`down`) for each cell.

        Probe slices shrink below the tile size to keep a skewed cell from causing stragglers, but never below the
        number of members replicated to each. A cell is flagged `crowded` if both sides exceed the tile size.
        """
        probe_counts = probes.groupBy("cell").count()
        target_rows = greatest(
            F.sum("count") / (4 * get_shuffle_partitions(probes)), lit(_MIN_SLICE_ROWS)
        )
        slice_rows = least(
            greatest(probe_counts.agg(target_rows).scalar(), "members"),
            lit(self.tile_rows),
        )
        grid = probe_counts.join(
            members.groupBy("cell").agg(count("*").alias("members")), "cell"
        ).select(
            "cell",
            ceil(col("count") / slice_rows).alias("across"),
            ceil(col("members") / self.tile_rows).alias("down"),
            (least("count", "members") > self.tile_rows).alias("crowded"),
        )
        return checkpoint(grid)

    def ranked(self, hits: DataFrame) -> DataFrame:
        """Merge per-task hits into the top k for each query and add `hit_rank`."""
        return top_per_key(
            hits, ["query_id"], ["cost", "member_id"], self.k, "hit_rank"
        )

    def result(self, hits: DataFrame) -> DataFrame:
        """Return (query_id, hit_rank, member_id, score) for each query's top k hits."""
        return self.ranked(hits).select("query_id", "hit_rank", "member_id", "score")

    def with_cost_to_beat(
        self, queries: DataFrame, ranked_hits: DataFrame
    ) -> DataFrame:
        """Add `to_beat`, the cost of each query's current k-th hit, or null if it has fewer than k hits."""
        kth_costs = ranked_hits.where(col("hit_rank") == self.k).selectExpr(
            "query_id AS id", "cost AS to_beat"
        )
        return queries.join(kth_costs, "id", "left")

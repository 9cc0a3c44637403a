"""Exact Jaccard similarity self-join on word n-grams (shingles), using vertical partitioning.

Shingles are range-partitioned into fragments by their 64-bit hash (Rong et al., 2017). Each document's shingle
set is split into one segment per fragment, and the overlap of two sets is the sum of their segment overlaps.
Every stage processes one fragment at a time, and none introduces false negatives:

1. Deduplication. Identical sets are collapsed, with the smallest id as their representative.
2. Prefiltering. Each of the leading fragments counts the shingles that are unique to one document. A document
   with too many unique shingles cannot match any other, which eliminates most of a corpus.
3. Blocking. Each fragment computes shingle document frequencies over the remaining sets. Two matching sets must
   share one of their rarest shingles (prefix filtering), and sets connected this way form a block. Boilerplate
   is never rare, so it only connects documents that contain little else.
4. Verification. Sets that share a prefix shingle are compared in a tile of their block, where the partial
   overlaps of each fragment are counted and summed per pair. Pairs that can no longer reach the threshold are
   pruned between fragments.

Shingles are pre-aggregated per batch and shuffled as packed arrays. This limits skew: even a very common shingle
adds at most one entry per batch to its fragment. Only stage 4 has superlinear cost, when many loosely similar
sets share their rarest shingles. That work is distributed over bounded `tiles`, which skip comparisons within
the block's core.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from ticketmill.errors import ConfigurationError
from ticketmill.llm import tiles
from ticketmill.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)
from ticketmill.llm.components import connected_components, build_spanning_stars
from ticketmill.llm.identity import deduplicate_by_id, filter_by_ids
from ticketmill.llm.shingles import shingle_sets
from ticketmill.llm.tasks import (
    Batches,
    map_column,
    select_id_and_text,
    map_batches,
    map_groups,
    iter_key_groups,
    slice_batches,
)
from ticketmill.operators.joins import LookupTable, broadcast_if_small, salted_join
from ticketmill.operators.ranking import top_per_key
from ticketmill.workspace import checkpoint

BATCH_SHINGLES = 1 << 19
TILE_SETS = 1024
TILE_SHINGLES = 1 << 22
OVERLAP_FRAGMENTS = 8
_PREFILTER_BYTES = 4 << 20
_MATRIX_COLUMNS = 2048
_CENTROID_SAMPLE_SETS = 15


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (its number of direct matches). The threshold is treated as a decimal fraction and
    compared in integer arithmetic, so pairs exactly at the threshold match. Texts that are null or contain no
    words never match. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "Shingles need at least one word, and the threshold must lie above 0 and up to 1"
        )
    cutoff = Fraction(threshold).limit_denominator(1_000_000)
    documents = deduplicate_by_id(select_id_and_text(documents))
    fingerprint = partial(_compute_set_fingerprints, width=width)
    digests = checkpoint(
        map_column(
            documents,
            F.col("text"),
            fingerprint,
            "n_shingles long, digest binary",
            ["doc_id"],
        )
    )
    representatives = checkpoint(
        digests.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )

    candidates = _prefilter_candidates(documents, representatives, width, cutoff)
    serialize = partial(_serialize_shingle_sets, width=width)
    sets = checkpoint(
        map_column(
            filter_by_ids(documents, candidates),
            F.col("text"),
            serialize,
            "set binary",
            ["doc_id"],
        )
    )
    members = checkpoint(
        _blocks(sets, cutoff).join(representatives.drop("digest"), "doc_id")
    )
    members = _with_cores(sets, members, cutoff, tile_sets).withColumnRenamed(
        "doc_id", "member"
    )
    weight = greatest("n_shingles", lit(TILE_SHINGLES // tile_sets))
    parts = tiles.assign_parts_by_keys(members, "block", weight, TILE_SHINGLES)
    summaries = _count_overlaps(sets, parts, cutoff).union(tiles.summarize_cores(parts))

    links = tiles.merge_summaries(summaries)
    clusters = representatives.selectExpr("digest", "doc_id AS member", "copies").join(
        links, "member", "left"
    )
    return salted_join(digests, clusters, "digest", "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, coalesce(component, member)) AS component_id",
        "if(n_shingles = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `cluster_by_jaccard` cluster: the document with the smallest id, with all its columns."""
    documents = deduplicate_by_id(documents)
    duplicates = cluster_by_jaccard(documents, width, threshold).where(
        "doc_id != component_id"
    )
    return filter_by_ids(documents, duplicates, "anti")


def _compute_set_fingerprints(texts: pa.Array, width: int) -> list:
    sets = shingle_sets(texts, width)
    return [
        sets.lengths,
        [
            hashlib.blake2b(sets.row(row), digest_size=16).digest()
            for row in range(sets.size)
        ],
    ]


def _serialize_shingle_sets(texts: pa.Array, width: int) -> list:
    return [shingle_sets(texts, width).to_binary()]


def _assign_fragments(shingles: np.ndarray, num_fragments: int) -> np.ndarray:
    """Return each shingle's fragment index, splitting the hash space into `num_fragments` equal ranges."""
    return (
        (shingles >> np.uint64(32)) * np.uint64(num_fragments) >> np.uint64(32)
    ).astype(np.int64)


def _pack_by_fragment(fragment_ids: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack entries into one row per fragment. The input must be sorted by fragment."""
    starts = run_starts(fragment_ids)
    offsets = np.append(starts, len(fragment_ids))
    return {"fragment": fragment_ids[starts]} | {
        name: Ragged(data, offsets).to_binary() for name, data in columns.items()
    }


def _compute_batch_count(shingles: int | None) -> int:
    return max(OVERLAP_FRAGMENTS, math.ceil((shingles or 0) / BATCH_SHINGLES))


def _prefilter_candidates(
    documents: DataFrame, representatives: DataFrame, width: int, cutoff: Fraction
) -> DataFrame:
    """Filter out representatives that have too many unique shingles to match another document.

    A set of size n shares at least `cutoff * n` shingles with any match. Only the leading fragments are scanned,
    enough to eliminate a document whose shingles are 40% unique. Within a fragment, hashes are truncated to
    32 bits; a collision can only cause a false positive, which the next stage removes.
    """
    num_fragments, num_buckets = map(
        _compute_batch_count,
        representatives.agg(F.sum("n_shingles"), F.sum("n_shingles") / 8).first(),
    )
    num_leading = math.ceil(num_fragments * (1 - cutoff) * 5 / 2)

    def partition_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_PREFILTER_BYTES):
            sets = shingle_sets(batch["text"], width)
            sets = sets.where(
                _assign_fragments(sets.values, num_fragments) < num_leading
            )
            order = np.argsort(sets.values)
            starts = run_starts(sets.values[order])
            first_indices = order[starts]
            entries = _pack_by_fragment(
                _assign_fragments(sets.values[first_indices], num_fragments),
                names=sets.values[first_indices].astype(np.uint32),
                holders=batch["doc_id"].to_numpy()[sets.owners()[first_indices]],
                is_single=run_lengths(starts, len(order)) == 1,
            )
            yield pa.record_batch(entries)

    def count_unique_shingles(fragment: pa.Table) -> Batches:
        hashes = Ragged.of_bytes(fragment["names"], np.uint32).values
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        singletons = order[starts[run_lengths(starts, len(order)) == 1]]
        singletons = singletons[
            Ragged.of_bytes(fragment["is_single"], bool).values[singletons]
        ]
        doc_ids, counts = np.unique(
            Ragged.of_bytes(fragment["holders"], np.int64).values[singletons],
            return_counts=True,
        )
        buckets = _assign_fragments(mix64(doc_ids.view(np.uint64)), num_buckets)
        order = np.argsort(buckets, kind="stable")
        yield pa.record_batch(
            _pack_by_fragment(
                buckets[order],
                doc_ids=doc_ids[order],
                own=counts[order].astype(np.int32),
            )
        )

    def sum_unique_counts(bucket: pa.Table) -> Batches:
        doc_ids = Ragged.of_bytes(bucket["doc_ids"], np.int64)
        counts = Ragged.of_bytes(bucket["own"], np.int32)
        doc_ids, _, counts = _sum_by_key(doc_ids.values, counts.values)
        yield pa.record_batch({"doc_id": doc_ids, "own": counts})

    entries = map_batches(
        documents,
        partition_shingles,
        "fragment long, names binary, holders binary, is_single binary",
    )
    partial_counts = map_groups(
        entries,
        ["fragment"],
        count_unique_shingles,
        "fragment long, doc_ids binary, own binary",
    )
    unique_counts = map_groups(
        partial_counts, ["fragment"], sum_unique_counts, "doc_id long, own int"
    )
    max_overlap = F.col("n_shingles") - zeroifnull("own")
    return (
        representatives.where("n_shingles > 0")
        .join(unique_counts, "doc_id", "left")
        .where(
            max_overlap * cutoff.denominator >= F.col("n_shingles") * cutoff.numerator
        )
    )


def _blocks(sets: DataFrame, cutoff: Fraction) -> DataFrame:
    """Assign a `block` to each `doc_id` that shares one of its rarest shingles; matching sets get the same block.

    Each batch of sets looks up its distinct shingles in the fragments and receives their frequency sort keys
    (`rarities`) in the same order. A set's blocking `keys` are the sort keys of its shared prefix shingles, so
    matching sets always have a key in common.
    """
    num_batches = _compute_batch_count(sets.agg(F.sum(length("set") / 8)).first()[0])
    batched = sets.withColumn("batch", pmod(xxhash64("doc_id"), lit(num_batches)))

    def count_batch_frequencies(batch: pa.Table) -> Batches:
        batch_sets = Ragged.of_bytes(batch["set"], np.uint64)
        id_hashes = mix64(batch["doc_id"].to_numpy().astype(np.uint64)).astype(
            np.uint32
        )[batch_sets.owners()]
        shingles, _, doc_freqs, id_hashes = _sum_by_key(
            batch_sets.values, np.ones(len(id_hashes), np.uint32), id_hashes
        )
        entries = _pack_by_fragment(
            _assign_fragments(shingles, num_batches),
            shingles=shingles,
            holders=doc_freqs,
            marks=id_hashes,
        )
        yield pa.record_batch(
            {"batch": pa.repeat(batch["batch"][0], len(entries["fragment"]))} | entries
        )

    def compute_sort_keys(fragment: pa.Table) -> Batches:
        shingles = Ragged.of_bytes(fragment["shingles"], np.uint64)
        partial_sums = [
            Ragged.of_bytes(fragment[name], np.uint32).values
            for name in ("holders", "marks")
        ]
        _, inverse, doc_freqs, id_hashes = _sum_by_key(shingles.values, *partial_sums)
        # Order by document frequency, then by a hash of the document ids. Shingles unique to one set get key 0.
        distinct_keys = np.where(
            doc_freqs == 1, 0, doc_freqs.astype(np.int64) << 32 | id_hashes
        )
        sort_keys = Ragged(distinct_keys[inverse], shingles.offsets).to_binary()
        yield from fragment.select(["batch", "fragment"]).append_column(
            "rarities", sort_keys
        ).to_batches()

    def build_prefix_edges(batch: pa.Table) -> Batches:
        key_rows = batch.filter(batch["fragment"].is_valid()).sort_by("fragment")
        batch = batch.filter(batch["doc_id"].is_valid())
        batch_sets = Ragged.of_bytes(batch["set"], np.uint64)
        _, inverse = _sum_by_key(batch_sets.values)
        sort_keys = Ragged(
            Ragged.of_bytes(key_rows["rarities"], np.int64).values[inverse],
            batch_sets.offsets,
        )
        for row in range(sort_keys.size):
            sort_keys.row(row).sort()
        prefix_lens = (
            batch_sets.lengths
            * (cutoff.denominator - cutoff.numerator)
            // cutoff.denominator
            + 1
        )
        prefixes = Ragged(
            sort_keys.values[concat_ranges(batch_sets.offsets[:-1], prefix_lens)],
            lengths_to_offsets(prefix_lens),
        )
        doc_ids = batch["doc_id"].to_numpy()
        keys = prefixes.where(prefixes.values != 0).without_repeats()
        # Keys and documents are nodes of one graph. A key colliding with an id only merges two blocks, losing no matches.
        nodes, roots = build_spanning_stars(doc_ids[keys.owners()], -keys.values)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": roots,
                "keys": pa.nulls(len(nodes), pa.list_(pa.int64())),
            }
        )
        yield pa.record_batch(
            {"node": doc_ids, "root": doc_ids, "keys": keys.to_lists()}
        ).filter(keys.lengths > 0)

    counts_schema = (
        "batch long, fragment long, shingles binary, holders binary, marks binary"
    )
    partial_counts = map_groups(
        batched, ["batch"], count_batch_frequencies, counts_schema
    )
    batch_keys = map_groups(
        partial_counts,
        ["fragment"],
        compute_sort_keys,
        "batch long, fragment long, rarities binary",
    )
    sets_and_keys = batched.unionByName(batch_keys, allowMissingColumns=True)
    edges = checkpoint(
        map_groups(
            sets_and_keys,
            ["batch"],
            build_prefix_edges,
            "node long, root long, keys array<long>",
        )
    )
    return (
        edges.where("keys IS NOT NULL")
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .selectExpr("node AS doc_id", "coalesce(component, node) AS block", "keys")
    )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, the inverse indices (as in `np.unique`), and each column's sum per key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = np.repeat(np.arange(len(starts)), run_lengths(starts, len(keys)))
    return (
        keys[order[starts]],
        inverse,
        *[np.add.reduceat(col[order], starts, dtype=col.dtype) for col in columns],
    )


def _with_cores(
    sets: DataFrame, members: DataFrame, cutoff: Fraction, tile_sets: int
) -> DataFrame:
    """Add a `core` column marking the sets close to the majority-vote centroid of a sample of each large block."""
    large_blocks = checkpoint(
        members.groupBy("block")
        .count()
        .where(F.col("count") > tile_sets)
        .select("block")
    )
    if large_blocks.isEmpty():
        return members.withColumn("core", lit(None).cast("long"))
    core_cutoff = (1 + cutoff) / 2

    def compute_centroid(sample: pa.Table) -> Batches:
        shingles, counts = np.unique(
            Ragged.of_bytes(sample["set"], np.uint64).values, return_counts=True
        )
        yield pa.record_batch(
            {
                "block": [sample["block"][0]],
                "centre": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def filter_core_members(batches: Batches) -> Batches:
        for batch in batches:
            batch_sets, centroids = (
                Ragged.of_bytes(batch[name], np.uint64) for name in ("set", "centre")
            )
            overlap = np.array(
                [
                    len(np.intersect1d(batch_sets.row(row), centroids.row(row), True))
                    for row in range(batch_sets.size)
                ]
            )
            is_core = (
                overlap * core_cutoff.denominator
                >= (batch_sets.lengths + centroids.lengths - overlap)
                * core_cutoff.numerator
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "core": batch["block"]}
            ).filter(is_core)

    candidates = LookupTable(large_blocks, "block").attach_to(
        members.select("doc_id", "block"), "doc_id"
    )
    sample_ids = checkpoint(
        top_per_key(
            candidates, ["block"], [xxhash64("doc_id")], _CENTROID_SAMPLE_SETS, "rank"
        )
    )
    sample_sets = sets.join(broadcast_if_small(sample_ids), "doc_id")
    centroids = LookupTable(
        checkpoint(
            map_groups(
                sample_sets, ["block"], compute_centroid, "block long, centre binary"
            )
        ),
        "block",
    )
    cores = map_batches(
        centroids.attach_to(candidates.join(sets, "doc_id"), "doc_id"),
        filter_core_members,
        "doc_id long, core long",
    )
    return members.join(cores, "doc_id", "left")


def _count_overlaps(sets: DataFrame, parts: DataFrame, cutoff: Fraction) -> DataFrame:
    """Compute the link summaries for all tiles. Tasks process each tile one fragment at a time."""
    tiled = tiles.assign_tiles_by_keys(parts, "block", sets.toDF("member", "set"))
    tile_keys = ["block", *tiles.TILE_KEYS]

    def split_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "set"):
            batch_sets = Ragged.of_bytes(batch["set"], np.uint64)
            segment_ids = batch_sets.owners() * OVERLAP_FRAGMENTS + _assign_fragments(
                batch_sets.values, OVERLAP_FRAGMENTS
            )
            offsets = np.searchsorted(
                segment_ids, np.arange(batch_sets.size * OVERLAP_FRAGMENTS + 1)
            )
            rows, fragments = np.divmod(np.arange(len(offsets) - 1), OVERLAP_FRAGMENTS)
            segments = (
                batch.drop_columns("set")
                .take(rows)
                .append_column("fragment", pa.array(fragments))
            )
            yield segments.append_column(
                "segment", Ragged(batch_sets.values, offsets).to_binary()
            )

    def join_tiles(batches: Batches) -> Batches:
        for _, fragments in groupby(
            iter_key_groups(batches, [*tile_keys, "fragment"]),
            lambda rows: [rows[key][0] for key in tile_keys],
        ):
            yield _join_tile(fragments, cutoff)

    segments = map_batches(
        tiled,
        split_segments,
        tiled.drop("set").schema.add("fragment", "long").add("segment", "binary"),
    )
    ordered = segments.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "fragment", "member"
    )
    return map_batches(ordered, join_tiles, tiles.LINK_SUMMARY_SCHEMA)


def _join_tile(fragments: Iterator[pa.Table], cutoff: Fraction) -> pa.RecordBatch:
    """Sum the partial overlaps of a tile's candidate pairs and summarize the matches.

    Every fragment must contain one segment per set, in the same order.
    """
    first = next(fragments)
    left, right, is_candidate = tiles.tile_pairs(first)
    sizes = first["n_shingles"].to_numpy()
    # overlap / (a + b - overlap) >= p / q is equivalent to overlap >= p * (a + b) / (p + q).
    overlap_needed = -(
        -cutoff.numerator
        * np.add.outer(sizes[left], sizes[right])
        // (cutoff.numerator + cutoff.denominator)
    )
    remaining = sizes.copy()
    for fragment in chain([first], fragments):
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if not len(rows):
            break
        segments = Ragged.of_bytes(fragment["segment"], np.uint64)
        overlap_needed[np.ix_(rows, columns)] -= _count_partial_overlaps(
            segments.take(left[rows]), segments.take(right[columns])
        )
        remaining -= segments.lengths
        is_candidate &= overlap_needed <= np.minimum.outer(
            remaining[left], remaining[right]
        )
    rows, columns = np.nonzero(is_candidate)
    return tiles.summarize_links(
        first["member"].to_numpy(),
        first["copies"].to_numpy(),
        left[rows],
        right[columns],
    )


def _count_partial_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the shingles shared by each pair of left and right segments by multiplying incidence matrices."""
    vocabulary, inverse = _sum_by_key(np.concatenate([left.values, right.values]))
    rows = np.concatenate([left.owners(), right.owners() + left.size])
    is_present = np.zeros((2, len(vocabulary)), bool)
    is_present[(rows >= left.size).astype(np.intp), inverse] = True
    is_common = is_present.all(axis=0)
    rows = rows[is_common[inverse]]
    columns = (np.cumsum(is_common) - 1)[inverse[is_common[inverse]]]
    overlaps = np.zeros((left.size, right.size), np.int64)
    num_columns = int(is_common.sum())
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (left.size + right.size, min(_MATRIX_COLUMNS, num_columns - start)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[: left.size] @ incidence[left.size :].T).astype(np.int64)
    return overlaps

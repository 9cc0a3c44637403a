"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors have similar distance rankings over a fixed set of pivots. Each vector is therefore represented by its
nearest pivots, nearest first, and added to each one's posting list along with that pivot's rank. A query reads the
posting lists of its own nearest pivots, orders the vectors by Spearman's footrule between the two rankings, and
computes exact distances only for the top fraction.

The index is hash-partitioned by id into shards of bounded size, each with its own posting lists. Popular pivots and
duplicate vectors therefore cause no skew, and candidates are never shuffled: query blocks are replicated to every
shard, which returns k rows per query. The fraction to rerank is calibrated against brute-force search.
"""

import logging
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, percentile, pmod, sequence, xxhash64

from ticketmill.llm.arrays import Ragged, lengths_to_offsets
from ticketmill.llm.tasks import Batches, map_batches, map_groups
from ticketmill.llm.vectors import vectors_to_matrix, sample_rows, prepare_vectors
from ticketmill.operators.ranking import top_per_key
from ticketmill.workspace import checkpoint

logger = logging.getLogger(__name__)

NUM_PIVOTS = 1024
POSTED_PIVOT_FRACTION = 1 / 16
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
CALIBRATION_QUERIES = 200
RECALL = 0.97
_MAX_SHARD_ELEMENTS = 1 << 21
_SHARD_SCHEMA = "shard long, ids binary, vectors binary, file_offsets binary, members binary, positions binary"
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index holding the pivots, a DataFrame with one row per shard, and the indexed vector count."""

    pivots: np.ndarray
    shards: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        num_pivots: int = NUM_PIVOTS,
        shard_rows: int = SHARD_ROWS,
    ) -> "PermutationIndex":
        """Index all vectors that `prepare_vectors` accepts. Pivots are chosen from `4 * num_pivots` sampled rows."""
        rows, vector_count, dim = prepare_vectors(embeddings)
        rows = rows.where("vector IS NOT NULL")
        sample = sample_rows(rows, vector_count, 4 * num_pivots)
        pivots = (
            _sample_pivots(vectors_to_matrix(sample["vector"]), num_pivots)
            if vector_count
            else np.zeros((1, dim))
        )

        def index_shard(shard: pa.Table) -> Batches:
            shard = shard.sort_by("vec_id")
            vectors = vectors_to_matrix(shard["vector"])
            nearest = _nearest_pivots(vectors, pivots)
            members, positions = np.divmod(
                np.argsort(nearest, axis=None, kind="stable"), nearest.shape[1]
            )
            arrays = {
                "ids": shard["vec_id"].to_numpy(),
                "vectors": vectors,
                "file_offsets": lengths_to_offsets(
                    np.bincount(nearest.ravel(), minlength=len(pivots))
                ),
                "members": members.astype(np.int32),
                "positions": positions.astype(np.int16),
            }
            yield pa.record_batch(
                {"shard": [shard["shard"][0]]}
                | {name: [data.tobytes()] for name, data in arrays.items()}
            )

        shard_count = max(
            1,
            math.ceil(vector_count / shard_rows),
            math.ceil(vector_count * dim / _MAX_SHARD_ELEMENTS),
        )
        sharded = rows.withColumn("shard", pmod(xxhash64("vec_id"), lit(shard_count)))
        return cls(
            pivots,
            checkpoint(map_groups(sharded, ["shard"], index_shard, _SHARD_SCHEMA)),
            vector_count,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.parquet(f"{path}/shards")
        metadata = [(self.pivots.tolist(), self.size)]
        self.shards.sparkSession.createDataFrame(
            metadata, "pivots array<array<double>>, size long"
        ).write.parquet(f"{path}/pivots")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        """Load a saved index."""
        pivots, size = spark.read.parquet(f"{path}/pivots").first()
        return cls(np.array(pivots), spark.read.parquet(f"{path}/shards"), size)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = RECALL,
        block_rows: int = QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query, excluding the vector with the same id.

        Returns `query_id`, `rank` (one-based), `vec_id` and `score` (exact Euclidean distance); ties go to the
        smaller id. Enough candidates are reranked to reach the target `recall` on a sample of up to
        `CALIBRATION_QUERIES` queries. Queries that `prepare_vectors` rejects for the index's dimension produce no
        rows, other columns are ignored, and an empty index or query set returns an empty result.
        """
        pivots = self.pivots
        queries, query_count, _ = prepare_vectors(queries, pivots.shape[1])
        queries = queries.where("vector IS NOT NULL")
        rerank_fraction = self.share_to_rerank(
            sample_rows(queries, query_count, CALIBRATION_QUERIES), k, recall
        )
        logger.info(
            "Reranking %.1f%% of each shard gives a measured recall of %.2f",
            100 * rerank_fraction,
            recall,
        )

        def search_shard(group: pa.Table) -> Batches:
            shard_table = group.filter(group["ids"].is_valid())
            query_block = group.filter(group["vec_id"].is_valid())
            if len(shard_table) and len(query_block):
                shard = _Shard(shard_table.to_pylist()[0])
                vectors = vectors_to_matrix(query_block["vector"])
                query_args = zip(
                    query_block["vec_id"].to_pylist(),
                    vectors,
                    _nearest_pivots(vectors, pivots),
                    strict=True,
                )
                yield pa.concat_batches(
                    [shard.search(*query, k, rerank_fraction) for query in query_args]
                )

        block_count = max(1, math.ceil(query_count / block_rows))
        max_shard_id = self.shards.agg(F.max("shard")).first()[0] or 0
        replicated_shards = self.shards.withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        query_blocks = queries.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(block_count))
        )
        query_blocks = query_blocks.withColumn(
            "shard", explode(sequence(lit(0), lit(max_shard_id)))
        )
        hits = map_groups(
            replicated_shards.unionByName(query_blocks, allowMissingColumns=True),
            ["shard", "block"],
            search_shard,
            _HITS_SCHEMA,
        )
        return top_per_key(hits, ["query_id"], ["score", "vec_id"], k, "rank").select(
            "query_id", "rank", "vec_id", "score"
        )

    def share_to_rerank(self, sample_queries: pa.Table, k: int, recall: float) -> float:
        """Estimate the fraction of each shard to rerank to reach `recall`, using brute force on the sample queries."""
        if not len(sample_queries):
            return 1.0
        vectors = vectors_to_matrix(sample_queries["vector"])
        query_args = list(
            zip(
                sample_queries["vec_id"].to_pylist(),
                vectors,
                _nearest_pivots(vectors, self.pivots),
                strict=True,
            )
        )

        def brute_force_search(batches: Batches) -> Batches:
            for shard_row in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                shard = _Shard(shard_row.to_pylist()[0])
                yield pa.concat_batches(
                    [shard.true_neighbours(*query, k) for query in query_args]
                )

        hits = map_batches(
            self.shards, brute_force_search, f"{_HITS_SCHEMA}, depth double"
        )
        nearest = top_per_key(hits, ["query_id"], ["score", "vec_id"], k, "rank")
        # Add a margin of two standard errors so that small samples err on the side of reranking more.
        margin = 2 * math.sqrt(recall * (1 - recall) / (len(sample_queries) * k))
        return (
            nearest.agg(percentile("depth", min(1.0, recall + margin))).first()[0]
            or 1.0
        )


class _Shard:
    """One shard's vectors sorted by id, with a posting list of row indices and pivot ranks for each pivot."""

    def __init__(self, record: dict):
        self._ids = np.frombuffer(record["ids"], np.int64)
        self._vectors = np.frombuffer(record["vectors"]).reshape(len(self._ids), -1)
        offsets = np.frombuffer(record["file_offsets"], np.int64)
        self._members = Ragged(np.frombuffer(record["members"], np.int32), offsets)
        self._positions = Ragged(np.frombuffer(record["positions"], np.int16), offsets)

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        query_pivots: np.ndarray,
        k: int,
        rerank_fraction: float,
    ) -> pa.RecordBatch:
        """Rerank the top fraction of the footrule ranking, covering at least `k` other vectors and any cutoff ties."""
        footrules = self.footrules(query_pivots)
        cutoff = (
            min(len(footrules), max(k + 1, math.ceil(rerank_fraction * len(footrules))))
            - 1
        )
        return self._nearest(
            query_id,
            vector,
            np.flatnonzero(footrules <= np.partition(footrules, cutoff)[cutoff]),
            k,
        )[1]

    def true_neighbours(
        self, query_id: int, vector: np.ndarray, query_pivots: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the exact `k` nearest neighbours, each with the minimum rerank fraction that finds it as `depth`."""
        rows, hits = self._nearest(query_id, vector, np.arange(len(self._ids)), k)
        footrules = self.footrules(query_pivots)
        return hits.append_column(
            "depth",
            pa.array(((footrules < footrules[rows, None]).sum(1) + 1) / len(footrules)),
        )

    def footrules(self, query_pivots: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule (the sum of absolute rank differences) from each vector to `query_pivots`.

        A pivot missing from a list of length n is given rank n. Two disjoint lists then have distance
        n (n + 1), and each shared pivot at ranks a and b reduces that by 2 (n - max(a, b)).
        """
        length = len(query_pivots)
        members = self._members.take(query_pivots)
        max_ranks = np.maximum(
            members.owners(), self._positions.take(query_pivots).values
        )
        return length * (length + 1) - 2 * np.bincount(
            members.values, length - max_ranks, len(self._ids)
        )

    def _nearest(
        self, query_id: int, vector: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        rows = rows[self._ids[rows] != query_id]
        differences = self._vectors[rows]
        differences -= vector
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        top_k = np.argsort(distances, kind="stable")[:k]
        columns = {
            "query_id": np.full(len(top_k), query_id),
            "vec_id": self._ids[rows[top_k]],
            "score": distances[top_k],
        }
        return rows[top_k], pa.record_batch(columns)


def _sample_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Sample pivots weighted by squared distance to the nearest earlier pivot (k-means++) to avoid duplicates."""
    rng, pivot_indices = np.random.default_rng(0), [0]
    centred = sample - sample.mean(axis=0)
    sq_norms = np.square(centred).sum(axis=1)
    min_sq_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < num_pivots:
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms
            + sq_norms[pivot_indices[-1]]
            - 2 * (centred @ centred[pivot_indices[-1]]),
        ).clip(0)
        min_sq_distances[pivot_indices[-1]] = 0
        if not 0 < min_sq_distances.sum() < np.inf:
            break
        pivot_indices.append(
            rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum())
        )
    return sample[pivot_indices]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    pivots, length = pivots - centroid, math.ceil(len(pivots) * POSTED_PIVOT_FRACTION)
    nearest = np.empty((len(vectors), length), np.uint16)
    for start, end in pairwise([*range(0, len(vectors), 512), len(vectors)]):
        distances = (
            np.square(pivots).sum(axis=1)
            - 2 * (vectors[start:end] - centroid) @ pivots.T
        )
        top_indices = np.argpartition(distances, length - 1)[:, :length]
        nearest[start:end] = np.take_along_axis(
            top_indices, np.take_along_axis(distances, top_indices, 1).argsort(), 1
        )
    return nearest

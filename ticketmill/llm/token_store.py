"""On-disk storage for a tokenized corpus: a single stream of token ids in `doc_id` order, with random access.

A store is a directory of `dac_file` files and a Parquet manifest that lists each file's offset in the stream.
Tasks write uniquely named files, and Spark commits the manifest last. Files from failed or duplicate task
attempts are therefore never listed, and a store without a manifest is incomplete. The directory must be on a
file system that PyArrow can access from the executors: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from ticketmill.errors import LoadError
from ticketmill.llm.arrays import Ragged, lengths_to_offsets, run_starts
from ticketmill.llm.dac_file import DacReader, write_dac
from ticketmill.llm.tasks import (
    SLICE_SIZE,
    Batches,
    select_id_and_text,
    map_batches,
    slice_batches,
)
from ticketmill.llm.tokenizing import compute_checksums, broadcast_file, text_encoder
from ticketmill.operators.joins import get_shuffle_partitions
from ticketmill.operators.ranking import with_running_total
from ticketmill.sources import files
from ticketmill.workspace import checkpoint

TOKENS_PER_FILE = 1 << 21
_TOKENS_PER_PAGE = 1 << 20


class TokenStore:
    """Reads and writes a token store in a directory."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._manifest_path = f"{directory}/manifest"
        self._files_uri = quote(
            files.qualify_path(spark, f"{directory}/tokens"), safe="/:@"
        )

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        file_tokens: int = TOKENS_PER_FILE,
    ) -> None:
        """Tokenize documents, append `eos_id` to each, and write them to files of about `file_tokens` tokens.

        Each row is one document and is never split across files. Null text is treated as empty. Rows with the
        same id are ordered by text hash, and null ids sort last. Empty input produces an empty store. Raises
        `LoadError` if the store already exists.
        """
        if files.exists(self._spark, self._manifest_path):
            raise LoadError(f"There is a token store at {self._manifest_path} already")
        definition = broadcast_file(self._spark, tokenizer_path)
        files_uri = self._files_uri

        def write_partition(batches: Batches) -> Batches:
            encoded = (
                (
                    batch["doc_id"].to_pylist(),
                    text_encoder(definition.value).encode(batch["text"], eos_id),
                )
                for batch in slice_batches(batches, size=min(SLICE_SIZE, file_tokens))
            )
            partition_id = TaskContext.get().partitionId()
            for file_index, (doc_ids, ids) in enumerate(
                _coalesce_slices(encoded, file_tokens)
            ):
                name = (
                    f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.dac"
                )
                file_system, directory = FileSystem.from_uri(files_uri)
                file_system.create_dir(directory)
                with file_system.open_output_stream(f"{directory}/{name}") as stream:
                    write_dac(stream, doc_ids, ids)
                yield pa.record_batch(
                    {
                        "file": [name],
                        "documents": [ids.size],
                        "tokens": [len(ids.values)],
                    }
                )

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        sorted_docs = (
            select_id_and_text(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        file_stats = checkpoint(
            map_batches(
                sorted_docs, write_partition, "file string, documents long, tokens long"
            )
        )
        with_offsets = with_running_total(file_stats, [], ["file"], col("tokens"))
        with_offsets.select(
            *file_stats.columns, col("weight_before").alias("first_token")
        ).write.parquet(self._manifest_path)

    def manifest(self) -> DataFrame:
        """Read the manifest: one row per `file`, with its `documents` and `tokens` counts and `first_token` offset."""
        return self._spark.read.parquet(files.escape_glob(self._manifest_path))

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Read all documents as `doc_id`, `start` (stream offset), `n_tokens`, `ids_crc32` and optionally `ids`."""
        files_uri = self._files_uri

        def read_documents(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open_dac_reader(files_uri, entry["file"]) as reader:
                    doc_ids, offsets = reader.documents()
                    for doc_start, doc_end in pairwise(
                        [*run_starts(offsets[:-1] // SLICE_SIZE), len(doc_ids)]
                    ):
                        start, stop = offsets[[doc_start, doc_end]].tolist()
                        ids = Ragged(
                            reader.tokens(start, stop - start),
                            offsets[doc_start : doc_end + 1] - start,
                        )
                        columns = {
                            "doc_id": doc_ids[doc_start:doc_end],
                            "start": entry["first_token"] + offsets[doc_start:doc_end],
                            "n_tokens": ids.lengths,
                            "ids_crc32": compute_checksums(ids),
                        }
                        yield pa.record_batch(
                            columns | {"ids": ids.to_lists()} if with_ids else columns
                        )

        manifest = self.manifest()
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
            ", ids array<int>" if with_ids else ""
        )
        return map_batches(
            manifest.repartition(get_shuffle_partitions(manifest), "file"),
            read_documents,
            schema,
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct `position`. Null and out-of-range positions are dropped."""
        files_uri = self._files_uri

        def read_tokens(batches: Batches) -> Batches:
            for batch in batches:
                file_names = batch["file"].to_numpy(zero_copy_only=False)
                for start, end in pairwise([*run_starts(file_names), len(batch)]):
                    with _open_dac_reader(files_uri, file_names[start]) as reader:
                        ids = [
                            reader.tokens(offset, 1)
                            for offset in batch["place"][start:end].to_pylist()
                        ]
                    yield pa.record_batch(
                        {
                            "position": batch["position"][start:end],
                            "token_id": np.concatenate(ids),
                        }
                    )

        # Bucket the stream into pages to turn the range join between positions and files into an equi-join.
        pages_expr = f"explode(sequence(first_token DIV {_TOKENS_PER_PAGE}, (first_token + tokens) DIV {_TOKENS_PER_PAGE})) AS page"
        locations = (
            positions.select(col("position").cast("long"))
            .distinct()
            .selectExpr("position", f"position DIV {_TOKENS_PER_PAGE} AS page")
            .join(self.manifest().selectExpr("*", pages_expr), "page")
            .where("position >= first_token AND position < first_token + tokens")
            .selectExpr("file", "position", "position - first_token AS place")
        )
        return map_batches(
            locations.sortWithinPartitions("position"),
            read_tokens,
            "position long, token_id int",
        )


def _coalesce_slices(
    encoded: Iterator[tuple[list, Ragged]], min_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Merge consecutive document slices into chunks of at least `min_tokens` tokens. The last may be smaller."""
    while True:
        doc_ids, parts = [], []
        for slice_doc_ids, part in encoded:
            doc_ids += slice_doc_ids
            parts.append(part)
            if sum(len(part.values) for part in parts) >= min_tokens:
                break
        if not parts:
            return
        offsets = lengths_to_offsets(np.concatenate([part.lengths for part in parts]))
        yield pa.array(doc_ids, pa.int64()), Ragged(
            np.concatenate([part.values for part in parts]), offsets
        )


@contextmanager
def _open_dac_reader(files_uri: str, name: str) -> Iterator[DacReader]:
    file_system, directory = FileSystem.from_uri(files_uri)
    with file_system.open_input_file(f"{directory}/{name}") as file:
        yield DacReader(file)

"""Toxicity detection using a recurrent network over sliding windows that cover each document.

The network is trained on a bounded sample of labelled documents. The model is a few hundred kilobytes in size,
and scoring is a single pass over the corpus without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, xxhash64

from ticketmill.llm.arrays import Ragged, lengths_to_offsets
from ticketmill.llm.shingles import shingle_sets
from ticketmill.llm.tasks import (
    map_column,
    select_id_and_text,
    filter_by_text,
    slice_batches,
)
from ticketmill.llm.toxicity_model import ToxicityModel
from ticketmill.operators.ranking import first_per_key, top_rows

SAMPLE_ROWS = 2000
SAMPLE_BYTES = 8 << 20
THRESHOLD = 0.5


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the model on documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Whole texts are sampled by id hash, up to `sample_rows` rows and `sample_bytes` bytes per class. Rows with a
    null id, text or label are ignored. A document with conflicting labels is treated as toxic, and rows are
    deduplicated by id.
    """
    texts = select_id_and_text(documents)
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    doc_labels = doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "semi")
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    toxic, clean = (
        top_rows(doc_labels.where(condition), sort_keys, sample_rows)
        for condition in ("toxic", "NOT toxic")
    )
    candidates = texts.join(broadcast(toxic.union(clean)), "doc_id").where(
        octet_length("text") <= sample_bytes
    )
    sample = (
        first_per_key(candidates, ["doc_id"], [desc("text")])
        .withColumn(
            "filled",
            F.sum(octet_length("text")).over(
                Window.partitionBy("toxic").orderBy(*sort_keys)
            ),
        )
        .where(col("filled") <= sample_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel.train(
        list(slice_batches(_deduplicate_sample(sample).combine_chunks().to_batches()))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and `predicted`, which is 1 if the score is at least 0.5.

    The score depends only on the full text. Text that is null or has no words scores 0. Rows with null or duplicate
    ids are scored normally, other columns are ignored, and empty input produces an empty result.
    """
    text = col("text").cast("string")
    scored = map_column(
        documents, text, lambda texts: [model.scores(texts)], "score double", ["doc_id"]
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return filter_by_text(documents, lambda texts: model.scores(texts) < THRESHOLD)


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates of earlier texts with the same label, or every word in a repeated text would look toxic."""
    parts = [
        shingle_sets(batch["text"], 4) for batch in slice_batches(sample.to_batches())
    ]
    if not parts:
        return sample
    parts = [part.where(part.values % np.uint64(4) == 0) for part in parts]
    shingles = Ragged(
        np.concatenate([part.values for part in parts]),
        lengths_to_offsets(np.hstack([p.lengths for p in parts])),
    )
    row_indices = shingles.owners()
    _, first_indices = np.unique(
        shingles.values + sample["toxic"].to_numpy()[row_indices], return_index=True
    )
    return sample.filter(
        2 * np.bincount(row_indices[first_indices], minlength=shingles.size)
        >= shingles.lengths
    )

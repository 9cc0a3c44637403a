"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A generative model of hashed unigrams and bigrams is fitted on all documents of each corpus, target and raw.
A document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to the weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ticketmill.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from ticketmill.llm.tasks import map_column, sum_counts
from ticketmill.llm.words import DIGITS, LETTERS, SYMBOLS, Words, build_byte_class_table
from ticketmill.operators.ranking import with_position
from ticketmill.workspace import checkpoint

BUCKETS = 10_000

_WORDS_AND_SYMBOLS = build_byte_class_table(LETTERS + DIGITS, SYMBOLS)
_REPEAT = np.uint64(1)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log probability ratio of each n-gram bucket in the `text` of `target` relative to `raw`.

    The target model is smoothed towards the raw model, so sparse buckets have a log ratio near 0 and an empty target
    favours no bucket. Null texts are ignored, and duplicate rows are counted each time they occur.
    """

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        return np.bincount(
            _extract_ngram_features(texts, num_buckets).values, minlength=num_buckets
        )

    target_counts = sum_counts(target, count_ngrams, num_buckets)
    raw_counts = sum_counts(raw, count_ngrams, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_probs / raw_probs)


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Score the full text of each row and return its `doc_id`, `n_features`, `log_weight` and `score`.

    The score is the sigmoid of the mean log weight per feature: above 0.5, the text is more likely under the target
    model than the raw one. Null texts and texts with no tokens get a null weight and a score of 0. Null and duplicate
    ids pass through, other columns are ignored, and empty input returns an empty result.
    """

    def compute_log_weights(texts: pa.Array) -> list:
        features = _extract_ngram_features(texts, len(log_ratios))
        log_weights = np.bincount(
            features.owners(), log_ratios[features.values], features.size
        )
        return [
            features.lengths,
            pa.array(log_weights, pa.float64(), mask=features.lengths == 0),
        ]

    weights = map_column(
        documents,
        col("text").cast("string"),
        compute_log_weights,
        "n_features long, log_weight double",
        ["doc_id"],
    )
    return weights.withColumn(
        "score", zeroifnull(1 / (1 + exp(-try_divide("log_weight", "n_features"))))
    )


def resample(weights: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel `key`, a 1-based `draw` rank by descending key, and `selected` for the top `sample_size` rows.

    The noise is a hash of the id and the seed, so the sample is deterministic across task retries and partitionings.
    Ties go to the smaller id. Rows with a null weight rank last and are never selected. Ranking is distributed across
    all partitions, so `sample_size` can be as large as the corpus.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    keyed = weights.withColumn("key", col("log_weight") - log(-log(uniform))).drop(
        "draw", "selected"
    )
    rows = keyed.select(
        struct("*").alias("row"),
        coalesce(-col("key"), lit(np.inf)).alias("falling_key"),
        "doc_id",
        monotonically_increasing_id().alias("number"),
    )
    ranked = with_position(
        checkpoint(rows), [], ["falling_key", "doc_id", "number"], "earlier"
    )
    is_selected = (col("earlier") < sample_size) & isnotnull("row.key")
    return ranked.select(
        "row.*", (col("earlier") + 1).alias("draw"), is_selected.alias("selected")
    )


def _extract_ngram_features(texts: pa.Array, num_buckets: int) -> Ragged:
    """Return the hash buckets of each text's unigrams and bigrams.

    Tokens are lowercased alphanumeric runs or runs of symbols. All bigrams that repeat a token share one feature:
    if spread over many buckets, the repetition signal from malformed pages would be diluted by ordinary text.
    """
    tokens = Words.split(pc.utf8_lower(texts), _WORDS_AND_SYMBOLS).hashes()
    previous = np.roll(tokens.values, 1)
    previous[tokens.offsets[:-1][tokens.lengths > 0]] = 0
    bigrams = np.where(
        previous == tokens.values,
        _REPEAT,
        (previous + GOLDEN_GAMMA) * GOLDEN_GAMMA + tokens.values,
    )
    hashes = mix64(np.column_stack([tokens.values, bigrams]).ravel())
    return Ragged(
        ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
            np.int64
        ),
        2 * tokens.offsets,
    )

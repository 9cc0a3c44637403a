"""Jobs that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, md5, size, to_json

from ticketmill.llm import (
    importance,
    jaccard,
    language,
    licenses,
    packing,
    sentence_pieces,
    toxicity,
)
from ticketmill.llm.embedding_dedup import cluster_duplicate_embeddings
from ticketmill.llm.identity import is_held_out, filter_by_ids
from ticketmill.llm.permutation_index import PermutationIndex
from ticketmill.llm.token_store import TokenStore
from ticketmill.llm.tokenizing import resolve_tokenizer_path
from ticketmill.sources.tables import read_table, repartition_for_parallelism
from ticketmill.workspace import resolve_output_dir

END_ID = 2
SEQUENCE_TOKENS = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def _documents(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        ),
        "doc_id",
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels for training, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def _with_held_out_flag(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), *scored.drop("doc_id").columns
    )


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces and assign each a position in a 1,024-token training sequence."""
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.split_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_ID, with_ids=False
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses and rights notices in each document."""
    return licenses.scan_licenses(_documents(spark, data_dir)).withColumn(
        "detections", to_json("detections")
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether its text round-trips through decoding."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    digest = md5(coalesce("text", lit("")))
    documents = _documents(spark, data_dir).withColumn("digest", digest)
    encoded = sentence_pieces.encode_pieces(
        documents, model_path, keep=["doc_id", "digest"]
    )
    decoded = sentence_pieces.decode_pieces(encoded, model_path, keep=encoded.columns)
    n_tokens = size("ids").cast("long")
    round_trip_ok = col("digest") == digest
    return decoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", round_trip_ok.alias("round_trip")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, returning one row per document piece."""
    return build_sequence_layout(_documents(spark, data_dir), tokenizer_dir)


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as directly addressable codes, then read back per-document metadata."""
    store = TokenStore(spark, f"{resolve_output_dir(spark, output_dir)}/token_store")
    store.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(STORE_VOCABULARY, tokenizer_dir),
        END_ID,
    )
    return store.documents(with_ids=False)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.cluster_by_jaccard(
        _documents(spark, data_dir), width=4, threshold=0.85
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.where("vec_id % 100 = 0"), k=10
    )


def find_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and flag one to keep per cluster."""
    return cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run importance resampling, weighting documents by their similarity to those labelled high quality.

    The sampling fraction equals the fraction of high-quality labels. Held-out labels are excluded, and if there
    are no training labels, every document that contains words is selected.
    """
    documents = _documents(spark, data_dir)
    labels = load_training_labels(spark, data_dir)
    is_high_quality = col("quality") == 1
    log_ratios = importance.fit_log_ratios(
        filter_by_ids(documents, labels.where(is_high_quality)), documents
    )
    sample_fraction = labels.agg(
        coalesce(avg(is_high_quality.cast("int")), lit(1.0))
    ).first()[0]
    weighted = importance.compute_importance_weights(documents, log_ratios)
    return _with_held_out_flag(
        importance.resample(weighted, round(sample_fraction * documents.count()))
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = _documents(spark, data_dir, "lang")
    model = language.fit_languages(documents.where(~is_held_out()))
    return _with_held_out_flag(language.identify_languages(documents, model))


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    model = toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    return _with_held_out_flag(
        toxicity.score_toxicity(_documents(spark, data_dir), model)
    )


JOBS = (
    find_licenses,
    predict_toxicity,
    predict_languages,
    resample_by_quality,
    join_similar_documents,
    find_duplicate_embeddings,
    find_nearest_neighbours,
    encode_sentence_pieces,
    pack_sequences,
    store_token_ids,
)

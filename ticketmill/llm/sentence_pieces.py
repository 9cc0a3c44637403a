"""Shuffle-free SentencePiece encoding and decoding of DataFrames. Each worker segments a given word only once."""

from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketmill.llm.arrays import Ragged
from ticketmill.llm.piece_model import SentencePieceModel
from ticketmill.llm.tasks import map_column
from ticketmill.llm.tokenizing import broadcast_file


def encode_pieces(
    documents: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full `text` and return the `keep` columns plus the token `ids`.

    Null or empty text yields no ids. Rows are processed independently, so null and duplicate document ids pass
    through and empty input returns an empty result. A `keep` column named `ids` is replaced.
    """
    model_broadcast = broadcast_file(documents.sparkSession, model_path)

    def encode(texts: pa.Array) -> list:
        return [_load_model(model_broadcast.value).encode(texts).to_lists()]

    return map_column(
        documents, col("text").cast("string"), encode, "ids array<int>", keep
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` and return the `keep` columns plus the decoded `text`.

    This inverts `encode_pieces`, except for the model's normalisation and U+2581, which decodes as a space. A null
    or empty list yields an empty string, and null or out-of-vocabulary ids decode as the model's unknown piece.
    """
    model_broadcast = broadcast_file(encoded.sparkSession, model_path)

    def decode(ids: pa.Array) -> list:
        return [_load_model(model_broadcast.value).decode(Ragged.of_lists(ids))]

    return map_column(
        encoded, col("ids").cast("array<int>"), decode, "text string", keep
    )


@lru_cache(maxsize=1)
def _load_model(serialized: bytes) -> SentencePieceModel:
    return SentencePieceModel(serialized)

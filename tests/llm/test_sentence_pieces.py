"""Tests for SentencePiece encoding and decoding against the reference library, using BPE and unigram models."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticketmill.llm import queries
from ticketmill.llm.piece_model import SentencePieceModel
from ticketmill.llm.sentence_pieces import decode_pieces, encode_pieces
from ticketmill.llm.tokenizing import resolve_tokenizer_path

# Appending these bytes to a serialized model sets the model type in its trainer spec to unigram.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


def random_texts_from_pieces(processor, min_score):
    rng = random.Random(2)
    ids = [
        piece_id
        for piece_id in range(259, 32_000)
        if processor.get_score(piece_id) > min_score
    ]
    pieces = [piece.replace("▁", " ") for piece in processor.id_to_piece(ids)]
    return [
        "".join(rng.choices(pieces + ["𝔘", "\n"] * 300, k=rng.randint(1, 8)))
        for _ in range(4000)
    ]


def test_bpe_encoding_matches_reference(model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = random_texts_from_pieces(reference, -1e10) + [
        char * count + "the" for char in " =-a" for count in range(40)
    ]
    actual = SentencePieceModel(Path(model_path).read_bytes()).encode(pa.array(texts))
    assert actual.to_lists().to_pylist() == reference.encode(texts)


def test_unigram_encoding_finds_highest_scoring_path(model_path):
    serialized = Path(model_path).read_bytes() + UNIGRAM_TYPE_OVERRIDE
    reference = SentencePieceProcessor(model_proto=serialized)
    # Bare spaces and unknown characters score so low that the reference cannot rank paths containing them in float32.
    texts = [
        text
        for text in random_texts_from_pieces(reference, -1e6)
        if text.isascii() and text.isalpha()
    ]
    actual = (
        SentencePieceModel(serialized).encode(pa.array(texts)).to_lists().to_pylist()
    )
    assert len(texts) > 100 and reference.decode(actual) == texts
    assert [sum(reference.get_score(ids)) for ids in actual] == [
        sum(reference.get_score(ids)) for ids in reference.encode(texts)
    ]


def test_edge_case_and_long_texts_match_reference_and_round_trip(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(3), 200_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_pieces(
        documents(spark, rows, 1), model_path, keep=["doc_id", "ids", "a.b"]
    ).cache()
    assert encoded_df.columns == ["doc_id", "a.b", "ids"] and encoded_df.count() == len(
        rows
    )
    assert dict(encoded_df.select("doc_id", "ids").collect()) == {
        doc_id: reference.encode(text or "") for doc_id, text in rows
    }
    assert dict(decode_pieces(encoded_df, model_path).collect()) == {
        doc_id: text or "" for doc_id, text in rows
    }


def test_handles_nulls_out_of_vocabulary_ids_and_empty_input(spark, model_path):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [1, 2]), (3, [None, -1, 99_999])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(encoded_df.coalesce(1), model_path)) == [
        (1, ""),
        (2, ""),
        (3, "⁇  ⁇  ⁇ "),
    ]
    assert decode_pieces(
        encode_pieces(documents(spark, []), model_path), model_path
    ).isEmpty()
    assert collect_sorted_rows(
        encode_pieces(documents(spark, [(1, None)], 1), model_path)
    ) == [(1, [])]


def test_sample_data_round_trips(spark, sample_dir):
    assert collect_sorted_rows(
        queries.encode_sentence_pieces(spark, sample_dir)
        .select("round_trip")
        .distinct()
    ) == [(True,)]

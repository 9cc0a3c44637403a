"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from ticketmill.llm import queries, tokenizing


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (queries.PACKING_VOCABULARY, {}),
        (queries.STORE_VOCABULARY, {}),
        (
            queries.PACKING_VOCABULARY,
            {"normalizer": {"type": "Prepend", "prepend": "#"}},
        ),
    ],
)
def test_cached_word_encoding_matches_reference_tokenizer(monkeypatch, name, changes):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 100)
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizing.resolve_tokenizer_path(name)).read_text()) | changes
    )
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.TextEncoder(tokenizer_json.encode())
    rng = random.Random(4)
    fragments = [
        *"aZs'tl .,!-<>|\n\t\r07éßΣ中🙂\x00\x1f\x85\xa0̸́ 　",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(1500)
        ]
        expected = [
            [*reference.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert encoder.encode(pa.array(texts), 2).to_lists().to_pylist() == expected

"""Tests for token files and stores: lossless round trips and random access."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticketmill.errors import LoadError
from ticketmill.llm import queries
from ticketmill.llm.arrays import Ragged
from ticketmill.llm.dac_file import DacReader, write_dac
from ticketmill.llm.token_store import TokenStore
from ticketmill.llm.tokenizing import resolve_tokenizer_path


class CountingFile:
    """In-memory file that tracks the number of bytes read."""

    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.mark.parametrize(
    ("count", "distinct"),
    [(1, 1), (512, 256), (1024, 300), (30_001, 9000), (200_000, 2**31 - 1)],
)
def test_random_access_does_not_decode_adjacent_tokens(count, distinct):
    rng = np.random.default_rng(9)
    ids = rng.integers(0, distinct, count, np.int32)
    stream = pa.BufferOutputStream()
    write_dac(stream, pa.array([7]), Ragged(ids, np.array([0, count])))
    file = CountingFile(stream.getvalue().to_pybytes())
    reader = DacReader(file)
    assert reader.tokens(0, count).tolist() == ids.tolist()
    for start in [0, count - 1, *rng.integers(0, count, 200).tolist()]:
        file.bytes_read = 0
        assert reader.tokens(start, 1) == ids[start] and file.bytes_read <= 5 * 70
        assert (
            reader.tokens(start, min(37, count - start)).tolist()
            == ids[start : start + 37].tolist()
        )
    with pytest.raises(IndexError):
        reader.tokens(count, 1)


def test_store_orders_edge_case_documents_by_id_and_supports_random_access(
    spark, tmp_path, as_if_large
):
    tokenizer_path = resolve_tokenizer_path(queries.STORE_VOCABULARY)
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *[generate_text(rng, 40) for _ in range(60)],
    ]
    rows = [
        (-5, "first"),
        *enumerate(texts),
        (2**40, "twice"),
        (2**40, "twice"),
        (None, "last"),
    ]
    reference = Tokenizer.from_file(tokenizer_path)
    token_lists = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), start, ids in zip(
            rows, [0, *accumulate(map(len, token_lists))], token_lists
        )
    ]
    store = TokenStore(spark, str(tmp_path / "a b%+c"))
    store.write(
        documents(spark, rng.sample(rows, len(rows))),
        tokenizer_path,
        2,
        file_tokens=500,
    )
    (tmp_path / "a b%+c" / "tokens" / "00000000-000000-lost.dac").write_bytes(
        b"left by a lost executor"
    )
    assert (
        store.documents().orderBy("start").collect() == expected
        and store.manifest().count() > 8
    )

    all_tokens = [token for ids in token_lists for token in ids]
    valid_positions = [
        0,
        0,
        len(all_tokens) - 1,
        *rng.sample(range(len(all_tokens)), 200),
    ]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in (*valid_positions, None, -1, len(all_tokens))],
        "position long",
    )
    assert sorted(store.tokens_at(positions_df).collect()) == sorted(
        {(pos, all_tokens[pos]) for pos in valid_positions}
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = resolve_tokenizer_path(queries.STORE_VOCABULARY)
    store.write(documents(spark, []), tokenizer_path, 2)
    assert store.documents().isEmpty()
    with pytest.raises(LoadError):
        store.write(documents(spark, [(1, "late")]), tokenizer_path, 2)

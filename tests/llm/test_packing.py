"""Test bin packing against exhaustive and per-item references, and packed sequences against the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticketmill.errors import InputError
from ticketmill.llm import queries
from ticketmill.llm.bin_plan import best_fit, plan_bins, reduce_instance
from ticketmill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ticketmill.llm.tokenizing import resolve_tokenizer_path


def optimal_bin_count(items, capacity):
    """Return the minimum bin count by dynamic programming over each subset's best (bin count, last bin load)."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(items)):
        candidates = [
            (*best[subset ^ 1 << bit], item)
            for bit, item in enumerate(items)
            if subset >> bit & 1
        ]
        best.append(
            min(
                (n, load + item) if load + item <= capacity else (n + 1, item)
                for n, load, item in candidates
            )
        )
    return best[-1][0]


def get_bin_loads(plan):
    return sorted(
        sum(length * copies for length, copies in bins.content)
        for bins in plan
        for _ in range(bins.count)
    )


def test_reduction_preserves_optimal_bin_count():
    rng = random.Random(5)
    fixed_bin_item_counts = set()
    for _ in range(300):
        min_length = rng.choice([1, 6, 8])
        items = [rng.randint(min_length, rng.choice([16, 30])) for _ in range(9)]
        fixed_bins, remainder = reduce_instance(Counter(items), 30)
        assert len(get_bin_loads(fixed_bins)) + optimal_bin_count(
            list(Counter(remainder).elements()), 30
        ) == optimal_bin_count(items, 30)
        fixed_bin_item_counts |= {
            sum(copies for _, copies in bins.content) for bins in fixed_bins
        }
    assert fixed_bin_item_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(6)
    for _ in range(100):
        items, bin_loads = [rng.randint(1, rng.choice([5, 40])) for _ in range(80)], []
        for item in sorted(items, reverse=True):
            best_load = max(
                (load for load in bin_loads if load + item <= 40), default=0
            )
            bin_loads = [
                *(Counter(bin_loads) - Counter([best_load])).elements(),
                best_load + item,
            ]
        assert get_bin_loads(best_fit(Counter(items), 40)) == sorted(bin_loads)


def test_trillion_item_plan_is_compact_and_assigns_all_items():
    rng = random.Random(7)
    histogram = {length: rng.randint(1, 2 * 10**9) for length in range(1, 1025)}
    plan = sum(plan_bins(histogram, 1024), [])
    assigned_counts = Counter()
    for bins in plan:
        assigned_counts.update(
            {length: copies * bins.count for length, copies in bins.content}
        )
    assert assigned_counts == histogram and len(plan) <= 5 * 1024


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_documents(spark):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 63,
        generate_text(rng, 20_000),
        *[generate_text(rng, rng.randint(1, 9)) for _ in range(80)],
    ]
    rows = [*enumerate(texts), (None, "no id"), (500, "twice"), (500, "twice")]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(sorted(range(len(token_ids), 0, -32))):
            expected.append(
                (
                    doc_id,
                    piece,
                    max(0, end - 32),
                    tuple(token_ids[max(0, end - 32) : end]),
                )
            )

    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer_path, 32, 2), 32
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = []
    for row in packed_df.collect():
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        actual.append((row.doc_id, row.piece, row.start, tuple(token_ids)))
    assert Counter(actual) == Counter(expected)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 32
    )


def test_packs_sample_data_with_no_gaps_and_minimal_padding(spark, sample_dir):
    rows_by_sequence = defaultdict(list)
    for row in queries.pack_sequences(spark, sample_dir).orderBy("offset").collect():
        rows_by_sequence[row.sequence_id].append(row)
    boundaries = [
        [0, *accumulate(row.length for row in rows)]
        for rows in rows_by_sequence.values()
    ]
    assert [[row.offset for row in rows] for rows in rows_by_sequence.values()] == [
        offsets[:-1] for offsets in boundaries
    ]
    assert max(offsets[-1] for offsets in boundaries) <= 1024 and sum(
        offsets[-1] for offsets in boundaries
    ) > 0.99 * 1024 * len(boundaries)


def test_handles_empty_input_conflicting_columns_and_invalid_lengths(spark):
    assert pack_pieces(
        split_into_pieces(
            documents(spark, []),
            resolve_tokenizer_path(queries.PACKING_VOCABULARY),
            8,
            2,
        ),
        8,
    ).isEmpty()
    packed_df = pack_pieces(
        spark.range(4).selectExpr("4 AS length", "'x' AS rank", "'x' AS offset"), 8
    )
    assert sorted(packed_df.collect()) == [
        (4, "x", sequence_id, offset, True)
        for sequence_id in (0, 1)
        for offset in (0, 4)
    ]
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(0,), (9,), (None,), (8,)], "length int"), 8)

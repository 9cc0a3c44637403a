"""Convert texts to sets of hashed word n-grams (shingles)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from ticketmill.llm.words import DIGITS, LETTERS, SYMBOLS, Words, build_byte_class_table

_NOT_WHITE_SPACE = build_byte_class_table(LETTERS + DIGITS + SYMBOLS)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, in ascending order.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words yields one
    shingle, and a text that is null or has no words yields none.
    """
    word_hashes = Words.split(pc.ascii_lower(texts), _NOT_WHITE_SPACE).hashes()
    # Zero-pad after each text so shingles never cross into the next text and short texts still fill one shingle.
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(word_hashes.size)
    padded = np.zeros(
        len(word_hashes.values) + (width - 1) * (word_hashes.size + 1), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingle_counts = np.maximum(
        word_hashes.lengths - width + 1, word_hashes.lengths > 0
    )
    shingles = Ragged(
        mix64(rolling_hashes[concat_ranges(starts, shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )
    for row in range(shingles.size):
        shingles.row(row).sort()
    return shingles.without_repeats()

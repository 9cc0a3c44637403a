"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from typing import NamedTuple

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

WHITE_SPACE = b" \t\n\v\f\r"
LETTERS = bytes(
    [
        *range(ord("A"), ord("Z") + 1),
        *range(ord("a"), ord("z") + 1),
        *range(0x80, 0x100),
    ]
)
DIGITS = b"0123456789"
SYMBOLS = bytes(sorted(set(range(0x80)) - set(WHITE_SPACE + LETTERS + DIGITS)))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a `bytes.translate` table that maps each byte to its 1-based class ID, or 0 if it has no class."""
    table = bytearray(256)
    for class_id, class_bytes in enumerate(classes, start=1):
        for byte in class_bytes:
            table[byte] = class_id
    return bytes(table)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def to_space_padded_bytes(texts: pa.Array) -> Ragged:
    """Return each text as UTF-8 bytes padded with a space on both sides. Nulls are treated as empty strings."""
    return Ragged.of_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), "", " ")
    )


def pack_prefix_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class Words(NamedTuple):
    """Tokenized texts, with words stored as spans of `data`. Text `i` has words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes) -> "Words":
        """Tokenize into maximal runs of one byte class (see `build_byte_class_table`). Space must have no class."""
        data, text_offsets = to_space_padded_bytes(texts)
        class_ids = translate_bytes(data, class_table)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        word_runs = np.flatnonzero(class_ids[boundaries])
        starts = boundaries[word_runs]
        return cls(
            data,
            starts,
            boundaries[word_runs + 1] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> Ragged:
        """Return the 64-bit word hashes of each text. Words are hashed in full, regardless of length."""
        hashes = (
            mix64(pack_prefix_bytes(self.data, self.starts, self.lengths))
            + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = pack_prefix_bytes(
            self.data,
            self.starts[word_idx] + byte_offsets,
            self.lengths[word_idx] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + byte_offsets.astype(np.uint64)),
            lengths_to_offsets(extra_chunks)[:-1],
        )
        return Ragged(hashes, self.offsets)

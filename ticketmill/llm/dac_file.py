"""File format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is encoded as its frequency rank in the file, and that code is split into chunks, lowest bits first.
Level 0 holds the first chunk of every token, and a continuation bitmap flags the tokens that extend to the next
level. A token's index in that level is the number of set bits before it, which a rank directory provides after one
short read.

Layout, all little-endian:

    magic         8 bytes
    counts        int64: documents, symbols, and the chunks in each of the five levels
    doc_ids       int64 per document
    has_id        uint8 per document
    offsets       int64 per document: its token start offset, plus a final end offset
    symbols       uint32 per code: the token id it decodes to
    for each level:
      chunks      8 bits each, or 4 bits with the first chunk in the low nibble
      bitmap      one bit per chunk, lowest bit first      } omitted if the next
      directory   uint32 per 512 bits: preceding set bits  } level is empty
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.errors import InputError
from ticketmill.llm.arrays import Ragged, lengths_to_offsets

MAGIC = b"TOKDAC01"
LEVEL_BITS = (8, 4, 4, 8, 8)
_RANK_STEP = 512


def write_dac(stream: pa.NativeFile, doc_ids: pa.Array, token_ids: Ragged) -> None:
    """Write documents and their token ids in DAC format. Token ids must be non-negative."""
    encoded = pa.array(token_ids.values).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(dict_indices), kind="stable")
    codes = np.argsort(frequency_order).astype(np.uint32)[dict_indices]
    counts = [len(doc_ids), len(frequency_order)]
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        pc.is_valid(doc_ids).to_numpy(zero_copy_only=False).astype(np.uint8),
        token_ids.offsets.astype("<i8"),
        encoded.dictionary.to_numpy()[frequency_order].astype("<u4"),
    ]
    for bits in LEVEL_BITS:
        counts.append(len(codes))
        chunks = codes.astype(np.uint8)
        if bits == 4:
            chunks = np.pad(chunks & 15, (0, len(chunks) % 2))
            chunks = chunks[::2] | chunks[1::2] << 4
        sections.append(chunks)
        has_next = codes >= 1 << bits
        codes = np.compress(has_next, codes) >> bits
        if len(codes):
            bitmap = np.packbits(has_next, bitorder="little")
            directory = lengths_to_offsets(np.bitwise_count(bitmap))[
                :: _RANK_STEP // 8
            ][: len(has_next) // _RANK_STEP + 1]
            sections += [bitmap, directory.astype("<u4")]
    for section in [MAGIC, np.array(counts, "<i8"), *sections]:
        stream.write(section)


class _Level(NamedTuple):
    bits: int
    chunks_at: int
    bitmap_at: int | None
    directory_at: int | None


class DacReader:
    """Random-access reader for an open DAC file. Decodes only the requested tokens, using a few short reads."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise InputError("Not a file of directly addressable token codes")
        self._documents, num_symbols, *chunk_counts = self._array(
            len(MAGIC), 2 + len(LEVEL_BITS), "<i8"
        ).tolist()
        self.token_count = chunk_counts[0]
        offset = len(MAGIC) + 8 * (2 + len(LEVEL_BITS))

        def advance_offset(size: int) -> int:
            nonlocal offset
            offset += size
            return offset - size

        self._doc_ids_at, self._has_id_at = advance_offset(
            8 * self._documents
        ), advance_offset(self._documents)
        self._offsets_at = advance_offset(8 * self._documents + 8)
        self._symbols = self._array(
            advance_offset(4 * num_symbols), num_symbols, "<u4"
        ).astype(np.int32)
        self._levels = []
        for bits, count, next_count in zip(
            LEVEL_BITS, chunk_counts, [*chunk_counts[1:], 0], strict=True
        ):
            chunks_offset = advance_offset((count * bits + 7) // 8)
            bitmap_offset = advance_offset((count + 7) // 8) if next_count else None
            directory_offset = (
                advance_offset(4 * (count // _RANK_STEP + 1)) if next_count else None
            )
            self._levels.append(
                _Level(bits, chunks_offset, bitmap_offset, directory_offset)
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets in this file."""
        has_id = self._array(self._has_id_at, self._documents, bool)
        doc_ids = pa.array(
            self._array(self._doc_ids_at, self._documents, "<i8"), mask=~has_id
        )
        return doc_ids, self._array(self._offsets_at, self._documents + 1, "<i8")

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Read `count` token ids beginning at position `start`."""
        if not 0 <= start <= start + count <= self.token_count:
            raise IndexError(
                f"Tokens {start} to {start + count} are not among the file's {self.token_count}"
            )
        return self._symbols[self._codes(0, start, count)]

    def _codes(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        codes = self._chunks(level, start, count).astype(np.intp)
        if level.bitmap_at is not None:
            continued_idx = np.flatnonzero(self._marks(level, start, count))
            if len(continued_idx):
                codes[continued_idx] |= (
                    self._codes(depth + 1, self._rank(level, start), len(continued_idx))
                    << level.bits
                )
        return codes

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        if level.bits == 8:
            return self._array(level.chunks_at + start, count, np.uint8)
        packed = self._array(
            level.chunks_at + start // 2, (start % 2 + count + 1) // 2, np.uint8
        )
        return np.column_stack([packed & 15, packed >> 4]).ravel()[start % 2 :][:count]

    def _marks(self, level: _Level, start: int, count: int) -> np.ndarray:
        packed = self._array(
            level.bitmap_at + start // 8, (start % 8 + count + 7) // 8, np.uint8
        )
        return np.unpackbits(packed, bitorder="little")[start % 8 :][:count].view(bool)

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, _RANK_STEP)
        block_rank = self._array(level.directory_at + 4 * block, 1, "<u4").item()
        return block_rank + int(
            self._marks(level, position - bit_offset, bit_offset).sum()
        )

    def _array(self, offset: int, count: int, dtype) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )

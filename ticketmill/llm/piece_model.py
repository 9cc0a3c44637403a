"""A SentencePiece vocabulary stored as sorted arrays, with batched Viterbi word segmentation.

Words of equal length are processed together, one end position at a time. The hashes of all substrings ending there
are looked up in the sorted piece hashes, and the highest-scoring candidate sets one backpointer per word.

For a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are merge ranks, and
summing them would produce different ids from those the model was trained with. For BPE, a transition therefore
scores 0 if merging would keep the two adjacent pieces separate, and -inf otherwise. Exactly one path is valid, and
it matches the result of applying the merges.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ticketmill.errors import InputError
from ticketmill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ticketmill.llm.tokenizing import WordCache

SPACE_SYMBOL = "▁"
_TRAINER_FIELD, _KIND_FIELD = 2, 3
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10
_TABLE_BITS = 20


class SentencePieceModel:
    """An encoder and decoder matching `sentencepiece`, which is used only to read the vocabulary and normalise text."""

    def __init__(self, serialized: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=serialized)
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        is_byte = np.array(processor.is_byte(ids))
        is_normal = ~(
            is_byte
            | processor.is_control(ids)
            | processor.is_unknown(ids)
            | processor.is_unused(ids)
        )
        normal_pieces = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        *_, model_type = _UNIGRAM, *_read_protobuf_field(
            b"".join(_read_protobuf_field(serialized, _TRAINER_FIELD)), _KIND_FIELD
        )
        if model_type not in (_UNIGRAM, _BPE) or any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in normal_pieces
        ):
            raise InputError(
                "Only unigram and BPE models whose pieces stay within a word are supported"
            )

        self._unknown = processor.unk_id()
        self._byte_ids = np.flatnonzero(is_byte).astype(np.int32)
        self._scores = np.array(processor.get_score(ids))
        self._scores[self._unknown] = self._scores[is_normal].min() - _UNKNOWN_PENALTY
        chars = _to_code_points(pieces)
        self._longest = int(chars.lengths[is_normal].max())
        powers = GOLDEN_GAMMA ** np.arange(chars.lengths.max() + 1, dtype=np.uint64)
        exponents = np.repeat(chars.offsets[1:] - 1, chars.lengths) - np.arange(
            len(chars.values)
        )
        self._hashes = np.add.reduceat(
            _hash_code_points(chars.values) * powers[exponents], chars.offsets[:-1]
        )
        self._shifts = powers[chars.lengths]
        self._key_ids = np.flatnonzero(is_normal)[np.argsort(self._hashes[is_normal])]
        self._keys = self._hashes[self._key_ids]
        self._may_be_key = (
            np.bincount(_hashes_to_slots(self._keys), minlength=1 << _TABLE_BITS) > 0
        )
        self._may_join = np.zeros(1 << _TABLE_BITS, bool)
        self._may_join[_bigram_slots(chars.values)[np.diff(chars.owners()) == 0]] = True
        self._merges = (
            _build_merge_trees(normal_pieces, self._scores)
            if model_type == _BPE
            else None
        )
        # Direct-mapped cache: each slot holds one piece pair, with the `_stay_apart` result in its lowest bit.
        self._seams = np.full(1 << _TABLE_BITS, -1)

        surfaces = [
            piece.replace(SPACE_SYMBOL, " ").encode() if piece in normal_pieces else b""
            for piece in pieces
        ]
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        for byte_value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        self._surfaces = Ragged.of_bytes(pa.array(surfaces))
        self._prefix = (
            b" " if processor.normalize("a").startswith(SPACE_SYMBOL) else b""
        )
        self._cache = WordCache(self._segment)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. Null text is treated as empty."""
        normalized = Ragged.of_bytes(
            pa.array(
                map(self._library.normalize, texts.fill_null("").to_pylist()), "string"
            )
        )
        data, (first, second, third) = normalized.values, SPACE_SYMBOL.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        word_starts = spaces[
            np.diff(spaces, prepend=-len(SPACE_SYMBOL.encode()))
            > len(SPACE_SYMBOL.encode())
        ]
        is_word_end = np.zeros(len(data), bool)
        is_word_end[word_starts - 1] = True
        return self._cache.encode(normalized, is_word_end)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each list of ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        is_known = (ids.values >= 0) & (ids.values < self._surfaces.size)
        surfaces = self._surfaces.take(
            np.where(is_known, ids.values, self._unknown).astype(np.intp)
        )
        data = surfaces.values.tobytes()
        offsets = surfaces.offsets[ids.offsets].tolist()
        return [
            data[start:end].removeprefix(self._prefix).decode(errors="replace")
            for start, end in pairwise(offsets)
        ]

    def _segment(self, words: list[str]) -> Ragged:
        chars = _to_code_points(words)
        # Split at bigrams that occur in no piece, since no piece can span them. This also splits text without spaces.
        boundaries = np.union1d(
            chars.offsets,
            np.flatnonzero(~self._may_join[_bigram_slots(chars.values)]) + 1,
        )
        length_order = np.diff(boundaries).argsort()
        lengths = np.diff(boundaries)[length_order]
        # The id of the piece ending at each character, or -1.
        ending_ids = np.empty(len(chars.values), np.int32)
        for start, end in pairwise([*run_starts(lengths), len(lengths)]):
            positions = (
                boundaries[length_order[start:end]] + np.arange(lengths[start])[:, None]
            )
            ending_ids[positions] = self._viterbi(
                _hash_code_points(chars.values[positions])
            )
        ids = Ragged(ending_ids, chars.offsets).where(ending_ids >= 0)
        return self._spell_out_unknown(ids, chars.values[ending_ids == self._unknown])

    def _viterbi(self, char_hashes: np.ndarray) -> np.ndarray:
        """Segment one word per matrix column and return the id of the piece ending at each character, or -1."""
        length, word_count = char_hashes.shape
        word_indices = np.arange(word_count)
        best_scores = np.zeros((length + 1, word_count))
        last_piece = np.full((length + 1, word_count), self._unknown, np.int32)
        backpointer = np.zeros((length + 1, word_count), np.int32)
        hashes = np.zeros((0, word_count), np.uint64)
        for end in range(1, length + 1):
            # Row r holds the hash of the substring of r + 1 characters that ends here.
            hashes = (
                np.vstack(
                    [
                        np.zeros(word_count, np.uint64),
                        hashes[: self._longest - 1] * GOLDEN_GAMMA,
                    ]
                )
                + char_hashes[end - 1]
            )
            pieces = self._probe(hashes)
            pieces[0, pieces[0] < 0] = self._unknown
            rows, columns = np.nonzero(pieces >= 0)
            starts = end - 1 - rows
            path_scores = np.full(pieces.shape, -np.inf)
            transition_scores = self._step(
                last_piece[starts, columns], pieces[rows, columns]
            )
            path_scores[rows, columns] = (
                best_scores[starts, columns] + transition_scores
            )
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_rows, word_indices],
                pieces[best_rows, word_indices],
            )
            backpointer[end] = end - 1 - best_rows

        ending_ids = np.full((length, word_count), -1, np.int32)
        ends = np.full(word_count, length)
        while len(word_indices):
            ending_ids[ends - 1, word_indices] = last_piece[ends, word_indices]
            ends = backpointer[ends, word_indices]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return ending_ids

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, or -1 if there is none."""
        pieces = np.full(hashes.size, -1)
        candidates = np.flatnonzero(self._may_be_key.take(_hashes_to_slots(hashes)))
        candidate_hashes = hashes.take(candidates)
        positions = self._keys[:-1].searchsorted(candidate_hashes)
        pieces[candidates] = np.where(
            self._keys[positions] == candidate_hashes, self._key_ids[positions], -1
        )
        return pieces.reshape(hashes.shape)

    def _step(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the score of each transition from `prev_pieces` to `pieces`."""
        if self._merges is None:
            return self._scores[pieces]
        pairs = prev_pieces.astype(np.int64) * len(self._scores) + pieces
        slots = _hashes_to_slots(pairs.view(np.uint64) * GOLDEN_GAMMA)
        cache_entries = self._seams[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            cache_entries[misses] = (
                unique_pairs << 1
                | self._stay_apart(*np.divmod(unique_pairs, len(self._scores)))
            )[inverse]
            self._seams[slots[misses]] = cache_entries[misses]
        return np.where(cache_entries & 1, 0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the concatenation of two pieces yields the same two pieces.

        The merges of both pieces are undone, latest first. At no point may the two symbols at the boundary form a
        piece that would have been merged before either symbol was consumed by its own merge.
        """
        ranks, children = self._merges
        is_separate = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_parent_rank, right_parent_rank = np.full((2, len(left)), np.inf)
        while len(rows):
            merged = self._probe(
                self._hashes[left] * self._shifts[right] + self._hashes[right]
            )
            is_piece = (
                (merged >= 0) & (left != self._unknown) & (right != self._unknown)
            )
            would_merge = (
                is_piece
                & (ranks[merged] < left_parent_rank)
                & (ranks[merged] <= right_parent_rank)
            )
            is_separate[rows[would_merge]] = False
            is_active = ~would_merge & (np.maximum(ranks[left], ranks[right]) > -np.inf)
            undo_left = ranks[left] > ranks[right]
            left_parent_rank = np.where(undo_left, ranks[left], left_parent_rank)[
                is_active
            ]
            right_parent_rank = np.where(undo_left, right_parent_rank, ranks[right])[
                is_active
            ]
            left = np.where(undo_left, children[left, 1], left)[is_active]
            right = np.where(undo_left, right, children[right, 0])[is_active]
            rows = rows[is_active]
        return is_separate

    def _spell_out_unknown(self, ids: Ragged, unknown_chars: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters. Without byte pieces, collapse consecutive unknowns into one id."""
        is_unknown = ids.values == self._unknown
        if not len(self._byte_ids):
            is_repeat = is_unknown & np.roll(is_unknown, 1)
            is_repeat[ids.offsets[:-1]] = False
            return ids.where(~is_repeat)
        utf8_bytes = Ragged.of_bytes(
            pa.array(map(chr, unknown_chars.tolist()), "string")
        )
        token_counts = np.ones(len(ids.values), np.intp)
        token_counts[is_unknown] = utf8_bytes.lengths
        values = np.repeat(ids.values, token_counts)
        offsets = lengths_to_offsets(token_counts)
        values[concat_ranges(offsets[:-1][is_unknown], utf8_bytes.lengths)] = (
            self._byte_ids[utf8_bytes.values]
        )
        return Ragged(values, offsets[ids.offsets])


def _to_code_points(words: list[str]) -> Ragged:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return Ragged(
        np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


def _hash_code_points(code_points: np.ndarray) -> np.ndarray:
    return mix64(code_points.astype(np.uint64) + np.uint64(1))


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _bigram_slots(code_points: np.ndarray) -> np.ndarray:
    hashes = _hash_code_points(code_points)
    return _hashes_to_slots(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])


def _build_merge_trees(
    piece_to_id: dict[str, int], scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merge rank and two child pieces of each BPE piece. Single characters have rank -inf."""
    ranks = np.full(len(scores), -np.inf)
    children = np.zeros((len(scores), 2), np.intp)
    rank_by_piece = {
        piece: -float(scores[piece_id])
        for piece, piece_id in piece_to_id.items()
        if len(piece) > 1
    }
    for piece, piece_rank in rank_by_piece.items():
        symbols = list(piece)
        while len(symbols) > 2:
            rank, index = min(
                (rank_by_piece.get(a + b, np.inf), index)
                for index, (a, b) in enumerate(pairwise(symbols))
            )
            if rank > piece_rank:
                raise InputError(
                    f"The piece {piece!r} does not arise from earlier merges, which is not supported"
                )
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        ranks[piece_to_id[piece]], children[piece_to_id[piece]] = piece_rank, [
            piece_to_id[symbol] for symbol in symbols
        ]
    return ranks, children


def _read_protobuf_field(message: bytes, target_field: int) -> Iterator[bytes | int]:
    """Yield the values of one protobuf field. Needed because `sentencepiece` does not expose the model type."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        end = (
            next(
                index
                for index in range(position, len(message))
                if message[index] < 0x80
            )
            + 1
        )
        value, position = (
            sum(
                (byte & 0x7F) << 7 * index
                for index, byte in enumerate(message[position:end])
            ),
            end,
        )
        return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        value = read_varint() if wire_type in (0, 2) else {1: 8, 5: 4}[wire_type]
        if wire_type:
            value, position = message[position : position + value], position + value
        if field_number == target_field:
            yield value

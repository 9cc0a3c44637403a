"""Tokenization with a `tokenizers` vocabulary file, using a cache to avoid re-encoding repeated words."""

import json
import os
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticketmill.errors import ConfigurationError
from ticketmill.llm.arrays import Ragged, lengths_to_offsets
from ticketmill.llm.words import DIGITS, LETTERS, SYMBOLS, translate_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHED_WORDS = 500_000
_WORDS_PER_CALL = 4096

# Normalizers and pre-tokenizers known to produce a token boundary wherever `_find_split_points` splits.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Text can be split between bytes whose masks share a bit: 1 for visible then whitespace, 2 for letter then punctuation.
_PUNCTUATION = bytes(byte for byte in SYMBOLS if 0x20 < byte < 0x7F)
_BEFORE_SPLIT_MASKS = bytes(
    3 if byte < 0x80 and byte in LETTERS else byte in DIGITS + _PUNCTUATION
    for byte in range(256)
)
_AFTER_SPLIT_MASKS = bytes(
    2 if byte in _PUNCTUATION else byte in b" \n" for byte in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def compute_checksums(ids: Ragged) -> np.ndarray:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    values = ids.values.astype("<u4", copy=False)
    return np.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.tolist())
        ],
        np.int64,
    )


class WordCache:
    """Caches token ids for up to `CACHED_WORDS` words. When full, evicts the newer half, which tends to be rarer."""

    _LONGEST_WORD = 64

    def __init__(self, encode_words: Callable[[list[str]], Ragged]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Ragged, is_word_end: np.ndarray) -> Ragged:
        """Encode UTF-8 texts as token ids. `is_word_end[i]` is true if byte `i` is the last byte of a word."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[1 : 1 + len(is_word_end)] = is_word_end
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = self._look_up(distinct_words).take(
            words.indices.to_numpy().astype(np.intp)
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: list[str]) -> Ragged:
        if len(self._known) > CACHED_WORDS:
            self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))
        packed_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        if cache_misses:
            encoded = self._encode_words([words[index] for index in cache_misses])
            for index, ids in zip(
                cache_misses,
                encoded.to_binary().to_numpy(zero_copy_only=False),
                strict=True,
            ):
                packed_ids[index] = ids
                if len(words[index]) <= self._LONGEST_WORD:
                    self._known[words[index]] = ids
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return Ragged(
            np.frombuffer(b"".join(packed_ids), np.int32), lengths_to_offsets(lengths)
        )


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Texts are split only where the tokenizer would also split them. They are encoded whole if the tokenizer
    configuration is not recognized or if they contain a special token.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_wordwise = _is_wordwise(self._tokenizer)
        self._cache = WordCache(self._encode_each)

    def encode(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Encode each text as token ids and append `eos_id`. Null text is treated as empty."""
        texts = texts.fill_null("")
        data = Ragged.of_bytes(texts)
        is_word_end = _find_split_points(data.values) & self._is_wordwise
        for special_token in self._specials:
            for row in np.flatnonzero(pc.match_substring(texts, special_token)):
                is_word_end[data.offsets[row] : data.offsets[row + 1]] = False
        ids = self._cache.encode(data, is_word_end)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )

    def _encode_each(self, words: list[str]) -> Ragged:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the encoder shared by a worker's tasks. It is single-threaded by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    before_masks = translate_bytes(data, _BEFORE_SPLIT_MASKS)[:-1].copy()
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    before_masks[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return (before_masks & translate_bytes(data, _AFTER_SPLIT_MASKS)[1:]) != 0


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    def get_steps(component, steps_key: str) -> list[dict]:
        state = (
            json.loads(component.__getstate__())
            if component is not None
            else {steps_key: []}
        )
        return state.get(steps_key, [state])

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    return (
        bool(pre_tokenizers)
        and pre_tokenizers[0] in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and not any(
            token.normalized for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

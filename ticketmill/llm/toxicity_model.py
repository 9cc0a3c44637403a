"""Single-process toxicity model: feature extraction, sliding-window scoring and training.

Each word's input concatenates its word embedding with the sum of its character n-gram embeddings, which lets the
model generalize to unseen word forms. `gru` maps a window of inputs to a logit, and a text's score is the maximum
over its windows.

Labels apply to whole texts, although only a few words may be responsible. Training therefore alternates between
finding each text's highest-scoring window and training on windows around its highest-attention word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm import gru
from ticketmill.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_starts
from ticketmill.llm.words import (
    DIGITS,
    LETTERS,
    Words,
    build_byte_class_table,
    pack_prefix_bytes,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
HIDDEN_UNITS = 8
EMBEDDING_WIDTH = 4
NGRAM_BYTES = (4, 5, 6, 8)
MAX_DISCRIMINATIVE_FEATURES = 4096
NUM_COMMON_WORDS = 64

_WORD_BYTES = build_byte_class_table(LETTERS + DIGITS)
_WINDOWS_PER_PASS = 1024
_TRAINING_WINDOWS = 128
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.2
_MIN_SIGNIFICANCE = 20.0
_WORDS_PER_TEXT = 4
_LABEL_NOISE_RATE = 0.1


class Spelling(NamedTuple):
    """Text features: each text as a list of word ids, plus the hash and character n-grams of each distinct word."""

    texts: Ragged
    words: Ragged
    grams: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelling":
        """Extract lowercase alphanumeric words and their n-grams, padding each word with boundary markers."""
        words = Words.split(pc.utf8_lower(texts), _WORD_BYTES)
        word_ids, hashes = pd.factorize(words.hashes().values)
        representatives = np.empty(len(hashes), np.intp)
        representatives[word_ids] = np.arange(len(word_ids))
        lengths = words.lengths[representatives] + 2
        padded = words.data[concat_ranges(words.starts[representatives] - 1, lengths)]
        offsets = lengths_to_offsets(lengths)
        padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
        counts = np.maximum(0, lengths[:, None] - NGRAM_BYTES + 1)
        starts = concat_ranges(
            np.repeat(offsets[:-1], len(NGRAM_BYTES)), counts.ravel()
        )
        ngrams = pack_prefix_bytes(
            padded, starts, np.repeat(np.tile(NGRAM_BYTES, len(hashes)), counts.ravel())
        )
        return cls(
            Ragged(word_ids, words.offsets),
            Ragged(hashes, np.arange(len(hashes) + 1)),
            Ragged(ngrams, lengths_to_offsets(counts.sum(axis=1))),
        )


@dataclass
class ToxicityModel:
    """Holds the vocabularies and embeddings for `words` and `grams`, and the network weights.

    Lookup is by exact match and out-of-vocabulary features are ignored, so a rare word cannot collide with a toxic one.
    """

    vocabulary: dict[str, np.ndarray]
    embeddings: gru.Weights
    network: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows. A text without words scores 0."""
        logits, _ = self._worst_windows(self._known(Spelling.of(texts)))
        return gru.sigmoid(logits)

    @cached_property
    def _index(self) -> dict[str, pd.Index]:
        return {kind: pd.Index(features) for kind, features in self.vocabulary.items()}

    def _known(self, text_features: Spelling) -> Spelling:
        """Map features to vocabulary indices, dropping out-of-vocabulary features."""
        indexed = {}
        for kind, index in self._index.items():
            features = getattr(text_features, kind)
            feature_ids = index.get_indexer(features.values)
            indexed[kind] = Ragged(feature_ids, features.offsets).where(
                feature_ids >= 0
            )
        return text_features._replace(**indexed)

    def _word_vectors(self, text_features: Spelling) -> np.ndarray:
        """Return a matrix of input vectors with one column per distinct word."""
        rows = []
        for kind, table in self.embeddings.items():
            features = getattr(text_features, kind)
            word_indices = features.owners()
            rows += [
                np.bincount(word_indices, row[features.values], features.size)
                for row in table
            ]
        return np.array(rows, np.float32)

    def _worst_windows(self, text_features: Spelling) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window logit and the position of that window's highest-attention word."""
        texts = text_features.texts
        vectors = self._word_vectors(text_features)
        window_counts = np.maximum(
            texts.lengths > 0, -(-(texts.lengths - WINDOW_WORDS) // WINDOW_STRIDE) + 1
        )
        text_indices = np.repeat(np.arange(texts.size), window_counts)
        starts = texts.offsets[text_indices] + WINDOW_STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        logits = np.empty(len(text_indices))
        anchors = np.empty(len(text_indices), np.intp)
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            positions, is_word = _window_positions(
                texts, text_indices[batch], starts[batch]
            )
            outputs = gru.forward(
                self.network,
                vectors.take(texts.values[positions], axis=1).swapaxes(0, 1),
                is_word,
            )
            logits[batch], anchors[batch] = outputs.logits, positions[
                0
            ] + outputs.attention.argmax(axis=0)
        top_windows = np.lexsort((-logits, text_indices))[run_starts(text_indices)]
        text_logits = np.full(texts.size, -np.inf)
        text_anchors = texts.offsets[:-1].copy()
        text_logits[window_counts > 0], text_anchors[window_counts > 0] = (
            logits[top_windows],
            anchors[top_windows],
        )
        return text_logits, text_anchors

    @classmethod
    def train(
        cls,
        batches: Sequence[pa.RecordBatch],
        num_rounds: int = 3,
        steps: int = 80,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on batches of `text` and boolean `toxic`. Each round selects windows, then runs `steps` updates.

        Texts without words are ignored. If either class is missing, all scores are near 0.
        """
        rng = np.random.default_rng(seed)
        vocabulary, initial_weights = _select_features(batches)
        embeddings = {
            kind: np.zeros((EMBEDDING_WIDTH, len(values)), np.float32)
            for kind, values in initial_weights.items()
        }
        for kind, values in initial_weights.items():
            embeddings[kind][0] = values
        model = cls(
            vocabulary,
            embeddings,
            gru.init_weights(2 * EMBEDDING_WIDTH, HIDDEN_UNITS, rng),
        )

        sample = _concat_parts(
            [model._known(Spelling.of(batch["text"])) for batch in batches]
        )
        labels = np.array(
            [label for batch in batches for label in batch["toxic"].to_pylist()], bool
        )
        toxic, clean = (
            np.flatnonzero((labels == is_toxic) & (sample.texts.lengths > 0))
            for is_toxic in (True, False)
        )
        if not len(toxic) or not len(clean):
            model.network["output"][:], model.network["offset"][:] = 0, -20
            return model

        # The network is still untrained, so anchor each text on the word with the highest initial weight.
        word_weights = model._word_vectors(sample).sum(axis=0)[sample.texts.values]
        anchors = sample.texts.offsets[:-1].copy()
        for row in (*toxic, *clean):
            anchors[row] += Ragged(word_weights, sample.texts.offsets).row(row).argmax()
        optimizer = gru.Adam(model.network)
        half_batch = _TRAINING_WINDOWS // 2
        for round_index in range(num_rounds):
            if round_index:
                _, anchors = model._worst_windows(sample)
            for step in range(steps):
                rows = np.concatenate(
                    [rng.choice(toxic, half_batch), rng.choice(clean, half_batch)]
                )
                batch_anchors = anchors[rows]
                # Sample some clean windows at random positions so that the model also sees ordinary text.
                random_rows = rows[-half_batch // 4 :]
                batch_anchors[-half_batch // 4 :] = rng.integers(
                    *sample.texts.offsets[[random_rows, random_rows + 1]]
                )
                starts = batch_anchors - rng.integers(0, WINDOW_WORDS, len(rows))
                lr_scale = 1 - (round_index * steps + step) / (num_rounds * steps)
                model._learn(
                    sample,
                    *_window_positions(sample.texts, rows, starts),
                    labels[rows],
                    optimizer,
                    lr_scale
                )
        # Training batches were class-balanced, so correct the bias for the class prior.
        model.network["offset"] += np.log(len(toxic) / len(clean))
        return model

    def _learn(
        self,
        sample: Spelling,
        positions: np.ndarray,
        is_word: np.ndarray,
        labels: np.ndarray,
        optimizer: gru.Adam,
        lr_scale: float,
    ) -> None:
        """Run one gradient step on the label likelihood for a batch of windows.

        To model label noise, a clean window has a small probability of being labelled toxic. This keeps a label
        with no evidence in the text from being attributed to a harmless word.
        """
        local_ids, word_ids = pd.factorize(sample.texts.values[positions].ravel())
        batch_features = Spelling(
            sample.texts, sample.words.take(word_ids), sample.grams.take(word_ids)
        )
        inputs = (
            self._word_vectors(batch_features)
            .take(local_ids.reshape(positions.shape), axis=1)
            .swapaxes(0, 1)
        )
        outputs = gru.forward(self.network, inputs, is_word, remember=True)
        scores = gru.sigmoid(outputs.logits)
        targets = labels * scores / (scores + _LABEL_NOISE_RATE * (1 - scores))
        network_grads, input_grads = gru.backward(
            self.network, outputs, (scores - targets) / len(labels)
        )
        optimizer.step(network_grads, _NETWORK_RATE * lr_scale)
        # Use plain SGD for embeddings: updates are proportional to the gradient, so rare features stay stable.
        vector_grads = iter(
            [np.bincount(local_ids, row.ravel()) for row in input_grads.swapaxes(0, 1)]
        )
        for kind, table in self.embeddings.items():
            features = getattr(batch_features, kind)
            word_indices = features.owners()
            for row in table:
                row -= (
                    _EMBEDDING_RATE
                    * lr_scale
                    * np.bincount(
                        features.values, next(vector_grads)[word_indices], len(row)
                    )
                )


def _window_positions(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's word positions, clamped to its text, and a mask of the non-padding positions."""
    ends = texts.offsets[rows + 1]
    starts = np.maximum(texts.offsets[rows], np.minimum(starts, ends - WINDOW_WORDS))
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return np.minimum(positions, ends - 1), positions < ends


def _concat_parts(parts: list[Spelling]) -> Spelling:
    """Concatenate the text features of all parts, preserving order."""

    def concat_ragged(arrays: list[Ragged]) -> Ragged:
        values = np.concatenate(
            [
                np.zeros(0, np.int32),
                *[array.values.astype(np.int32) for array in arrays],
            ]
        )
        return Ragged(
            values,
            lengths_to_offsets(
                np.concatenate(
                    [np.zeros(0, np.intp), *[array.lengths for array in arrays]]
                )
            ),
        )

    id_offsets = lengths_to_offsets(
        np.array([part.words.size for part in parts], np.intp)
    )
    texts = [
        Ragged(part.texts.values + offset, part.texts.offsets)
        for part, offset in zip(parts, id_offsets, strict=False)
    ]
    return Spelling(
        concat_ragged(texts),
        concat_ragged([part.words for part in parts]),
        concat_ragged([part.grams for part in parts]),
    )


def _select_features(
    batches: Sequence[pa.RecordBatch],
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Select the vocabulary and estimate each feature's initial toxicity weight from the texts that contain it.

    Keeps the features most significantly associated with toxic texts, plus the most frequent words for context.
    A word is counted once per text, and an n-gram shared by several words up to `_WORDS_PER_TEXT` times per text.
    """
    counts = {
        kind: pd.DataFrame({"all": [], "toxic": []}, pd.Index([], np.uint64))
        for kind in ("words", "grams")
    }
    for batch in batches:
        text_features = Spelling.of(batch["text"])
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        word_ids, rows = _cap_pair_repeats(
            1, text_features.texts.values, text_features.texts.owners()
        )
        for kind, previous_counts in counts.items():
            feature_ids, features = pd.factorize(getattr(text_features, kind).values)
            word_features = Ragged(
                feature_ids, getattr(text_features, kind).offsets
            ).take(word_ids)
            feature_ids, text_indices = _cap_pair_repeats(
                _WORDS_PER_TEXT, word_features.values, rows[word_features.owners()]
            )
            feature_counts = pd.DataFrame(
                {
                    "all": np.bincount(feature_ids),
                    "toxic": np.bincount(feature_ids, labels[text_indices]),
                },
                features,
            )
            counts[kind] = (
                pd.concat([previous_counts, feature_counts])
                .groupby(level=0, sort=False)
                .sum()
            )

    vocabulary, initial_weights = {}, {}
    for kind, feature_counts in counts.items():
        total = feature_counts["all"].to_numpy()
        toxic = feature_counts["toxic"].to_numpy()
        prior = (toxic.sum() + 1) / (total.sum() + 2)
        observed = np.stack([toxic, total - toxic])
        expected = np.stack([prior * total, (1 - prior) * total])
        significance = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        # Use a lower confidence bound as a conservative estimate: the log odds ratio minus two standard errors.
        log_odds = np.log(
            (observed[0] + prior) / (observed[1] + 1 - prior) * (1 - prior) / prior
        )
        lower_bound = np.where(
            significance > _MIN_SIGNIFICANCE,
            log_odds - 2 * np.sqrt((1 / (observed + 1)).sum(axis=0)),
            0,
        )
        selected = np.argsort(-significance * (lower_bound > 0), kind="stable")[
            : min(MAX_DISCRIMINATIVE_FEATURES, (lower_bound > 0).sum())
        ]
        if kind == "words":
            selected = np.union1d(
                selected, np.argsort(-total, kind="stable")[:NUM_COMMON_WORDS]
            )
        vocabulary[kind], initial_weights[kind] = (
            feature_counts.index.to_numpy()[selected],
            np.maximum(0, lower_bound[selected]) / 4,
        )
    return vocabulary, initial_weights


def _cap_pair_repeats(
    max_repeats: int, features: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most `max_repeats` occurrences of each (feature, row) pair."""
    pairs = np.sort(features << 32 | rows)
    pairs = np.append(
        pairs[:max_repeats],
        pairs[max_repeats:][pairs[max_repeats:] != pairs[:-max_repeats]],
    )
    return pairs >> 32, pairs & 0xFFFFFFFF

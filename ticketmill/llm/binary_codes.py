"""Binary quantization of unit vectors for unbiased inner product estimates with error bounds (Gao and Long, 2024).

A vector's code is its sign bits after a random rotation. The code represents a hypercube vertex, and the correction
factor is the inner product of that vertex with the vector. Dividing the vertex's inner product with another vector
by this factor gives an unbiased estimate of the true inner product. The other vector can be quantized to four bits
per dimension, since stochastic rounding is also unbiased.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketmill.llm.vectors import matrix_to_binary, vectors_to_matrix, binary_to_matrix

CODE_SCHEMA = "code binary, factor float, levels binary, step float"
MIN_BITS = 256
ERROR_BOUND_STDDEVS = 5.0


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize the vectors, avoiding overflow and underflow for very large or small values."""
    matrix = vectors_to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors using a random rotation into one dimension per code bit, and dithered rounding."""

    rotation: np.ndarray
    dither: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> "Quantizer":
        """Sample a quantizer, using the orthogonal factor of a Gaussian matrix as a uniformly random rotation."""
        gaussian = rng.standard_normal((width, max(MIN_BITS, 64 * (width // 64 + 1))))
        eigvals, eigvecs = np.linalg.eigh(gaussian @ gaussian.T)
        return cls(
            ((eigvecs / np.sqrt(eigvals)) @ eigvecs.T @ gaussian).astype(np.float32),
            rng.random(width),
        )

    @property
    def bits(self) -> int:
        """The code length in bits, a multiple of 64."""
        return self.rotation.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> list:
        """Encode unit vectors as `CODE_SCHEMA` columns: sign bits, correction factor, 4-bit levels and step size."""
        rotated = unit_vectors @ self.rotation
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        steps = np.abs(unit_vectors).max(axis=1) / 7.5
        levels = (
            np.floor(unit_vectors / steps[:, None] + 7.5 + self.dither)
            .clip(0, 15)
            .astype(np.uint8)
        )
        levels = np.pad(levels, [(0, 0), (0, levels.shape[1] % 2)])
        codes = np.packbits(rotated > 0, axis=1)
        packed = levels[:, ::2] | levels[:, 1::2] << 4
        return [
            matrix_to_binary(codes),
            factors.astype(np.float32),
            matrix_to_binary(packed),
            steps.astype(np.float32),
        ]

    def estimates(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return unbiased pairwise cosine similarity estimates from the codes of `left` and the levels of `right`."""
        vertices = (
            np.unpackbits(binary_to_matrix(left["code"]), axis=1).astype(np.float32) * 2
            - 1
        )
        corrected = (
            vertices
            @ self.rotation.T
            / (math.sqrt(self.bits) * left["factor"].to_numpy()[:, None])
        )
        packed = binary_to_matrix(right["levels"])
        levels = np.stack([packed & 15, packed >> 4], axis=2).reshape(len(right), -1)[
            :, : len(self.dither)
        ]
        return (
            corrected
            @ ((levels.astype(np.float32) - 7.5) * right["step"].to_numpy()[:, None]).T
        )

    def may_reach(
        self, left: pa.Table, right: pa.Table, threshold: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound on similarity is at least `threshold`.

        The margin is `ERROR_BOUND_STDDEVS` times the sum of the rotation and rounding standard deviations for a
        pair at the threshold, so the false negative rate is far below one in a million.
        """
        factors = left["factor"].to_numpy()
        rotation_std = (
            np.sqrt((1 - factors**2).clip(0) * (1 - threshold**2) / (self.bits - 1))
            / factors
        )
        rounding_std = right["step"].to_numpy() / (2 * factors.min())
        bounds = self.estimates(left, right)
        bounds += ERROR_BOUND_STDDEVS * rounding_std
        return bounds >= (threshold - ERROR_BOUND_STDDEVS * rotation_std)[:, None]


@dataclass(frozen=True)
class Bands:
    """LSH bands: one random subset of code bits per row. Vectors are compared if they match on all bits of any band."""

    positions: np.ndarray
    masks: np.ndarray

    @classmethod
    def draw(
        cls,
        bits: int,
        band_bits: int,
        threshold: float,
        miss_rate: float,
        rng: np.random.Generator,
    ) -> "Bands":
        """Sample enough bands to miss at most `miss_rate` of the pairs at the threshold, and fewer above it."""
        # For each Hamming distance, compute its probability and the probability of a collision in one band.
        hamming_pmf = np.ones(1)
        flip_prob = math.acos(threshold) / math.pi
        for _ in range(bits):
            hamming_pmf = np.convolve(hamming_pmf, [1 - flip_prob, flip_prob])
        num_subsets = math.comb(bits, band_bits)
        collision_probs = np.array(
            [
                math.comb(bits - distance, band_bits) / num_subsets
                for distance in range(bits + 1)
            ]
        )
        num_bands = 1
        while hamming_pmf @ (1 - collision_probs) ** num_bands > miss_rate:
            num_bands += 1
        positions = np.array(
            [rng.choice(bits, band_bits, replace=False) for _ in range(num_bands)]
        )
        masks = np.zeros((num_bands, bits), bool)
        np.put_along_axis(masks, positions, True, axis=1)
        return cls(positions, np.packbits(masks, axis=1).view(np.uint64))

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return a bucket id per code and band: the band index followed by the code's bits in that band."""
        signs = np.unpackbits(codes, axis=1)
        buckets = np.tile(np.arange(len(self.positions)), (len(codes), 1))
        for column in self.positions.T:
            buckets = buckets << 1 | signs[:, column]
        return buckets

    def first_meetings(
        self, bucket: int, codes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop a bucket's row pairs that already collide in an earlier band, so each pair is processed once."""
        for mask in self.masks[: bucket >> self.positions.shape[1]]:
            if not len(left):
                break
            masked = codes.view(np.uint64) & mask
            _, keys = np.unique(
                masked.view(f"V{codes.shape[1]}").ravel(), return_inverse=True
            )
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
        return left, right

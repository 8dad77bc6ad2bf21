"""Binary quantization of unit vectors for unbiased inner product estimation.

A code holds the sign bits of the randomly rotated vector, plus the inner product of the quantized
and rotated vectors as a correction factor (Gao and Long, "RaBitQ", SIGMOD 2024). The query vector
is quantized to four bits per component, with stochastic rounding to keep the estimate unbiased.
"""

import math

import numpy as np

MIN_CODE_BITS = 512

_MIDDLE_LEVEL = 7.5


class Quantizer:
    """Rotates and quantizes vectors of a fixed dimension; deterministic for a given seed."""

    def __init__(self, n_dims: int, seed: int) -> None:
        self.n_dims = n_dims
        self.n_bits = max(MIN_CODE_BITS, 8 * math.ceil(n_dims / 8))
        rng = np.random.default_rng([seed % 2**64, n_dims])
        q, r = np.linalg.qr(rng.standard_normal((self.n_bits, n_dims)))
        self._rotation = q * np.sign(np.diag(r))
        self._dither = rng.random(n_dims)
        self.record = np.dtype(
            [
                ("signs", np.uint8, (self.n_bits // 8,)),
                ("correction", "<f4"),
                ("levels", np.uint8, ((n_dims + 1) // 2,)),
                ("step", "<f4"),
            ]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantize each row of ``unit_vectors`` into one :attr:`record`."""
        codes = np.zeros(len(unit_vectors), self.record)
        rotated = unit_vectors @ self._rotation.T
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["correction"] = np.abs(rotated).sum(axis=1) / math.sqrt(self.n_bits)
        codes["step"] = step = np.abs(unit_vectors).max(axis=1) / _MIDDLE_LEVEL
        levels = np.clip(
            unit_vectors / step[:, None] + _MIDDLE_LEVEL + self._dither, 0, 15
        )
        levels = np.pad(levels.astype(np.uint8), ((0, 0), (0, self.n_dims % 2)))
        codes["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
        return codes

    def estimates(self, codes: np.ndarray, query_codes: np.ndarray) -> np.ndarray:
        """Estimate the pairwise inner products between ``codes`` and ``query_codes``."""
        levels = np.stack(
            [query_codes["levels"] >> 4, query_codes["levels"] & 15], axis=2
        )
        levels = levels.reshape(len(query_codes), -1)[:, : self.n_dims]
        queries = (levels - _MIDDLE_LEVEL) * query_codes["step"][:, None]
        return self._decoded(codes) @ queries.T

    def margins(
        self,
        codes: np.ndarray,
        query_codes: np.ndarray,
        min_cosine: float,
        chance: float,
    ) -> np.ndarray:
        """Return a one-sided error bound for each pairwise estimate.

        A pair with cosine similarity of at least ``min_cosine`` is underestimated by more than
        its bound with probability at most ``chance``. The rotation and rounding errors are
        independent and sub-Gaussian.
        """
        correction_sq = codes["correction"][:, None].astype(float) ** 2
        rotation_var = (
            (1 - correction_sq)
            * (1 - min_cosine**2)
            / (self.n_bits - 1)
            / correction_sq
        )
        rounding_var = (
            np.outer(
                np.linalg.norm(self._decoded(codes), axis=1), query_codes["step"] / 2
            )
            ** 2
        )
        return np.sqrt(2 * math.log(1 / chance) * (rotation_var + rounding_var))

    def _decoded(self, codes: np.ndarray) -> np.ndarray:
        """Return unbiased estimates of the original vectors."""
        signs = (2.0 * np.unpackbits(codes["signs"], axis=1) - 1) / math.sqrt(
            self.n_bits
        )
        return signs @ self._rotation / codes["correction"][:, None]


class LshBands:
    """Bit-sampling LSH bands, each a random subset of a code's bits.

    Bands are added until the probability that two vectors with cosine similarity ``min_cosine``
    collide in none of them is at most ``chance``.
    """

    def __init__(
        self, n_bits: int, width: int, min_cosine: float, chance: float, seed: int
    ) -> None:
        hamming_dists = np.arange(n_bits + 1)
        odds = max(math.acos(min_cosine), 1e-9) / (math.pi - math.acos(min_cosine))
        log_likelihood = np.cumsum(
            np.log([1, *(odds * (n_bits - hamming_dists[:-1]) / hamming_dists[1:])])
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max())
        n_matching_bits = np.maximum(
            n_bits - hamming_dists[:, None] - np.arange(width), 0
        )
        band_miss_prob = 1 - (n_matching_bits / (n_bits - np.arange(width))).prod(
            axis=1
        )

        rng = np.random.default_rng([seed % 2**64, n_bits, width])
        bands = []
        while np.average(band_miss_prob ** len(bands), weights=likelihood) > chance:
            bands.append(rng.choice(n_bits, width, replace=False))
        self._picks = np.array(bands)

    def keys(self, codes: np.ndarray, n_bands: int | None = None) -> np.ndarray:
        """Return one row of bucket keys per code, for all bands or only the first ``n_bands``."""
        bits = np.unpackbits(codes["signs"], axis=1)[:, self._picks[:n_bands]]
        return bits @ (1 << np.arange(self._picks.shape[1]))

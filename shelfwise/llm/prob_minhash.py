"""Weighted word shingles, probability Jaccard similarity and ProbMinHash sketches.

The similarity is defined in Moulton and Jiang, "Maximally consistent sampling and the Jaccard index
of probability distributions" (ICDM 2018). It equals the Jaccard index when no shingle is repeated.
The sketch follows Ertl, "ProbMinHash" (IEEE TKDE, 2020).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwise.llm.batches import lengths_to_offsets

_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_ARRIVALS_PER_ROUND = 64


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts: per text, sorted hashes with weights summing to 1."""

    offsets: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercased words, weighted by ``1 + ln(occurrences)``.

        A text with fewer than ``width`` words, including an empty text, produces a single shingle.
        """
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.utf8_lower(texts))
        )
        n_words = tokens.value_lengths().to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so that short texts fill a window and no window spans two texts.
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()], n_words.cumsum().repeat(width), 0
        )
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for i in range(width):
            window_hashes = (
                window_hashes ^ window_hashes >> np.uint64(32)
            ) * _SPLITMIX_GAMMA + padded[i : i - width]
        starts = lengths_to_offsets(n_words + width).tolist()
        shingle_counts = [
            np.unique(
                window_hashes[start : start + max(1, count - width + 1)],
                return_counts=True,
            )
            for start, count in zip(starts, n_words.tolist())
        ]
        keys, occurrences = map(np.concatenate, zip(*shingle_counts))
        offsets = lengths_to_offsets(
            [len(text_keys) for text_keys, _ in shingle_counts]
        )
        weights = 1 + np.log(occurrences)
        totals = np.add.reduceat(weights, offsets[:-1])
        return cls(offsets, keys, weights / totals.repeat(np.diff(offsets)))

    def digests(self) -> list[bytes]:
        """Return a 16-byte hash of each text's weighted shingles, for exact deduplication."""
        return [
            xxhash.xxh3_128_digest(
                self.keys[start:end].tobytes() + self.weights[start:end].tobytes()
            )
            for start, end in pairwise(self.offsets.tolist())
        ]

    def sketch(self, n_registers: int, seed: int) -> np.ndarray:
        """Return one row of 16-bit registers per text.

        Two texts match in each register with probability equal to their similarity.

        Each shingle is a Poisson process whose rate is its weight. Every arrival is assigned to a
        random register, and each register keeps its earliest arrival. A shingle stops generating
        arrivals once its latest arrival time passes those of all its text's registers, so a long
        text needs little more than one draw per shingle.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        registers = np.zeros(n_texts * n_registers, np.uint64)
        text_indices = np.arange(n_texts).repeat(np.diff(self.offsets))
        keys = _splitmix64_mix(self.keys ^ np.uint64(seed % 2**64))
        rates = self.weights
        last_times, n_drawn = np.zeros(len(keys)), 0
        while len(keys):
            batch_size = min(n_drawn // 2 + 1, _MAX_ARRIVALS_PER_ROUND)
            draw_indices = np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)
            bits = _splitmix64_mix(draw_indices[:, None] * _SPLITMIX_GAMMA + keys)
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            times = last_times - np.log(uniform).cumsum(axis=0) / rates
            slots = text_indices * n_registers + (
                (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            new_minima = np.flatnonzero(times == min_times[slots])
            registers[slots.ravel()[new_minima]] = bits.ravel()[new_minima]
            stop_times = min_times.reshape(n_texts, n_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[text_indices])
            text_indices = text_indices[active]
            keys = keys[active]
            rates = rates[active]
            last_times = times[-1, active]
            n_drawn += batch_size
        return _splitmix64_mix(registers).astype("<u2").reshape(n_texts, n_registers)

    def similarity(self, index: int, other_index: int) -> float:
        """Return the exact probability Jaccard similarity of two texts.

        This is the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With
        shingles sorted by descending ``x / y``, the maximum is the first term up to i and the
        second term after it.
        """
        (x_keys, x), (y_keys, y) = self._entries(index), self._entries(other_index)
        _, x_indices, y_indices = np.intersect1d(
            x_keys, y_keys, assume_unique=True, return_indices=True
        )
        order = np.argsort(y[y_indices] / x[x_indices])
        x, y = x[x_indices[order]], y[y_indices[order]]
        x_prefix_sum = 1 - x.sum() + x.cumsum()
        y_suffix_sum = 1 - y.cumsum()
        return float((1 / (x_prefix_sum / x + y_suffix_sum / y)).sum())

    def ceilings(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return upper bounds on the similarity to other texts, from each side's shared weight.

        The bounds are tight when the shared shingles have proportional weights, as is typical.
        """
        keys, weights = self._entries(index)
        lengths = self.offsets[other_indices + 1] - self.offsets[other_indices]
        starts = lengths_to_offsets(lengths)
        entry_indices = np.arange(starts[-1]) + (
            self.offsets[other_indices] - starts[:-1]
        ).repeat(lengths)
        other_keys = self.keys[entry_indices]
        positions = np.searchsorted(keys[:-1], other_keys)
        is_shared = keys[positions] == other_keys
        x_shared = np.add.reduceat(weights[positions] * is_shared, starts[:-1])
        y_shared = np.add.reduceat(self.weights[entry_indices] * is_shared, starts[:-1])
        return (
            x_shared
            * y_shared
            / np.maximum(x_shared + y_shared - x_shared * y_shared, 1e-300)
        )

    def _entries(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.keys[text_slice], self.weights[text_slice]


def _splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)

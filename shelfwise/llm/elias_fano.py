"""Elias-Fano encoding of non-decreasing integers, in about ``2 + log2(max / count)`` bits each.

The low bits of each value are stored verbatim. The remaining high bits of the i-th value set bit
``high + i`` of a bit vector, so decoding a value is a select query for the i-th set bit (Elias,
"Efficient storage and retrieval by content and address of static files", JACM, 1974).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SELECT_STEP = 256

_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``marks`` holds the position of every 256th set bit of ``high``."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to a billion sorted integers in the range 0 to ``2**64 - 1``."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must not decrease")
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        low = np.packbits(bits.reshape(count, 64)[:, :low_bits], bitorder="little")
        set_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            count
        )
        high = np.zeros(set_positions.max(initial=-1) + 1, bool)
        high[set_positions] = True
        select_samples = set_positions[::SELECT_STEP].astype("<u4")
        return cls(
            count, low_bits, low, np.packbits(high, bitorder="little"), select_samples
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes`, leaving the stream positioned just after it."""
        count, low_bits, high_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        select_samples = np.frombuffer(
            stream.read(4 * len(range(0, count, SELECT_STEP))), "<u4"
        )
        return cls(count, low_bits, low, high, select_samples)

    def to_bytes(self) -> bytes:
        """Serialize the sequence, including its select index."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.high))
        return header + self.low.tobytes() + self.high.tobytes() + self.marks.tobytes()

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at positions ``[start, stop)`` without decoding the whole sequence."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"The positions {start} to {stop} are not among {self.count}"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = np.zeros((stop - start, 64), np.uint8)
        low = _unpack_bit_range(self.low, start * self.low_bits, stop * self.low_bits)
        bits[:, : self.low_bits] = low.reshape(stop - start, self.low_bits)
        return high << np.uint64(self.low_bits) | np.packbits(
            bits, bitorder="little"
        ).view("<u8")

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def _select(self, start: int, stop: int) -> np.ndarray:
        start_sample, offset = divmod(start, SELECT_STEP)
        stop_sample = (stop - 1) // SELECT_STEP + 1
        start_bit = int(self.marks[start_sample])
        stop_bit = (
            int(self.marks[stop_sample])
            if stop_sample < len(self.marks)
            else 8 * len(self.high)
        )
        set_positions = start_bit + np.flatnonzero(
            _unpack_bit_range(self.high, start_bit, stop_bit)
        )
        return set_positions[offset : offset + stop - start]


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return bits[start % 8 : start % 8 + stop - start]

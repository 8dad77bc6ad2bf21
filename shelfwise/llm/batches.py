"""Executor-side helpers for processing Arrow batches of text in slices of bounded size."""

import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from shelfwise.session import settings

SLICE_BYTES = 4 << 20
CACHE_BYTES = 64 << 20

# Per-row overhead added to the text size, so that empty texts still count toward the limit.
ROW_BYTES = 256

# Lookup table of the possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b".,;:!?\n"))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at ``SLICE_BYTES`` for actions run inside the ``with`` block.

    Spark's default is 16 times larger, and the JVM and Python each hold several copies of a batch.
    """
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size exceeds ``limit`` by at most their last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def concat_lists_by_offsets(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array; inverse of :func:`strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of each word.

    Texts are split before each space that is followed by non-whitespace, and between a letter and
    trailing punctuation. If the tokenizer pre-tokenizes into words, no token spans these
    boundaries, so splitting does not change the ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        terminators = np.flatnonzero(_IS_WORD_TERMINATOR[data])
        is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
        is_boundary[terminators] = _IS_LETTER[data[terminators - 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, word_offsets, pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return concat_lists_by_offsets(ids, np.searchsorted(word_offsets, text_offsets))

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        # Build the hash table on the slice's words and probe with the cache to keep it small.
        slice_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(slice_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[slice_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

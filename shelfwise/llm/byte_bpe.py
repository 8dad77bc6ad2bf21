"""Byte-level BPE encoding and decoding using a token ranks file.

Texts are pre-tokenized into pieces by :data:`SPLIT_PATTERN`. Pieces of similar length are padded
into one matrix, and each iteration merges the leftmost lowest-rank pair in every row. No shuffle
is required.

There are no special tokens. Null and empty texts both encode to an empty list. Every input row
produces one output row, regardless of its ``doc_id``; other columns are dropped.
"""

import base64
import hashlib
import heapq
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shelfwise.llm.batches import (
    SLICE_BYTES,
    CachedWordEncoder,
    split_ranges_by_size,
    strings_to_buffers,
    lengths_to_offsets,
    concat_lists_by_offsets,
    slice_batches,
    buffers_to_strings,
)
from shelfwise.llm.columns import text_or_empty

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
_MATRIX_CELLS = 1 << 18
_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each text without truncation and return ``doc_id`` and the token ``ids``."""
    codec = ByteBpe.from_file(ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(codec.encode)
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            )

    return _select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    codec = ByteBpe.from_file(ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                _list_lengths(batch["ids"]), SLICE_BYTES // 4
            ):
                chunk = batch[start:stop]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "decoded": codec.decode(chunk["ids"])}
                )

    ids_df = encoded_df.select(encoded_df["doc_id"].cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass; return ``doc_id``, ``ids``, ``ids_sha256`` and ``decoded``.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    codec = ByteBpe.from_file(ranks_path)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(codec.encode)
        for batch in slice_batches(batches, "text"):
            ids = encoder(batch["text"])
            flat_ids, bounds = ids.values.to_numpy().astype("<u4"), pairwise(
                ids.offsets.to_pylist()
            )
            checksums = [
                hashlib.sha256(flat_ids[start:stop]).hexdigest()
                for start, stop in bounds
            ]
            yield pa.record_batch(
                [batch["doc_id"], ids, pa.array(checksums), codec.decode(ids)],
                ["doc_id", "ids", "ids_sha256", "decoded"],
            )

    schema = "doc_id long, ids array<int>, ids_sha256 string, decoded binary"
    return _select_texts(docs).mapInArrow(round_trip_batches, schema)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = _MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as ranks_file:
            entries = filter(None, map(bytes.split, ranks_file))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Pieces already in the vocabulary skip merging."""
        text_pieces = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        pieces = pa.array(
            list(chain.from_iterable(text_pieces)), pa.binary()
        ).dictionary_encode()
        data, offsets = strings_to_buffers(pieces.dictionary)
        starts, lengths = offsets[:-1], np.diff(offsets)

        # ``ids`` has one slot per byte: a piece's ids fill its first slots and the rest is padding.
        byte_ids = self._byte_ids[data]
        ids = np.full(len(data), _PADDING, np.int32)
        ids[starts] = (
            pc.index_in(pieces.dictionary, self._tokens).fill_null(_PADDING).to_numpy()
        )
        buckets = np.where(
            ids[starts] == _PADDING, np.searchsorted(MATRIX_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(MATRIX_WIDTHS):
            bucket_pieces = np.flatnonzero(buckets == bucket)
            for chunk_start in range(0, len(bucket_pieces), _MATRIX_CELLS // width):
                rows = bucket_pieces[chunk_start : chunk_start + _MATRIX_CELLS // width]
                mask = np.arange(width) < lengths[rows, None]
                positions = (starts[rows, None] + np.arange(width))[mask]
                matrix = np.full(mask.shape, _PADDING, np.int32)
                matrix[mask] = byte_ids[positions]
                ids[positions] = self._merge_rows(matrix)[mask]
        for piece in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            positions = slice(offsets[piece], offsets[piece + 1])
            ids[positions] = self._merge_long(byte_ids[positions].tolist())

        is_token = ids != _PADDING
        piece_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets].astype(np.int32), ids[is_token]
        )
        return concat_lists_by_offsets(
            piece_ids.take(pieces.indices),
            lengths_to_offsets(list(map(len, text_pieces))),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, which may not be valid UTF-8."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        data, offsets = strings_to_buffers(tokens)
        return buffers_to_strings(
            data, offsets[lengths_to_offsets(_list_lengths(ids))], pa.binary()
        )

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply merges to a padded matrix; each iteration drops a column and any finished rows."""
        merged, active_rows = np.full_like(tokens, _PADDING), np.arange(len(tokens))
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(tokens) and tokens.shape[1] > 1:
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            merged[active_rows[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
            active_rows, tokens, ranks, merge_pos, min_ranks = (
                array[can_merge]
                for array in (active_rows, tokens, ranks, merge_pos, min_ranks)
            )
            is_before_merge = np.arange(tokens.shape[1] - 1) < merge_pos[:, None]
            tokens = np.where(is_before_merge, tokens[:, :-1], tokens[:, 1:])
            tokens[np.arange(len(merge_pos)), merge_pos] = min_ranks
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < ranks.shape[1]))
                left = pair_pos[rows]
                ranks[rows, left] = self._pairs.ranks(
                    tokens[rows, left], tokens[rows, left + 1]
                )
        merged[active_rows, : tokens.shape[1]] = tokens
        return merged

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply merges to a long piece using a heap, as :meth:`_merge_rows` would be quadratic."""
        get_rank = self._pairs.as_dict().get
        n_tokens = len(tokens)
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 1))
        tokens.append(_PADDING)
        ranks = enumerate(map(get_rank, pairwise(tokens)))
        heap = sorted(rank * n_tokens + pos for pos, rank in ranks if rank is not None)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), n_tokens)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = rank, _PADDING
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if (
                        rank := get_rank((tokens[left], tokens[next_pos[left]]))
                    ) is not None:
                        heapq.heappush(heap, rank * n_tokens + left)
        return tokens[:-1]


class _MergeRankTable:
    """Linear-probing hash table that maps each mergeable pair of token ids to its rank."""

    _FREE = np.iinfo(np.int64).min

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (3 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._FREE)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        self._dict = None
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self._FREE)]
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        if self._dict is None:
            is_occupied = self._keys != self._FREE
            pairs = (divmod(key, 1 << 32) for key in self._keys[is_occupied].tolist())
            self._dict = dict(zip(pairs, self._ranks[is_occupied].tolist()))
        return self._dict

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)

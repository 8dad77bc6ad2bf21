"""Read and write a tokenized corpus as binary files, sorted by ascending ``doc_id``.

Each shard consists of two files, and a Parquet manifest lists the shards::

    tokens/shard-000000.ids    concatenated token ids as little-endian 16- or 32-bit integers
    tokens/shard-000000.index  a header, then Elias-Fano encoded document boundaries and doc ids

Texts are shuffled once and tokenized as they are written, so a task keeps only one batch of texts
in memory, plus two integers per document.
"""

import bisect
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import (
    split_ranges_by_size,
    lengths_to_offsets,
    limit_arrow_batch_size,
    slice_batches,
)
from shelfwise.llm.columns import text_or_empty
from shelfwise.llm.elias_fano import EliasFano
from shelfwise.llm.json_tokenizer import JsonTokenizer
from shelfwise.llm.shard_files import ShardFolder, ShardRanges, repartition_by_shard
from shelfwise.operators.ranking import with_running_totals
from shelfwise.sources.store import Store, Version

SHARD_BYTES = 128 << 20

# Magic number, bytes per token id, number of null doc ids, and first non-null doc id.
_HEADER_FORMAT = "<4sBIq"
_MAGIC = b"TOK1"
_DOCS_PER_READ = 4_096
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    output_dir: str | None = None,
    wordwise: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> Version:
    """Tokenize each text in full, append ``end_id``, and commit the files as a new version.

    ``tokenizer_path`` is a JSON file in the ``tokenizers`` library's format; no special tokens are
    added. Set ``wordwise`` if the tokenizer pre-tokenizes into words and punctuation, so that each
    distinct word is encoded only once per shard. A shard holds about ``shard_bytes`` of text.

    A null text is treated as empty and written as just ``end_id``. Rows with a null ``doc_id`` come
    first. Rows with a duplicate ``doc_id`` are all written, sorted by text unless more than a
    shard's worth of them also share a text prefix. Other columns are dropped.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    max_token_id = max(end_id, JsonTokenizer(tokenizer_json).largest_id())
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    texts_df = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    ranges = ShardRanges(
        texts_df, "doc_id", "text", "text", F.octet_length("text"), shard_bytes
    )
    with Store(docs.sparkSession, output_dir).new_version() as version:
        folder = ShardFolder(docs.sparkSession, version.path("tokens"))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sliced_batches = slice_batches(batches, "text")
            if (first_batch := next(sliced_batches, None)) is None:
                return
            shard = first_batch["shard"][0].as_py()
            encode = JsonTokenizer(tokenizer_json).encoder(wordwise)
            doc_ids, lengths = [], []
            with folder.create(f"{_shard_file_stem(shard)}.ids") as output:
                for batch in chain([first_batch], sliced_batches):
                    token_ids = encode(batch["text"])
                    token_counts = token_ids.value_lengths().to_numpy()
                    flat_ids = token_ids.flatten().to_numpy().astype(id_dtype)
                    output.write(np.insert(flat_ids, token_counts.cumsum(), end_id))
                    doc_ids += batch["doc_id"].to_pylist()
                    lengths.append(token_counts + 1)
            boundaries = lengths_to_offsets(np.concatenate(lengths))
            with folder.create(f"{_shard_file_stem(shard)}.index") as output:
                output.write(_encode_index(doc_ids, boundaries, id_dtype))
            yield pa.record_batch(
                {
                    "shard": first_batch["shard"][:1],
                    "n_docs": [len(doc_ids)],
                    "n_ids": boundaries[-1:],
                }
            )

        sharded_df = ranges.sort(ranges.spread(texts_df))
        manifest = sharded_df.mapInArrow(
            write_partition, "shard int, n_docs long, n_ids long"
        )
        with limit_arrow_batch_size(docs.sparkSession):
            version.write("manifest", manifest)
    return version


def read_token_files(version: Version, with_ids: bool = True) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's token offset in the corpus. The checksum is computed over the token
    ids as little-endian unsigned 32-bit integers.
    """
    folder = ShardFolder(version.spark, version.path("tokens"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for batch in TokenShard(folder, entry["shard"]).scan(
                int(entry["n_ids_before"])
            ):
                yield batch if with_ids else batch.drop_columns("ids")

    manifest = with_running_totals(version.read("manifest"), ["shard"], "n_ids")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return repartition_by_shard(manifest).mapInArrow(
        read_partition, schema + ", ids array<int>" * with_ids
    )


class TokenShard:
    """Random-access reader for one shard. Only the encoded index is held in memory."""

    def __init__(self, folder: ShardFolder, shard: int) -> None:
        self._folder = folder
        self._ids_name = f"{_shard_file_stem(shard)}.ids"
        with folder.open(f"{_shard_file_stem(shard)}.index") as index_file:
            header = index_file.read(struct.calcsize(_HEADER_FORMAT))
            magic, bytes_per_id, self._n_unnamed, self._first_id = struct.unpack(
                _HEADER_FORMAT, header
            )
            if magic != _MAGIC:
                raise ValueError(f"Shard {shard} has no index of this format")
            self._id_type = np.dtype(f"<u{bytes_per_id}")
            self._boundaries = EliasFano.read(index_file)
            self._id_steps = EliasFano.read(index_file)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``."""
        with self._folder.open(self._ids_name) as file:
            return self._read_ids(
                file, *self._boundaries.between(position, position + 2).tolist()
            )

    def position_of(self, doc_id: int) -> int | None:
        """Return the position of the first document with ``doc_id``, or None if not found."""
        index = bisect.bisect_left(self._id_steps, doc_id - self._first_id)
        found = (
            index < len(self._id_steps)
            and self._id_steps[index] == doc_id - self._first_id
        )
        return self._n_unnamed + index if found else None

    def scan(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in size-limited batches. ``start`` is the shard's corpus offset."""
        with self._folder.open(self._ids_name) as file:
            for block_start in range(0, len(self), _DOCS_PER_READ):
                block_end = min(len(self), block_start + _DOCS_PER_READ)
                boundaries = self._boundaries.between(
                    block_start, block_end + 1
                ).astype(np.int64)
                for batch_start, batch_end in split_ranges_by_size(
                    np.diff(boundaries), _IDS_PER_READ
                ):
                    batch_bounds = boundaries[batch_start : batch_end + 1]
                    token_ids = self._read_ids(
                        file, int(batch_bounds[0]), int(batch_bounds[-1])
                    ).astype("<i4")
                    offsets = (batch_bounds - batch_bounds[0]).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "doc_id": self._doc_ids(
                                block_start + batch_start, block_start + batch_end
                            ),
                            "start": start + batch_bounds[:-1],
                            "n_tokens": np.diff(batch_bounds),
                            "ids_crc32": [
                                zlib.crc32(token_ids[lo:hi])
                                for lo, hi in pairwise(offsets)
                            ],
                            "ids": pa.ListArray.from_arrays(offsets, token_ids),
                        }
                    )

    def _doc_ids(self, start: int, stop: int) -> pa.Array:
        id_offsets = self._id_steps.between(
            *(max(0, position - self._n_unnamed) for position in (start, stop))
        )
        non_null_ids = pa.array(id_offsets.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def _read_ids(self, file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        bytes_per_id = self._id_type.itemsize
        data = file.read_at((stop - start) * bytes_per_id, start * bytes_per_id)
        if len(data) != (stop - start) * bytes_per_id:
            raise ValueError(f"{self._ids_name} is shorter than its index says")
        return np.frombuffer(data, self._id_type)


def _shard_file_stem(shard: int) -> str:
    return f"shard-{shard:06d}"


def _encode_index(
    doc_ids: list[int | None], boundaries: np.ndarray, id_dtype: np.dtype
) -> bytes:
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    first_id = non_null_ids[0] if non_null_ids else 0
    id_offsets = np.array([doc_id - first_id for doc_id in non_null_ids], np.uint64)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        id_dtype.itemsize,
        len(doc_ids) - len(non_null_ids),
        first_id,
    )
    return (
        header
        + EliasFano.encode(boundaries).to_bytes()
        + EliasFano.encode(id_offsets).to_bytes()
    )

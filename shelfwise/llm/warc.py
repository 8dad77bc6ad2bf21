"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Pages are range-partitioned and sorted by ``page_id``, one range per task. A task rolls over to a
new file whenever the next record would exceed the compressed file size limit. Identical payloads
are deduplicated. Duplicates are detected from digests alone, so payloads are shuffled only once.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm import warc_records as records
from shelfwise.llm.batches import ROW_BYTES, SLICE_BYTES, slice_batches
from shelfwise.llm.columns import text_or_empty
from shelfwise.llm.shard_files import ShardFolder, ShardRanges, repartition_by_shard
from shelfwise.operators.joins import skew_join
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store, Version

_RECORD_KEY = ("page_id", "digest", "spread")
_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file_name": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcOptions:
    """Options for writing WARC archives.

    Each task receives about ``shard_bytes`` of payload and writes files of at most ``file_bytes``,
    unless a single record is larger. Payloads shorter than ``min_revisit_bytes`` are not
    deduplicated. Every record uses the fixed ``date``, since wall-clock time would make reruns
    non-deterministic.
    """

    shard_bytes: int = 1 << 30
    file_bytes: int = 100_000_000
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_warc(
    pages: DataFrame,
    output_dir: str | None = None,
    options: WarcOptions = WarcOptions(),
) -> Version:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, as a new version.

    Among pages with identical payloads, the one with the largest id is written as a ``response``
    and the rest as ``revisit`` records that refer to it. A null ``html`` becomes an empty payload,
    and a null or empty ``url`` is read back as null. Null ids sort first and count as the smallest.
    Duplicate rows are written as revisits. Other columns are dropped.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(pages["page_id"].cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    payload_size = F.octet_length("payload").alias("n_bytes")
    metadata_df = materialize(pages.select("page_id", "url", "digest", payload_size))
    n_bytes = F.col("n_bytes")
    ranges = ShardRanges(
        metadata_df, "page_id", "digest", "url", n_bytes, options.shard_bytes
    )

    # Sort a marker row ahead of each revisit page, which avoids passing payloads through a join.
    markers_df = _find_revisits(
        ranges.spread(metadata_df).where(n_bytes >= options.min_revisit_bytes)
    )
    combined_df = ranges.spread(pages).unionByName(markers_df, allowMissingColumns=True)
    with Store(pages.sparkSession, output_dir).new_version() as version:
        folder = ShardFolder(pages.sparkSession, version.path("archives"))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(
                batch.to_pylist() for batch in slice_batches(batches, "payload")
            )
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                entries = _write_rolling_files(
                    folder, shard, _iter_page_records(shard_rows, options), options
                )
                yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

        sharded_df = ranges.sort(
            combined_df, F.col("payload").isNotNull(), F.col("url").desc()
        )
        version.write(
            "manifest",
            sharded_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        )
    return version


def read_warc(version: Version, with_payloads: bool = True) -> DataFrame:
    """Read one row per page record from the files in the manifest, verifying record digests.

    ``payload_bytes`` and ``payload_digest`` (a base32 SHA-1) describe the full payload, even for a
    revisit. A revisit has a null ``payload``, and its ``refers_to`` is the response's ``page_id``.
    ``file_name`` and ``offset`` locate the record for random access.
    """
    folder = ShardFolder(version.spark, version.path("archives"))
    schema = (
        _PAGES_SCHEMA
        if with_payloads
        else _PAGES_SCHEMA.remove(_PAGES_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page in _read_pages(folder, entry["file_name"], entry["n_bytes"]):
                buffer.append(page)
                buffered_bytes += page["payload_bytes"] + ROW_BYTES
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return repartition_by_shard(version.read("manifest")).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _find_revisits(metadata_df: DataFrame) -> DataFrame:
    """Find pages whose payload is stored under another id or salt, along with that ``original``."""
    originals_df = metadata_df.groupBy("digest").agg(
        F.max(F.struct("page_id", "spread", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    revisits_df = skew_join(
        metadata_df, originals_df.where(F.col("n_pages") > 1), "digest"
    )
    revisits_df = revisits_df.where(
        "not (page_id <=> original.page_id and spread = original.spread)"
    )
    return revisits_df.select(*_RECORD_KEY, "original")


def _iter_page_records(rows: Iterable[dict], options: WarcOptions) -> Iterator[bytes]:
    for (page_id, digest, salt), group in groupby(rows, itemgetter(*_RECORD_KEY)):
        digest = records.encode_base32(digest)
        original = None
        record_counter = count(salt)
        for row in group:
            if (payload := row["payload"]) is None:
                original = row["original"]
                continue
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": records.make_record_id(
                    page_id, digest, next(record_counter)
                ),
                "WARC-Date": options.date,
                "WARC-Target-URI": records.encode_target_uri(row["url"]),
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response",
            }
            block = records.build_http_header(len(payload))
            if original:
                response_id = records.make_record_id(
                    original["page_id"], digest, original["spread"]
                )
                fields |= {
                    "WARC-Profile": records.REVISIT_PROFILE,
                    "WARC-Refers-To": response_id,
                    "WARC-Refers-To-Target-URI": records.encode_target_uri(
                        original["url"]
                    ),
                    "WARC-Refers-To-Date": options.date,
                    "WARC-Refers-To-Page-ID": original["page_id"],
                }
            else:
                block += payload
                original = row if len(payload) >= options.min_revisit_bytes else None
            yield records.compress_record(fields, block, options.compression_level)


def _write_rolling_files(
    folder: ShardFolder,
    shard: int,
    compressed_records: Iterator[bytes],
    options: WarcOptions,
) -> Iterator[dict]:
    """Write compressed records to size-limited files and yield a manifest entry for each file."""
    record = next(compressed_records, None)
    file_counter = count()
    while record is not None:
        file_name = f"pages-{shard:06d}-{next(file_counter):05d}.warc.gz"
        warcinfo = _build_warcinfo_record(file_name, options)
        checksum = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_records = 0
        with folder.create(file_name) as output:
            output.write(warcinfo)
            while record and (
                not n_records or n_bytes + len(record) <= options.file_bytes
            ):
                output.write(record)
                checksum.update(record)
                n_bytes, n_records = n_bytes + len(record), n_records + 1
                record = next(compressed_records, None)
        yield dict(
            zip(
                _MANIFEST_SCHEMA.names,
                (shard, file_name, n_records, n_bytes, checksum.hexdigest()),
            )
        )


def _build_warcinfo_record(file_name: str, options: WarcOptions) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.make_record_id(file_name, options.date),
        "WARC-Date": options.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: shelfwise\r\nformat: WARC File Format 1.1\r\n"
    return records.compress_record(fields, block, options.compression_level)


def _read_pages(
    folder: ShardFolder, file_name: str, expected_size: int
) -> Iterator[dict]:
    with folder.open(file_name) as file:
        if file.size() != expected_size:
            raise ValueError(
                f"{file_name} has {file.size()} bytes, but the manifest says {expected_size}"
            )
        for offset, fields, block in records.read_records(
            io.BufferedReader(file, 1 << 20)
        ):
            if fields["WARC-Type"] == "warcinfo":
                continue
            http_fields, payload = records.split_header(block)
            is_response = fields["WARC-Type"] == "response"
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if is_response and digest != records.encode_base32(
                hashlib.sha1(payload).digest()
            ):
                raise ValueError(
                    f"The payload at byte {offset} of {file_name} has another digest"
                )
            page_id, refers_to = fields.get("WARC-Page-ID"), fields.get(
                "WARC-Refers-To-Page-ID"
            )
            url = fields["WARC-Target-URI"]
            yield {
                "page_id": page_id and int(page_id),
                "url": None if url == records.UNKNOWN_URI else url,
                "payload_bytes": int(http_fields["Content-Length"]),
                "payload_digest": digest,
                "record_type": fields["WARC-Type"],
                "refers_to": refers_to and int(refers_to),
                "file_name": file_name,
                "offset": offset,
                "payload": payload if is_response else None,
            }

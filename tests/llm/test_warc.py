"""Test WARC archives for lossless round trips, deterministic output and atomic writes."""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from shelfwise.llm import jobs, warc_records
from shelfwise.llm.inputs import read_input
from shelfwise.llm.shard_files import ShardFolder
from shelfwise.llm.warc import WarcOptions, read_warc, write_warc
from shelfwise.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
SMALL_FILE_OPTIONS = WarcOptions(file_bytes=4_000)


def expected_records(pages, min_revisit_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    canonical_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in sorted(payloads.items()):
        is_revisit = (
            canonical_id_by_payload[payload] != page_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("revisit", canonical_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), digest, *record


def read_archive_files(version):
    return {
        file.name: file.read_bytes()
        for file in Path(version.path("archives")).iterdir()
    }


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    # The last text and the last URL are crafted to resemble WARC record syntax.
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 40) for _ in range(60)),
        "\r\n\r\nWARC/1.1\r\nA: b\r\n\r\n",
    ]
    texts += [*["popular"] * 40, *texts[20:30], generate_text(rng, 100_000)]
    urls = [
        "https://example.org/a?b=c%20d",
        None,
        "",
        "http://example.org/é\r\nWARC-Type: x",
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [(page_id, rng.choice(urls), text) for page_id, text in zip(ids, texts)]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    pages_df = add_conflicting_columns(
        create_literal_df(spark, pages, SCHEMA), "payload", "digest", "shard"
    )
    return write_warc(
        pages_df, str(tmp_path_factory.mktemp("warc")), SMALL_FILE_OPTIONS
    )


def test_round_trip_restores_every_payload(archive, pages):
    records_df = read_warc(archive)
    assert collect_sorted_rows(records_df.select(REPORT_COLUMNS)) == list(
        expected_records(pages)
    )
    records_by_id = {record.page_id: record for record in records_df.collect()}
    for page_id, url, html in pages:
        record = records_by_id[page_id]
        assert (
            records_by_id.get(record.refers_to, record).payload == (html or "").encode()
        )
        assert record.url == (url or None) or "%C3%A9%0D%0A" in record.url
    records_in_file_order = sorted(
        records_by_id.values(), key=lambda record: (record.file_name, record.offset)
    )
    assert [record.page_id for record in records_in_file_order] == sorted(records_by_id)


def test_files_are_valid_warc_and_match_manifest(archive, pages):
    files = read_archive_files(archive)
    manifest = archive.read("manifest").collect()
    assert {row.file_name for row in manifest} == set(files) and len(files) > 10
    for row in manifest:
        assert row.sha256 == hashlib.sha256(files[row.file_name]).hexdigest()
        assert row.n_bytes <= SMALL_FILE_OPTIONS.file_bytes or row.n_records == 1

    stream = io.BytesIO(b"".join(map(gzip.decompress, files.values())))
    headers = []
    while version_line := stream.readline():
        header = dict(
            line.decode().strip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        stream.read(int(header["Content-Length"]))
        assert version_line == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
        headers.append(header)
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(pages) + len(files)
    for header in filter(lambda header: header["WARC-Type"] == "revisit", headers):
        response = headers_by_id[header["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Target-URI"] == header["WARC-Refers-To-Target-URI"]


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, archive, pages, tmp_path
):
    pages_df = create_literal_df(spark, reversed(pages), SCHEMA).repartition(5)
    assert read_archive_files(
        write_warc(pages_df, str(tmp_path), SMALL_FILE_OPTIONS)
    ) == read_archive_files(archive)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, pages):
    options = WarcOptions(min_revisit_bytes=7)
    records_df = read_warc(
        write_warc(create_literal_df(spark, pages, SCHEMA), options=options), False
    )
    assert collect_sorted_rows(records_df.select(REPORT_COLUMNS)) == list(
        expected_records(pages, 7)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = create_literal_df(
        spark, [(1, "u", "a"), (2, "u", "a"), (None, "u", "a")] * 2, SCHEMA
    )
    actual = Counter(
        collect_sorted_rows(
            read_warc(write_warc(pages_df)).select("page_id", "refers_to")
        )
    )
    assert actual == {(None, 2): 2, (1, 2): 2, (2, 2): 1, (2, None): 1}
    assert read_warc(write_warc(pages_df.limit(0))).count() == 0


def test_corrupt_record_raises_value_error():
    record = warc_records.compress_record({"WARC-Type": "resource"}, b"content", 6)
    tampered_record = gzip.compress(
        gzip.decompress(record).replace(b"content", b"CONTENT")
    )
    for corrupt_record, error_pattern in (
        (record[:-3], "cut short"),
        (tampered_record, "digest"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            list(warc_records.read_records(io.BytesIO(record + corrupt_record)))


def test_file_is_committed_only_after_successful_write(spark, tmp_path):
    folder = ShardFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError), folder.create("file") as output:
        output.write(b"half")
        raise RuntimeError("executor lost")
    assert all(
        re.fullmatch(r"_file\..*\.open", file.name) for file in tmp_path.iterdir()
    )
    for _ in range(2):
        with folder.create("file") as output:
            output.write(b"whole")
    assert (tmp_path / "file").read_bytes() == b"whole"


def test_warc_export_job_reports_every_page(spark, small_tables):
    pages = read_input(spark, small_tables, "pages").collect()
    report_df = jobs.warc_export(spark, small_tables).select(REPORT_COLUMNS)
    assert collect_sorted_rows(report_df) == list(expected_records(pages))


def test_pages_with_null_ids_are_distributed_across_shards(spark):
    rows = [
        (None if n % 3 else n, f"page/{n}", f"<p>{n % 200}</p>") for n in range(600)
    ]
    version = write_warc(create_literal_df(spark, rows, SCHEMA))
    assert max(row.n_records for row in version.read("manifest").collect()) < 90
    canonical_id_by_html = {
        html: page_id for page_id, _, html in rows if page_id is not None
    }
    expected = [
        (url, canonical_id_by_html[html] if page_id is None else None)
        for page_id, url, html in rows
    ]
    actual = read_warc(version).select("url", "refers_to").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_pages_with_same_id_and_payload_are_distributed_and_deduplicated(spark):
    rows = [(999, "same", "repeated")] * 200 + [
        (None, f"gone/{n}", None) for n in range(200)
    ]
    rows += [
        (n, f"page/{n}", "repeated" if n < 9 else f"<p>{n}</p>") for n in range(200)
    ]
    version = write_warc(create_literal_df(spark, rows, SCHEMA))
    assert max(row.n_records for row in version.read("manifest").collect()) < 90
    stream = io.BytesIO(b"".join(read_archive_files(version).values()))
    headers_by_id = {
        header["WARC-Record-ID"]: header
        for _, header, _ in warc_records.read_records(stream)
    }
    urls = [
        header["WARC-Target-URI"]
        for header in headers_by_id.values()
        if header["WARC-Type"] != "warcinfo"
    ]
    assert sorted(urls) == sorted(url for _, url, _ in rows)
    revisit_targets = [
        headers_by_id[header["WARC-Refers-To"]]
        for header in headers_by_id.values()
        if "WARC-Profile" in header
    ]
    actual = Counter(
        (header["WARC-Type"], header.get("WARC-Page-ID")) for header in revisit_targets
    )
    assert actual == {("response", "999"): 208, ("response", None): 199}

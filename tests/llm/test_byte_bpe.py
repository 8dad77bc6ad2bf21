"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import jobs
from shelfwise.llm.batches import CachedWordEncoder
from shelfwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    round_trip,
)
from shelfwise.llm.inputs import BYTE_BPE_RANKS_FILE, read_input
from shelfwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_vocabulary_path,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    with open(get_vocabulary_path(BYTE_BPE_RANKS_FILE), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return build_reference_encoder(ranks)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_file(get_vocabulary_path(BYTE_BPE_RANKS_FILE))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab the'sll  \n\t\u00a0\u2003\x1f12.é語🌙", max_size=60), max_size=5
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_texts(codec, expected_ids, texts):
    ids = CachedWordEncoder(codec.encode)(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_piece_lengths(codec, expected_ids):
    rng = random.Random(1)
    lengths = [*range(1, 300), 5_000]
    pieces = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "theinré")
    ]
    assert codec.encode(pieces).to_pylist() == list(map(expected_ids, pieces))


def test_handles_out_of_order_ranks_and_unreachable_tokens():
    rng = random.Random(2)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(70)}
    ranks = SINGLE_BYTE_RANKS | dict(
        zip(sorted(tokens), rng.sample(range(300, 500), len(tokens)))
    )
    texts = [
        "".join(rng.choices("abc", k=rng.choice([3, 5, 9, 40, 400])))
        for _ in range(400)
    ]
    assert ByteBpe(ranks).encode(texts).to_pylist() == list(
        map(build_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("cache_bytes", [0, 3_000, 1 << 20])
def test_word_cache_does_not_change_token_ids(codec, expected_ids, cache_bytes):
    encoder = CachedWordEncoder(codec.encode, cache_bytes)
    rng = random.Random(3)
    for _ in range(6):
        texts = [generate_text(rng, 60), "", generate_text(rng, 40)]
        assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            *map(expected_ids, texts)
        ]


def test_decode_raises_on_unknown_token_id(codec):
    for unknown_id in (-1, 60_000, None):
        with pytest.raises(IndexError):
            codec.decode(pa.array([[1, unknown_id]], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, expected_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(4), 600_000)]),
        (None, "x"),
        (4, "one"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "ids")
    path = get_vocabulary_path(BYTE_BPE_RANKS_FILE)
    encoded = encode_texts(docs, path)
    actual = [(doc_id, tuple(ids)) for doc_id, ids in encoded.collect()]
    assert len(actual) == len(rows)
    assert set(actual) == {
        (doc_id, tuple(expected_ids(text or ""))) for doc_id, text in rows
    }

    null_ids_df = create_literal_df(spark, [(-1, None)], "doc_id long, ids array<int>")
    decoded = dict(decode_ids(encoded.union(null_ids_df), path).collect())
    assert decoded == {-1: b""} | {
        doc_id: (text or "").encode() for doc_id, text in rows
    }
    assert round_trip(documents(spark, []), path).count() == 0


def test_job_checksums_match_tiktoken(spark, small_tables, expected_ids):
    expected = []
    for doc in read_input(spark, small_tables, "documents").collect():
        ids = np.array(expected_ids(doc.text), "<u4")
        checksums = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *checksums))
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, small_tables)) == sorted(
        expected
    )

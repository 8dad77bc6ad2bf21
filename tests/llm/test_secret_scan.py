"""Test secret scanning against reference regexes, and the Markov models on held-out strings.

All passwords, keys and tokens in this module are synthetic test data.
"""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.inputs import read_input
from shelfwise.llm.markov import RandomnessModel, build_training_samples
from shelfwise.llm.secret_scan import find_secrets, mask_secrets
from shelfwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_jvm_only_plan,
    add_conflicting_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
RANDOM_KEY = "xQ7vZk2Jp9WqB4nXc8LfT0yH"


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return RandomnessModel.train(
        build_training_samples(read_input(spark, small_tables, "documents"))
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "secret",
        "to\u212aen",
        "=",
        " = ",
        ":",
        '"',
    ]
    parts += [
        "'",
        " ",
        "\n",
        "AKIA",
        "ABCDEFG2",
        "0123abcd",
        "deadbeef",
        "🌙",
        "é",
        "\ufeff",
        ".",
    ]
    fuzzed = [
        "".join(rng.choices([*parts, RANDOM_KEY], k=rng.randint(1, 120)))
        for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed,
        "token=secret = abcdefghijklmnop",
        "0123456789abcdef é " * 20_000,
    ]


def test_spans_match_reference_regexes(spark, model, texts):
    docs_df = add_conflicting_columns(documents(spark, enumerate(texts)), "secrets")
    secrets_df = find_secrets(docs_df, model)
    assert is_jvm_only_plan(secrets_df) and secrets_df.columns == docs_df.columns
    for row in secrets_df.collect():
        spans = [tuple(secret[:3]) for secret in row.secrets if secret.kind != "random"]
        assert spans == find_pattern_spans(row.text)


def test_masks_exactly_the_detected_values(spark, model, texts):
    docs_df = documents(spark, enumerate(texts))
    masked_texts = dict(
        mask_secrets(docs_df, model, mask="█").select("doc_id", "text").collect()
    )
    for row in find_secrets(docs_df, model).collect():
        secret_offsets = {
            i for secret in row.secrets for i in range(secret.value_start, secret.end)
        }
        expected = "".join(
            "█" if i in secret_offsets else char
            for i, char in enumerate(row.text or "")
        )
        assert re.sub("█+", "█", masked_texts[row.doc_id] or "") == re.sub(
            "█+", "█", expected
        )
    assert masked_texts[0] is None


def test_model_detects_key_missed_by_regexes(spark, model):
    text = (
        f"call getCustomerAccountBalance with {RANDOM_KEY}, password: hunter2.hunter2"
    )
    (masked_row,) = mask_secrets(documents(spark, [(None, text)]), model).collect()
    assert (
        masked_row.text
        == "call getCustomerAccountBalance with [SECRET], password: [SECRET]"
    )


def test_key_detected_in_isolation_is_also_detected_in_path(spark, model):
    # The URLs and keys are synthetic test data.
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(20)
    ]
    templates = [
        "https://example.com/account/password/reset/{0}",
        "🌙 https://example.com/api/webhooks/{0}/messages/latest",
        "{0}_customer_account_settings_download_history",
        "customer-account-settings-{0}-download-history/customer/account/password/reset/{0}",
    ]
    cases = [(template.format(key), key) for template in templates for key in keys]
    delimited_keys = [f"{key[:8]}-{key[8:16]}_{key[16:]}" for key in keys]
    cases += [(templates[0].format(key), key) for key in delimited_keys]
    isolated_key_rows = mask_secrets(
        documents(spark, enumerate(keys + delimited_keys)), model
    ).collect()
    undetected_keys = {row.text for row in isolated_key_rows} & {*keys, *delimited_keys}
    assert len(undetected_keys) <= 2
    cases = [(text, key) for text, key in cases if key not in undetected_keys]
    benign_url = (
        "https://example.com/api/getCustomerAccountBalance/latest-order-history"
    )
    docs_df = documents(spark, enumerate([*(text for text, _ in cases), benign_url]))
    secrets_by_id = dict(
        find_secrets(docs_df, model).select("doc_id", "secrets").collect()
    )
    masked_texts = dict(mask_secrets(docs_df, model).select("doc_id", "text").collect())
    assert masked_texts[len(cases)] == benign_url
    for doc_id, (text, key) in enumerate(cases):
        for match in re.finditer(key, text):
            assert (
                sum(
                    s.start <= match.start() and match.end() <= s.end
                    for s in secrets_by_id[doc_id]
                )
                == 1
            )
        assert (
            key[:8] not in masked_texts[doc_id] and key[-8:] not in masked_texts[doc_id]
        )


def test_model_classifies_held_out_strings(spark, model, medium_tables):
    rng = random.Random(2)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(15)).decode() for encode in encoders for _ in range(200)
    ]
    corpus = " ".join(
        doc.text for doc in read_input(spark, medium_tables, "documents").collect()
    )
    groups = {
        "keys": keys,
        "long words": set(re.findall(r"\b[A-Za-z]{16,}\b", corpus)),
        "names in code": {
            name for name in dir(F) + dir(spark.range(0)) if len(name) >= 16
        },
    }
    rows = [(group, token) for group, tokens in groups.items() for token in tokens]
    is_flagged = (model.score(F.col("token")) >= 0.6).cast("int")
    samples_df = create_literal_df(spark, rows, "group string, token string")
    flag_rates = dict(samples_df.groupBy("group").agg(F.avg(is_flagged)).collect())
    assert (
        flag_rates["keys"] > 0.97
        and flag_rates["long words"] < 0.01
        and flag_rates["names in code"] < 0.02
    )


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("x", None),
        ("", False),
    ] * 50
    model = RandomnessModel.train(
        create_literal_df(spark, rows, "token string, is_random boolean")
    )
    scores_df = spark.range(1).select(
        *(model.score(F.lit(token)) for token in ("abab", "aabb", ""))
    )
    alternating_score, doubled_score, empty_score = scores_df.first()
    assert alternating_score > empty_score == 0 > doubled_score


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_secret_report_job_lists_and_counts_spans(spark, small_tables):
    docs_df = read_input(spark, small_tables, "documents")
    rows = jobs.secret_report(spark, small_tables).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count() and any(row.spans for row in rows)
    for row in rows:
        spans = [":".join(map(str, span)) for span in find_pattern_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)

"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from settlebook.llm.secret_scan import document_secrets, scan_secrets
from settlebook.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

# Secret type -> (reference regex, capture group to length-check, minimum length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *[
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
    ],
    *["AKIA", "ABCD1234", "abcdef012345", "abc", "é", "😀", "\n"],
]


@pytest.fixture
def scan(spark):
    def find_spans(texts: list[str | None]) -> list[list[tuple]]:
        docs = with_conflicting_columns(make_documents(spark, texts))
        rows = collect_rows(
            scan_secrets(docs, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
        )
        return [[tuple(span.values()) for span in spans] for _, spans in sorted(rows)]

    return find_spans


def test_pattern_spans_match_reference_regexes(scan):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdef",
        generate_text(0, 200_000) + " password: hunter2",
    ]
    for text, spans in zip(texts, scan(texts), strict=True):
        expected = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        assert [s for s in spans if s[0] != "random"] == sorted(
            expected, key=lambda s: s[1]
        )


def test_detects_random_strings_without_known_pattern(scan):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = [
        prefix + "".join(rng.choices(alphabet, k=32)) for prefix in ["", "sk_"] * 100
    ]
    actual = scan([f"é use {key} here" for key in keys])
    assert (
        sum(spans == [("random", 6, 6 + len(key))] for key, spans in zip(keys, actual))
        >= 190
    )


@pytest.mark.parametrize(
    "alphabet, length, least",
    [
        (string.ascii_lowercase, 32, 160),
        (string.ascii_uppercase, 32, 160),
        (string.ascii_letters + string.digits, 16, 190),
        (string.ascii_letters + string.digits + "!#$%&*@^", 12, 180),
    ],
    ids=["lower", "upper", "short", "symbols"],
)
def test_detects_single_case_keys_short_keys_and_passwords(
    scan, alphabet, length, least
):
    # These keys are fake test data.
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]
    actual = scan([f"é use ({key}), here" for key in keys])
    assert actual.count([("random", 7, 7 + length)]) >= least


def test_key_span_excludes_surrounding_symbols(scan):
    key = "q7Zx9Kp2Vw8Jm4Rt6Yb1Nc3H"  # Fake test key.
    texts = [
        f"https://example.com/reports?id={key}&page=2",
        f'{{"a":"{key}"}}',
        f"k={key}.",
    ]
    starts = [text.index(key) for text in texts]
    assert scan(texts) == [[("random", start, start + len(key))] for start in starts]


def test_ignores_addresses_timestamps_numbers_and_code(scan):
    non_secrets = [
        "192.0.2.146:8080 2001:db8::8a2e:370:7334 00:1A:2B:3C:4D:5E",
        "2025-01-05T12:30:45Z x=1.2345678e-10 $1,234,567.89",
        "f(x[i],y[j])+g(2*k) 0x1F,0x2A,0x3B",
        f"sha1:{hashlib.sha1(b'').hexdigest().upper()}",
    ]
    assert scan(non_secrets) == [[]] * len(non_secrets)


def test_ignores_words_names_digests_and_identifiers(scan):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft thwhndntshthwhndntshth",
        "AbstractSingletonProxyFactoryBean parseHTTPResponseHeaders MAX_RETRY_COUNT_PER_HOST",
        "/usr/lib/x86_64-linux-gnu/libxkbcommon",
        "123e4567-e89b-12d3-a456-426614174000 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        hashlib.sha1(b"").hexdigest().upper(),
    ]
    assert scan(non_secrets) == [[]] * len(non_secrets)


def test_random_value_in_assignment_is_reported_once(scan):
    texts = [
        "token = q7Zx9Kp2Vw8Jm4Rt6Yb1Nc3H",
        "token = q7Zx9Kp2Vw8Jm4Rt6Yb1Nc3H.tail",
    ]
    assert scan(texts) == [[("assign", 0, len(text))] for text in texts]


def test_empty_table_returns_no_rows(scan):
    assert scan([]) == []


def test_query_returns_spans_sorted_by_start_for_every_row(spark, data_dir):
    text = f"😀 q7Zx9Kp2Vw8Jm4Rt6Yb1Nc3H secret: {'0f' * 12}"
    docs = table(spark, [(1, text), (1, text), (None, None)])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pattern_spans = "assign:27:59,hex:35:59"
    flagged_row = (
        1,
        1,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        f"random:2:26,{pattern_spans}",
        1,
    )
    clean_row = (None, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
    assert collect_rows(document_secrets(spark, data_dir).orderBy("doc_id")) == [
        clean_row,
        flagged_row,
        flagged_row,
    ]


def test_sample_prose_has_low_false_positive_rate(spark, sample_dir):
    result = document_secrets(spark, sample_dir).toPandas()
    assert result.n_assign.sum() > 0 and (result.n_random > 0).mean() < 0.005

"""Detect secrets in text using regex patterns and token efficiency (characters per token).

A BPE vocabulary encodes ordinary text as long tokens, so random strings stand out by needing almost
one token per character. Digests and identifiers also look random but are not secrets, so they are
excluded before the check, as are names whose parts tokenize like words.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from settlebook.llm.documents import read_documents, select_texts
from settlebook.llm.tasks import LARGE_CHUNK, map_chunks, cache_per_worker
from settlebook.llm.tokenizing import resolve_tokenizer_path

RANDOM = "random"
# Below these lengths, ordinary codes and rare words tokenize as inefficiently as random strings.
_FEWEST_CHARACTERS, _FEWEST_LETTERS = 12, 16
# Candidates are printable ASCII without quotes, stripped of surrounding brackets and punctuation.
_INNER, _OUTER = r"[!#-&(-_a-~]", r"[A-Za-z0-9!#$%&*+/=?@^_~-]"
# Maps each kind to its pattern and the minimum length of its value (the last capture group).
# Matches are reported directly, except for RANDOM, which must pass the token efficiency check.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    RANDOM: (
        rf"({_OUTER}{_INNER}{{{_FEWEST_CHARACTERS - 2},}}{_OUTER})",
        _FEWEST_CHARACTERS,
    ),
}
# A run of base64 characters within a candidate, checked independently of the surrounding text.
_KEY_CANDIDATE = re.compile(rf"([A-Za-z0-9+/_-]{{{_FEWEST_CHARACTERS},}})={{0,2}}")
# One field of a number, character escape, network address or timestamp.
_NUMBER = re.compile(r"\b((0?x|u)?[0-9A-Fa-f]+|[0-9]+(T[0-9]+)?Z?)\b")
# Allowlist of non-secret formats: hexadecimal numbers, UUIDs, ULIDs, integrity hashes, content ids,
# timestamps, and numbers in scientific notation.
_KNOWN_FORMATS = re.compile(
    r"(0x)?[0-9A-Fa-f]+"
    r"|.*[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}.*"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|(md5|sha1|sha256|sha384|sha512)-.*"
    r"|Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}"
    r"|[0-9-]+T[0-9-]+Z?|[0-9]+[eE][+-][0-9]+"
)
# One component of a name or path: an upper, lower or camel case word with optional trailing digits.
_NAME_PART = re.compile(r"([A-Z]+|[a-z]*([A-Z][a-z]{2,})*)[0-9]*")
_NAME_SEPARATOR = re.compile(r"[^A-Za-z0-9]+")
# Shorter runs of letters encode to one or two tokens, whether they are random or not.
_WORD = re.compile(r"[a-z]{4,}")
# The pattern tiktoken uses to split text before applying byte-level BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def scan_secrets(
    docs: DataFrame, ranks_path: str, max_chars_per_token: float = 1.8
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind`, `start` and exclusive `end`.

    The kinds are 'assign' (a whole assignment to a name such as password), 'access' (an access key
    id), 'hex', and 'random' for other strings with at most `max_chars_per_token` under the tiktoken
    vocabulary in `ranks_path`. Offsets are in code points, and spans are sorted by start, then by
    kind as listed. Null and empty texts have no spans. Duplicate rows and null ids are preserved.

    A 'random' match requires at least 12 characters, or 16 letters if it resembles a word or name.
    """
    ranks = Path(ranks_path).read_bytes()
    get_encoding = cache_per_worker(docs.sparkSession, lambda: _build_encoding(ranks))

    def has_low_token_efficiency(parts: list[str]) -> bool:
        num_tokens = sum(len(get_encoding().encode_ordinary(part)) for part in parts)
        return sum(map(len, parts)) <= max_chars_per_token * num_tokens

    def looks_random(value: str) -> bool:
        if all(map(_NAME_PART.fullmatch, _NAME_SEPARATOR.split(value))):
            words = _WORD.findall(value.lower())
            if sum(map(len, words)) < _FEWEST_LETTERS or not has_low_token_efficiency(
                words
            ):
                return False
        return has_low_token_efficiency([value])

    def strip_known_or_random(key: re.Match) -> str:
        return (
            "" if _KNOWN_FORMATS.fullmatch(key[1]) or looks_random(key[1]) else key[0]
        )

    def find_random_strings(candidate: re.Match) -> list[re.Match]:
        """Return the candidate if it looks random without keys and numbers, else its random keys."""
        if looks_random(
            _NUMBER.sub("", _KEY_CANDIDATE.sub(strip_known_or_random, candidate[0]))
        ):
            return [candidate]
        keys = _KEY_CANDIDATE.finditer(candidate.string, *candidate.span())
        return [
            key
            for key in keys
            if not _KNOWN_FORMATS.fullmatch(key[1]) and looks_random(key[1])
        ]

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        spans = [[] for _ in range(chunk.num_rows)]
        for row, kind, match in _iter_matches(chunk["text"]):
            for secret in find_random_strings(match) if kind == RANDOM else [match]:
                spans[row].append(
                    {"kind": kind, "start": secret.start(), "end": secret.end()}
                )
        return [
            chunk["doc_id"],
            [list(_sort_and_filter_spans(row_spans)) for row_spans in spans],
        ]

    schema = "doc_id long, spans array<struct<kind string, start int, end int>>"
    return map_chunks(select_texts(docs), scan_chunk, schema, LARGE_CHUNK)


def _iter_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    """Yield (row index, kind, match) for each pattern in turn, using Arrow as a fast prefilter."""
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match.groups()[-1]) >= min_length:
                    yield row, kind, match


def _sort_and_filter_spans(spans: list[dict]) -> Iterator[dict]:
    """Yield spans sorted by start, dropping 'random' spans contained in another finding."""
    max_end = 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["kind"] != RANDOM or span["end"] > max_end:
            yield span
        max_end = max(max_end, span["end"])


def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


def document_secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's secrets by kind and list their spans, without exposing the values."""

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(parts, ",")

    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM)
    return scan_secrets(read_documents(spark, data_dir), path).select(
        "doc_id",
        *(count_kind(kind) for kind in _SECRET_PATTERNS if kind != RANDOM),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_kind(RANDOM),
    )

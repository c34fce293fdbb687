"""Detect credentials in text using pattern matching and structural validation.

Pattern detectors report anything that looks like a secret, without validation. In addition, base64 and hex
strings are decoded and reported only if they parse as a private key or a signed token, which rules out images,
certificates and checksums. These strings may be line-wrapped and encoded any number of times, as happens when
key files are embedded in configuration files. Each text is scanned in full and independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import to_python_strings, make_text_udf
from rollbook.llm.key_formats import (
    from_base64,
    private_key_format,
    signed_token_format,
)

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_VALUE = re.compile(r"[0-9a-f]{16,}")

_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{8,}+\.[\w-]++\.[\w-]++", re.ASCII)
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_PEM_NON_BASE64 = re.compile(r"\\[rn]|[^A-Za-z0-9+/=]")
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{64,}")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{44,}={0,2}")
# Line-wrapped encoded data, with literal or escaped line breaks and optional indentation.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_WRAPPED_BASE64 = re.compile(
    rf"(?<![\w+/-])(?:[\w+/-]{{44,}}+{_LINE_BREAK})++[\w+/-]*+={{0,2}}", re.ASCII
)
_WRAPPED_LINE = re.compile(rf"([\w+/=-]++)(?:{_LINE_BREAK})?", re.ASCII)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, format: string>>"
)
_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("format", pa.string()),
    ]
)

Finding = tuple[str, int, int, str | None]


def find_secrets(documents: DataFrame, *, whole_assignments: bool = False) -> DataFrame:
    """Add ``secrets``, listing each finding's kind, start and exclusive end in code points, and format if validated.

    Findings are sorted by start and then by ``SECRET_KINDS`` order; findings of different kinds may overlap.
    An assignment's span covers the assigned value, or with ``whole_assignments`` runs from the keyword (such as
    ``token``) to the end of the value. All rows are preserved, including duplicates. A null or empty text has
    no findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, whole_assignments), pa.list_(_FINDING_TYPE))

    return documents.withColumn(
        "secrets", make_text_udf(scan_batch, _FINDINGS_SCHEMA)("text")
    )


def redact_secrets(documents: DataFrame, mask: str = "<secret>") -> DataFrame:
    """Replace findings in ``text`` with ``mask``, merging overlaps. Nulls and texts without findings are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            _mask_findings(text, findings, mask) if findings else None
            for text, findings in zip(to_python_strings(texts), _scan_texts(texts))
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(make_text_udf(redact_batch, "string")("text"), "text")
    )


def _scan_texts(
    texts: pa.Array, whole_assignments: bool = False
) -> list[list[Finding]]:
    """Run each detector only on the texts that match its prefilter, using Arrow's linear-time regex engine."""
    prefilters = {
        partial(
            _find_assignments, whole=whole_assignments
        ): r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""",
        _find_access_keys: _ACCESS_KEY.pattern,
        _find_hex_values: _HEX_VALUE.pattern,
        _find_structured_secrets: r"-----BEGIN |[A-Za-z0-9+/_-]{43}",
    }
    findings_by_row = [[] for _ in range(len(texts))]
    for detector, prefilter in prefilters.items():
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
        for row, text in zip(rows.to_pylist(), to_python_strings(texts.take(rows))):
            findings_by_row[row].extend(detector(text))
    return [
        sorted(set(findings), key=lambda f: (f[1], SECRET_KINDS.index(f[0]), f[2]))
        for findings in findings_by_row
    ]


def _find_assignments(text: str, whole: bool) -> Iterator[Finding]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if whole else 1), None


def _find_access_keys(text: str) -> Iterator[Finding]:
    return (("access", *match.span(), None) for match in _ACCESS_KEY.finditer(text))


def _find_hex_values(text: str) -> Iterator[Finding]:
    return (("hex", *match.span(), None) for match in _HEX_VALUE.finditer(text))


def _find_structured_secrets(text: str) -> Iterator[Finding]:
    for match in _TOKEN.finditer(text):
        if algorithm := signed_token_format(match[0]):
            yield "signed_token", *match.span(), algorithm
    for match in _PEM_BLOCK.finditer(text):
        yield from _validate_candidate(
            match.span(), from_base64(_PEM_NON_BASE64.sub("", match[2]))
        )
    text_without_pem = _PEM_BLOCK.sub(lambda match: " " * len(match[0]), text)
    for block in _WRAPPED_BASE64.finditer(text_without_pem):
        yield from _find_wrapped_secrets(
            list(_WRAPPED_LINE.finditer(text_without_pem, *block.span()))
        )
    for match in _HEX_RUN.finditer(text_without_pem):
        yield from _validate_candidate(match.span(), _decode_hex(match[0]))
    for match in _BASE64_RUN.finditer(text_without_pem):
        yield from _validate_candidate(match.span(), from_base64(match[0]))


def _find_wrapped_secrets(lines: list[re.Match]) -> Iterator[Finding]:
    """Scan consecutive equal-width lines as one encoded value. A shorter next line may be its tail or unrelated text."""

    def validate_lines(block: list[re.Match]) -> list[Finding]:
        span = (block[0].start(), block[-1].end(1))
        encoded = "".join(line[1] for line in block)
        return _validate_candidate(span, _decode_hex(encoded)) or _validate_candidate(
            span, from_base64(encoded)
        )

    end = 0
    for width, full_lines in groupby(lines, lambda line: len(line[1])):
        full_lines = list(full_lines)
        end += len(full_lines)
        tail = [line for line in lines[end : end + 1] if len(line[1]) < width]
        tail_looks_encoded = tail and (
            tail[0][1].endswith("=")
            or not tail[0].string.startswith(" ", tail[0].end(1))
        )
        preferred, fallback = (
            (full_lines + tail, full_lines)
            if tail_looks_encoded
            else (full_lines, full_lines + tail)
        )
        yield from validate_lines(preferred) or (tail and validate_lines(fallback))


def _validate_candidate(span: tuple[int, int], decoded: bytes) -> list[Finding]:
    """Return the span as a finding if the decoded data is a private key or contains a nested secret.

    Decoding always shrinks the input, so the recursion terminates.
    """
    if key_format := private_key_format(decoded):
        return [("private_key", *span, key_format)]
    nested = (
        next(_find_structured_secrets(decoded.decode()), None)
        if decoded and decoded.isascii()
        else None
    )
    return [(nested[0], *span, nested[3])] if nested else []


def _decode_hex(encoded: str) -> bytes:
    return (
        bytes.fromhex(encoded)
        if len(encoded) % 2 == 0 and _HEX_RUN.fullmatch(encoded)
        else b""
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

"""All keys, tokens and passwords in this module are synthetic test data, not usable credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from rollbook.llm.key_formats import (
    OPENSSH_MAGIC,
    private_key_format,
    signed_token_format,
)
from rollbook.llm.queries import document_secrets
from rollbook.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import read_table_rows, to_tuples


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values):
    return encode_der(
        0x30,
        *[
            encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))
            for value in values
        ],
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def token(header, signature_length, claims={"sub": "nobody"}):
    parts = [
        json.dumps(header).encode(),
        json.dumps(claims).encode(),
        b"\xfa" * signature_length,
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, line_break="\n"):
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


P, Q = 2**521 - 1, 2**607 - 1
PRIVATE_KEYS = {
    "rsa": integers(0, P * Q, 65537, 5, P, Q, 1, 1, 1),
    "dsa": integers(0, 6 * P + 1, P, 2, 3, 4),
    "ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, b"\xe1" * 32),
        encode_der(0xA0, encode_der(6, b"\x2a\x86")),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
        encode_der(4, encode_der(4, b"\xe2" * 32)),
    ),
    "pkcs8-encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, b"\xe3" * 64),
    ),
    "openssh": OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(b"p", b"\xe4" * 64),
}
PUBLIC_KEY = encode_der(
    0x30, encode_der(0x30, encode_der(6, b"\x2b\x65\x70")), encode_der(3, b"\xe5" * 33)
)
TOKEN = token({"alg": "HS256"}, 32)


def by_patterns(text, whole_assignments=False):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(0 if whole_assignments else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (PATTERN_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def scan_texts(spark, texts):
    rows = sorted(
        to_tuples(find_secrets(documents(spark, texts)).select("doc_id", "secrets"))
    )
    return [[tuple(secret.values()) for secret in secrets] for _, secrets in rows]


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_private_key_format_requires_consistent_lengths(name):
    key = PRIVATE_KEYS[name]
    assert private_key_format(key) == name
    assert {private_key_format(key[:length]) for length in range(len(key))} == {None}
    assert private_key_format(key + b"\0") is None


def test_rejects_invalid_keys_and_tokens():
    rng = random.Random(1)
    random_der = [
        encode_der(0x30, rng.randbytes(rng.randrange(60))) for _ in range(20_000)
    ]
    assert not any(
        map(
            private_key_format,
            [*random_der, PUBLIC_KEY, integers(0, P * Q + 2, 3, 5, P, Q, 1, 1, 1)],
        )
    )
    invalid_tokens = [
        token({"alg": "HS256"}, 31),
        token({"alg": "none"}, 0),
        token({"alg": []}, 32),
        token(["alg"], 32),
    ]
    assert not any(
        map(
            signed_token_format,
            [*invalid_tokens, token({"alg": "HS256"}, 32, "text"), "a.b", "e.e.e"],
        )
    )
    assert signed_token_format(token({"alg": "RS256"}, 256)) == "RS256"


def test_detects_keys_and_tokens_in_every_encoding(spark):
    secrets = {
        encode_pem("RSA PRIVATE KEY", PRIVATE_KEYS["rsa"]): ("private_key", "rsa"),
        encode_pem("CERTIFICATE", PRIVATE_KEYS["openssh"], "\\n"): (
            "private_key",
            "openssh",
        ),
        b64(PRIVATE_KEYS["pkcs8"]): ("private_key", "pkcs8"),
        PRIVATE_KEYS["ec"].hex().upper(): ("private_key", "ec"),
        b64(encode_pem("PRIVATE KEY", PRIVATE_KEYS["dsa"]).encode()): (
            "private_key",
            "dsa",
        ),
        TOKEN: ("signed_token", "HS256"),
        b64(TOKEN.encode().hex().encode()): ("signed_token", "HS256"),
    }
    assert scan_texts(spark, [f"🙂 é {secret} end" for secret in secrets]) == [
        [(kind, 4, 4 + len(secret), name)] for secret, (kind, name) in secrets.items()
    ]
    image = b64(b"\x89PNG" + random.Random(2).randbytes(3000))
    non_secrets = [
        image,
        encode_pem("PUBLIC KEY", PUBLIC_KEY),
        encode_pem("PRIVATE KEY", b"your key here"),
        TOKEN[:-4],
    ]
    assert scan_texts(spark, non_secrets) == [[]] * 4


def test_pattern_scan_matches_regex_reference(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWd",
        "API_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "🙂",
        "\n",
    ]
    fragments += [
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "deadbeef",
        "x.y/z",
        "token=",
        "secret = '",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "f" * 10**6, "token" + " " * 10**6]
    results = scan_texts(spark, texts)
    assert [[secret[:3] for secret in doc_secrets] for doc_secrets in results] == list(
        map(by_patterns, texts)
    )
    assert {secret[0] for doc_secrets in results for secret in doc_secrets} == set(
        PATTERN_KINDS
    )


def test_sample_report_matches_regex_reference(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in document_secrets(spark, sample_dir).collect()
    }
    for document in read_table_rows(sample_dir, "documents"):
        row, expected = rows_by_id[document["doc_id"]], by_patterns(
            document["text"], whole_assignments=True
        )
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in PATTERN_KINDS
        )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("🙂 db_PassWord' : 'made.up/word' end", (1, 0, 0), "assign:5:30", ""),
        (f"token={'ab' * 8}", (1, 0, 1), "assign:0:22,hex:6:22", ""),
        (f"apikey: AKIA{'0' * 16}", (1, 1, 1), "assign:0:28,access:8:28,hex:12:28", ""),
        (f"{'f' * 15}api_key={'z' * 12}", (1, 0, 1), "hex:0:16,assign:15:35", ""),
        (f"secret=token={'z' * 12}", (1, 0, 0), "assign:0:25", ""),
        (
            f"token={TOKEN}",
            (1, 0, 0),
            f"assign:0:{6 + len(TOKEN)}",
            f",signed_token:6:{6 + len(TOKEN)}",
        ),
        (f"password={'z' * 11} AKIA{'Z' * 13} {'f' * 15}", (0, 0, 0), "", ""),
        ("", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(
        to_tuples(document_secrets(spark, str(tmp_path)).drop("n_confirmed"))
    ) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + confirmed_spans,
        )
        for doc_id, (_, counts, base_spans, confirmed_spans) in enumerate(cases)
    ]


def test_detects_keys_with_nested_encoding_and_line_wrapping(spark):
    def wrap_lines(text, width, line_break):
        return line_break.join(
            text[start : start + width] for start in range(0, len(text), width)
        )

    key = PRIVATE_KEYS["rsa"]
    encodings = [encode_pem("RSA PRIVATE KEY", key)]
    for _ in range(6):
        encodings.append(b64(encodings[-1].encode()))
    encodings += [
        wrap_lines(encodings[1], 76, line_break)
        for line_break in ("\n", "\r\n", "\n    ", "\\n")
    ]
    encodings.append(wrap_lines(b64(encodings[-4].encode()), 76, "\n"))
    encodings += [wrap_lines(b64(key), 64, "\n"), wrap_lines(key.hex(), 60, "\n")]
    encodings.append(wrap_lines(b64(encodings[0].ljust(57 * 12).encode()), 76, "\n"))
    results = scan_texts(
        spark, [f"{'X' * 50}\n{encoding}\nand so on" for encoding in encodings]
    )
    spans = [
        {secret[1:3] for secret in doc_secrets if secret[0] == "private_key"}
        for doc_secrets in results
    ]
    assert spans == [{(51, 51 + len(encoding))} for encoding in encodings]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [
        f"token={'ab' * 20} and {TOKEN}.",
        "nothing here",
        None,
        "",
        f"{'0' * 16} 🙂",
    ]
    df = with_extra_columns(documents(spark, texts * 2, [None] * 10), "secrets spans")
    redacted_df = redact_secrets(df)
    expected = ["token=<secret> and <secret>.", "nothing here", None, "", "<secret> 🙂"]
    assert sorted(to_tuples(redacted_df), key=repr) == sorted(
        [(None, t, "extra", "extra") for t in expected * 2], key=repr
    )
    assert [row.secrets for row in find_secrets(redacted_df).collect()] == [[]] * 10


def test_empty_input(spark):
    assert (
        scan_texts(spark, []) == [] and redact_secrets(documents(spark, [])).isEmpty()
    )

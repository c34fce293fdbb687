"""Structural detection of private keys and signed tokens. Each detector returns the format name, or None."""

import base64
import json

# ASN.1 tags.
INTEGER = 0x02
OCTETS = 0x04
OID = 0x06
SEQUENCE = 0x30
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
PASSWORD_CIPHER_ARCS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes for each JSON Web Signature algorithm.
SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}

DerElement = tuple[int, bytes]


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def private_key_format(data: bytes) -> str | None:
    """Return the format of a private key, or None for public keys, certificates and truncated or padded data."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def signed_token_format(token: str) -> str | None:
    """Return a JWT's algorithm if its header and claims are JSON objects and its signature size is valid, else None."""
    try:
        header, claims, signature = map(from_base64, token.split("."))
        header, claims = json.loads(header), json.loads(claims)
    except (ValueError, RecursionError):
        return None
    algorithm = (
        str(header.get("alg"))
        if isinstance(header, dict) and isinstance(claims, dict)
        else None
    )
    return algorithm if len(signature) in SIGNATURE_SIZES.get(algorithm, ()) else None


def _detect_der_format(data: bytes) -> str | None:
    [(tag, body)] = _parse_der_elements(data)
    if tag != SEQUENCE:
        return None
    tags, values = zip(*_parse_der_elements(body))
    if tags[:2] == (SEQUENCE, OCTETS) and _get_algorithm_oid(values[0]).startswith(
        PASSWORD_CIPHER_ARCS
    ):
        return "pkcs8-encrypted"
    if tags[0] != INTEGER or values[0] not in (b"\0", b"\1"):
        return None
    if (
        tags[1:3] == (SEQUENCE, OCTETS)
        and _get_algorithm_oid(values[1])
        and len(_parse_der_elements(values[2])) == 1
    ):
        return "pkcs8"
    if tags[1:2] == (OCTETS,) and values[0] == b"\1" and 20 <= len(values[1]) <= 72:
        return "ec"
    if tags == (INTEGER,) * 9:
        _, modulus, _, _, first_prime, second_prime, *_ = map(int.from_bytes, values)
        return "rsa" if modulus == first_prime * second_prime > 1 else None
    if tags == (INTEGER,) * 6:
        _, prime, order, *_ = map(int.from_bytes, values)
        return "dsa" if order > 1 and prime % order == 1 else None
    return None


def _parse_der_elements(data: bytes) -> list[DerElement]:
    """Parse consecutive DER elements into ``(tag, value)`` pairs. The elements must consume the entire input."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        if offset + length > len(data):
            raise ValueError("an element is longer than what holds it")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _get_algorithm_oid(algorithm_identifier: bytes) -> bytes:
    (tag, value), *_ = _parse_der_elements(algorithm_identifier)
    return value if tag == OID else b""


def _detect_openssh_format(data: bytes) -> str | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a string is longer than the key")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, each public key, private section.
    key_count_offset = skip_strings(len(OPENSSH_MAGIC), 3)
    key_count = int.from_bytes(data[key_count_offset : key_count_offset + 4])
    return (
        "openssh"
        if key_count and skip_strings(key_count_offset + 4, key_count + 1) == len(data)
        else None
    )

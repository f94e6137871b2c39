"""Detect private keys and signed tokens by validating their structure.

Random bytes, images, certificates and public keys are also encoded as base64 or hex. Parsing rules out these false
positives, since every nested length in the supported formats must add up exactly.
"""

from __future__ import annotations

import base64
import json
from contextlib import suppress

# ASN.1 type tags used in key encodings.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP algorithm IDs for RSA, Elgamal, DSA and the elliptic-curve algorithms.
_OPENPGP_ALGORITHMS = frozenset([1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28])
_OPENPGP_SECRET_KEY = 5
# Valid JWT signature lengths in bytes, by algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Raise ``ValueError`` for invalid input."""
    text = text.rstrip("=")
    return base64.b64decode(text + "=" * (-len(text) % 4), altchars="-_", validate=True)


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key encoded in ``data``, or None if it is not a recognised key."""
    for detector in (_detect_der_key, _detect_openssh_key, _detect_openpgp_key):
        with suppress(ValueError):
            if kind := detector(data):
                return kind
    return None


def is_signed_jwt(token: str) -> bool:
    """Return whether the token is a three-part JWT whose signature length matches the algorithm in its header."""
    try:
        header, _, signature = map(from_base64, token.split("."))
        return len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


class _ByteReader:
    """Sequential byte reader that raises ``ValueError`` on reads past the end of the buffer."""

    def __init__(self, data: bytes) -> None:
        self._data, self._position = data, 0

    def __bool__(self) -> bool:
        return self._position < len(self._data)

    def take(self, size: int) -> bytes:
        start, self._position = self._position, self._position + size
        if self._position > len(self._data):
            raise ValueError("a length reaches beyond its container")
        return self._data[start : self._position]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def sized(self) -> bytes:
        """Read a byte string with a four-byte length prefix."""
        return self.take(self.number(4))


def _parse_der_fields(data: bytes) -> tuple[list[int], list[bytes]]:
    """Return the tags and contents of consecutive DER fields, which must consume all of ``data``."""
    reader, tags, contents = _ByteReader(data), [], []
    while reader:
        tag, length = reader.take(2)
        tags.append(tag)
        contents.append(
            reader.take(reader.number(length - 0x80) if length > 0x80 else length)
        )
    return tags, contents


def _detect_der_key(data: bytes) -> str | None:
    if not data or data[0] != _SEQUENCE:
        return None
    _, (body,) = _parse_der_fields(data)
    tags, contents = _parse_der_fields(body)
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_private_key"
            if _parse_algorithm_oid(contents[0]).startswith(_PBE_OID_PREFIXES)
            else None
        )
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_private_key"
    if tags == [_INTEGER] * 6:
        return "dsa_private_key"
    if tags[1:2] == [_OCTETS] and contents[0] == b"\1" and 20 <= len(contents[1]) <= 72:
        return "ec_private_key"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(contents[1])
        and len(_parse_der_fields(contents[2])[0]) == 1
    ):
        return "pkcs8_private_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, contents = _parse_der_fields(identifier)
    return contents[0] if tags[:1] == [_OBJECT_ID] else b""


def _detect_openssh_key(data: bytes) -> str | None:
    reader = _ByteReader(data)
    if reader.take(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        return None
    cipher = reader.sized()
    _kdf_name = reader.sized()
    _kdf_options = reader.sized()
    key_types = [_ByteReader(reader.sized()).sized() for _ in range(reader.number(4))]
    private = _ByteReader(reader.sized())
    # An unencrypted private section starts with two identical check integers, followed by the key type.
    if cipher == b"none" and (
        private.take(4) != private.take(4) or [private.sized()] != key_types[:1]
    ):
        return None
    return "openssh_private_key" if key_types else None


def _detect_openpgp_key(data: bytes) -> str | None:
    reader = _ByteReader(data)
    tag, body = _read_openpgp_packet(reader)
    if (
        tag != _OPENPGP_SECRET_KEY
        or len(body) < 38
        or body[0] not in (4, 5, 6)
        or body[5] not in _OPENPGP_ALGORITHMS
    ):
        return None
    while reader:
        _read_openpgp_packet(reader)
    return "openpgp_private_key"


def _read_openpgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    """Read a packet in either RFC 9580 header format and return its tag and body."""
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("not a packet header")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length == 255:
        length = reader.number(4)
    elif length >= 192:
        length = (length - 192 << 8) + reader.number(1) + 192
    return header & 0x3F, reader.take(length)

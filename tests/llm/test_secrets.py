"""Tests secret detection on handwritten examples and keys built field by field. All keys and credentials are fake."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.corpus import read_table
from adtally.llm.secrets.scan import (
    find_secrets,
    mask_secrets,
    secret_report,
    find_secret_spans,
)
from adtally.llm.secrets.structures import detect_private_key_kind
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    add_dirty_data,
)

RANDOM_BYTES = random.Random(0).randbytes(600)
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP" * 2


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def sized(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY"):
    return "\n".join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(encode_base64(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, signature):
    parts = [json.dumps(header).encode(), b'{"sub":"nobody"}', signature]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519 = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, RANDOM_BYTES[n : n + 64]) for n in range(8)),
    ),
    "dsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, RANDOM_BYTES[n : n + 64]) for n in range(5)),
    ),
    "ec_private_key": encode_der(
        0x30, encode_der(2, b"\1"), encode_der(4, RANDOM_BYTES[:32])
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + sized(b"none", b"none", b"")
    + (1).to_bytes(4)
    + sized(
        sized(b"ssh-ed25519", RANDOM_BYTES[:32]),
        b"samesame" + sized(b"ssh-ed25519", RANDOM_BYTES[:96]),
    ),
    "openpgp_private_key": b"\x94\x46\x04"
    + bytes(4)
    + b"\x16"
    + RANDOM_BYTES[:64]
    + b"\xcd\x06nobody",
}


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secret_spans(text)
        if kind not in ("assign", "hex")
    ]


@pytest.mark.parametrize(
    "text, spans",
    [
        ("é\U0001f600 \"API_Key\" : 'abcd.123'", [("assign", 16, 24)]),
        ("password=1234567 token\t=12345678 ſecret=12345678", []),
        ("secret=token=x, token=a password=12345678", [("assign", 33, 41)]),
        (
            f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]} x{FAKE_AWS_ACCESS_KEY}AKIA",
            [("access", 0, 16), ("access", 34, 54)],
        ),
        (f"{'a' * 31} {'A' * 32} x{'0f' * 16}", [("hex", 66, 98)]),
        (f"token={'0f' * 16}", [("assign", 6, 38), ("hex", 6, 38)]),
        (f"apikey:{FAKE_AWS_ACCESS_KEY}", [("assign", 7, 23), ("access", 7, 23)]),
    ],
)
def test_pattern_spans(text, spans):
    assert find_secret_spans(text) == spans


@pytest.mark.parametrize("kind, key", KEYS.items(), ids=list(KEYS))
def test_keys_are_detected_in_every_encoding_unless_truncated(kind, key):
    pem = encode_pem(key)
    for encoded in (
        pem,
        pem.replace("\n", "\\n"),
        encode_base64(key),
        key.hex(),
        key.hex().upper(),
        encode_base64(pem.encode()),
    ):
        assert find_confirmed_secrets(f'é "{encoded}". More') == [(kind, encoded)]
    assert not find_confirmed_secrets(
        encode_base64(key[:-3])
    ) and not find_confirmed_secrets(encode_pem(key[:-3]))


def test_jwt_requires_known_algorithm_and_matching_signature_length():
    token = make_jwt({"alg": "HS256", "typ": "JWT"}, RANDOM_BYTES[:32])
    assert find_confirmed_secrets(f"Bearer {token}.") == [("signed_token", token)]
    for header, size in [
        ({"alg": "HS256"}, 40),
        ({"alg": "none"}, 32),
        ({"alg": []}, 32),
        ({"other": 1}, 32),
    ]:
        assert not find_confirmed_secrets(make_jwt(header, RANDOM_BYTES[:size]))


def test_public_keys_and_random_bytes_are_not_reported():
    public_key = encode_der(0x30, ED25519, encode_der(3, b"\0", RANDOM_BYTES[:32]))
    assert not find_confirmed_secrets(
        " ".join(
            [
                encode_pem(public_key, "PUBLIC KEY"),
                encode_pem(RANDOM_BYTES),
                encode_base64(RANDOM_BYTES),
                RANDOM_BYTES.hex(),
            ]
        )
    )
    rng = random.Random(1)
    assert not any(
        detect_private_key_kind(rng.randbytes(rng.randint(30, 300)))
        for _ in range(20_000)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=4))
def test_parsers_do_not_raise_on_corrupt_keys(key, offset, replacement):
    assert detect_private_key_kind(key[:offset] + replacement + key[offset + 1 :]) in (
        None,
        *KEYS,
    )


def test_detection_and_masking_handle_edge_cases(spark):
    long_text = f"{prose(1, 100_000)} {'-----BEGIN A-----' * 5000} {'Z' * 200_000} token={FAKE_AWS_ACCESS_KEY}!"
    docs = add_dirty_data(documents(spark, [*EDGE_CASE_TEXTS[:-1], long_text]))
    actual = find_secrets(docs).orderBy("doc_id").collect()
    assert [len(row.secrets) for row in actual] == [0] * (
        2 * len(EDGE_CASE_TEXTS) - 1
    ) + [2, 2]
    masked = [row.text for row in mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked[1::2] == [
        *EDGE_CASE_TEXTS[:-1],
        long_text.replace(FAKE_AWS_ACCESS_KEY, "[SECRET]"),
    ]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_report_spans_full_assignments_but_masking_replaces_only_values(
    spark, tmp_path
):
    docs = documents(
        spark,
        [f"\U0001f600 Token = '{'0f' * 16}' secret=short apikey:{FAKE_AWS_ACCESS_KEY}"],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:43,hex:11:43,assign:58:81,access:65:81"
    (row,) = secret_report(spark, str(tmp_path)).collect()
    assert row[1:] == (
        2,
        1,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert (
        mask_secrets(docs).first().text
        == "\U0001f600 Token = '[SECRET]' secret=short apikey:[SECRET]"
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    report = collect_by_id(secret_report(spark, sample_dir))
    assert sum(row.n_assign for row in report.values())
    for doc in read_table(spark, sample_dir, "documents").collect():
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, doc.text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        )
        assert report.pop(doc.doc_id)[1:] == (
            *map(len, spans_by_kind),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

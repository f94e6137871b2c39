"""Pseudonyms are valid, linked and reversible. All personal data here is made up for the test."""

import re
from datetime import date
from ipaddress import IPv6Address

import pytest

from adtally.llm.corpus import read_table
from adtally.llm.pii.feistel import FeistelPermutation
from adtally.llm.pii.formats import iban_remainder, luhn_sum
from adtally.llm.pii.pseudonyms import (
    KEY_ENV_VAR,
    pseudonymise,
    pseudonymise_text,
    pseudonymised_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    add_dirty_data,
)

KEY = b"a key for tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3400 000000 00009": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "+1 (017) 555-0113": "phone",
    "212-555-0100": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Müller_7@mail7.example.com": "email",
}


def get_pseudonym(text, key=KEY):
    return pseudonymise_text(text, key)[0]


def shape(text):
    return [(c.isdigit(), c.isupper(), c.isascii()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_feistel_network_permutes_its_range(size):
    cipher = FeistelPermutation(KEY, size, "test")
    values = list(range(size))
    assert sorted(map(cipher.encrypt, values)) == values
    assert [cipher.decrypt(cipher.encrypt(value)) for value in values] == values
    assert all(
        cipher.rotate(value, 1) != value == cipher.rotate(cipher.rotate(value, 1), -1)
        for value in values
    )


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonym_is_valid_format_preserving_and_reversible(value, kind):
    text = f"first line\n(see {value}), or {value}."
    replaced, kinds = pseudonymise_text(text, KEY)
    assert (
        kinds == [kind, kind]
        and value not in replaced
        and shape(replaced) == shape(text)
    )
    assert replaced == text.replace(value, get_pseudonym(value)) and get_pseudonym(
        value, b"another"
    ) != get_pseudonym(value)
    assert pseudonymise_text(replaced, KEY, reverse=True) == (text, kinds)


def test_pseudonyms_have_valid_check_digits():
    assert (
        luhn_sum(get_pseudonym("4111111111111111")) == 0 != luhn_sum("4111111111111112")
    )
    assert iban_remainder(get_pseudonym("GB82WEST12345698765432")) == 1


def test_pseudonym_is_consistent_across_formats():
    assert get_pseudonym("4111 1111 1111 1111").replace(" ", "") == get_pseudonym(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", get_pseudonym("+1 (212) 555-0100")) == "1" + get_pseudonym(
        "212.555.0100"
    ).replace(".", "")
    assert get_pseudonym("JO.7@EXAMPLE.COM").lower() == get_pseudonym(
        "jo.7@example.com"
    )
    day = date.fromisoformat(get_pseudonym("1999-12-31"))
    assert (
        get_pseudonym("31.12.1999, 31/12/1999, December 31, 1999")
        == f"{day:%d.%m.%Y, %d/%m/%Y, %B %-d, %Y}"
    )


@pytest.mark.parametrize(
    "text",
    [
        "3. März 1980",
        "3 mars 1980",
        "3 de marzo de 1980",
        "3 March 1980",
        "March 3, 1980",
    ],
)
def test_date_pseudonym_is_consistent_across_languages(text):
    expected_date = date.fromisoformat(get_pseudonym("1980-03-03"))
    replaced = get_pseudonym(text)
    assert re.findall(r"\d+", replaced) == [
        str(expected_date.day),
        str(expected_date.year),
    ]
    assert pseudonymise_text(replaced, KEY, reverse=True) == (text, ["date"])


@pytest.mark.parametrize(
    "text", ["2001:db8::8a2e:370:7334", "2001:DB8:0:1:A:B0:C00:D000", "fe80::1"]
)
def test_ipv6_pseudonym_is_consistent_across_compressed_and_expanded_forms(text):
    replaced = get_pseudonym(text)
    assert replaced != text and list(map(len, replaced.split(":"))) == list(
        map(len, text.split(":"))
    )
    assert get_pseudonym(IPv6Address(text).exploded) == IPv6Address(replaced).exploded
    assert pseudonymise_text(f"[{replaced}]:80", KEY, reverse=True) == (
        f"[{text}]:80",
        ["ip"],
    )


def test_adjacent_values_are_pseudonymised_independently():
    for first in (
        "+1 (017) 555-0113",
        "4111111111111111",
        "192.0.2.17",
        "a.1@example.com",
    ):
        for second in PII_SAMPLES:
            assert (
                get_pseudonym(f"{first} {second}")
                == f"{get_pseudonym(first)} {get_pseudonym(second)}"
            )


@pytest.mark.parametrize(
    "before, value, after",
    [
        ("order 5821 ", "4111 1111 1111 1111", " 123"),
        ("", "BE68 5390 0754 7034", " BIC MADEUPBB"),
        ("AB12 ", "BE68 5390 0754 7034", " RENT 2024"),
    ],
)
def test_detects_valid_value_overlapping_invalid_match(before, value, after):
    assert (
        get_pseudonym(before + value + after)
        == before + get_pseudonym(value) + after
        != before + value + after
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 and DE00 3704 0044 0532 0130 00",
        "Sales in 2015 2016 2017 2018 2019 2020",
        "Oct/2024:12:30:45, face::add and 2001::1::2",
        "666-12-3456, 256.1.1.1, 1.2.3.4.5 and 2023-02-29",
        "Licensed under CC BY-NC 4.0, version 3. Write to @someone, or pin left-pad@1.3.0",
        "ab4111111111111111cd, 0.4111111111111111 and 1709510400000",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonymise_text(text, KEY) == (text, [])


def test_preserves_all_rows_and_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(1, 100_000)} 4111111111111111",
        "7" * 100_000 + "@",
        "born 1 May 1980",
    ]
    docs = add_dirty_data(documents(spark, texts))
    result = pseudonymise(docs, KEY)
    assert result.dtypes == docs.dtypes
    for before, after in zip(
        docs.orderBy("doc_id").collect(),
        result.orderBy("doc_id").collect(),
        strict=True,
    ):
        text = before.text and get_pseudonym(before.text)
        assert after.asDict() == before.asDict() | {
            "text": text,
            "n_chars": len(text) if text else before.n_chars,
        }
    assert pseudonymise(documents(spark, []), KEY).isEmpty()


def test_pseudonymisation_round_trip_on_sample_data(spark, sample_dir, monkeypatch):
    monkeypatch.setenv(KEY_ENV_VAR, KEY.decode())
    result = pseudonymised_documents(spark, sample_dir)
    originals = collect_by_id(read_table(spark, sample_dir, "documents"))
    for doc_id, row in collect_by_id(result).items():
        text = originals[doc_id].text
        pii_values = re.findall(r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", text)
        pii_values += [
            number
            for number in re.findall(r"\b[2-9]\d{15}\b", text)
            if not luhn_sum(number)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == text
    assert (
        collect_by_id(
            pseudonymise(result, KEY, reverse=True).drop("kinds", "n_replaced")
        )
        == originals
    )

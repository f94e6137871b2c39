"""PII formats: detection patterns, validation and format-preserving pseudonymisation for each type.

A ``rewrite`` function returns None for a match that fails validation. Separators and case are excluded from the
permutation, so differently formatted copies of a value get the same pseudonym and each keeps its formatting.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from ipaddress import IPv6Address
from math import prod
from typing import NamedTuple

# Takes a value, its domain size and a tweak that identifies the domain, and returns another value in that domain.
Permute = Callable[[int, int, str], int]

_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()
_YEAR = "(?:19|20)[0-9]{2}"
# Four years in a row, as in a table header, pass the Luhn check one time in ten.
_FOUR_YEARS = re.compile(rf"{_YEAR}(?:[ -]{_YEAR}){{3}}")
# Month names by language.
_ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
_GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEXTETS_BY_WIDTH = [range(16**width // 16, 16**width) for width in range(5)]
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _pseudonymise_card(text: str, permute: Permute) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the check digit."""
    digits = _extract_digits(text)
    if luhn_sum(digits) or _FOUR_YEARS.fullmatch(text):
        return None
    body = digits[0] + _permute_digits(digits[1:-1], permute, f"card {digits[0]}")
    return _replace_alphanumerics(text, f"{body}{-luhn_sum(body + '0') % 10}")


def _pseudonymise_iban(text: str, permute: Permute) -> str | None:
    iban = text.replace(" ", "")
    country = iban[:2]
    valid_countries = _IBAN_COUNTRIES.get(len(iban), "").split()
    if (
        country not in valid_countries
        or iban_remainder(iban) != 1
        or iban[2:4] in ("00", "01", "99")
    ):
        return None
    bban = _permute_characters(iban[4:], permute, f"iban {country}")
    return _replace_alphanumerics(
        text, f"{country}{98 - iban_remainder(f'{country}00{bban}'):02d}{bban}"
    )


def _pseudonymise_ssn(text: str, permute: Permute) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *_permute_mixed_radix(parts, _SSN_PARTS, permute, "ssn")
    )


def _pseudonymise_phone(text: str, permute: Permute) -> str | None:
    """Pseudonymise a phone number.

    The start of the country code is preserved, so a North American number gets the same pseudonym with or without it.
    """
    digits = _extract_digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = 0 if not text.startswith("+") else 1 if digits[0] in "17" else 2
    return _replace_alphanumerics(
        text,
        digits[:prefix_length]
        + _permute_digits(digits[prefix_length:], permute, "phone"),
    )


def _pseudonymise_ip_address(text: str, permute: Permute) -> str | None:
    octets = [int(part) for part in text.split(".")]
    ranges = [_OCTETS_BY_WIDTH[len(part)] for part in text.split(".")]
    if any(octet not in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(
        map(
            str,
            _permute_mixed_radix(
                octets, ranges, permute, f"ip {re.sub('[0-9]', '0', text)}"
            ),
        )
    )


def _pseudonymise_ipv6_address(text: str, permute: Permute) -> str | None:
    """Permute all hextets but the first, preserving their widths so the pseudonym compresses like the original."""
    try:
        prefix, *hextets = IPv6Address(text).exploded.split(":")
    except ValueError:
        return None
    widths = [len(hextet.lstrip("0")) for hextet in hextets]
    if not any(widths):
        return None
    ranges = [_HEXTETS_BY_WIDTH[width] for width in widths]
    permuted = _permute_mixed_radix(
        [int(hextet, 16) for hextet in hextets],
        ranges,
        permute,
        f"ip {prefix} {widths}",
    )
    replacements = (f"{hextet:x}" for hextet in [int(prefix, 16), *permuted] if hextet)
    pseudonym = re.sub("[^0:][^:]*", lambda _: next(replacements), text)
    return pseudonym.upper() if text.isupper() else pseudonym


def _pseudonymise_email(text: str, permute: Permute) -> str | None:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part, domain = text.split("@")
    lowercased = local_part.encode().lower().decode()
    if not any(character.isalnum() for character in lowercased):
        return None
    permuted = _permute_characters(lowercased, permute, f"email {domain.lower()}")
    recased = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(local_part, permuted)
    )
    return f"{''.join(recased)}@{domain}"


def _make_date_pseudonymiser(
    order: str, months: Sequence[str] = ()
) -> Callable[[str, Permute], str | None]:
    """Build a pseudonymiser for dates from 1900 to 2099 with a field order such as ``dmy``.

    Months are numeric unless ``months`` provides their names.
    """
    field_pattern = re.compile("|".join(["[0-9]+", *months]))

    def pseudonymise_date(text: str, permute: Permute) -> str | None:
        parts = dict(zip(order, field_pattern.findall(text)))
        try:
            day = date(
                int(parts["y"]),
                months.index(parts["m"]) + 1 if months else int(parts["m"]),
                int(parts["d"]),
            )
        except ValueError:
            return None
        day = date.fromordinal(
            _FIRST_DAY
            + permute(day.toordinal() - _FIRST_DAY, _END_DAY - _FIRST_DAY, "date")
        )
        replacements = {
            "y": f"{day.year}",
            "m": f"{day.month:02d}",
            "d": f"{day.day:02d}",
        }
        if months:
            replacements |= {"m": months[day.month - 1], "d": f"{day.day}"}
        fields = iter(order)
        return field_pattern.sub(lambda _: replacements[next(fields)], text)

    return pseudonymise_date


def _pseudonymise_slash_date(text: str, permute: Permute) -> str | None:
    """Pseudonymise a date as month-first, falling back to day-first. Only month-first dates are always reversible."""
    return _make_date_pseudonymiser("mdy")(text, permute) or _make_date_pseudonymiser(
        "dmy"
    )(text, permute)


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    rewrite: Callable[[str, Permute], str | None]


def _with_token_boundaries(pattern: str) -> str:
    """Wrap a pattern so it cannot match inside a longer word, number or dotted number."""
    return rf"(?<![0-9A-Za-z_])(?<![0-9]\.)(?:{pattern})(?![0-9A-Za-z_]|\.[0-9])"


def _make_month_name_format(template: str, months: Sequence[str]) -> PiiFormat:
    """Build a format for dates with month names from a regex template with ``{d}``, ``{m}`` and ``{y}`` fields."""
    order = "".join(re.findall(r"\{(.)\}", template))
    pattern = template.format(d="[0-9]{1,2}", m=f"(?:{'|'.join(months)})", y=_YEAR)
    return PiiFormat(
        "date", _with_token_boundaries(pattern), _make_date_pseudonymiser(order, months)
    )


# If several formats match at the same position, the first one that passes validation is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,256}+@(?:[\w-]+\.)+[^\W\d_]{2,}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(
            r"[2-9][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ssn", _with_token_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymise_ssn
    ),
    PiiFormat(
        "ip",
        _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "ip",
        _with_token_boundaries(
            r"(?i:(?:[23][0-9a-f]{3}|fe80)(?:::?[0-9a-f]{1,4}){1,7})"
        ),
        _pseudonymise_ipv6_address,
    ),
    PiiFormat(
        "date",
        rf"(?<![0-9A-Za-z]){_YEAR}[-/][0-9]{{2}}[-/][0-9]{{2}}(?![0-9])",
        _make_date_pseudonymiser("ymd"),
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(rf"[0-9]{{1,2}}\.[0-9]{{1,2}}\.{_YEAR}"),
        _make_date_pseudonymiser("dmy"),
    ),
    _make_month_name_format("{d} {m} {y}", _ENGLISH_MONTHS),
    _make_month_name_format("{m} {d},? {y}", _ENGLISH_MONTHS),
    _make_month_name_format(r"{d}\. {m} {y}", _GERMAN_MONTHS),
    _make_month_name_format("{d} {m} {y}", _FRENCH_MONTHS),
    _make_month_name_format("{d} de {m} de {y}", _SPANISH_MONTHS),
    PiiFormat(
        "date",
        _with_token_boundaries(rf"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}"),
        _pseudonymise_slash_date,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(r"\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"),
        _pseudonymise_phone,
    ),
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_alphanumerics(text: str, characters: str) -> str:
    """Replace the letters and digits in ``text`` with ``characters``, in order."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character for character in text
    )


def _permute_digits(digits: str, permute: Permute, tweak: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))


def _permute_characters(text: str, permute: Permute, tweak: str) -> str:
    alphabets = [_get_alphabet(character) for character in text]
    shape = "".join(alphabet[0] for alphabet in alphabets)
    return "".join(_permute_mixed_radix(text, alphabets, permute, f"{tweak} {shape}"))


def _permute_mixed_radix(
    values: Sequence, domains: Sequence[Sequence], permute: Permute, tweak: str
) -> list:
    """Encode one value per domain as a mixed-radix integer, permute it and decode the result."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, prod(map(len, domains)), tweak)
    result = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        result.append(domain[index])
    return result[::-1]


@cache
def _get_alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and block of 128 code points.

    A non-alphanumeric character is its own alphabet, so it never changes.
    """
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    category = unicodedata.category(character)
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )

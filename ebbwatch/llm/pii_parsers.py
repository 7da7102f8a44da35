"""Parsers that expand an anchor into a candidate PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the end offset of its
previous match. It returns a match, which may be invalid, or ``None`` if the text around the anchor
does not have the expected format.
"""

from __future__ import annotations

import ipaddress
import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
LETTERS = frozenset(string.ascii_letters)
UPPERCASE = frozenset(string.ascii_uppercase)
ALPHANUMERIC = LETTERS | DIGITS

_EMAIL_LOCAL_CHARS = ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = ALPHANUMERIC | set("-")
_PHONE_CHARS = DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":.")
_USER_INFO_CHARS = ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_SECRET_CHARS = ALPHANUMERIC | set("-_+/=.~!@#$%^&*")
_ACCOUNT_CHARS = UPPERCASE | DIGITS | set("-")
_IBAN_CHARS = UPPERCASE | DIGITS
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

_IBAN_LENGTHS = range(15, 35)
_MAX_STREET_NAME_WORDS = 4


class Match(NamedTuple):
    """A candidate span with the expected format. It is consumed even if it is not ``valid``."""

    start: int
    end: int
    valid: bool


def email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address around an at-sign, requiring a local part and at least two host labels."""
    local_start = _skip_back(text, start, _EMAIL_LOCAL_CHARS, floor)
    end, n_labels = _scan_dotted_parts(text, end, _HOST_LABEL_CHARS)
    return (
        Match(local_start, end, True) if local_start < start and n_labels >= 2 else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv4 address starting at a digit. Valid if it has four octets and none exceeds 255."""
    end, n_octets = _scan_dotted_parts(text, start, DIGITS, most=4)
    octets = (part.lstrip("0").zfill(3) for part in text[start:end].split("."))
    return Match(
        start,
        end,
        n_octets == 4 and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse card digits separated by single spaces or hyphens. Valid if 14 to 19 digits pass the Luhn check."""
    end = _skip(text, end, DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in DIGITS:
        end = _skip(text, end + 1, DIGITS)
    digits = _extract_digits(text[start:end])
    return Match(start, end, 14 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an international phone number from its plus sign to its last digit. Valid with 10 to 15 digits."""
    number = text[start : _skip(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return Match(start, start + len(number), 10 <= len(_extract_digits(number)) <= 15)


def ipv6(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv6 address around a colon. Valid if it is a well-formed whole word with three or more groups."""
    start = _skip_back(text, start, _IPV6_CHARS, floor)
    end = _skip(text, end, _IPV6_CHARS)
    address = text[start:end].rstrip(".")
    groups = [group for group in address.split(":") if group]
    valid = (
        len(groups) >= 3
        and _has_word_boundaries(text, start, start + len(address))
        and _is_ipv6(address)
    )
    return Match(start, start + len(address), valid)


def url_login(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the username and password between a URL's scheme and host."""
    user_info_end = _skip(text, end, _USER_INFO_CHARS)
    return (
        Match(end, user_info_end, True)
        if user_info_end > end and text[user_info_end : user_info_end + 1] == "@"
        else None
    )


def cued_phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a phone number without a country code after a keyword. Valid with 7 to 15 digits."""
    value_start = _skip(text, end, _KEYWORD_SEPARATORS)
    number = text[value_start : _skip(text, value_start, _PHONE_CHARS)].rstrip(" ().-")
    return Match(
        value_start, value_start + len(number), 7 <= len(_extract_digits(number)) <= 15
    )


def secret(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the value assigned to a keyword. Valid with at least eight characters, including a digit."""
    value_start = _skip(text, end, _KEYWORD_SEPARATORS)
    if not set(text[end:value_start]) & set(":="):
        return None
    value = text[value_start : _skip(text, value_start, _SECRET_CHARS)].rstrip(".")
    return Match(
        value_start,
        value_start + len(value),
        len(value) >= 8 and not DIGITS.isdisjoint(value),
    )


def account(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an ID of uppercase letters, digits and hyphens after a keyword. Valid with 6 to 20 digits."""
    id_start = _skip(text, end, _KEYWORD_SEPARATORS)
    value = text[id_start : _skip(text, id_start, _ACCOUNT_CHARS)].rstrip("-")
    id_end = id_start + len(value)
    if DIGITS.isdisjoint(value):
        return None
    return Match(
        id_start,
        id_end,
        6 <= len(_extract_digits(value)) <= 20
        and _has_word_boundaries(text, id_start, id_end),
    )


def iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IBAN after a keyword, reading groups of uppercase letters and digits until the mod-97 check passes."""
    value_start = pos = _skip(text, end, _KEYWORD_SEPARATORS)
    code = ""
    while (
        len(code) < _IBAN_LENGTHS.stop
        and (group_end := _skip(text, pos, _IBAN_CHARS)) > pos
    ):
        code += text[pos:group_end]
        if (
            len(code) in _IBAN_LENGTHS
            and code[:2].isalpha()
            and _iban_remainder(code) == 1
        ):
            return Match(value_start, group_end, True)
        pos = group_end + (text[group_end : group_end + 1] == " ")
    return Match(value_start, pos, False)


def street(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an address backwards from a suffix such as "Street", through capitalised words to a house number."""
    if not _has_word_boundaries(text, start, end):
        return None
    for n_name_words in range(_MAX_STREET_NAME_WORDS + 1):
        if start <= floor or text[start - 1] != " ":
            return None
        word_end = start - 1
        start = _skip_back(text, start - 1, ALPHANUMERIC, floor)
        if n_name_words and text[start:word_end].isdigit():
            return Match(start, end, word_end - start <= 6)
        if text[start] not in UPPERCASE | DIGITS:
            return None
    return None


def _skip(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _skip_back(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_dotted_parts(
    text: str, pos: int, allowed: frozenset[str], most: int | None = None
) -> tuple[int, int]:
    """Scan up to ``most`` consecutive non-empty, dot-separated parts and return the end offset and part count."""
    end, n_parts = pos, 0
    while n_parts != most and (part_end := _skip(text, pos, allowed)) > pos:
        end = part_end
        n_parts = n_parts + 1
        pos = part_end + 1
        if text[part_end:pos] != ".":
            break
    return end, n_parts


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        text[start - 1 : start] not in ALPHANUMERIC
        and text[end : end + 1] not in ALPHANUMERIC
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _iban_remainder(code: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True

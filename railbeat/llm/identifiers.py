"""PII types with their detection patterns, validators and format-preserving permutations."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from string import ascii_lowercase, digits

from railbeat.llm.feistel import FeistelCipher

_CHARACTER_CLASSES = (digits, ascii_lowercase)
_HEXADECIMAL_CLASSES = (digits, ascii_lowercase[:6], ascii_lowercase[6:])
_CHARACTERS_PER_CHUNK = 128

_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Supported date formats. The first match is used, so ambiguous slash dates are parsed month first.
_DATE_LAYOUTS = (
    *(
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d.%m.%Y",
        "%d-%m-%Y",
        "%m-%d-%Y",
    ),
    *("%B %d, %Y", "%b %d, %Y", "%d %B %Y", "%d %b %Y"),
)


@dataclass(frozen=True)
class IdentifierKind:
    """Detection and pseudonymisation rules for one type of identifier.

    `value` is the regex for the text to replace, and `lead` is the regex that must precede it.
    `form` returns a value's format (falsy if invalid), which its pseudonym must preserve.
    `step` permutes a domain that includes every string of that format.
    """

    name: str
    lead: str
    value: str
    form: Callable[[str], Hashable]
    step: Callable[[FeistelCipher, str, str], str]

    def pseudonym(self, cipher: FeistelCipher, value: str) -> str | None:
        """Return a format-preserving pseudonym by cycle walking, or None if `value` is invalid."""
        original_format = self.form(value)
        if not original_format:
            return None
        candidate = self.step(cipher, self.name, value)
        while self.form(candidate) != original_format:
            candidate = self.step(cipher, self.name, candidate)
        return candidate


def _permute_characters(
    cipher: FeistelCipher,
    tweak: str,
    value: str,
    keep: int = 0,
    classes: tuple[str, ...] = _CHARACTER_CLASSES,
) -> str:
    """Permute alphanumerics after the first `keep`, ignoring but preserving separators and case."""
    alphabet_by_char = {
        char: alphabet for alphabet in classes for char in alphabet + alphabet.upper()
    }
    indices = [index for index, char in enumerate(value) if char in alphabet_by_char][
        keep:
    ]
    result = list(value)
    for start in range(0, len(indices), _CHARACTERS_PER_CHUNK):
        chunk_indices = indices[start : start + _CHARACTERS_PER_CHUNK]
        chars = [value[index].lower() for index in chunk_indices]
        permuted = cipher.permute_choices(
            chars, [alphabet_by_char[char] for char in chars], tweak
        )
        for index, char in zip(chunk_indices, permuted):
            result[index] = char.upper() if value[index].isupper() else char
    return "".join(result)


def _permute_email(cipher: FeistelCipher, tweak: str, value: str) -> str:
    """Permute mailbox and domain separately, so addresses on the same domain still share one."""
    mailbox, _, host = value.partition("@")
    domain, _, tld = host.rpartition(".")
    mailbox = _permute_characters(cipher, f"{tweak} at {tld.lower()}", mailbox)
    return f"{mailbox}@{_permute_characters(cipher, 'domain', domain)}.{tld}"


def _permute_octets(cipher: FeistelCipher, tweak: str, value: str) -> str:
    octets = value.split(".")
    octet_ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.permute_choices(list(map(int, octets)), octet_ranges, tweak))
    )


def _format_date(value: date, date_format: str, unpadded: str) -> str:
    for field in unpadded:
        date_format = date_format.replace(
            f"%{field}", str(value.day if field == "d" else value.month)
        )
    return value.strftime(date_format)


def _detect_date_format(value: str) -> tuple[str, str] | None:
    """Return the date's format and which of day and month are unpadded, or None if invalid."""
    for date_format in _DATE_LAYOUTS:
        if re.sub(r"%.", "", date_format) != re.sub(r"\w", "", value):
            continue
        try:
            parsed = datetime.strptime(value, date_format)
        except ValueError:
            continue
        for unpadded in ("dm", "") if " " in date_format else ("", "d", "m", "dm"):
            if (
                parsed.toordinal() in _DAYS
                and _format_date(parsed, date_format, unpadded) == value
            ):
                return date_format, unpadded
    return None


def _permute_date(cipher: FeistelCipher, tweak: str, value: str) -> str:
    """Cycle-walk over date ordinals, since an intermediate string could parse as another date."""
    original_format = _detect_date_format(value)
    ordinal = datetime.strptime(value, original_format[0]).toordinal()
    while True:
        (ordinal,) = cipher.permute_choices([ordinal], [_DAYS], tweak)
        candidate = _format_date(date.fromordinal(ordinal), *original_format)
        if _detect_date_format(candidate) == original_format:
            return candidate


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether `value` ends in a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(_extract_digits(value)[::-1])
    )
    return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0


def passes_mod97(value: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ip_address(value: str) -> bool:
    return all(
        int(octet) in _OCTETS_BY_LENGTH[len(octet)] for octet in value.split(".")
    )


def _classify_phone_number(value: str) -> str:
    """Classify by NANP assignability. Unassignable numbers are pseudonymised too, within their class."""
    number = _extract_digits(value)
    return "assignable" if min(number[0], number[3]) >= "2" else "unassignable"


# Boundaries to avoid matching part of a word or of a longer dotted or dashed number.
_START_BOUNDARY = r"(?<!\d[.\-/])"
_END_BOUNDARY = r"(?!\w|[.\-/]\d)"
_MAILBOX = r"[\w.%+\-À-ɏ]"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)"

# Countries whose IBANs consist only of full four-character groups, keyed by group count. With no
# shorter final group to mark the end, a generic pattern could also consume the next word.
_COUNTRIES_BY_GROUPS = {
    4: "BE",
    5: "AT|BA|EE|KZ|LT|LU|MN|XK",
    6: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    7: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    8: "LC",
}
_ACCOUNT_IN_FULL_GROUPS = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{groups - 1}}}"
    for groups, countries in _COUNTRIES_BY_GROUPS.items()
)
_ANY_ACCOUNT = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"

# In priority order: if two kinds match at the same position, the earlier one takes precedence.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        rf"(?<!{_MAILBOX})",
        rf"{_MAILBOX}+@[A-Za-z\d-]+(?:\.[A-Za-z\d-]+)*\.[A-Za-z]{{2,}}",
        bool,
        _permute_email,
    ),
    IdentifierKind(
        "access_key", r"(?:AKIA|ASIA)", r"[A-Z\d]{16}(?!\w)", bool, _permute_characters
    ),
    IdentifierKind(
        "secret",
        rf"""{_SECRET_NAME}["']? ?(?:= ?["']?|: ?(?:["']|(?=[A-Za-z]*\d)))""",
        r"""[^\s"'&;,]{7,}\w""",
        bool,
        partial(_permute_characters, classes=_HEXADECIMAL_CLASSES),
    ),
    IdentifierKind(
        "iban",
        r"(?=[A-Z]{2}\d)",
        rf"(?:{_ACCOUNT_IN_FULL_GROUPS}|{_ANY_ACCOUNT}){_END_BOUNDARY}",
        passes_mod97,
        partial(_permute_characters, keep=2),
    ),
    IdentifierKind(
        "card",
        _START_BOUNDARY,
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_END_BOUNDARY}",
        passes_luhn,
        partial(_permute_characters, keep=1),
    ),
    IdentifierKind(
        "ssn",
        _START_BOUNDARY,
        rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}",
        _is_social_security,
        _permute_characters,
    ),
    IdentifierKind(
        "phone",
        rf"{_START_BOUNDARY}(?:\+?1[ .-]|\+1)?",
        rf"(?:(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}|(?<=\+1)\d{{10}}"
        rf"|(?<=\+1 )\d{{3}} ?\d{{3}}[ -]?\d{{4}}){_END_BOUNDARY}",
        _classify_phone_number,
        _permute_characters,
    ),
    IdentifierKind(
        "foreign_phone",
        r"\+[2-9]\d?",
        rf"(?:[ .-]?\d){{7,13}}{_END_BOUNDARY}",
        bool,
        _permute_characters,
    ),
    IdentifierKind(
        "ip_address",
        _START_BOUNDARY,
        r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
        _is_ip_address,
        _permute_octets,
    ),
    IdentifierKind(
        "date",
        _START_BOUNDARY,
        rf"(?:\d{{4}}[/-]\d\d?[/-]\d\d?|\d\d?[./-]\d\d?[./-]\d{{4}}"
        rf"|{_MONTH} \d\d?, \d{{4}}|\d\d? {_MONTH} \d{{4}})(?:{_END_BOUNDARY}|(?=T\d))",
        _detect_date_format,
        _permute_date,
    ),
)

"""Keyed, format-preserving pseudonymisation of personal identifiers (PII) and dates.

Each value is validated, ranked among all valid values of its format, and permuted by :class:`FeistelCipher`, so its
pseudonym is also valid and has the same length. Equal values get equal pseudonyms in every document regardless of
punctuation, and distinct values never collide. No lookup table or shuffle is needed. Anyone with the secret can
reverse the mapping, so this is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from ebbtide.llm.batches import make_text_udf
from ebbtide.llm.feistel import FeistelCipher
from ebbtide.llm.frames import with_struct_fields

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


class PiiFormat(NamedTuple):
    """A kind of PII, with its detection regex and pseudonymisation function.

    ``rewrite`` takes a full match of ``pattern`` and returns a pseudonym of equal length, or None if it is invalid.
    A match must contain a digit or an @. A pattern may distinguish digits from letters, but not one digit or letter
    from another, so that a pseudonym matches in the same way as the original value.
    """

    kind: str
    pattern: str
    rewrite: Callable[[str, FeistelCipher], str | None]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def _permute_digits(digits: str, cipher: FeistelCipher, tweak: str) -> str:
    return f"{cipher.permute(int(digits), 10 ** len(digits), tweak):0{len(digits)}d}"


def luhn_residue(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid payment card check digit."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _permute_preserving_luhn(value: str, cipher: FeistelCipher) -> str:
    digits = _extract_digits(value)
    residue = luhn_residue(digits)
    payload = _permute_digits(digits[:-1], cipher, f"card {residue}")
    return _replace_digits(
        value, f"{payload}{(residue - luhn_residue(payload + '0')) % 10}"
    )


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    return (
        None
        if luhn_residue(_extract_digits(value))
        else _permute_preserving_luhn(value, cipher)
    )


def _pseudonymise_account(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a 16-digit number that fails the Luhn check, such as a mistyped card number.

    The pseudonym also fails the check, so it cannot collide with that of a valid card.
    """
    return (
        _permute_preserving_luhn(value, cipher)
        if luhn_residue(_extract_digits(value))
        else None
    )


def _iban_check_digits(value: str) -> str:
    rearranged = f"{value[4:]}{value[:2]}00".replace(" ", "")
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02d}"


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    if _iban_check_digits(value) != value[2:4]:
        return None
    account = _replace_digits(
        value[4:],
        _permute_digits(_extract_digits(value[4:]), cipher, f"iban {value[:2]}"),
    )
    return value[:2] + _iban_check_digits(value[:4] + account) + account


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_choices(parts, _SSN_PARTS, "ssn")
    )


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, preserving any dialling prefix: one digit for zones 1 and 7, otherwise two."""
    digits = _extract_digits(value)
    prefix_length = 0 if value[0] != "+" else 1 if digits[0] in "17" else 2
    return _replace_digits(
        value,
        digits[:prefix_length]
        + _permute_digits(digits[prefix_length:], cipher, "phone"),
    )


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = value.split(".")
    choices = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    if not all(
        int(octet) in valid_values for octet, valid_values in zip(octets, choices)
    ):
        return None
    return ".".join(
        map(
            str,
            cipher.permute_choices([int(octet) for octet in octets], choices, "ipv4"),
        )
    )


def _make_date_pseudonymiser(
    field_order: str,
) -> Callable[[str, FeistelCipher], str | None]:
    """Return a pseudonymiser for dates from 1900 to 2099 with the year, month and day in ``field_order``."""

    def pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
        fields = dict(zip(field_order, map(int, re.findall("[0-9]+", value))))
        try:
            rank = _DATE_ORDINALS.index(
                date(fields["Y"], fields["m"], fields["d"]).toordinal()
            )
        except ValueError:
            return None
        permuted_date = date.fromordinal(
            _DATE_ORDINALS[cipher.permute(rank, len(_DATE_ORDINALS), "date")]
        )
        return _replace_digits(
            value, permuted_date.strftime("".join(f"%{field}" for field in field_order))
        )

    return pseudonymise_date


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the ASCII letters and digits in the local part, preserving character class, case and the domain."""
    local_part, _, domain = value.partition("@")
    chars = [char.lower() for char in re.findall("[A-Za-z0-9]", local_part)]
    if not chars:
        return None
    choices = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    replacements = iter(
        cipher.permute_choices(chars, choices, f"email {domain.lower()}")
    )
    local_part = re.sub(
        "[A-Za-z0-9]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        local_part,
    )
    return f"{local_part}@{domain}"


DEFAULT_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}\.[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){1,6}(?: ?[0-9]{1,3})?",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        _pseudonymise_card,
    ),
    PiiFormat(
        "account", r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}", _pseudonymise_account
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymise_phone,
    ),
    PiiFormat("phone", r"\+[0-9](?:[ -]?[0-9]){7,14}", _pseudonymise_phone),
    PiiFormat(
        "ipv4",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymise_ipv4,
    ),
    PiiFormat(
        "date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}",
        _make_date_pseudonymiser("Ymd"),
    ),
    PiiFormat("date", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", _make_date_pseudonymiser("dmY")),
    PiiFormat("date", r"[0-9]{2}/[0-9]{2}/[0-9]{4}", _make_date_pseudonymiser("mdY")),
)


def pseudonymise(
    docs: DataFrame, secret: str | bytes, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Pseudonymise the PII in ``text`` and add a ``pii`` column with each value's ``kind`` and ``start:end`` span.

    Spans are measured in code points. Matches that are part of a longer word or number, or that fail validation, are
    left unchanged. Null and empty texts are returned as is, with no spans. Each row is processed independently,
    regardless of its id.
    """
    return _rewrite_pii(docs, FeistelCipher(secret), formats)


def depseudonymise(
    docs: DataFrame, secret: str | bytes, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymise`, given the same secret and formats. Only the ``text`` column is required."""
    return _rewrite_pii(docs, FeistelCipher(secret, backwards=True), formats)


def _rewrite_pii(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    # Require word boundaries, but allow a date to be followed by a time of day.
    boundary_template = "(?<![A-Za-z0-9_])(?:{})(?=T[0-9][0-9]:|[^A-Za-z0-9_]|$)"
    patterns = [
        re.compile(boundary_template.format(pii_format.pattern))
        for pii_format in formats
    ]
    combined_pattern = re.compile(
        boundary_template.format(
            "|".join(pii_format.pattern for pii_format in formats) or "(?!)"
        )
    )

    def find_replacement(text: str, start: int) -> tuple[str, str] | None:
        for pii_format, pattern in zip(formats, patterns):
            if (match := pattern.match(text, start)) and (
                pseudonym := pii_format.rewrite(match[0], cipher)
            ):
                return pii_format.kind, pseudonym
        return None

    def rewrite_text(text: str) -> tuple[str, list[tuple[str, int, int]]]:
        parts, spans, last_end, search_pos = [], [], 0, 0
        while match := combined_pattern.search(text, search_pos):
            start = match.start()
            search_pos = match.start() + 1
            if replacement := find_replacement(text, start):
                parts += [text[last_end:start], replacement[1]]
                last_end = search_pos = start + len(replacement[1])
                spans.append((replacement[0], start, last_end))
        return "".join([*parts, text[last_end:]]), spans

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        results = [
            rewrite_text(text) if needs_scan else (text, [])
            for text, needs_scan in zip(texts.to_pylist(), may_contain_pii)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "pii": pa.list_(span_type)})
        )

    result_type = "struct<text: string, pii: array<struct<kind: string, start: bigint, end: bigint>>>"
    return with_struct_fields(
        docs, make_text_udf(rewrite_batch, result_type)(make_valid_utf8("text"))
    )

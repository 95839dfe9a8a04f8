"""Format-preserving pseudonymisation of PII, using only Spark SQL functions.

Each detected value that passes validation is mapped to a valid value of the same format by a keyed permutation.
Card numbers keep a valid check digit, and dates remain valid dates. The mapping is deterministic across documents
and runs, collision-free, and reversible with the secret key. It needs neither a lookup table nor a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import evaluate_once
from riskloom.llm.feistel import FeistelCipher
from riskloom.llm.texts import with_struct_fields

# Each character is replaced by one from the same alphabet. Characters outside these alphabets are left unchanged.
WORD_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
# The 73,049 days from 1900 to 2099 factor exactly into 17 * 4,297.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


class PiiFormat(NamedTuple):
    """A detectable PII format. `rewrite` returns the pseudonym for a match, or null if the match fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[FeistelCipher, Column], Column]


def pseudonymise(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add `n_pseudonyms` and the distinct `pii_kinds` replaced.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4 addresses and dates
    from 1900 to 2099. The same cipher also covers email addresses, access keys and long hexadecimal secrets.
    Dates with slashes are parsed month first unless `day_first` is set. Matches that fail validation are unchanged.

    Each row is rewritten independently and in full, regardless of id or length, and null text stays null. Keys derived
    from `key` appear in the query plan, so protect plans and event logs as you would the key itself.
    """
    return with_struct_fields(
        docs,
        _rewrite_text(
            F.col("text").cast("string"), key, _build_formats(day_first), inverse=False
        ),
    )


def depseudonymise(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Reverse `pseudonymise`, given the same `key` and `day_first`."""
    return with_struct_fields(
        docs,
        _rewrite_text(
            F.col("text").cast("string"), key, _build_formats(day_first), inverse=True
        ),
    )


def _build_formats(day_first: bool) -> list[PiiFormat]:
    """Return all formats in priority order. If several match at the same position, the first takes precedence."""
    date_layouts = {
        r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
        r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
        r"\d\d/\d\d/\d{4}": "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
        rf"[1-9]\d? (?:{MONTHS}) \d{{4}}": "d MMMM yyyy",
        rf"(?:{MONTHS}) [1-9]\d?, \d{{4}}": "MMMM d, yyyy",
    }
    return [
        PiiFormat(
            "email",
            r"[\wÀ-ÿ][\wÀ-ÿ.%+-]{0,63}+@(?:[\wÀ-ÿ-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
            _rewrite_email,
        ),
        PiiFormat("secret", r"AKIA[A-Z0-9]{16}", _rewrite_access_key),
        PiiFormat(
            "secret",
            r"(?=\d{0,127}+[a-fA-F])[0-9a-fA-F]{32,128}",
            partial(_permute_characters, alphabets=HEX_ALPHABETS),
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
            _rewrite_iban,
        ),
        PiiFormat(
            "card",
            r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
            _rewrite_card_number,
        ),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
        PiiFormat(
            "phone",
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            _rewrite_phone_number,
        ),
        PiiFormat(
            "phone",
            r"\+[1-9](?:[ .-]?\(\d{1,4}\)|[ .-]?\d){7,14}",
            _rewrite_phone_number,
        ),
        PiiFormat(
            "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _rewrite_ip_address
        ),
        *(
            PiiFormat("date", pattern, partial(_rewrite_date, layout=layout))
            for pattern, layout in date_layouts.items()
        ),
    ]


def _rewrite_text(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key:
        raise ValueError("The key must not be empty.")
    # A match must not be adjacent to a letter or digit, except that a time may directly follow a date.
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"

    def rewrite_match(value: Column) -> Column:
        branches = []
        for fmt in formats:
            pseudonym = fmt.rewrite(FeistelCipher(key, fmt.kind, inverse), value).alias(
                "pseudonym"
            )
            result = F.struct(
                value.alias("value"), F.lit(fmt.kind).alias("kind"), pseudonym
            )
            branches.append(F.when(value.rlike(f"^(?:{fmt.pattern})$"), result))
        return F.coalesce(*branches)

    def build_result(rewritten: Column) -> Column:
        kinds = F.filter(rewritten, lambda match: match["pseudonym"].isNotNull())[
            "kind"
        ]
        replacements = F.transform(
            rewritten, lambda match: F.coalesce(match["pseudonym"], match["value"])
        )
        return F.struct(
            F.when(F.size(kinds) > 0, _replace_matches(text, pattern, replacements))
            .otherwise(text)
            .alias("text"),
            F.size(kinds).cast("long").alias("n_pseudonyms"),
            F.array_sort(F.array_distinct(kinds)).alias("pii_kinds"),
        )

    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return evaluate_once(F.transform(matches, rewrite_match), build_result)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, repl: F.concat_ws("", gap, repl.cast("string")),
    )
    return F.array_join(segments, "")


def _transform_digits(value: Column, func: Callable[[Column], Column]) -> Column:
    """Replace the digits in `value` by applying `func` to them as an integer array. Return null if `func` does."""
    digits = F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")
    transformed = evaluate_once(digits, func)
    return evaluate_once(
        transformed,
        lambda result: F.when(
            result.isNotNull(), _replace_matches(value, r"\d", result)
        ),
    )


def _permute_digits(
    cipher: FeistelCipher, digits: Column, prefix_length: Column | int, end: Column
) -> Column:
    """Return the first `end` digits, permuting all but the first `prefix_length`."""
    suffix_length = (end - prefix_length).cast("int")
    permuted = cipher.permute(
        F.slice(digits, prefix_length + 1, suffix_length),
        F.array_repeat(F.lit(10), suffix_length),
    )
    return F.concat(F.slice(digits, 1, prefix_length), permuted)


def _permute_characters(
    cipher: FeistelCipher, value: Column, alphabets: Sequence[str] = WORD_ALPHABETS
) -> Column:
    """Permute each character of `value` within its own alphabet."""
    pattern = f"[{''.join(alphabets)}]"

    def encode_char(char: Column) -> Column:
        alphabet = F.filter(
            F.lit(list(alphabets)), lambda letters: letters.contains(char)
        )[0]
        return F.struct(
            alphabet.alias("alphabet"), (F.instr(alphabet, char) - 1).alias("symbol")
        )

    def permute_and_decode(chars: Column) -> Column:
        symbols = cipher.permute(
            chars["symbol"],
            F.transform(chars["alphabet"], lambda letters: F.length(letters)),
        )
        return F.zip_with(
            chars["alphabet"],
            symbols,
            lambda letters, symbol: F.substring(letters, symbol + 1, 1),
        )

    encoded = F.transform(F.regexp_extract_all(value, F.lit(pattern), 0), encode_char)
    return _replace_matches(value, pattern, evaluate_once(encoded, permute_and_decode))


def _rewrite_email(cipher: FeistelCipher, value: Column) -> Column:
    """Rewrite an email address, preserving punctuation and the top-level domain."""
    return F.concat(
        _permute_characters(cipher, F.regexp_extract(value, r".*\.", 0)),
        F.substring_index(value, ".", -1),
    )


def _rewrite_access_key(cipher: FeistelCipher, value: Column) -> Column:
    return F.concat(
        F.substring(value, 1, 4), _permute_characters(cipher, F.substring(value, 5, 16))
    )


def _rewrite_card_number(cipher: FeistelCipher, value: Column) -> Column:
    """Rewrite a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        weighted = F.transform(F.reverse(payload), lambda digit, i: digit * (2 - i % 2))
        total = F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: acc + term - 9 * (term > 9).cast("int"),
        )
        return F.array_append(payload, F.pmod(-total, F.lit(10)))

    def rewrite_digits(digits: Column) -> Column:
        payload_length = F.size(digits) - 1
        is_valid = with_check_digit(F.slice(digits, 1, payload_length)) == digits
        return F.when(
            is_valid,
            evaluate_once(
                _permute_digits(cipher, digits, 1, payload_length), with_check_digit
            ),
        )

    return _transform_digits(value, rewrite_digits)


def _rewrite_phone_number(cipher: FeistelCipher, value: Column) -> Column:
    """Rewrite up to the last ten digits, ignoring separators. The first digit of a country code is always preserved."""

    def rewrite_digits(digits: Column) -> Column:
        prefix_length = F.greatest(
            F.size(digits) - 10, value.startswith("+").cast("int")
        )
        return F.when(
            F.size(digits).between(8, 15),
            _permute_digits(cipher, digits, prefix_length, F.size(digits)),
        )

    return _transform_digits(value, rewrite_digits)


def _rewrite_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Rewrite an IBAN, preserving the country code and any letters and recomputing the check digits."""

    def with_check_digits(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        account = F.substring(iban, 5, 64)
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    permuted = _transform_digits(
        value, lambda digits: _permute_digits(cipher, digits, 2, F.size(digits))
    )
    return F.when(
        with_check_digits(value) == value, evaluate_once(permuted, with_check_digits)
    )


def _rewrite_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Rewrite an SSN. Valid SSNs have an area from 001 to 899, excluding 666, and a non-zero group and serial."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        evaluate_once(cipher.permute(symbols, F.lit([898, 99, 9999])), format_ssn),
    )


def _rewrite_ip_address(cipher: FeistelCipher, value: Column) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    is_valid = (F.array_max(octets) < 256) & ~value.rlike(r"\b0\d")
    return F.when(
        is_valid,
        F.concat_ws(
            ".", cipher.permute(octets, F.lit([256] * 4)).cast("array<string>")
        ),
    )


def _rewrite_date(cipher: FeistelCipher, value: Column, layout: str) -> Column:
    """Rewrite a date. A given date maps to the same replacement date regardless of `layout`."""
    first_day, (high_radix, low_radix) = F.lit(FIRST_DAY).cast("date"), DAY_RADICES

    def permute_date(day_offset: Column) -> Column:
        symbols = cipher.permute(
            F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        permuted = F.date_add(
            first_day,
            evaluate_once(symbols, lambda digits: digits[0] * low_radix + digits[1]),
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            F.date_format(permuted, layout),
        )

    return evaluate_once(
        F.datediff(F.try_to_date(value, layout), first_day), permute_date
    )

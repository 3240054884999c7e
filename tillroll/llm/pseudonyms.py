"""Keyed, format-preserving pseudonymization of PII using only built-in Spark functions.

Each value is detected by regex, validated, and permuted within the valid values of its format. The mapping is
consistent across documents and one-to-one, preserves text length, and can be reversed with the key. No lookup table is
built, so no shuffle is needed.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import feistel
from tillroll.llm.expressions import large_literal, let, null_to_empty

# Permutes an array of symbols, given the array of their radices.
Cipher = Callable[[Column, Column], Column]

# Characters are substituted within their own alphabet; all other characters are left unchanged.
ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
# The years 1900 to 2099 span exactly 73,049 = 17 * 4,297 days, so each date encodes as two mixed-radix digits.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = [17, 4297]
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
# SSN area numbers range from 1 to 899, excluding 666; group and serial numbers are never zero.
SSN_RADICES, UNUSED_AREA = [898, 99, 9999], 666


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<int>")


def _permute_alphanumerics(value: Column, cipher: Cipher) -> Column:
    """Encrypt a short string's letters and digits. Case and other characters are preserved and ignored by the cipher."""
    charset = "".join(ALPHABETS)
    alphabet_offsets = large_literal(
        [charset.index(alphabet) for alphabet in ALPHABETS for _ in alphabet],
        "array<int>",
    )
    radices = large_literal(
        [len(alphabet) for alphabet in ALPHABETS for _ in alphabet], "array<int>"
    )
    cased_charset = charset + charset.upper()

    def get_char_index(segment: Column) -> Column:
        return F.position(F.substring(segment, 1, 1), F.lit(cased_charset)) - 1

    def replace_first_char(segment: Column, symbol: Column) -> Column:
        code = get_char_index(segment) % len(charset)
        new_index = get_char_index(segment) - code + alphabet_offsets[code] + symbol
        return F.overlay(
            segment, F.substring(F.lit(cased_charset), new_index.cast("int") + 1, 1), 1
        )

    def encrypt_segments(segments: Column) -> Column:
        """Encrypt and join the segments, each a letter or digit followed by any non-alphanumeric characters."""
        codes = F.transform(
            segments, lambda segment: get_char_index(segment) % len(charset)
        )
        symbols = F.transform(codes, lambda code: code - alphabet_offsets[code])
        permuted = cipher(symbols, F.transform(codes, lambda code: radices[code]))
        return F.array_join(F.zip_with(segments, permuted, replace_first_char), "")

    segments = F.regexp_extract_all(
        value, F.lit(f"[{cased_charset}][^{cased_charset}]*"), 0
    )
    return F.concat(
        F.regexp_extract(value, f"^[^{cased_charset}]*", 0),
        let(segments, encrypt_segments),
    )


def _luhn_remainder(number: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    doubled = large_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], "array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10)


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    def with_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
                "string"
            ),
        )

    payload = F.substring(value, 1, F.length(value) - 1)
    return F.when(
        _luhn_remainder(value) == 0,
        let(_permute_alphanumerics(payload, cipher), with_check_digit),
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    country_code = F.substring(value, 1, 2)
    account = F.substring(value, 5, 64)

    def with_check_digits(bban: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(bban, country_code, F.lit("00")), F.lit("[0-9A-Z]"), 0
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number)
            % 97,
        )
        return F.format_string("%s%02d%s", country_code, 98 - remainder, bban)

    return F.when(
        with_check_digits(account) == value,
        let(_permute_alphanumerics(account, cipher), with_check_digits),
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != UNUSED_AREA) & (group > 0) & (serial > 0)
    symbols = F.array(
        area - 1 - (area > UNUSED_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(is_valid, let(cipher(symbols, F.lit(SSN_RADICES)), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)
    is_valid = (F.array_max(octets) < 256) & (
        F.array_join(octets.cast("array<string>"), ".") == value
    )
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = cipher(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    new_octets = F.zip_with(
        permuted, lower_bounds, lambda symbol, low: (symbol + low).cast("string")
    )
    return F.when(is_valid, F.array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date, mapping it to the same replacement date regardless of its format."""

    def reformat_date(text: Column, source_format: str, target_format: str) -> Column:
        for field in ("yyyy", "MM", "dd"):
            group_index = (
                sum(
                    not character.isalpha()
                    for character in source_format[: source_format.index(field)]
                )
                + 1
            )
            target_format = target_format.replace(field, f"${group_index}")
        return F.regexp_replace(text, r"(\d+)\D(\d+)\D(\d+)", target_format)

    def dispatch_by_format(convert: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(value.contains(separator), convert(date_format))
                for separator, date_format in DATE_FORMATS.items()
            )
        )

    def format_date(permuted: Column) -> Column:
        iso_date = F.date_add(
            first_day, (permuted[0] * radix + permuted[1]).cast("int")
        ).cast("string")
        return dispatch_by_format(
            lambda date_format: reformat_date(iso_date, iso_format, date_format)
        )

    def encrypt_day_offset(day_offset: Column) -> Column:
        symbols = F.array(F.floor(day_offset / radix), day_offset % radix)
        return F.when(
            day_offset.isNotNull(),
            let(cipher(symbols, F.lit(DAY_RADICES)), format_date),
        )

    first_day = F.lit(FIRST_DAY.isoformat()).cast("date")
    radix = DAY_RADICES[1]
    iso_format = DATE_FORMATS["-"]
    parsed = dispatch_by_format(
        lambda date_format: reformat_date(value, date_format, iso_format)
    ).try_cast("date")
    return let(F.datediff(parsed, first_day), encrypt_day_offset)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, preserving a delimited country code so numbers match with or without one."""
    country_code, national_number = (
        F.regexp_extract(value, r"^(\+1|\+\d{1,3}[ .(-]|\+\d|)(.*)", group)
        for group in (1, 2)
    )
    return F.concat(country_code, _permute_alphanumerics(national_number, cipher))


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an email address except for its top-level domain, since a domain alone can identify a person."""
    prefix, tld = (F.regexp_extract(value, r"(.*)(\.[^.]+)", group) for group in (1, 2))
    return F.concat(_permute_alphanumerics(prefix, cipher), tld)


@dataclass(frozen=True)
class PiiFormat:
    """A type of PII. ``pseudonym`` returns null for values that match ``pattern`` but fail validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


# If multiple formats match at the same position, the first one takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "date",
        r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d\.\d\d\.|\d\d/\d\d/)(?:19|20)\d\d",
        _pseudonymize_date,
    ),
    PiiFormat(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a ``replaced`` array with each replacement's ``kind`` and ``pseudonym``.

    Matches that fail validation (bad card or IBAN check digits, nonexistent dates) are left unchanged. Rows are
    processed independently, so ids and duplicates have no effect. A null text stays null and has no replacements.

    Keys derived from ``key`` appear in the query plan, so protect plans and event logs as you would the key itself.
    """
    return _replace_pii(docs, key, formats, inverse=False)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Restore the original values replaced by ``pseudonymize``."""
    return _replace_pii(docs, key, formats, inverse=True).drop("replaced")


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    combined_pattern = rf"(?<![\p{{L}}\d])(?:{'|'.join(pii_format.pattern for pii_format in formats)})(?![\p{{L}}\d])"

    def pseudonymize_match(value: Column, pii_format: PiiFormat) -> Column:
        subkey = F.lit(hashlib.sha256(f"{pii_format.kind}:{key}".encode()).hexdigest())
        pseudonym = pii_format.pseudonym(
            value,
            lambda symbols, radices: feistel.permute(symbols, radices, subkey, inverse),
        )
        match_struct = F.struct(
            F.lit(pii_format.kind).alias("kind"),
            pseudonym.alias("pseudonym"),
            value.alias("value"),
        )
        return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), match_struct)

    def apply_replacements(matches: Column) -> Column:
        values = F.transform(
            matches, lambda match: F.coalesce(match["pseudonym"], match["value"])
        )
        segments = F.zip_with(
            F.split("row.text", combined_pattern),
            values,
            lambda prefix, value: F.concat(prefix, null_to_empty(value)),
        )
        text = F.when(F.size(matches) > 0, F.array_join(segments, "")).otherwise(
            F.col("row.text")
        )
        valid_matches = F.filter(matches, lambda match: match["pseudonym"].isNotNull())
        replaced = F.transform(valid_matches, lambda match: match.dropFields("value"))
        return F.col("row").withField("text", text).withField("replaced", replaced)

    raw_matches = F.regexp_extract_all(
        null_to_empty("row.text"), F.lit(combined_pattern), 0
    )
    matches = F.transform(
        raw_matches,
        lambda value: F.coalesce(
            *(pseudonymize_match(value, pii_format) for pii_format in formats)
        ),
    )
    return docs.select(F.struct("*").alias("row")).select(
        F.inline(F.transform(F.array(matches), apply_replacements))
    )

"""Format-preserving pseudonymization of PII in text, using only Spark SQL functions.

Each valid value is mapped through a keyed permutation of the valid values of its format, so a card number keeps a
valid check digit and a date remains a date. Equal values get the same pseudonym across documents, regardless of
punctuation, without a lookup table or a shuffle.
"""

import hashlib
from collections.abc import Callable, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from basketry.llm.feistel import permute
from basketry.llm.text import let

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Maps each date regex to the datetime formats used to parse its matches, in order of preference.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": ["yyyy-MM-dd"],
    r"\d{4}/\d\d/\d\d": ["yyyy/MM/dd"],
    r"\d\d/\d\d/\d{4}": ["MM/dd/yyyy", "dd/MM/yyyy"],
    r"\d\d?/\d\d?/\d{4}": ["M/d/yyyy", "d/M/yyyy"],
    r"\d\d\.\d\d\.\d{4}": ["dd.MM.yyyy"],
    r"\d\d?\.\d\d?\.\d{4}": ["d.M.yyyy"],
    rf"\d\d? {_MONTH_PATTERN} \d{{4}}": ["d MMMM yyyy"],
    rf"{_MONTH_PATTERN} \d\d?, \d{{4}}": ["MMMM d, yyyy"],
}
# The years 1900 to 2099 have 17 x 4,297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Each email character is replaced within its own alphabet: digits, or ASCII, accented, Greek or Cyrillic letters.
_ALPHABETS = [
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
]


def _with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so it does not match inside a longer word or number. A time suffix may still follow."""
    return rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?!(?!T\d)\w|[.-]\d)"


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _numbers(text: Column, pattern: str = r"\d") -> Column:
    return _matches(text, pattern).cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(segments, "")


def _permute_digits(digit_array: Column, key: Column, kept: Column | int = 0) -> Column:
    """Apply a keyed permutation to an array of decimal digits, preserving the first ``kept`` digits."""
    return let(
        F.slice(digit_array, kept + 1, size(digit_array)),
        lambda tail: concat(
            F.slice(digit_array, 1, kept),
            permute(tail, array_repeat(lit(10), size(tail)), key),
        ),
    )


def _luhn_remainder(digit_array: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(digit_array), weight_digit),
            lit(0),
            lambda acc, value: acc + value,
        )
        % 10
    )


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, pmod(-_luhn_remainder(array_append(payload, 0)), lit(10))
        )

    card_digits = _numbers(value)
    payload = _permute_digits(
        F.slice(card_digits, 1, size(card_digits) - 1), key, kept=1
    )
    return when(
        _luhn_remainder(card_digits) == 0,
        _replace_matches(value, r"\d", let(payload, append_check_digit)),
    )


def _iban_remainder(account: Column, prefix: Column) -> Column:
    numeric_iban = array_join(
        transform(_matches(concat(account, prefix), r"\w"), lambda c: conv(c, 36, 10)),
        "",
    )
    return aggregate(
        _numbers(numeric_iban), lit(0), lambda acc, digit: (acc * 10 + digit) % 97
    )


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def build_iban(new_account: Column) -> Column:
        check_digits = 98 - _iban_remainder(new_account, concat(country, lit("00")))
        return format_string("%s%02d%s", country, check_digits, new_account)

    permuted = _replace_matches(account, r"\d", _permute_digits(_numbers(account), key))
    return when(
        _iban_remainder(account, substring(value, 1, 4)) == 1, let(permuted, build_iban)
    )


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1 to 899 except 666, and nonzero group and serial numbers."""

    def format_ssn(fields: Column) -> Column:
        new_area = fields[0] + when(fields[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", new_area, fields[1] + 1, fields[2] + 1)

    area, group, serial = (_numbers(value, r"\d+")[index] for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return when(is_valid, let(permute(symbols, lit([898, 99, 9999]), key), format_ssn))


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Pseudonymize a phone number, preserving up to the first two digits of the country code."""
    phone_digits = _numbers(value)
    prefix_length = (
        when(value.rlike(r"^\+[17]"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(size(phone_digits) - 10)
    )
    return _replace_matches(
        value, r"\d", _permute_digits(phone_digits, key, prefix_length)
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count and keeping it below 256."""
    octets = _numbers(value, r"\d+")
    offsets = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    permuted = permute(
        zip_with(octets, offsets, lambda octet, offset: octet - offset), radices, key
    )
    new_octets = zip_with(permuted, offsets, lambda symbol, offset: symbol + offset)
    return when(array_max(octets) < 256, _replace_matches(value, r"\d+", new_octets))


def _pseudonymize_date(value: Column, key: Column) -> Column:
    """Pseudonymize a date within the years 1900 to 2099, preserving its format."""
    start_date = lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]
    formats = [
        (pattern, fmt)
        for pattern, candidate_formats in _DATE_FORMATS.items()
        for fmt in candidate_formats
    ]

    def parse_date(pattern: str, fmt: str) -> Column:
        day_offset = when(
            value.rlike(f"^{pattern}$"), datediff(try_to_date(value, fmt), start_date)
        )
        is_valid = day_offset.between(0, _DAY_RADICES[0] * radix - 1)
        return when(is_valid, struct(day_offset.alias("day"), lit(fmt).alias("layout")))

    def permute_date(parsed: Column) -> Column:
        symbols = permute(
            array(floor(parsed["day"] / radix), parsed["day"] % radix),
            lit(list(_DAY_RADICES)),
            key,
        )
        new_date = date_add(
            start_date, let(symbols, lambda pair: pair[0] * radix + pair[1])
        )
        return when(
            parsed.isNotNull(),
            call_function("date_format", new_date.cast("timestamp"), parsed["layout"]),
        )

    return let(
        coalesce(*(parse_date(pattern, fmt) for pattern, fmt in formats)), permute_date
    )


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Pseudonymize an email address, preserving punctuation, case, the TLD and letters from unsupported alphabets."""
    char_pattern = f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS).upper()}](?=.*\\.)"

    def encode_char(char: Column) -> Column:
        lower_char = lower(char)
        alphabet = F.filter(
            lit(_ALPHABETS), lambda letters: letters.contains(lower_char)
        )[0]
        symbol = position(lower_char, alphabet) - 1
        return struct(
            alphabet.alias("alphabet"),
            symbol.alias("symbol"),
            (lower_char != char).alias("is_capital"),
        )

    def decode_char(original: Column, symbol: Column) -> Column:
        char = original["alphabet"].substr(symbol + 1, lit(1))
        return when(original["is_capital"], upper(char)).otherwise(char)

    def permute_chars(encoded_chars: Column) -> Column:
        radices = transform(
            encoded_chars["alphabet"], lambda alphabet: length(alphabet)
        )
        return zip_with(
            encoded_chars, permute(encoded_chars["symbol"], radices, key), decode_char
        )

    return _replace_matches(
        value,
        char_pattern,
        let(transform(_matches(value, char_pattern), encode_char), permute_chars),
    )


# Maps each PII type to a candidate regex and a pseudonymization function that returns null for invalid values.
PII_TYPES: dict[str, tuple[str, Callable[[Column, Column], Column]]] = {
    "email": (
        r"(?<![\p{L}\d])[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        _with_word_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){2,7})"
        ),
        _pseudonymize_iban,
    ),
    "card": (
        _with_word_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    "social_security_number": (
        _with_word_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymize_ssn,
    ),
    "ip_address": (
        _with_word_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    "date": (_with_word_boundaries("|".join(_DATE_FORMATS)), _pseudonymize_date),
    "phone": (
        _with_word_boundaries(
            r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
}


def pseudonymize_text(
    text: Column, secret: str, pii_types: Sequence[str] = tuple(PII_TYPES)
) -> Column:
    """Return a struct of the pseudonymized ``text`` and its ``pseudonyms`` (``kind``, ``value``) in match order.

    Anyone with ``secret`` can reverse the replacement. Its digest appears as a literal in the query plan, so plans
    and event logs must be protected like the secret itself.
    """
    if not secret or not pii_types or not set(pii_types) <= set(PII_TYPES):
        raise ValueError(
            f"Need a secret and at least one kind among {', '.join(PII_TYPES)}"
        )
    rules = {
        pii_type: rule for pii_type, rule in PII_TYPES.items() if pii_type in pii_types
    }
    # Every match starts at a word boundary. Checking that first skips the alternation at most positions.
    candidate_pattern = (
        r"(?<![A-Za-z\d])(?:" + "|".join(pattern for pattern, _ in rules.values()) + ")"
    )

    def build_entry(pii_type: str | None, value: Column) -> Column:
        return struct(lit(pii_type).cast("string").alias("kind"), value.alias("value"))

    def pseudonymize_match(value: Column) -> Column:
        def try_rule(
            pii_type: str,
            pattern: str,
            pseudonymizer: Callable[[Column, Column], Column],
        ) -> Column:
            key = lit(hashlib.sha256(f"{pii_type}|{secret}".encode()).hexdigest())
            result = when(value.rlike(f"^(?:{pattern})$"), pseudonymizer(value, key))
            return let(
                result,
                lambda pseudonym: when(
                    pseudonym.isNotNull(), build_entry(pii_type, pseudonym)
                ),
            )

        return coalesce(
            *(try_rule(pii_type, *rule) for pii_type, rule in rules.items()),
            build_entry(None, value),
        )

    def apply_replacements(entries: Column) -> Column:
        return struct(
            when(
                size(entries) > 0,
                _replace_matches(text, candidate_pattern, entries["value"]),
            )
            .otherwise(text)
            .alias("text"),
            F.filter(entries, lambda entry: entry["kind"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    replacements = transform(_matches(text, candidate_pattern), pseudonymize_match)
    return let(
        when(text.rlike("[0-9@]"), replacements).otherwise(array()), apply_replacements
    )


def pseudonymize(
    docs: DataFrame, secret: str, pii_types: Sequence[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Apply `pseudonymize_text` to the ``text`` column and add a ``pseudonyms`` column.

    Text with no valid PII, including null or empty text, is unchanged and gets an empty array. Long texts are not
    truncated. Rows are processed independently, so duplicates get identical results and empty input gives empty output.
    Other columns pass through, but an existing ``pseudonyms`` column is overwritten.
    """
    result_df = docs.withColumn(
        "pseudonyms", pseudonymize_text(col("text"), secret, pii_types)
    )
    return result_df.withColumns(
        {name: col("pseudonyms")[name] for name in ("text", "pseudonyms")}
    )

"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes validation for its PII type is replaced with another valid value of the same
type and format. The replacement depends only on the secret and the value, ignoring punctuation, so
equal values stay linked across documents and distinct values never collide. No shuffle is required.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.feistel import FeistelCipher, digit, let

_ALPHANUMERIC = "[A-Za-z0-9]"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Dates from 1900 to 2099 are permuted within that range, which spans 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``values_replaced`` count.

    Supports email addresses, IBANs, payment cards, phone numbers, US social security numbers,
    IPv4 addresses and dates. Matches that fail validation, such as a wrong check digit or
    February 30, are left unchanged. Each row is processed independently and in full. Null text stays
    null, and an existing ``values_replaced`` column is overwritten.

    A key derived from ``secret`` is embedded in the query plan, so protect plans and event logs as
    you would the secret.
    """
    return _replace_pii(docs, FeistelCipher(secret))


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Undo ``pseudonymize``, given the same secret."""
    return _replace_pii(docs, FeistelCipher(secret, inverse=True))


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part of an email address, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_alphanumerics(local_part, cipher, F.lower(domain)), F.lit("@"), domain
    )


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    country = F.substring(value, 1, 2)
    check_digits = F.substring(value, 3, 2)
    account = F.substring(value, 5, 64)

    def compute_check_digits(account_number: Column) -> Column:
        codes = F.transform(
            _extract_matches(
                F.concat(account_number, country, F.lit("00")), _ALPHANUMERIC
            ),
            _decode_base36,
        )
        remainder = F.aggregate(
            codes, F.lit(0), lambda acc, code: F.concat(acc, code).cast("int") % 97
        )
        return F.format_string("%02d", 98 - remainder)

    permuted_account = _permute_alphanumerics(account, cipher, country)
    return F.when(
        check_digits == compute_check_digits(account),
        let(
            permuted_account,
            lambda permuted: F.concat(
                country, compute_check_digits(permuted), permuted
            ),
        ),
    )


def _permute_card_number(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def compute_luhn_digit(payload: Column) -> Column:
        weighted = F.transform(
            F.reverse(payload), lambda number, index: number * (2 - index % 2)
        )
        digit_sums = F.transform(weighted, lambda term: term % 10 + F.floor(term / 10))
        return F.pmod(
            -F.aggregate(
                digit_sums, F.lit(0).cast("long"), lambda acc, term: acc + term
            ),
            10,
        )

    def permute_if_valid(numbers: Column) -> Column:
        account = F.transform(
            F.slice(numbers, 2, F.size(numbers) - 2), lambda number: digit(number, 10)
        )
        payload = F.concat(F.slice(numbers, 1, 1), cipher(account, "card"))
        is_valid = compute_luhn_digit(
            F.slice(numbers, 1, F.size(numbers) - 1)
        ) == F.element_at(numbers, -1)
        return F.when(
            is_valid,
            _replace_matches(
                value,
                r"\d",
                let(
                    payload,
                    lambda permuted: F.array_append(
                        permuted, compute_luhn_digit(permuted)
                    ),
                ),
            ),
        )

    return let(_extract_numbers(value, r"\d"), permute_if_valid)


def _permute_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, keeping the first digit of the area code and exchange in its range (0-1 or 2-9)."""
    numbers = _extract_numbers(value, r"\d")
    national_number = F.slice(numbers, -10, 10)
    leading_mask = F.lit([index in (0, 3) for index in range(10)])

    def encode_digit(number: Column, is_leading: Column) -> Column:
        leading_digit = F.when(number < 2, digit(number, 2)).otherwise(
            digit(number - 2, 8)
        )
        return F.when(is_leading, leading_digit).otherwise(digit(number, 10))

    digits = F.zip_with(national_number, leading_mask, encode_digit)
    offsets = F.zip_with(
        national_number, digits["value"], lambda number, encoded: number - encoded
    )
    permuted = F.zip_with(
        cipher(digits, "phone"), offsets, lambda number, offset: number + offset
    )
    return _replace_matches(
        value, r"\d", F.concat(F.slice(numbers, 1, F.size(numbers) - 10), permuted)
    )


def _permute_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, preserving the first two digits, which identify the country or its region."""
    numbers = _extract_numbers(value, r"\d")
    digits = F.transform(F.slice(numbers, 3, 15), lambda number: digit(number, 10))
    return _replace_matches(
        value, r"\d", F.concat(F.slice(numbers, 1, 2), cipher(digits, "phone"))
    )


def _permute_social_security_number(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid SSN to another valid SSN: no field is zero, and the area is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    digits = F.array(
        digit(area - 1 - (area > 666).cast("int"), 898),
        digit(group - 1, 99),
        digit(serial - 1, 9999),
    )

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(cipher(digits, "ssn"), format_ssn))


def _permute_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(octet: Column, choices: list[int]) -> Column:
        return F.lit(choices)[F.length(octet) - 1]

    octets = _extract_matches(value, r"\d+")
    offsets = [0, 10, 100]
    radices = [10, 90, 156]
    digits = F.transform(
        octets,
        lambda octet: digit(
            octet.cast("int") - select_by_width(octet, offsets),
            select_by_width(octet, radices),
        ),
    )
    permuted = F.zip_with(
        cipher(digits, "ip"),
        octets,
        lambda number, octet: number + select_by_width(octet, offsets),
    )
    is_valid = F.forall(
        digits, lambda octet: octet["value"].between(0, octet["radix"] - 1)
    )
    return F.when(is_valid, _replace_matches(value, r"\d+", permuted))


def _permute_date(date_format: str, value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date. The same date maps to the same pseudonym in every format."""
    high_radix, low_radix = _DAY_RADICES
    epoch = F.lit(_FIRST_DAY).cast("date")

    def format_date(permuted: Column) -> Column:
        return F.date_format(
            F.date_add(epoch, (permuted[0] * low_radix + permuted[1]).cast("int")),
            date_format,
        )

    def permute_if_valid(day_offset: Column) -> Column:
        digits = F.array(
            digit(F.floor(day_offset / low_radix), high_radix),
            digit(day_offset % low_radix, low_radix),
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(cipher(digits, "date"), format_date),
        )

    return let(F.datediff(F.try_to_date(value, date_format), epoch), permute_if_valid)


# Maps each PII regex to a handler that returns the pseudonym, or null if the value is invalid.
_PII_HANDLERS: dict[str, Callable[[Column, FeistelCipher], Column]] = {
    r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}": _permute_email,
    r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?": _permute_iban,
    r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})": _permute_card_number,
    r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}": _permute_north_american_phone,
    r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}": _permute_north_american_phone,
    r"\+[2-9](?:[ -]?\d){8,14}": _permute_international_phone,
    r"\d{3}-\d\d-\d{4}": _permute_social_security_number,
    r"\d{1,3}(?:\.\d{1,3}){3}": _permute_ip_address,
    r"\d{4}-\d\d-\d\d": partial(_permute_date, "yyyy-MM-dd"),
    r"\d\d/\d\d/\d{4}": partial(_permute_date, "MM/dd/yyyy"),
    r"\d\d\.\d\d\.\d{4}": partial(_permute_date, "dd.MM.yyyy"),
    rf"{_MONTH} [1-9]\d?, \d{{4}}": partial(_permute_date, "MMMM d, yyyy"),
}

# A match must not be part of a longer word or decimal number, but a date may be followed by a time.
_PII_PATTERN = rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{'|'.join(_PII_HANDLERS)})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def pseudonymize_value(value: Column) -> Column:
        candidates = [
            F.when(value.rlike(rf"\A(?:{pattern})\z"), handler(value, cipher))
            for pattern, handler in _PII_HANDLERS.items()
        ]
        return F.struct(value.alias("old"), F.coalesce(*candidates).alias("new"))

    # Every PII value contains a digit or "@", and prefiltering on those is much cheaper than the full regex.
    matches = F.when(
        F.col("text").rlike("[0-9@]"), _extract_matches(F.col("text"), _PII_PATTERN)
    ).otherwise(F.array())
    annotated_df = docs.select(
        F.struct("*").alias("doc"),
        F.transform(matches, pseudonymize_value).alias("values"),
    )
    text = F.col("doc.text")
    replacements = F.transform(
        "values", lambda value: F.coalesce(value["new"], value["old"])
    )
    doc = (
        F.col("doc")
        .withField(
            "text",
            F.when(
                F.size("values") > 0, _replace_matches(text, _PII_PATTERN, replacements)
            ).otherwise(text),
        )
        .withField(
            "values_replaced", F.size(F.array_compact("values.new")).cast("long")
        )
    )
    return annotated_df.select(doc.alias("doc")).select("doc.*")


def _permute_alphanumerics(
    value: Column, cipher: FeistelCipher, tweak: Column
) -> Column:
    """Permute alphanumeric characters, mapping digits to digits and letters to letters of the same case."""

    def get_ascii_offset(character: Column) -> Column:
        return (
            F.when(character <= "9", ord("0"))
            .when(character <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    def encode_digit(character: Column) -> Column:
        return digit(
            F.ascii(character) - get_ascii_offset(character),
            F.when(character <= "9", 10).otherwise(26),
        )

    characters = _extract_matches(value, _ALPHANUMERIC)
    digits = F.transform(characters, encode_digit)
    permuted = F.zip_with(
        cipher(digits, tweak),
        characters,
        lambda number, character: F.char(number + get_ascii_offset(character)),
    )
    return _replace_matches(value, _ALPHANUMERIC, permuted)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``text``, in order, with the elements of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str) -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _decode_base36(character: Column) -> Column:
    return F.conv(character, 36, 10).cast("int")

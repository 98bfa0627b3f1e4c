"""Parsers for numeric strings.

Each source has its own number format, and the same string can mean different things: ``12.5`` is
12.5 in the ledger but 125 in the statistics tables. Each format therefore has its own parser. All
of them return null for unparseable input and never raise, regardless of the session's ANSI mode.

The parsers rely on Spark's cast to validate the order of digits, signs and decimal points. They
only guard against other characters, since the cast would also accept ``1d`` or ``NaN``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    trim,
    when,
)

# Values of this magnitude or more are parse errors, not amounts. Both decimal types max out just
# below it.
MAX_MAGNITUDE = 10**15
MONEY_TYPE = "decimal(17,2)"
# A scale of 20 keeps all 17 significant digits of any double large enough to affect a sum of cents.
HIGH_PRECISION_DECIMAL = "decimal(35,20)"

_INVALID_AMOUNT_CHARS = "[^0-9,. -]"


def parse_ledger_amount(text: Column | str) -> Column:
    """Parse a ledger amount as an exact decimal, inferring the decimal mark from the suffix.

    A comma or dot before the last one or two digits is the decimal mark; otherwise all marks are
    thousands separators. Two limitations are deliberate, and ``ledger_amount_audit`` counts both:
    ``1 234,56`` is unparseable, and negatives in parentheses or with U+2212 lose their sign.
    """
    normalized = _replace(text, {"\N{NO-BREAK SPACE}": " "})
    ascii_spaced = regexp_replace(normalized, r"(?U)[\s\x{200B}]", " ")
    stripped = regexp_replace(ascii_spaced, _INVALID_AMOUNT_CHARS, "")
    # Few rows contain invalid characters, and checking is cheaper than the two regex replacements.
    return _parse_with_inferred_decimal_mark(
        trim(
            when(normalized.rlike(_INVALID_AMOUNT_CHARS), stripped).otherwise(
                normalized
            )
        )
    )


def parse_amount_lenient(text: Column | str) -> Column:
    """Parse a ledger amount on a best-effort basis.

    Unlike ``parse_ledger_amount``, this handles spaces before a decimal mark, ``500,-`` for whole
    kroner, exponents, and credit notes marked by parentheses, U+2212 or a trailing hyphen.
    """
    numeric_text = regexp_substr(text, lit(r"(?s)[0-9](?:.*[0-9])?"))
    magnitude = when(
        numeric_text.rlike("[0-9][eE][+]?[0-9]"), numeric_text.try_cast(MONEY_TYPE)
    ).otherwise(
        _parse_with_inferred_decimal_mark(regexp_replace(numeric_text, "[^0-9,.]", ""))
    )
    is_credit = rlike(text, lit("(?<!,)-|[(\N{MINUS SIGN}]"))
    return when(is_credit, -magnitude).otherwise(magnitude)


def parse_european_number(text: Column | str) -> Column:
    """Parse a statistics value with a decimal comma and dot or whitespace thousands separators."""
    normalized = _normalize_decimal_comma(regexp_replace(text, r"(?U)\s", ""))
    is_numeric = _full_match(text, r"(?U)[\s.,+-]*+[0-9][0-9.,\seE+-]*+")
    return _null_if_out_of_range(when(is_numeric, normalized.try_cast("double")))


def parse_accounting_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal-comma value whose negatives use a hyphen, U+2212 or enclosing parentheses.

    Units such as ``%`` are ignored. Parentheses count only as the very first and last characters.
    """
    normalized = _normalize_decimal_comma(_replace(text, {"\N{MINUS SIGN}": "-"}))
    number = regexp_replace(normalized, "[^0-9.-]", "").try_cast(data_type)
    signed = when(text.like("(%)"), -F.abs(number)).otherwise(number)
    # Check for a digit first: about half of all cells are marked missing and failed casts are slow.
    return _null_if_out_of_range(when(text.rlike("[0-9]"), signed))


def decimal_comma_number(text: Column | str) -> Column:
    """Parse a semicolon-delimited file's field: thousands dots, decimal comma, no exponent."""
    return when(
        _full_match(text, "[0-9.,+-]++"),
        _normalize_decimal_comma(text).try_cast("double"),
    )


def decimal_point_number(text: Column | str) -> Column:
    """Parse a standard float string: decimal point, optional exponent, or infinity."""
    is_numeric = _full_match(text, r"\s*+[+-]?(?:[0-9.eE+-]++|(?i:inf|infinity))\s*+")
    return when(is_numeric, trim(text).try_cast("double"))


def whole_number(text: Column | str, data_type: str) -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return when(_full_match(text, " *+[+-]?[0-9]++ *+"), trim(text).try_cast(data_type))


def _parse_with_inferred_decimal_mark(text: Column) -> Column:
    """Parse an amount, taking a comma or dot before the last one or two digits as decimal mark."""
    normalized = (
        when(text.rlike(",[0-9]{1,2}$"), _normalize_decimal_comma(text))
        .when(text.rlike(r"\.[0-9]{1,2}$"), _replace(text, {",": ""}))
        .otherwise(_replace(text, {" ": "", ",": "", ".": ""}))
    )
    return normalized.try_cast(MONEY_TYPE)


def _full_match(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def _replace(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order, which is faster than ``translate`` or a regex."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _normalize_decimal_comma(text: Column | str) -> Column:
    return _replace(text, {".": "", ",": "."})


def _null_if_out_of_range(number: Column) -> Column:
    return when((number > -MAX_MAGNITUDE) & (number < MAX_MAGNITUDE), number)

"""Test column expressions on hand-picked string and numeric inputs."""

import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from spendpanel.functions import arithmetic, distributions, numbers, text
from tests.helpers import assert_same_rows, collect_tuples

# Synthetic inputs with the expected output of the European, accounting and ledger parsers.
NUMBER_PARSING_CASES = [
    ("1.234,56", 1234.56, 1234.56, 1234.56),
    ("1,234.56", 1.23456, 1.23456, 1234.56),
    ("1 234,56", 1234.56, 1234.56, None),
    ("1\N{NO-BREAK SPACE}234", 1234.0, 1234.0, 1234.0),
    ("1\N{ZERO WIDTH SPACE}234,5", None, 1234.5, None),
    ("1,234", 1.234, 1.234, 1234.0),
    ("12.5", 125.0, 125.0, 12.5),
    ("0.125", 125.0, 125.0, 125.0),
    ("kr 500", None, 500.0, 500.0),
    ("500,-", None, None, None),
    ("-7,5", -7.5, -7.5, -7.5),
    ("\N{MINUS SIGN}7,5", None, -7.5, 7.5),
    ("(7,5)", None, -7.5, 7.5),
    ("(-7,5)", None, -7.5, -7.5),
    (" (7,5)", None, 7.5, 7.5),
    ("1.25E+05", 12500000.0, 12505.0, 12505.0),
    ("7,5\n", 7.5, 7.5, 7.5),
    ("7d", None, 7.0, 7.0),
    ("1" + "0" * 15, None, None, None),
    ("9" * 400, None, None, None),
    ("0" * 60 + "7", 7.0, 7.0, 7.0),
    ("\N{ARABIC-INDIC DIGIT ONE}", None, None, None),
    *((value, None, None, None) for value in (".", "..", "", "-", "NaN", None)),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_source_specific_number_formats(table, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cell = col("cell")
    df = table("cell string", [row[:1] for row in NUMBER_PARSING_CASES]).repartition(2)
    actual = df.select(
        cell,
        numbers.parse_european_number(cell),
        numbers.parse_accounting_number(cell),
        numbers.parse_ledger_amount(cell).cast("double"),
    )
    assert_same_rows(actual, NUMBER_PARSING_CASES)


def reference_parse_number(cell: str) -> tuple:
    """Apply pure-Python versions of the six parsers, each validating its full grammar."""
    digits = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
    exponent = "([eE][+-]?[0-9]+)?"

    def try_parse(value, pattern, limit=None):
        if re.fullmatch(pattern, value) and (
            limit is None or abs(float(value)) < limit
        ):
            return float(value)
        return None

    normalized = cell.replace(".", "").replace(",", ".")
    signed = re.sub("[^0-9.-]", "", normalized.replace("\N{MINUS SIGN}", "-"))
    if cell.startswith("(") and cell.endswith(")") and not signed.startswith("-"):
        signed = "-" + signed
    amount = re.sub(
        "[^0-9,. -]", "", re.sub(r"[\s\N{ZERO WIDTH SPACE}]", " ", cell)
    ).strip()
    if re.search(",[0-9]{1,2}$", amount):
        amount = amount.replace(".", "").replace(",", ".")
    else:
        amount = re.sub(
            "," if re.search(r"\.[0-9]{1,2}$", amount) else "[ ,.]", "", amount
        )
    return (
        try_parse(amount.strip(), f"-?{digits}", 1e15),
        try_parse(re.sub(r"\s", "", normalized), f"[+-]?{digits}{exponent}", 1e15),
        try_parse(signed, f"-?{digits}", 1e15),
        try_parse(normalized, f"[+-]?{digits}"),
        try_parse(
            cell.strip(" \t\n\v\f\r"), f"(?i)[+-]?({digits}{exponent}|inf|infinity)"
        ),
        try_parse(cell.strip(" "), "[+-]?[0-9]+", 2**31),
    )


def test_parsers_match_reference_on_random_strings(table):
    # Fuzz inputs built from number fragments and typical noise characters.
    tokens = [
        *"0159" * 3,
        "250",
        *".,-" * 3,
        *" +eEd()\t\n\v\xa0",
        "Inf",
        "inity",
        "NaN",
    ]
    tokens += ["\N{MINUS SIGN}", "\N{ZERO WIDTH SPACE}", "\N{FULLWIDTH DIGIT ONE}"]
    rng = random.Random(0)
    inputs = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(40_000)}
    cell = col("cell")
    df = table("cell string", zip(inputs)).repartition(4)
    actual = df.select(
        cell,
        numbers.parse_ledger_amount(cell).cast("double"),
        numbers.parse_european_number(cell),
        numbers.parse_accounting_number(cell, numbers.HIGH_PRECISION_DECIMAL).cast(
            "double"
        ),
        numbers.decimal_comma_number(cell),
        numbers.decimal_point_number(cell),
        numbers.whole_number(cell, "int"),
    )
    assert [
        row
        for row in collect_tuples(actual)
        if row[1:] != reference_parse_number(row[0])
    ] == []


def test_lenient_amount_parser_preserves_sign_and_magnitude(table):
    rows = [
        ("1 234,56", 1234.56),
        ("1.500,-", 1500.0),
        ("kr. 50", 50.0),
        ("1.25E+05", 125000.0),
    ]
    rows += [
        (credit, -7.5) for credit in ("(7,5)", "\N{MINUS SIGN}7,5", "7,5-", "-kr 7.50")
    ]
    rows += [("500,--", -500.0), ("-", None), (None, None)]
    df = table("cell string", [row[:1] for row in rows])
    assert_same_rows(
        df.select("cell", numbers.parse_amount_lenient("cell").cast("double")), rows
    )


def test_key_normalization_is_unicode_aware(table):
    rows = [
        ("\xa0Øvre \t Ål\x85", "\xa0ØVRE \t ÅL\x85", "ØVRE \t ÅL", "øvre ål"),
        ("Straße ", "STRASSE ", "STRASSE", "straße"),
        ("ΟΔΟΣ", "ΟΔΟΣ", "ΟΔΟΣ", "οδος"),
        ("\u200bA", "\u200bA", "\u200bA", "\u200ba"),
        (None, None, None, None),
    ]
    df = table("name string", [row[:1] for row in rows])
    keys = (key_fn("name") for key_fn in (text.upper_key, text.panel_key, text.mun_key))
    assert_same_rows(df.select("name", *keys), rows)


def test_fingerprint_distinguishes_nulls_and_field_boundaries(table):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), ('a","', "")]
    fingerprints = collect_tuples(
        table("x string, y string", rows * 2).select(text.fingerprint(["x", "y"]))
    )
    assert len(set(fingerprints)) == len(rows)


def test_ratios_are_rounded_exactly(table):
    rng = random.Random(0)
    cents = [(1, 32), (3, 32), (-1, 32), (3, -32), (0, 5), (10**12, 1)]
    for _ in range(300):
        scale = rng.randint(1, 10**12)
        tie = 2 * rng.randint(-12000, 12000) + 1
        cents.append(
            (scale * tie + rng.randint(-1, 1), scale * rng.choice([20000, -20000]))
        )
    rows = [
        (Decimal(a) / 100, Decimal(b) / 100, float(round(Fraction(a, b), 4)))
        for a, b in cents
    ]
    rows.append((Decimal(1), Decimal(0), None))
    df = table("part decimal(27,2), total decimal(37,2)", [row[:2] for row in rows])
    ratio = arithmetic.rounded_ratio(col("part"), col("total"))
    assert collect_tuples(df.select("*", ratio)) == rows


def test_arithmetic_propagates_nulls(table):
    rows = [
        (None, None, None, None),
        (math.nan, None, None, None),
        (math.inf, 1.0, None, -1.0),
        (-2.0, 0.0, -2.0, None),
        (0.0, 0.0, 0.0, None),
        (0.5, 0.5, 0.5, 1.0),
    ]
    x = arithmetic.nan_as_null(col("x"))
    actual = table("x double", [row[:1] for row in rows]).select(
        arithmetic.clamp(x),
        arithmetic.finite_or_null(col("x")),
        arithmetic.growth_rate(lit(1), x),
    )
    assert collect_tuples(actual) == [row[1:] for row in rows]


def test_tail_probabilities_match_tabulated_critical_values(spark):
    actual = spark.range(1).select(
        distributions.chi_squared_upper_tail(lit(7.814728), lit(3)),
        distributions.t_two_sided_p_value(lit(-2.228139), lit(10)),
        distributions.f_upper_tail(lit(3.098391), lit(3), lit(20)),
        distributions.t_two_sided_p_value(lit(1.959964), lit(10**8)),
        distributions.t_two_sided_p_value(lit(0.0), lit(10)),
        distributions.t_two_sided_p_value(lit(500.0), lit(10**6)),
        distributions.chi_squared_upper_tail(lit(0.0), lit(3)),
        distributions.chi_squared_upper_tail(lit(1e12), lit(3)),
        distributions.f_upper_tail(lit(1.0), lit(10**8), lit(10**8)),
        distributions.t_two_sided_p_value(lit(None), lit(10)),
    )
    expected = (0.05, 0.05, 0.05, 0.05, 1.0, 0.0, 1.0, 0.0, 0.5, None)
    assert_same_rows(actual, [expected], tolerance=1e-6)

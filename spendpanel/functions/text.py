"""String trimming, normalized join keys for names, and row fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    to_json,
    trim,
    unhex,
    upper,
)

# Code points with the Unicode White_Space property, which excludes U+200B (zero-width space).
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace, including no-break spaces, from both ends."""
    return btrim(text, lit(WHITESPACE))


def trim_padding(text: Column | str) -> Column:
    """Strip the spaces and tabs that pad fields of delimited files."""
    return btrim(text, lit(" \t"))


def upper_key(name: Column | str) -> Column:
    """Build the join key for elections: uppercased, not trimmed."""
    return upper(name)


def panel_key(name: Column | str) -> Column:
    """Build the join key for the loyalty panel: uppercased and trimmed."""
    return trim_whitespace(upper(name))


def mun_key(name: Column | str) -> Column:
    """Build the join key for the models: lowercased and trimmed, with whitespace collapsed."""
    return trim(regexp_replace(lower(name), r"(?U)\s+", " "))


def strip_parenthetical(label: Column | str) -> Column:
    """Remove text from the first ``(`` to the last ``)`` and preceding whitespace, then trim."""
    return trim_whitespace(regexp_replace(label, r"(?Us)\s*+\(.*\)", ""))


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the columns with SHA-256, so duplicates can be found by shuffling 32 bytes per row.

    The values are serialized as a JSON array, which keeps nulls and field boundaries unambiguous.
    """
    values = expr(f"array({', '.join(f'string(`{name}`)' for name in columns)})")
    return unhex(sha2(to_json(values), 256))

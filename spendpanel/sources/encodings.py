"""Detect whether files use UTF-8 or a single-byte encoding, and decode the latter.

Spreadsheets and legacy systems write Windows-1252. Reading it as UTF-8 would silently turn every
Æ, Ø and Å into the same replacement character, so names containing them would no longer match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    length,
    octet_length,
    translate,
    when,
)

UTF_8, WINDOWS_WESTERN = "utf-8", "cp1252"

_ALL_BYTES = bytes(range(256))


def score_utf8_validity(line: Column) -> Column:
    """Return 1 for valid UTF-8 with multibyte characters, -1 for invalid UTF-8 and 0 for ASCII."""
    has_multibyte_chars = octet_length(line) > length(line)
    return when(is_valid_utf8(line), has_multibyte_chars.cast("int")).otherwise(-1)


def decode_single_byte(line: Column, encoding: str) -> Column:
    """Decode a line's bytes with any single-byte Python codec that extends ASCII.

    Latin-1 is the only such encoding Spark supports, so the line is decoded as Latin-1 and the
    characters that differ in ``encoding`` are then translated.
    """
    latin1_chars = _ALL_BYTES.decode("latin-1")
    target_chars = _ALL_BYTES.decode(encoding, "replace")
    if (
        len(target_chars) != len(latin1_chars)
        or target_chars[:128] != latin1_chars[:128]
        or len(set(target_chars[128:])) == 1
    ):
        raise ValueError(f"{encoding} is not a one-byte extension of ASCII")
    char_map = {
        old: new
        for old, new in zip(latin1_chars, target_chars, strict=True)
        if old != new
    }
    text = decode(line.cast("binary"), "ISO-8859-1")
    return translate(text, "".join(char_map), "".join(char_map.values()))

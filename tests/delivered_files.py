"""A slow, character-by-character reference parser used to validate loads of delivered files."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass
class ParsedLine:
    file_id: int
    number: int
    raw: str
    header: list[str] | None
    fields: list[str] | None

    @property
    def fits_header(self) -> bool:
        return bool(self.header and self.fields) and len(self.header) == len(
            self.fields
        )

    def text(self, place: int, padding: str = "") -> str | None:
        value = self.fields[place].strip(padding)
        return None if value in ("", "NA") else value


def split_line(line: str, delimiter: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == delimiter:
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def read_text(
    file_id: int, text: str, delimiter: str
) -> tuple[list[str] | None, list[ParsedLine]]:
    header_line, *data_lines = text.removeprefix(BOM).replace("\r\n", "\n").split("\n")
    header = split_line(header_line, delimiter)
    header = header and [field.strip(" \t") for field in header]
    non_empty_lines = (
        (line_no, raw) for line_no, raw in enumerate(data_lines, 2) if raw
    )
    return header, [
        ParsedLine(file_id, n, raw, header, split_line(raw, delimiter))
        for n, raw in non_empty_lines
    ]


def fetch_file_texts(duck, table_name: str) -> list[tuple[int, str]]:
    return duck.sql(
        f"SELECT file_id, coalesce(file_text, '') FROM {table_name}"
    ).fetchall()


def read_files(duck, table_name: str, delimiter: str) -> Iterator[ParsedLine]:
    for file_id, text in fetch_file_texts(duck, table_name):
        yield from read_text(file_id, text, delimiter)[1]


def number(text: str | None) -> float | None:
    normalized = (text or "").replace(".", "").replace(",", ".")
    return (
        float(normalized)
        if re.fullmatch(r"[+-]?(?=.*[0-9])[0-9]*\.?[0-9]*", normalized)
        else None
    )


def amount(text: str) -> float | None:
    cleaned = re.sub(
        "[^0-9,. -]", "", re.sub("[\\s\N{ZERO WIDTH SPACE}]", " ", text)
    ).strip()
    if re.search(r"\.[0-9]{1,2}$", cleaned):
        cleaned = cleaned.replace(",", "").replace(".", ",")
    elif not re.search(",[0-9]{1,2}$", cleaned):
        cleaned = re.sub("[ ,]", "", cleaned)
    return number(cleaned)


def summarize_file(text: str) -> tuple[str, int, int, float]:
    """Return the file type, accepted and rejected line counts, and control total."""
    header, lines = read_text(0, text, ";")
    if {"Kommunenavn", "Partikode", "Antall mandater"} <= set(header or ()):
        file_type, value_indices = "election", [header.index("Antall mandater")]
    else:
        header, lines = read_text(0, text, ",")
        years = [
            re.fullmatch("X?[0-9]{4}", name) and name[-4:] for name in header or ()
        ]
        if any(years) and "Municipality" in header:
            file_type, value_indices = "cost", {
                years.index(year) for year in years if year
            }
        elif len(years) == 23:
            file_type, value_indices = "ledger", [9]
        else:
            return "unknown", 0, len(lines), 0.0
    parse_value = {
        "election": lambda field: number(field.strip(" \t")),
        "cost": lambda field: number(re.sub(r"\s", "", field)),
        "ledger": amount,
    }[file_type]
    valid_rows = [line.fields for line in lines if line.fits_header]
    total = math.fsum(
        parse_value(fields[i]) or 0 for fields in valid_rows for i in value_indices
    )
    return file_type, len(valid_rows), len(lines) - len(valid_rows), total


def summarize_delivered_files(duck) -> list[tuple]:
    table_names = ("ledger_files", "cost_files", "election_files")
    return [
        (name, file_id, *summarize_file(text))
        for name in table_names
        for file_id, text in fetch_file_texts(duck, name)
    ]


def election_rows(duck) -> list[tuple]:
    rows = []
    for line in read_files(duck, "election_files", ";"):
        if line.fits_header:
            municipality, party, *numeric_fields = (
                (
                    line.text(line.header.index(column), " \t")
                    if column in line.header
                    else None
                )
                for column in (
                    "Kommunenavn",
                    "Partikode",
                    "Stemmer",
                    "Andel",
                    "Antall mandater",
                )
            )
            rows.append(
                (
                    line.file_id,
                    line.number,
                    municipality,
                    party,
                    *map(number, numeric_fields),
                )
            )
    return rows

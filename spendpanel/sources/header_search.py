"""Detect the header in files exported from a spreadsheet or a statistics portal.

These files start with a title, and their separator and column names depend on the sender's settings
and language. The header is therefore identified by the column names it contains rather than by its
line number.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    exists,
    lit,
    lower,
    map_from_arrays,
    nvl,
    size,
    transform,
    try_element_at,
)

YEAR_HEADER_PATTERN = r"\A[xX]?([0-9]{4})\z"
SEPARATORS = ",;\t"

# Matches the "sep=" line that spreadsheets use to declare their separator.
_SEPARATOR_HINT_PATTERN = r'(?i)\A"?sep=."?\z'


@dataclass(frozen=True)
class HeaderSearch:
    """Header criteria: the first line with all ``names`` and, if ``has_years``, a year column.

    The header may use any of the ``SEPARATORS``. Matching is case-insensitive, and ``aliases`` maps
    alternative spellings to canonical names. If neither names nor years are required, only a
    separator hint may precede the header.
    """

    names: Sequence[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    has_years: bool = False

    def is_worth_splitting(self, line: Column) -> Column:
        """Return a cheap prefilter that matches every header and few other lines."""
        if not self.names:
            return ~line.rlike(_SEPARATOR_HINT_PATTERN)
        spellings = [
            spelling
            for spelling, name in self._meanings().items()
            if name == self.names[0]
        ]
        return lower(line).rlike("|".join(rf"\Q{spelling}\E" for spelling in spellings))

    def respelled(self, header: Column) -> Column:
        """Normalize a header by replacing known spellings with their canonical names."""
        canonical_names = self._meanings()
        if not canonical_names:
            return header
        lookup = map_from_arrays(
            lit(list(canonical_names)), lit(list(canonical_names.values()))
        )
        return transform(
            header, lambda name: nvl(try_element_at(lookup, lower(name)), name)
        )

    def fits(self, header: Column) -> Column:
        """Check whether a normalized header contains all required columns."""
        missing_names = array_except(
            lit(list(self.names)).cast("array<string>"), header
        )
        has_year = (
            exists(header, lambda name: name.rlike(YEAR_HEADER_PATTERN))
            if self.has_years
            else True
        )
        return coalesce((size(missing_names) == 0) & has_year, lit(False))

    def _meanings(self) -> dict[str, str]:
        canonical_names = {name: name for name in self.names} | dict(self.aliases)
        return {spelling.lower(): name for spelling, name in canonical_names.items()}

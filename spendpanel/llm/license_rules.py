"""Sentence patterns and matching rules for license detection."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a license.

    An ID ending in ``?`` is optional.
    """

    license: str
    category: str
    sentences: str


# Prefilter: every sentence below contains one of these, so texts with none can skip splitting.
CUE_KEYWORDS = (
    "licen copyright © under governed reserved permission redistribut warrant liable software"
    " domain gnu mpl"
).split()
# These categories are assigned only if the text has no ambiguous license statement.
FREE_CATEGORIES = ("permissive", "public_domain")

# Patterns match normalized sentences: lowercased, "licence" spelled "license", "v" or "version"
# removed before a number, and punctuation collapsed to single spaces except for dots in numbers.
LICENSE_INTRO_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|it) under|governed by"
    r"|subject to|^license|spdx license identifier) (?:either )?(?:the terms of )?(?:the |an? )?"
    r"|^(?=(?:gnu|mozilla) (?:\w+ ){1,3}license \d)"
)
_GPL = r"(?:general public license|gpl)"
_VERSION_PREFIX = r"(?: as published by the free software foundation)?(?: either)? "
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*(?: works)?)"
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Versioned licenses as (name, category, pattern, versions), most restrictive first.
_VERSIONED_LICENSES = (
    ("CC-BY-NC-ND", "non_commercial", f"{_CC_BY} {_NC} {_ND}", _CC_VERSIONS),
    ("CC-BY-NC-SA", "non_commercial", f"{_CC_BY} {_NC} {_SA}", _CC_VERSIONS),
    ("CC-BY-NC", "non_commercial", f"{_CC_BY} {_NC}", _CC_VERSIONS),
    ("CC-BY-ND", "no_derivatives", f"{_CC_BY} {_ND}", _CC_VERSIONS),
    ("AGPL", "copyleft", f"(?:gnu )?(?:affero {_GPL}|agpl)", "1.0 3.0"),
    ("GPL", "copyleft", f"(?:gnu )?{_GPL}", "1.0 2.0 3.0"),
    ("LGPL", "copyleft", f"(?:gnu )?(?:(?:lesser|library) {_GPL}|lgpl)", "2.0 2.1 3.0"),
    (
        "GFDL",
        "copyleft",
        "(?:gnu )?(?:free documentation license|g?fdl)",
        "1.1 1.2 1.3",
    ),
    ("MPL", "copyleft", "(?:mozilla public license|mpl)", "1.0 1.1 2.0"),
    ("CC-BY-SA", "copyleft", f"{_CC_BY} {_SA}", _CC_VERSIONS),
    ("CC-BY", "permissive", _CC_BY, _CC_VERSIONS),
)


def _iter_version_rules() -> Iterator[tuple[LicenseRule, str]]:
    """Yield a (rule, pattern) pair for each license version, then an unversioned fallback."""
    for name, category, pattern, versions in _VERSIONED_LICENSES:
        version_suffixes = {
            f"{name}-{version}": _VERSION_PREFIX
            + rf"(?:{re.escape(version)}|{re.escape(version.removesuffix('.0'))})(?![.\d])"
            for version in reversed(versions.split())
        }
        for license_id, suffix in (version_suffixes | {name: ""}).items():
            sentence_id = re.sub(r"\W", "_", license_id.removesuffix(".0").lower())
            yield LicenseRule(license_id, category, sentence_id), pattern + suffix


# License names that can follow LICENSE_INTRO_PATTERN. At a given position, the first match wins.
LICENSE_NAME_PATTERNS = {
    **{rule.sentences: pattern for rule, pattern in _iter_version_rules()},
    "apache_2": r"apache (?:software )?(?:license )?2(?:\.0)?",
    "mit": r"mit",
    "isc": r"isc",
    "bsd_3": r"bsd 3 clause|3 clause bsd|(?:new|modified) bsd",
    "bsd_2": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "cc_zero": r"cc0|creative commons zero",
}
# Words that negate or qualify a license statement later in the same sentence.
NEGATION_PATTERN = r"not|\w+n t|cannot|never|no|none|nothing|neither|nor|formerly|previously|if|whether"
# Words that indicate additional terms when they appear alongside a recognized license statement.
OTHER_TERMS_PATTERN = (
    r"[al]?gpl|mpl|public license|cc by|proprietary|(?:non ?)?commercial\w*|commons clause"
    r"|no ?deriv\w*|share ?alike"
    r"|(?:personal|private|research|academic|educational) (?:use|purposes?)"
)

# Phrases from standard license notices.
PHRASE_PATTERNS = {
    "gpl_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gpl_details": r"see the gnu (?:lesser |affero |library )?general public license for more",
    "gpl_copy": r"you should have received a copy of the gnu",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"software distributed under the license is distributed on an as is basis",
    "apache_details": r"see the license for the specific language governing permissions",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "as_is": r"software is provided (?:by (?:\w+ ){1,12}?)?as is",
    "no_liability": r"in no event shall (?:\w+ ){1,12}?be liable",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?:is in|placed in|released into|dedicated to) the public domain",
    "rights_reserved": r"all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}

# Order matters: each rule consumes the sentences it matches, so longer rules precede those they
# contain. "All rights reserved" comes last because many free licenses also start with it.
# License names follow SPDX.
RULES = (
    *(rule for rule, _ in _iter_version_rules()),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "apache_2 apache_copy? apache_as_is? apache_details?",
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary as_is",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition as_is? no_liability?"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc_grant as_is no_liability?"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights_reserved"),
)

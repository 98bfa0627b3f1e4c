"""Test license detection based on ordered sentence patterns."""

import random

from spendpanel.llm.license_rules import (
    FREE_CATEGORIES,
    LICENSE_NAME_PATTERNS,
    PHRASE_PATTERNS,
    RULES,
)
from spendpanel.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text

# Abridged standard license notices with fictitious copyright holders.
BSD_LICENSE_LINES = [
    "Copyright (c) 2020 Nobody Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Nobody may be used to endorse or promote products derived from this"
    " software.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]
MIT = [
    "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
]
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or any later version."""

LICENSE_NOTICE_CASES = {
    "\n".join(BSD_LICENSE_LINES): ["BSD-3-Clause"],
    "\n".join(BSD_LICENSE_LINES[:4] + BSD_LICENSE_LINES[5:]): ["BSD-2-Clause"],
    "/* " + "\n *\n * ".join(MIT) + " */": ["MIT"],
    " ".join(reversed(MIT)): [],
    " Something else stands between. ".join(MIT): [],
    GPL: ["GPL-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Released under LGPLv2.1": ["LGPL-2.1"],
    "LICENCED  UNDER THE APACHE LICENCE, V2.0.": ["Apache-2.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Read it.": [
        "MPL-2.0"
    ],
    "junk### |\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "// SPDX-License-Identifier: BSD-2-Clause\ncode()": ["BSD-2-Clause"],
    "All rights reserved. Released under the MIT License. Released under the MIT License.": [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ],
    "This is not licensed under the MIT License.": [],
    "Die Lizenz mit der licence kommt.": [],
    generate_text(0, 100_000) + "\nReleased under the MIT License.": ["MIT"],
}


def test_identifies_licenses_from_notice_sentences(documents):
    results = collect_dicts(
        scan_licenses(documents(enumerate(LICENSE_NOTICE_CASES))).orderBy("doc_id")
    )
    assert [row["licenses"] for row in results] == list(LICENSE_NOTICE_CASES.values())
    assert all(row["license"] == [*row["licenses"], "UNKNOWN"][0] for row in results)
    assert [results[n]["category"] for n in (0, 3, 5)] == [
        "permissive",
        "unknown",
        "copyleft",
    ]
    assert results[4]["sentence_ids"] == ["mit_grant", "text", "mit_condition"]
    assert results[-1]["sentence_ids"] == ["text", "mit"]


def test_classifies_ambiguous_notices_conservatively_and_parses_versions(documents):
    expected = {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": "GPL-3.0",
        "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)\nif a and b: pass": "GPL-2.0",
        "SPDX-License-Identifier: MIT AND LicenseRef-Other": "UNKNOWN",
        "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception\nif a and b: pass": "Apache-2.0",
        "SPDX-License-Identifier: Apache-2.0 WITH Commons-Clause": "UNKNOWN",
        "Released under the MIT License and the GNU GPL v2.": "GPL-2.0",
        "Released under the MIT License, for non-commercial use only.": "UNKNOWN",
        "Released under the MIT License. The images are licensed under other terms.": "UNKNOWN",
        "This file isn't licensed under the MIT License.": "UNKNOWN",
        "Nothing here is in the public domain. All rights reserved.": RULES[-1].license,
        "Licensed under the Apache License 2.0; you may not use it otherwise.": "Apache-2.0",
        "Licensed under the GNU Affero General Public License version 1.": "AGPL-1.0",
        "Licensed under the GNU Affero General Public License.": "AGPL",
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 2.5 licence.": "CC-BY-NC-2.5",
        "Licensed under CC BY 2.0.": "CC-BY-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "LGPL-3.0",
        "GNU Free Documentation License\n Version 1.3, 3 November 2008": "GFDL-1.3",
        "MOZILLA PUBLIC LICENSE\n Version 1.1\n\nSome terms. All Rights Reserved.": "MPL-1.1",
    }
    licenses_df = scan_licenses(documents(enumerate(expected))).select(
        "doc_id", "license"
    )
    assert_same_rows(licenses_df, list(enumerate(expected.values())))


def reference_licenses(sentence_ids):
    """Return (primary license, all licenses), applying rules in order and consuming matched IDs."""
    remaining_ids = list(sentence_ids)
    matched_licenses = {}
    for rule in RULES:
        for start in range(len(remaining_ids)):
            end = start
            for expected_id in rule.sentences.split():
                if remaining_ids[end : end + 1] == [expected_id.rstrip("?")]:
                    end += 1
                elif not expected_id.endswith("?"):
                    break
            else:
                remaining_ids[start:end] = [None] * (end - start)
                matched_licenses[rule.license] = rule.category
    primary_license, category = next(iter(matched_licenses.items()), ("UNKNOWN", None))
    return (
        "UNKNOWN"
        if category in FREE_CATEGORIES and "doubt" in remaining_ids
        else primary_license
    ), list(matched_licenses)


def test_shuffled_sentences_match_reference(documents):
    names = "bsd_grant bsd_source bsd_binary bsd_endorsement as_is mit_grant mit_condition".split()
    sentences = {
        "rights_reserved": "All rights reserved.",
        **dict(zip(names, BSD_LICENSE_LINES[1:] + MIT)),
    }
    sentences |= {
        "text": "Nice weather today.",
        "doubt": "It is not released under the GPL.",
    }
    sentences |= {
        "isc": "Released under the ISC licence.",
        "cc_by_nd_3": "License: CC BY-ND 3.0.",
    }
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(300):
        shuffled = sorted(
            enumerate(sentences), key=lambda entry: rng.gauss(entry[0], doc_id % 4 / 2)
        )
        sampled_ids = [name for _, name in shuffled if rng.random() < 0.75]
        rows.append((doc_id, "\n".join(map(sentences.get, sampled_ids))))
        expected.append((doc_id, *reference_licenses(sampled_ids)))
    assert len({tuple(licenses) for *_, licenses in expected}) > 20
    licenses_df = scan_licenses(documents(rows))
    assert_same_rows(licenses_df.select("doc_id", "license", "licenses"), expected)


def test_ordinary_texts_have_no_license(documents):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "The software is simple. It runs under water. Seats are reserved."),
    ]
    expected = [(doc_id, "NONE", "none", [], []) for doc_id, _ in rows]
    assert_same_rows(scan_licenses(documents(rows)), expected)


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_ids <= {*LICENSE_NAME_PATTERNS, *PHRASE_PATTERNS}

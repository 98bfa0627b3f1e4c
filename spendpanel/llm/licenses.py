"""Sentence-based license detection using only built-in DataFrame functions.

Each text is split into sentences, which are normalized and mapped to the IDs of known license
sentences. The resulting sequence is matched against ordered rules (German, Manabe and Inoue,
"A Sentence-Matching Method for Automatic License Identification", 2010).
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from spendpanel.llm.corpus import let, texts
from spendpanel.llm.license_rules import (
    CUE_KEYWORDS,
    FREE_CATEGORIES,
    LICENSE_INTRO_PATTERN,
    LICENSE_NAME_PATTERNS,
    NEGATION_PATTERN,
    OTHER_TERMS_PATTERN,
    PHRASE_PATTERNS,
    RULES,
    LicenseRule,
)

NO_LICENSE, UNKNOWN_LICENSE = "NONE", "UNKNOWN"

_COMMENT_PREFIX = r"(?m)^[ \t]*+(?:[/*#;%!-]++|<!--)"
_SPDX_LINE = r"SPDX-License-Identifier:.*"
_SENTENCE_BREAK = r"(?<=[.!?])(?<!\b(?:[vV]|Inc|Ltd|Co)\.)\s++|\n\s*\n|\n(?=\s*+(?:Licen|Released|This|SPDX))"
# SPDX operators that introduce another license. "WITH ... exception" is excluded because an
# exception only grants additional permissions.
_SPDX_OPERATOR = r"\b(?:and|or(?! later)|with(?! (?:\S+ ){0,3}exception))\b"
_AMBIGUOUS_ID = "doubt"
_NORMALIZATION_STEPS = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?:\bv(?:ersion|\.)?\s*+|(?<=gpl)v)(?=\d)", " "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]++", " "),
)


def scan_licenses(
    documents: DataFrame,
    name_patterns: Mapping[str, str] = LICENSE_NAME_PATTERNS,
    phrase_patterns: Mapping[str, str] = PHRASE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``licenses`` and ``sentence_ids`` per row.

    The full ``text`` is scanned. In ``sentence_ids``, ``text`` marks a run of non-license
    sentences, which no rule can span, and ``unknown`` marks an unrecognized license or copyright
    sentence. ``licenses`` lists the distinct matches in rule order. ``license`` is the first, and
    so the most restrictive, even if the text offers a choice. It is ``UNKNOWN`` if no rule matches,
    or if it would be a free license but a sentence is ambiguous (``doubt``): one that negates a
    license statement, names an unrecognized license, or adds other terms.

    Texts that are null, empty or have no license sentences get ``NONE`` and no sentence IDs. Null
    and duplicate ids are passed through, other columns are ignored, and empty input gives no rows.
    """

    def has_keyword(text: Column) -> Column:
        def contains_any(lowered: Column) -> Column:
            return reduce(or_, map(lowered.contains, keywords))

        return let(lower(text), contains_any)

    def classify_sentence(sentence: Column) -> Column:
        sentence_ids = let(
            _normalize_sentence(sentence),
            lambda normalized: _match_sentence_ids(
                normalized, name_patterns, phrase_patterns
            ),
        )
        return when(has_keyword(sentence), sentence_ids).when(
            sentence.rlike(r"\p{L}{2}"), "text"
        )

    text = col("text")
    cleaned_text = regexp_replace(
        regexp_replace(text, _COMMENT_PREFIX, ""), _SPDX_LINE, "$0\n\n"
    )
    sentences = split(cleaned_text, _SENTENCE_BREAK)
    sequence = when(
        has_keyword(text), concat_ws(" ", transform(sentences, classify_sentence))
    ).otherwise("")
    sequence = regexp_replace(sequence, r"^(?:text ?)++$|\btext (?=text\b)", "")
    sequences_df = texts(documents).select("doc_id", sequence.alias("sequence"))

    is_empty = col("sequence") == ""
    matched_licenses = when(is_empty, array()).otherwise(
        _apply_rules(col("sequence"), rules)
    )
    fallback = when(is_empty, NO_LICENSE).otherwise(UNKNOWN_LICENSE)
    free_licenses = [rule.license for rule in rules if rule.category in FREE_CATEGORIES]
    is_ambiguous = get("licenses", 0).isin(free_licenses) & col("sequence").contains(
        _AMBIGUOUS_ID
    )
    primary_license = coalesce(when(~is_ambiguous, get("licenses", 0)), fallback)
    category_by_license = {rule.license: rule.category for rule in rules}
    category_map = map_from_arrays(
        lit([*category_by_license]), lit([*category_by_license.values()])
    )
    return sequences_df.withColumn("licenses", matched_licenses).select(
        "doc_id",
        primary_license.alias("license"),
        coalesce(category_map[primary_license], lower(primary_license)).alias(
            "category"
        ),
        "licenses",
        regexp_extract_all("sequence", lit(r"\w+"), 0).alias("sentence_ids"),
    )


def _normalize_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, step: regexp_replace(text, *step),
            _NORMALIZATION_STEPS,
            lower(sentence),
        )
    )


def _match_sentence_ids(
    normalized: Column,
    name_patterns: Mapping[str, str],
    phrase_patterns: Mapping[str, str],
) -> Column:
    """Return the IDs matched in a normalized sentence, space-separated and in order.

    There can be several, since lines without a period are read as one sentence.
    """
    any_name = "|".join(name_patterns.values())
    statement_pattern = rf"\b(?:{LICENSE_INTRO_PATTERN})(?:{any_name})\b"
    known_pattern = rf"{statement_pattern}|\b(?:{'|'.join(phrase_patterns.values())})\b"
    negated_pattern = rf"\b(?:{NEGATION_PATTERN}) (?:\S+ ){{0,30}}?(?:{statement_pattern}|public domain)"

    def lookup_id(matched_text: Column) -> Column:
        def find_first_match(text: Column, patterns: Mapping[str, str]) -> Column:
            candidates = (
                when(text.rlike(f"^(?:{pattern})$"), key)
                for key, pattern in patterns.items()
            )
            return coalesce(*candidates)

        license_name = regexp_replace(matched_text, f"^(?:{LICENSE_INTRO_PATTERN})", "")
        name_id = let(license_name, lambda name: find_first_match(name, name_patterns))
        return coalesce(find_first_match(matched_text, phrase_patterns), name_id)

    def extract_ids(sentence: Column) -> Column:
        remainder = regexp_replace(sentence, known_pattern, "|")
        has_other_terms = remainder.rlike(
            rf"\b(?:{OTHER_TERMS_PATTERN})\b"
        ) & sentence.rlike(f"{statement_pattern}|public domain")
        ambiguous_id = when(
            has_other_terms | remainder.rlike("licensed under|spdx license identifier"),
            _AMBIGUOUS_ID,
        )
        matched_ids = transform(
            regexp_extract_all(sentence, lit(known_pattern), 0), lookup_id
        )
        fallback_id = when(sentence.rlike("licens|copyright"), "unknown").otherwise(
            "text"
        )
        return regexp_replace(
            concat_ws(" ", matched_ids, ambiguous_id), lit("^$"), fallback_id
        )

    # Prefix each additional license in an expression with "licensed under" so it matches too.
    conjunction_pattern = rf"\b(?:and|or)(?: under)?(?= (?:the )?(?:{any_name})\b)"
    expanded = (
        when(
            normalized.contains("spdx"),
            regexp_replace(normalized, _SPDX_OPERATOR, "licensed under"),
        )
        .when(
            normalized.rlike(statement_pattern),
            regexp_replace(normalized, conjunction_pattern, "licensed under"),
        )
        .otherwise(normalized)
    )
    return when(normalized.rlike(negated_pattern), _AMBIGUOUS_ID).otherwise(
        let(expanded, extract_ids)
    )


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the distinct licenses matched by a sequence of sentence IDs, in rule order.

    Each rule replaces the IDs it matches with its own index, so later rules cannot reuse them.
    """
    patterns = lit(
        [re.sub(r" ?(\w+)", r"(?: \1\\b)", rule.sentences) for rule in rules]
    )
    required_ids = lit(
        [re.search(r"\b\w+\b(?!\?)", rule.sentences)[0] for rule in rules]
    )

    def apply_rule(acc: Column, rule_idx: Column) -> Column:
        replaced = regexp_replace(
            acc, patterns[rule_idx], format_string(" #%d", rule_idx)
        )
        return when(acc.contains(required_ids[rule_idx]), replaced).otherwise(acc)

    rule_indices = F.sequence(lit(0), lit(len(rules) - 1))
    tagged_sequence = aggregate(rule_indices, concat(lit(" "), sequence), apply_rule)
    matched_indices = sort_array(
        regexp_extract_all(tagged_sequence, lit(r"#(\d+)")).cast("array<int>")
    )
    license_names = lit([rule.license for rule in rules])
    return array_distinct(
        transform(matched_indices, lambda rule_idx: license_names[rule_idx])
    )

"""URL filtering by host-and-path rules and a domain blocklist, using only DataFrame functions.

Hosts and rules become the keys of two Bloom filter cascades, each built over every lookup key that
the corpus's URLs can produce. A URL's host suffixes are tested first, and path prefixes are
generated only for suffixes that have rules. Each page is classified by an exact membership test
during the scan, so pages are never shuffled and a host with a third of all pages causes no skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    left,
    lit,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from spendpanel.llm.bloom_cascade import filter_listed_keys
from spendpanel.llm.corpus import let

ALLOW, BLOCK = "allow", "block"

_BLOCKLIST, _HAS_RULES = "list", "ruled"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_cascade_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed_domain`` per row.

    The host is the part of ``url`` after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lowercased; the path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching ``rule`` determines
    the verdict, and block wins ties. If no rule matches, a page is blocked when its host is a
    ``domain`` in ``blocklist`` or a subdomain of one.

    Entries with a null or empty host, or a verdict other than allow or block, are ignored. A null
    path matches all paths. Null and duplicate page ids pass through, and any input may be empty.
    No cascade exceeds ``max_cascade_bytes``; over roughly nine million entries need extra passes.
    """
    entries = _entries(rules, blocklist)
    # The size of both collected sets is bounded by the length of the longest entry.
    label_counts, path_lengths = entries.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        f"collect_set(length(path)) FILTER (WHERE kind != '{_BLOCKLIST}')",
    ).first()
    host_and_path = regexp_extract(coalesce("url", lit("")), "://([^?#]*)", 1)
    parsed = pages.select(
        "page_id",
        _ascii_lower(substring_index(host_and_path, "/", 1)).alias("host"),
        regexp_extract(host_and_path, "(?s)/.*", 0).alias("path"),
    )
    kind, host, path = map(col, ("kind", "host", "path"))

    def build_host_keys(n_labels: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -n_labels)
        return array(
            *(
                _make_lookup_key(lit(key_kind), suffix, lit(""))
                for key_kind in (_BLOCKLIST, _HAS_RULES)
            )
        )

    def build_rule_keys(host_key: Column) -> Column:
        def build_prefix_keys(length: Column) -> Column:
            prefix = left(path, length)
            return array(
                *(
                    _make_lookup_key(lit(verdict), host_key["host"], prefix)
                    for verdict in (ALLOW, BLOCK)
                )
            )

        return _keys_for_sizes(path_lengths, F.length(path), build_prefix_keys)

    host_kind = when(kind == _BLOCKLIST, kind).otherwise(_HAS_RULES)
    with_host_matches = filter_listed_keys(
        parsed.withColumn(
            "hosts",
            _keys_for_sizes(label_counts, F.size(split(host, r"\.")), build_host_keys),
        ),
        "hosts",
        entries.select(_make_lookup_key(host_kind, host, lit("")).alias("key")),
        max_cascade_bytes,
    )
    with_rule_matches = filter_listed_keys(
        with_host_matches.withColumn(
            "rules", flatten(transform(_hosts_of_kind(_HAS_RULES), build_rule_keys))
        ),
        "rules",
        entries.filter(kind != _BLOCKLIST).select(
            _make_lookup_key(kind, host, path).alias("key")
        ),
        max_cascade_bytes,
    )

    rule = _longest_match(col("rules"))
    domain = _longest_match(_hosts_of_kind(_BLOCKLIST))
    fallback_verdict = when(domain.isNull(), ALLOW).otherwise(BLOCK)
    return with_rule_matches.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["kind"], fallback_verdict).alias("verdict"),
        domain["name"].alias("listed_domain"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _make_lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return struct(kind.alias("kind"), host.alias("host"), path.alias("path"))


def _entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Union the rules and blocked domains into one table of ``kind``, ``host`` and ``path``."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", "host", "path"
    )
    blocked_domains = blocklist.select(lit(_BLOCKLIST), "domain", lit(""))
    columns = ("verdict", _ascii_lower(col("host")), coalesce("path", lit("")))
    return (
        valid_rules.union(blocked_domains)
        .filter("host != ''")
        .select(*columns)
        .toDF("kind", "host", "path")
    )


def _keys_for_sizes(
    sizes: list[int], max_size: Column, build_keys: Callable[[Column], Column]
) -> Column:
    """Apply ``build_keys`` to each of ``sizes`` up to ``max_size`` and flatten the results."""
    sorted_sizes = lit(sorted(sizes)).cast("array<int>")
    applicable_sizes = let(
        max_size, lambda limit: F.filter(sorted_sizes, lambda size: size <= limit)
    )
    return flatten(transform(applicable_sizes, build_keys))


def _hosts_of_kind(kind: str) -> Column:
    return F.filter("hosts", lambda key: key["kind"] == kind)


def _longest_match(matches: Column) -> Column:
    """Return the ``name`` and ``kind`` of the longest matched key, or null if there is none."""

    def to_sort_key(key: Column) -> Column:
        name = concat(key["host"], key["path"])
        return struct(F.length(name), key["kind"].alias("kind"), name.alias("name"))

    return array_max(transform(matches, to_sort_key))

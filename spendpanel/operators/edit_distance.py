"""Exact edit-distance join that uses signature blocking to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, levenshtein

from spendpanel.operators.joins import union_by_name
from spendpanel.runtime import materialize_as_table, repartition_for_parallelism

MAX_DISTANCE = 2
# A string of length n has about n * n / 2 deletion variants; longer strings use three segments.
MAX_DELETION_TEXT_LENGTH = 64
# Skew threshold: a segment shared by more strings than this on both sides is removed, and the
# remainder is split again.
CROWDED = 16

_MAX_DELETION_REMAINDER_LENGTH = 16


def find_fuzzy_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all ``(search, candidate, distance)`` with a Levenshtein distance of at most 2.

    Both inputs have one string column. The distance is computed only for the pairs returned by
    ``generate_candidate_pairs``.
    """
    pairs = generate_candidate_pairs(queries, candidates)
    scored = pairs.withColumn(
        "distance", levenshtein("search", "candidate", MAX_DISTANCE)
    )
    return scored.filter("distance >= 0")


def generate_candidate_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``(search, candidate)`` pairs that share a blocking signature.

    Any two strings within ``MAX_DISTANCE`` share a signature, and removing their common segment
    preserves their distance. Strings with a skewed segment can therefore be blocked again on the
    remainder (``rest``) without losing matches.
    """
    probes, index = (
        repartition_for_parallelism(df.toDF("text"), "text")
        .distinct()
        .selectExpr("text", "text", "0L")
        for df in (queries, candidates)
    )
    pair_dfs = []
    max_deletion_length = MAX_DELETION_TEXT_LENGTH
    while True:
        probes, index = (df.toDF("text", "rest", "signature") for df in (probes, index))
        length = F.length("rest")
        short_probes = _generate_deletion_signatures(
            probes.filter(length <= max_deletion_length + MAX_DISTANCE)
        )
        short_index = _generate_deletion_signatures(
            index.filter(length <= max_deletion_length)
        )
        probes = _generate_segment_signatures(
            probes.filter(length > max_deletion_length - MAX_DISTANCE),
            slack=MAX_DISTANCE,
        )
        index = _generate_segment_signatures(
            index.filter(length > max_deletion_length), slack=0
        )
        skewed_signatures = materialize_as_table(
            _find_skewed_signatures(probes).join(
                _find_skewed_signatures(index), "signature"
            )
        )
        unskewed_index = index.join(skewed_signatures, "signature", "left_anti")
        pair_dfs.append(
            _join_on_signature(
                union_by_name([short_probes, probes]),
                union_by_name([short_index, unskewed_index]),
            )
        )
        if skewed_signatures.count() == 0:
            return union_by_name(pair_dfs).distinct()
        probes, index = (
            _get_skewed_remainders(df, skewed_signatures) for df in (probes, index)
        )
        max_deletion_length = _MAX_DELETION_REMAINDER_LENGTH


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    # Size estimates miss the row explosion from signatures; the merge hint prevents a broadcast.
    candidates = index.selectExpr("text AS candidate", "signature").hint("merge")
    joined = probes.selectExpr("text AS search", "signature").join(
        candidates, "signature"
    )
    return joined.drop("signature")


def _find_skewed_signatures(segments: DataFrame) -> DataFrame:
    signature_counts = segments.groupBy("signature").agg(
        count_distinct("text").alias("n_texts")
    )
    return signature_counts.filter(col("n_texts") > CROWDED).select("signature")


def _get_skewed_remainders(
    segments: DataFrame, skewed_signatures: DataFrame
) -> DataFrame:
    remainders = (
        segments.join(skewed_signatures, "signature", "left_semi")
        .select(*segments.columns)
        .distinct()
    )
    return repartition_for_parallelism(materialize_as_table(remainders), "text")


def _generate_deletion_signatures(df: DataFrame) -> DataFrame:
    """Hash every variant of ``rest`` with up to two characters deleted.

    Strings within ``MAX_DISTANCE`` share at least one variant. Deleting past the last character
    is a no-op, which covers the variants with fewer than two deletions.
    """
    return (
        df.selectExpr("*", "explode(sequence(1, length(rest) + 1)) AS one")
        .selectExpr("*", "overlay(rest, '', one, 1) AS shorter")
        .selectExpr("*", "explode(sequence(one, length(shorter) + 1)) AS other")
        .selectExpr(
            "text", "xxhash64(signature, overlay(shorter, '', other, 1)) AS signature"
        )
    )


def _generate_segment_signatures(df: DataFrame, slack: int) -> DataFrame:
    """Split ``rest`` into three segments and return the signature and remainder of each.

    Two edits leave at least one segment intact and near its original offset. With ``slack``, this
    emits every substring that could match a segment of a string within that many edits: the shift
    before the substring and the length change after it each cost one edit per character.
    """
    offsets = f"explode(sequence({-slack}, {slack}))"
    return (
        df.selectExpr("*", f"{offsets} AS growth")
        .selectExpr("*", "length(rest) + growth AS size", f"{offsets} AS shift")
        .selectExpr("*", "explode(array(0, 1, 2)) AS part")
        .selectExpr(
            "*",
            "int(size * part DIV 3 + shift) AS start",
            "int(size * (part + 1) DIV 3 - size * part DIV 3) AS width",
        )
        .filter(f"abs(shift) + abs(shift + growth) <= {slack}")
        .filter("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "text",
            "overlay(rest, '', start + 1, width) AS rest",
            "xxhash64(signature, size, part, substr(rest, start + 1, width)) AS signature",
        )
    )

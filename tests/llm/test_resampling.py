"""Tests that resampling weights, scores and ranks match a brute-force reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import chain, pairwise

import pyarrow as pa
import pytest

from spendpanel.llm import resampling
from spendpanel.llm.hashed_features import FeatureHasher
from spendpanel.llm.resampling import (
    top_n_condition,
    kl_reduction,
    find_score_bounds,
    filter_resampled,
    resample,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text

TARGET_SYLLABLES = "ka ko ku mi mo"


def plain_buckets(text, n_buckets=10_000):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    features = [*words, *map(b" ".join, pairwise(words))]
    return [zlib.crc32(feature) % n_buckets for feature in features]


def reference_resample(rows, target_texts, percent=25, min_words=20):
    features = [plain_buckets(text) for _, text in rows]
    raw_counts = Counter(chain(*features))
    target_counts = Counter(chain(*map(plain_buckets, target_texts)))
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1) * n_raw / ((raw_counts[bucket] + 1) * n_target)
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored_rows = []
    for (doc_id, _), buckets in zip(rows, features, strict=True):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        key = f"7:{'' if doc_id is None else doc_id}"
        key_hash = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((key_hash + 0.5) / 2**32)))
        scored_rows.append(
            [
                doc_id,
                len(buckets),
                weight,
                weight + gumbel_noise,
                None,
                (len(buckets) + 1) // 2,
            ]
        )
    eligible = [row for row in scored_rows if row[5] >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return scored_rows


@pytest.mark.parametrize("n_buckets", [7, 2**32 - 1])
def test_bigram_hashes_match_hashing_concatenated_words(n_buckets):
    rng = random.Random(0)
    varied_length_words = " ".join("aÉ9"[size % 3] * size for size in range(140))
    texts = [varied_length_words, "", "one", "".join(map(chr, range(300)))]
    texts += [
        "".join(rng.choices("aZ1ß中😀 _-\n\0", k=rng.randrange(30))) for _ in range(300)
    ]
    (unigrams, n_unigrams), (bigrams, n_bigrams) = FeatureHasher(n_buckets).buckets(
        pa.array(texts)
    )
    unigrams, bigrams = iter(unigrams.tolist()), iter(bigrams.tolist())
    for text, *sizes in zip(texts, n_unigrams, n_bigrams, strict=True):
        actual = [
            next(buckets)
            for buckets, size in zip((unigrams, bigrams), sizes)
            for _ in range(size)
        ]
        assert actual == plain_buckets(text, n_buckets)


@pytest.mark.parametrize(("percent", "min_words"), [(25, 20), (100, 0), (0, 20)])
def test_resample_matches_full_sort(documents, table, percent, min_words):
    target_texts = [
        None,
        "",
        *(generate_text(n, 60, TARGET_SYLLABLES) for n in range(40)),
    ]
    rows = [(n, generate_text(n, 15 + n % 20)) for n in range(150)] + [
        (200, generate_text(0, 100_000))
    ]
    rows += [
        (n, generate_text(n, 50, TARGET_SYLLABLES)) for n in range(300, 320)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(None, generate_text(1, 30, TARGET_SYLLABLES))] * 90
    resampled_df = resample(
        documents(rows), table("text string", zip(target_texts)), percent, min_words
    )
    assert_same_rows(
        resampled_df, reference_resample(rows, target_texts, percent, min_words)
    )


def test_filter_keeps_sampled_documents_intact_with_duplicate_ids(documents, table):
    target_texts = [generate_text(n, 60, TARGET_SYLLABLES) for n in range(40)]
    rows = [(n, generate_text(n, 15 + n % 20)) for n in range(80)] + EDGE_CASE_DOCUMENTS
    rows += [
        (n, generate_text(n or 0, 50, TARGET_SYLLABLES))
        for n in (*range(1, 12), None, None)
    ]
    ranks = [row[4] for row in reference_resample(rows, target_texts)]
    sampled_rows = {row for row, rank in zip(rows, ranks, strict=True) if rank}
    sampled_df = filter_resampled(
        documents(rows), table("text string", zip(target_texts))
    )
    assert_same_rows(
        sampled_df, documents([row for row in rows if row in sampled_rows])
    )
    assert filter_resampled(documents([]), documents([])).isEmpty()


def reference_kl_divergence(target_texts, texts, n_buckets):
    target_counts, raw_counts = (
        Counter(chain(*(plain_buckets(text, n_buckets) for text in corpus)))
        for corpus in (target_texts, texts)
    )
    n_target = target_counts.total() + n_buckets
    n_raw = raw_counts.total() + n_buckets
    probabilities = (
        ((target_counts[k] + 1) / n_target, (raw_counts[k] + 1) / n_raw)
        for k in range(n_buckets)
    )
    return sum(p * math.log(p / q) for p, q in probabilities)


def test_kl_divergence_decreases_for_sample_and_increases_for_remainder(
    documents, table
):
    target_texts = [generate_text(n, 60, TARGET_SYLLABLES) for n in range(100, 300)]
    rows = [
        (
            n,
            (
                generate_text(n, 60, TARGET_SYLLABLES)
                if n % 4 == 0
                else generate_text(n, 60)
            ),
        )
        for n in range(200)
    ]
    corpus_df = documents(rows + EDGE_CASE_DOCUMENTS)
    target_df = table("text string", zip(target_texts))
    sampled_df = filter_resampled(corpus_df, target_df)
    kl_before, kl_after = (
        reference_kl_divergence(
            target_texts, chain(*collect_tuples(df[["text"]])), 5000
        )
        for df in (corpus_df, sampled_df)
    )
    assert kl_after < kl_before
    assert kl_reduction(corpus_df, sampled_df, target_df, 5000) == pytest.approx(
        kl_before - kl_after
    )
    assert kl_reduction(corpus_df, corpus_df.exceptAll(sampled_df), target_df, 5000) < 0
    assert kl_reduction(*[documents([])] * 3) == 0


def test_resample_handles_empty_target(documents):
    rows = [(n, generate_text(n, 30)) for n in range(9)]
    assert_same_rows(
        resample(documents(rows), documents([])), reference_resample(rows, [])
    )


@pytest.fixture(scope="module")
def scored(spark):
    columns = ("id AS doc_id", "id DIV 2 AS score", "1 AS n_features", "id AS row")
    return spark.range(50_000).selectExpr(*columns)


def test_score_bounds_are_tight_around_cutoff(scored):
    low, high, n_above = find_score_bounds(scored, 12_501, 50_000)
    assert low <= 18_749 <= high < low + 25 and n_above == 2 * (24_999 - high)


def test_score_bounds_widen_when_quantile_sketch_misses_cutoff(scored, monkeypatch):
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", 3)
    top_n_df = scored.filter(top_n_condition(scored, 12_501, 50_000))
    assert sorted(collect_tuples(top_n_df[["doc_id"]])) == [
        (n,) for n in (37_498, *range(37_500, 50_000))
    ]

"""Test that sketches and the peer search stay within their error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, sort_array, xxhash64

from spendpanel.operators import similarity, sparse_vectors
from spendpanel.plans.market import peers, sketches
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples


def test_distinct_counts_are_within_five_percent(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT ['county_year', 'county', 'year', 'all'][1 + grouping(county, fiscal_year)],
            county, fiscal_year, count(*), count(DISTINCT supplier), count(DISTINCT municipality),
            count(DISTINCT (supplier, municipality))
                FILTER (supplier IS NOT NULL AND municipality IS NOT NULL)
        FROM invoice_ledger GROUP BY CUBE (county, fiscal_year)
    """).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(sketches.approx_market_counts(spark, data_dir))
    }
    assert len(actual) == len(exact)
    for row in exact:
        n_lines, *estimates = actual[row[:3]]
        assert n_lines == row[3]
        assert estimates == pytest.approx(row[4:], rel=0.05, abs=2)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    lines = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "'C' AS county",
        "2020 AS fiscal_year",
        "string(id) AS supplier",
        "string(id % 900) AS municipality",
    )
    shuffled = lines.union(lines).repartition(5, xxhash64("supplier"))
    baseline, with_duplicates = (
        sketches.estimate_distinct_counts(df).drop("n_lines")
        for df in (lines, shuffled)
    )
    assert_same_rows(baseline, with_duplicates)


def test_amount_quantiles_are_within_rank_error_bound(spark, data_dir, defined):
    groups = {}
    for line in collect_dicts(defined("exact_amounts")):
        if line["amount"] is not None:
            key = (line["main_area"], line["fiscal_year"])
            groups.setdefault(key, []).append(float(line["amount"]))
    actual = collect_tuples(sketches.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for area, year, n, min_amount, *quantiles, max_amount in actual:
        amounts = np.sort(groups[area, year])
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for p, value in zip((0.25, 0.5, 0.75, 0.99), quantiles, strict=True):
            assert (
                np.abs(np.flatnonzero(amounts == value) + 1 - p * n).min()
                <= 0.001 * n + 1
            )


def test_peers_are_near_optimal_with_exact_overlaps(spark, data_dir, defined):
    purchases = pd.DataFrame(collect_dicts(defined("purchases"))).astype(
        {"revenue": float}
    )
    market_key = ["municipality", "fiscal_year"]
    purchases["weight"] = purchases.revenue / purchases.groupby(
        market_key
    ).revenue.transform("sum")
    pairs = purchases.merge(
        purchases, on=["supplier", "fiscal_year"], suffixes=("", "_peer")
    )
    pairs = pairs[pairs.municipality != pairs.municipality_peer]
    shared_weights = np.minimum(pairs.weight, pairs.weight_peer)
    overlaps = shared_weights.groupby(
        [pairs[name] for name in (*market_key, "municipality_peer")]
    ).sum()
    max_overlaps = overlaps.groupby(market_key).max().to_dict()
    overlaps = overlaps.to_dict()

    actual = collect_tuples(peers.approx_nearest_buyers(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        purchases.groupby(market_key).groups
    )
    for buyer, year, peer, overlap in actual:
        assert (peer is None) == ((buyer, year) not in max_overlaps)
        exact = 0 if peer is None else overlaps[buyer, year, peer]
        assert overlap == pytest.approx(exact, abs=1e-9)
    assert (
        np.mean([row[3] >= max_overlaps.get(row[:2], 0) - 0.05 for row in actual])
        >= 0.95
    )


def generate_uniform_market(chance, n_used, n_suppliers):
    purchase_mask = chance.random((400, n_suppliers)).argsort(axis=1) < n_used
    return purchase_mask * chance.uniform(0.5, 1.5, purchase_mask.shape)


def with_twins(chance):
    halves = [generate_uniform_market(chance, 30, 200)[:200]] * 2
    return np.vstack(halves) * chance.uniform(0.8, 1.2, (400, 200))


def one_shared_by_all(chance):
    purchase_mask = chance.random((1500, 30)) < 1 / np.arange(1, 31)
    return purchase_mask * chance.lognormal(size=purchase_mask.shape)


MARKET_SHAPES = {
    "8 of 24": lambda chance: generate_uniform_market(chance, 8, 24),
    "12 of 40": lambda chance: generate_uniform_market(chance, 12, 40),
    "30 of 200": lambda chance: generate_uniform_market(chance, 30, 200),
    "near twins": with_twins,
    "one shared by all": one_shared_by_all,
}


@pytest.mark.parametrize("shape", MARKET_SHAPES)
def test_peers_are_near_optimal_across_spend_distributions(table, shape):
    revenue = MARKET_SHAPES[shape](np.random.default_rng(0))
    weights = revenue / revenue.sum(axis=1, keepdims=True)
    purchases = table(
        "municipality string, supplier string, fiscal_year int, revenue double",
        [
            (str(buyer), str(supplier), 2020, revenue[buyer, supplier])
            for buyer, supplier in np.argwhere(revenue)
        ],
    )
    overlap_gaps = []
    for buyer, _, peer, overlap in collect_tuples(peers.find_nearest_buyers(purchases)):
        buyer_weights = weights[int(buyer)]
        shared_weights = np.minimum(
            np.delete(weights, int(buyer), axis=0), buyer_weights
        )
        assert overlap == pytest.approx(
            np.minimum(buyer_weights, weights[int(peer)]).sum(), abs=1e-9
        )
        assert peer != buyer and overlap + 1e-8 >= shared_weights.max()
        overlap_gaps.append(shared_weights.sum(axis=1).max() - overlap)
    assert len(overlap_gaps) == len(weights)
    assert np.quantile(overlap_gaps, 0.95) <= 0.05


def test_exact_search_matches_brute_force(table, monkeypatch):
    # Stop the approximate search early so the exact step does most of the work, in several tiles.
    monkeypatch.setattr("spendpanel.operators.similarity._FIRST_ORDERS", 1)
    monkeypatch.setattr("spendpanel.operators.similarity.UNSETTLED", 1)
    monkeypatch.setattr("spendpanel.operators.similarity._HOLDERS_PER_TILE", 40)
    rows = [("alone", "own", 2020, 1.0)]
    expected = [("alone", 2020, 0.0)]
    for year, shape in enumerate(("30 of 200", "one shared by all"), 2020):
        revenue = MARKET_SHAPES[shape](np.random.default_rng(0))[:300]
        weights = revenue / revenue.sum(axis=1, keepdims=True)
        rows += [(str(b), str(s), year, revenue[b, s]) for b, s in np.argwhere(revenue)]
        for buyer, buyer_weights in enumerate(weights):
            max_overlap = np.delete(
                np.minimum(weights, buyer_weights).sum(axis=1), buyer
            ).max()
            expected.append((str(buyer), year, float(max_overlap)))
    purchases = table(
        "municipality string, supplier string, fiscal_year int, revenue double", rows
    )
    assert_same_rows(
        peers.find_nearest_buyers(purchases, exact=True).drop("peer"), expected
    )


def test_concentrated_buyers_do_not_stop_search_early_for_diversified_buyers(table):
    rng = np.random.default_rng(0)
    n_diversified = 1200
    n_concentrated = 8000
    revenue = np.vstack(
        [generate_uniform_market(rng, 30, 200) for _ in range(n_diversified // 400)]
    )
    weights = revenue / revenue.sum(axis=1, keepdims=True)
    rows = [(str(b), str(s), 2020, revenue[b, s]) for b, s in np.argwhere(revenue)]
    rows += [
        (f"small {n}", f"local {n // 2}", 2020, 1.0) for n in range(n_concentrated)
    ]
    purchases = table(
        "municipality string, supplier string, fiscal_year int, revenue double", rows
    )
    actual = {
        buyer: overlap
        for buyer, _, _, overlap in collect_tuples(peers.find_nearest_buyers(purchases))
    }
    assert len(actual) == n_diversified + n_concentrated
    assert all(actual[f"small {n}"] == pytest.approx(1) for n in range(n_concentrated))
    overlap_gaps = [
        np.delete(np.minimum(weights, buyer_weights).sum(axis=1), buyer).max()
        - actual[str(buyer)]
        for buyer, buyer_weights in enumerate(weights)
    ]
    near_optimal_rate = np.mean(np.array(overlap_gaps) <= 0.05)
    assert near_optimal_rate >= 0.95


def test_converged_buyers_are_not_compared_with_each_other_again(table, monkeypatch):
    original_measure = similarity._measure
    pair_counts = []

    def measure_spy(pairs, vectors):
        pair_counts.append(pairs.count())
        return original_measure(pairs, vectors)

    # Keep one buyer unconverged for a second doubling round, which uses two sort orders.
    monkeypatch.setattr(similarity, "_FIRST_ORDERS", 1)
    monkeypatch.setattr(similarity, "_measure", measure_spy)
    monkeypatch.setattr(
        similarity,
        "_gaining",
        lambda best: best[["scope", "id"]].limit(3 - len(pair_counts)),
    )
    rows = [(str(n), str(n // 2), 2020, 1.0) for n in range(200)]
    purchases = table(
        "municipality string, supplier string, fiscal_year int, revenue double", rows
    )
    assert peers.find_nearest_buyers(purchases).where("overlap = 1").count() == 200
    assert 0 < pair_counts[2] <= 2 * 4 and pair_counts[1] > 200


def test_each_pass_joins_one_candidate_per_buyer_regardless_of_window_size(
    table, monkeypatch
):
    original_measure = similarity._measure
    pair_counts = []

    def measure_spy(pairs, vectors):
        pair_counts.append(
            pairs.select(sort_array(array("id", "other"))).distinct().count()
        )
        return original_measure(pairs, vectors)

    monkeypatch.setattr(similarity, "_measure", measure_spy)
    revenue = MARKET_SHAPES["8 of 24"](np.random.default_rng(0))
    rows = [(str(b), str(s), 2020, revenue[b, s]) for b, s in np.argwhere(revenue)]
    purchases = table(
        "municipality string, supplier string, fiscal_year int, revenue double", rows
    )
    assert peers.find_nearest_buyers(purchases).where("overlap > 0").count() == len(
        revenue
    )
    assert 0 < max(pair_counts[1:]) <= len(revenue)


@pytest.mark.parametrize("reach", [1, 7, 500])
def test_windowed_nearest_neighbor_matches_brute_force(monkeypatch, reach):
    monkeypatch.setattr(sparse_vectors, "_CELLS_AT_ONCE", 50)
    weights = (
        generate_uniform_market(np.random.default_rng(0), 3, 12)[:90] / 4
    ).astype(np.float32)
    thresholds = [0.0, None, 0.4] * 30
    rows, expected = [], []
    for n, (row_weights, threshold) in enumerate(zip(weights, thresholds, strict=True)):
        vector = {
            "members": np.flatnonzero(row_weights) - 6,
            "weights": row_weights[row_weights > 0],
        }
        rows.append({"scope": 0, "id": n, "bar": threshold} | vector)
        neighbors = [m for m in range(len(thresholds)) if 0 < abs(m - n) <= reach]
        overlaps = np.minimum(weights[neighbors], row_weights).sum(axis=1, dtype=float)
        if threshold is not None and overlaps.max() > threshold:
            expected.append((0, n, neighbors[overlaps.argmax()], float(overlaps.max())))
    batches = sparse_vectors.closest_within(
        pa.Table.from_pylist(rows).to_batches(20), reach
    )
    assert_same_rows(
        [row.values() for batch in batches for row in batch.to_pylist()], expected
    )

"""Test DataFrame operators against plain Python results, including on skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from spendpanel.operators.components import with_connected_component
from spendpanel.operators.ranking import (
    compute_exact_quantiles,
    keep_first,
    keep_last,
    with_rank,
)
from spendpanel.operators.reshape import unpivot_years, find_year_columns
from spendpanel.operators.series import align_previous_period, history, rolling_stddev
from tests.helpers import assert_same_rows

# Disable AQE coalescing so small test data spans several partitions, as large data would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_year_columns_are_found_by_name():
    names = ["Name", "X2019", " 2017 ", "x2018", "2019", "20245", "2024 est.", "y2020"]
    assert find_year_columns(names) == {2017: " 2017 ", 2018: "x2018", 2019: "X2019"}


def test_unpivot_keeps_nulls_and_requires_year_columns(table):
    wide_df = table("name string, X2018 int, `2017` int", [("a", None, 1)])
    assert_same_rows(
        unpivot_years(wide_df, ["name"], "n"), [("a", 2017, 1), ("a", 2018, None)]
    )
    with pytest.raises(ValueError, match="no year columns"):
        unpivot_years(wide_df.select("name"), ["name"], "n")


def test_keep_first_and_keep_last_do_not_mix_values_across_rows(table):
    df = table(
        "key string, n int, a int, b int", [(None, 2, 5, None), (None, 1, None, 6)]
    )
    assert_same_rows(keep_first(df, ["key"], "n"), [(None, 1, None, 6)])
    assert_same_rows(keep_last(df, ["key"], "n"), [(None, 2, 5, None)])


def test_ranks_are_consecutive_across_partitions(table, settings):
    settings(NO_COALESCE_CONF)
    sizes = {"hot": 700, None: 150, "small": 3, "single": 1}
    expected = [
        (group, -rank, rank)
        for group, size in sizes.items()
        for rank in range(1, size + 1)
    ]
    df = table(
        "g string, v int",
        [row[:2] for row in random.Random(0).sample(expected, len(expected))],
    )
    assert_same_rows(with_rank(df, [desc("v")], "rank", within=["g"]), expected)


def test_quantiles_are_exact_across_partitions(table, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(0)
    quantiles = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    groups = {
        "hot": [0.0] * 300 + [rng.gauss() for _ in range(502)],
        None: [1.0, 4.0],
        "one": [7.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    expected = [
        (group, *np.quantile(values, list(quantiles.values())))
        for group, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(
            table("g string, v double", rows), ["g"], "v", quantiles
        ),
        expected,
    )


def test_alignment_emits_exit_rows_and_does_not_lag_across_gaps(table):
    max_int = 2**31 - 1
    rows = [
        (None, 1, 10),
        (None, 2, None),
        (None, 4, 40),
        ("b", None, 1),
        ("c", max_int, 5),
    ]
    aligned_df = align_previous_period(
        table("key string, fiscal_year int, v int", rows), ["key"], ["v"]
    )
    expected = [
        (None, 1, True, 10, None),
        (None, 2, True, None, 10),
        (None, 3, False, None, None),
        (None, 4, True, 40, None),
        (None, 5, False, None, 40),
        ("c", max_int, True, 5, None),
    ]
    assert_same_rows(aligned_df, expected)


def test_rolling_stddev_ignores_nulls_but_requires_full_window(table):
    costs = [100.0, 110.0, None, 130.0, 0.0, 50.0, None, None]
    df = table(
        "key int, fiscal_year int, v double", [(1, *pair) for pair in enumerate(costs)]
    )
    result_df = df.select("fiscal_year", rolling_stddev("v", history("key"), 3))
    expected = [None, None, 7.071068, 14.142136, 91.923882, 65.574385, 35.355339, None]
    assert_same_rows(result_df, enumerate(expected), tolerance=1e-6)


def test_connected_components_handle_long_chains_hubs_and_cycles(table):
    shuffled = random.Random(0).sample(range(200, 400), 200)
    chains = [list(range(100)), shuffled, [900, 901, 902, 900], [950, 950]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    edges += [(700, leaf) for leaf in range(500, 800)] + [(960, None), (None, 961)]
    components = [*chains, range(500, 800), [960], [961], [999]]
    expected = {
        (node, min(component)) for component in components for node in component
    }
    nodes_df = table("node int", [row[:1] for row in expected])
    assert_same_rows(
        with_connected_component(
            nodes_df, "node", table("a int, b int", edges), "root"
        ),
        expected,
    )


def test_very_long_chain_does_not_stall_query_planning(spark):
    nodes_df = spark.range(5000).toDF("node")
    edges_df = nodes_df.selectExpr("node", "node + 1")
    assert_same_rows(
        with_connected_component(nodes_df, "node", edges_df, "root")
        .groupBy("root")
        .count(),
        [(0, 5000)],
    )

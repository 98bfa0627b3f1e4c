"""Test estimators on small and degenerate panels."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from spendpanel.models import (
    diagnostics,
    fixed_effects,
    kmeans,
    random_effects,
    refits,
    two_way,
)
from spendpanel.models.descriptives import describe_panel
from spendpanel.models.dynamic import dynamic_coefficient_table, fit_dynamic
from spendpanel.models.logistic import fit_logistic
from spendpanel.models.panel import (
    PanelModel,
    validate_panel,
    get_panel_dimensions,
    find_index_violations,
    compute_panel_moments,
    with_period_effects,
)
from spendpanel.models.two_way import fit_two_way_effects
from tests.brute_force import fit_difference_gmm, fit_lsdv
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples

MODEL = PanelModel(entity="e", time="t", response="y", regressors=("x",))
SCHEMA = "e string, t int, x double, y double"
ENTITIES = {
    "a": [(1, 1, 3), (2, 2, 4), (3, 4, 8)],
    "b": [(1, 2, 9), (2, 3, 12), (3, 5, 14)],
    "c": [(1, 1, 1), (2, 4, 5)],
    "d": [(2, 3, 7), (3, 6, 13)],
    "e": [(1, 5, 12), (2, 4, 11), (3, 7, 15)],
}
ROWS = [
    (entity, *row) for entity, entity_rows in ENTITIES.items() for row in entity_rows
]


@pytest.fixture
def panel(table):
    return table(SCHEMA, ROWS)


def fit_fixed_and_random_effects(df, model=MODEL):
    moments = compute_panel_moments(df, model, between=model.variables)
    fe_fit = fixed_effects.fit_within(moments)
    return fe_fit, random_effects.fit_random_effects(moments, fe_fit)


def test_unbalanced_panel_matches_reference_estimates(spark, panel):
    fe_fit, re_fit = fit_fixed_and_random_effects(panel)
    assert_same_rows(get_panel_dimensions(panel, "e", "t"), [(13, 5, 3, 2, 3, False)])
    assert (*fe_fit.estimates, *fe_fit.std_errors) == pytest.approx(
        (1.59420290, 0.13372882)
    )
    assert fe_fit.df_residual == 7
    assert (fe_fit.tss, fe_fit.rss) == pytest.approx((61.3333333, 2.87922705))
    expected = {
        random_effects.variance_table: [
            (0.41131815, 7.78092821, 0.83953020, 0.86841099)
        ],
        random_effects.random_coefficient_table: [
            ("intercept", 2.67372942, 1.34176847),
            ("x", 1.61087719, 0.13210550),
        ],
    }
    for build_report, rows in expected.items():
        assert_same_rows(build_report(spark, re_fit), rows, tolerance=1e-7)
    hausman = random_effects.build_hausman_table(spark, re_fit).first()
    assert hausman.chi_squared == pytest.approx(0.64428554)


def test_period_effects_use_dummies_not_period_means(panel):
    fit = fixed_effects.fit_within(
        compute_panel_moments(*with_period_effects(panel, MODEL))
    )
    assert (fit.terms, fit.df_residual) == (("x", "year_2", "year_3"), 5)
    assert fit.estimates == pytest.approx([1.40579710, 0.18840580, 0.72463768])


def test_large_entity_offsets_do_not_reduce_precision(panel):
    shifted_df = panel.selectExpr(
        "e", "t", "x + ascii(e) * 1e5 AS x", "y - ascii(e) * 1e5 AS y"
    )
    assert fit_fixed_and_random_effects(shifted_df)[0].estimates == pytest.approx(
        [1.59420290]
    )


def test_collinear_regressors_are_dropped_and_logged(panel, caplog):
    df = panel.selectExpr(
        "*", "ln(ascii(e)) AS fixed", "x / 3 + sqrt(ascii(e)) AS copy"
    )
    model = MODEL.using(["fixed", "x", "copy"])
    fe_fit, re_fit = fit_fixed_and_random_effects(df, model)
    assert (fe_fit.terms, fe_fit.df_residual) == (("x",), 7)
    assert re_fit.slopes == pytest.approx([1.61087719])
    assert "dropped as collinear in the fit of y: fixed, copy" in caplog.text
    group_fits = refits.fit_per_group(df.selectExpr("*", "1 AS g"), ["g"], model)
    assert_same_rows(
        group_fits, [(1, "x", 13, 5, 1.59420290, 0.13372882, 7)], tolerance=1e-7
    )


def test_perfect_fit_has_null_test_statistics(spark, panel):
    df = panel.selectExpr("e", "t", "x", "x / 10 + ln(ascii(e)) AS y")
    fe_fit, re_fit = fit_fixed_and_random_effects(df)
    assert_same_rows(
        fixed_effects.coefficient_table(spark, fe_fit), [("x", 0.1, 0.0, None, None, 7)]
    )
    statistics = collect_dicts(fixed_effects.goodness_of_fit(df, {"within": fe_fit}))[0]
    assert statistics["r_squared"] == 1
    assert statistics["f_statistic"] is statistics["f_p_value"] is None
    assert re_fit is None


@pytest.mark.parametrize("rows", [[], ROWS[:2], [(e, t, 1, y) for e, t, _, y in ROWS]])
def test_degenerate_panels_return_empty_reports(spark, table, rows):
    panel = table(SCHEMA, rows)
    fe_fit, re_fit = fit_fixed_and_random_effects(panel)
    reports = [
        fixed_effects.coefficient_table(spark, fe_fit),
        fixed_effects.score(panel, fe_fit),
        fixed_effects.goodness_of_fit(panel, {"within": fe_fit}),
        fixed_effects.clustered_standard_errors(panel, {"within": fe_fit}),
        diagnostics.run_residual_tests(panel, fe_fit),
        random_effects.build_hausman_table(spark, re_fit),
        refits.fit_leave_one_out(panel, fe_fit.model),
        refits.run_cluster_bootstrap(panel, fe_fit.model),
    ]
    assert [collect_tuples(report) for report in reports] == [[]] * len(reports)


def test_descriptive_statistics_handle_empty_panel(table):
    empty_df = table(SCHEMA, [])
    assert_same_rows(
        get_panel_dimensions(empty_df, "e", "t"), [(0, 0, 0, None, None, True)]
    )
    assert_same_rows(
        describe_panel(empty_df, MODEL), [(name, 0, *[None] * 7) for name in "xy"]
    )


def test_duplicate_and_null_keys_are_reported(table):
    panel = table(SCHEMA, [*ROWS, ROWS[0], (None, 1, 0, 0), ("a", None, 0, 0)])
    assert_same_rows(
        find_index_violations(panel, "e", "t"),
        [("a", 1, 2), (None, 1, 1), ("a", None, 1)],
    )
    with pytest.raises(ValueError, match="not a panel"):
        validate_panel(panel, MODEL)


def test_rows_with_null_or_nan_are_dropped(table):
    panel = table(SCHEMA, [*ROWS, ("f", 1, None, 1), ("f", 2, 1, float("nan"))])
    assert_same_rows(validate_panel(panel, MODEL), table(SCHEMA, ROWS))


def test_leave_one_out_is_numerically_stable_with_outliers(table):
    rows = [*ROWS, ("huge", 1, 0, 1), ("huge", 2, 1e9, 2), ("single", 1, 1e12, 3)]
    estimates = {
        row[0]: row[3]
        for row in collect_tuples(refits.fit_leave_one_out(table(SCHEMA, rows), MODEL))
    }
    pdf = pd.DataFrame(ROWS, columns=["mun_key", "t", "x", "loyalty_adj"])
    assert estimates["huge"] == pytest.approx(
        fit_lsdv(pdf, ["x"]).estimates[0], rel=1e-12
    )
    assert estimates["single"] == pytest.approx(1e-9, rel=1e-6, abs=0)


def test_leave_one_out_returns_null_when_no_variation_remains(table):
    rows = [("a", 1, 1, 1), ("a", 2, 3, 2), *(("b", t, 0.1, t) for t in range(3))]
    actual = refits.fit_leave_one_out(table(SCHEMA, rows), MODEL)
    assert_same_rows(actual, [("a", "x", 2, None), ("b", "x", 3, 0.5)])


def test_bootstrap_ignores_row_order(table, panel):
    reordered_df = table(SCHEMA, ROWS[::-1]).repartition(3)
    assert_same_rows(
        refits.run_cluster_bootstrap(panel, MODEL),
        refits.run_cluster_bootstrap(reordered_df, MODEL),
    )


def test_logistic_fit_recovers_group_means_and_drops_collinear_terms(table):
    df = table("x double, y double", [(0, 0), (0, 0.5), (1, 1), (1, 0.8)])
    fit = fit_logistic(
        df.selectExpr("*", "1 AS one", "1 - x AS rest"), "y", ["one", "x", "rest"]
    )
    assert fit.terms == ["one", "x"]
    assert fit.estimates == pytest.approx([np.log(1 / 3), np.log(27)], abs=1e-10)


def test_logistic_fit_logs_non_convergence_on_separated_data(table, caplog):
    df = table("one double, x double, y double", [(1, 0, 1), (1, 0, 1), (1, 1, 0.3)])
    assert fit_logistic(df, "y", ["one", "x"]) is None
    assert "does not converge" in caplog.text
    assert fit_logistic(df.limit(0), "y", ["one", "x"]) is None


def test_two_way_effects_without_broadcast_match_dense_solution(
    table, caplog, monkeypatch
):
    monkeypatch.setattr(two_way, "MAX_BROADCAST_LEVELS", 0)
    monkeypatch.setattr(two_way, "ENTRIES_PER_PIECE", 1)
    rows = [
        ("a", "p", 1.0),
        ("a", "p", 2.0),
        ("a", "a", 7.0),
        ("b", "a", 4.0),
        ("c", "r", -3.0),
    ]
    pdf = pd.DataFrame(rows, columns=["buyer", "seller", "y"])
    x = pd.get_dummies(pdf[["buyer", "seller"]], dtype=float)
    effects = np.linalg.solve(
        x.T @ x + np.eye(x.shape[1]), x.T @ (pdf.y - pdf.y.mean())
    )
    expected = [
        (*name.split("_"), int(x[name].sum()), b)
        for name, b in zip(x, effects, strict=True)
    ]
    args = (
        table("buyer string, seller string, y double", rows),
        "buyer",
        "seller",
        "y",
    )

    assert_same_rows(fit_two_way_effects(*args), expected)
    assert "not converged" not in caplog.text
    monkeypatch.setattr(two_way, "MAX_STEPS", 1)
    fit_two_way_effects(*args)
    assert "not converged" in caplog.text
    assert collect_tuples(fit_two_way_effects(args[0].limit(0), *args[1:])) == []


def test_kmeans_relocates_centroid_of_empty_cluster(table, monkeypatch):
    monkeypatch.setattr(kmeans, "_seeds", lambda *_: np.array([[0.0], [1.0], [500.0]]))
    points = table("x double", zip([0.0, 0.1, 1.0, 1.1, 9.0]))
    actual = points.withColumn("label", kmeans.assign_clusters(points, ["x"], 3))
    assert_same_rows(actual, [(0.0, 0), (0.1, 0), (1.0, 1), (1.1, 1), (9.0, 2)])


def test_cross_sectional_dependence_matches_pairwise_reference_over_25_years(
    table, monkeypatch
):
    monkeypatch.setattr(diagnostics, "_PATTERNS_PER_TILE", 10)
    rng = np.random.default_rng(0)
    series = rng.normal(size=(60, 25)) + rng.normal(size=25) / 3
    series[20:][rng.random((40, 25)) < np.linspace(0.02, 0.9, 40)[:, None]] = np.nan
    series[0] = 0.5
    weighted_corrs = []
    for a, b in combinations(series[1:], 2):
        overlap = ~np.isnan(a + b)
        if overlap.sum() >= 3:
            weighted_corrs.append(
                np.corrcoef(a[overlap], b[overlap])[0, 1] * overlap.sum() ** 0.5
            )
    rows = [(int(e), int(t), series[e, t]) for e, t in np.argwhere(~np.isnan(series))]
    actual = diagnostics.cross_dependence(table("entity int, time int, e double", rows))
    assert actual == pytest.approx(
        sum(weighted_corrs) / len(weighted_corrs) ** 0.5, rel=1e-9
    )


def generate_dynamic_panel(n_entities, n_periods):
    """Simulate an AR(1) panel (rho = 0.5) whose regressor correlates with the entity effect."""
    rng = np.random.default_rng(0)
    effects = rng.normal(size=n_entities)
    y, rows = 2 * effects, []
    for t in range(-20, n_periods):
        x = effects + rng.normal(size=n_entities)
        y = 0.5 * y + 2 * x + effects + rng.normal(size=n_entities)
        observed_entities = (
            np.flatnonzero(rng.random(n_entities) < 0.85) if t >= 0 else []
        )
        rows += [(str(e), t, x[e], y[e]) for e in observed_entities]
    return rows


def test_dynamic_model_recovers_true_coefficients(table):
    fit = fit_dynamic(table(SCHEMA, generate_dynamic_panel(3000, 7)), MODEL, "lag")
    std_errors = np.sqrt(np.diag(fit.covariance))
    assert (
        abs(fit.estimates - [0.5, 2]) < 3 * std_errors
    ).all() and std_errors.max() < 0.03


def test_dynamic_model_handles_more_instruments_than_entities_and_missing_period(table):
    rows = [row for row in generate_dynamic_panel(9, 16) if row[1] != 6]
    fit = fit_dynamic(table(SCHEMA, rows), MODEL, "lag")
    pdf = pd.DataFrame(rows, columns=["mun_key", "fiscal_year", "x", "loyalty_adj"])
    estimates, std_errors, n_equations = fit_difference_gmm(pdf, ["x"])
    assert fit.n_equations == n_equations
    assert [*fit.estimates, *np.diag(fit.covariance) ** 0.5] == pytest.approx(
        [*estimates, *std_errors]
    )


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([], "no three consecutive periods"),
        ([("a", t, t, t * t) for t in (1, 2, 4, 5)], "no three consecutive periods"),
        ([(e, t, 1, y) for e, t, _, y in ROWS], "x not identified"),
        ([(e, t, x, 1) for e, t, x, _ in ROWS], "lag not identified"),
    ],
)
def test_dynamic_model_logs_reason_for_failed_fit(spark, table, caplog, rows, reason):
    fit = fit_dynamic(table(SCHEMA, rows), MODEL, "lag")
    assert (
        reason in caplog.text and dynamic_coefficient_table(spark, fit).collect() == []
    )

"""Linear models, scaling and components against NumPy on the prepared features."""

import numpy as np
import pytest

from plinth.operators import linear
from plinth.operators.metrics import regression_metrics
from plinth.plans.models import prepare_full


@pytest.fixture(scope="module")
def prepared(spark, small):
    return prepare_full(spark, small)


@pytest.fixture(scope="module")
def dense(prepared):
    p = prepared
    rows = p.sparse(p.train).collect()
    x = np.zeros((len(rows), len(p.features)))
    for r, row in enumerate(rows):
        x[r, row["fidx"]] = row["fval"]
    y = np.array([row["sale_price"] for row in rows])
    return x, y


def _stats(p):
    return linear.normal_stats(p.sparse(p.train), len(p.features), "sale_price", p.shift())


def test_ridge_matches_closed_form(prepared, dense):
    x, y = dense
    w, b = linear.ridge(_stats(prepared), 0.5)
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + 0.5 * np.eye(x.shape[1]), xc.T @ yc)
    assert np.allclose(w, want, rtol=1e-6, atol=1e-6 * np.abs(want).max())
    assert np.isclose(b, y.mean() - x.mean(0) @ want, rtol=1e-9)


def test_ols_is_minimum_norm(prepared, dense):
    x, y = dense
    w, b = linear.ols_min_norm(_stats(prepared))
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.lstsq(xc, yc, rcond=None)[0]
    resid = lambda v: np.sum((yc - xc @ v) ** 2)
    assert resid(w) <= resid(want) * (1 + 1e-6)
    assert np.linalg.norm(w) <= np.linalg.norm(want) * (1 + 1e-4)


def test_lasso_objective_is_minimal(prepared):
    stats = _stats(prepared)
    w, b = linear.lasso(stats, 1.0)
    best = linear.lasso_objective(stats, w, 1.0)
    rng = np.random.default_rng(0)
    for _ in range(20):
        probe = w + rng.normal(scale=1e-3 * (np.abs(w).max() + 1), size=w.shape)
        assert linear.lasso_objective(stats, probe, 1.0) >= best * (1 - 1e-9)


@pytest.mark.parametrize("alpha", [1.0, 1e4, 1e15])
def test_lasso_meets_its_optimality_conditions(prepared, dense, alpha):
    x, y = dense
    w, b = linear.lasso(_stats(prepared), alpha)
    pull = (x - x.mean(0)).T @ (y - x @ w - b) / len(y)
    on = w != 0
    assert np.allclose(pull[on], alpha * np.sign(w[on]), rtol=1e-3)
    assert np.all(np.abs(pull[~on]) <= alpha * (1 + 1e-3))


def test_statistics_match_numpy(spark):
    rows = [([0, 2], [3.0, 1.0], 5.0), ([0], [4.0], 7.0), ([0, 1, 2], [5.0, 1.0, 1.0], 0.0),
            ([0, 1], [9.0, 1.0], 1.0)]
    df = spark.createDataFrame(rows, "fidx array<int>, fval array<double>, y double").repartition(3)
    s = linear.normal_stats(df, 3, "y", np.array([5.0, 0.0, 0.0]))
    x = np.array([[3, 0, 1], [4, 0, 0], [5, 1, 1], [9, 1, 0]], dtype=float)
    y = np.array([5.0, 7.0, 0.0, 1.0])
    xc, yc = x - x.mean(0), y - y.mean()
    assert s.n == 4 and np.allclose(s.mean_x, x.mean(0)) and np.isclose(s.mean_y, y.mean())
    assert np.allclose(s.cxx, xc.T @ xc) and np.allclose(s.cxy, xc.T @ yc)
    assert np.isclose(s.syy, yc @ yc)
    part = s.of_features([2, 0])
    assert np.allclose(part.cxx, xc[:, [2, 0]].T @ xc[:, [2, 0]])


def _tiny(spark):
    return spark.createDataFrame([(1, [0], [1.0], 2.0), (2, [0], [2.0], 4.0), (3, [0], [3.0], 6.0)],
                                 "k long, fidx array<int>, fval array<double>, y double")


def test_ridge_example(spark):
    w, b = linear.ridge(linear.normal_stats(_tiny(spark), 1, "y"), 0.5)
    assert np.isclose(w[0], 1.6) and np.isclose(b, 0.8)


def test_lasso_example(spark):
    w, b = linear.lasso(linear.normal_stats(_tiny(spark), 1, "y"), 0.5)
    assert np.isclose(w[0], 1.25) and np.isclose(b, 1.5)


def test_metrics_example(spark):
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (7.0, 9.0)], "sale_price double, prediction double")
    r = regression_metrics(df).first()
    assert r["n"] == 3 and np.isclose(r["mae"], 1) and np.isclose(r["mse"], 1.666667, rtol=1e-6)
    assert np.isclose(r["rmse"], 1.290994, rtol=1e-6) and np.isclose(r["r2"], 0.375)


def test_metrics_constant_label(spark):
    df = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "sale_price double, prediction double")
    assert regression_metrics(df).first()["r2"] == 1.0
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 3.0)], "sale_price double, prediction double")
    assert regression_metrics(df).first()["r2"] == 0.0


def test_standardize_example(spark):
    from plinth.operators.reduce import fit_scaling
    df = spark.createDataFrame([([0], [1.0], 0.0), ([0], [2.0], 0.0), ([0], [3.0], 0.0)],
                               "fidx array<int>, fval array<double>, y double")
    s = fit_scaling(linear.normal_stats(df, 1, "y"))
    z = (np.array([1.0, 2.0, 3.0]) - s.mean[0]) / s.scale[0]
    assert np.allclose(z, [-1.224745, 0, 1.224745], atol=1e-6)


def test_components_match_numpy(prepared, dense):
    from plinth.operators.reduce import fit_components, fit_scaling
    x, _ = dense
    stats = _stats(prepared)
    scaling = fit_scaling(stats)
    comps = fit_components(stats, scaling, 10, prepared.features)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    vals = np.linalg.eigvalsh(np.cov(z.T, bias=True))[::-1]
    assert np.allclose(comps.ratio, vals[:10] / vals.sum(), rtol=1e-6, atol=1e-12)
    assert np.all(np.diff(comps.ratio) <= 1e-15)


def test_every_listing_is_priced(spark, small):
    from plinth.plans.models import predict_ridge_job
    from plinth.sources.tables import read_listings
    preds = predict_ridge_job(spark, small)
    assert preds.count() == read_listings(spark, small).count()
    assert preds.where("prediction IS NULL").count() == 0


def test_features_are_ranked_by_their_correlation_with_price(spark, small, prepared, dense):
    from plinth.plans.scoring import select_by_correlation_job
    x, y = dense
    varied = np.flatnonzero(x.std(0) > 0)
    want = {prepared.features[i]: np.corrcoef(x[:, i], y)[0, 1] for i in varied}
    got = select_by_correlation_job(spark, small, k=10).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert np.allclose([r["correlation"] for r in got], [want[r["feature"]] for r in got], atol=1e-9)
    strongest = sorted(map(abs, want.values()), reverse=True)[:10]
    assert np.allclose([abs(r["correlation"]) for r in got], strongest, atol=1e-9)


def test_map_counts_sales_and_prices_per_cell(spark, small, dense):
    from plinth.plans.reduction import GRID, embed_2d_job
    x, y = dense
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    axes = np.linalg.svd(z, full_matrices=False)[2][:2]
    axes *= np.sign(axes[np.arange(2), np.abs(axes).argmax(1)])[:, None]
    want = np.histogram2d(*(z @ axes.T).T, bins=GRID)[0]
    got = np.zeros((GRID, GRID))
    total = 0.0
    for r in embed_2d_job(spark, small).collect():
        got[r["cell_x"] - 1, r["cell_y"] - 1] = r["n_rows"]
        total += r["n_rows"] * r["mean_price"]
    assert got.sum() == len(y) and np.isclose(total, y.sum())
    # Rounding may move a sale that lies on the edge of a cell.
    assert np.abs(got - want).sum() <= 0.01 * len(y)


def test_prediction_correlation_example(spark):
    from plinth.operators.metrics import prediction_correlation
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 6.0)], "sale_price double, prediction double")
    r = prediction_correlation(df).first()
    assert r["n"] == 3 and np.isclose(r["correlation"], 4 / np.sqrt(2 * 14))

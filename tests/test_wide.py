"""Models of many features against closed forms, without their matrix of features."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators import linear
from plinth.operators.reduce import fit_components, fit_scaling, wide_components
from plinth.operators.wide import FeatureRows, leading_components, ridge
from plinth.plans.models import prepare_full


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    return prepare_full(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def rows(prepared):
    p = prepared
    return FeatureRows(p.sparse(p.train), len(p.features), "sale_price", p.shift())


def test_ridge_equals_the_direct_solution(prepared, rows):
    want, want_b = linear.ridge(prepared.stats, 0.5)
    w, b = ridge(rows, 0.5)
    assert np.abs(w - want).max() <= 1e-6 * np.abs(want).max()
    assert np.isclose(b, want_b, rtol=1e-6)


def test_components_equal_the_direct_ones(prepared, rows):
    stats = prepared.stats
    want = fit_components(stats, fit_scaling(stats), 10, prepared.features)
    scaling, found = wide_components(rows, 10, prepared.features)
    assert np.allclose(scaling.scale, fit_scaling(stats).scale, rtol=1e-9)
    assert np.allclose(found.loadings, want.loadings, atol=1e-6)
    assert np.allclose(found.ratio, want.ratio, rtol=1e-8)


def test_small_table_against_numpy(spark):
    """Shifted, constant and absent features, a row without entries, and least squares."""
    data = [([0, 2], [3.0, 1.0], 5.0), ([0], [4.0], 7.0), ([0, 1, 2], [5.0, 1.0, 1.0], 0.0),
            ([0, 1], [9.0, 1.0], 1.0), ([0], [2.0], 2.0)]
    df = spark.createDataFrame(data, "fidx array<int>, fval array<double>, y double").repartition(3)
    rows = FeatureRows(df, 4, "y", np.array([5.0, 0, 0, 0]))
    x = np.zeros((5, 4))
    for r, (i, v, _) in enumerate(data):
        x[r, i] = v
    y = np.array([r[2] for r in data])
    xc, yc = x - x.mean(0), y - y.mean()
    for alpha in (0.0, 2.0):
        want = np.linalg.pinv(xc.T @ xc + alpha * np.eye(4)) @ xc.T @ yc
        w, b = ridge(rows, alpha)
        assert np.allclose(w, want) and np.isclose(b, y.mean() - x.mean(0) @ want)
    w, _ = ridge(rows, 0.0, keep=np.array([True, False, False, False]))
    assert np.isclose(w[0], xc[:, 0] @ yc / (xc[:, 0] @ xc[:, 0])) and not w[1:].any()
    z = xc[:, :3] / xc[:, :3].std(0)
    assert np.allclose(leading_components(rows, 2)[0], np.linalg.eigvalsh(z.T @ z / 5)[:0:-1])


def test_a_hundred_thousand_features(spark):
    """Made-up rows with two of 100,000 indicators each; their matrix would take 80 GB."""
    d = 100_000
    df = spark.range(300_000).select(
        F.array((F.col("id") % 50_000).cast("int"), (50_000 + F.pmod(F.xxhash64("id"), F.lit(50_000)))
                .cast("int")).alias("fidx"), F.array(F.lit(1.0), F.lit(1.0)).alias("fval"),
        (F.col("id") % 50_000 % 7).cast("double").alias("y"))
    w, b = ridge(FeatureRows(df, d, "y"), 0.5, tolerance=1e-6)
    scored = linear.predict_sparse(df.limit(2000), w, b)
    assert scored.agg(F.max(F.abs(F.col("prediction") - F.col("y")))).first()[0] < 0.6

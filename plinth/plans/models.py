"""Feature preparation, linear models and their evaluation, as jobs.

The preparation is fitted once per job and its design frames are checkpointed,
because the same rows feed the sufficient statistics, the predictions and the
error report. Linear fits need a single aggregation pass over the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import linear, wide
from plinth.operators.metrics import prediction_correlation, regression_metrics
from plinth.operators.split import split_rows
from plinth.plans.prepare import (
    Preparation, clean, fit_fills, fit_preparation, labelled, long_form, sparse_form,
)
from plinth.operators.impute import apply_cascade, fit_cascade
from plinth.session import materialize
from plinth.sources.tables import read_listings, read_sales
from plinth.spec import DEFAULT_SPEC

RIDGE_ALPHA = 0.5
LASSO_ALPHA = 1.0
SPLIT_SEED = 42
EXPLAIN_SEED = 0
HOLDOUT_FRACTION = 0.2
INTERCEPT = "(intercept)"
# Beyond this many features, Ridge is solved without their cross products on the driver.
MOST_CROSSED_FEATURES = 4096


@dataclass
class Prepared:
    """A fitted preparation with the training rows and, optionally, held-out rows."""

    prep: Preparation
    train: DataFrame                 # design frame of the kept training rows
    test: DataFrame | None = None    # design frame of all held-out rows

    @property
    def features(self) -> list:
        return self.prep.feature_names

    def shift(self) -> np.ndarray:
        """Training means of the dense features (zero for one-hot), for centring."""
        s = np.zeros(len(self.features))
        for i, f in enumerate(self.prep.dense_features):
            m = self.prep.feature_means.get(f)
            s[i] = 0.0 if m is None else m
        return s

    @cached_property
    def stats(self) -> linear.NormalStats:
        """Sufficient statistics of the training rows, shared by all models of a job."""
        return linear.normal_stats(self.sparse(self.train), len(self.features), "sale_price",
                                   self.shift())

    @cached_property
    def wide_rows(self) -> wide.FeatureRows:
        """The training rows for solvers that only multiply them."""
        return wide.FeatureRows(self.sparse(self.train), len(self.features), "sale_price", self.shift())

    @property
    def labelled_test(self) -> DataFrame:
        """Held-out rows with a usable price."""
        return self.test.where(F.col("sale_price") != 0)

    def sparse(self, design: DataFrame, key: str = "sale_id", label: str | None = "sale_price"
               ) -> DataFrame:
        return sparse_form(self.prep, design, key, label)


def prepare_full(spark: SparkSession, folder: str, skip_after_match: bool = False) -> Prepared:
    """Preparation fitted on every sale; training rows are the labelled ones."""
    prep, design = fit_preparation(read_sales(spark, folder), DEFAULT_SPEC, skip_after_match)
    return Prepared(prep, materialize(design))


def prepare_split(sales: DataFrame, seed: int = SPLIT_SEED,
                  fraction: float = HOLDOUT_FRACTION) -> Prepared:
    """Split sales by key first, fit the preparation on the training part only.

    Held-out rows are prepared with the training state, as new rows would be.
    """
    train_raw, test_raw = split_rows(sales, "sale_id", seed, fraction)
    prep, design = fit_preparation(train_raw, DEFAULT_SPEC)
    test = prep.transform(test_raw, key="sale_id", with_label=True)
    return Prepared(prep, materialize(design), materialize(test))


def fit_linear(p: Prepared, kind: str, alpha: float | None = None,
               features: list | None = None) -> tuple[np.ndarray, float, list]:
    """Fit one linear model on the training rows; returns (w, b, feature names)."""
    if kind == "ridge" and len(p.features) > MOST_CROSSED_FEATURES:
        keep = None if features is None else np.isin(p.features, features)
        w, b = wide.ridge(p.wide_rows, RIDGE_ALPHA if alpha is None else alpha, keep=keep)
        return w, b, p.features
    names, stats = p.features, p.stats
    if features is not None:
        names = list(features)
        stats = stats.of_features([p.features.index(f) for f in names])
    if kind == "ridge":
        w, b = linear.ridge(stats, RIDGE_ALPHA if alpha is None else alpha)
    elif kind == "ols":
        w, b = linear.ols_min_norm(stats)
    elif kind == "lasso":
        w, b = linear.lasso(stats, LASSO_ALPHA if alpha is None else alpha)
    else:
        raise ValueError(kind)
    return w, b, names


def coefficients_frame(spark: SparkSession, w: np.ndarray, b: float, names: list) -> DataFrame:
    rows = [(n, float(x)) for n, x in zip(names, w)] + [(INTERCEPT, float(b))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_linear(p: Prepared, design: DataFrame, w, b, names: list, key: str,
                 label: str | None) -> DataFrame:
    weight = dict(zip(names, w))
    return linear.predict_sparse(p.sparse(design, key, label),
                                 [weight.get(f, 0.0) for f in p.features], b)


# ----- jobs --------------------------------------------------------------------

def prepare_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form training features: (sale_id, sale_price, feature, value)."""
    p = prepare_full(spark, folder)
    return long_form(p.prep, p.train, "sale_id", "sale_price")


def prepare_test_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings prepared with the sales-fitted state: (listing_id, feature, value)."""
    p = prepare_full(spark, folder)
    design = p.prep.transform(read_listings(spark, folder), key="listing_id")
    return long_form(p.prep, design, "listing_id")


def prepare_test_refit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with their own fill values and level means, training feature set."""
    p = prepare_full(spark, folder)
    design = p.prep.refit_transform(read_listings(spark, folder), key="listing_id")
    return long_form(p.prep, design, "listing_id")


def fit_ridge_job(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare_full(spark, folder)
    return coefficients_frame(spark, *fit_linear(p, "ridge"))


def fit_ols_job(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare_full(spark, folder)
    return coefficients_frame(spark, *fit_linear(p, "ols"))


def fit_lasso_job(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare_full(spark, folder)
    return coefficients_frame(spark, *fit_linear(p, "lasso"))


def regression_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample errors of the Ridge fit on all kept training rows."""
    p = prepare_full(spark, folder)
    w, b, names = fit_linear(p, "ridge")
    scored = score_linear(p, p.train, w, b, names, "sale_id", "sale_price")
    return regression_metrics(scored)


def ridge_predictions(spark: SparkSession, folder: str) -> tuple[Prepared, DataFrame, DataFrame]:
    """(prepared, listing predictions, in-sample report) of the batch scoring job."""
    p = prepare_full(spark, folder)
    w, b, names = fit_linear(p, "ridge")
    design = p.prep.transform(read_listings(spark, folder), key="listing_id")
    preds = score_linear(p, design, w, b, names, "listing_id", None).select("listing_id", "prediction")
    report = regression_metrics(score_linear(p, p.train, w, b, names, "sale_id", "sale_price"))
    return p, preds, report


def predict_ridge_job(spark: SparkSession, folder: str) -> DataFrame:
    return ridge_predictions(spark, folder)[1]


def area_only_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-feature Ridge of price on cleaned gross area, scored on a 20% holdout.

    Fills use every sale (repeats included); the split is by key after the
    unlabelled rows are dropped. Only aggregates leave the executors.
    """
    c = clean(read_sales(spark, folder), DEFAULT_SPEC)
    state = fit_cascade(c, "residential_units", "gross_sqft")
    rows = labelled(apply_cascade(c, "residential_units", "gross_sqft", state), DEFAULT_SPEC)
    rows = rows.select("sale_id", "gross_sqft", "sale_price")
    train, test = split_rows(rows, "sale_id", SPLIT_SEED, HOLDOUT_FRACTION)
    s = train.agg(F.count(F.lit(1)).alias("n"), F.avg("gross_sqft").alias("mx"),
                  F.avg("sale_price").alias("my"),
                  (F.covar_pop("gross_sqft", "sale_price") * F.count(F.lit(1))).alias("sxy"),
                  (F.var_pop("gross_sqft") * F.count(F.lit(1))).alias("sxx")).first()
    slope = s["sxy"] / (s["sxx"] + RIDGE_ALPHA)
    intercept = s["my"] - slope * s["mx"]
    scored = test.withColumn("prediction", F.lit(intercept) + F.lit(slope) * F.col("gross_sqft"))
    m = regression_metrics(scored)
    return m.select(F.lit(float(slope)).alias("slope"), F.lit(float(intercept)).alias("intercept"),
                    F.lit(int(s["n"])).cast("bigint").alias("n_train"),
                    F.col("n").alias("n_test"), "r2", "mae", "mse", "rmse")


def prediction_frame_metrics(scored: DataFrame, model: str) -> DataFrame:
    return regression_metrics(scored).select(F.lit(model).alias("model"), "*")


def correlation_frame(scored: DataFrame, model: str) -> DataFrame:
    return prediction_correlation(scored).select(F.lit(model).alias("model"), "*")

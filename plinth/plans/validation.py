"""How far the price model can be trusted: by segment, by penalty and over time."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import linear
from plinth.operators.clean import normalize_missing
from plinth.operators.metrics import regression_metrics
from plinth.operators.profile import stack_columns
from plinth.operators.reduce import project_sparse
from plinth.operators.split import HASH_SPACE, split_hash
from plinth.plans.models import (
    RIDGE_ALPHA, SPLIT_SEED, Prepared, fit_linear, prepare_split, score_linear,
)
from plinth.plans.prepare import clean, fit_preparation, labelled
from plinth.plans.timing import sale_day
from plinth.session import materialize
from plinth.sources.tables import read_sales
from plinth.spec import CATEGORICAL_FEATURES, DEFAULT_SPEC

FOLDS = 5
ALPHAS = (0.05, 0.5, 5.0, 50.0, 500.0)


def holdout_error_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error and bias of the Ridge model for each level of each category.

    A positive ``mean_error`` means priced too high. Levels are the recorded texts, before
    gaps are filled; missing ones form a level of their own.
    """
    sales = read_sales(spark, folder)
    p = prepare_split(sales)
    scored = score_linear(p, p.labelled_test, *fit_linear(p, "ridge"), "sale_id", "sale_price")
    # Copies of a sale are equal, so one of them gives the levels of all.
    levels = normalize_missing(sales).select("sale_id", *CATEGORICAL_FEATURES).dropDuplicates(["sale_id"])
    error = F.col("prediction") - F.col("sale_price")
    rows = scored.select("sale_id", error.alias("error")).join(levels, "sale_id")
    return stack_columns(rows, CATEGORICAL_FEATURES, extra=["error"]).groupBy(
        "column_name", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))


def tune_ridge_alpha_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each Ridge penalty by five-fold cross-validation over all labelled sales.

    Copies of a sale share a fold, and the preparation is fitted without the fold too.
    """
    sales = read_sales(spark, folder)
    fold = F.floor(split_hash("sale_id", SPLIT_SEED) * FOLDS / F.lit(HASH_SPACE))
    parts = []
    for k in range(FOLDS):
        prep, design = fit_preparation(sales.where(fold != k))
        p = Prepared(prep, materialize(design),
                     prep.transform(sales.where(fold == k), key="sale_id", with_label=True))
        fits = [linear.ridge(p.stats, alpha) for alpha in ALPHAS]
        scored = project_sparse(p.sparse(p.labelled_test), np.column_stack([w for w, _ in fits]),
                                np.array([b for _, b in fits]))
        parts.append(scored.select("sale_price", "scores"))
    scored = materialize(reduce(DataFrame.unionAll, parts))
    errors = [regression_metrics(scored.select("sale_price", F.col("scores")[i].alias("prediction")))
              .select(F.lit(alpha).alias("alpha"), "*") for i, alpha in enumerate(ALPHAS)]
    # One row per penalty: ranking them needs no partitioning.
    return reduce(DataFrame.unionAll, errors).withColumn(
        "rank", F.row_number().over(Window.orderBy("rmse", "alpha")))


def point_in_time_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors on each year's sales of a Ridge model that knew only what was recorded before it."""
    sales = read_sales(spark, folder)
    year = F.year(sale_day(F.col("sale_date")))
    years = sorted(r[0] for r in sales.select(year).distinct().collect() if r[0] is not None)
    results = []
    for y in years[1:]:
        start = F.lit(datetime(y, 1, 1, tzinfo=timezone.utc))
        known = sales.where(F.col("recorded_at") < start)
        coming = sales.where((F.col("recorded_at") >= start) & (year == y))
        n_train = labelled(clean(known)).count()
        if not n_train or labelled(clean(coming)).isEmpty():
            continue
        prep, design = fit_preparation(known, DEFAULT_SPEC)
        p = Prepared(prep, materialize(design), prep.transform(coming, key="sale_id", with_label=True))
        scored = score_linear(p, p.labelled_test, *fit_linear(p, "ridge", RIDGE_ALPHA), "sale_id",
                              "sale_price")
        m = regression_metrics(scored).first()
        results.append((y, n_train, m["n"], m["r2"], m["mae"], m["mse"], m["rmse"]))
    return spark.createDataFrame(results, "sale_year int, n_train long, n_test long, r2 double, "
                                          "mae double, mse double, rmse double")

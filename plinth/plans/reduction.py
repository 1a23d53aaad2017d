"""Scaling, principal components and forests on the prepared features, as jobs.

The split-based jobs share one recipe: hash-split the sales by key, fit the
preparation on the training part, reduce the training rows to sufficient
statistics once, and derive the scaling, the 10 components and the projection
weights from that small d x d state. Forests are then grown on the 10 scores.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import linear
from plinth.operators.forest import fit_forest, node_table
from plinth.operators.metrics import regression_metrics
from plinth.operators.reduce import (
    Components, Scaling, feature_importance, fit_components, fit_scaling, project_sparse,
    projection_weights, wide_components,
)
from plinth.plans.models import (
    MOST_CROSSED_FEATURES, RIDGE_ALPHA, Prepared, coefficients_frame, correlation_frame, fit_linear,
    prediction_frame_metrics, prepare_full, prepare_split, score_linear,
)
from plinth.session import materialize, scratch_folder
from plinth.sources.csv_files import write_indexed_predictions
from plinth.sources.tables import LISTINGS, SALES, read_listings, read_sales, table_path

N_COMPONENTS = 10
FOREST_TREES = 110
FOREST_SEED = 0
GRID = 50


@dataclass
class Reduced:
    """A prepared split with its scaling and leading components."""

    p: Prepared
    scaling: Scaling
    comps: Components

    def scores(self, design: DataFrame, key: str, label: str | None) -> DataFrame:
        w, b = projection_weights(self.scaling, self.comps)
        return project_sparse(self.p.sparse(design, key, label), w, b).drop("fidx", "fval")


def reduce_prepared(p: Prepared, k: int = N_COMPONENTS) -> Reduced:
    if len(p.features) > MOST_CROSSED_FEATURES:
        return Reduced(p, *wide_components(p.wide_rows, k, p.features))
    scaling = fit_scaling(p.stats)
    return Reduced(p, scaling, fit_components(p.stats, scaling, k, p.features))


def reduced_split(spark: SparkSession, folder: str) -> Reduced:
    return reduce_prepared(prepare_split(read_sales(spark, folder)))


def with_vector(scored: DataFrame, src: str = "scores", out: str = "features") -> DataFrame:
    return scored.withColumn(out, array_to_vector(F.col(src)))


# ----- scaling and components ------------------------------------------------

def standardize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature training mean and population deviation (1 when constant)."""
    r = reduced_split(spark, folder)
    rows = [(f, float(m), float(s)) for f, m, s in zip(r.p.features, r.scaling.mean, r.scaling.scale)]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def pca_project_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows' scores on the 10 components fitted on the training part."""
    r = reduced_split(spark, folder)
    s = r.scores(r.p.test, "sale_id", None)
    return s.select("sale_id", F.posexplode("scores").alias("pos", "score")).select(
        "sale_id", (F.col("pos") + 1).cast("int").alias("component"), "score")


def explained_variance_job(spark: SparkSession, folder: str) -> DataFrame:
    r = reduced_split(spark, folder)
    cum = np.concatenate([[0.0], np.cumsum(r.comps.ratio)])
    ratio = np.concatenate([[0.0], r.comps.ratio])
    rows = [(i, float(ratio[i]), float(cum[i])) for i in range(len(ratio))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def _importance_frame(spark: SparkSession, r: Reduced) -> DataFrame:
    imp = feature_importance(r.comps)
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], r.p.features[i]))
    rows = [(r.p.features[i], float(imp[i]), rank) for rank, i in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def pca_feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    return _importance_frame(spark, reduced_split(spark, folder))


def embed_2d_job(spark: SparkSession, folder: str, grid: int = GRID) -> DataFrame:
    """Row count and mean price per grid cell of the two leading components."""
    r = reduce_prepared(prepare_full(spark, folder), k=2)
    s = r.scores(r.p.train, "sale_id", "sale_price").select(
        F.col("scores")[0].alias("x"), F.col("scores")[1].alias("y"), "sale_price")
    s = materialize(s)
    b = s.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()

    def cell(c, lo, hi):
        if hi == lo:
            return F.lit(1)
        raw = F.floor(F.lit(float(grid)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1
        return F.when(F.col(c) >= F.lit(hi), F.lit(grid)).otherwise(F.least(raw, F.lit(grid)))

    return s.select(cell("x", b[0], b[1]).cast("int").alias("cell_x"),
                    cell("y", b[2], b[3]).cast("int").alias("cell_y"), "sale_price").groupBy(
        "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("sale_price").alias("mean_price"))


def feature_selection_retrain_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Keep the k features of largest component importance, refit Ridge, score the holdout."""
    r = reduced_split(spark, folder)
    imp = feature_importance(r.comps)
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], r.p.features[i]))
    kept = [r.p.features[i] for i in order[:k]]
    w, b, names = fit_linear(r.p, "ridge", features=kept)
    scored = score_linear(r.p, r.p.labelled_test, w, b, names, "sale_id", "sale_price")
    m = regression_metrics(scored)
    return m.select(F.array(*[F.lit(f) for f in kept]).alias("kept_features"),
                    F.col("n").alias("n_test"), "r2", "mae", "mse", "rmse")


# ----- forests -------------------------------------------------------------------

@dataclass
class ForestRun:
    r: Reduced
    model: object
    train_scores: DataFrame
    test_scores: DataFrame


def forest_on_scores(sales: DataFrame) -> ForestRun:
    """Split, prepare, scale, project on 10 components, grow a 110-tree forest on the scores."""
    r = reduce_prepared(prepare_split(sales))
    train = materialize(with_vector(r.scores(r.p.train, "sale_id", "sale_price")))
    test = materialize(with_vector(r.scores(r.p.labelled_test, "sale_id", "sale_price")))
    model = fit_forest(train, "features", "sale_price", trees=FOREST_TREES, seed=FOREST_SEED)
    return ForestRun(r, model, train, test)


def forest_listing_predictions(run: ForestRun, listings: DataFrame) -> DataFrame:
    design = run.r.p.prep.transform(listings, key="listing_id")
    scored = with_vector(run.r.scores(design, "listing_id", None))
    return run.model.transform(scored).select("listing_id", "prediction")


def run_forest_job(spark: SparkSession, train_path: str, listings_path: str, out_dir: str) -> dict:
    """Fit on 80% of the sales, report the errors on the rest, price every listing.

    Writes ``holdout_report`` (JSON), ``predictions`` (Parquet) and ``predictions_csv``
    (indexed lines) under ``out_dir`` and returns the report. Each is overwritten, so
    a rerun after a stop replaces partial output.
    """
    run = forest_on_scores(spark.read.parquet(train_path))
    report = forest_holdout_report(run).first().asDict()
    spark.createDataFrame([report]).write.mode("overwrite").json(
        os.path.join(out_dir, "holdout_report"))
    priced = os.path.join(out_dir, "predictions")
    forest_listing_predictions(run, spark.read.parquet(listings_path)).write.mode(
        "overwrite").parquet(priced)
    write_indexed_predictions(spark.read.parquet(priced), os.path.join(out_dir, "predictions_csv"))
    return report


def forest_train_and_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing predictions of the forest job (its files go to a scratch folder)."""
    out = scratch_folder(spark, "forest-job")
    run_forest_job(spark, table_path(folder, SALES), table_path(folder, LISTINGS), out)
    return spark.read.parquet(os.path.join(out, "predictions"))


def forest_holdout_report(run: ForestRun) -> DataFrame:
    """Holdout RMSE (and the other errors) of the forest on labelled held-out rows."""
    return regression_metrics(run.model.transform(run.test_scores))


def _ridge_on_scores(run: ForestRun) -> DataFrame:
    """Ridge (alpha 0.5) on the training scores, applied to the held-out scores."""
    k = run.r.comps.k
    idx = F.sequence(F.lit(0), F.lit(k - 1))

    def sparse(df):
        return df.select("sale_id", "sale_price", idx.alias("fidx"), F.col("scores").alias("fval"))

    stats = linear.normal_stats(sparse(run.train_scores), k, "sale_price")
    w, b = linear.ridge(stats, RIDGE_ALPHA)
    return linear.predict_sparse(sparse(run.test_scores), w, b)


def holdout_evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    run = forest_on_scores(read_sales(spark, folder))
    forest = prediction_frame_metrics(run.model.transform(run.test_scores), "forest")
    ridge = prediction_frame_metrics(_ridge_on_scores(run), "ridge")
    return forest.unionByName(ridge)


def prediction_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    run = forest_on_scores(read_sales(spark, folder))
    forest = correlation_frame(run.model.transform(run.test_scores), "forest")
    ridge = correlation_frame(_ridge_on_scores(run), "ridge")
    return forest.unionByName(ridge)


def forest_score_listing_refit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings scored with features, scaling and components refitted on the listings themselves."""
    run = forest_on_scores(read_sales(spark, folder))
    p = run.r.p
    design = materialize(p.prep.refit_transform(read_listings(spark, folder), key="listing_id"))
    sparse = p.sparse(design, "listing_id", None)
    stats = linear.normal_stats(sparse.withColumn("_y", F.lit(0.0)), len(p.features), "_y",
                                _listing_shift(p, design))
    scaling = fit_scaling(stats)
    comps = fit_components(stats, scaling, N_COMPONENTS, p.features)
    w, b = projection_weights(scaling, comps)
    scored = with_vector(project_sparse(sparse, w, b))
    return run.model.transform(scored).select("listing_id", "prediction")


def _listing_shift(p: Prepared, design: DataFrame) -> np.ndarray:
    dense = p.prep.dense_features
    row = design.agg(*[F.avg(c).alias(c) for c in dense]).first()
    s = np.zeros(len(p.features))
    for i, c in enumerate(dense):
        s[i] = row[c] or 0.0
    return s


def fit_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of 110 seeded trees on all prepared training rows."""
    from plinth.plans.prepare import ml_vectors
    p = prepare_full(spark, folder)
    model = fit_forest(ml_vectors(p.prep, p.train), "features", "sale_price",
                       trees=FOREST_TREES, seed=FOREST_SEED)
    return node_table(model, p.features)


def predict_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    from plinth.plans.prepare import ml_vectors
    p = prepare_full(spark, folder)
    model = fit_forest(ml_vectors(p.prep, p.train), "features", "sale_price",
                       trees=FOREST_TREES, seed=FOREST_SEED)
    design = p.prep.transform(read_listings(spark, folder), key="listing_id")
    return model.transform(ml_vectors(p.prep, design)).select("listing_id", "prediction")


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """OLS, Ridge, Lasso, a forest and the area-only Ridge on one holdout, ranked by RMSE."""
    from plinth.plans.prepare import ml_vectors
    p = prepare_split(read_sales(spark, folder))
    parts = []
    for kind in ("ols", "ridge", "lasso"):
        w, b, names = fit_linear(p, kind)
        parts.append(prediction_frame_metrics(
            score_linear(p, p.labelled_test, w, b, names, "sale_id", "sale_price"), kind))
    w, b, names = fit_linear(p, "ridge", features=["gross_sqft"])
    parts.append(prediction_frame_metrics(
        score_linear(p, p.labelled_test, w, b, names, "sale_id", "sale_price"), "area_only"))
    model = fit_forest(ml_vectors(p.prep, p.train), "features", "sale_price",
                       trees=FOREST_TREES, seed=FOREST_SEED)
    parts.append(prediction_frame_metrics(model.transform(ml_vectors(p.prep, p.labelled_test)), "forest"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    # Five rows: ranking them needs no partitioning.
    return out.withColumn("rank", F.row_number().over(Window.orderBy("rmse", "model")).cast("int"))

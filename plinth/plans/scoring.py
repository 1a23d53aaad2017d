"""The scoring jobs: fit on the sales, price every listing, deliver the files.

``run_ridge_job`` is the batch scoring job: it takes the training, listing and
output paths, fits the preparation and Ridge on the sales only, writes the
in-sample report, the predictions file and the fitted state (so a stream can
score listings later without refitting), and replaces any partial output of an
earlier, interrupted run.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.clean import passing_rows
from plinth.operators.metrics import regression_metrics
from plinth.plans.cleaning import write_quarantine
from plinth.plans.models import Prepared, fit_linear, prepare_full, ridge_predictions, score_linear
from plinth.plans.prepare import Preparation, fit_preparation, long_form
from plinth.plans.stages import load_preparation, save_preparation
from plinth.session import materialize, scratch_folder
from plinth.sources.csv_files import (
    read_lines, read_records_csv, write_indexed_predictions, write_predictions_csv,
)
from plinth.sources.tables import read_listings, read_sales
from plinth.spec import (
    DEFAULT_SPEC, LISTINGS_SCHEMA, NUMERIC_TEXT_COLUMNS, PLACEHOLDER_TOKENS, SALES_SCHEMA, SaleSpec,
)


# ----- fitted state on disk ---------------------------------------------------

def save_state(prep: Preparation, w: np.ndarray, b: float, names: list, path: str) -> None:
    """Write the preparation and the linear model under ``path`` (overwriting)."""
    save_preparation(prep, path, mode="overwrite")
    model = {"coefficients": [float(x) for x in w], "intercept": float(b), "features": names}
    prep.encodings.df.sparkSession.createDataFrame([(json.dumps(model),)], "model string").coalesce(
        1).write.mode("overwrite").text(os.path.join(path, "model"))


def load_state(spark: SparkSession, path: str, spec: SaleSpec = DEFAULT_SPEC
               ) -> tuple[Preparation, np.ndarray, float, list]:
    model = json.loads(spark.read.text(os.path.join(path, "model")).first()["value"])
    return (load_preparation(spark, path, spec), np.array(model["coefficients"]), model["intercept"],
            model["features"])


# ----- the batch scoring job ------------------------------------------------------

def run_ridge_job(spark: SparkSession, train_path: str, listings_path: str, out_dir: str,
                  single_file: bool = False) -> dict:
    """Fit on the Parquet sales at ``train_path``, price the listings, write all to out_dir."""
    return price_listings(spark.read.parquet(train_path), spark.read.parquet(listings_path),
                          out_dir, single_file)


def run_ridge_csv_job(spark: SparkSession, train_path: str, listings_path: str, out_dir: str,
                      single_file: bool = False) -> dict:
    """The same on CSV exports, setting bad records aside instead of stopping at them.

    Lines that can't be read go to ``rejected_sales`` and ``rejected_listings`` with their
    file and line number, sales with an unreadable area or price to ``quarantine``.
    """
    sales, bad_sales = read_records_csv(spark, train_path, SALES_SCHEMA)
    listings, bad_listings = read_records_csv(spark, listings_path, LISTINGS_SCHEMA)
    bad_sales.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_sales"))
    bad_listings.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_listings"))
    write_quarantine(sales, NUMERIC_TEXT_COLUMNS, os.path.join(out_dir, "quarantine"))
    return price_listings(passing_rows(sales, NUMERIC_TEXT_COLUMNS, PLACEHOLDER_TOKENS), listings,
                          out_dir, single_file)


def price_listings(sales: DataFrame, listings: DataFrame, out_dir: str,
                   single_file: bool = False) -> dict:
    """Fit on the raw sales, price the raw listings and write every output to out_dir.

    Every output is written in overwrite mode, so a rerun after a stop replaces
    partial output instead of appending to it.
    """
    prep, design = fit_preparation(sales, DEFAULT_SPEC)
    p = Prepared(prep, materialize(design))
    w, b, names = fit_linear(p, "ridge")
    prepared = prep.transform(listings, key="listing_id")
    preds = materialize(score_linear(p, prepared, w, b, names, "listing_id", None)
                        .select("listing_id", "prediction"))
    report = regression_metrics(score_linear(p, p.train, w, b, names, "sale_id", "sale_price"))
    report.write.mode("overwrite").json(os.path.join(out_dir, "in_sample_report"))
    write_predictions_csv(preds, os.path.join(out_dir, "predictions_csv"), single_file=single_file)
    preds.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    save_state(prep, w, b, names, os.path.join(out_dir, "state"))
    return report.first().asDict()


def ridge_train_and_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing predictions of the batch scoring job (its files go to a scratch folder)."""
    out = scratch_folder(spark, "ridge-job")
    run_ridge_job(spark, os.path.join(folder, "property_sales.parquet"),
                  os.path.join(folder, "property_listings.parquet"), out)
    return spark.read.parquet(os.path.join(out, "predictions"))


def write_predictions_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions file read back: (line_number, sale_price)."""
    _, preds, _ = ridge_predictions(spark, folder)
    path = scratch_folder(spark, "predictions-csv")
    write_predictions_csv(materialize(preds), path)
    lines = read_lines(spark, path)
    data = lines.where(F.col("line_index") > 0)
    return data.select((F.col("line_index") - 1).alias("line_number"),
                       F.col("value").cast("double").alias("sale_price"))


def write_indexed_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's indexed predictions file read back: (position, prediction)."""
    from plinth.plans.reduction import forest_on_scores, forest_listing_predictions
    run = forest_on_scores(read_sales(spark, folder))
    preds = materialize(forest_listing_predictions(run, read_listings(spark, folder)))
    path = scratch_folder(spark, "indexed-csv")
    write_indexed_predictions(preds, path)
    data = read_lines(spark, path).where(F.col("line_index") > 0)
    parts = F.split(F.col("value"), ",")
    return data.select(parts[0].cast("bigint").alias("position"),
                       parts[1].cast("double").alias("prediction"))


def attach_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing attributes and predictions side by side, full outer join on the key."""
    _, preds, _ = ridge_predictions(spark, folder)
    attrs = read_listings(spark, folder).select("listing_id", "district", "address")
    return attrs.join(preds, "listing_id", "full").select("listing_id", "district", "address",
                                                          "prediction")


# ----- encodings -------------------------------------------------------------------

def encoding_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_full(spark, folder).prep.gate


def gated_mean_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_full(spark, folder).prep.encodings.df


def gated_mean_encode_with_skip_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_full(spark, folder, skip_after_match=True).prep.encodings.df


def one_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse one-hot rows (sale_id, feature, 1) for the columns left after mean encoding."""
    p = prepare_full(spark, folder)
    lf = long_form(p.prep, p.train, "sale_id")
    onehot = set(p.prep.onehot_features)
    dense = p.prep.dense_features
    return lf.where(~F.col("feature").isin(dense) if dense else F.lit(True)).select(
        "sale_id", "feature", F.col("value").cast("int").alias("value")) if onehot else \
        spark.createDataFrame([], "sale_id bigint, feature string, value int")


def missing_report_prepared_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per encoded feature before the final mean fill (null levels only)."""
    p = prepare_full(spark, folder)
    n = p.train.count()
    enc = p.prep.encodings.df.groupBy("category_column").agg(F.sum("n_rows").alias("known"))
    rows = [(c,) for c in p.prep.encoded_columns]
    cols = spark.createDataFrame(rows, "category_column string") if rows else None
    if cols is None:
        return spark.createDataFrame([], "column_name string, null_count bigint, null_fraction double")
    out = cols.join(enc, "category_column", "left").select(
        F.col("category_column").alias("column_name"),
        (F.lit(n) - F.coalesce("known", F.lit(0))).cast("bigint").alias("null_count"))
    return out.where(F.col("null_count") > 0).select(
        "column_name", "null_count", (F.col("null_count") / F.lit(n)).alias("null_fraction")
    ).orderBy(F.col("null_fraction").desc(), "column_name")


def select_by_correlation_job(spark: SparkSession, folder: str, k: int = 10,
                              min_abs: float | None = None) -> DataFrame:
    """Features ranked by |Pearson correlation| with price over all kept rows."""
    p = prepare_full(spark, folder)
    stats = p.stats
    var = np.diag(stats.cxx)
    rows = []
    for i, f in enumerate(p.features):
        if var[i] <= 0 or stats.syy <= 0:
            continue
        rows.append((f, float(stats.cxy[i] / np.sqrt(var[i] * stats.syy))))
    rows.sort(key=lambda r: (-abs(r[1]), r[0]))
    if min_abs is not None:
        rows = [r for r in rows if abs(r[1]) >= min_abs]
    else:
        rows = rows[:k]
    return spark.createDataFrame([(f, c, i) for i, (f, c) in enumerate(rows, start=1)],
                                 "feature string, correlation double, rank int")

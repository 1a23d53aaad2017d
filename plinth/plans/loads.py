"""Keeping results current while the sales table grows by a load a month.

Each load leaves a small state in a folder: sketches for the profile, cross products for
the price model. Later results come from these states alone, so that no record is read
twice. A load that arrives in several parts leaves several states, which add up.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import linear
from plinth.operators.profile import stack_columns
from plinth.plans.cleaning import clean_sales
from plinth.plans.models import RIDGE_ALPHA, Prepared
from plinth.plans.prepare import Preparation, fit_preparation, sparse_form
from plinth.plans.profiling import APPROX_COLUMNS
from plinth.plans.stages import LISTING_KEY, save_preparation
from plinth.plans.timing import utc_month
from plinth.session import scratch_folder
from plinth.sources.tables import read_listings, read_sales

# Errors of 0.8% (distinct values, one deviation) and 0.4% (ranks, 99 of 100 times).
DISTINCT_LOG_CELLS = 14
QUANTILE_ITEMS = 800
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

TRAINING_MONTHS = 12


# ----- profile ---------------------------------------------------------------------

def add_profile_states(cleaned: DataFrame, columns: Sequence[str], path: str) -> None:
    """Append the profile states of newly recorded sales to the folder ``path``."""
    value = F.col("value").cast("double")
    stack_columns(cleaned.select(utc_month(F.col("recorded_at")).alias("load_month"),
                                 *[F.col(c).cast("double").alias(c) for c in columns]),
                  columns, "value", extra=["load_month"]).groupBy("load_month", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(value.isNull()).alias("n_null"),
        # Adding zero makes both zeros one value.
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value + 0.0)), DISTINCT_LOG_CELLS).alias("distinct"),
        F.kll_sketch_agg_double(value, QUANTILE_ITEMS).alias("quantiles")
    ).write.mode("append").parquet(path)


def profile_by_load(states: DataFrame) -> DataFrame:
    """After each load, the profile of all records received until then."""
    loads = states.groupBy("load_month", "column_name").agg(
        F.sum("n_rows").alias("n_new"), F.sum("n_null").alias("n_null"),
        F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"))
    # A column has one row per load here.
    so_far = Window.partitionBy("column_name").orderBy("load_month")
    running = loads.select(
        "load_month", "column_name", "n_new", F.sum("n_new").over(so_far).alias("n_rows"),
        F.sum("n_null").over(so_far).alias("n_null"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"),
        F.kll_merge_agg_double("quantiles").over(so_far).alias("quantiles"))
    known = F.col("n_rows") > F.col("n_null")
    return running.select(
        "load_month", "column_name", "n_new", "n_rows", "n_null",
        F.when(known, F.hll_sketch_estimate("distinct")).alias("approx_distinct"),
        *[F.when(known, F.kll_sketch_get_quantile_double("quantiles", F.lit(q))).alias(name)
          for name, q in QUARTILES.items()])


def profile_by_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the sales as it stood after each month of records."""
    path = scratch_folder(spark, "profile-states")
    add_profile_states(clean_sales(spark, folder), APPROX_COLUMNS, path)
    return profile_by_load(spark.read.parquet(path))


# ----- price model -------------------------------------------------------------------

def month_number(time: Column) -> Column:
    month = utc_month(time)
    return F.year(month) * 12 + F.month(month) - 1


def add_training_states(prep: Preparation, sales: DataFrame, shift: np.ndarray, some_price: float,
                        path: str) -> None:
    """Append the cross products of newly recorded sales, by month, to the folder ``path``."""
    # The month takes the place of the key, which a fit doesn't need.
    key = prep.spec.key
    design = prep.transform(sales.withColumn(key, month_number(F.col("recorded_at"))), with_label=True)
    rows = sparse_form(prep, design.where(F.col(prep.spec.label) != 0), key, prep.spec.label)
    linear.cross_products(rows, len(shift), prep.spec.label, shift, some_price, part=key).withColumnRenamed(
        "part", "month").repartition("month").write.mode("append").partitionBy("month").parquet(path)


def monthly_models(states: DataFrame, months: range, shift: np.ndarray, some_price: float,
                   alpha: float = RIDGE_ALPHA) -> list:
    """(month, training rows, coefficients, intercept): Ridge on the twelve months before each.

    Months without training rows have no model. The driver holds one matrix of features.
    """
    recent, models = deque(maxlen=TRAINING_MONTHS), []
    for month in range(months.start - TRAINING_MONTHS, months.stop):
        if month in months:
            g = np.zeros((len(shift) + 2) ** 2)
            for cell, total in recent:
                np.add.at(g, cell, total)
            if g[-1]:
                w, b = linear.ridge(linear.centred_stats(g, shift, some_price), alpha)
                models.append((month, round(g[-1]), w.tolist(), float(b)))
        new = states.where(F.col("month") == month).select("cell", "s").toArrow()
        recent.append((new["cell"].to_numpy(), new["s"].to_numpy()))
    return models


def price_on_arrival(sales: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """Price each listing with the model that was current in the month of its arrival.

    The preparation is learned from the first twelve months of records. From then on, each
    month has a Ridge model of the sales recorded in the twelve months before it. Preparation,
    monthly states and models are stored under ``path``, a new folder. Listings without a
    current model have no price.
    """
    spark = sales.sparkSession
    month = month_number(F.col("recorded_at"))
    start = sales.agg(F.min(month)).first()[0]
    end = listings.agg(F.max(month)).first()[0]
    prep, design = fit_preparation(sales.where(month < start + TRAINING_MONTHS))
    save_preparation(prep, os.path.join(path, "preparation"))
    shift = Prepared(prep, design).shift()
    some_price = design.agg(F.avg(prep.spec.label)).first()[0]
    add_training_states(prep, sales, shift, some_price, os.path.join(path, "months"))
    states = spark.read.parquet(os.path.join(path, "months"))
    models = monthly_models(states, range(start + TRAINING_MONTHS, (end or start) + 1), shift, some_price)
    spark.createDataFrame(models, "month int, n_train bigint, w array<double>, b double").write.parquet(
        os.path.join(path, "models"))

    arrived = prep.transform(listings.withColumn(
        LISTING_KEY, F.struct(LISTING_KEY, month.alias("month"))), LISTING_KEY)
    rows = sparse_form(prep, arrived, LISTING_KEY).select(f"{LISTING_KEY}.*", "fidx", "fval")
    priced = rows.join(spark.read.parquet(os.path.join(path, "models")), "month", "left")
    product = F.aggregate(F.arrays_zip("fidx", "fval"), F.lit(0.0),
                          lambda total, e: total + e["fval"] * F.element_at("w", e["fidx"] + 1))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return priced.select(LISTING_KEY, F.when(F.col("b").isNotNull(), first_day).alias("model_month"),
                         "n_train", (product + F.col("b")).alias("prediction"))


def price_listings_on_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_on_arrival(read_sales(spark, folder), read_listings(spark, folder),
                            scratch_folder(spark, "monthly-models"))

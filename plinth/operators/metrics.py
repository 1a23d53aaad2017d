"""Regression error metrics as one aggregate over (label, prediction) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import pearson


def regression_metrics(df: DataFrame, label: str = "sale_price", pred: str = "prediction",
                       by: list | None = None) -> DataFrame:
    """n, r2, mae, mse, rmse (per group when ``by`` is given).

    SST comes from the population variance of the label, so it is computed with
    a stable central-moment update instead of raw power sums. A constant label
    gives r2 = 1 for a perfect fit and 0 otherwise.
    """
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    err = y - p
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return grouped.select(*(by or []), F.col("n").cast("bigint").alias("n"), r2.alias("r2"),
                          "mae", "mse", F.sqrt("mse").alias("rmse"))


def prediction_correlation(df: DataFrame, label: str = "sale_price", pred: str = "prediction",
                           by: list | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"),
            pearson(F.col(pred), F.col(label)).alias("correlation")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)

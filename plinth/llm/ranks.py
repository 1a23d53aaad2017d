"""Gapless numbers inside groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window partition holds on average.
ROWS_PER_BIN = 400


def rank_in_groups(df: DataFrame, group: str, unique: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0, in column ``name``.

    A group is dealt into hashed bins of a few hundred rows, the bins' sizes are summed
    up to give each bin its first number, and rows are numbered inside their bin. The
    number of groups must be small and bounded (their sizes are broadcast); the rows of
    a group need not be. ``unique`` must tell the rows of ``df`` apart.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_BIN).alias("_bins"))
    binned = df.join(F.broadcast(sizes), group).withColumn(
        "_bin", F.pmod(F.xxhash64(*unique), F.col("_bins")))
    starts = binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.withColumn("_start", F.sum("_rows").over(
        Window.partitionBy(group).orderBy("_bin")) - F.col("_rows"))
    place = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(*unique)) - 1
    ranked = binned.withColumn("_place", place)
    return ranked.join(starts.drop("_rows"), [group, "_bin"]).withColumn(
        name, F.col("_start") + F.col("_place")).drop("_bins", "_bin", "_start", "_place")

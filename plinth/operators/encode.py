"""Category encodings: the spread gate, gated mean encoding and one-hot levels.

All statistics come from one stacked aggregate: every categorical column is
unpivoted to (column, level) and grouped once, giving each level's row count and
its mean of every numeric feature. The gate, the mean encodings and the encoded
columns' fill means are all read from that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.profile import stack_columns

# Relative margin by which the spread of level means must exceed the feature's
# own spread; it keeps summation order from deciding exact ties.
GATE_MARGIN = 1e-12


def level_stats(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(category_column, level, n_rows, mean_<x> per numeric x) over non-null levels."""
    stacked = stack_columns(df, categorical, "level", extra=[
        F.col(x).cast("double").alias(x) for x in numeric]).where(
            "level IS NOT NULL").withColumnRenamed("column_name", "category_column")
    return stacked.groupBy("category_column", "level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(x).alias(f"mean_{x}") for x in numeric])


def encoding_gate(df: DataFrame, levels: DataFrame, categorical: Sequence[str],
                  numeric: Sequence[str], margin: float = GATE_MARGIN) -> DataFrame:
    """One row per (category_column, numeric_column): does the level-mean spread win?

    ``levels`` is :func:`level_stats` over the same rows. Deviations are sample
    deviations; each level counts once; fewer than two values give null, and a
    null deviation fails the gate.
    """
    feat = df.agg(*[F.stddev_samp(F.col(x).cast("double")).alias(x) for x in numeric]).first()
    per_col = levels.groupBy("category_column").agg(
        F.count(F.lit(1)).alias("n_levels"),
        *[F.stddev_samp(f"mean_{x}").alias(f"sd_{x}") for x in numeric])
    rows = None
    for x in numeric:
        sd_feature = feat[x]
        part = per_col.select(
            "category_column", F.lit(x).alias("numeric_column"), "n_levels",
            F.lit(sd_feature).cast("double").alias("std_feature"),
            F.col(f"sd_{x}").alias("std_level_means"))
        rows = part if rows is None else rows.unionByName(part)
    spark = df.sparkSession
    # Every (column, feature) pair appears, even for a column without known levels.
    full = spark.createDataFrame([(c, x) for c in categorical for x in numeric],
                                 "category_column string, numeric_column string")
    out = full.join(rows, ["category_column", "numeric_column"], "left").select(
        "category_column", "numeric_column",
        F.coalesce(F.col("n_levels"), F.lit(0)).cast("bigint").alias("n_levels"),
        "std_feature", "std_level_means")
    passes = (F.col("std_level_means").isNotNull() & F.col("std_feature").isNotNull()
              & (F.col("std_level_means") > F.col("std_feature") * (1 + margin)))
    return out.withColumn("passes", F.coalesce(passes, F.lit(False)))


def choose_encodings(gate_rows: list, categorical: Sequence[str], numeric: Sequence[str],
                     skip_after_match: bool = False) -> list[tuple[str, str]]:
    """Pick (category_column, numeric_column) pairs from the collected gate.

    Without ``skip_after_match`` each column takes the first numeric feature, in
    order, that passes. With it, columns are visited as a list that shrinks while
    it is walked: after a column is encoded, the one that slides into its place is
    not tested against the same feature.
    """
    passed = {(r["category_column"], r["numeric_column"]): bool(r["passes"]) for r in gate_rows}
    chosen: list[tuple[str, str]] = []
    if not skip_after_match:
        for c in categorical:
            for x in numeric:
                if passed.get((c, x), False):
                    chosen.append((c, x))
                    break
        return chosen
    remaining = list(categorical)
    for x in numeric:
        pos = 0
        while pos < len(remaining):
            c = remaining[pos]
            if passed.get((c, x), False):
                chosen.append((c, x))
                remaining.pop(pos)
            pos += 1
    order = {c: i for i, c in enumerate(categorical)}
    return sorted(chosen, key=lambda p: order[p[0]])


def encoding_table(levels: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(category_column, level, numeric_column, encoded_value, n_rows) for chosen pairs."""
    spark = levels.sparkSession
    if not pairs:
        return spark.createDataFrame(
            [], "category_column string, level string, numeric_column string, "
                "encoded_value double, n_rows bigint")
    value = None
    for c, x in pairs:
        cond = F.col("category_column") == c
        value = F.when(cond, F.col(f"mean_{x}")) if value is None else value.when(cond, F.col(f"mean_{x}"))
    name = None
    for c, x in pairs:
        cond = F.col("category_column") == c
        name = F.when(cond, F.lit(x)) if name is None else name.when(cond, F.lit(x))
    return levels.where(F.col("category_column").isin([c for c, _ in pairs])).select(
        "category_column", "level", name.alias("numeric_column"),
        value.alias("encoded_value"), "n_rows")

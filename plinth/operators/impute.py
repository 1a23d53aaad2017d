"""Aggregate-then-fill imputation.

Statistics are computed with partial (map-side) aggregation and come back as a
handful of values (modes, means) or as a small per-key table (group means) that is
joined back. No statistic is computed with a window over a whole partition key,
so a hot key never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.columns import numeric_type
from plinth.plans.joins import Lookup, lookup_join


def column_modes(df: DataFrame, columns: Sequence[str], fail_if_empty: bool = True) -> dict:
    """Most frequent non-null value per column; ties go to the smallest value.

    Numbers compare numerically and text by code point. All columns are stacked
    into one (column, value) frame so a single shuffle counts every level.
    """
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.col(c) if numeric_type(types[c]) else F.lit(None)).cast("double").alias("num"),
        (F.lit(None) if numeric_type(types[c]) else F.col(c)).cast("string").alias("txt"))
        for c in columns])
    stacked = df.select(F.inline(cells)).where("num IS NOT NULL OR txt IS NOT NULL")
    counts = stacked.groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "num", "txt")).alias("best"))
    found = {r["column_name"]: r["best"] for r in best.collect()}
    out = {}
    for c in columns:
        if c not in found:
            if fail_if_empty:
                raise ValueError(f"impute_mode: column {c} is null on every row")
            out[c] = None
            continue
        b = found[c]
        if numeric_type(types[c]):
            v = b["num"]
            out[c] = int(v) if isinstance(types[c], (T.LongType, T.IntegerType, T.ShortType)) else v
        else:
            out[c] = b["txt"]
    return out


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """coalesce each named column with its fill value, keeping column order and types."""
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit(values[f.name]).cast(f.dataType)).alias(f.name)
        if f.name in values and values[f.name] is not None else F.col(f.name)
        for f in df.schema.fields
    ])


def impute_mode(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict]:
    modes = column_modes(df, columns)
    return fill_values(df, modes), modes


def group_means(df: DataFrame, key: str, value: str, out: str = "group_mean") -> DataFrame:
    """Mean of the known ``value`` per non-null ``key``; null keys form no group."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(out)))


def attach_group_mean(df: DataFrame, key: str, value: str, out: str = "group_mean",
                      means: Lookup | None = None) -> DataFrame:
    """Every row gets its group's mean (null for a null key or an all-missing group)."""
    means = means or Lookup(group_means(df, key, value, out))
    return lookup_join(df, means, on=key, how="left")


def column_means(df: DataFrame, columns: Sequence[str]) -> dict:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict]:
    means = column_means(df, columns)
    out = df.select(*[
        F.coalesce(F.col(f.name).cast("double"), F.lit(means[f.name]).cast("double")).alias(f.name)
        if f.name in means else F.col(f.name)
        for f in df.schema.fields
    ])
    return out, means


class CascadeState:
    """What the three-step area fill learned: key mode, group means, final mode."""

    def __init__(self, key_mode, means: Lookup, value_mode):
        self.key_mode = key_mode
        self.means = means
        self.value_mode = value_mode


def fit_cascade(df: DataFrame, key: str, value: str, key_mode=None) -> CascadeState:
    """Learn the cascade: mode of the key, mean per filled key, mode after that fill."""
    if key_mode is None:
        key_mode = column_modes(df, [key])[key]
    keyed = fill_values(df, {key: key_mode})
    means = Lookup(group_means(keyed, key, value, "_gm"))
    filled = apply_group_fill(keyed, key, value, means)
    value_mode = column_modes(filled, [value])[value]
    return CascadeState(key_mode, means, value_mode)


def apply_group_fill(df: DataFrame, key: str, value: str, means: Lookup) -> DataFrame:
    cols = [c for c in df.columns]
    joined = lookup_join(df, means, on=key, how="left")
    return joined.select(*[
        F.coalesce(F.col(value), F.col("_gm")).alias(value) if c == value else F.col(c)
        for c in cols
    ])


def apply_cascade(df: DataFrame, key: str, value: str, state: CascadeState) -> DataFrame:
    keyed = fill_values(df, {key: state.key_mode})
    filled = apply_group_fill(keyed, key, value, state.means)
    return fill_values(filled, {value: state.value_mode})

"""Row-wise cleaning: placeholders to nulls, numeric text to doubles, row filters.

Each operator is one projection or filter, so Catalyst fuses a chain of them into
a single codegen stage and pushes the filters down where it can.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.columns import (
    integral_type, is_decimal_text, nullify_tokens, nullify_zero, numeric_type, parse_decimal,
)
from plinth.session import materialize
from plinth.spec import PLACEHOLDER_TOKENS


def normalize_missing(df: DataFrame, tokens: Sequence[str] = PLACEHOLDER_TOKENS,
                      zero: bool = True, exclude: Iterable[str] = ("sale_id", "listing_id", "recorded_at")
                      ) -> DataFrame:
    """Turn placeholder cells into nulls, by whole-cell exact match.

    Text cells equal to one of ``tokens`` become null; integer cells equal to 0
    become null when ``zero`` is set (real zeros included, on purpose). Floating
    NaN becomes null as well. Columns in ``exclude`` pass unchanged.
    """
    skip = set(exclude)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, T.StringType):
            cols.append(nullify_tokens(c, tokens).alias(f.name))
        elif integral_type(f.dataType) and zero:
            cols.append(nullify_zero(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            bad = F.isnan(c) | (c == 0) if zero else F.isnan(c)
            cols.append(F.when(bad, F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def validate_numeric_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Failing values per column: (column_name, value, n_rows).

    A value passes when it is null or reads as a decimal number. The aggregate is
    partial per partition before its shuffle, so a hot value costs one row per task.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                       for c in columns])
    return df.select(F.inline(values)).where(~is_decimal_text(F.col("value"))).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def holds_unreadable_number(columns: Sequence[str], tokens: Sequence[str] = ()) -> Column:
    """True for a row with text that is neither a number, null nor one of ``tokens``."""
    return reduce(or_, [~is_decimal_text(nullify_tokens(F.col(c), tokens)) for c in columns])


def quarantine(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ()) -> DataFrame:
    """Rows with at least one failing numeric text value, unchanged."""
    return df.where(holds_unreadable_number(columns, tokens))


def passing_rows(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ()) -> DataFrame:
    """The complement of :func:`quarantine`."""
    return df.where(~holds_unreadable_number(columns, tokens))


def cast_numeric(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Cast numeric text to double after trimming ASCII spaces.

    With ``strict`` the job fails, naming the column and value, on text that is
    not a decimal number; otherwise such text becomes null.
    """
    wanted = set(columns)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name not in wanted:
            cols.append(c)
            continue
        parsed = parse_decimal(c) if isinstance(f.dataType, T.StringType) else c.cast("double")
        if strict and isinstance(f.dataType, T.StringType):
            parsed = F.when(is_decimal_text(c), parsed).otherwise(
                F.raise_error(F.concat(F.lit(f"cast_numeric: column {f.name} holds text that is "
                                             "not a number: '"), c, F.lit("'"))).cast("double")
            )
        cols.append(parsed.alias(f.name))
    return df.select(*cols)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls in the given columns by constants."""
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit(values[f.name]).cast(f.dataType)).alias(f.name)
        if f.name in values else F.col(f.name)
        for f in df.schema.fields
    ])


def drop_unlabeled(df: DataFrame, label: str = "sale_price") -> DataFrame:
    """Remove rows whose label is zero (after the constant fill) or missing."""
    return df.where(F.col(label).isNotNull() & (F.col(label) != 0))


def filter_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with lo <= column <= hi, both bounds inclusive."""
    return df.where(F.col(column).between(lo, hi))


def clip_range(column, lo: float, hi: float):
    """Clamp to [lo, hi]; null stays null (``greatest``/``least`` would not)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def select_features(df: DataFrame, key: str, label: str | None, categorical: Sequence[str],
                    numeric: Sequence[str]) -> DataFrame:
    """Keep the key, the candidate features and the label, in table order.

    Numeric features become double; everything not named is dropped.
    """
    keep = {key, *categorical, *numeric} | ({label} if label else set())
    cols = []
    for f in df.schema.fields:
        if f.name not in keep:
            continue
        if f.name in numeric or (label and f.name == label):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def column_roles(schema: T.StructType, key: str, label: str | None) -> list[tuple[str, int, str]]:
    """(column, 1-based position, role) from the schema alone; no rows are read."""
    out = []
    for i, f in enumerate(schema.fields, start=1):
        if f.name == key:
            role = "key"
        elif label and f.name == label:
            role = "label"
        elif numeric_type(f.dataType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "other"
        out.append((f.name, i, role))
    return out


def reindex(df: DataFrame, order_by: Sequence[str], keep: Sequence[str] = (),
            name: str = "row_id") -> DataFrame:
    """Number rows 0..n-1 in the order of ``order_by`` without a global window.

    The rows are range-partitioned and sorted, each row takes its position inside
    its partition, and a per-partition offset (one row per partition, broadcast)
    turns that into a global position. The sorted frame is checkpointed so the
    counts and the positions come from the same partitioning.
    """
    sorted_df = df.select(*order_by, *[c for c in keep if c not in order_by]).orderBy(*order_by)
    tagged = materialize(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna({"_off": 0})
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select((F.col("_off") + F.col("_pos")).alias(name), *order_by,
                      *[c for c in keep if c not in order_by])

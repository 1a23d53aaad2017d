"""How far columns determine each other, and how far two tables' distributions differ.

All results come from counts per value, which are added up before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.operators.profile import stack_columns
from plinth.session import materialize


def within_unit(x: Column) -> Column:
    """``x`` without what rounding left below 0 or above 1."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))


def text_associations(df: DataFrame, text: Sequence[str]) -> DataFrame:
    """(column_a, column_b, n, strength): the share of b's entropy that a explains."""
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"),
                               F.col(b).alias("y")) for i, a in enumerate(text) for b in text[i + 1:]])
    joint = materialize(df.select(F.inline(cells)).where("x is not null and y is not null").groupBy(
        "a", "b", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    weight = F.sum(F.col("n") * F.log("n"))
    found = joint.groupBy("a", "b").agg(F.sum("n").alias("rows"), weight.alias("both"))
    for side in ("x", "y"):
        levels = joint.groupBy("a", "b", side).agg(F.sum("n").alias("n"))
        found = found.join(levels.groupBy("a", "b").agg(
            weight.alias(side), F.count(F.lit(1)).alias(f"levels_{side}")), ["a", "b"])

    def explained(by: str, what: str) -> Column:
        entropy = F.log("rows") - F.col(what) / F.col("rows")
        left = (F.col(by) - F.col("both")) / F.col("rows")
        return F.when(F.col(f"levels_{what}") > 1, within_unit(1 - left / entropy))

    return found.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("column_a"), F.col(b).alias("column_b"), F.col("rows").alias("n"),
                 explained(by, what).alias("strength"))
        for a, b, by, what in (("a", "b", "x", "y"), ("b", "a", "y", "x"))])))


def numeric_associations(df: DataFrame, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(column_a, column_b, n, strength): the correlation ratio of numeric b on a's levels."""
    stacked = stack_columns(df, text, "level", extra=[F.col(c).cast("double").alias(c) for c in numeric])
    levels = stacked.where("level is not null").groupBy("column_name", "level").agg(*[F.struct(
        F.lit(c).alias("column_b"), F.count(c).alias("n"), F.avg(c).alias("mean"),
        (F.var_pop(c) * F.count(c)).alias("inside"), F.min(c).alias("low"), F.max(c).alias("high")
    ).alias(c) for c in numeric])
    levels = materialize(levels.select(F.col("column_name").alias("column_a"), F.inline(
        F.array(*numeric))).where("n > 0"))
    key = ["column_a", "column_b"]
    middle = levels.groupBy(*key).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("middle"))
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("middle"), F.lit(2)))
    return levels.join(F.broadcast(middle), key).groupBy(*key).agg(
        F.sum("n").alias("n"), F.when(F.min("low") < F.max("high"), within_unit(
            F.sqrt(between / (between + F.sum("inside"))))).alias("strength"))


def associations(df: DataFrame, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(column_a, column_b, n, strength) for each text column a and every other column b.

    ``strength`` is 0 if a says nothing about b and 1 if it determines b, over the ``n``
    rows where both are known; null without such rows or if b is constant on them.
    """
    pairs = df.sparkSession.createDataFrame(
        [(a, b) for a in text for b in (*text, *numeric) if a != b], "column_a string, column_b string")
    found = text_associations(df, text).union(numeric_associations(df, text, numeric))
    return pairs.join(found, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "strength")


def distribution_distances(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_first, n_second, distance) over the non-null values of both tables.

    Numeric columns have the Kolmogorov-Smirnov distance, the largest difference between the
    shares of values up to any point. Text columns have half the sum of the differences
    between the shares of each value. ``distance`` is null if a table has no values.
    """
    text = [c for c, kind in first.dtypes if c in columns and kind == "string"]
    numeric = [c for c in columns if c not in text]

    def counts(names: list[str], as_string: bool) -> DataFrame:
        tagged = [stack_columns(df, names, "v", as_string=as_string).where("v is not null").select(
            "column_name", "v", F.lit(a).alias("a"), F.lit(1 - a).alias("b"))
            for df, a in ((first, 1), (second, 0))]
        return materialize(tagged[0].union(tagged[1]).groupBy("column_name", "v").agg(
            F.sum("a").alias("a"), F.sum("b").alias("b")))

    def with_totals(found: DataFrame) -> DataFrame:
        totals = found.groupBy("column_name").agg(F.sum("a").alias("n_first"), F.sum("b").alias("n_second"))
        return found.join(F.broadcast(totals), "column_name")

    parts = []
    both = (F.col("n_first") > 0) & (F.col("n_second") > 0)
    key = ["column_name", "n_first", "n_second"]
    if text:
        apart = F.abs(F.try_divide("a", "n_first") - F.try_divide("b", "n_second"))
        parts.append(with_totals(counts(text, True)).groupBy(*key).agg((F.sum(apart) / 2).alias("distance")))
    if numeric:
        # Running counts inside ranges of values, and what the ranges before add up to.
        ranged = materialize(counts(numeric, False).repartitionByRange("column_name", "v").withColumn(
            "part", F.spark_partition_id()))
        before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = ranged.groupBy("column_name", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
            "column_name", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                     for c in ("a", "b")])
        inside = Window.partitionBy("column_name", "part").orderBy("v")
        running = with_totals(ranged).join(F.broadcast(starts), ["column_name", "part"]).select(
            *key, *[(F.col(f"{c}_before") + F.sum(c).over(inside)).alias(c) for c in ("a", "b")])
        apart = F.abs(F.try_divide("a", "n_first") - F.try_divide("b", "n_second"))
        parts.append(running.groupBy(*key).agg(F.max(apart).alias("distance")))
    found = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    names = first.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_first", "n_second")],
        F.when(both, F.col("distance")).alias("distance"))

"""Column profiles and data-quality reports.

Every report is one or two aggregate passes: per-column statistics are computed
side by side in a single ``agg`` and unpivoted afterwards, and per-level counts
come from one stacked (column, level) group-by with partial aggregation, so a
level holding a third of the rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.columns import integral_type, numeric_type, pearson
from plinth.session import materialize


def stack_columns(df: DataFrame, columns: Sequence[str], value: str = "level",
                  extra: Sequence[str] = (), as_string: bool = True) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value, *extra) rows, in one scan."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string" if as_string else "double").alias(value))
                      for c in columns])
    kept = [F.col(c) if isinstance(c, str) else c for c in extra]
    stacked = df.select(*kept, F.inline(cells))
    return stacked.select("column_name", value, *stacked.columns[:len(kept)])


def unpivot_row(df: DataFrame, names: Sequence[str], prefix_fields: dict,
                carry: Sequence[str] = ("_n",)) -> DataFrame:
    """Turn a one-row aggregate with columns f'{field}__{name}' into one row per name.

    Columns named in ``carry`` (such as the row count) are repeated on every row.
    """
    structs = []
    for n in names:
        fields = [F.lit(n).alias("column_name")] + [F.col(c) for c in carry if c in df.columns]
        for fld, dtype in prefix_fields.items():
            src = f"{fld}__{n}"
            fields.append((F.col(src) if src in df.columns else F.lit(None)).cast(dtype).alias(fld))
        structs.append(F.struct(*fields))
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def missing_counts(df: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """(column_name, null_count, null_fraction) for columns with any missing cell."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    names = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, T.StringType) and missing_tokens:
            cond = cond | c.isin(list(missing_tokens))
        aggs.append(F.count_if(cond).alias(f"null_count__{f.name}"))
        names.append(f.name)
    row = df.agg(*aggs)
    long = unpivot_row(row, names, {"null_count": "bigint"})
    out = long.where(F.col("null_count") > 0).select(
        "column_name", "null_count", (F.col("null_count") / F.col("_n")).alias("null_fraction"))
    return out.orderBy(F.col("null_fraction").desc(), F.col("column_name"))


def placeholder_census(df: DataFrame, tokens: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """(column_name, kind, marker, n_rows) for every kind of missing marker present."""
    aggs, keys = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        keys.append((f.name, "null", None))
        aggs.append(F.count_if(c.isNull()).alias(f"k{len(keys)}"))
        if integral_type(f.dataType):
            keys.append((f.name, "zero", None))
            aggs.append(F.count_if(c == 0).alias(f"k{len(keys)}"))
        elif isinstance(f.dataType, T.StringType):
            for t in tokens:
                keys.append((f.name, "text", t))
                aggs.append(F.count_if(c == F.lit(t)).alias(f"k{len(keys)}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
                        F.lit(marker).cast("string").alias("marker"),
                        F.col(f"k{i}").cast("bigint").alias("n_rows"))
               for i, (name, kind, marker) in enumerate(keys, start=1)]
    return (row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
            .where(F.col("n_rows") > 0))


def exact_lower_quantile(df: DataFrame, columns: Sequence[str], q: float) -> DataFrame:
    """(column_name, value): the smallest v with at least q of the known values <= v."""
    vals = stack_columns(df, columns, "v", as_string=False).where(F.col("v").isNotNull())
    return quantile_of_counts(
        vals.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c")), q)


def quantile_of_counts(counts: DataFrame, q: float) -> DataFrame:
    """(column_name, value): the smallest v with at least q of the known values <= v."""
    return value_at_rank(counts, lambda n: F.lit(q) * n)


def value_at_rank(counts: DataFrame, rank: Callable[[Column], Column]) -> DataFrame:
    """(column_name, value): the smallest v with at least ``rank(n)`` of the n values <= v.

    ``counts`` has the number of rows ``c`` of each column's value ``v``; it is range-partitioned by (column, value)
    and given running counts inside each partition; per-partition totals (a row
    per partition and column) turn those into global running counts. No step
    holds more than one range partition's distinct values. A column with fewer than
    ``rank(n)`` values gets no row.
    """
    ranged = counts.repartitionByRange("column_name", "v").withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged)
    totals = ranged.groupBy("_part", "column_name").agg(F.sum("c").alias("_pc"))
    w_off = Window.partitionBy("column_name").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_part", "column_name",
                            F.coalesce(F.sum("_pc").over(w_off), F.lit(0)).alias("_off"),
                            F.sum("_pc").over(Window.partitionBy("column_name")).alias("_n"))
    w_in = Window.partitionBy("_part", "column_name").orderBy("v").rowsBetween(
        Window.unboundedPreceding, 0)
    running = ranged.withColumn("_cum", F.sum("c").over(w_in)).join(
        F.broadcast(offsets), ["_part", "column_name"])
    hit = running.where(F.col("_off") + F.col("_cum") >= rank(F.col("_n")))
    return hit.groupBy("column_name").agg(F.min("v").alias("value"))


def profile_columns(df: DataFrame, skip_stats: Sequence[str] = ("recorded_at",)) -> DataFrame:
    """Counts, distinct values, range, mean, deviation, exact median, text lengths.

    The rows of each (column, value) are counted once; distinct counts and medians
    both come from these counts.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    numeric = [f.name for f in fields if numeric_type(f.dataType) and f.name not in skip_stats]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType) and f.name not in skip_stats]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_null__{f.name}"))
        if f.name in numeric:
            d = c.cast("double")
            aggs += [F.min(d).alias(f"min_num__{f.name}"), F.max(d).alias(f"max_num__{f.name}"),
                     F.avg(d).alias(f"mean__{f.name}"), F.stddev_samp(d).alias(f"stddev__{f.name}")]
        elif f.name in text:
            aggs += [F.min(c).alias(f"min_text__{f.name}"), F.max(c).alias(f"max_text__{f.name}"),
                     F.avg(F.char_length(c)).alias(f"mean_length__{f.name}")]
    row = df.agg(*aggs)
    fields_out = {"n_null": "bigint", "min_num": "double",
                  "max_num": "double", "mean": "double", "stddev": "double",
                  "min_text": "string", "max_text": "string", "mean_length": "double"}
    long = unpivot_row(row, [f.name for f in fields], fields_out)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("text"),
                               (F.col(f.name) if f.name in numeric else F.lit(None)).cast("double").alias("v"))
                      for f in fields])
    counts = materialize(df.select(F.inline(cells)).where("text IS NOT NULL").groupBy(
        "column_name", "text", "v").agg(F.count(F.lit(1)).alias("c")))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    medians = quantile_of_counts(counts.where("v IS NOT NULL").select("column_name", "v", "c"),
                                 0.5).withColumnRenamed("value", "median")
    out = long.join(F.broadcast(distinct), "column_name", "left").join(
        F.broadcast(medians), "column_name", "left").fillna(0, "n_distinct")
    return out.select("column_name", F.col("_n").cast("bigint").alias("n_rows"), "n_null",
                      "n_distinct", "min_num", "max_num", "mean", "stddev", "median",
                      "min_text", "max_text", "mean_length")


def approx_profile(df: DataFrame, columns: Sequence[str], rsd: float = 0.01,
                   accuracy: int = 10_000) -> DataFrame:
    """One pass: exact counts, HyperLogLog distinct counts and sketch quartiles."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        d = F.col(c).cast("double")
        aggs += [F.count_if(d.isNull()).alias(f"n_null__{c}"),
                 F.approx_count_distinct(d, rsd).alias(f"approx_distinct__{c}"),
                 F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy).alias(f"_q__{c}")]
    row = df.agg(*aggs)
    for c in columns:
        row = row.withColumn(f"p25__{c}", F.col(f"_q__{c}")[0]).withColumn(
            f"p50__{c}", F.col(f"_q__{c}")[1]).withColumn(f"p75__{c}", F.col(f"_q__{c}")[2])
    long = unpivot_row(row, list(columns), {"n_null": "bigint", "approx_distinct": "bigint",
                                            "p25": "double", "p50": "double", "p75": "double"})
    return long.select(
        "column_name", F.col("_n").cast("bigint").alias("n_rows"), "n_null",
        F.when(F.col("n_null") == F.col("_n"), F.lit(None)).otherwise(F.col("approx_distinct"))
        .cast("bigint").alias("approx_distinct"), "p25", "p50", "p75")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_a, column_b, n, correlation) for each ordered pair a before b."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{k}"), pearson(F.col(a), F.col(b)).alias(f"r{k}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(f"n{k}").cast("bigint").alias("n"),
                        F.col(f"r{k}").cast("double").alias("correlation"))
               for k, (a, b) in enumerate(pairs)]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def level_price_profile(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """(column_name, level, n_rows, mean_price); a null level is a group of its own."""
    stacked = stack_columns(df, columns, "level", extra=[F.col(label).alias("_y")])
    return stacked.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("_y").alias("mean_price"))


def binned_price_profile(df: DataFrame, columns: Sequence[str], label: str, bins: int = 10
                         ) -> DataFrame:
    """Equal-width bins between each column's known minimum and maximum."""
    rng = df.agg(*[x for c in columns for x in (F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                                                  F.max(F.col(c).cast("double")).alias(f"hi_{c}"))]).first()
    parts = []
    for c in columns:
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None:
            b = F.lit(None).cast("int")
        elif hi == lo:
            b = F.when(x.isNotNull(), F.lit(1))
        else:
            raw = F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1
            b = F.when(x.isNull(), F.lit(None)).when(x >= F.lit(hi), F.lit(bins)).otherwise(
                F.least(raw, F.lit(bins)))
        width = 0.0 if lo is None else (hi - lo) / bins
        lower = F.when(F.col("bin").isNotNull(),
                       F.lit(lo).cast("double") + (F.col("bin") - 1) * F.lit(width))
        grouped = df.select(b.cast("int").alias("bin"), F.col(label).alias("_y")).groupBy("bin").agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg("_y").alias("mean_price"))
        parts.append(grouped.select(F.lit(c).alias("column_name"), "bin", lower.alias("lower"),
                                    (lower + F.lit(width)).alias("upper"), "n_rows", "mean_price"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Levels, nulls, most frequent level (ties to the smallest) and its share."""
    counts = stack_columns(df, columns, "level").groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("c"))
    known = F.col("level").isNotNull()
    per = counts.groupBy("column_name").agg(
        F.count_if(known).cast("bigint").alias("n_levels"),
        F.coalesce(F.sum(F.when(~known, F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.sum("c").alias("_n"),
        F.min(F.when(known, F.struct((-F.col("c")).alias("neg"), F.col("level")))).alias("_top"))
    return per.select("column_name", "n_levels", "n_null", F.col("_top.level").alias("top_level"),
                      (-F.col("_top.neg") / F.col("_n")).alias("top_share"))


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """(key, n_copies, identical) for keys on more than one row.

    Rows are grouped on every column first (nulls compare equal there), so the
    variants of one key are counted without bringing its rows together.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per = variants.groupBy(key).agg(F.sum("_c").cast("bigint").alias("n_copies"),
                                    F.count(F.lit(1)).alias("_v"))
    return per.where(F.col("n_copies") > 1).select(key, "n_copies",
                                                   (F.col("_v") == 1).alias("identical"))

"""Structured Streaming versions of the cleaning, monitoring and scoring jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a batch folder overwritten on replay, or a complete
aggregate overwritten whole), so a restart from the same checkpoint neither
loses nor repeats rows. Rows are processed one at a time against fixed state:
no stream statistic is ever computed over other rows, except the census, which
is a running aggregate held in the stream's own state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plinth.functions.columns import integral_type, is_decimal_text, is_token
from plinth.operators.clean import cast_numeric, normalize_missing, passing_rows
from plinth.operators.linear import predict_sparse
from plinth.plans.prepare import sparse_form
from plinth.spec import DEFAULT_SPEC, PLACEHOLDER_TOKENS


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Append-only stream of the Parquet files arriving in ``source`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, fn, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def clean_sales_stream(stream: DataFrame, clean_sink: str, quarantine_sink: str,
                       checkpoint: str, once: bool = True) -> StreamingQuery:
    """Normalise and cast each arriving row; quarantine rows whose numbers do not parse.

    Clean rows equal the batch cast_numeric output; quarantined rows are kept
    exactly as they arrived.
    """
    checks = list(DEFAULT_SPEC.numeric_text)

    def write(batch: DataFrame, batch_id: int) -> None:
        normalized = normalize_missing(batch, exclude=DEFAULT_SPEC.untouched)
        good = cast_numeric(passing_rows(normalized, checks), checks)
        bad = batch.where(_fails_after_normalising(checks))
        good.write.mode("overwrite").parquet(os.path.join(clean_sink, f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(quarantine_sink, f"batch={batch_id}"))

    return _start(stream, write, checkpoint, once)


def _fails_after_normalising(columns) -> F.Column:
    """On raw rows: some checked value is neither a placeholder nor a decimal number."""
    bad = None
    for c in columns:
        col = F.col(c)
        cond = col.isNotNull() & ~is_token(col, PLACEHOLDER_TOKENS) & ~is_decimal_text(col)
        bad = cond if bad is None else bad | cond
    return bad


def marker_cells(df: DataFrame, tokens=PLACEHOLDER_TOKENS,
                 exclude=("sale_id", "recorded_at")) -> DataFrame:
    """One (column_name, kind, marker) row per marker cell of each arriving row."""
    entries = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        entries.append(F.when(c.isNull(), F.struct(F.lit(f.name).alias("column_name"),
                                                   F.lit("null").alias("kind"),
                                                   F.lit(None).cast("string").alias("marker"))))
        if integral_type(f.dataType):
            entries.append(F.when(c == 0, F.struct(F.lit(f.name).alias("column_name"),
                                                   F.lit("zero").alias("kind"),
                                                   F.lit(None).cast("string").alias("marker"))))
        elif isinstance(f.dataType, T.StringType):
            entries.append(F.when(c.isin(list(tokens)), F.struct(
                F.lit(f.name).alias("column_name"), F.lit("text").alias("kind"),
                c.alias("marker"))))
    cells = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select(F.explode(cells).alias("m")).select("m.*")


def placeholder_census_stream(stream: DataFrame, table: str, checkpoint: str,
                              once: bool = True) -> StreamingQuery:
    """Running marker counts per column, kind and marker, rewritten whole each batch."""
    counts = marker_cells(stream).groupBy("column_name", "kind", "marker").agg(
        F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _start(counts, write, checkpoint, once, mode="complete")


def score_listings_stream(stream: DataFrame, prep, w, b, sink: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Price each arriving listing with the saved preparation and Ridge model.

    Each micro-batch is prepared with the fitted state only (no statistic of
    the listings is used), so a listing's price depends on its own row alone.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        design = prep.transform(batch, key="listing_id")
        preds = predict_sparse(sparse_form(prep, design, "listing_id"), w, b)
        out = batch.select("listing_id", "recorded_at").join(
            preds.select("listing_id", "prediction"), "listing_id")
        out.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    return _start(stream, write, checkpoint, once)

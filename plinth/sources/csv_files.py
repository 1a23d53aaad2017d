"""CSV sources and sinks of the registry export.

Readers use a fixed schema (no inference), keep text exactly as written, and
report rejected lines instead of failing. Writers produce the two prediction
file layouts as ordered part files: a global sort range-partitions the rows,
part files are written in partition order, and only the first part holds the
header, so concatenating the parts in name order gives the single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.clean import reindex
from plinth.session import materialize

BOM = "﻿"
_CORRUPT = "_corrupt_record"
# Stands in for a quoted empty field while parsing, so it is not read as null.
_EMPTY_MARK = "\u0002"


def read_records_csv(spark: SparkSession, paths, schema: T.StructType
                     ) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) from UTF-8 CSV files with a header row.

    An unquoted empty field is null and a quoted empty field is ''. Leading and
    trailing spaces are kept, and a byte-order mark at the start of a file is
    skipped. A record with the wrong field count or a value that does not parse
    as its column's type is left out of ``rows`` and reported in ``rejected`` as
    (file, line_number, reason, line). line_number is the line on which the record starts,
    the header being line 1 and breaks inside quotes counted; files may hold no blank lines
    between records. reason is 'field_count' or 'bad_value'.

    Breaks inside quotes make a file the work of one task, so large exports should come
    as many files.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT)
           .option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "").option("emptyValue", _EMPTY_MARK)
           .option("enforceSchema", True).option("encoding", "UTF-8")
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
           .csv(paths)
           .withColumn("_file", F.input_file_name())
           .withColumn("_mid", F.monotonically_increasing_id()))
    texts = [F.col(f.name) for f in schema.fields if isinstance(f.dataType, T.StringType)]
    written = F.coalesce(F.col(_CORRUPT), F.concat_ws("", *texts))
    raw = raw.withColumn("_lines", F.length(written) - F.length(F.replace(
        written, F.lit("\n"), F.lit(""))) + 1)
    # Spark refuses queries that only touch the corrupt-record column of a raw
    # file scan; parse once into the checkpoint folder and split from there.
    raw = materialize(raw)
    good = raw.where(F.col(_CORRUPT).isNull()).select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
    before = Window.partitionBy("_file").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    line = F.col(_CORRUPT)
    commas = F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*+"', ""), "[^,]+", ""))
    bad = raw.select("_file", "_mid", "_lines", _CORRUPT).withColumn(
        "_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).where(line.isNotNull()).select(
        F.col("_file").alias("file"), (F.col("_before") + 2).alias("line_number"),
        F.when(commas + 1 == len(schema.fields), "bad_value").otherwise("field_count").alias("reason"),
        line.alias("line"))
    return good, bad


def _write_ordered_lines(body: DataFrame, order_by: str, header: str, path: str,
                         single_file: bool) -> None:
    """body has a string column 'value'; the header line sorts before every row."""
    spark = body.sparkSession
    head = spark.createDataFrame([(header, 0)], "value string, _grp int").withColumn(
        "_ord", F.lit(None).cast(dict(body.dtypes)[order_by]))
    rows = body.select("value", F.lit(1).alias("_grp"), F.col(order_by).alias("_ord"))
    lines = head.unionByName(rows)
    lines = (lines.coalesce(1).sortWithinPartitions("_grp", "_ord") if single_file
             else lines.orderBy("_grp", "_ord"))
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)


def write_predictions_csv(preds: DataFrame, path: str, key: str = "listing_id",
                          column: str = "prediction", header: str = "sale_price",
                          bom: bool = True, single_file: bool = False) -> None:
    """One price column, rows in key order, header line, UTF-8 with a byte-order mark."""
    body = preds.select(key, F.col(column).cast("string").alias("value"))
    _write_ordered_lines(body, key, (BOM if bom else "") + header, path, single_file)


def write_indexed_predictions(preds: DataFrame, path: str, key: str = "listing_id",
                              column: str = "prediction", single_file: bool = False) -> None:
    """Lines 'i,p' with i = 0..n-1 in key order under the header ',0' (no BOM)."""
    numbered = reindex(preds.select(key, column), [key], keep=[column], name="_pos")
    body = numbered.select("_pos", F.concat(F.col("_pos").cast("string"), F.lit(","),
                                            F.col(column).cast("string")).alias("value"))
    _write_ordered_lines(body, "_pos", ",0", path, single_file)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the part files in name order, numbered from 0 (the header line)."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .withColumn("_file", F.input_file_name())
             .withColumn("_mid", F.monotonically_increasing_id()))
    return reindex(lines, ["_file", "_mid"], keep=["value"], name="line_index")

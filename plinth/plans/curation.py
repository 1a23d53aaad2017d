"""The clean sales table that later jobs can share: typed values and repaired places."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.columns import is_decimal_text, parse_decimal
from plinth.operators.clean import normalize_missing
from plinth.plans.cleaning import NORMALIZED_SALES_SQL
from plinth.plans.joins import lookup_join
from plinth.plans.timing import SALE_DAY_SQL, sale_day
from plinth.session import scratch_folder
from plinth.sources.tables import read_neighborhoods, read_sales
from plinth.spec import VALIDATED_TEXT_COLUMNS

# A number with commas between groups of three digits, such as '2,500'.
GROUPED_DIGITS = r"^ *[+-]?[0-9]{1,3}(,[0-9]{3})+(?![0-9])[^,]*\z"
PLACE = ("neighborhood_id", "district", "neighborhood")

CURATED_SALES_SQL = f"""
WITH numbered AS (
    SELECT DISTINCT * REPLACE (
        {", ".join(f'''CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([^0-9,][^,]*)?')
             THEN replace({c}, ',', '') ELSE {c} END AS {c}''' for c in VALIDATED_TEXT_COLUMNS)})
    FROM ({NORMALIZED_SALES_SQL}) AS normalized),
typed AS (
    SELECT * REPLACE (
        {", ".join(f"try_cast(trim({c}, ' ') AS DOUBLE) AS {c}" for c in VALIDATED_TEXT_COLUMNS)},
        {SALE_DAY_SQL} AS sale_date)
    FROM numbered
    WHERE (sale_date IS NULL OR {SALE_DAY_SQL} IS NOT NULL) AND {" AND ".join(
        f"({c} IS NULL OR regexp_full_match({c}, "
        r"' *[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)? *'))"
        for c in VALIDATED_TEXT_COLUMNS)}),
matched AS (
    SELECT t.*, coalesce(
        (SELECT min(n.neighborhood_id) FROM neighborhoods AS n
         WHERE lower(trim(n.neighborhood, ' ')) = lower(trim(t.neighborhood, ' '))),
        (SELECT min(z.neighborhood_id)
         FROM (SELECT neighborhood_id, unnest(zip_codes) AS zip FROM neighborhoods) AS z
         WHERE z.zip = t.zip_code)) AS found
    FROM typed AS t)
SELECT sale_id, n.neighborhood_id, coalesce(n.district, (
           SELECT arg_min(d.district, d.neighborhood_id) FROM neighborhoods AS d
           WHERE lower(trim(d.district, ' ')) = lower(trim(m.district, ' ')))) AS district,
       n.neighborhood, m.* EXCLUDE (sale_id, district, neighborhood, found)
FROM matched AS m LEFT JOIN neighborhoods AS n ON n.neighborhood_id = m.found
"""


def without_commas(text: Column) -> Column:
    return F.when(text.rlike(GROUPED_DIGITS), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def is_readable() -> Column:
    """Whether every number and the date of a raw sale can be read; missing ones can."""
    readable = F.col("sale_date").isNull() | sale_day(F.col("sale_date")).isNotNull()
    for c in VALIDATED_TEXT_COLUMNS:
        readable &= is_decimal_text(without_commas(F.col(c)))
    return readable


def unreadable_sales(raw: DataFrame) -> DataFrame:
    """The raw sales with a number or date that can't be read, unchanged and with repeats."""
    text = [*VALIDATED_TEXT_COLUMNS, "sale_date"]
    rows = raw.select(F.struct(*raw.columns).alias("raw"), *text)
    return normalize_missing(rows, exclude=["raw"]).where(~is_readable()).select("raw.*")


def curate_sales(raw: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """One typed row per readable sale, with its place as the lookup spells it.

    The place is found by the neighbourhood's name, without case and outer spaces, or else
    by postal code; of several, the smallest id counts. A sale without either keeps only
    its district, if the lookup knows it. The lookup is joined three times by a unique key,
    so a frequent neighbourhood adds no rows and needs no shuffle while the lookup is small.
    """
    def spelled(c: str) -> Column:
        return F.lower(F.trim(c))

    def first_by(key: Column, name: str, source: DataFrame = neighborhoods) -> DataFrame:
        return source.groupBy(key.alias(f"_{name}")).agg(
            F.min_by(F.struct(*PLACE), "neighborhood_id").alias(name)).dropna(subset=[f"_{name}"])

    sales = normalize_missing(raw).where(is_readable()).dropDuplicates(["sale_id"])
    sales = sales.withColumns(
        {c: parse_decimal(without_commas(F.col(c))) for c in VALIDATED_TEXT_COLUMNS}
        | {"sale_date": sale_day(F.col("sale_date")), "_named": spelled("neighborhood"),
           "_zoned": F.col("zip_code"), "_within": spelled("district")})
    zones = neighborhoods.select(*PLACE, F.explode("zip_codes").alias("zip"))
    for lookup in (first_by(spelled("neighborhood"), "named"),
                   first_by(F.col("zip"), "zoned", zones), first_by(spelled("district"), "within")):
        sales = lookup_join(sales, lookup, lookup.columns[0])
    place = F.coalesce("named", "zoned")
    rest = [c for c in raw.columns if c not in ("sale_id", *PLACE)]
    return sales.select(
        "sale_id", place["neighborhood_id"].alias("neighborhood_id"),
        F.coalesce(place["district"], F.col("within.district")).alias("district"),
        place["neighborhood"].alias("neighborhood"), *rest)


def publish_curated_sales(raw: DataFrame, neighborhoods: DataFrame, out_dir: str) -> None:
    """Write the curated sales and the unreadable ones as a new edition in ``out_dir``.

    An edition is listed only when both tables are complete. A rerun after a stop writes
    another one, so readers never meet partial output, and earlier editions stay.
    """
    edition = uuid.uuid4().hex
    curate_sales(raw, neighborhoods).write.parquet(f"{out_dir}/{edition}/sales")
    unreadable_sales(raw).write.parquet(f"{out_dir}/{edition}/unreadable")
    raw.sparkSession.range(1).select(
        F.lit(edition).alias("edition"), F.current_timestamp().alias("published_at")
    ).write.mode("append").parquet(f"{out_dir}/editions")


def read_curated(spark: SparkSession, out_dir: str, table: str = "sales") -> DataFrame:
    """The newest complete edition's ``sales`` or ``unreadable`` table."""
    newest = spark.read.parquet(f"{out_dir}/editions").orderBy(F.desc("published_at")).first()
    return spark.read.parquet(f"{out_dir}/{newest['edition']}/{table}")


def curated_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the curated sales of a folder and return them."""
    out_dir = scratch_folder(spark, "curated")
    publish_curated_sales(read_sales(spark, folder), read_neighborhoods(spark, folder), out_dir)
    return read_curated(spark, out_dir)

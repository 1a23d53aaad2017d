"""Cleaning and imputation jobs over the raw sales table.

Each ``*_job(spark, folder)`` reads the tables in ``folder`` and returns the
result as a lazy DataFrame. The SQL constants beside them state the same result
in plain SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.clean import (
    clip_range, column_roles, fill_constant, filter_range, normalize_missing, quarantine, reindex,
    select_features, validate_numeric_text,
)
from plinth.operators.impute import (
    apply_cascade, attach_group_mean, column_means, column_modes, fill_values, fit_cascade,
    group_means,
)
from plinth.plans.joins import Lookup, lookup_join
from plinth.operators.split import holdout_assignments
from plinth.plans.prepare import clean, fill_clean, fit_fills, labelled
from plinth.session import scratch_folder
from plinth.sources.tables import read_sales
from plinth.spec import DEFAULT_SPEC, PLACEHOLDER_TOKENS, VALIDATED_TEXT_COLUMNS

PRICE_LO = 100.0
PRICE_HI = 5e9

# ---------------------------------------------------------------------------
# SQL statements of the same results. ``NORMALIZED_SALES_SQL`` is the shared
# first step: placeholder text and integer zeros become NULL.
NORMALIZED_SALES_SQL = """
SELECT sale_id,
  CASE WHEN district IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE district END AS district,
  CASE WHEN neighborhood IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE neighborhood END AS neighborhood,
  CASE WHEN building_class_category IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE building_class_category END AS building_class_category,
  CASE WHEN tax_class IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE tax_class END AS tax_class,
  CASE WHEN block IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE block END AS block,
  NULLIF(lot, 0) AS lot,
  CASE WHEN easement IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE easement END AS easement,
  CASE WHEN building_type IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE building_type END AS building_type,
  CASE WHEN address IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE address END AS address,
  CASE WHEN apartment_number IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE apartment_number END AS apartment_number,
  NULLIF(zip_code, 0) AS zip_code,
  NULLIF(residential_units, 0) AS residential_units,
  NULLIF(commercial_units, 0) AS commercial_units,
  NULLIF(total_units, 0) AS total_units,
  CASE WHEN land_sqft IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE land_sqft END AS land_sqft,
  CASE WHEN gross_sqft IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE gross_sqft END AS gross_sqft,
  NULLIF(year_built, 0) AS year_built,
  CASE WHEN sale_date IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE sale_date END AS sale_date,
  CASE WHEN sale_price IN (' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE sale_price END AS sale_price,
  recorded_at
FROM property_sales
"""

CAST_SALES_SQL = f"""
SELECT * REPLACE (CAST(trim(gross_sqft, ' ') AS DOUBLE) AS gross_sqft,
                  CAST(trim(sale_price, ' ') AS DOUBLE) AS sale_price)
FROM ({NORMALIZED_SALES_SQL}) AS normalized
"""

LABELLED_SALES_SQL = f"""
SELECT * FROM ({CAST_SALES_SQL}) AS cast_sales
WHERE COALESCE(sale_price, 0) <> 0
"""

FILTERED_PRICE_SQL = f"""
SELECT * FROM ({LABELLED_SALES_SQL}) AS l WHERE sale_price BETWEEN 100 AND 5e9
"""

CLIPPED_PRICE_SQL = f"""
SELECT sale_id, sale_price,
       CASE WHEN sale_price < 100 THEN 100.0 WHEN sale_price > 5e9 THEN 5e9 ELSE sale_price END
         AS clipped_price
FROM ({CAST_SALES_SQL}) AS c
"""

PRICE_ZERO_FILLED_SQL = f"""
SELECT sale_id, COALESCE(sale_price, 0.0) AS sale_price FROM ({CAST_SALES_SQL}) AS c
"""

REINDEXED_SALES_SQL = f"""
SELECT (row_number() OVER (ORDER BY recorded_at, sale_id) - 1)::BIGINT AS row_id, sale_id
FROM ({LABELLED_SALES_SQL}) AS l
"""

FAILING_NUMERIC_TEXT_SQL = f"""
WITH n AS ({NORMALIZED_SALES_SQL}),
cells AS (
  SELECT 'gross_sqft' AS column_name, gross_sqft AS value FROM n
  UNION ALL SELECT 'land_sqft', land_sqft FROM n
  UNION ALL SELECT 'sale_price', sale_price FROM n
)
SELECT column_name, value, count(*)::BIGINT AS n_rows FROM cells
WHERE value IS NOT NULL
  AND NOT regexp_full_match(value, ' *[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)? *')
GROUP BY column_name, value
"""

GROUP_MEAN_AREA_SQL = f"""
WITH c AS ({CAST_SALES_SQL}),
g AS (SELECT residential_units, avg(gross_sqft) AS group_mean FROM c
      WHERE residential_units IS NOT NULL GROUP BY residential_units)
SELECT c.sale_id, c.residential_units, c.gross_sqft, g.group_mean
FROM c LEFT JOIN g ON c.residential_units = g.residential_units
"""

GROUP_FILLED_AREA_SQL = f"""
SELECT sale_id, residential_units, COALESCE(gross_sqft, group_mean) AS gross_sqft
FROM ({GROUP_MEAN_AREA_SQL}) AS m
"""

MEAN_FILLED_SQL = f"""
WITH c AS ({CAST_SALES_SQL}),
m AS (SELECT avg(zip_code) AS zip_code, avg(residential_units) AS residential_units,
             avg(total_units) AS total_units, avg(gross_sqft) AS gross_sqft,
             avg(year_built) AS year_built FROM c)
SELECT c.sale_id,
  COALESCE(c.zip_code::DOUBLE, m.zip_code) AS zip_code,
  COALESCE(c.residential_units::DOUBLE, m.residential_units) AS residential_units,
  COALESCE(c.total_units::DOUBLE, m.total_units) AS total_units,
  COALESCE(c.gross_sqft, m.gross_sqft) AS gross_sqft,
  COALESCE(c.year_built::DOUBLE, m.year_built) AS year_built
FROM c CROSS JOIN m
"""

MODE_FILLED_SQL = f"""
WITH c AS ({CAST_SALES_SQL}),
tu AS (SELECT total_units AS v FROM c WHERE total_units IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
ru AS (SELECT residential_units AS v FROM c WHERE residential_units IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
zc AS (SELECT zip_code AS v FROM c WHERE zip_code IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
yb AS (SELECT year_built AS v FROM c WHERE year_built IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
an AS (SELECT apartment_number AS v FROM c WHERE apartment_number IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v COLLATE "C" LIMIT 1)
SELECT c.sale_id,
  COALESCE(c.total_units, (SELECT v FROM tu)) AS total_units,
  COALESCE(c.residential_units, (SELECT v FROM ru)) AS residential_units,
  COALESCE(c.zip_code, (SELECT v FROM zc)) AS zip_code,
  COALESCE(c.year_built, (SELECT v FROM yb)) AS year_built,
  COALESCE(c.apartment_number, (SELECT v FROM an)) AS apartment_number
FROM c
"""

CASCADE_FILLED_AREA_SQL = f"""
WITH c AS ({CAST_SALES_SQL}),
ru AS (SELECT residential_units AS v FROM c WHERE residential_units IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
k AS (SELECT sale_id, COALESCE(residential_units, (SELECT v FROM ru)) AS residential_units,
             gross_sqft FROM c),
g AS (SELECT residential_units, avg(gross_sqft) AS gm FROM k GROUP BY residential_units),
s2 AS (SELECT k.sale_id, k.residential_units, COALESCE(k.gross_sqft, g.gm) AS gross_sqft
       FROM k LEFT JOIN g ON k.residential_units = g.residential_units),
m3 AS (SELECT gross_sqft AS v FROM s2 WHERE gross_sqft IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT sale_id, residential_units, COALESCE(gross_sqft, (SELECT v FROM m3)) AS gross_sqft
FROM s2
"""

HOLDOUT_ASSIGNMENT_SQL = """
WITH ids AS (SELECT sale_id, count(*)::BIGINT AS n_rows FROM property_sales GROUP BY sale_id)
SELECT sale_id, n_rows,
       CAST(('0x' || substr(md5('42:' || CAST(sale_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h,
       CAST(('0x' || substr(md5('42:' || CAST(sale_id AS VARCHAR)), 1, 8)) AS BIGINT)
         < 0.2 * 4294967296 AS held_out
FROM ids
"""


# ---------------------------------------------------------------------------
def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales after normalize_missing and cast_numeric."""
    return clean(read_sales(spark, folder), DEFAULT_SPEC)


def labelled_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with a usable price (missing or zero prices removed)."""
    return labelled(clean_sales(spark, folder), DEFAULT_SPEC)


def normalize_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholders to nulls in every column of the raw sales."""
    return normalize_missing(read_sales(spark, folder), exclude=DEFAULT_SPEC.untouched)


def cast_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area and price text as double; fails on text that is not a number."""
    return clean_sales(spark, folder)


def validate_numeric_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failing numeric text per column and value, with row counts.

    The failing rows themselves, as delivered, go to a scratch folder.
    """
    write_quarantine(read_sales(spark, folder), VALIDATED_TEXT_COLUMNS,
                     scratch_folder(spark, "quarantine"))
    norm = normalize_missing_job(spark, folder)
    return validate_numeric_text(norm, VALIDATED_TEXT_COLUMNS)


def write_quarantine(raw: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write the raw rows whose numeric text can't be read, unchanged and with repeats."""
    quarantine(raw, columns, PLACEHOLDER_TOKENS).write.mode("overwrite").parquet(path)


def drop_unlabeled_job(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_sales(spark, folder)


def filter_price_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_range(labelled_sales(spark, folder), "sale_price", PRICE_LO, PRICE_HI)


def clip_price_range_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_sales(spark, folder)
    return c.select("sale_id", "sale_price",
                    clip_range("sale_price", PRICE_LO, PRICE_HI).alias("clipped_price"))


def impute_constant_job(spark: SparkSession, folder: str) -> DataFrame:
    c = fill_constant(clean_sales(spark, folder), {"sale_price": 0.0})
    return c.select("sale_id", "sale_price")


def filled_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with the mode fills and the area cascade fitted on all rows."""
    c = clean_sales(spark, folder)
    modes, cascade = fit_fills(c, DEFAULT_SPEC)
    return fill_clean(c, modes, cascade, DEFAULT_SPEC)


def select_features_job(spark: SparkSession, folder: str) -> DataFrame:
    s = DEFAULT_SPEC
    kept = labelled(filled_sales(spark, folder), s)
    return select_features(kept, s.key, s.label, s.categorical, s.numeric)


def reindex_job(spark: SparkSession, folder: str) -> DataFrame:
    out = reindex(labelled_sales(spark, folder), ["recorded_at", "sale_id"])
    return out.select("row_id", "sale_id")


def column_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    s = DEFAULT_SPEC
    # Filling gaps changes no column, so its statistics are not computed for this.
    schema = select_features(labelled_sales(spark, folder), s.key, s.label, s.categorical,
                             s.numeric).schema
    rows = column_roles(schema, s.key, s.label)
    return spark.createDataFrame(rows, "column_name string, position int, role string")


def group_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_sales(spark, folder)
    return attach_group_mean(c, "residential_units", "gross_sqft").select(
        "sale_id", "residential_units", "gross_sqft", "group_mean")


def impute_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_sales(spark, folder)
    cols = ["total_units", "residential_units", "zip_code", "year_built", "apartment_number"]
    modes = column_modes(c, cols)
    return fill_values(c, modes).select("sale_id", *cols)


def impute_group_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_sales(spark, folder)
    means = Lookup(group_means(c, "residential_units", "gross_sqft", "_gm"))
    j = lookup_join(c, means, on="residential_units", how="left")
    return j.select("sale_id", "residential_units",
                    F.coalesce("gross_sqft", "_gm").alias("gross_sqft"))


def impute_cascade_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_sales(spark, folder)
    state = fit_cascade(c, "residential_units", "gross_sqft")
    return apply_cascade(c, "residential_units", "gross_sqft", state).select(
        "sale_id", "residential_units", "gross_sqft")


def impute_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_sales(spark, folder)
    cols = ["zip_code", "residential_units", "total_units", "gross_sqft", "year_built"]
    means = column_means(c, cols)
    return c.select("sale_id", *[
        F.coalesce(F.col(x).cast("double"), F.lit(means[x]).cast("double")).alias(x) for x in cols])


def holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_assignments(read_sales(spark, folder), "sale_id", seed=42, fraction=0.2)

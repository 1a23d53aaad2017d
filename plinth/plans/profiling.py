"""Profiling and data-quality jobs: what the raw and cleaned tables look like.

These reports guide the cleaning rules (which markers occur, which columns are
sparse), the encodings (how many levels, which levels carry price signal) and
the scoring (which listing levels or names training never saw).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.columns import pearson
from plinth.operators.clean import normalize_missing
from plinth.operators.profile import (
    approx_profile, binned_price_profile, category_cardinality, correlation_pairs,
    duplicate_report, level_price_profile, missing_counts, placeholder_census, profile_columns,
    stack_columns,
)
from plinth.plans.cleaning import (
    CAST_SALES_SQL, LABELLED_SALES_SQL, NORMALIZED_SALES_SQL, clean_sales, labelled_sales,
)
from plinth.plans.prepare import clean
from plinth.sources.tables import read_listings, read_neighborhoods, read_sales
from plinth.spec import CATEGORICAL_FEATURES, DEFAULT_SPEC, EMPTY_TOKENS, PLACEHOLDER_TOKENS

PRICE_LO = 100.0
PRICE_HI = 5e9
CORRELATED_COLUMNS = ["zip_code", "residential_units", "commercial_units", "total_units",
                      "gross_sqft", "year_built", "sale_price"]
APPROX_COLUMNS = ["lot", "zip_code", "residential_units", "commercial_units", "total_units",
                  "gross_sqft", "year_built", "sale_price"]
SHARED_COLUMNS = ["district", "neighborhood", "building_class_category", "tax_class", "block",
                  "lot", "easement", "building_type", "address", "apartment_number", "zip_code",
                  "residential_units", "commercial_units", "total_units", "land_sqft",
                  "gross_sqft", "year_built", "sale_date"]
RAW_COLUMNS = ["sale_id", "district", "neighborhood", "building_class_category", "tax_class",
               "block", "lot", "easement", "building_type", "address", "apartment_number",
               "zip_code", "residential_units", "commercial_units", "total_units", "land_sqft",
               "gross_sqft", "year_built", "sale_date", "sale_price", "recorded_at"]
TEXT_COLUMNS = {"district", "neighborhood", "building_class_category", "tax_class", "block",
                "easement", "building_type", "address", "apartment_number", "land_sqft",
                "gross_sqft", "sale_date", "sale_price"}

# ---------------------------------------------------------------------------
# SQL statements of the same reports, over views named after the tables.

MISSING_CELLS_SQL = "WITH counts AS (SELECT count(*) AS n, " + ", ".join(
    (f"count_if({c} IS NULL OR {c} IN ('','NA','N/A','n/a','NaN','nan','NULL','null','None')) AS {c}"
     if c in TEXT_COLUMNS else f"count_if({c} IS NULL) AS {c}") for c in RAW_COLUMNS
) + " FROM property_sales), long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::BIGINT AS null_count, n FROM counts" for c in RAW_COLUMNS
) + """)
SELECT column_name, null_count, null_count / n AS null_fraction FROM long
WHERE null_count > 0 ORDER BY null_fraction DESC, column_name
"""

PLACEHOLDER_CELLS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'null' AS kind, NULL::VARCHAR AS marker, count_if({c} IS NULL)::BIGINT AS n_rows FROM property_sales"
     for c in RAW_COLUMNS if c not in ("sale_id", "recorded_at")]
    + [f"SELECT '{c}', 'zero', NULL::VARCHAR, count_if({c} = 0)::BIGINT FROM property_sales"
       for c in RAW_COLUMNS if c not in TEXT_COLUMNS and c not in ("sale_id", "recorded_at")]
    + [f"SELECT '{c}', 'text', t.tok, count_if({c} = t.tok)::BIGINT FROM property_sales, "
       f"(SELECT unnest([' -  ','0','','NA','N/A','n/a','NaN','nan','NULL','null','None']) AS tok) t GROUP BY t.tok"
       for c in RAW_COLUMNS if c in TEXT_COLUMNS]
)
PLACEHOLDER_CENSUS_SQL = f"SELECT * FROM ({PLACEHOLDER_CELLS_SQL}) AS cells WHERE n_rows > 0"

CORRELATION_MATRIX_SQL = f"WITH c AS ({CAST_SALES_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
        count_if({a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n,
        CASE WHEN count_if({a} IS NOT NULL AND {b} IS NOT NULL) < 2
               OR stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) = 0
               OR stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) = 0 THEN NULL
             ELSE covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END)
                                          * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END))
        END::DOUBLE AS correlation FROM c"""
    for i, a in enumerate(CORRELATED_COLUMNS) for b in CORRELATED_COLUMNS[i + 1:])

CATEGORY_PRICE_SQL = f"WITH l AS ({LABELLED_SALES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*)::BIGINT AS n_rows, "
    f"avg(sale_price) AS mean_price FROM l GROUP BY {c}" for c in CATEGORICAL_FEATURES)

BINNED_PRICE_SQL = f"WITH l AS ({LABELLED_SALES_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, b.bin,
        CASE WHEN b.bin IS NULL THEN NULL ELSE r.lo + (b.bin - 1) * (r.hi - r.lo) / 10 END AS lower,
        CASE WHEN b.bin IS NULL THEN NULL ELSE r.lo + b.bin * (r.hi - r.lo) / 10 END AS upper,
        count(*)::BIGINT AS n_rows, avg(b.sale_price) AS mean_price
      FROM (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM l) r,
           LATERAL (SELECT sale_price,
              CASE WHEN {c} IS NULL THEN NULL WHEN r.hi = r.lo THEN 1
                   WHEN {c} >= r.hi THEN 10
                   ELSE least(floor(10 * ({c} - r.lo) / (r.hi - r.lo))::INTEGER + 1, 10) END AS bin
              FROM l) b
      GROUP BY b.bin, r.lo, r.hi""" for c in ("gross_sqft", "year_built"))

DUPLICATE_SALES_SQL = """
WITH v AS (SELECT sale_id, count(*) AS c FROM property_sales GROUP BY ALL),
     per AS (SELECT sale_id, sum(c)::BIGINT AS n_copies, count(*) AS variants FROM v GROUP BY sale_id)
SELECT sale_id, n_copies, variants = 1 AS identical FROM per WHERE n_copies > 1
"""

CATEGORY_CARDINALITY_SQL = f"WITH l AS ({LABELLED_SALES_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
        (SELECT count(DISTINCT {c}) FROM l)::BIGINT AS n_levels,
        (SELECT count_if({c} IS NULL) FROM l)::BIGINT AS n_null,
        (SELECT {c} FROM l WHERE {c} IS NOT NULL GROUP BY {c}
          ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS top_level,
        (SELECT count(*) FROM l WHERE {c} IS NOT NULL GROUP BY {c}
          ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) / (SELECT count(*) FROM l) AS top_share"""
    for c in CATEGORICAL_FEATURES)

PRICE_OUTLIERS_SQL = f"""
SELECT district, count(*)::BIGINT AS n_rows,
       count_if(sale_price < 100)::BIGINT AS n_below, count_if(sale_price > 5e9)::BIGINT AS n_above,
       min(sale_price) AS min_price, max(sale_price) AS max_price
FROM ({LABELLED_SALES_SQL}) AS l GROUP BY district
"""

NEIGHBORHOOD_PRICE_SQL = f"""
WITH s AS (SELECT neighborhood, count(*) AS n, avg(sale_price) AS m
           FROM ({LABELLED_SALES_SQL}) AS l GROUP BY neighborhood),
     li AS (SELECT neighborhood, count(*) AS n FROM property_listings GROUP BY neighborhood)
SELECT k.neighborhood_id, k.neighborhood, k.district, COALESCE(s.n, 0)::BIGINT AS n_sales,
       s.m AS mean_price, COALESCE(li.n, 0)::BIGINT AS n_listings
FROM neighborhoods k LEFT JOIN s ON s.neighborhood = k.neighborhood
LEFT JOIN li ON li.neighborhood = k.neighborhood
"""

UNMATCHED_NEIGHBORHOODS_SQL = """
WITH names AS (
  SELECT 'sales' AS table_name, neighborhood FROM property_sales
  UNION ALL SELECT 'listings', neighborhood FROM property_listings),
counts AS (SELECT table_name, neighborhood, count(*)::BIGINT AS n_rows FROM names
           GROUP BY table_name, neighborhood)
SELECT c.table_name, c.neighborhood, c.n_rows,
       COALESCE(c.neighborhood IS NOT NULL AND lower(trim(c.neighborhood, ' ')) IN
                (SELECT lower(neighborhood) FROM neighborhoods), false) AS near_match
FROM counts c
WHERE c.neighborhood IS NULL OR c.neighborhood NOT IN (SELECT neighborhood FROM neighborhoods)
"""


def _normalized_listings_sql() -> str:
    body = NORMALIZED_SALES_SQL.replace("SELECT sale_id,", "SELECT listing_id,").replace(
        "FROM property_sales", "FROM property_listings")
    lines = [ln for ln in body.splitlines() if "AS sale_price" not in ln]
    return "\n".join(lines)


UNSEEN_LEVELS_SQL = f"WITH l AS ({LABELLED_SALES_SQL}), li AS ({_normalized_listings_sql()}) " + \
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, {c} AS level, count(*)::BIGINT AS n_listings FROM li
            WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM l WHERE {c} IS NOT NULL)
            GROUP BY {c}""" for c in CATEGORICAL_FEATURES)


NUMERIC_SHARED = {"lot", "zip_code", "residential_units", "commercial_units", "total_units",
                  "gross_sqft", "year_built"}

COMPARED_DATASETS_SQL = (
    f"WITH s AS ({CAST_SALES_SQL}), "
    f"li AS (SELECT * REPLACE (CAST(trim(gross_sqft, ' ') AS DOUBLE) AS gross_sqft) "
    f"FROM ({_normalized_listings_sql()}) AS n) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{name}' AS dataset, count(*)::BIGINT AS n_rows, "
        f"count_if({c} IS NULL) / count(*) AS null_fraction, "
        f"count(DISTINCT {c})::BIGINT AS n_distinct, "
        + (f"avg({c})::DOUBLE" if c in NUMERIC_SHARED else "NULL::DOUBLE") + f" AS mean FROM {t}"
        for name, t in (("sales", "s"), ("listings", "li")) for c in SHARED_COLUMNS))

# ---------------------------------------------------------------------------
def missing_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells (null or an empty token) per raw column, highest share first."""
    return missing_counts(read_sales(spark, folder), EMPTY_TOKENS)


def placeholder_census_job(spark: SparkSession, folder: str) -> DataFrame:
    return placeholder_census(read_sales(spark, folder), PLACEHOLDER_TOKENS,
                              exclude=("sale_id", "recorded_at"))


def profile_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(clean_sales(spark, folder))


def approx_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_profile(clean_sales(spark, folder), APPROX_COLUMNS)


def compare_datasets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales against listings, column by column: rows, null share, distinct, mean."""
    sales = clean_sales(spark, folder)
    listings = clean(read_listings(spark, folder), DEFAULT_SPEC.for_listings())
    types = dict(sales.dtypes)
    parts = []
    for name, df in (("sales", sales), ("listings", listings)):
        aggs = [F.count(F.lit(1)).alias("_n")]
        for c in SHARED_COLUMNS:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"nn_{c}"),
                     F.count_distinct(c).alias(f"nd_{c}")]
            if types[c] not in ("string",):
                aggs.append(F.avg(F.col(c).cast("double")).alias(f"m_{c}"))
        row = df.agg(*aggs)
        structs = [F.struct(
            F.lit(c).alias("column_name"), F.lit(name).alias("dataset"),
            F.col("_n").cast("bigint").alias("n_rows"),
            (F.col(f"nn_{c}") / F.col("_n")).alias("null_fraction"),
            F.col(f"nd_{c}").cast("bigint").alias("n_distinct"),
            (F.col(f"m_{c}") if types[c] != "string" else F.lit(None)).cast("double").alias("mean"))
            for c in SHARED_COLUMNS]
        parts.append(row.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    return parts[0].unionByName(parts[1])


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_pairs(clean_sales(spark, folder), CORRELATED_COLUMNS)


def target_profile_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return level_price_profile(labelled_sales(spark, folder), CATEGORICAL_FEATURES, "sale_price")


def target_profile_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    return binned_price_profile(labelled_sales(spark, folder), ["gross_sqft", "year_built"],
                                "sale_price", bins=10)


def duplicate_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_report(read_sales(spark, folder), "sale_id")


def category_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_cardinality(labelled_sales(spark, folder), CATEGORICAL_FEATURES)


def unseen_levels_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing levels that no labelled sale carries, with listing counts."""
    train = stack_columns(labelled_sales(spark, folder), CATEGORICAL_FEATURES).where(
        F.col("level").isNotNull()).distinct()
    lst = normalize_missing(read_listings(spark, folder), exclude=DEFAULT_SPEC.untouched)
    counts = stack_columns(lst, CATEGORICAL_FEATURES).where(F.col("level").isNotNull()).groupBy(
        "column_name", "level").agg(F.count(F.lit(1)).alias("n_listings"))
    return counts.join(train, ["column_name", "level"], "left_anti")


def price_outlier_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    p = F.col("sale_price")
    return labelled_sales(spark, folder).groupBy("district").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(p < PRICE_LO).cast("bigint").alias("n_below"),
        F.count_if(p > PRICE_HI).cast("bigint").alias("n_above"),
        F.min(p).alias("min_price"), F.max(p).alias("max_price"))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles and median per district from one sketch pass (rank error 1e-4)."""
    q = F.percentile_approx("sale_price", [0.1, 0.5, 0.9], 10_000)
    g = labelled_sales(spark, folder).groupBy("district").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return g.select("district", "n_rows", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def neighborhood_price_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and listings per lookup neighbourhood, aggregated before the join."""
    hoods = read_neighborhoods(spark, folder)
    sales = labelled_sales(spark, folder).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("sale_price").alias("mean_price"))
    lst = read_listings(spark, folder).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_listings"))
    out = hoods.join(sales, "neighborhood", "left").join(lst, "neighborhood", "left")
    return out.select("neighborhood_id", "neighborhood", "district",
                      F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"), "mean_price",
                      F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"))


def unmatched_neighborhoods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names in sales and listings that miss the lookup, and whether case or padding explains it."""
    # The lookup is fixed in size (it does not grow with the records), so it is broadcast.
    hoods = read_neighborhoods(spark, folder)
    exact = F.broadcast(hoods.select("neighborhood").distinct())
    near = F.broadcast(hoods.select(F.lower("neighborhood").alias("_near")).distinct()
                       .withColumn("_hit", F.lit(True)))
    names = (read_sales(spark, folder).select(F.lit("sales").alias("table_name"), "neighborhood")
             .unionByName(read_listings(spark, folder).select(
                 F.lit("listings").alias("table_name"), "neighborhood")))
    counts = names.groupBy("table_name", "neighborhood").agg(F.count(F.lit(1)).alias("n_rows"))
    missed = counts.join(exact, "neighborhood", "left_anti")
    flagged = missed.join(near, F.lower(F.trim(missed["neighborhood"])) == near["_near"], "left")
    return flagged.select("table_name", "neighborhood", "n_rows",
                          F.coalesce("_hit", F.lit(False)).alias("near_match"))


def correlation_before_after_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric feature's correlation with price, raw and after preparation."""
    from plinth.plans.models import prepare_full
    feats = list(DEFAULT_SPEC.numeric)
    raw = clean_sales(spark, folder)
    p = prepare_full(spark, folder)
    parts = []
    for stage, df in (("raw", raw), ("clean", p.train)):
        aggs = []
        for f in feats:
            both = F.col(f).isNotNull() & F.col("sale_price").isNotNull()
            aggs += [F.count_if(both).alias(f"n_{f}"), pearson(F.col(f), F.col("sale_price")).alias(f"r_{f}")]
        row = df.agg(*aggs)
        structs = [F.struct(F.lit(f).alias("feature"), F.lit(stage).alias("stage"),
                            F.col(f"n_{f}").cast("bigint").alias("n"),
                            F.col(f"r_{f}").alias("correlation")) for f in feats]
        parts.append(row.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    return parts[0].unionByName(parts[1])

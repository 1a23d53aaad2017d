"""What stands behind a listing's price: comparable sales and a margin of error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.clean import normalize_missing
from plinth.operators.profile import value_at_rank
from plinth.plans.cleaning import LABELLED_SALES_SQL, labelled_sales
from plinth.plans.joins import Lookup, lookup_join
from plinth.plans.models import fit_linear, prepare_split, score_linear
from plinth.plans.prepare import clean
from plinth.session import materialize
from plinth.sources.tables import read_listings, read_sales
from plinth.spec import DEFAULT_SPEC, PLACEHOLDER_TOKENS

COMPARABLE = 5
SAME = ("neighborhood", "building_class_category")
CATEGORY = "building_class_category"

MISSING_SQL = ", ".join(f"'{token}'" for token in PLACEHOLDER_TOKENS)
COMPARABLE_SALES_SQL = f"""
WITH sales AS (
    SELECT DISTINCT sale_id, sale_price, gross_sqft, lower(trim(neighborhood, ' ')) AS place,
           lower(trim(building_class_category, ' ')) AS class
    FROM ({LABELLED_SALES_SQL}) AS labelled WHERE gross_sqft > 0),
listings AS (
    SELECT listing_id, CAST(trim(gross_sqft, ' ') AS DOUBLE) AS gross_sqft,
           lower(trim(neighborhood, ' ')) AS place,
           lower(trim(building_class_category, ' ')) AS class
    FROM property_listings
    WHERE gross_sqft NOT IN ({MISSING_SQL}) AND neighborhood NOT IN ({MISSING_SQL})
      AND building_class_category NOT IN ({MISSING_SQL})),
ranked AS (
    SELECT listing_id, sale_id, sale_price, abs(s.gross_sqft - l.gross_sqft) AS sqft_gap,
           row_number() OVER (PARTITION BY listing_id
                              ORDER BY abs(s.gross_sqft - l.gross_sqft), sale_id)::int AS rank
    FROM listings AS l JOIN sales AS s USING (place, class) WHERE l.gross_sqft > 0)
SELECT listing_id, rank, sale_id, sale_price, sqft_gap FROM ranked WHERE rank <= 5
"""


def comparable_sales(listings: DataFrame, sales: DataFrame, k: int = COMPARABLE) -> DataFrame:
    """The ``k`` sales closest in floor area to each listing, ties by smaller sale_id.

    Both tables are cleaned; a sale compares with listings of its neighbourhood and
    building class, without case and outer spaces. No listing is paired with all sales of
    its group: only the ``k`` smallest sale ids of one floor area can count, and only the
    ``k`` areas on either side of the listing's. Areas are numbered within their group, so
    one window holds a row per distinct area, however many sales share it.
    """
    def grouped(df: DataFrame, *kept: str) -> DataFrame:
        rows = df.select(*kept, "gross_sqft", *[F.lower(F.trim(c)).alias(c) for c in SAME])
        return rows.where(F.col("gross_sqft") > 0).dropna(subset=list(SAME))

    area = [*SAME, "gross_sqft"]
    asked = grouped(listings, "listing_id")
    nth = F.row_number().over(Window.partitionBy(*area).orderBy("sale_id"))
    sold = grouped(sales.dropDuplicates(["sale_id"]), "sale_id", "sale_price").withColumn(
        "nth", nth).where(F.col("nth") <= k).groupBy(*area).agg(
        F.collect_list(F.struct("sale_id", "sale_price")).alias("sales"))
    # Where an area has sales and listings, the row of its sales comes first.
    areas = sold.unionByName(asked.select(*area).distinct(), allowMissingColumns=True)
    has_sales = F.col("sales").isNotNull().cast("long")
    placed = materialize(areas.withColumn("place", F.sum(has_sales).over(
        Window.partitionBy(*SAME).orderBy("gross_sqft", F.desc(has_sales))
        .rowsBetween(Window.unboundedPreceding, 0))))

    around = placed.where("sales IS NULL").select(
        *SAME, F.col("gross_sqft").alias("wanted"),
        F.explode(F.sequence(F.col("place") - (k - 1), F.col("place") + k)).alias("place"))
    near = around.join(placed.where("sales IS NOT NULL"), [*SAME, "place"]).select(
        *SAME, "wanted", F.transform("sales", lambda s: F.struct(
            F.abs(F.col("gross_sqft") - F.col("wanted")).alias("sqft_gap"),
            s["sale_id"].alias("sale_id"), s["sale_price"].alias("sale_price"))).alias("sales"))
    closest = near.groupBy(*SAME, F.col("wanted").alias("gross_sqft")).agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("sales"))), 1, k).alias("closest"))
    return asked.join(closest, area).select("listing_id", F.posexplode("closest")).select(
        "listing_id", (F.col("pos") + 1).alias("rank"), "col.sale_id", "col.sale_price",
        "col.sqft_gap")


def comparable_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five comparable sales for each listing, as evidence for its price."""
    listings = clean(read_listings(spark, folder), DEFAULT_SPEC.for_listings())
    return comparable_sales(listings, labelled_sales(spark, folder))


def error_margins(errors: DataFrame) -> DataFrame:
    """(column_name, value): the absolute error that 90% of a group's rows stay within.

    ``errors`` has a group ``column_name`` and an absolute error ``v`` per row. Of n errors
    the value is the 9 (n + 1) / 10th smallest, rounded up, so that a new row of the group
    stays within it with a chance of 90%. Groups of fewer than nine rows have none.
    """
    counts = errors.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    return value_at_rank(counts, lambda n: F.ceil(9 * (n + 1) / 10))


def listing_price_margins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing's price, and how far held-out sales of its class lay from theirs.

    A class with fewer than nine held-out sales takes the margin of all of them.
    """
    sales, listings = read_sales(spark, folder), read_listings(spark, folder)
    p = prepare_split(sales)
    model = fit_linear(p, "ridge")

    def with_group(scored: DataFrame, raw: DataFrame, key: str) -> DataFrame:
        # Copies of a sale are equal, so one of them gives the class of all.
        known = normalize_missing(raw).select(key, F.coalesce(
            F.concat(F.lit("class "), CATEGORY), F.lit("no class")).alias("column_name"))
        return scored.join(known.dropDuplicates([key]), key)

    held_out = with_group(score_linear(p, p.labelled_test, *model, "sale_id", "sale_price"),
                          sales, "sale_id")
    errors = held_out.select(
        F.explode(F.array("column_name", F.lit("all"))).alias("column_name"),
        F.abs(F.col("sale_price") - F.col("prediction")).alias("v"))
    margins = Lookup(error_margins(errors))
    overall = margins.df.where("column_name = 'all'").first()
    design = p.prep.transform(listings, key="listing_id")
    priced = with_group(score_linear(p, design, *model, "listing_id", None), listings, "listing_id")
    return lookup_join(priced, margins, "column_name").select(
        "listing_id", "prediction",
        F.coalesce("value", F.lit(overall["value"] if overall else None).cast("double"))
        .alias("margin"))

"""Reports for people who look after the sales: relations, drift, odd prices, earlier sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.profile import value_at_rank
from plinth.operators.relations import associations, distribution_distances
from plinth.plans.cleaning import clean_sales, labelled_sales
from plinth.plans.prepare import clean
from plinth.plans.profiling import CORRELATED_COLUMNS, SHARED_COLUMNS
from plinth.plans.timing import sale_day
from plinth.session import materialize
from plinth.sources.tables import read_listings
from plinth.spec import DEFAULT_SPEC

ASSOCIATED_COLUMNS = ["district", "neighborhood", "building_class_category", "tax_class", "easement",
                      "building_type", "apartment_number"]
# A normal distribution's deviation in units of its median absolute deviation, and the
# number of deviations from which a price is unusual.
DEVIATION_PER_MEDIAN = 1.4826
UNUSUAL_SCORE = 3.5


def category_associations_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each text column of the sales determines every other column."""
    return associations(clean_sales(spark, folder), ASSOCIATED_COLUMNS, CORRELATED_COLUMNS)


def listing_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the listings' values are distributed otherwise than those of the sales."""
    listings = clean(read_listings(spark, folder), DEFAULT_SPEC.for_listings())
    return distribution_distances(clean_sales(spark, folder), listings, SHARED_COLUMNS).toDF(
        "column_name", "n_sales", "n_listings", "distance")


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): exact medians, with no group held by one task."""
    counts = df.groupBy(F.col(group).alias("column_name"), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    counts = materialize(counts)
    lower = value_at_rank(counts, lambda n: F.ceil(n / 2))
    upper = value_at_rank(counts, lambda n: F.floor(n / 2) + 1)
    return lower.join(upper.withColumnRenamed("value", "upper"), "column_name").select(
        F.col("column_name").alias(group), ((F.col("value") + F.col("upper")) / 2).alias("median"))


def unusual_prices(sales: DataFrame) -> DataFrame:
    """Sales whose price is far from their peers', in robust deviations of its logarithm.

    Peers are the positive prices of one neighbourhood and building class, compared without
    case and outer spaces. Where half the peers have one price, none is returned. Negative
    prices always are, without a score.
    """
    def plain(name: str) -> Column:
        return F.lower(F.trim(name))

    sales = materialize(sales.select("sale_id", "sale_price", F.when(
        F.col("neighborhood").isNotNull() & F.col("building_class_category").isNotNull(),
        F.to_json(F.array(plain("neighborhood"), plain("building_class_category")))).alias("peers"),
        F.when(F.col("sale_price") > 0, F.log("sale_price")).alias("x")))
    placed = sales.where("peers is not null and x is not null")
    placed = materialize(placed.join(group_medians(placed, "peers", "x"), "peers").withColumn(
        "off", F.abs(F.col("x") - F.col("median"))))
    spread = group_medians(placed.select("peers", "off"), "peers", "off").toDF("peers", "spread")
    score = (F.col("x") - F.col("median")) / (DEVIATION_PER_MEDIAN * F.col("spread"))
    odd = placed.join(spread.where("spread > 0"), "peers").select(
        "sale_id", "sale_price", F.exp("median").alias("typical_price"), score.alias("score")).where(
        F.abs("score") > UNUSUAL_SCORE)
    unknown = F.lit(None).cast("double")
    return odd.union(sales.where("sale_price < 0").select("sale_id", "sale_price", unknown, unknown))


def unusual_sale_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales to look at before a model learns from them; copies of a sale count once."""
    return unusual_prices(labelled_sales(spark, folder).dropDuplicates(["sale_id"]))


def last_known_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Beside each listing, the latest sale of its parcel recorded before it arrived.

    Listings and sales of a parcel are put into one order of time and each listing looks
    back, so no pairs are made. A listing without a parcel has no known sale.
    """
    sold = sales.where("block is not null and lot is not null").select(
        "block", "lot", "recorded_at", F.lit(None).cast("long").alias("listing_id"),
        F.struct(sale_day(F.col("sale_date")).alias("sale_day"), "sale_id", "sale_price").alias("sale"))
    asked = listings.select("block", "lot", "recorded_at", "listing_id",
                            F.lit(None).cast(sold.schema["sale"].dataType).alias("sale"))
    # At one moment listings come first, so they don't see sales recorded with them.
    earlier = Window.partitionBy("block", "lot").orderBy(
        "recorded_at", F.col("sale").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return asked.union(sold.select(*asked.columns)).select(
        "listing_id", F.count("sale").over(earlier).alias("n_known"),
        F.max("sale").over(earlier).alias("last")).where("listing_id is not null").select(
        "listing_id", "n_known", "last.sale_id", "last.sale_day", "last.sale_price")


def last_known_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each listing's own parcel last sold for, as known when the listing arrived."""
    listings = clean(read_listings(spark, folder), DEFAULT_SPEC.for_listings())
    return last_known_sales(listings, labelled_sales(spark, folder).dropDuplicates(["sale_id"]))

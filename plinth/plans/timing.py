"""Reports over the sale date: prices by month, a price index, and records that arrive late."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.plans.cleaning import filter_price_range_job, labelled_sales
from plinth.sources.tables import read_sales

SALE_DAY_SQL = r"""
    coalesce(
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
             THEN try_cast(sale_date[1:10] AS date) END,
        CASE WHEN regexp_full_match(sale_date, '\d\d/\d\d/\d{4}')
             THEN try_cast(sale_date[7:10] || '-' || sale_date[1:2] || '-' || sale_date[4:5]
                           AS date) END)
"""

LATE_RECORDS_SQL = f"""
WITH sales AS (
    SELECT sale_id, any_value({SALE_DAY_SQL}) AS sold, any_value(recorded_at::date) AS recorded
    FROM property_sales GROUP BY sale_id)
SELECT year(sold)::int AS sale_year, count(*) AS n_sales,
       CASE WHEN year(sold) IS NOT NULL
            THEN count(*) FILTER (recorded > sold + INTERVAL 6 MONTH) END AS n_late,
       CASE WHEN year(sold) IS NOT NULL
            THEN count(*) FILTER (recorded > sold + INTERVAL 6 MONTH) / count(*) END AS late_share
FROM sales GROUP BY year(sold)
"""


def sale_day(text: Column) -> Column:
    """The date in 'YYYY-MM-DD hh:mm:ss' or 'MM/DD/YYYY'; null for anything else."""
    iso = F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.substring(text, 1, 10))
    slashed = F.when(text.rlike(r"^\d\d/\d\d/\d{4}\z"), F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)))
    return F.coalesce(iso, slashed).try_cast("date")


def utc_month(time: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def sale_price_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact median of labelled prices per district and month of sale.

    Copies of a sale count once. Districts are compared without case and outer spaces.
    """
    sales = labelled_sales(spark, folder).join(
        read_sales(spark, folder).select("sale_id", F.col("sale_date").alias("sold_on"))
        .dropDuplicates(["sale_id"]), "sale_id").dropDuplicates(["sale_id"])
    district = F.lower(F.trim("district"))
    return sales.groupBy(
        F.when(district != "", district).alias("district"),
        F.trunc(sale_day(F.col("sold_on")), "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.median("sale_price").alias("median_price"))


def late_record_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of sale, how many sales were recorded more than six months later."""
    sales = read_sales(spark, folder).select(
        "sale_id", sale_day(F.col("sale_date")).alias("sold"),
        F.to_date("recorded_at").alias("recorded")).dropDuplicates(["sale_id"])
    late = F.col("recorded") > F.add_months("sold", 6)
    counted = sales.groupBy(F.year("sold").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_if(late).alias("late"))
    n_late = F.when(F.col("sale_year").isNotNull(), F.col("late"))
    return counted.select("sale_year", "n_sales", n_late.alias("n_late"),
                          (n_late / F.col("n_sales")).alias("late_share"))


def quarter_changes(sales: DataFrame) -> DataFrame:
    """Rows (began, ended, n, change): sales of one property in a quarter and the next one
    in which it was sold again, with the sum of their log price ratios.

    Takes (block, lot, sale_id, sold, price). Between quarters, a property's last sale in one
    meets its first sale in the next, so a property sold very often costs one row a quarter.
    Copies of a sale change nothing.
    """
    order = F.struct("sold", "sale_id")
    quarters = sales.dropna().groupBy("block", "lot", F.trunc("sold", "quarter").alias("ended")).agg(
        F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"))
    before = Window.partitionBy("block", "lot").orderBy("ended")
    pairs = quarters.select("ended", F.lag("ended").over(before).alias("began"),
                            F.log(F.col("first") / F.lag("last").over(before)).alias("change"))
    return pairs.where(F.col("began").isNotNull()).groupBy("began", "ended").agg(
        F.count(F.lit(1)).alias("n"), F.sum("change").alias("change"))


def price_index(changes: list) -> list:
    """(quarter, number of pairs, index) that fits the changes best; 100 in the first quarter.

    The index is None where no chain of pairs leads to the first quarter.
    """
    quarters = sorted({q for c in changes for q in (c["began"], c["ended"])})
    if not quarters:
        return []
    began, ended = (np.searchsorted(quarters, [c[name] for c in changes]) for name in ("began", "ended"))
    n, change = (np.array([c[name] for c in changes], float) for name in ("n", "change"))
    size = len(quarters)
    links, pull = np.zeros((size, size)), np.zeros(size)
    np.add.at(links, (began, ended), n)
    links += links.T
    np.add.at(pull, ended, change)
    np.add.at(pull, began, -change)
    linked = np.arange(size) == 0
    for _ in range(size):
        linked |= links[linked].any(axis=0)
    free = np.flatnonzero(linked)[1:]
    level = np.where(linked, 0.0, np.nan)
    level[free] = np.linalg.solve((np.diag(links.sum(axis=1)) - links)[np.ix_(free, free)], pull[free])
    return [(q, int(k), None if np.isnan(b) else float(100 * np.exp(b)))
            for q, k, b in zip(quarters, links.sum(axis=1), level)]


def repeat_sales_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly price index from properties sold more than once, so that the mix of
    properties on sale doesn't matter."""
    sales = filter_price_range_job(spark, folder).select(
        "block", "lot", "sale_id", sale_day(F.col("sale_date")).alias("sold"),
        F.col("sale_price").alias("price"))
    # One row per pair of quarters, however many sales there are.
    return spark.createDataFrame(price_index(quarter_changes(sales).collect()),
                                 "quarter date, n_pairs bigint, price_index double")

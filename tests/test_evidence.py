"""Comparable sales against SQL and a small case, margins against sorted errors."""

import math

import numpy as np
import pytest
from compare import assert_same_rows

from plinth.operators.clean import normalize_missing
from plinth.plans import evidence
from plinth.plans.models import fit_linear, prepare_split, score_linear
from plinth.sources.tables import read_listings, read_sales

SALES = ("sale_id long, sale_price double, gross_sqft double, neighborhood string, "
         "building_class_category string")
LISTINGS = "listing_id long, gross_sqft double, neighborhood string, building_class_category string"


def test_comparable_sales_equal_the_statement(spark, small):
    assert_same_rows(evidence.comparable_sales_job(spark, small), evidence.COMPARABLE_SALES_SQL, small)


def test_ties_copies_and_missing_groups(spark):
    sales = spark.createDataFrame(
        [(i, 100.0 + i, 900.0, "Soho", "A") for i in range(20, 0, -1)]  # many of one area
        + [(30, 1.0, 1000.0, " SOHO ", "a"), (30, 1.0, 1000.0, " SOHO ", "a"),
           (31, 2.0, 1100.0, "soho", "A"), (40, 3.0, 1000.0, None, "A"),
           (41, 4.0, None, "soho", "A"), (42, 5.0, 0.0, "soho", "A"), (50, 6.0, 10.0, "Nolita", "A")],
        SALES)
    listings = spark.createDataFrame(
        [(1, 1000.0, "soho", "A"), (2, 1000.0, None, "A"), (3, None, "soho", "A"),
         (4, 7.0, "nolita", "A"), (5, 7.0, "elsewhere", "A")], LISTINGS)
    got = [tuple(r) for r in evidence.comparable_sales(listings, sales).orderBy(
        "listing_id", "rank").collect()]
    assert got == [(1, 1, 30, 1.0, 0.0), (1, 2, 1, 101.0, 100.0), (1, 3, 2, 102.0, 100.0),
                   (1, 4, 3, 103.0, 100.0), (1, 5, 4, 104.0, 100.0), (4, 1, 50, 6.0, 3.0)]
    assert evidence.comparable_sales(listings, sales.limit(0)).count() == 0


def test_margin_is_the_right_order_statistic(spark):
    rows = [("nine", float(i)) for i in range(9)] + [("eight", float(i)) for i in range(8)]
    rows += [("twenty", float(i // 2)) for i in range(20)]
    got = {r.column_name: r.value for r in evidence.error_margins(
        spark.createDataFrame(rows, "column_name string, v double")).collect()}
    assert got == {"nine": 8.0, "twenty": 9.0}


@pytest.fixture(scope="module")
def priced(spark, small):
    return evidence.listing_price_margins_job(spark, small).toPandas()


def test_margins_of_all_listings(spark, small, priced):
    sales, key = read_sales(spark, small), "building_class_category"
    p = prepare_split(sales)
    scored = score_linear(p, p.labelled_test, *fit_linear(p, "ridge"), "sale_id", "sale_price")
    classes = normalize_missing(sales).select("sale_id", key).toPandas().drop_duplicates("sale_id")
    errors = scored.toPandas().merge(classes, on="sale_id")
    errors["e"] = (errors.sale_price - errors.prediction).abs()

    def margin(e):
        return np.sort(e)[math.ceil(9 * (len(e) + 1) / 10) - 1]

    listings = normalize_missing(read_listings(spark, small)).select("listing_id", key).toPandas()
    assert sorted(priced.listing_id) == sorted(listings.listing_id)
    for row in priced.merge(listings, on="listing_id").drop_duplicates(key).itertuples():
        level = row.building_class_category
        own = errors[errors[key].isna() if level is None else errors[key] == level].e
        assert np.isclose(row.margin, margin(own if len(own) >= 9 else errors.e))

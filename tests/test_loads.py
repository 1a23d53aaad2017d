"""Results kept current from stored states, against results from all records at once."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plinth.operators import linear
from plinth.plans.cleaning import clean_sales, filter_price_range_job
from plinth.plans.loads import add_profile_states, month_number, price_on_arrival, profile_by_load
from plinth.plans.models import RIDGE_ALPHA
from plinth.plans.prepare import fit_preparation, sparse_form
from plinth.plans.profiling import APPROX_COLUMNS
from plinth.plans.timing import price_index, quarter_changes, repeat_sales_index_job, sale_day
from plinth.sources.tables import read_listings, read_sales


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_profile_after_each_load(spark, small, folder):
    sales = clean_sales(spark, small)
    path = os.path.join(folder, "states")
    # The records arrive in two deliveries that share a month.
    early = F.col("recorded_at") < F.lit("2017-06-15").cast("timestamp")
    add_profile_states(sales.where(early), APPROX_COLUMNS, path)
    add_profile_states(sales.where(~early), APPROX_COLUMNS, path)
    found = profile_by_load(spark.read.parquet(path)).toPandas()

    records = sales.select("recorded_at", *[F.col(c).cast("double").alias(c) for c in APPROX_COLUMNS]).toPandas()
    month = records["recorded_at"].dt.to_period("M").dt.start_time.dt.date
    assert len(found) == month.nunique() * len(APPROX_COLUMNS)
    for row in found.itertuples():
        so_far = records.loc[month <= row.load_month, row.column_name]
        known = np.sort(so_far.dropna())
        assert (row.n_new, row.n_rows) == ((month == row.load_month).sum(), len(so_far))
        assert row.n_null == so_far.isna().sum()
        if not len(known):
            assert pd.isna(row.approx_distinct) and pd.isna(row.p50)
            continue
        assert abs(row.approx_distinct - len(np.unique(known))) <= 0.05 * len(np.unique(known))
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = np.searchsorted(known, value, "left"), np.searchsorted(known, value, "right")
            assert low < high and low - 1 <= (q + 0.01) * len(known) and high + 1 >= (q - 0.01) * len(known)


def test_a_column_without_known_values_has_no_estimates(spark, folder):
    path = os.path.join(folder, "states")
    rows = [(dt.datetime(2020, 1, 31), None, 0.0), (dt.datetime(2020, 2, 1), None, -0.0)]
    add_profile_states(spark.createDataFrame(rows, "recorded_at timestamp, a double, b double"), ["a", "b"], path)
    last = {r["column_name"]: r for r in profile_by_load(spark.read.parquet(path)).where("n_rows = 2").collect()}
    assert last["a"]["approx_distinct"] is None and last["a"]["p25"] is None and last["a"]["n_null"] == 2
    assert last["b"]["approx_distinct"] == 1 and last["b"]["p75"] == 0


def test_price_index_by_hand(spark):
    day = dt.date
    rows = [
        ("1", 1, 10, day(2020, 1, 5), 100.0), ("1", 1, 10, day(2020, 1, 5), 100.0),  # one sale, sent twice
        ("1", 1, 11, day(2020, 2, 5), 200.0), ("1", 1, 12, day(2020, 5, 1), 300.0),
        ("2", 1, 13, day(2020, 3, 1), 100.0), ("2", 1, 14, day(2020, 6, 1), 600.0),
        ("3", 1, 15, day(2021, 1, 1), 50.0), ("3", 1, 16, day(2021, 4, 1), 60.0),     # linked with nothing
        ("4", 1, 17, day(2020, 1, 1), 5.0), ("5", 1, 18, None, 7.0), (None, 1, 19, day(2020, 1, 1), 7.0)]
    sales = spark.createDataFrame(rows, "block string, lot long, sale_id long, sold date, price double")
    found = price_index(quarter_changes(sales).collect())
    assert [r[:2] for r in found] == [(day(2020, 1, 1), 2), (day(2020, 4, 1), 2), (day(2021, 1, 1), 1),
                                      (day(2021, 4, 1), 1)]
    assert found[0][2] == 100 and np.isclose(found[1][2], 300)  # root of 1.5 times 6
    assert found[2][2] is None and found[3][2] is None
    assert price_index([]) == []


def test_price_index_is_the_least_squares_fit(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sales = filter_price_range_job(spark, folder).select(
        "block", "lot", "sale_id", sale_day(F.col("sale_date")).alias("sold"), "sale_price").dropna().toPandas()
    sales = sales.drop_duplicates("sale_id").sort_values(["block", "lot", "sold", "sale_id"])
    sales["quarter"] = pd.to_datetime(sales["sold"]).dt.to_period("Q")
    following = sales.groupby(["block", "lot"])[["quarter", "sale_price"]].shift(-1)
    pairs = following["quarter"].notna() & (following["quarter"] != sales["quarter"])
    began, ended = sales.loc[pairs, "quarter"], following.loc[pairs, "quarter"]
    quarters = sorted(set(began) | set(ended))
    design = np.array([[(q == e) - float(q == b) for q in quarters[1:]] for b, e in zip(began, ended)])
    change = np.log(following.loc[pairs, "sale_price"] / sales.loc[pairs, "sale_price"])
    level = np.append(0, np.linalg.lstsq(design, change.to_numpy(float), rcond=None)[0])
    found = repeat_sales_index_job(spark, folder).orderBy("quarter").toPandas()
    assert [pd.Period(q, "Q") for q in found["quarter"]] == quarters
    assert np.allclose(found["price_index"], 100 * np.exp(level)) and found["n_pairs"].sum() == 2 * pairs.sum()


def test_listings_are_priced_by_the_model_of_their_month(spark, small, folder):
    sales, listings = read_sales(spark, small), read_listings(spark, small)
    month = month_number(F.col("recorded_at"))
    found = price_on_arrival(sales, listings, os.path.join(folder, "all")).toPandas().set_index("listing_id")
    assert len(found) == listings.count() and found.index.is_unique
    start = sales.agg(F.min(month)).first()[0]
    chosen = int(np.median([r[0] for r in listings.select(month).collect()]))

    # The month's model, fitted on its training rows at once.
    prep, _ = fit_preparation(sales.where(month < start + 12))
    recent = prep.transform(sales.where(month.between(chosen - 12, chosen - 1)), with_label=True)
    rows = sparse_form(prep, recent.where("sale_price <> 0"), "sale_id", "sale_price")
    stats = linear.normal_stats(rows, len(prep.feature_names), "sale_price")
    now = prep.transform(listings.where(month == chosen), "listing_id")
    expected = linear.predict_sparse(sparse_form(prep, now, "listing_id"),
                                     *linear.ridge(stats, RIDGE_ALPHA)).toPandas()
    mine = found.loc[expected["listing_id"]]
    assert len(mine) and np.allclose(mine["prediction"], expected["prediction"], rtol=1e-5)
    assert (mine["n_train"] == rows.count()).all()
    assert set(mine["model_month"]) == {dt.date(chosen // 12, chosen % 12 + 1, 1)}

    # Later records change nothing.
    past = price_on_arrival(sales.where(month < chosen), listings.where(month <= chosen),
                            os.path.join(folder, "past")).toPandas().set_index("listing_id")
    assert np.allclose(past["prediction"], found.loc[past.index, "prediction"], rtol=1e-6, equal_nan=True)
    early = listings.where(month < start + 12).select("listing_id").toPandas()["listing_id"]
    assert len(early) and found.loc[early].isna().all(axis=None)

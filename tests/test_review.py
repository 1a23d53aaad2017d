"""Relations, drift, unusual prices and earlier sales against plain calculations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plinth.operators.relations import associations, distribution_distances
from plinth.plans import review
from plinth.plans.cleaning import clean_sales, labelled_sales
from plinth.plans.prepare import clean
from plinth.plans.timing import sale_day
from plinth.sources.tables import read_listings
from plinth.spec import DEFAULT_SPEC


def entropy(values: pd.Series) -> float:
    p = values.value_counts(normalize=True)
    return float(-(p * np.log(p)).sum())


def plain_strength(a: pd.Series, b: pd.Series, text: bool) -> tuple:
    known = a.notna() & b.notna()
    a, b = a[known], b[known]
    if b.nunique() < 2:
        return int(known.sum()), None
    if text:
        left = sum(len(own) * entropy(own) for _, own in b.groupby(a)) / len(b)
        return len(b), 1 - left / entropy(b)
    b = b.astype(float)
    between = sum(len(own) * (own.mean() - b.mean()) ** 2 for _, own in b.groupby(a))
    return len(b), math.sqrt(between / ((b - b.mean()) ** 2).sum())


def test_associations(spark, small):
    got = review.category_associations_job(spark, small).toPandas()
    sales = clean_sales(spark, small).toPandas()
    assert len(got) == 91 and got.strength.dropna().between(0, 1).all()
    for r in got.itertuples():
        n, strength = plain_strength(sales[r.column_a], sales[r.column_b],
                                     r.column_b in review.ASSOCIATED_COLUMNS)
        assert r.n == n
        assert pd.isna(r.strength) if strength is None else abs(r.strength - strength) < 1e-6


def test_associations_of_a_small_table(spark):
    rows = [("p", "u", "k", 1.0), ("p", "u", "k", 1.0), ("q", "v", "k", 3.0), ("r", "v", None, 3.0),
            (None, "u", "k", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, x double")
    got = {(r.column_a, r.column_b): (r.n, r.strength) for r in associations(df, ["a", "b", "c"], ["x"]).collect()}
    assert got[("a", "b")] == (4, 1.0) and got[("a", "x")] == (4, 1.0) and got[("b", "c")] == (4, None)
    assert math.isclose(got[("b", "a")][1], 1 - 0.5 * math.log(2) / (1.5 * math.log(2)))
    assert got[("c", "x")][0] == 3 and got[("c", "x")][1] == 0.0
    empty = associations(df.limit(0), ["a", "b"], ["x"]).collect()
    assert {(r.n, r.strength) for r in empty} == {(0, None)} and len(empty) == 4


def test_distances_of_a_small_table(spark):
    a = spark.createDataFrame([(1, "x", 1), (1, "y", None), (2, None, None)], "v long, t string, w long")
    b = spark.createDataFrame([(1, "y", 1), (2, "z", 2), (2, "z", 2), (3, "z", 2)], "v long, t string, w long")
    got = {r.column_name: tuple(r)[1:] for r in distribution_distances(a, b, ["v", "t", "w"]).collect()}
    assert got["v"] == (3, 4, pytest.approx(5 / 12)) and got["t"] == (2, 4, pytest.approx(0.75))
    assert got["w"] == (1, 4, pytest.approx(0.75))
    none = distribution_distances(a, b.limit(0), ["v", "t"]).collect()
    assert {(r.n_second, r.distance) for r in none} == {(0, None)}


def test_drift_of_listings(spark, small):
    sales = clean_sales(spark, small).toPandas()
    listings = clean(read_listings(spark, small), DEFAULT_SPEC.for_listings()).toPandas()
    for r in review.listing_drift_job(spark, small).collect():
        a, b = sales[r.column_name].dropna(), listings[r.column_name].dropna()
        assert (r.n_sales, r.n_listings) == (len(a), len(b))
        shares = pd.concat([x.value_counts(normalize=True) for x in (a, b)], axis=1).fillna(0).sort_index()
        apart = shares.iloc[:, 0] - shares.iloc[:, 1]
        want = apart.abs().sum() / 2 if a.dtype == object or str(a.dtype).startswith("str") \
            else apart.cumsum().abs().max()
        assert r.distance == pytest.approx(want, abs=1e-9), r.column_name


def test_unusual_prices(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sales = labelled_sales(spark, folder).toPandas().drop_duplicates("sale_id")
    peers = defaultdict(list)
    for r in sales.itertuples():
        if r.sale_price > 0 and isinstance(r.neighborhood, str) and isinstance(r.building_class_category, str):
            peers[r.neighborhood.strip(" ").lower(), r.building_class_category.strip(" ").lower()].append(
                (r.sale_id, math.log(r.sale_price)))
    want = {i: None for i in sales.sale_id[sales.sale_price < 0]}
    for own in peers.values():
        m = np.median([x for _, x in own])
        d = np.median([abs(x - m) for _, x in own])
        want |= {i: (x - m) / (1.4826 * d) for i, x in own if d > 0 and abs(x - m) > 3.5 * 1.4826 * d}
    got = {r.sale_id: r.score for r in review.unusual_sale_prices_job(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    assert all(got[i] == want[i] or math.isclose(got[i], want[i], rel_tol=1e-9) for i in got)


def test_last_known_sales(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sales = labelled_sales(spark, folder).withColumn("day", sale_day(F.col("sale_date"))).toPandas().drop_duplicates("sale_id")
    known = defaultdict(list)
    for r in sales.itertuples():
        known[r.block, r.lot].append((r.recorded_at, (pd.Timestamp.min if pd.isna(r.day) else pd.Timestamp(r.day),
                                                      r.sale_id), r.sale_price))
    listings = read_listings(spark, folder).toPandas()
    want = {}
    for r in listings.itertuples():
        before = [k for k in known.get((r.block, r.lot), []) if k[0] < r.recorded_at]
        last = max(before, key=lambda k: k[1], default=None)
        want[r.listing_id] = (len(before), last and last[1][1], last and last[2])
    got = {r.listing_id: (r.n_known, r.sale_id, r.sale_price)
           for r in review.last_known_sale_job(spark, folder).collect()}
    assert got == want and any(n for n, _, _ in want.values())

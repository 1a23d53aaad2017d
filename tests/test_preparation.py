"""Prepared features, components and attributions of a small table, worked out by hand."""

import numpy as np
import pytest

from plinth.operators.reduce import feature_importance
from plinth.plans.models import Prepared
from plinth.plans.prepare import fit_preparation, long_form
from plinth.plans.reduction import reduce_prepared
from plinth.spec import SaleSpec

COLUMNS = "kind string, tone string, residential_units long, gross_sqft string"
SPEC = SaleSpec(categorical=("kind", "tone"), numeric=("residential_units", "gross_sqft"),
                dropped=(), mode_filled=("residential_units",))
UNITS, AREA = "residential_units", "gross_sqft"


@pytest.fixture(scope="module")
def prepared(spark):
    # The only sale of kind b differs in both numbers, so kind becomes its mean unit count.
    rows = [(i, "a", "pq"[i % 2], 1, "1", str(100 * i)) for i in range(1, 10)]
    rows += [(10, "b", "q", 2, "11", "5000"), (11, "b", "p", 2, "11", " -  "), (12, "a", None, None, " -  ", "700")]
    prep, design = fit_preparation(
        spark.createDataFrame(rows, f"sale_id long, {COLUMNS}, sale_price string"), SPEC)
    return Prepared(prep, design.cache())


def by_row(prep, design, key):
    out = {}
    for r in long_form(prep, design, key).collect():
        out.setdefault(r[key], {})[r["feature"]] = pytest.approx(r["value"])
    return out


def test_sales_are_filled_encoded_and_need_a_price(prepared):
    got = by_row(prepared.prep, prepared.train, "sale_id")
    assert sorted(got) == [*range(1, 11), 12]
    assert got[2] == {"kind": 1, UNITS: 1, AREA: 1, "tone_p": 1}
    assert got[10] == {"kind": 2, UNITS: 2, AREA: 11, "tone_q": 1}
    # Gaps: the most frequent unit count, then the mean area of its sales; no tone, no indicator.
    assert got[12] == {"kind": 1, UNITS: 1, AREA: 1}


def test_listings_use_what_the_sales_taught(spark, prepared):
    listings = spark.createDataFrame(
        [(1, "a", "p", 2, "4"), (2, "a", "q", 2, "8"), (3, "c", "z", None, " -  ")], f"listing_id long, {COLUMNS}")
    got = by_row(prepared.prep, prepared.prep.transform(listings, "listing_id"), "listing_id")
    assert got[1] == {"kind": 1, UNITS: 2, AREA: 4, "tone_p": 1}
    # An unknown kind gets the mean over the 11 sales.
    assert got[3] == {"kind": 12 / 11, UNITS: 1, AREA: 1}
    own = by_row(prepared.prep, prepared.prep.refit_transform(listings, "listing_id"), "listing_id")
    assert own[1] == {"kind": 2, UNITS: 2, AREA: 4, "tone_p": 1}
    assert own[3] == {"kind": 2, UNITS: 2, AREA: 6}


def test_component_scores_and_importance_match_numpy(prepared):
    reduced = reduce_prepared(prepared, k=2)
    rows = prepared.sparse(prepared.train).orderBy("sale_id").collect()
    x = np.zeros((len(rows), len(prepared.features)))
    for i, row in enumerate(rows):
        x[i, row["fidx"]] = row["fval"]
    z = (x - x.mean(0)) / x.std(0)
    _, size, axes = np.linalg.svd(z, full_matrices=False)
    got = np.array([r["scores"] for r in reduced.scores(
        prepared.train, "sale_id", None).orderBy("sale_id").collect()])
    assert np.allclose(np.abs(got), np.abs(z @ axes[:2].T), atol=1e-6)
    share = size ** 2 / (size ** 2).sum()
    assert np.allclose(feature_importance(reduced.comps), share[:2] @ axes[:2] ** 2, atol=1e-6)

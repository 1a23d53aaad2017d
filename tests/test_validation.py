"""Segment errors, cross-validation and the backtest against plain recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators.metrics import regression_metrics
from plinth.plans import validation
from plinth.plans.cleaning import labelled_sales
from plinth.plans.models import fit_linear, prepare_split, score_linear
from plinth.sources.tables import read_sales


def test_segments_add_up_to_the_holdout(spark, small):
    got = validation.holdout_error_by_segment_job(spark, small).toPandas()
    p = prepare_split(read_sales(spark, small))
    scored = score_linear(p, p.labelled_test, *fit_linear(p, "ridge"), "sale_id", "sale_price")
    whole = regression_metrics(scored).first()
    for _, rows in got.groupby("column_name"):
        assert rows.n.sum() == whole["n"]
        assert np.isclose((rows.n * rows.rmse ** 2).sum() / whole["n"], whole["mse"])


def test_every_labelled_sale_is_validated_once(spark, small):
    got = validation.tune_ridge_alpha_job(spark, small).toPandas()
    assert set(got.n) == {labelled_sales(spark, small).count()}
    assert list(got.sort_values("rmse")["rank"]) == [1, 2, 3, 4, 5]


@pytest.fixture(scope="module")
def backtest(spark, small):
    return validation.point_in_time_backtest_job(spark, small).toPandas()


def test_backtest_trains_on_earlier_records(spark, small, backtest):
    sales = labelled_sales(spark, small)
    for row in backtest.itertuples():
        # The session's time zone is UTC, as are the records'.
        assert row.n_train == sales.where(F.year("recorded_at") < row.sale_year).count()
        assert row.n_test > 0 and row.rmse > 0
    assert list(backtest.sale_year) == [2017, 2018, 2019]

import numpy as np
from pyspark.sql import functions as F

from compare import duck
from plinth.operators.linear import NormalStats, ols_min_norm
from plinth.plans import timing
from plinth.plans.cleaning import column_roles_job


def test_rare_levels_keep_their_coefficients():
    """A large column beside a level that only a few of many rows have."""
    rng = np.random.default_rng(4)
    n = 20_000
    x = np.column_stack([rng.normal(5e6, 3e6, n), np.arange(n) < 3, np.arange(n) >= 3])
    y = 2 * x[:, 0] + 1000 * x[:, 1] + rng.normal(0, 1, n)
    xc, yc = x - x.mean(0), y - y.mean()
    w, b = ols_min_norm(NormalStats(n, x.mean(0), y.mean(), xc.T @ xc, xc.T @ yc, yc @ yc))
    scale = np.array([1e6, 1, 1])
    direct = np.linalg.lstsq(xc / scale, yc, rcond=1e-9)[0] / scale
    assert np.allclose(w, direct, rtol=1e-4) and abs(w[1] - w[2] - 1000) < 5


def test_late_records_match_sql(spark, small):
    got = {tuple(r) for r in timing.late_record_report_job(spark, small).collect()}
    assert got == set(duck(small).execute(timing.LATE_RECORDS_SQL).fetchall())


def test_sale_days(spark):
    texts = ["2016-02-29 00:00:00", "02/29/2016", "2017-02-29 00:00:00", "2016-2-29", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    days = [str(r[0]) for r in rows.select(timing.sale_day(F.col("t"))).collect()]
    assert days == ["2016-02-29"] * 2 + ["None"] * 4


def test_prices_by_month_count_each_sale_once(spark, small):
    got = timing.sale_price_by_month_job(spark, small).toPandas()
    sales = timing.labelled_sales(spark, small)
    assert got.n_sales.sum() == sales.select("sale_id").distinct().count()
    assert not got.duplicated(["district", "sale_month"]).any()


def test_column_roles_follow_the_schema(spark, small):
    roles = {r.column_name: r.role for r in column_roles_job(spark, small).collect()}
    assert roles["sale_id"] == "key" and roles["sale_price"] == "label"
    assert roles["gross_sqft"] == "numeric" and roles["building_type"] == "categorical"

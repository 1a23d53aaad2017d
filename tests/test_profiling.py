"""Profiles and quality reports against SQL statements of the same results."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from plinth.operators.profile import exact_lower_quantile
from plinth.plans import profiling as P

CASES = [
    (P.missing_report_job, P.MISSING_CELLS_SQL),
    (P.placeholder_census_job, P.PLACEHOLDER_CENSUS_SQL),
    (P.correlation_matrix_job, P.CORRELATION_MATRIX_SQL),
    (P.target_profile_category_job, P.CATEGORY_PRICE_SQL),
    (P.target_profile_bins_job, P.BINNED_PRICE_SQL),
    (P.duplicate_sales_report_job, P.DUPLICATE_SALES_SQL),
    (P.category_cardinality_job, P.CATEGORY_CARDINALITY_SQL),
    (P.price_outlier_counts_job, P.PRICE_OUTLIERS_SQL),
    (P.neighborhood_price_profile_job, P.NEIGHBORHOOD_PRICE_SQL),
    (P.unmatched_neighborhoods_job, P.UNMATCHED_NEIGHBORHOODS_SQL),
    (P.unseen_levels_report_job, P.UNSEEN_LEVELS_SQL),
    (P.compare_datasets_job, P.COMPARED_DATASETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), sql, small)


def test_exact_median_is_lower_median(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [5, 1, 3, 2, 4, 6, None]],
                               "v double")
    assert exact_lower_quantile(df, ["v"], 0.5).first()["value"] == 3.0
    df2 = df.where(F.col("v") != 6)
    assert exact_lower_quantile(df2, ["v"], 0.5).first()["value"] == 3.0


def test_profile_median_matches_sql(spark, small):
    out = {r["column_name"]: r["median"] for r in P.profile_columns_job(spark, small).collect()}
    con = duck(small)
    from plinth.plans.cleaning import CAST_SALES_SQL
    want = con.sql(f"SELECT quantile_disc(gross_sqft, 0.5) FROM ({CAST_SALES_SQL})").fetchall()[0][0]
    assert out["gross_sqft"] == want


def test_approx_quartiles_within_rank_error(spark, small):
    out = {r["column_name"]: r for r in P.approx_profile_job(spark, small).collect()}
    con = duck(small)
    from plinth.plans.cleaning import CAST_SALES_SQL
    vals = sorted(v for (v,) in con.sql(
        f"SELECT year_built FROM ({CAST_SALES_SQL}) WHERE year_built IS NOT NULL").fetchall())
    n = len(vals)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        v = out["year_built"][name]
        lo = sum(1 for x in vals if x < v)
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

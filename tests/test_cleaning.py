"""Cleaning and imputation: SQL statements of the results, and hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from plinth.operators.clean import clip_range, drop_unlabeled, normalize_missing, reindex
from plinth.operators.impute import apply_cascade, column_modes, fit_cascade
from plinth.plans import cleaning as C

CASES = [
    (C.normalize_missing_job, C.NORMALIZED_SALES_SQL),
    (C.cast_numeric_job, C.CAST_SALES_SQL),
    (C.drop_unlabeled_job, C.LABELLED_SALES_SQL),
    (C.filter_price_range_job, C.FILTERED_PRICE_SQL),
    (C.clip_price_range_job, C.CLIPPED_PRICE_SQL),
    (C.impute_constant_job, C.PRICE_ZERO_FILLED_SQL),
    (C.reindex_job, C.REINDEXED_SALES_SQL),
    (C.validate_numeric_text_job, C.FAILING_NUMERIC_TEXT_SQL),
    (C.group_mean_job, C.GROUP_MEAN_AREA_SQL),
    (C.impute_group_mean_job, C.GROUP_FILLED_AREA_SQL),
    (C.impute_mean_job, C.MEAN_FILLED_SQL),
    (C.impute_mode_job, C.MODE_FILLED_SQL),
    (C.impute_cascade_job, C.CASCADE_FILLED_AREA_SQL),
    (C.holdout_split_job, C.HOLDOUT_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), sql, small)


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, odd), sql, odd)


def test_placeholders_whole_cell(spark):
    df = spark.createDataFrame([(" -  ",), ("0",), ("0.0",), (" ",), ("-",), ("NA",), ("na",)], "v string")
    out = [r["v"] for r in normalize_missing(df, exclude=()).collect()]
    assert out == [None, None, "0.0", " ", "-", None, "na"]


def test_integer_zero_becomes_null(spark):
    df = spark.createDataFrame([(0,), (3,), (None,)], "v bigint")
    assert [r["v"] for r in normalize_missing(df, exclude=()).collect()] == [None, 3, None]


def test_drop_unlabeled_keeps_negatives(spark):
    df = spark.createDataFrame([(None,), (0.0,), (-5.0,), (10.0,)], "sale_price double")
    assert sorted(r[0] for r in drop_unlabeled(df).collect()) == [-5.0, 10.0]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (1.0,), (500.0,), (6e9,)], "p double")
    out = [r[0] for r in df.select(clip_range("p", 100, 5e9)).collect()]
    assert out == [None, 100.0, 500.0, 5e9]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(3, "b"), (3, "a"), (1, "a"), (1, "b"), (None, None)], "n bigint, s string")
    assert column_modes(df, ["n", "s"]) == {"n": 1, "s": "a"}


def test_mode_of_all_null_column_fails(spark):
    df = spark.createDataFrame([(None,), (None,)], "n bigint")
    with pytest.raises(ValueError):
        column_modes(df, ["n"])


def test_cascade_uses_group_means_before_the_mode(spark):
    rows = [(1, 1, 100.0), (2, 1, 300.0), (3, 1, None), (4, 1, None), (5, 2, 500.0), (6, 3, None)]
    df = spark.createDataFrame(rows, "sale_id bigint, residential_units bigint, gross_sqft double")
    state = fit_cascade(df, "residential_units", "gross_sqft")
    out = {r["sale_id"]: r["gross_sqft"] for r in apply_cascade(df, "residential_units", "gross_sqft", state).collect()}
    assert out[3] == out[4] == out[6] == 200.0


def test_reindex_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    out = reindex(df, ["k"]).orderBy("row_id").collect()
    assert [r["row_id"] for r in out] == list(range(1000))
    assert [r["k"] for r in out] == list(range(1000))


def test_cast_numeric_fails_loudly(spark):
    from plinth.operators.clean import cast_numeric
    df = spark.createDataFrame([("1,5",)], "gross_sqft string")
    with pytest.raises(Exception, match="gross_sqft"):
        cast_numeric(df, ["gross_sqft"]).collect()


def test_cast_numeric_trims_spaces(spark):
    from plinth.operators.clean import cast_numeric
    df = spark.createDataFrame([(" 1850",), ("0.0",), (None,), ("1e3",)], "gross_sqft string")
    out = [r[0] for r in cast_numeric(df, ["gross_sqft"]).collect()]
    assert out == [1850.0, 0.0, None, 1000.0]

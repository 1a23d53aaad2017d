"""The forest's laws, the files of the scoring jobs, and the rows they set aside."""

import os
import tempfile

import numpy as np
from plinth.plans import reduction
from plinth.plans.cleaning import write_quarantine
from plinth.plans.models import prepare_split
from plinth.sources.csv_files import read_lines
from plinth.sources.tables import LISTINGS, SALES, read_listings, read_sales, table_path


def test_forest_job_replaces_partial_output(spark, small, monkeypatch):
    monkeypatch.setattr(reduction, "FOREST_TREES", 3)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    for part in ("predictions", "predictions_csv", "holdout_report"):
        os.makedirs(os.path.join(out, part))
        with open(os.path.join(out, part, "part-left-over"), "w") as fh:
            fh.write("0,0\n")
    report = reduction.run_forest_job(spark, table_path(small, SALES), table_path(small, LISTINGS), out)
    n = read_listings(spark, small).count()
    assert spark.read.parquet(os.path.join(out, "predictions")).count() == n
    lines = [r["value"] for r in read_lines(spark, os.path.join(out, "predictions_csv")).orderBy(
        "line_index").collect()]
    assert lines[0] == ",0" and [int(v.split(",")[0]) for v in lines[1:]] == list(range(n))
    assert spark.read.json(os.path.join(out, "holdout_report")).first()["rmse"] == report["rmse"] > 0


def test_every_held_out_sale_is_prepared(spark, small):
    from plinth.operators.split import split_rows
    p = prepare_split(read_sales(spark, small))
    held_out = split_rows(read_sales(spark, small), "sale_id")[1]
    assert p.test.count() == held_out.count() > p.labelled_test.count() > 0


def test_quarantine_keeps_raw_rows(spark):
    # Made-up sales with a placeholder, a number and unreadable text.
    rows = [(1, " -  ", "NA"), (2, "12", "1.2.3"), (2, "12", "1.2.3"), (3, "7", "0"), (4, " 5 ", "2,500")]
    df = spark.createDataFrame(rows, "sale_id long, gross_sqft string, sale_price string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "quarantine")
    write_quarantine(df, ["gross_sqft", "sale_price"], path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [rows[1], rows[2], rows[4]]

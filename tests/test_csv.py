"""CSV reading keeps text exactly and reports bad lines; writers round-trip."""

import os
import tempfile

from plinth.sources.csv_files import BOM, read_lines, read_records_csv, write_predictions_csv
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("n", T.LongType())])


def test_reader_keeps_text_and_rejects_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows for the test: a quoted comma, a quoted line break, doubled
    # quotes, outer spaces, a quoted empty field, an unquoted empty field, the
    # placeholder ' -  ', a short line and a non-integer count.
    text = (BOM + "id,name,n\n"
            '1,"a, b",3\n'
            '2,"line\nbreak",4\n'
            '3,"say ""hi""",5\n'
            '4, padded ,6\n'
            '5,"",7\n'
            '6,,8\n'
            '7, -  ,9\n'
            '8,short\n'
            '9,x,notanumber\n')
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows, bad = read_records_csv(spark, folder, SCHEMA)
    got = {r["id"]: (r["name"], r["n"]) for r in rows.collect()}
    assert got[1] == ("a, b", 3)
    assert got[2] == ("line\nbreak", 4)
    assert got[3] == ('say "hi"', 5)
    assert got[4] == (" padded ", 6)
    assert got[5] == ("", 7)
    assert got[6] == (None, 8)
    assert got[7] == (" -  ", 9)
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    # The quoted line break on line 3 moves the later records down by one line.
    assert {(r["line_number"], r["reason"], r["line"]) for r in bad.collect()} == {
        (10, "field_count", "8,short"), (11, "bad_value", "9,x,notanumber")}


def test_predictions_file_round_trips(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    preds = spark.createDataFrame([(i, i * 1.1 + 1e-7) for i in range(50, 0, -1)],
                                  "listing_id long, prediction double").repartition(5)
    write_predictions_csv(preds, folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    data = b"".join(open(os.path.join(folder, f), "rb").read() for f in parts)
    assert data.startswith(BOM.encode("utf-8") + b"sale_price\n")
    text = data.decode("utf-8")[1:].split("\n")
    assert text[0] == "sale_price" and text[-1] == ""
    assert [float(v) for v in text[1:-1]] == [i * 1.1 + 1e-7 for i in range(1, 51)]
    lines = read_lines(spark, folder).orderBy("line_index").collect()
    assert [float(r["value"]) for r in lines[1:]] == [i * 1.1 + 1e-7 for i in range(1, 51)]

"""The curated sales against SQL, small cases, and a rerun over partial output."""

from compare import assert_same_rows

from plinth.plans import curation
from plinth.sources.tables import read_neighborhoods, read_sales
from plinth.spec import NEIGHBORHOODS_SCHEMA, SALES_SCHEMA


def sale(sale_id, **values):
    return tuple({"sale_id": sale_id, **values}.get(f.name) for f in SALES_SCHEMA)


def test_curated_sales_equal_the_statement(spark, small):
    assert_same_rows(curation.curated_sales_job(spark, small), curation.CURATED_SALES_SQL, small)


def test_places_numbers_and_unreadable_rows(spark):
    places = spark.createDataFrame([(7, "Soho", "North", [10, 11], 1.0), (3, "Nolita", "North", [11], 1.0),
                                    (9, "Astor", "East", None, 1.0)], NEIGHBORHOODS_SCHEMA)
    # Made-up records, some of them damaged on purpose.
    raw = spark.createDataFrame([
        sale(1, neighborhood=" SOHO ", zip_code=11, district="east", gross_sqft="2,500"),
        sale(1, neighborhood=" SOHO ", zip_code=11, district="east", gross_sqft="2,500"),
        sale(2, neighborhood="?", zip_code=11, sale_date="01/31/2018", sale_price=" -  "),
        sale(3, district=" EAST", gross_sqft="1,234,567.5"),
        sale(4, district="west"),
        sale(5, gross_sqft="25,00"), sale(6, sale_date="31/31/2018"), sale(6, sale_date="31/31/2018"),
        sale(7, land_sqft="12a"), sale(8, sale_price="1,000,0")], SALES_SCHEMA)
    got = {r.sale_id: r for r in curation.curate_sales(raw, places).collect()}
    assert {k: (r.neighborhood_id, r.district, r.neighborhood, r.gross_sqft) for k, r in got.items()} == {
        1: (7, "North", "Soho", 2500.0), 2: (3, "North", "Nolita", None),
        3: (None, "East", None, 1234567.5), 4: (None, None, None, None)}
    assert str(got[2].sale_date) == "2018-01-31" and got[2].sale_price is None
    bad = curation.unreadable_sales(raw)
    assert bad.schema.names == raw.schema.names
    assert sorted(r.sale_id for r in bad.collect()) == [5, 6, 6, 7, 8]


def test_partial_output_is_never_read(spark, small, tmp_path):
    sales, places = read_sales(spark, small), read_neighborhoods(spark, small)
    (tmp_path / "stopped" / "sales").mkdir(parents=True)
    (tmp_path / "stopped" / "sales" / "part-0.parquet").write_bytes(b"cut off")
    for rows in (sales.limit(5), sales):
        curation.publish_curated_sales(rows, places, str(tmp_path))
    n_sales = curation.read_curated(spark, str(tmp_path)).count()
    bad = curation.read_curated(spark, str(tmp_path), "unreadable").select("sale_id").distinct()
    assert n_sales + bad.count() == sales.select("sale_id").distinct().count()

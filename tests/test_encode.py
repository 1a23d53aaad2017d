"""The encoding gate and the mean encodings against values worked out by hand."""

import pytest

from plinth.operators.encode import choose_encodings, encoding_gate, encoding_table, level_stats


@pytest.fixture(scope="module")
def levels_of(spark):
    # "kind" separates x (nine ones and one 11) but not y; "flat" has one level only.
    rows = [("a", "s", 1, i % 3) for i in range(9)] + [("b", "s", 11, 1), (None, "s", None, None)]
    df = spark.createDataFrame(rows, "kind string, flat string, x int, y int")
    return df, level_stats(df, ["kind", "flat"], ["x", "y"])


def test_gate_compares_sample_deviations(levels_of):
    df, levels = levels_of
    got = {(r.category_column, r.numeric_column): r for r in encoding_gate(
        df, levels, ["kind", "flat"], ["x", "y"]).collect()}
    assert len(got) == 4
    assert got["kind", "x"].std_feature == pytest.approx(3.16227766)
    assert got["kind", "x"].std_level_means == pytest.approx(7.07106781)
    assert got["kind", "x"].n_levels == 2 and got["kind", "x"].passes
    assert got["kind", "y"].std_level_means == 0 and not got["kind", "y"].passes
    assert got["flat", "x"].std_level_means is None and not got["flat", "x"].passes


def test_encoding_holds_level_means_without_a_null_level(levels_of):
    _, levels = levels_of
    got = {tuple(r) for r in encoding_table(levels, [("kind", "x")]).collect()}
    assert got == {("kind", "a", "x", 1.0, 9), ("kind", "b", "x", 11.0, 1)}


def test_skipping_leaves_out_the_column_after_an_encoded_one():
    gate = [{"category_column": c, "numeric_column": x, "passes": (c, x) != ("c", "x")}
            for c in "abc" for x in "xy"]
    assert choose_encodings(gate, "abc", "xy") == [("a", "x"), ("b", "x"), ("c", "y")]
    # a takes x, so b isn't tested against x; c fails x. Then b takes y and c is skipped.
    assert choose_encodings(gate, "abc", "xy", skip_after_match=True) == [("a", "x"), ("b", "y")]

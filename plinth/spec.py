"""Column layout and cleaning rules of the property-sale tables.

Every operator takes its column lists as arguments; the defaults below describe
the registry export this library was built for, so jobs can name them once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Text placeholders that mean "unknown" in the registry export: the dash marker
# (space, dash, two spaces), a bare zero, and the empty tokens a CSV reader
# would treat as missing.
PLACEHOLDER_TOKENS: tuple[str, ...] = (
    " -  ", "0", "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None",
)

# The empty tokens alone, without the dash marker and the bare zero.
EMPTY_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None",
)

SALES_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("sale_id", T.LongType()),
    ("district", T.StringType()),
    ("neighborhood", T.StringType()),
    ("building_class_category", T.StringType()),
    ("tax_class", T.StringType()),
    ("block", T.StringType()),
    ("lot", T.LongType()),
    ("easement", T.StringType()),
    ("building_type", T.StringType()),
    ("address", T.StringType()),
    ("apartment_number", T.StringType()),
    ("zip_code", T.LongType()),
    ("residential_units", T.LongType()),
    ("commercial_units", T.LongType()),
    ("total_units", T.LongType()),
    ("land_sqft", T.StringType()),
    ("gross_sqft", T.StringType()),
    ("year_built", T.LongType()),
    ("sale_date", T.StringType()),
    ("sale_price", T.StringType()),
    ("recorded_at", T.TimestampType()),
)

SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_COLUMNS])

LISTINGS_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in SALES_COLUMNS[1:] if n != "sale_price"]
)

NEIGHBORHOODS_SCHEMA = T.StructType([
    T.StructField("neighborhood_id", T.LongType(), True),
    T.StructField("neighborhood", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("zip_codes", T.ArrayType(T.LongType()), True),
    T.StructField("area_sq_km", T.DoubleType(), True),
])

CATEGORICAL_FEATURES: tuple[str, ...] = (
    "district", "neighborhood", "building_class_category", "tax_class",
    "building_type", "apartment_number",
)
NUMERIC_FEATURES: tuple[str, ...] = (
    "zip_code", "residential_units", "total_units", "gross_sqft", "year_built",
)
# Columns the model never sees: the modelling drop list (commercial units, land
# area, easement, sale date) plus identifiers and the load timestamp.
DROPPED_COLUMNS: tuple[str, ...] = (
    "commercial_units", "land_sqft", "easement", "sale_date",
    "address", "block", "lot", "recorded_at",
)
# Text columns that hold numbers and are cast to double.
NUMERIC_TEXT_COLUMNS: tuple[str, ...] = ("gross_sqft", "sale_price")
# Text columns checked against the decimal-number rule.
VALIDATED_TEXT_COLUMNS: tuple[str, ...] = ("gross_sqft", "land_sqft", "sale_price")
# Columns filled with their most frequent value.
MODE_FILLED: tuple[str, ...] = (
    "total_units", "residential_units", "zip_code", "year_built", "apartment_number",
)


@dataclass(frozen=True)
class SaleSpec:
    """Names and rules of one training run.

    ``key`` identifies a row, ``label`` is the price to learn, and the remaining
    fields list the columns each preparation step touches, in table order.
    """

    key: str = "sale_id"
    label: str = "sale_price"
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    dropped: tuple[str, ...] = DROPPED_COLUMNS
    mode_filled: tuple[str, ...] = MODE_FILLED
    group_fill_value: str = "gross_sqft"
    group_fill_key: str = "residential_units"
    numeric_text: tuple[str, ...] = NUMERIC_TEXT_COLUMNS
    untouched: tuple[str, ...] = field(default=("sale_id", "listing_id", "recorded_at"))

    def for_listings(self) -> "SaleSpec":
        """The same rules keyed by ``listing_id`` and without a label."""
        return SaleSpec(
            key="listing_id", label=self.label, categorical=self.categorical,
            numeric=self.numeric, dropped=self.dropped, mode_filled=self.mode_filled,
            group_fill_value=self.group_fill_value, group_fill_key=self.group_fill_key,
            numeric_text=tuple(c for c in self.numeric_text if c != self.label),
            untouched=self.untouched,
        )


DEFAULT_SPEC = SaleSpec()

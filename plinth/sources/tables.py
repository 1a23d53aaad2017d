"""Parquet tables of the registry export.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes
columns and pushes filters into the scan of whatever a job selects later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SALES = "property_sales"
LISTINGS = "property_listings"
NEIGHBORHOODS = "neighborhoods"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sale records, raw (placeholders kept, repeats kept)."""
    return read_table(spark, folder, SALES)


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled listings to be priced, raw."""
    return read_table(spark, folder, LISTINGS)


def read_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The clean neighbourhood lookup (fixed size)."""
    return read_table(spark, folder, NEIGHBORHOODS)

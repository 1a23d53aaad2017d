"""Reproducible train / held-out assignment by a seeded hash of the key.

The hash is the first eight hex digits of MD5('<seed>:<key>'), read as an integer
in [0, 2^32). Any engine with MD5 gets the same assignment, every copy of a key
falls on the same side, and the default split is a per-row filter with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.clean import reindex

HASH_SPACE = 2 ** 32


def split_hash(key: str | Column, seed: int) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_held_out(key: str | Column, seed: int = 42, fraction: float = 0.2) -> Column:
    """Row-level flag of the threshold split."""
    return split_hash(key, seed) < F.lit(fraction * HASH_SPACE)


def holdout_assignments(df: DataFrame, key: str, seed: int = 42, fraction: float = 0.2,
                        exact: bool = False) -> DataFrame:
    """(key, n_rows, h, held_out) per distinct key.

    With ``exact`` the first ceil(fraction * m) keys ordered by (h, key) are held
    out; the order comes from a distributed numbering, not a global window.
    """
    ids = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("h", split_hash(key, seed))
    if not exact:
        return ids.withColumn("held_out", F.col("h") < F.lit(fraction * HASH_SPACE))
    m = ids.count()
    cut = math.ceil(fraction * m)
    numbered = reindex(ids, ["h", key], keep=["n_rows"], name="_pos")
    return numbered.select(key, "n_rows", "h", (F.col("_pos") < cut).alias("held_out"))


def split_rows(df: DataFrame, key: str, seed: int = 42, fraction: float = 0.2
               ) -> tuple[DataFrame, DataFrame]:
    """(training part, held-out part) of ``df`` by the threshold split."""
    flag = is_held_out(key, seed, fraction)
    return df.where(~flag), df.where(flag)

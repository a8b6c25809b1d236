"""Joins that find their keys in the tables themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on every column name that both tables have; null equals null.

    Shared columns appear once. Tables without a common column are refused.
    """
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("the tables share no column name")
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in shared})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in shared])
    return left.join(renamed, same).drop(*[f"_right_{c}" for c in shared])

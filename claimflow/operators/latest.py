"""Choosing one row per key by an ordering.

Both helpers are a grouped ``max``/``min`` over a struct whose leading fields are the ordering
columns. That is an ordinary aggregate with a map-side partial step, so a key carried by a large
share of the rows is reduced on every executor before the shuffle, never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: list[str], order: list[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("__pick")
    chosen = df.groupBy(*key).agg(agg(packed).alias("__pick"))
    return chosen.select(*key, *[F.col(f"__pick.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` values (later columns break ties)."""
    return _pick(df, key, order, F.max)


def earliest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` values (later columns break ties)."""
    return _pick(df, key, order, F.min)

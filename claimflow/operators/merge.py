"""Merging a batch into a stored table.

``insert_new_rows`` is an insert-only merge: it returns the batch rows whose merge key no stored
row carries, and stored rows are never touched. Keys can be null-safe per column; a batch row
with a null in a key that is not null-safe can never match and is always inserted. Batch rows
are compared only with the stored rows, not with each other.

``upsert_rows`` replaces stored rows whose key occurs in the batch with the batch rows; ``matched_rows`` are those
that it replaces. It passes over the batch twice, so a batch that is costly to compute is written first.

All are semi or anti joins on the key columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _by_key(left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str], how: str) -> DataFrame:
    same = [
        F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) if k in null_safe else F.col(f"__l.{k}") == F.col(f"__r.{k}")
        for k in keys
    ]
    return left.alias("__l").join(right.select(*keys).alias("__r"), reduce(lambda a, b: a & b, same), how)


def insert_new_rows(
    batch: DataFrame, stored: DataFrame, keys: list[str], null_safe: list[str] = ()
) -> DataFrame:
    """Batch rows whose key matches no stored row (``keys`` not in ``null_safe`` match by ``=``)."""
    return _by_key(batch, stored, keys, null_safe, "left_anti")


def matched_rows(batch: DataFrame, stored: DataFrame, keys: list[str], null_safe: list[str] = ()) -> DataFrame:
    """Stored rows whose key occurs in the batch."""
    return _by_key(stored, batch, keys, null_safe, "left_semi")


def upsert_rows(
    batch: DataFrame, stored: DataFrame, keys: list[str], null_safe: list[str] = ()
) -> DataFrame:
    """The table after replacing stored rows whose key occurs in the batch by the batch rows."""
    return _by_key(stored, batch, keys, null_safe, "left_anti").unionByName(batch)

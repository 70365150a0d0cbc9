"""Top values per key that stay balanced when one key holds a large share of the rows.

A window partitioned by the key would sort all rows of a hot key in one task. Instead, rows are
first counted per (key, value) with a map-side partial aggregate; then each key's values are
spread over ``buckets`` salted groups, each group keeps only its own top ``k`` values, and only
those ``k * buckets`` candidates per key meet in the final window. The global top ``k`` distinct
values of a key are always among the candidates, and so is every value greater than one of them,
so the competition ranks computed from the candidates are exact for ranks up to ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked_values(
    df: DataFrame, key: list[str], value: str, k: int, buckets: int = 16
) -> DataFrame:
    """(key, value, rank, rows) for every value whose descending competition rank is at most ``k``.

    ``rank`` is one plus the number of the key's rows with a strictly greater value; ``rows`` is
    how many rows carry the value.
    """
    counted = df.groupBy(*key, value).agg(F.count(F.lit(1)).alias("__rows"))
    salted = counted.withColumn("__salt", F.pmod(F.xxhash64(F.col(value)), F.lit(buckets)))
    in_bucket = Window.partitionBy(*key, "__salt").orderBy(F.col(value).desc())
    candidates = salted.withColumn("__pos", F.row_number().over(in_bucket)).where(F.col("__pos") <= k)
    ordered = Window.partitionBy(*key).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = candidates.withColumn(
        "rank", (F.coalesce(F.sum("__rows").over(ordered), F.lit(0)) + 1).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select(*key, value, "rank", F.col("__rows").alias("rows"))

"""Joining claims to their contracts and stored digests.

A claim line matches a contract line when the claim's ``CONTRACT_SOURCE_SYSTEM`` equals the
contract's ``SOURCE_SYSTEM`` exactly (case and spaces count) and both typed contract ids are equal;
null ids never match. Duplicate contract lines multiply the claim's rows.

Both joins are equi-joins without hints: the contract and digest tables grow with the data, so
Spark chooses broadcast or sort-merge from their measured size. One contract can carry a large share
of all claims, so the contract join spreads the lines of such contracts over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_DDL = "__hot_system string, __hot_id bigint, __parts int"


def hot_contract_keys(claims: DataFrame, tasks: int) -> DataFrame:
    """Contract keys named by more than one ``tasks``-th of the claim lines, with the number of parts
    that brings each part down to that size. Fewer than ``tasks`` keys can qualify.
    """
    keyed = claims.where(F.col("CONTRACT_SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull())
    # The rollup adds a row with a null key that counts all lines; it sorts first.
    counts = (
        keyed.select(F.struct("CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID").alias("key"))
        .rollup("key")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), F.asc_nulls_first("key"))
        .limit(tasks + 1)
        .collect()
    )
    total = counts[0]["lines"] if counts else 0
    hot = [(*row["key"], -(-row["lines"] * tasks // total)) for row in counts[1:] if row["lines"] * tasks > total]
    return claims.sparkSession.createDataFrame(hot, HOT_KEY_DDL)


def match_contracts(
    claims: DataFrame, contracts: DataFrame, how: str = "left", spread_hot_keys: bool = True
) -> DataFrame:
    """Claims joined to matching contract lines; the contract id comes out as ``MATCHED_CONTRACT_ID``.

    ``contracts`` needs ``SOURCE_SYSTEM`` and ``CONTRACT_ID``; any further contract columns are
    carried with a ``CONTRACT_`` prefix unless they already start with it. With ``spread_hot_keys`` the
    claim lines of hot contracts (see :func:`hot_contract_keys`) are dealt over numbered parts, their
    contract lines are repeated for each part, and the part joins the key; claim lines without a key
    are dealt over all tasks. That takes one more pass over the claims' keys.
    """
    extra = [c for c in contracts.columns if c not in ("SOURCE_SYSTEM", "CONTRACT_ID")]
    right = contracts.select(
        F.col("SOURCE_SYSTEM").alias("__k_system"),
        F.col("CONTRACT_ID").alias("MATCHED_CONTRACT_ID"),
        *[F.col(c).alias(c if c.startswith("CONTRACT_") else f"CONTRACT_{c}") for c in extra],
    )
    cond = (F.col("CONTRACT_SOURCE_SYSTEM") == F.col("__k_system")) & (
        F.col("CONTRACT_ID") == F.col("MATCHED_CONTRACT_ID")
    )
    if not spread_hot_keys:
        return claims.join(right, cond, how).drop("__k_system")

    tasks = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_contract_keys(claims, tasks))
    no_key = F.col("CONTRACT_SOURCE_SYSTEM").isNull() | F.col("CONTRACT_ID").isNull()
    parts = F.when(no_key, tasks).otherwise(F.coalesce("__parts", F.lit(1)))
    left = claims.join(
        hot,
        (F.col("CONTRACT_SOURCE_SYSTEM") == F.col("__hot_system")) & (F.col("CONTRACT_ID") == F.col("__hot_id")),
        "left",
    ).select(*claims.columns, F.pmod(F.xxhash64("CLAIM_ID", "line_no"), parts).alias("__part"))
    right = right.join(
        hot,
        (F.col("__k_system") == F.col("__hot_system")) & (F.col("MATCHED_CONTRACT_ID") == F.col("__hot_id")),
        "left",
    ).select(
        *right.columns,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("__parts", F.lit(1)) - F.lit(1).cast("bigint"))).alias("__k_part"),
    )
    return left.join(right, cond & (F.col("__part") == F.col("__k_part")), how).drop("__k_system", "__part", "__k_part")


def attach_digests(df: DataFrame, digests: DataFrame, id_column: str = "CLAIM_ID") -> DataFrame:
    """Add ``NSE_ID``: the stored digest whose ``claim_id`` equals the id exactly, else null."""
    right = digests.select(
        F.col("claim_id").alias("__digest_claim_id"), F.col("digest").alias("NSE_ID")
    )
    return df.join(right, F.col(id_column) == F.col("__digest_claim_id"), "left").drop(
        "__digest_claim_id"
    )

"""Corrections that reach every stored table: wrong digests, and claims that must be forgotten.

Both find the rows to change by one join on a text key and write anew only the loads that hold one. The table that
tells what to change is changed last, so that a run that stops part-way is completed by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.conform import strip_prefix, transaction_direction
from claimflow.functions.md4 import md4_hex
from claimflow.plans.digests import start_digest_table
from claimflow.plans.gold import publish
from claimflow.plans.transactions import start_transaction_table
from claimflow.session import run_dir
from claimflow.sources import tables


def _replace(table: str, ddl: str, column: str, fixes: DataFrame, keys: list[Column]) -> None:
    """Give stored rows whose ``keys`` are those of a row of ``fixes`` (k0, k1; unique) its ``right`` value."""
    stored = tables.read_loads(fixes.sparkSession, table, ddl)
    same = (keys[0] == F.col("k0")) & (keys[1] == F.col("k1"))
    touched = tables.names_of(stored.join(fixes, same, "left_semi"))
    if touched:
        rows = stored.where(F.col(tables.LOAD).isin(touched)).join(fixes, same, "left")
        fixed = rows.withColumn(column, F.coalesce("right", column)).select(stored.columns)
        tables.rewrite_loads(fixed, table, touched)


def correct_digests(digest_table: str, transaction_table: str, spark: SparkSession) -> None:
    """Replace every stored digest that isn't the MD4 digest of its claim id, and its copies in the transactions.

    A transaction has only the digits of its claim id. It takes the right digest if exactly one claim id has both its
    digits and its digest; where several do, it stays as it is. A second run changes nothing.
    """
    path = run_dir(spark, "checked-digests")
    stored = tables.read_table(spark, digest_table, schemas.DIGEST_DDL)
    checked = stored.select("claim_id", "digest", strip_prefix("claim_id").alias("id"), md4_hex("claim_id").alias("right"))
    checked.write.parquet(path)
    checked = spark.read.parquet(path)
    known = checked.groupBy(F.col("digest").alias("k0"), F.col("id").alias("k1")).agg(
        F.count(F.lit(1)).alias("ids"), F.min("right").alias("right")
    )
    only = known.where("ids = 1 AND k0 <> right").select("k0", "k1", "right")
    _replace(transaction_table, schemas.TRANSACTION_DDL, "NSE_ID", only, [F.col("NSE_ID"), F.col("SOURCE_SYSTEM_ID")])
    wrong = checked.where("digest <> right").select(F.col("claim_id").alias("k0"), F.col("digest").alias("k1"), "right").distinct()
    _replace(digest_table, schemas.DIGEST_DDL, "digest", wrong, [F.col("claim_id"), F.col("digest")])


def digest_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct copies of the stored digests and transactions; returns the transactions."""
    folder = run_dir(spark, "digest_correction")
    digest_table, transaction_table = f"{folder}/digest_store", f"{folder}/silver_transactions"
    start_digest_table(spark, tables_dir, digest_table)
    start_transaction_table(spark, tables_dir, transaction_table, by_month=True)
    correct_digests(digest_table, transaction_table, spark)
    return tables.read_table(spark, transaction_table, schemas.TRANSACTION_DDL)


def _trace(digest: str | None, direction: Column | str, digits: Column | str) -> Column:
    """What tells whose transaction a row is: its digest in any case, or without one its direction and digits."""
    direction = F.col(direction) if isinstance(direction, str) else direction
    by_id = F.concat(F.lit("id "), F.coalesce(F.concat(F.lit("="), direction), F.lit("-")), F.lit(" "), digits)
    return by_id if digest is None else F.coalesce(F.concat(F.lit("digest "), F.lower(digest)), by_id)


def _remove(table: str, ddl: str, key: Column, marks: DataFrame) -> None:
    """Remove the stored rows whose ``key`` is a ``mark``."""
    stored = tables.read_loads(marks.sparkSession, table, ddl)
    touched = tables.names_of(stored.join(marks, key == F.col("mark"), "left_semi"))
    if touched:
        kept = stored.where(F.col(tables.LOAD).isin(touched)).join(marks, key == F.col("mark"), "left_anti")
        tables.rewrite_loads(kept, table, touched)


def erase_claims(
    requests: DataFrame, claim_table: str, digest_table: str, transaction_table: str, gold: str, run_date: dt.date
) -> None:
    """Remove all rows of the claims in ``requests`` (CLAIM_ID) from the stored tables, and publish the rest anew.

    A transaction belongs to a claim if it has the claim's digest, as stored or as computed. One without a digest belongs
    to it if it has the direction and digits that the claim id gives. Null ids are ignored; a second run removes nothing.
    """
    spark, folder = requests.sparkSession, run_dir(requests.sparkSession, "erasure")
    ids = requests.where("CLAIM_ID IS NOT NULL").select(F.col("CLAIM_ID").alias("mark")).distinct()
    ids.write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    stored = tables.read_table(spark, digest_table, schemas.DIGEST_DDL).join(ids, F.col("claim_id") == F.col("mark"), "left_semi")
    digests = stored.select("digest").union(ids.select(md4_hex("mark")))
    traces = digests.select(F.concat(F.lit("digest "), F.lower("digest")).alias("mark")).union(
        ids.select(_trace(None, transaction_direction("mark"), strip_prefix("mark")))
    )
    traces.distinct().write.parquet(f"{folder}/traces")
    trace = _trace("NSE_ID", "TRANSACTION_DIRECTION", "SOURCE_SYSTEM_ID")
    _remove(transaction_table, schemas.TRANSACTION_DDL, trace, spark.read.parquet(f"{folder}/traces"))
    publish(tables.read_table(spark, transaction_table, schemas.TRANSACTION_DDL), gold, run_date)
    _remove(claim_table, schemas.RAW_CLAIM_DDL, F.col("CLAIM_ID"), ids)
    _remove(digest_table, schemas.DIGEST_DDL, F.col("claim_id"), ids)

"""Repairs of the stored transaction table, for what the insert-only load never changes.

Each repair looks up at most one value per key, so the table keeps its rows, and a second run changes
nothing. Only open rows, which lack the value, are looked up, and only the loads that hold one that is found are
written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.conform import strip_prefix, transaction_direction
from claimflow.plans import DEFAULT_AS_OF
from claimflow.plans.landing import LATEST_CLAIMS_SQL
from claimflow.plans.transactions import (
    CONFORM_TRANSACTIONS_SQL,
    conform_lines,
    latest_claim_lines,
    start_transaction_table,
)
from claimflow.session import run_dir
from claimflow.sources import landed, tables


def fill(table: str, found: DataFrame, column: str) -> DataFrame:
    """Give stored rows without a value of ``column`` the one in ``found`` (id, direction, value; unique)."""
    spark, path = found.sparkSession, run_dir(found.sparkSession, "found-values")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    same = (F.col("SOURCE_SYSTEM_ID") == F.col("id")) & F.col("TRANSACTION_DIRECTION").eqNullSafe(F.col("direction"))
    stored = tables.read_loads(spark, table, schemas.TRANSACTION_DDL)
    is_open = F.col(column).isNull() & F.col("SOURCE_SYSTEM_ID").isNotNull()
    touched = tables.names_of(stored.where(is_open).join(found, same, "left_semi"))
    if touched:
        rows = stored.where(F.col(tables.LOAD).isin(touched))
        filled = rows.where(is_open).join(found, same, "left").withColumn(column, F.col("value")).select(rows.columns)
        tables.rewrite_loads(rows.where(~is_open).union(filled), table, touched)
    return tables.read_table(spark, table, schemas.TRANSACTION_DDL)


def relink_contracts(table: str, conformed: DataFrame) -> DataFrame:
    """Stored rows without a contract take the only one that ``conformed`` rows of the same claim have.

    They stay as they are if there are several, or if the claim is already stored with that contract.
    """
    found = (
        conformed.where("CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL AND SOURCE_SYSTEM_ID IS NOT NULL")
        .groupBy(F.col("SOURCE_SYSTEM_ID").alias("id"), F.col("TRANSACTION_DIRECTION").alias("direction"))
        .agg(F.min("CONTRACT_SOURCE_SYSTEM_ID").alias("value"), F.max("CONTRACT_SOURCE_SYSTEM_ID").alias("last"))
        .where("value = last")
    )
    stored = tables.read_table(conformed.sparkSession, table, schemas.TRANSACTION_DDL)
    taken = stored.select(F.col("SOURCE_SYSTEM_ID").alias("id"), F.col("CONTRACT_SOURCE_SYSTEM_ID").alias("value"))
    return fill(table, found.join(taken, ["id", "value"], "left_anti"), "CONTRACT_SOURCE_SYSTEM_ID")


def backfill_digests(table: str, digests: DataFrame) -> DataFrame:
    """Stored rows without a digest take the one of the only digested claim id that they can come from."""
    found = (
        digests.groupBy(strip_prefix("claim_id").alias("id"), transaction_direction("claim_id").alias("direction"))
        .agg(F.count(F.lit(1)).alias("ids"), F.min("digest").alias("value"))
        .where("ids = 1")
    )
    return fill(table, found, "NSE_ID")


def silver_contract_relink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link stored transactions to contracts that arrived later, so that the load doesn't add them again."""
    table = f"{run_dir(spark, 'silver_contract_relink')}/silver_transactions"
    start_transaction_table(spark, tables_dir, table, by_month=True)
    claims, contracts = landed.read_typed_claims(spark, tables_dir), landed.read_typed_contracts(spark, tables_dir)
    return relink_contracts(table, conform_lines(claims, contracts, None, DEFAULT_AS_OF))


def silver_nse_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give stored transactions the digests that were stored after them."""
    table = f"{run_dir(spark, 'silver_nse_backfill')}/silver_transactions"
    start_transaction_table(spark, tables_dir, table, by_month=True)
    return backfill_digests(table, landed.digest_store(spark, tables_dir))


def missed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys whose stored value differs from that of the latest landed claims."""
    latest = latest_claim_lines(landed.read_typed_claims(spark, tables_dir))
    conformed = conform_lines(latest, landed.read_typed_contracts(spark, tables_dir), None, DEFAULT_AS_OF)

    def totals(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.where(F.col("SOURCE_SYSTEM_ID").isNotNull())
            .groupBy(*schemas.TRANSACTION_MERGE_KEY)
            .agg(
                F.count(F.lit(1)).alias(f"{name}_rows"),
                F.sum("CONFORMED_VALUE").cast("decimal(26,5)").alias(f"{name}_value"),
            )
        )

    stored = totals(landed.silver_transactions(spark, tables_dir), "stored").alias("s")
    same = (F.col("s.SOURCE_SYSTEM_ID") == F.col("l.SOURCE_SYSTEM_ID")) & F.col(
        "s.CONTRACT_SOURCE_SYSTEM_ID"
    ).eqNullSafe(F.col("l.CONTRACT_SOURCE_SYSTEM_ID"))
    both = stored.join(totals(conformed, "latest").alias("l"), same)
    return both.where(~F.col("stored_value").eqNullSafe(F.col("latest_value"))).select(
        "s.SOURCE_SYSTEM_ID", "s.CONTRACT_SOURCE_SYSTEM_ID", "stored_rows", "stored_value", "latest_rows", "latest_value"
    )


# Expected-result SQL (DuckDB).
SILVER_CONTRACT_RELINK_SQL = f"""
WITH b AS ({CONFORM_TRANSACTIONS_SQL})
SELECT s.* REPLACE (CASE WHEN s.CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL THEN s.CONTRACT_SOURCE_SYSTEM_ID ELSE (
  SELECT CASE WHEN count(DISTINCT b.CONTRACT_SOURCE_SYSTEM_ID) = 1 AND NOT bool_or(EXISTS (
    SELECT 1 FROM silver_transactions t WHERE t.SOURCE_SYSTEM_ID = b.SOURCE_SYSTEM_ID
      AND t.CONTRACT_SOURCE_SYSTEM_ID = b.CONTRACT_SOURCE_SYSTEM_ID)) THEN min(b.CONTRACT_SOURCE_SYSTEM_ID) END
  FROM b WHERE b.SOURCE_SYSTEM_ID = s.SOURCE_SYSTEM_ID AND b.CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL
    AND b.TRANSACTION_DIRECTION IS NOT DISTINCT FROM s.TRANSACTION_DIRECTION) END AS CONTRACT_SOURCE_SYSTEM_ID)
FROM silver_transactions s
"""

SILVER_NSE_BACKFILL_SQL = """
WITH d AS (
  SELECT digest, regexp_replace(claim_id, '^[A-Za-z_]+', '') AS id,
    CASE WHEN contains(claim_id, 'CL') THEN 'COINSURANCE' WHEN contains(claim_id, 'RX') THEN 'REINSURANCE' END AS direction
  FROM digest_store)
SELECT s.* REPLACE (coalesce(s.NSE_ID, (
  SELECT CASE WHEN count(*) = 1 THEN min(d.digest) END FROM d
  WHERE d.id = s.SOURCE_SYSTEM_ID AND d.direction IS NOT DISTINCT FROM s.TRANSACTION_DIRECTION)) AS NSE_ID)
FROM silver_transactions s
"""

MISSED_CORRECTIONS_SQL = f"""
WITH lines AS ({LATEST_CLAIMS_SQL}), k AS ({landed.TYPED_CONTRACTS_SQL}),
l AS (
  SELECT regexp_replace(lines.CLAIM_ID, '^[A-Za-z_]+', '') AS id, k.CONTRACT_ID AS contract, count(*) AS latest_rows,
    CAST(sum(AMOUNT) AS DECIMAL(26,5)) AS latest_value
  FROM lines LEFT JOIN k ON lines.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND lines.CONTRACT_ID = k.CONTRACT_ID
  GROUP BY ALL),
s AS (
  SELECT SOURCE_SYSTEM_ID, CONTRACT_SOURCE_SYSTEM_ID, count(*) AS stored_rows,
    CAST(sum(CONFORMED_VALUE) AS DECIMAL(26,5)) AS stored_value
  FROM silver_transactions GROUP BY ALL)
SELECT s.*, latest_rows, latest_value
FROM s JOIN l ON SOURCE_SYSTEM_ID = id AND CONTRACT_SOURCE_SYSTEM_ID IS NOT DISTINCT FROM contract
WHERE stored_value IS DISTINCT FROM latest_value
"""

"""The scheduled refresh: digest ingest, then transaction load, then publish.

Each step reads the previous step's committed output from storage, so the order is part of the
result (every claim id ingested in step one has its digest in step two) and each step starts
from a short lineage: a lost executor or a restarted driver redoes one step, not the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow import schemas
from claimflow.plans import DEFAULT_AS_OF
from claimflow.plans.digests import ingest_digests, start_digest_table
from claimflow.plans.gold import publish, read_gold
from claimflow.plans.transactions import conform_lines, load_batch, start_transaction_table
from claimflow.session import run_dir
from claimflow.sources import landed, tables


def refresh(
    spark: SparkSession,
    claims: DataFrame,
    contracts: DataFrame,
    digest_table: str,
    transaction_table: str,
    gold_target: str,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Run the three loads against existing tables; returns the published table."""
    ingest_digests(claims, digest_table, as_of)
    digests = tables.read_table(spark, digest_table, schemas.DIGEST_DDL)
    typed_claims = landed.typed_claims(claims)
    typed_contracts = landed.typed_contracts(contracts)
    silver = load_batch(conform_lines(typed_claims, typed_contracts, digests, as_of), transaction_table)
    publish(silver, gold_target, as_of.date(), source_paths=[transaction_table])
    return read_gold(spark, gold_target)


def first_run(spark: SparkSession, claims_path: str, contracts_path: str, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the three loads on headered CSV files, with no table stored yet; all tables are created below ``folder``."""
    claims = landed.read_csv_lines(spark, claims_path, schemas.CLAIM_COLUMNS)
    contracts = landed.read_csv_lines(spark, contracts_path, schemas.CONTRACT_COLUMNS)
    stored = f"{folder}/digest_store", f"{folder}/silver_transactions", f"{folder}/gold_transactions"
    return refresh(spark, claims, contracts, *stored, as_of)


def full_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One refresh starting from copies of the stored digest and transaction tables."""
    folder = run_dir(spark, "full_refresh")
    digest_table = f"{folder}/digest_store"
    transaction_table = f"{folder}/silver_transactions"
    start_digest_table(spark, tables_dir, digest_table)
    start_transaction_table(spark, tables_dir, transaction_table)
    return refresh(
        spark,
        landed.claim_rows(spark, tables_dir),
        landed.contract_rows(spark, tables_dir),
        digest_table,
        transaction_table,
        f"{folder}/gold_transactions",
        as_of,
    )

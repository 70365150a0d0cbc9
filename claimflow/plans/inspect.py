"""Looking at stored tables: total row counts and a quick preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources import landed


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and total row count (repeated rows included)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in named.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def inspect_table_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the stored digest and transaction tables."""
    return row_counts(
        {
            landed.DIGEST_TABLE: landed.digest_store(spark, tables_dir),
            landed.TRANSACTION_TABLE: landed.silver_transactions(spark, tables_dir),
        }
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of a table, values untruncated."""
    return df.limit(n)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Up to twenty rows of the stored transaction table."""
    return preview(landed.silver_transactions(spark, tables_dir), n)


# Expected-result SQL (DuckDB).
INSPECT_TABLE_COUNT_SQL = """
SELECT 'digest_store' AS table_name, count(*) AS row_count FROM digest_store
UNION ALL SELECT 'silver_transactions', count(*) FROM silver_transactions
"""

"""Reports over the stored transaction table.

Sums of ``CONFORMED_VALUE`` (decimal(16,5)) are exact decimal(26,5). Per-contract windows run on
rows already aggregated per (contract, date) or on salted top-value candidates, never on all rows
of a contract, because a single contract can carry a large share of all transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.timeparts import utc_date
from claimflow.operators.ranking import top_ranked_values
from claimflow.sources import landed

SUM_TYPE = "decimal(26,5)"


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.silver_transactions(spark, tables_dir)


def _value_sum(c: str = "CONFORMED_VALUE"):
    return F.sum(c).cast(SUM_TYPE)


def transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valued rows and total value per transaction type and direction."""
    return _silver(spark, tables_dir).groupBy("TRANSACTION_TYPE", "TRANSACTION_DIRECTION").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("CONFORMED_VALUE").alias("value_rows"),
        _value_sum().alias("value_sum"),
    )


def monthly_loss_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total value per calendar month of the business date."""
    silver = _silver(spark, tables_dir)
    return silver.groupBy(F.trunc("BUSINESS_DATE", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), _value_sum().alias("value_sum")
    )


def transaction_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per type and direction (level 0), per type (level 1) and overall (level 2)."""
    silver = _silver(spark, tables_dir)
    rolled = silver.rollup("TRANSACTION_TYPE", "TRANSACTION_DIRECTION").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("row_count"),
        _value_sum().alias("value_sum"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"), "TRANSACTION_TYPE", "TRANSACTION_DIRECTION", "row_count", "value_sum"
    )


def _valued_contract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir).where(
        F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull() & F.col("CONFORMED_VALUE").isNotNull()
    )


def top_contracts_by_value(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` contracts with the largest total value (ties by contract id), ranked 1 to ``k``."""
    per_contract = _valued_contract_rows(spark, tables_dir).groupBy("CONTRACT_SOURCE_SYSTEM_ID").agg(
        _value_sum().alias("value_sum"), F.count(F.lit(1)).alias("row_count")
    )
    # Distributed take-ordered keeps k rows per partition; the final ranking sees only k rows.
    top = per_contract.orderBy(F.col("value_sum").desc(), "CONTRACT_SOURCE_SYSTEM_ID").limit(k)
    order = Window.orderBy(F.col("value_sum").desc(), "CONTRACT_SOURCE_SYSTEM_ID")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "CONTRACT_SOURCE_SYSTEM_ID",
        "value_sum",
        "row_count",
    )


def largest_claims_per_contract(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Every stored row whose value ranks in its contract's top ``k`` (equal values share a rank)."""
    rows = _valued_contract_rows(spark, tables_dir)
    ranked = top_ranked_values(rows, ["CONTRACT_SOURCE_SYSTEM_ID"], "CONFORMED_VALUE", k)
    picked = rows.join(
        ranked.select("CONTRACT_SOURCE_SYSTEM_ID", "CONFORMED_VALUE", "rank"),
        ["CONTRACT_SOURCE_SYSTEM_ID", "CONFORMED_VALUE"],
    )
    return picked.select(
        "CONTRACT_SOURCE_SYSTEM_ID", "rank", "SOURCE_SYSTEM_ID", "CONFORMED_VALUE", "BUSINESS_DATE"
    )


def contract_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract and business date: that day's value and the running total up to it."""
    rows = _valued_contract_rows(spark, tables_dir).where(F.col("BUSINESS_DATE").isNotNull())
    daily = rows.groupBy("CONTRACT_SOURCE_SYSTEM_ID", "BUSINESS_DATE").agg(_value_sum().alias("day_value"))
    running = Window.partitionBy("CONTRACT_SOURCE_SYSTEM_ID").orderBy("BUSINESS_DATE").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_value", F.sum("day_value").over(running).cast(SUM_TYPE))


def days_between_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract and distinct business date: days since the previous date, and rows on it."""
    rows = _silver(spark, tables_dir).where(
        F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull() & F.col("BUSINESS_DATE").isNotNull()
    )
    daily = rows.groupBy("CONTRACT_SOURCE_SYSTEM_ID", "BUSINESS_DATE").agg(
        F.count(F.lit(1)).alias("rows_on_date")
    )
    order = Window.partitionBy("CONTRACT_SOURCE_SYSTEM_ID").orderBy("BUSINESS_DATE")
    gap = F.datediff("BUSINESS_DATE", F.lag("BUSINESS_DATE").over(order)).cast("int")
    return daily.select("CONTRACT_SOURCE_SYSTEM_ID", "BUSINESS_DATE", gap.alias("gap_days"), "rows_on_date")


def reporting_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from loss to the claim's creation (UTC calendar days), per transaction type."""
    silver = _silver(spark, tables_dir).where(
        F.col("CREATION_DATE").isNotNull() & F.col("BUSINESS_DATE").isNotNull()
    )
    lag = F.datediff(utc_date("CREATION_DATE"), F.col("BUSINESS_DATE"))
    return (
        silver.select("TRANSACTION_TYPE", lag.alias("lag_days"))
        .groupBy("TRANSACTION_TYPE")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("lag_days").cast("int").alias("min_lag_days"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.avg("lag_days").cast("double").alias("mean_lag_days"),
            F.count_if(F.col("lag_days") < 0).alias("negative_lag_rows"),
        )
    )


def nse_coverage_by_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored rows carrying a digest, per UTC month of the load time."""
    silver = _silver(spark, tables_dir)
    grouped = silver.groupBy(F.trunc(utc_date("SYSTEM_TIMESTAMP"), "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count("NSE_ID").alias("with_nse")
    )
    return grouped.withColumn("coverage", F.col("with_nse").cast("double") / F.col("row_count"))


def approx_value_quantiles_by_type(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored value per transaction type."""
    silver = _silver(spark, tables_dir).where(F.col("CONFORMED_VALUE").isNotNull())
    grouped = silver.groupBy("TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.percentile_approx("CONFORMED_VALUE", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return grouped.select(
        "TRANSACTION_TYPE",
        "value_rows",
        *[F.col("__q")[i].cast("decimal(16,5)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def silver_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys held by more than one stored row, with the number of distinct full rows."""
    silver = _silver(spark, tables_dir).where(F.col("SOURCE_SYSTEM_ID").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in silver.columns])
    grouped = silver.groupBy("SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows")
    )
    return grouped.where(F.col("row_count") > 1)


# Expected-result SQL (DuckDB) for the reports above.
TRANSACTION_TOTALS_SQL = """
SELECT TRANSACTION_TYPE, TRANSACTION_DIRECTION, count(*) AS row_count, count(CONFORMED_VALUE) AS value_rows,
  CAST(sum(CONFORMED_VALUE) AS DECIMAL(26,5)) AS value_sum
FROM silver_transactions GROUP BY ALL
"""

MONTHLY_LOSS_TOTALS_SQL = """
SELECT CAST(date_trunc('month', BUSINESS_DATE) AS DATE) AS month, count(*) AS row_count,
  CAST(sum(CONFORMED_VALUE) AS DECIMAL(26,5)) AS value_sum
FROM silver_transactions GROUP BY ALL
"""

TRANSACTION_TOTALS_ROLLUP_SQL = """
SELECT CAST(CASE grouping(TRANSACTION_TYPE, TRANSACTION_DIRECTION) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
    AS level,
  TRANSACTION_TYPE, TRANSACTION_DIRECTION, count(*) AS row_count,
  CAST(sum(CONFORMED_VALUE) AS DECIMAL(26,5)) AS value_sum
FROM silver_transactions GROUP BY ROLLUP (TRANSACTION_TYPE, TRANSACTION_DIRECTION)
"""

TOP_CONTRACTS_BY_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value_sum DESC, CONTRACT_SOURCE_SYSTEM_ID) AS INTEGER) AS rank, *
FROM (SELECT CONTRACT_SOURCE_SYSTEM_ID, CAST(sum(CONFORMED_VALUE) AS DECIMAL(26,5)) AS value_sum,
        count(*) AS row_count
      FROM silver_transactions
      WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL AND CONFORMED_VALUE IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 100
"""

LARGEST_CLAIMS_PER_CONTRACT_SQL = """
SELECT CONTRACT_SOURCE_SYSTEM_ID, rank, SOURCE_SYSTEM_ID, CONFORMED_VALUE, BUSINESS_DATE FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM_ID ORDER BY CONFORMED_VALUE DESC) AS INTEGER)
    AS rank
  FROM silver_transactions WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL AND CONFORMED_VALUE IS NOT NULL)
WHERE rank <= 3
"""

CONTRACT_RUNNING_TOTALS_SQL = """
SELECT CONTRACT_SOURCE_SYSTEM_ID, BUSINESS_DATE, day_value,
  CAST(sum(day_value) OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM_ID ORDER BY BUSINESS_DATE) AS DECIMAL(26,5))
    AS running_value
FROM (SELECT CONTRACT_SOURCE_SYSTEM_ID, BUSINESS_DATE, CAST(sum(CONFORMED_VALUE) AS DECIMAL(26,5)) AS day_value
      FROM silver_transactions WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL AND BUSINESS_DATE IS NOT NULL
        AND CONFORMED_VALUE IS NOT NULL GROUP BY ALL)
"""

DAYS_BETWEEN_LOSSES_SQL = """
SELECT CONTRACT_SOURCE_SYSTEM_ID, BUSINESS_DATE,
  CAST(BUSINESS_DATE - lag(BUSINESS_DATE) OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM_ID ORDER BY BUSINESS_DATE)
       AS INTEGER) AS gap_days,
  rows_on_date
FROM (SELECT CONTRACT_SOURCE_SYSTEM_ID, BUSINESS_DATE, count(*) AS rows_on_date FROM silver_transactions
      WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL AND BUSINESS_DATE IS NOT NULL GROUP BY ALL)
"""

REPORTING_LAG_STATS_SQL = """
SELECT TRANSACTION_TYPE, count(*) AS row_count, CAST(min(lag) AS INTEGER) AS min_lag_days,
  CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS mean_lag_days,
  count(*) FILTER (WHERE lag < 0) AS negative_lag_rows
FROM (SELECT TRANSACTION_TYPE, CAST(timezone('UTC', CREATION_DATE) AS DATE) - BUSINESS_DATE AS lag
      FROM silver_transactions WHERE CREATION_DATE IS NOT NULL AND BUSINESS_DATE IS NOT NULL)
GROUP BY ALL
"""

NSE_COVERAGE_BY_LOAD_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', SYSTEM_TIMESTAMP) AS DATE)) AS DATE) AS load_month,
  count(*) AS row_count, count(NSE_ID) AS with_nse, count(NSE_ID) / count(*) AS coverage
FROM silver_transactions GROUP BY ALL
"""

SILVER_KEY_DUPLICATES_SQL = """
SELECT SOURCE_SYSTEM_ID, CONTRACT_SOURCE_SYSTEM_ID, count(*) AS row_count,
  count(DISTINCT (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID, TRANSACTION_TYPE,
                  TRANSACTION_DIRECTION, CONFORMED_VALUE, BUSINESS_DATE, CREATION_DATE, SYSTEM_TIMESTAMP, NSE_ID))
    AS distinct_rows
FROM silver_transactions WHERE SOURCE_SYSTEM_ID IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

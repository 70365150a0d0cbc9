"""Contracts over time: their versions, the version a claim knew, and cover by contract system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.operators.latest import latest_per_key
from claimflow.sources import landed

CONTRACT = ["SOURCE_SYSTEM", "CONTRACT_ID"]
VERSION = ["CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "CREATION_DATE"]


def deliveries(contracts: DataFrame) -> DataFrame:
    """The line that counts of each landing of a contract: that of the greatest file name, then line."""
    lines = contracts.where("SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL")
    lines = lines.select(*CONTRACT, "received_at", "file_name", "line_no", *VERSION)
    return latest_per_key(lines, [*CONTRACT, "received_at"], ["file_name", "line_no"])


def contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every contract with the time span in which it was the current one."""
    in_order = Window.partitionBy(*CONTRACT).orderBy("received_at")
    values = F.struct(*VERSION)
    lines = deliveries(landed.read_typed_contracts(spark, tables_dir))
    lines = lines.withColumn("before", F.lag(values).over(in_order))
    versions = lines.where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    return versions.select(
        *CONTRACT, *VERSION, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to")
    )


def claims_with_contract_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim line with the contract version that was the latest when the line landed.

    Versions are found once per contract and landing time, and joined back on both, so the claims of one
    large contract are spread over their landings.
    """
    claims = landed.read_typed_claims(spark, tables_dir).select(
        "file_name", "line_no", "CLAIM_ID", "CONTRACT_ID", F.col("CONTRACT_SOURCE_SYSTEM").alias("SOURCE_SYSTEM"), "received_at"
    )
    current = Window.partitionBy(*CONTRACT).orderBy("received_at")
    known = deliveries(landed.read_typed_contracts(spark, tables_dir)).withColumn("until", F.lead("received_at").over(current))
    known = known.select(
        *CONTRACT, "CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", F.col("received_at").alias("contract_received_at"), "until"
    )
    moments = claims.select(*CONTRACT, "received_at").distinct().join(known, CONTRACT)
    moments = moments.where("contract_received_at <= received_at AND (until IS NULL OR received_at < until)")
    return claims.join(moments.drop("until"), [*CONTRACT, "received_at"], "left").select(
        "file_name", "line_no", "CLAIM_ID", "CONTRACT_ID",
        "CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "contract_received_at",
    )


def normalized(system: str) -> Column:
    return F.upper(F.trim(system))


def contract_cover_check_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines checked against cover, and outside it, by exact and by normalised system names.

    Claims are counted per contract and loss date before the join, so a large contract has few rows.
    """
    claims = (
        landed.read_typed_claims(spark, tables_dir)
        .where(F.col("CONTRACT_SOURCE_SYSTEM").isNotNull())
        .groupBy("CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID", "DATE_OF_LOSS")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("contract_system", normalized("CONTRACT_SOURCE_SYSTEM"))
    )
    covers = landed.read_typed_contracts(spark, tables_dir).where(
        "INSURED_PERIOD_FROM IS NOT NULL AND INSURED_PERIOD_TO IS NOT NULL"
    )
    covers = covers.select(
        normalized("SOURCE_SYSTEM").alias("contract_system"), *CONTRACT, "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO"
    ).distinct()
    pairs = claims.join(covers, ["contract_system", "CONTRACT_ID"], "left")
    checked = F.col("SOURCE_SYSTEM").isNotNull() & F.col("DATE_OF_LOSS").isNotNull()
    outside = checked & ~F.col("DATE_OF_LOSS").between(F.col("INSURED_PERIOD_FROM"), F.col("INSURED_PERIOD_TO"))
    exact = F.col("CONTRACT_SOURCE_SYSTEM") == F.col("SOURCE_SYSTEM")
    counts = {
        "exact_checked": checked & exact,
        "exact_outside": outside & exact,
        "normalised_checked": checked,
        "normalised_outside": outside,
    }
    groups = pairs.groupBy("contract_system", "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID", "DATE_OF_LOSS", "lines").agg(
        *[F.max(found).alias(name) for name, found in counts.items()]
    )
    return groups.groupBy("contract_system").agg(
        *[F.sum(F.when(F.col(name), F.col("lines")).otherwise(0)).alias(name) for name in counts]
    )


# Expected-result SQL (DuckDB).
CONTRACT_HISTORY_SQL = f"""
WITH k AS ({landed.TYPED_CONTRACTS_SQL}),
one AS (
  SELECT DISTINCT ON (SOURCE_SYSTEM, CONTRACT_ID, received_at) *,
    (CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE)::VARCHAR AS version
  FROM k WHERE SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL
  ORDER BY SOURCE_SYSTEM, CONTRACT_ID, received_at, file_name DESC, line_no DESC),
new AS (
  SELECT * FROM one
  QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY received_at))
SELECT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE,
  received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY received_at) AS valid_to
FROM new
"""

CLAIMS_WITH_CONTRACT_VERSION_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS line FROM ({landed.TYPED_CLAIMS_SQL})), k AS ({landed.TYPED_CONTRACTS_SQL})
SELECT DISTINCT ON (c.line) c.file_name, c.line_no, c.CLAIM_ID, c.CONTRACT_ID, k.CONTRACT_TYPE,
  k.INSURED_PERIOD_FROM, k.INSURED_PERIOD_TO, k.received_at AS contract_received_at
FROM c LEFT JOIN k ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID
  AND k.received_at <= c.received_at
ORDER BY c.line, k.received_at DESC, k.file_name DESC, k.line_no DESC
"""

CONTRACT_COVER_CHECK_BY_SYSTEM_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS line FROM ({landed.TYPED_CLAIMS_SQL})), k AS ({landed.TYPED_CONTRACTS_SQL}),
pairs AS (
  SELECT upper(trim(c.CONTRACT_SOURCE_SYSTEM)) AS contract_system, c.line,
    k.CONTRACT_ID IS NOT NULL AS checked, c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AS exact,
    c.DATE_OF_LOSS < k.INSURED_PERIOD_FROM OR c.DATE_OF_LOSS > k.INSURED_PERIOD_TO AS outside
  FROM c LEFT JOIN k ON upper(trim(c.CONTRACT_SOURCE_SYSTEM)) = upper(trim(k.SOURCE_SYSTEM))
    AND c.CONTRACT_ID = k.CONTRACT_ID AND c.DATE_OF_LOSS IS NOT NULL
    AND k.INSURED_PERIOD_FROM IS NOT NULL AND k.INSURED_PERIOD_TO IS NOT NULL
  WHERE c.CONTRACT_SOURCE_SYSTEM IS NOT NULL)
SELECT contract_system,
  count(DISTINCT line) FILTER (WHERE checked AND exact) AS exact_checked,
  count(DISTINCT line) FILTER (WHERE checked AND exact AND outside) AS exact_outside,
  count(DISTINCT line) FILTER (WHERE checked) AS normalised_checked,
  count(DISTINCT line) FILTER (WHERE checked AND outside) AS normalised_outside
FROM pairs GROUP BY contract_system
"""

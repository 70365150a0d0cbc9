"""Reports that reserves and premiums are set from: how losses grow, and how often they arise.

Both reduce claims to one row per quarter or month before anything is repeated over time, so the repeated rows
number quarters and months, not claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.timeparts import utc_date
from claimflow.operators.latest import latest_per_key
from claimflow.plans.contracts import CONTRACT, CONTRACT_HISTORY_SQL, contract_history
from claimflow.plans.landing import LATEST_CLAIMS_SQL, latest_claims
from claimflow.sources import landed


def quarter_number(day: str) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def loss_triangle(claims: DataFrame) -> DataFrame:
    """Claims and incurred value of each loss quarter, as known at the end of each later valuation quarter.

    A claim's last line of a quarter holds until a quarter brings the next one. So it adds its value to its loss
    quarter in the first of these quarters and takes it back in the second. These changes are summed per quarter, and each
    sum then counts in all valuation quarters from its own on.
    """
    landed_in = F.trunc(utc_date("received_at"), "quarter")
    lines = claims.select("CLAIM_ID", "DATE_OF_LOSS", "AMOUNT", "received_at", "file_name", "line_no", landed_in.alias("quarter"))
    states = latest_per_key(lines.where("CLAIM_ID IS NOT NULL"), ["CLAIM_ID", "quarter"], ["received_at", "file_name", "line_no"])
    until = F.lead("quarter").over(Window.partitionBy("CLAIM_ID").orderBy("quarter"))
    states = states.withColumn("until", until).where("DATE_OF_LOSS IS NOT NULL")
    steps = [F.struct(F.col(since).alias("since"), F.lit(sign).alias("sign")) for since, sign in (("quarter", 1), ("until", -1))]
    change = F.explode(F.array(*steps))
    changes = states.select(F.trunc("DATE_OF_LOSS", "quarter").alias("loss_quarter"), "AMOUNT", change.alias("change"))
    changes = (
        changes.where("change.since IS NOT NULL")
        .groupBy("loss_quarter", F.col("change.since").alias("since"))
        .agg(
            F.sum("change.sign").alias("claims"),
            F.sum(F.when(F.col("AMOUNT").isNotNull(), F.col("change.sign"))).alias("valued"),
            F.sum(F.when(F.col("change.sign") == 1, F.col("AMOUNT")).otherwise(-F.col("AMOUNT"))).alias("incurred"),
        )
    )
    last = lines.select(F.max("quarter")).scalar()
    later = F.explode(F.sequence("since", last, F.expr("INTERVAL 3 MONTHS"))).alias("valuation_quarter")
    known = changes.select("loss_quarter", later, "claims", "valued", "incurred").groupBy("loss_quarter", "valuation_quarter")
    known = known.agg(*[F.sum(c).alias(c) for c in ("claims", "valued", "incurred")]).where("claims > 0")
    return known.select(
        "loss_quarter",
        "valuation_quarter",
        (quarter_number("valuation_quarter") - quarter_number("loss_quarter")).alias("development_quarters"),
        "claims",
        F.when(F.col("valued") > 0, F.col("incurred")).cast("decimal(26,5)").alias("incurred"),
    )


def loss_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loss triangle of all landed claims."""
    return loss_triangle(landed.read_typed_claims(spark, tables_dir))


def frequency(claims: DataFrame, covers: DataFrame) -> DataFrame:
    """Claims per month against the cover in force, for claims inside their contract's period.

    ``covers`` has one row per contract, with both dates of its period. Contracts without claims count too.
    Contracts of the same period are counted together before their months are listed.
    """
    covers = covers.where("INSURED_PERIOD_TO >= INSURED_PERIOD_FROM").select(*CONTRACT, "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO")
    losses = (
        claims.groupBy(F.col("CONTRACT_SOURCE_SYSTEM").alias("SOURCE_SYSTEM"), "CONTRACT_ID", "DATE_OF_LOSS")
        .agg(F.count(F.lit(1)).alias("claims"))
        .join(covers, CONTRACT)
        .where("DATE_OF_LOSS BETWEEN INSURED_PERIOD_FROM AND INSURED_PERIOD_TO")
        .groupBy(F.trunc("DATE_OF_LOSS", "month").alias("month"))
        .agg(F.sum("claims").alias("claims"))
    )
    first, last = losses.select(F.min("month")).scalar(), losses.select(F.max("month")).scalar()
    month = F.expr("INTERVAL 1 MONTH")
    months = losses.sparkSession.range(1).select(F.explode(F.sequence(first, last, month)).alias("month"))
    start = F.greatest(F.trunc("INSURED_PERIOD_FROM", "month"), first)
    end = F.least(F.trunc("INSURED_PERIOD_TO", "month"), last)
    periods = covers.groupBy("INSURED_PERIOD_FROM", "INSURED_PERIOD_TO").agg(F.count(F.lit(1)).alias("contracts"))
    covered = periods.select("*", F.explode(F.when(start <= end, F.sequence(start, end, month))).alias("month"))
    days = F.date_diff(F.least("INSURED_PERIOD_TO", F.last_day("month")), F.greatest("INSURED_PERIOD_FROM", "month")) + 1
    insured = covered.groupBy("month").agg(
        F.sum("contracts").alias("insured_contracts"), F.sum(F.col("contracts") * days).alias("insured_days")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("insured_contracts", "insured_days", "claims")]
    report = months.join(insured, "month", "left").join(losses, "month", "left").select("month", *counts)
    per_year = F.try_divide(F.col("claims") * F.lit(365.0), F.col("insured_days"))
    return report.withColumn("claims_per_contract_year", per_year)


def claim_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per contract year, month by month, by the latest state of every claim and contract."""
    return frequency(latest_claims(spark, tables_dir), contract_history(spark, tables_dir).where("valid_to IS NULL"))


# Expected-result SQL (DuckDB): every quarter's states are looked up anew, and every day of cover is counted.
LOSS_DEVELOPMENT_SQL = f"""
WITH c AS (SELECT * FROM ({landed.TYPED_CLAIMS_SQL})),
q AS (
  SELECT CAST(unnest(generate_series(
    date_trunc('quarter', timezone('UTC', min(received_at))), date_trunc('quarter', timezone('UTC', max(received_at))),
    INTERVAL 3 MONTHS)) AS DATE) AS valuation_quarter FROM c),
states AS (
  SELECT DISTINCT ON (valuation_quarter, CLAIM_ID) valuation_quarter, DATE_OF_LOSS, AMOUNT
  FROM c JOIN q ON timezone('UTC', received_at) < valuation_quarter + INTERVAL 3 MONTHS
  WHERE CLAIM_ID IS NOT NULL
  ORDER BY valuation_quarter, CLAIM_ID, received_at DESC, file_name DESC, line_no DESC)
SELECT CAST(date_trunc('quarter', DATE_OF_LOSS) AS DATE) AS loss_quarter, valuation_quarter,
  date_diff('quarter', DATE_OF_LOSS, valuation_quarter) AS development_quarters,
  count(*) AS claims, CAST(sum(AMOUNT) AS DECIMAL(26,5)) AS incurred
FROM states WHERE DATE_OF_LOSS IS NOT NULL GROUP BY ALL
"""

CLAIM_FREQUENCY_SQL = f"""
WITH k AS (
  SELECT * FROM ({CONTRACT_HISTORY_SQL}) WHERE valid_to IS NULL AND INSURED_PERIOD_TO >= INSURED_PERIOD_FROM),
l AS (
  SELECT c.DATE_OF_LOSS FROM ({LATEST_CLAIMS_SQL}) c JOIN k
    ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID
  WHERE c.DATE_OF_LOSS BETWEEN k.INSURED_PERIOD_FROM AND k.INSURED_PERIOD_TO),
m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(DATE_OF_LOSS)), date_trunc('month', max(DATE_OF_LOSS)),
    INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
insured AS (
  SELECT month, count(k.CONTRACT_ID) AS insured_contracts,
    coalesce(sum(least(INSURED_PERIOD_TO, last_day(month)) - greatest(INSURED_PERIOD_FROM, month) + 1), 0) AS insured_days
  FROM m LEFT JOIN k ON INSURED_PERIOD_FROM <= last_day(month) AND INSURED_PERIOD_TO >= month GROUP BY month)
SELECT month, insured_contracts, CAST(insured_days AS BIGINT) AS insured_days, claims,
  CASE WHEN insured_days > 0 THEN claims * 365.0::DOUBLE / insured_days END AS claims_per_contract_year
FROM (SELECT *, (SELECT count(*) FROM l WHERE date_trunc('month', DATE_OF_LOSS) = month) AS claims FROM insured)
"""

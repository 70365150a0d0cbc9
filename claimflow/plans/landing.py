"""Reports over the landed claim and contract lines.

Every report is one or two aggregates over the landed tables. Counts per key are computed with a
map-side partial aggregate, so a key carried by a large share of the lines (such as one hot
contract) is reduced on every executor before the shuffle. Joins compare aggregated keys, not
lines, wherever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.conform import id_prefix, transaction_direction
from claimflow.functions.timeparts import utc_date
from claimflow.operators.matching import match_contracts
from claimflow.plans import DEFAULT_AS_OF
from claimflow.plans.quality import checked_lines
from claimflow.plans.transactions import conform_lines, latest_claim_lines
from claimflow.sources import landed

HOUR_MICROS = 3_600_000_000
LATE_AFTER_HOURS = 48


def _claim_content():
    return F.struct(*[F.col(c) for c in schemas.CLAIM_COLUMNS])


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed claims file: lines, repeated landings, distinct claims and failing lines."""
    checked = checked_lines(
        landed.claim_rows(spark, tables_dir), landed.typed_claims, schemas.CLAIM_REQUIRED
    )
    summary = checked.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("line_no").alias("distinct_line_count"),
        F.count_distinct("CLAIM_ID").alias("distinct_claim_ids"),
        F.count_distinct(F.when(F.col("quarantined"), F.col("line_no"))).alias("failing_lines"),
    )
    return summary.select(
        "file_name",
        "received_at",
        "line_count",
        "distinct_line_count",
        (F.col("line_count") > F.col("distinct_line_count")).alias("landed_twice"),
        "distinct_claim_ids",
        "failing_lines",
    )


def source_system_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written spelling of the source system columns, with its tidied form and line count."""
    claims = landed.claim_rows(spark, tables_dir)
    contracts = landed.contract_rows(spark, tables_dir)
    values = (
        claims.select(F.lit("claim_rows.SOURCE_SYSTEM").alias("column_name"), F.col("SOURCE_SYSTEM").alias("raw_value"))
        .unionByName(
            claims.select(
                F.lit("claim_rows.CONTRACT_SOURCE_SYSTEM").alias("column_name"),
                F.col("CONTRACT_SOURCE_SYSTEM").alias("raw_value"),
            )
        )
        .unionByName(
            contracts.select(
                F.lit("contract_rows.SOURCE_SYSTEM").alias("column_name"),
                F.col("SOURCE_SYSTEM").alias("raw_value"),
            )
        )
    )
    counted = values.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("line_count"))
    return counted.select(
        "column_name", "raw_value", F.upper(F.trim("raw_value")).alias("normalized"), "line_count"
    )


def unmatched_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines that match no contract line, with the first reason that applies."""
    claims = landed.read_typed_claims(spark, tables_dir)
    contracts = landed.read_typed_contracts(spark, tables_dir)
    keys = contracts.select("SOURCE_SYSTEM", "CONTRACT_ID").where(
        F.col("SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull()
    )
    unmatched = match_contracts(claims, keys.distinct(), how="left_anti")
    known_ids = keys.select(F.col("CONTRACT_ID").alias("__known_id")).distinct()
    flagged = unmatched.join(known_ids, F.col("CONTRACT_ID") == F.col("__known_id"), "left")
    reason = (
        F.when(F.col("CONTRACT_ID").isNull(), "no_contract_id")
        .when(F.col("CONTRACT_SOURCE_SYSTEM").isNull(), "no_contract_system")
        .when(F.col("__known_id").isNotNull(), "other_system")
        .otherwise("unknown_contract")
    )
    return flagged.select(
        "file_name", "line_no", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID", reason.alias("reason")
    )


def _claim_lines_per_contract(claims: DataFrame) -> DataFrame:
    return (
        claims.where(F.col("CONTRACT_SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull())
        .groupBy("CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID")
        .agg(F.count(F.lit(1)).alias("claim_lines"))
    )


def contract_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract keys on several contract lines that claims match, and the extra rows they cause."""
    claims = landed.read_typed_claims(spark, tables_dir)
    contracts = landed.read_typed_contracts(spark, tables_dir)
    repeated = (
        contracts.where(F.col("SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull())
        .groupBy("SOURCE_SYSTEM", "CONTRACT_ID")
        .agg(F.count(F.lit(1)).alias("contract_lines"))
        .where(F.col("contract_lines") > 1)
    )
    per_key = _claim_lines_per_contract(claims)
    joined = repeated.join(
        per_key,
        (repeated["SOURCE_SYSTEM"] == per_key["CONTRACT_SOURCE_SYSTEM"])
        & (repeated["CONTRACT_ID"] == per_key["CONTRACT_ID"]),
    )
    return joined.select(
        repeated["SOURCE_SYSTEM"],
        repeated["CONTRACT_ID"],
        "contract_lines",
        "claim_lines",
        (F.col("claim_lines") * (F.col("contract_lines") - 1)).alias("extra_rows"),
    )


def duplicate_contract_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts delivered on more than one line, with the number of distinct versions."""
    raw = landed.contract_rows(spark, tables_dir)
    typed = landed.typed_contracts(
        raw,
        carry=[
            F.struct(
                F.col("CONTRACT_TYPE"),
                F.col("INSURED_PERIOD_FROM"),
                F.col("INSURED_PERIOD_TO"),
                F.col("CREATION_DATE"),
            ).alias("__version")
        ],
    )
    grouped = (
        typed.where(F.col("SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull())
        .groupBy("SOURCE_SYSTEM", "CONTRACT_ID")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("__version").alias("version_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return grouped.where(F.col("line_count") > 1)


def duplicate_claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim contents (the eight written fields) landed on more than one line."""
    claims = landed.claim_rows(spark, tables_dir)
    grouped = claims.groupBy(*schemas.CLAIM_COLUMNS).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("file_name").alias("file_count")
    )
    return grouped.where(F.col("line_count") > 1)


def claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids delivered with more than one distinct content."""
    claims = landed.claim_rows(spark, tables_dir).where(F.col("CLAIM_ID").isNotNull())
    grouped = claims.groupBy("CLAIM_ID").agg(
        F.count_distinct(_claim_content()).alias("version_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.where(F.col("version_count") > 1)


def latest_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently landed line of every claim id, typed: the current state of each claim."""
    return latest_claim_lines(landed.read_typed_claims(spark, tables_dir))


def merge_key_collisions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transaction merge keys produced by several distinct claim ids (later ones would be dropped)."""
    claims = landed.read_typed_claims(spark, tables_dir)
    contracts = landed.read_typed_contracts(spark, tables_dir)
    rows = conform_lines(claims, contracts, None, as_of, keep=["CLAIM_ID"])
    grouped = (
        rows.where(F.col("SOURCE_SYSTEM_ID").isNotNull())
        .groupBy("SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID")
        .agg(
            F.count_distinct("claim_CLAIM_ID").alias("__ids"),
            F.array_sort(F.collect_set("claim_CLAIM_ID")).alias("claim_ids"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )
    return grouped.where(F.col("__ids") > 1).drop("__ids")


def late_contract_reinserts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims stored without a contract whose contract has since arrived (a second insert)."""
    claims = landed.read_typed_claims(spark, tables_dir)
    contracts = landed.read_typed_contracts(spark, tables_dir)
    stored = landed.silver_transactions(spark, tables_dir).where(F.col("SOURCE_SYSTEM_ID").isNotNull())
    batch = (
        conform_lines(claims, contracts, None, as_of)
        .where(F.col("SOURCE_SYSTEM_ID").isNotNull() & F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull())
        .groupBy("SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID")
        .agg(F.count(F.lit(1)).alias("batch_rows"))
    )
    stored_pairs = stored.where(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull()).select(
        "SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID"
    )
    new_pairs = batch.join(stored_pairs, ["SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID"], "left_anti")
    stored_null = (
        stored.where(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNull())
        .groupBy("SOURCE_SYSTEM_ID")
        .agg(F.count(F.lit(1)).alias("stored_null_rows"))
    )
    return new_pairs.join(stored_null, "SOURCE_SYSTEM_ID").select(
        "SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID", "stored_null_rows", "batch_rows"
    )


def claims_outside_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched claim lines whose loss date falls outside the contract's insured period."""
    claims = landed.read_typed_claims(spark, tables_dir).where(F.col("DATE_OF_LOSS").isNotNull())
    contracts = landed.read_typed_contracts(spark, tables_dir).where(
        F.col("INSURED_PERIOD_FROM").isNotNull() & F.col("INSURED_PERIOD_TO").isNotNull()
    )
    matched = match_contracts(
        claims, contracts.select("SOURCE_SYSTEM", "CONTRACT_ID", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO"),
        how="inner",
    )
    start, end = F.col("CONTRACT_INSURED_PERIOD_FROM"), F.col("CONTRACT_INSURED_PERIOD_TO")
    # Both ends are inside the cover; a period that ends before it starts covers nothing.
    outside = (F.col("DATE_OF_LOSS") < start) | (F.col("DATE_OF_LOSS") > end) | (end < start)
    return matched.where(outside).select(
        "file_name", "line_no", "CLAIM_ID", F.col("MATCHED_CONTRACT_ID").alias("CONTRACT_ID"),
        "DATE_OF_LOSS", start.alias("INSURED_PERIOD_FROM"), end.alias("INSURED_PERIOD_TO"),
    )


def claim_prefix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim id prefixes against the direction they produce."""
    claims = landed.claim_rows(spark, tables_dir).where(F.col("CLAIM_ID").isNotNull())
    return (
        claims.select(
            id_prefix("CLAIM_ID").alias("prefix"),
            transaction_direction("CLAIM_ID").alias("direction"),
            "CLAIM_ID",
        )
        .groupBy("prefix", "direction")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("CLAIM_ID").alias("distinct_ids"))
    )


def contract_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract lines and distinct contracts per tidied contract type."""
    contracts = landed.contract_rows(spark, tables_dir)
    tidy = F.lower(F.trim("CONTRACT_TYPE"))
    return (
        contracts.select(
            F.when(tidy != "", tidy).alias("contract_type"),
            F.struct("SOURCE_SYSTEM", "CONTRACT_ID").alias("__contract"),
        )
        .groupBy("contract_type")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("__contract").alias("distinct_contracts"))
    )


def daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files, lines and distinct claim ids per UTC landing day."""
    claims = landed.claim_rows(spark, tables_dir)
    return (
        claims.withColumn("landing_date", utc_date("received_at"))
        .groupBy("landing_date")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("CLAIM_ID").alias("distinct_claim_ids"),
        )
    )


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: lines created more than 48 hours before they landed."""
    claims = landed.read_typed_claims(spark, tables_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("CREATION_DATE")
    grouped = (
        claims.select(utc_date("received_at").alias("landing_date"), "CREATION_DATE", delay.alias("__delay"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count("CREATION_DATE").alias("dated_lines"),
            F.count_if(F.col("__delay") > LATE_AFTER_HOURS * HOUR_MICROS).alias("late_lines"),
            F.max("__delay").alias("__max_delay"),
        )
    )
    # Whole hours rounded down (towards negative infinity for lines created after landing).
    hours = F.floor(F.col("__max_delay") / F.lit(HOUR_MICROS)).cast("bigint")
    return grouped.select("landing_date", "line_count", "dated_lines", "late_lines", hours.alias("max_delay_hours"))


def claim_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240315) -> DataFrame:
    """A reproducible Bernoulli sample of claim lines (each line kept with probability ``fraction``).

    A line's place in its Parquet file decides, so the sample doesn't depend on how files are split, and
    repeated lines are drawn independently.
    """
    claims = spark.read.parquet(landed.table_path(tables_dir, landed.CLAIM_TABLE))
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return claims.where(F.pmod(draw, F.lit(1 << 30)) < int(fraction * (1 << 30))).select(
        "file_name", "line_no", "CLAIM_ID", "CONTRACT_ID", "AMOUNT", "received_at"
    )


def approx_distinct_claims_by_system(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct claim ids per written contract system."""
    claims = landed.claim_rows(spark, tables_dir)
    return claims.groupBy("CONTRACT_SOURCE_SYSTEM").agg(
        F.approx_count_distinct("CLAIM_ID", rsd).alias("approx_distinct_ids")
    )


def approx_top_contracts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The contracts named by the most claim lines (the hot keys of the claim flow).

    Counts are exact: a per-key count with a map-side partial aggregate costs one small shuffle of
    (key, count) pairs however skewed the keys are, and the top ``k`` is taken with Spark's
    distributed take-ordered, so no sketch error is added.
    """
    claims = landed.read_typed_claims(spark, tables_dir)
    counts = _claim_lines_per_contract(claims).withColumnRenamed("claim_lines", "approx_lines")
    return counts.orderBy(F.col("approx_lines").desc(), "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID").limit(k).select(
        "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID", "approx_lines"
    )


# Expected-result SQL (DuckDB) for the reports above.
_C = f"c AS ({landed.TYPED_CLAIMS_SQL})"
_K = f"k AS ({landed.TYPED_CONTRACTS_SQL})"

SOURCE_SYSTEM_VARIANTS_SQL = """
SELECT column_name, raw_value, upper(trim(raw_value)) AS normalized, count(*) AS line_count FROM (
  SELECT 'claim_rows.SOURCE_SYSTEM' AS column_name, SOURCE_SYSTEM AS raw_value FROM claim_rows
  UNION ALL SELECT 'claim_rows.CONTRACT_SOURCE_SYSTEM', CONTRACT_SOURCE_SYSTEM FROM claim_rows
  UNION ALL SELECT 'contract_rows.SOURCE_SYSTEM', SOURCE_SYSTEM FROM contract_rows)
GROUP BY ALL
"""

UNMATCHED_CLAIMS_SQL = f"""
WITH {_C}, {_K}
SELECT file_name, line_no, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID,
  CASE WHEN CONTRACT_ID IS NULL THEN 'no_contract_id'
       WHEN CONTRACT_SOURCE_SYSTEM IS NULL THEN 'no_contract_system'
       WHEN EXISTS (SELECT 1 FROM k WHERE k.CONTRACT_ID = c.CONTRACT_ID AND k.SOURCE_SYSTEM <> c.CONTRACT_SOURCE_SYSTEM)
         THEN 'other_system'
       ELSE 'unknown_contract' END AS reason
FROM c
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.SOURCE_SYSTEM = c.CONTRACT_SOURCE_SYSTEM AND k.CONTRACT_ID = c.CONTRACT_ID)
"""

CONTRACT_FANOUT_SQL = f"""
WITH {_C}, {_K},
kk AS (SELECT SOURCE_SYSTEM, CONTRACT_ID, count(*) AS contract_lines FROM k
       WHERE SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
cc AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, count(*) AS claim_lines FROM c GROUP BY ALL)
SELECT kk.SOURCE_SYSTEM, kk.CONTRACT_ID, contract_lines, claim_lines,
  claim_lines * (contract_lines - 1) AS extra_rows
FROM kk JOIN cc ON kk.SOURCE_SYSTEM = cc.CONTRACT_SOURCE_SYSTEM AND kk.CONTRACT_ID = cc.CONTRACT_ID
"""

DUPLICATE_CONTRACT_KEYS_SQL = r"""
WITH k AS (SELECT *, CASE WHEN regexp_matches(CONTRACT_ID, '^ *[+-]?[0-9]+ *$')
                          THEN try_cast(trim(CONTRACT_ID) AS BIGINT) END AS typed_id FROM contract_rows)
SELECT SOURCE_SYSTEM, typed_id AS CONTRACT_ID, count(*) AS line_count,
  count(DISTINCT (CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE)) AS version_count,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM k WHERE SOURCE_SYSTEM IS NOT NULL AND typed_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_CLAIM_LINES_SQL = """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT,
  CREATION_DATE, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM claim_rows GROUP BY ALL HAVING count(*) > 1
"""

CLAIM_VERSIONS_SQL = """
SELECT CLAIM_ID,
  count(DISTINCT (SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, CLAIM_TYPE, DATE_OF_LOSS,
                  AMOUNT, CREATION_DATE)) AS version_count,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM claim_rows WHERE CLAIM_ID IS NOT NULL GROUP BY CLAIM_ID HAVING version_count > 1
"""

LATEST_CLAIMS_SQL = f"""
WITH {_C}
SELECT DISTINCT ON (CLAIM_ID) file_name, line_no, SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID,
  CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, CREATION_DATE, received_at
FROM c WHERE CLAIM_ID IS NOT NULL
ORDER BY CLAIM_ID, received_at DESC, file_name DESC, line_no DESC
"""

CLAIMS_OUTSIDE_COVER_SQL = f"""
WITH {_C}, {_K}
SELECT c.file_name, c.line_no, c.CLAIM_ID, k.CONTRACT_ID, c.DATE_OF_LOSS, k.INSURED_PERIOD_FROM, k.INSURED_PERIOD_TO
FROM c JOIN k ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID
WHERE c.DATE_OF_LOSS IS NOT NULL AND k.INSURED_PERIOD_FROM IS NOT NULL AND k.INSURED_PERIOD_TO IS NOT NULL
  AND (c.DATE_OF_LOSS < k.INSURED_PERIOD_FROM OR c.DATE_OF_LOSS > k.INSURED_PERIOD_TO
       OR k.INSURED_PERIOD_TO < k.INSURED_PERIOD_FROM)
"""

CLAIM_PREFIX_PROFILE_SQL = """
SELECT regexp_extract(CLAIM_ID, '^[A-Za-z_]+') AS prefix,
  CASE WHEN contains(CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN contains(CLAIM_ID, 'RX') THEN 'REINSURANCE' END AS direction,
  count(*) AS line_count, count(DISTINCT CLAIM_ID) AS distinct_ids
FROM claim_rows WHERE CLAIM_ID IS NOT NULL GROUP BY ALL
"""

CONTRACT_TYPE_MIX_SQL = """
SELECT nullif(lower(trim(CONTRACT_TYPE)), '') AS contract_type, count(*) AS line_count,
  count(DISTINCT (SOURCE_SYSTEM, CONTRACT_ID)) AS distinct_contracts
FROM contract_rows GROUP BY ALL
"""

DAILY_INTAKE_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS landing_date, count(DISTINCT file_name) AS file_count,
  count(*) AS line_count, count(DISTINCT CLAIM_ID) AS distinct_claim_ids
FROM claim_rows GROUP BY ALL
"""

LATE_ARRIVAL_COUNTS_SQL = f"""
WITH {_C}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS landing_date, count(*) AS line_count,
  count(CREATION_DATE) AS dated_lines,
  count(*) FILTER (WHERE received_at - CREATION_DATE > INTERVAL 48 HOUR) AS late_lines,
  CAST(floor(max(epoch_us(received_at) - epoch_us(CREATION_DATE)) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM c GROUP BY ALL
"""

LANDING_FILE_SUMMARY_SQL = f"""
WITH {_C}
SELECT file_name, min(received_at) AS received_at, count(*) AS line_count,
  count(DISTINCT line_no) AS distinct_line_count, count(*) > count(DISTINCT line_no) AS landed_twice,
  count(DISTINCT CLAIM_ID) AS distinct_claim_ids,
  count(DISTINCT line_no) FILTER (WHERE SOURCE_SYSTEM IS NULL OR CLAIM_ID IS NULL OR CONTRACT_SOURCE_SYSTEM IS NULL
    OR CONTRACT_ID IS NULL OR DATE_OF_LOSS IS NULL OR AMOUNT IS NULL OR CREATION_DATE IS NULL) AS failing_lines
FROM c GROUP BY file_name
"""

MERGE_KEY_COLLISIONS_SQL = f"""
WITH {_C}, {_K},
b AS (SELECT regexp_replace(c.CLAIM_ID, '^[A-Za-z_]+', '') AS SOURCE_SYSTEM_ID,
        k.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID, c.CLAIM_ID
      FROM c LEFT JOIN k ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID)
SELECT SOURCE_SYSTEM_ID, CONTRACT_SOURCE_SYSTEM_ID, list_sort(list(DISTINCT CLAIM_ID)) AS claim_ids,
  count(*) AS row_count
FROM b WHERE SOURCE_SYSTEM_ID IS NOT NULL GROUP BY ALL HAVING count(DISTINCT CLAIM_ID) > 1
"""

LATE_CONTRACT_REINSERTS_SQL = f"""
WITH {_C}, {_K},
b AS (SELECT regexp_replace(c.CLAIM_ID, '^[A-Za-z_]+', '') AS SOURCE_SYSTEM_ID,
        k.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID
      FROM c LEFT JOIN k ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID),
pairs AS (SELECT SOURCE_SYSTEM_ID, CONTRACT_SOURCE_SYSTEM_ID, count(*) AS batch_rows FROM b
          WHERE SOURCE_SYSTEM_ID IS NOT NULL AND CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL GROUP BY ALL),
nulls AS (SELECT SOURCE_SYSTEM_ID, count(*) AS stored_null_rows FROM silver_transactions
          WHERE CONTRACT_SOURCE_SYSTEM_ID IS NULL GROUP BY ALL)
SELECT p.SOURCE_SYSTEM_ID, p.CONTRACT_SOURCE_SYSTEM_ID, n.stored_null_rows, p.batch_rows
FROM pairs p JOIN nulls n ON p.SOURCE_SYSTEM_ID = n.SOURCE_SYSTEM_ID
WHERE NOT EXISTS (SELECT 1 FROM silver_transactions t WHERE t.SOURCE_SYSTEM_ID = p.SOURCE_SYSTEM_ID
                  AND t.CONTRACT_SOURCE_SYSTEM_ID = p.CONTRACT_SOURCE_SYSTEM_ID)
"""

"""Reports over the lookup service's request log (one row per HTTP attempt)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.lookups import outcome, parse_body
from claimflow.functions.timeparts import utc_date
from claimflow.plans.digests import PENDING_DIGEST_IDS_SQL, pending_digest_ids
from claimflow.sources import landed


def classified_attempts(attempts: DataFrame) -> DataFrame:
    """The log with ``outcome`` ('ok', 'bad_body', 'http_error', 'no_response') per attempt."""
    parsed = attempts.withColumn("__body", parse_body("body"))
    return parsed.withColumn("outcome", outcome("http_status", F.col("__body"))).drop("__body")


def lookup_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested claim id (null ids as one row): attempts, success and the last error."""
    attempts = classified_attempts(landed.lookup_attempts(spark, tables_dir))
    ok = F.col("outcome") == "ok"
    last_failure = F.max(
        F.when(~ok, F.struct(F.col("attempt"), F.col("request_id"), F.col("error")))
    )
    return attempts.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("succeeded"),
        F.min(F.when(ok, F.col("attempt"))).alias("success_attempt"),
        last_failure["error"].alias("last_error"),
        F.sum("elapsed_ms").cast("bigint").alias("total_elapsed_ms"),
    )


def lookup_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and mean duration per attempt number and outcome."""
    attempts = classified_attempts(landed.lookup_attempts(spark, tables_dir))
    return attempts.groupBy("attempt", "outcome").agg(
        F.count(F.lit(1)).alias("attempt_count"), F.avg("elapsed_ms").alias("mean_elapsed_ms")
    )


def lookup_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile attempt duration per attempt number and outcome."""
    attempts = classified_attempts(landed.lookup_attempts(spark, tables_dir))
    grouped = attempts.groupBy("attempt", "outcome").agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("__q"),
    )
    return grouped.select(
        "attempt", "outcome", "attempt_count",
        F.col("__q")[0].cast("int").alias("p50_ms"), F.col("__q")[1].cast("int").alias("p95_ms"),
    )


def digest_backfill_plan(spark: SparkSession, tables_dir: str, most_attempts: int = 3) -> DataFrame:
    """Per month of first landing: ids without a digest, and the lookup attempts that they need.

    An id needs as many attempts as it took in the log; one without a success there needs the most.
    """
    log = lookup_outcomes(spark, tables_dir).select(F.col("claim_id").alias("logged_id"), "success_attempt")
    pending = pending_digest_ids(spark, tables_dir)
    planned = pending.join(log, F.col("CLAIM_ID") == F.col("logged_id"), "left")
    return planned.groupBy(F.trunc(utc_date("first_received"), "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("pending_ids"),
        F.count("logged_id").alias("logged_ids"),
        F.sum(F.coalesce("success_attempt", F.lit(most_attempts))).alias("attempts_needed"),
    )


# Expected-result SQL (DuckDB): the outcome of every attempt, and the reports built on it.
CLASSIFIED_ATTEMPTS_SQL = """
SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
  WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.Digest') IS NOT NULL
    THEN 'ok' ELSE 'bad_body' END AS outcome
FROM lookup_attempts
"""

LOOKUP_ERROR_SUMMARY_SQL = f"""
SELECT attempt, outcome, count(*) AS attempt_count, avg(elapsed_ms) AS mean_elapsed_ms
FROM ({CLASSIFIED_ATTEMPTS_SQL}) GROUP BY ALL
"""

LOOKUP_OUTCOMES_SQL = f"""
SELECT claim_id, count(*) AS attempts, bool_or(outcome = 'ok') AS succeeded,
  min(attempt) FILTER (WHERE outcome = 'ok') AS success_attempt,
  arg_max_null(error, (attempt, request_id)) FILTER (WHERE outcome <> 'ok') AS last_error,
  CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms
FROM ({CLASSIFIED_ATTEMPTS_SQL}) GROUP BY claim_id
"""

DIGEST_BACKFILL_PLAN_SQL = f"""
WITH p AS ({PENDING_DIGEST_IDS_SQL}), o AS ({LOOKUP_OUTCOMES_SQL})
SELECT CAST(date_trunc('month', timezone('UTC', first_received)) AS DATE) AS landing_month, count(*) AS pending_ids,
  count(o.claim_id) AS logged_ids, CAST(sum(coalesce(success_attempt, 3)) AS BIGINT) AS attempts_needed
FROM p LEFT JOIN o ON p.CLAIM_ID = o.claim_id GROUP BY ALL
"""

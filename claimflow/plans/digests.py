"""Digest table jobs: the key set, MD4 digests, the insert-only ingest and its audits.

The digest table holds one row per claim id with the MD4 digest of the id's UTF-8 bytes. The
ingest reads the distinct non-null claim ids of the landed claims, removes ids already stored
(an anti join on the id, before any digest is computed), digests the rest on the executors and
appends them in one checked, atomic write. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.lookups import parse_body, request_url, DEFAULT_BASE_URL
from claimflow.functions.md4 import md4_hex
from claimflow.functions.timeparts import timestamp_literal
from claimflow.operators.enrich import fetch_attempts, http_transport
from claimflow.plans import DEFAULT_AS_OF
from claimflow.session import run_dir
from claimflow.sources import landed, tables

# Values the digest rows carry besides the digest itself.
DIGEST_ENCODING = "hex"
DIGEST_ALGORITHM = "MD4"
DIGEST_KEY = ""


def distinct_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null claim ids (exact text) with the number of lines carrying each."""
    claims = landed.claim_rows(spark, tables_dir)
    return (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .groupBy("CLAIM_ID")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def pending_ids(claims: DataFrame, digests: DataFrame) -> DataFrame:
    """Distinct non-null claim ids with no stored digest, with their first landing time."""
    ids = (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .groupBy("CLAIM_ID")
        .agg(F.min("received_at").alias("first_received"))
    )
    stored = digests.select(F.col("claim_id").alias("__stored_id"))
    return ids.join(stored, F.col("CLAIM_ID") == F.col("__stored_id"), "left_anti")


def pending_digest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work list of the next digest run."""
    return pending_ids(landed.claim_rows(spark, tables_dir), landed.digest_store(spark, tables_dir))


def claim_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD4 digest of every distinct non-null claim id."""
    ids = landed.claim_rows(spark, tables_dir).where(F.col("CLAIM_ID").isNotNull())
    ids = ids.select(F.col("CLAIM_ID").alias("claim_id")).distinct()
    return ids.select("claim_id", md4_hex("claim_id").alias("digest"))


def digest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored digests that differ (ignoring case) from a fresh MD4 digest of their claim id."""
    stored = landed.digest_store(spark, tables_dir)
    checked = stored.select(
        "claim_id",
        F.col("digest").alias("stored_digest"),
        md4_hex("claim_id", filtered=True).alias("computed_digest"),
    )
    return checked.where(~F.lower("stored_digest").eqNullSafe(F.col("computed_digest")))


def orphan_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored digests whose claim id appears on no landed claim line."""
    stored = landed.digest_store(spark, tables_dir)
    ids = landed.claim_rows(spark, tables_dir).select(F.col("CLAIM_ID").alias("__landed_id"))
    return stored.join(ids, F.col("claim_id") == F.col("__landed_id"), "left_anti").select(
        "claim_id", "digest", "stored_timestamp"
    )


def lookup_request_urls(
    spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Request URL of every claim id that still needs a digest."""
    pending = pending_digest_ids(spark, tables_dir)
    return pending.select(
        F.col("CLAIM_ID").alias("claim_id"), request_url("CLAIM_ID", base_url).alias("url")
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column, in the given order: its null count and whether it passed (no nulls)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.column_name", "r.null_count", (F.col("r.null_count") == 0).alias("passed"))


def digest_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every required digest column; a write applying it is refused on any null."""
    return null_counts(landed.digest_store(spark, tables_dir), schemas.DIGEST_REQUIRED)


def digest_rows(ids: DataFrame, as_of) -> DataFrame:
    """Digest table rows for a frame of ``claim_id`` values."""
    ts = as_of if not isinstance(as_of, (dt.datetime, str)) else timestamp_literal(as_of)
    return ids.select(
        "claim_id",
        md4_hex("claim_id").alias("digest"),
        F.lit(DIGEST_ENCODING).alias("digest_enc"),
        F.lit(DIGEST_ALGORITHM).alias("type"),
        F.lit(DIGEST_KEY).alias("key"),
        ts.alias("stored_timestamp"),
        ts.alias("processed_date"),
    )


def insert_digests(claims: DataFrame, table: str, as_of=DEFAULT_AS_OF, load: str | None = None) -> int:
    """Add one digest row per new non-null claim id to the digest table at ``table``, and return their number.

    See :func:`ingest_digests`, which reads the lines once more to count those without an id.
    """
    ids = claims.where(F.col("CLAIM_ID").isNotNull()).select(F.col("CLAIM_ID").alias("claim_id")).distinct()
    stored = tables.read_table(claims.sparkSession, table, schemas.DIGEST_DDL, without=load)
    stored = stored.select(F.col("claim_id").alias("__stored_id"))
    new_ids = ids.join(stored, F.col("claim_id") == F.col("__stored_id"), "left_anti")
    return tables.append_rows(digest_rows(new_ids, as_of), table, load, schemas.DIGEST_REQUIRED)


class IngestReport(dict):
    """Counters of one ingest run: ``rejected_null_ids``, ``inserted``, ``failed_ids``."""


def ingest_digests(
    claims: DataFrame, table: str, as_of=DEFAULT_AS_OF, load: str | None = None
) -> IngestReport:
    """Add one digest row per new non-null claim id to the digest table at ``table``.

    Stored ids are removed before digesting and stored rows are never touched. Null claim ids
    are counted as rejected and skipped. The write itself checks the new rows for nulls in the required columns
    and counts them; with nothing new, nothing is written. Running it again on the same input adds no row. ``load`` names a load that may be repeated, such as a micro-batch.
    """
    inserted = insert_digests(claims, table, as_of, load)
    rejected = claims.where(F.col("CLAIM_ID").isNull()).count()
    return IngestReport(rejected_null_ids=rejected, inserted=inserted)


def start_digest_table(spark: SparkSession, tables_dir: str, table: str) -> None:
    """Take over the stored digest rows as the starting state of a table folder."""
    tables.create_from(landed.digest_store(spark, tables_dir), table)


def digest_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Digest ingest into a copy of the stored digest table; returns the table afterwards."""
    table = f"{run_dir(spark, 'digest_ingest')}/digest_store"
    start_digest_table(spark, tables_dir, table)
    ingest_digests(landed.claim_rows(spark, tables_dir), table, as_of)
    return tables.read_table(spark, table, schemas.DIGEST_DDL)


def digest_ingest_rerun(
    spark: SparkSession,
    tables_dir: str,
    as_of1=DEFAULT_AS_OF,
    as_of2=DEFAULT_AS_OF + dt.timedelta(hours=1),
) -> DataFrame:
    """The ingest run twice on the same input, as after a restart; the table ends as one run."""
    table = f"{run_dir(spark, 'digest_ingest_rerun')}/digest_store"
    start_digest_table(spark, tables_dir, table)
    claims = landed.claim_rows(spark, tables_dir)
    ingest_digests(claims, table, as_of1)
    ingest_digests(claims, table, as_of2)
    return tables.read_table(spark, table, schemas.DIGEST_DDL)


def successful_lookups(attempts: DataFrame) -> DataFrame:
    """One digest record per non-null claim id with a successful attempt.

    The successful attempt with the smallest attempt number, then request id, is used; its body
    fields are kept as sent. ``stored_timestamp`` is the request time plus the elapsed time.
    """
    # Exploding a single element keeps Spark from parsing a body once more in the filter below.
    parsed = attempts.where(F.col("claim_id").isNotNull() & (F.col("http_status") == 200)).select(
        "claim_id",
        "attempt",
        "request_id",
        F.explode(F.array(parse_body("body"))).alias("__body"),
        F.timestamp_micros(
            F.unix_micros("requested_at") + F.col("elapsed_ms").cast("bigint") * 1000
        ).alias("__received"),
    )
    ok = parsed.where(F.col("__body.Digest").isNotNull())
    first = ok.groupBy("claim_id").agg(
        F.min(F.struct("attempt", "request_id", "__body", "__received")).alias("__first")
    )
    return first.select(
        "claim_id",
        F.col("__first.__body.Digest").alias("digest"),
        F.col("__first.__body.DigestEnc").alias("digest_enc"),
        F.col("__first.__body.Type").alias("type"),
        F.col("__first.__body.Key").alias("key"),
        F.col("__first.__received").alias("stored_timestamp"),
    )


def lookup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest records from the recorded lookup responses."""
    return successful_lookups(landed.lookup_attempts(spark, tables_dir))


def ingest_from_lookups(
    claims: DataFrame, attempts: DataFrame, table: str, as_of=DEFAULT_AS_OF
) -> IngestReport:
    """Insert digest rows built from the service's responses for claim ids not yet stored.

    Keys whose attempts all failed get no row and do not stop the run; the report's
    ``failed_ids`` is a DataFrame of them.
    """
    spark = claims.sparkSession
    ts = as_of if not isinstance(as_of, (dt.datetime, str)) else timestamp_literal(as_of)
    ids = claims.where(F.col("CLAIM_ID").isNotNull()).select(F.col("CLAIM_ID").alias("claim_id")).distinct()
    stored = tables.read_table(spark, table, schemas.DIGEST_DDL).select(
        F.col("claim_id").alias("__stored_id")
    )
    new_ids = ids.join(stored, F.col("claim_id") == F.col("__stored_id"), "left_anti")
    joined = new_ids.join(successful_lookups(attempts), "claim_id", "left")
    rows = joined.where(F.col("digest").isNotNull()).select(
        "claim_id", "digest", "digest_enc", "type", "key", "stored_timestamp",
        ts.alias("processed_date"),
    )
    inserted = tables.append_rows(rows, table, required=schemas.DIGEST_REQUIRED)
    failed = joined.where(F.col("digest").isNull()).select("claim_id")
    return IngestReport(failed_ids=failed, inserted=inserted)


def digest_ingest_from_lookups(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lookup-based ingest into a copy of the stored digest table; returns the table afterwards."""
    table = f"{run_dir(spark, 'digest_ingest_from_lookups')}/digest_store"
    start_digest_table(spark, tables_dir, table)
    ingest_from_lookups(
        landed.claim_rows(spark, tables_dir), landed.lookup_attempts(spark, tables_dir), table, as_of
    )
    return tables.read_table(spark, table, schemas.DIGEST_DDL)


# Expected-result SQL (DuckDB) for the digest reports that need no MD4.
DISTINCT_CLAIM_IDS_SQL = """
SELECT CLAIM_ID, count(*) AS line_count FROM claim_rows WHERE CLAIM_ID IS NOT NULL GROUP BY CLAIM_ID
"""

PENDING_DIGEST_IDS_SQL = """
SELECT CLAIM_ID, min(received_at) AS first_received FROM claim_rows c
WHERE CLAIM_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM digest_store d WHERE d.claim_id = c.CLAIM_ID)
GROUP BY CLAIM_ID
"""

ORPHAN_DIGESTS_SQL = """
SELECT claim_id, digest, stored_timestamp FROM digest_store d
WHERE NOT EXISTS (SELECT 1 FROM claim_rows c WHERE c.CLAIM_ID = d.claim_id)
"""

DIGEST_REQUIRED_CHECK_SQL = """
SELECT column_name, null_count, null_count = 0 AS passed FROM (
  SELECT 1 AS pos, 'claim_id' AS column_name, count(*) FILTER (WHERE claim_id IS NULL) AS null_count FROM digest_store
  UNION ALL SELECT 2, 'digest', count(*) FILTER (WHERE digest IS NULL) FROM digest_store
  UNION ALL SELECT 3, 'stored_timestamp', count(*) FILTER (WHERE stored_timestamp IS NULL) FROM digest_store
  UNION ALL SELECT 4, 'processed_date', count(*) FILTER (WHERE processed_date IS NULL) FROM digest_store)
"""

# A response succeeds with status 200 and a body that is one JSON object with a non-null Digest.
SUCCESSFUL_ATTEMPTS_SQL = """
SELECT *, json_extract_string(body, '$.Digest') AS j_digest, json_extract_string(body, '$.DigestEnc') AS j_enc,
  json_extract_string(body, '$.Type') AS j_type, json_extract_string(body, '$.Key') AS j_key
FROM lookup_attempts
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.Digest') IS NOT NULL
"""

LOOKUP_DIGESTS_SQL = f"""
SELECT DISTINCT ON (claim_id) claim_id, j_digest AS digest, j_enc AS digest_enc, j_type AS type, j_key AS key,
  requested_at + elapsed_ms * INTERVAL 1 MILLISECOND AS stored_timestamp
FROM ({SUCCESSFUL_ATTEMPTS_SQL}) WHERE claim_id IS NOT NULL
ORDER BY claim_id, attempt, request_id
"""

DIGEST_INGEST_FROM_LOOKUPS_SQL = f"""
SELECT * FROM digest_store
UNION ALL
SELECT l.*, TIMESTAMPTZ '2024-03-15 12:00:00+00' AS processed_date
FROM ({LOOKUP_DIGESTS_SQL}) l
WHERE l.claim_id IN (SELECT CLAIM_ID FROM claim_rows)
  AND l.claim_id NOT IN (SELECT claim_id FROM digest_store)
"""


def log_lookups(
    keys: DataFrame,
    key: str,
    log_table: str,
    base_url: str = DEFAULT_BASE_URL,
    transport_factory=None,
    attempts: int = 3,
    timeout: float = 10.0,
    partitions: int = 16,
    blocks: int = 16,
) -> None:
    """Look up every distinct value of ``key`` that the request log doesn't hold yet, and add its requests to the log.

    Keys are dealt over ``blocks``, and each block's requests are a load of the log as soon as they are done. A run that
    stops sends no key of a finished block again when it is repeated, and a lost task repeats only its share
    of one block. Keys that failed in all attempts are in the log too; they are asked again if the log is a new one.
    """
    spark, path = keys.sparkSession, run_dir(keys.sparkSession, "lookup-keys")
    log = tables.read_table(spark, log_table, schemas.LOOKUP_ATTEMPT_DDL)
    asked = log.select(F.col("claim_id").alias(key))
    open_keys = keys.where(F.col(key).isNotNull()).select(key).distinct().join(asked, key, "left_anti")
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    open_keys.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(path)
    first_id = (log.agg(F.max("request_id")).first()[0] or 0) + 1
    waiting = spark.read.schema(f"`{key}` string, block int").parquet(path)
    for number in range(blocks):
        found = fetch_attempts(
            waiting.where(F.col("block") == number), key, base_url, transport_factory or http_transport, attempts, timeout, partitions
        )
        # Each task numbers its requests from a multiple of 2^33.
        start = first_id + (number * partitions << 33)
        tables.append_rows(found.withColumn("request_id", F.col("request_id") + start), log_table)


def enrich_from_service(spark: SparkSession, tables_dir: str, log_table: str, **lookups) -> DataFrame:
    """Look up a digest for every distinct claim id and keep the successful responses.

    ``lookups`` are the settings of :func:`log_lookups`. The digest records are derived from the stored log, so the
    requests are not sent again by later actions.
    """
    log_lookups(landed.claim_rows(spark, tables_dir), "CLAIM_ID", log_table, **lookups)
    return successful_lookups(tables.read_table(spark, log_table, schemas.LOOKUP_ATTEMPT_DDL))

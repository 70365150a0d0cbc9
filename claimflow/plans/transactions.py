"""Conformed transactions: from landed claim lines to the stored transaction table.

``conform_lines`` is the heart of the flow. Each claim line is left-joined to its matching contract
lines and to the stored digest of its claim id, then mapped in one projection to the ten
transaction columns. The loads merge that batch into the stored table:

* ``silver_load`` inserts only rows whose merge key is new (stored rows never change);
* ``silver_upsert_latest`` replaces stored rows by the latest version of each claim;
* ``silver_replay_by_file`` replays the landed files one by one, in landing order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.conform import (
    CONTRACT_SOURCE_LABEL,
    strip_prefix,
    transaction_direction,
    transaction_type,
)
from claimflow.functions.timeparts import timestamp_literal, utc_text
from claimflow.operators.latest import latest_per_key
from claimflow.operators.matching import attach_digests, match_contracts
from claimflow.operators.merge import insert_new_rows, matched_rows, upsert_rows
from claimflow.plans import DEFAULT_AS_OF
from claimflow.session import run_dir
from claimflow.sources import landed, tables

NULL_SAFE_KEYS = ["CONTRACT_SOURCE_SYSTEM_ID"]


def conform_lines(
    claims: DataFrame,
    contracts: DataFrame,
    digests: DataFrame | None,
    as_of,
    keep: list[str] = (),
    spread_hot_keys: bool = True,
) -> DataFrame:
    """Conformed transaction rows of typed claim lines, plus any claim columns named in ``keep``.

    One row per matching (claim line, contract line) pair, one row for an unmatched claim line;
    nothing is deduplicated. Without ``digests`` no digest is looked up and ``NSE_ID`` is null. ``as_of`` is the load time (a ``Column`` or a datetime). With
    ``spread_hot_keys`` the lines of contracts named by a large share of the claims are joined in
    several tasks (see :func:`claimflow.operators.matching.match_contracts`).
    """
    system_ts = as_of if not isinstance(as_of, (dt.datetime, str)) else timestamp_literal(as_of)
    matched = match_contracts(
        claims, contracts.select("SOURCE_SYSTEM", "CONTRACT_ID"), spread_hot_keys=spread_hot_keys
    )
    return conform_matched(matched, digests, system_ts, keep)


def conform_matched(matched: DataFrame, digests: DataFrame | None, system_ts: Column, keep: list[str] = ()) -> DataFrame:
    """Conformed rows of typed claim lines that carry their contract's id as ``MATCHED_CONTRACT_ID``, null if they have none."""
    joined = matched.withColumn("NSE_ID", F.lit(None).cast("string")) if digests is None else attach_digests(matched, digests)
    return joined.select(
        F.lit(CONTRACT_SOURCE_LABEL).alias("CONTRACT_SOURCE_SYSTEM"),
        F.col("MATCHED_CONTRACT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID"),
        strip_prefix("CLAIM_ID").alias("SOURCE_SYSTEM_ID"),
        transaction_type("CLAIM_TYPE").alias("TRANSACTION_TYPE"),
        transaction_direction("CLAIM_ID").alias("TRANSACTION_DIRECTION"),
        F.col("AMOUNT").alias("CONFORMED_VALUE"),
        F.col("DATE_OF_LOSS").alias("BUSINESS_DATE"),
        F.col("CREATION_DATE").alias("CREATION_DATE"),
        system_ts.alias("SYSTEM_TIMESTAMP"),
        "NSE_ID",
        *[F.col(c).alias(f"claim_{c}") for c in keep],
    )


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        landed.read_typed_claims(spark, tables_dir),
        landed.read_typed_contracts(spark, tables_dir),
        landed.digest_store(spark, tables_dir),
    )


def conform_transactions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every landed claim line as conformed transaction rows (contract fan-out kept)."""
    claims, contracts, digests = _inputs(spark, tables_dir)
    return conform_lines(claims, contracts, digests, as_of)


def conform_csv_files(
    spark: SparkSession, claims_path: str, contracts_path: str, digests: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Conformed transactions of headered CSV files of claims and contracts."""
    claims = landed.read_csv_lines(spark, claims_path, schemas.CLAIM_COLUMNS)
    contracts = landed.read_csv_lines(spark, contracts_path, schemas.CONTRACT_COLUMNS)
    return conform_lines(landed.typed_claims(claims), landed.typed_contracts(contracts), digests, as_of)


def silver_text_dates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Conformed transactions with business and creation dates written as text (UTC)."""
    rows = conform_transactions(spark, tables_dir, as_of)
    return rows.withColumns(
        {
            "BUSINESS_DATE": F.date_format("BUSINESS_DATE", "yyyy-MM-dd"),
            "CREATION_DATE": utc_text("CREATION_DATE", "yyyy-MM-dd HH:mm:ss"),
        }
    )


def load_batch(batch: DataFrame, table: str, load: str | None = None) -> DataFrame:
    """Insert-only merge of conformed rows into the stored transaction table at ``table``.

    Creates the table on first write. Returns the table as stored afterwards. ``load`` names a load that may be
    repeated, such as a micro-batch.
    """
    spark = batch.sparkSession
    stored = tables.read_table(spark, table, schemas.TRANSACTION_DDL, without=load)
    new = insert_new_rows(
        batch.select(*schemas.TRANSACTION_COLUMNS), stored, schemas.TRANSACTION_MERGE_KEY,
        NULL_SAFE_KEYS,
    )
    tables.append_rows(new, table, load)
    return tables.read_table(spark, table, schemas.TRANSACTION_DDL)


def start_transaction_table(spark: SparkSession, tables_dir: str, table: str, by_month: bool = False) -> None:
    """Take over the stored transaction rows as the starting state of a table folder.

    Corrections rewrite whole partitions, so tables that get some are kept ``by_month`` of their rows' load.
    """
    month = F.coalesce(F.date_format("SYSTEM_TIMESTAMP", "yyyy-MM"), F.lit("before"))
    tables.create_from(landed.silver_transactions(spark, tables_dir), table, month if by_month else "before")


def silver_load(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the conformed batch into a copy of the stored transaction table; return the table."""
    table = f"{run_dir(spark, 'silver_load')}/silver_transactions"
    start_transaction_table(spark, tables_dir, table)
    return load_batch(conform_transactions(spark, tables_dir, as_of), table)


def silver_load_rerun(
    spark: SparkSession,
    tables_dir: str,
    as_of1=DEFAULT_AS_OF,
    as_of2=DEFAULT_AS_OF + dt.timedelta(hours=1),
) -> DataFrame:
    """The load run twice on the same inputs, as after a restart; the second adds only null keys."""
    table = f"{run_dir(spark, 'silver_load_rerun')}/silver_transactions"
    start_transaction_table(spark, tables_dir, table)
    load_batch(conform_transactions(spark, tables_dir, as_of1), table)
    return load_batch(conform_transactions(spark, tables_dir, as_of2), table)


def upsert_batch(batch: DataFrame, table: str) -> DataFrame:
    """True upsert into the stored transaction table: matched stored rows are replaced.

    Batch rows with a null ``SOURCE_SYSTEM_ID`` are not loaded. The batch is computed once. Only the loads that hold
    a matched row are written anew; the batch becomes a load of its own.
    """
    spark = batch.sparkSession
    path, load = run_dir(spark, "upsert-rows"), f"upsert-{uuid.uuid4().hex}"
    batch.select(*schemas.TRANSACTION_COLUMNS).where(F.col("SOURCE_SYSTEM_ID").isNotNull()).write.parquet(path)
    rows, stored = spark.read.parquet(path), tables.read_loads(spark, table, schemas.TRANSACTION_DDL)
    touched = tables.names_of(matched_rows(rows, stored, schemas.TRANSACTION_MERGE_KEY, NULL_SAFE_KEYS))
    merged = upsert_rows(
        rows.withColumn(tables.LOAD, F.lit(load)), stored.where(F.col(tables.LOAD).isin(touched)),
        schemas.TRANSACTION_MERGE_KEY, NULL_SAFE_KEYS,
    )
    tables.rewrite_loads(merged, table, touched)
    return tables.read_table(spark, table, schemas.TRANSACTION_DDL)


def latest_claim_lines(claims: DataFrame) -> DataFrame:
    """Most recently landed line of each non-null claim id (ties: greatest file, then line)."""
    return latest_per_key(
        claims.where(F.col("CLAIM_ID").isNotNull()),
        key=["CLAIM_ID"],
        order=["received_at", "file_name", "line_no"],
    )


def latest_transactions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Conformed transactions of the latest version of every claim: the batch of an upsert."""
    claims, contracts, digests = _inputs(spark, tables_dir)
    return conform_lines(latest_claim_lines(claims), contracts, digests, as_of)


def silver_upsert_latest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert the latest version of every claim into a copy of the stored transaction table."""
    batch = latest_transactions(spark, tables_dir, as_of)
    table = f"{run_dir(spark, 'silver_upsert_latest')}/silver_transactions"
    start_transaction_table(spark, tables_dir, table, by_month=True)
    return upsert_batch(batch, table)


def first_inserts(rows: DataFrame, stored: DataFrame, order: str) -> DataFrame:
    """The transaction rows that enter the table if ``rows`` are merged insert-only in parts, one after another by ``order``.

    A row enters when its key is not in ``stored`` and its part is the first one with that key; rows with a null
    ``SOURCE_SYSTEM_ID`` never match and always enter. The rule is computed for all parts in one set-based pass (one join
    with the stored keys and one aggregate per key), so the work does not grow with their number. The new rows are written
    once and reread, as the rule passes over them more than once.
    """
    path = run_dir(rows.sparkSession, "new-rows")
    rows = rows.withColumn("__order", F.col(order)).select(*schemas.TRANSACTION_COLUMNS, "__order")
    insert_new_rows(rows, stored, schemas.TRANSACTION_MERGE_KEY, NULL_SAFE_KEYS).write.parquet(path)
    fresh = rows.sparkSession.read.schema(rows.schema).parquet(path)
    keyed = fresh.where(F.col("SOURCE_SYSTEM_ID").isNotNull())
    first = keyed.groupBy("SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID").agg(F.min("__order").alias("__first"))
    cond = (
        (keyed["SOURCE_SYSTEM_ID"] == first["SOURCE_SYSTEM_ID"])
        & keyed["CONTRACT_SOURCE_SYSTEM_ID"].eqNullSafe(first["CONTRACT_SOURCE_SYSTEM_ID"])
        & (keyed["__order"] == first["__first"])
    )
    unkeyed = fresh.where(F.col("SOURCE_SYSTEM_ID").isNull())
    return keyed.join(first, cond, "left_semi").unionByName(unkeyed).select(*schemas.TRANSACTION_COLUMNS)


def replay_files(lines: DataFrame, contracts: DataFrame, digests: DataFrame, table: str) -> DataFrame:
    """Merge landed files into the table one after another, in order of landing time, then name.

    Each file is conformed with its landing time as load time, and a key inserted by an earlier
    file blocks later rows with that key (see :func:`first_inserts`).
    """
    spark = lines.sparkSession
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("__file_time"))
    ordered = lines.join(files, "file_name")
    batch = conform_lines(
        ordered, contracts, digests, F.col("__file_time"), keep=["file_name", "__file_time"]
    ).withColumn("__file_order", F.struct("claim___file_time", "claim_file_name"))
    stored = tables.read_table(spark, table, schemas.TRANSACTION_DDL)
    tables.append_rows(first_inserts(batch, stored, "__file_order"), table)
    return tables.read_table(spark, table, schemas.TRANSACTION_DDL)


def silver_replay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the transaction table by replaying every landed claim file in landing order."""
    claims, contracts, digests = _inputs(spark, tables_dir)
    table = f"{run_dir(spark, 'silver_replay_by_file')}/silver_transactions"
    start_transaction_table(spark, tables_dir, table)
    return replay_files(claims, contracts, digests, table)


# Expected-result SQL (DuckDB) for the conformed rows at the default load time.
CONFORM_TRANSACTIONS_SQL = f"""
WITH c AS ({landed.TYPED_CLAIMS_SQL}), k AS ({landed.TYPED_CONTRACTS_SQL})
SELECT 'Europe 3' AS CONTRACT_SOURCE_SYSTEM,
  k.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
  regexp_replace(c.CLAIM_ID, '^[A-Za-z_]+', '') AS SOURCE_SYSTEM_ID,
  CASE WHEN c.CLAIM_TYPE = 2 THEN 'Corporate' WHEN c.CLAIM_TYPE = 1 THEN 'Private' ELSE 'Unknown' END
    AS TRANSACTION_TYPE,
  CASE WHEN contains(c.CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN contains(c.CLAIM_ID, 'RX') THEN 'REINSURANCE' END
    AS TRANSACTION_DIRECTION,
  c.AMOUNT AS CONFORMED_VALUE, c.DATE_OF_LOSS AS BUSINESS_DATE, c.CREATION_DATE,
  TIMESTAMPTZ '2024-03-15 12:00:00+00' AS SYSTEM_TIMESTAMP,
  d.digest AS NSE_ID
FROM c
LEFT JOIN k ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID
LEFT JOIN digest_store d ON c.CLAIM_ID = d.claim_id
"""

SILVER_TEXT_DATES_SQL = f"""
SELECT * REPLACE (strftime(BUSINESS_DATE, '%Y-%m-%d') AS BUSINESS_DATE,
                  strftime(timezone('UTC', CREATION_DATE), '%Y-%m-%d %H:%M:%S') AS CREATION_DATE)
FROM ({CONFORM_TRANSACTIONS_SQL})
"""

_STORED_COLUMNS = ", ".join(schemas.TRANSACTION_COLUMNS)

# Insert-only load: stored rows plus batch rows whose merge key matches no stored row.
SILVER_LOAD_SQL = f"""
WITH b AS ({CONFORM_TRANSACTIONS_SQL})
SELECT {_STORED_COLUMNS} FROM silver_transactions
UNION ALL
SELECT {_STORED_COLUMNS} FROM b
WHERE NOT EXISTS (
  SELECT 1 FROM silver_transactions t
  WHERE t.SOURCE_SYSTEM_ID = b.SOURCE_SYSTEM_ID
    AND t.CONTRACT_SOURCE_SYSTEM_ID IS NOT DISTINCT FROM b.CONTRACT_SOURCE_SYSTEM_ID)
"""

# Two loads at 12:00 and 13:00: the second adds the null-key rows again.
SILVER_LOAD_RERUN_SQL = f"""
{SILVER_LOAD_SQL}
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2024-03-15 13:00:00+00' AS SYSTEM_TIMESTAMP)
FROM ({CONFORM_TRANSACTIONS_SQL}) WHERE SOURCE_SYSTEM_ID IS NULL
"""

# File-by-file replay: a keyed row lands when its key is not stored and its file is the first
# (by landing time, then name) to produce the key; null keys always land.
SILVER_REPLAY_BY_FILE_SQL = f"""
WITH c AS ({landed.TYPED_CLAIMS_SQL}), k AS ({landed.TYPED_CONTRACTS_SQL}),
f AS (SELECT file_name, min(received_at) AS file_time FROM claim_rows GROUP BY file_name),
b AS (
  SELECT 'Europe 3' AS CONTRACT_SOURCE_SYSTEM, k.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
    regexp_replace(c.CLAIM_ID, '^[A-Za-z_]+', '') AS SOURCE_SYSTEM_ID,
    CASE WHEN c.CLAIM_TYPE = 2 THEN 'Corporate' WHEN c.CLAIM_TYPE = 1 THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE,
    CASE WHEN contains(c.CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN contains(c.CLAIM_ID, 'RX') THEN 'REINSURANCE' END AS TRANSACTION_DIRECTION,
    c.AMOUNT AS CONFORMED_VALUE, c.DATE_OF_LOSS AS BUSINESS_DATE, c.CREATION_DATE,
    f.file_time AS SYSTEM_TIMESTAMP, d.digest AS NSE_ID, f.file_time, f.file_name AS fname
  FROM c JOIN f USING (file_name)
  LEFT JOIN k ON c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM AND c.CONTRACT_ID = k.CONTRACT_ID
  LEFT JOIN digest_store d ON c.CLAIM_ID = d.claim_id),
fresh AS (
  SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM silver_transactions t WHERE t.SOURCE_SYSTEM_ID = b.SOURCE_SYSTEM_ID
      AND t.CONTRACT_SOURCE_SYSTEM_ID IS NOT DISTINCT FROM b.CONTRACT_SOURCE_SYSTEM_ID)),
ranked AS (
  SELECT *, min((file_time, fname)) OVER (PARTITION BY SOURCE_SYSTEM_ID, CONTRACT_SOURCE_SYSTEM_ID) AS first_file
  FROM fresh)
SELECT {_STORED_COLUMNS} FROM silver_transactions
UNION ALL
SELECT {_STORED_COLUMNS} FROM ranked WHERE SOURCE_SYSTEM_ID IS NULL OR (file_time, fname) = first_file
"""

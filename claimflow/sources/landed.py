"""Landed claim and contract lines, as written and under their declared types.

Landed files keep every field as text. ``typed_claims`` and ``typed_contracts`` apply the declared
schema with the strict parsers of :mod:`claimflow.functions.parsing`: a malformed value becomes
null and never fails the read. Both are plain projections, so Spark prunes unread columns at the
scan and keeps the typing inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.parsing import (
    parse_amount,
    parse_date,
    parse_long,
    parse_timestamp,
)
from claimflow.sources.csv_files import CSV_OPTIONS

CLAIM_TABLE = "claim_rows"
CONTRACT_TABLE = "contract_rows"
DIGEST_TABLE = "digest_store"
LOOKUP_TABLE = "lookup_attempts"
TRANSACTION_TABLE = "silver_transactions"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A landed table with its declared text columns (columns are bound by name)."""
    names = [f.name for f in schemas.schema(ddl).fields]
    return spark.read.parquet(path).select(*names)


def claim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, CLAIM_TABLE), schemas.RAW_CLAIM_DDL)


def contract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, CONTRACT_TABLE), schemas.RAW_CONTRACT_DDL)


def read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A stored Parquet table under its declared schema."""
    names = [f.name for f in schemas.schema(ddl).fields]
    return spark.read.parquet(path).select(*names)


def digest_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, table_path(tables_dir, DIGEST_TABLE), schemas.DIGEST_DDL)


def lookup_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, table_path(tables_dir, LOOKUP_TABLE), schemas.LOOKUP_ATTEMPT_DDL)


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, table_path(tables_dir, TRANSACTION_TABLE), schemas.TRANSACTION_DDL)


def read_csv_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headered CSV files as landed text: every field a string, bound by header name.

    Empty fields are null; quoted ones can hold commas, doubled quotes and line breaks. ``file_name`` comes from the file path and ``received_at`` from the
    file's modification time; ``line_no`` is not known to the CSV reader and stays null.
    """
    df = spark.read.options(header=True, **CSV_OPTIONS).csv(path)
    present = set(df.columns)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        *[(F.nullif(F.col(c), F.lit("")) if c in present else F.lit(None).cast("string")).alias(c) for c in columns],
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def typed_claims(raw: DataFrame, carry=()) -> DataFrame:
    """Claim lines under the declared claim schema; untypable values become null.

    ``carry`` lists further columns (e.g. the written text) to keep in the same projection.
    """
    return raw.select(
        "file_name",
        "line_no",
        "SOURCE_SYSTEM",
        "CLAIM_ID",
        "CONTRACT_SOURCE_SYSTEM",
        parse_long("CONTRACT_ID").alias("CONTRACT_ID"),
        parse_long("CLAIM_TYPE").alias("CLAIM_TYPE"),
        parse_date("DATE_OF_LOSS").alias("DATE_OF_LOSS"),
        parse_amount("AMOUNT").alias("AMOUNT"),
        parse_timestamp("CREATION_DATE").alias("CREATION_DATE"),
        "received_at",
        *carry,
    )


def typed_contracts(raw: DataFrame, carry=()) -> DataFrame:
    """Contract lines under the declared contract schema; untypable values become null."""
    return raw.select(
        "file_name",
        "line_no",
        "SOURCE_SYSTEM",
        parse_long("CONTRACT_ID").alias("CONTRACT_ID"),
        "CONTRACT_TYPE",
        parse_date("INSURED_PERIOD_FROM").alias("INSURED_PERIOD_FROM"),
        parse_date("INSURED_PERIOD_TO").alias("INSURED_PERIOD_TO"),
        parse_timestamp("CREATION_DATE").alias("CREATION_DATE"),
        "received_at",
        *carry,
    )


def read_typed_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_claims(claim_rows(spark, tables_dir))


def read_typed_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_contracts(contract_rows(spark, tables_dir))


# Expected-result SQL (DuckDB, tables registered as views under their names, session time zone UTC)
# stating the typing rules above; the reports' SQL builds on these two. They also carry the written
# text of every declared column as ``raw_<column>``.
TYPED_CLAIMS_SQL = r"""
SELECT file_name, line_no, SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM,
  CASE WHEN regexp_matches(CONTRACT_ID, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(CONTRACT_ID) AS BIGINT) END AS CONTRACT_ID,
  CASE WHEN regexp_matches(CLAIM_TYPE, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(CLAIM_TYPE) AS BIGINT) END AS CLAIM_TYPE,
  CASE WHEN regexp_matches(DATE_OF_LOSS, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
       THEN CAST(try_strptime(DATE_OF_LOSS, '%d.%m.%Y') AS DATE) END AS DATE_OF_LOSS,
  CASE WHEN regexp_matches(AMOUNT, '^[+-]?[0-9]{1,11}(\.[0-9]+)?$') THEN try_cast(AMOUNT AS DECIMAL(16,5)) END AS AMOUNT,
  CASE WHEN regexp_matches(CREATION_DATE, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}$')
       THEN timezone('UTC', try_strptime(CREATION_DATE, '%d.%m.%Y %H:%M')) END AS CREATION_DATE,
  received_at,
  SOURCE_SYSTEM AS raw_SOURCE_SYSTEM, CLAIM_ID AS raw_CLAIM_ID, CONTRACT_SOURCE_SYSTEM AS raw_CONTRACT_SOURCE_SYSTEM,
  CONTRACT_ID AS raw_CONTRACT_ID, CLAIM_TYPE AS raw_CLAIM_TYPE, DATE_OF_LOSS AS raw_DATE_OF_LOSS,
  AMOUNT AS raw_AMOUNT, CREATION_DATE AS raw_CREATION_DATE
FROM claim_rows
"""

TYPED_CONTRACTS_SQL = r"""
SELECT file_name, line_no, SOURCE_SYSTEM,
  CASE WHEN regexp_matches(CONTRACT_ID, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(CONTRACT_ID) AS BIGINT) END AS CONTRACT_ID,
  CONTRACT_TYPE,
  CASE WHEN regexp_matches(INSURED_PERIOD_FROM, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
       THEN CAST(try_strptime(INSURED_PERIOD_FROM, '%d.%m.%Y') AS DATE) END AS INSURED_PERIOD_FROM,
  CASE WHEN regexp_matches(INSURED_PERIOD_TO, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
       THEN CAST(try_strptime(INSURED_PERIOD_TO, '%d.%m.%Y') AS DATE) END AS INSURED_PERIOD_TO,
  CASE WHEN regexp_matches(CREATION_DATE, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}$')
       THEN timezone('UTC', try_strptime(CREATION_DATE, '%d.%m.%Y %H:%M')) END AS CREATION_DATE,
  received_at,
  SOURCE_SYSTEM AS raw_SOURCE_SYSTEM, CONTRACT_ID AS raw_CONTRACT_ID, CONTRACT_TYPE AS raw_CONTRACT_TYPE,
  INSURED_PERIOD_FROM AS raw_INSURED_PERIOD_FROM, INSURED_PERIOD_TO AS raw_INSURED_PERIOD_TO,
  CREATION_DATE AS raw_CREATION_DATE
FROM contract_rows
"""

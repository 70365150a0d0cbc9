"""Declared table schemas.

Landed claim and contract files keep every field as written text; the declared types below are
applied by :mod:`claimflow.sources.landed`. Stored tables (digests, transactions, gold) are read
with their declared schema so that an empty or missing table still has the right columns.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Landed lines: the declared claim and contract columns as text, plus landing metadata.
CLAIM_COLUMNS = [
    "SOURCE_SYSTEM",
    "CLAIM_ID",
    "CONTRACT_SOURCE_SYSTEM",
    "CONTRACT_ID",
    "CLAIM_TYPE",
    "DATE_OF_LOSS",
    "AMOUNT",
    "CREATION_DATE",
]
CONTRACT_COLUMNS = [
    "SOURCE_SYSTEM",
    "CONTRACT_ID",
    "CONTRACT_TYPE",
    "INSURED_PERIOD_FROM",
    "INSURED_PERIOD_TO",
    "CREATION_DATE",
]

RAW_CLAIM_DDL = (
    "file_name string, line_no int, "
    + ", ".join(f"{c} string" for c in CLAIM_COLUMNS)
    + ", received_at timestamp"
)
RAW_CONTRACT_DDL = (
    "file_name string, line_no int, "
    + ", ".join(f"{c} string" for c in CONTRACT_COLUMNS)
    + ", received_at timestamp"
)

# Declared types of the claim and contract files.
CLAIM_DDL = (
    "SOURCE_SYSTEM string, CLAIM_ID string, CONTRACT_SOURCE_SYSTEM string, CONTRACT_ID bigint, "
    "CLAIM_TYPE bigint, DATE_OF_LOSS date, AMOUNT decimal(16,5), CREATION_DATE timestamp"
)
CONTRACT_DDL = (
    "SOURCE_SYSTEM string, CONTRACT_ID bigint, CONTRACT_TYPE string, INSURED_PERIOD_FROM date, "
    "INSURED_PERIOD_TO date, CREATION_DATE timestamp"
)

# Required columns, in declared order. CLAIM_TYPE and CONTRACT_TYPE are optional.
CLAIM_REQUIRED = [
    "SOURCE_SYSTEM",
    "CLAIM_ID",
    "CONTRACT_SOURCE_SYSTEM",
    "CONTRACT_ID",
    "DATE_OF_LOSS",
    "AMOUNT",
    "CREATION_DATE",
]
CONTRACT_REQUIRED = [
    "SOURCE_SYSTEM",
    "CONTRACT_ID",
    "INSURED_PERIOD_FROM",
    "INSURED_PERIOD_TO",
    "CREATION_DATE",
]

# Digest table: one row per claim id.
DIGEST_DDL = (
    "claim_id string, digest string, digest_enc string, type string, key string, "
    "stored_timestamp timestamp, processed_date timestamp"
)
DIGEST_REQUIRED = ["claim_id", "digest", "stored_timestamp", "processed_date"]

# Conformed (silver) transactions.
TRANSACTION_COLUMNS = [
    "CONTRACT_SOURCE_SYSTEM",
    "CONTRACT_SOURCE_SYSTEM_ID",
    "SOURCE_SYSTEM_ID",
    "TRANSACTION_TYPE",
    "TRANSACTION_DIRECTION",
    "CONFORMED_VALUE",
    "BUSINESS_DATE",
    "CREATION_DATE",
    "SYSTEM_TIMESTAMP",
    "NSE_ID",
]
TRANSACTION_DDL = (
    "CONTRACT_SOURCE_SYSTEM string, CONTRACT_SOURCE_SYSTEM_ID bigint, SOURCE_SYSTEM_ID string, "
    "TRANSACTION_TYPE string, TRANSACTION_DIRECTION string, CONFORMED_VALUE decimal(16,5), "
    "BUSINESS_DATE date, CREATION_DATE timestamp, SYSTEM_TIMESTAMP timestamp, NSE_ID string"
)
# The transaction merge key: SOURCE_SYSTEM_ID must match by value, the contract id also
# matches null to null.
TRANSACTION_MERGE_KEY = ["SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID"]

# Gold export: the transactions plus integer load-date partition columns.
GOLD_PARTITIONS = ["year", "month", "day"]
GOLD_DDL = TRANSACTION_DDL + ", year int, month int, day int"

# Lookup service request log.
LOOKUP_ATTEMPT_DDL = (
    "request_id bigint, claim_id string, url string, attempt int, http_status int, body string, "
    "error string, requested_at timestamp, elapsed_ms int"
)


def schema(ddl: str) -> StructType:
    """A ``StructType`` from one of the DDL strings above."""
    return StructType.fromDDL(ddl)

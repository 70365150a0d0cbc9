"""Corrections of stored tables, on small tables made up for the tests."""

import datetime as dt

import pandas as pd

from claimflow import schemas
from claimflow.functions.md4 import md4_hex_values
from claimflow.plans import corrections, gold, migration
from claimflow.sources import tables

NOON = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)


def md4(text):
    return md4_hex_values(pd.Series([text]))[0]


def transactions(spark, rows, path):
    """Stored rows of (digits, direction, digest), each pair of rows in a load of its own."""
    values = [("Europe 3", k, digits, "Private", direction, None, None, None, NOON, digest) for k, (digits, direction, digest) in enumerate(rows)]
    stored = spark.createDataFrame(values, schemas.TRANSACTION_DDL)
    tables.create_from(stored, path, (stored.CONTRACT_SOURCE_SYSTEM_ID / 2).cast("int").cast("string"))


def digests(spark, rows, path):
    tables.create_from(spark.createDataFrame([(i, d, "hex", "MD4", "", NOON, NOON) for i, d in rows], schemas.DIGEST_DDL), path)


def stored_digests(spark, path, ddl, columns):
    return sorted(map(tuple, tables.read_table(spark, path, ddl).select(*columns).collect()), key=repr)


def test_wrong_digests_are_replaced_where_one_id_fits(spark, scratch_dir):
    digest_table, silver = f"{scratch_dir}/digests", f"{scratch_dir}/silver"
    # CL_3 and RX_3 share both digits and a wrong digest, so no transaction can tell them apart.
    digests(spark, [("CL_1", "bad"), ("CL_2", md4("CL_2")), ("CL_3", "shared"), ("RX_3", "shared"), ("CL_4", "shared")], digest_table)
    transactions(
        spark,
        [("1", None, "bad"), ("1", None, "BAD"), ("2", None, md4("CL_2")), ("3", None, "shared"), ("4", None, "shared"),
         ("1", None, None), (None, None, "bad"), ("1", None, "bad")],
        silver,
    )
    want = [md4("CL_1"), "BAD", md4("CL_2"), "shared", md4("CL_4"), None, "bad", md4("CL_1")]
    for _ in range(2):
        corrections.correct_digests(digest_table, silver, spark)
        rows = stored_digests(spark, silver, schemas.TRANSACTION_DDL, ["CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID"])
        assert rows == list(enumerate(want))
        ids = ["CL_1", "CL_2", "CL_3", "CL_4", "RX_3"]
        assert stored_digests(spark, digest_table, schemas.DIGEST_DDL, ["claim_id", "digest"]) == [(i, md4(i)) for i in ids]


def test_erased_claims_leave_no_trace(spark, scratch_dir):
    claims, digest_table, silver, target = (f"{scratch_dir}/{name}" for name in ("claims", "digests", "silver", "gold"))
    lines = [("f", k, None, i, None, None, None, None, None, None, NOON) for k, i in enumerate(["CL_1", "CL_1", "CL_2", None, "cl_1"])]
    tables.create_from(spark.createDataFrame(lines, schemas.RAW_CLAIM_DDL), claims)
    digests(spark, [("CL_1", "Old"), ("RX_1", "other")], digest_table)
    transactions(
        spark,
        [("1", "COINSURANCE", "oLD"), ("9", None, md4("CL_1").upper()), ("1", "COINSURANCE", None), ("1", "REINSURANCE", None),
         ("1", None, None), ("1", "COINSURANCE", "other"), (None, "COINSURANCE", None), ("7", None, None)],
        silver,
    )
    requests = spark.createDataFrame([("CL_1",), ("CL_1",), (None,), ("AB7",)], "CLAIM_ID string")
    for _ in range(2):
        corrections.erase_claims(requests, claims, digest_table, silver, target, dt.date(2024, 1, 2))
        key = ["CONTRACT_SOURCE_SYSTEM_ID"]
        assert stored_digests(spark, silver, schemas.TRANSACTION_DDL, key) == [(3,), (4,), (5,), (6,)]
        assert gold.read_gold(spark, target).count() == 4
        assert stored_digests(spark, claims, schemas.RAW_CLAIM_DDL, ["line_no"]) == [(2,), (3,), (4,)]
        assert stored_digests(spark, digest_table, schemas.DIGEST_DDL, ["claim_id"]) == [("RX_1",)]


def test_tables_of_inferred_types_are_taken_over(spark, scratch_dir):
    ddl = "CONTRACT_SOURCE_SYSTEM string, CONTRACT_SOURCE_SYSTEM_ID int, SOURCE_SYSTEM_ID string, TRANSACTION_TYPE string, TRANSACTION_DIRECTION string, CONFORMED_VALUE double, BUSINESS_DATE string, CREATION_DATE string, SYSTEM_TIMESTAMP timestamp, NSE_ID string"
    row = ("Europe 3", 7, "007", "Private", None, 9999999999.12345, "2024-02-29", "2024-02-29 23:59:58", NOON, "d")
    old = spark.createDataFrame([row, row, (None,) * 10], ddl)
    new = migration.migrate_transactions(old, f"{scratch_dir}/new")
    assert new.schema.simpleString() == schemas.schema(schemas.TRANSACTION_DDL).simpleString()
    got = new.selectExpr("string(CONFORMED_VALUE)", "string(BUSINESS_DATE)", "string(CREATION_DATE)", "CONTRACT_SOURCE_SYSTEM_ID").collect()
    want = ("9999999999.12345", "2024-02-29", "2024-02-29 23:59:58", 7)
    assert sorted(map(tuple, got), key=repr) == [want, want, (None,) * 4]

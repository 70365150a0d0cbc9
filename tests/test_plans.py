"""Physical plans: pruned scans, equi-joins only, Python only where MD4 or the model needs it."""

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.plans import digests, transactions
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conform_prunes_contract_and_digest_columns(spark):
    df = transactions.conform_transactions(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "struct<SOURCE_SYSTEM:string,CONTRACT_ID:string>" in plan
    assert "struct<claim_id:string,digest:string>" in plan


def test_digest_audit_digests_once_and_finds_wrong_digests(spark, scratch_dir):
    # Made-up digests: MD4 of "abc" in capitals is right, the others are not.
    right = "A448017AAF21D8525FC10AE87AA6729D"
    rows = [("abc", right), ("abd", right), ("abe", None), (None, None)]
    stored = spark.createDataFrame(rows, "claim_id string, digest string")
    names = [f.name for f in schemas.schema(schemas.DIGEST_DDL).fields]
    for f in schemas.schema(schemas.DIGEST_DDL).fields:
        if f.name not in stored.columns:
            stored = stored.withColumn(f.name, F.lit(None).cast(f.dataType))
    stored.select(names).write.parquet(f"{scratch_dir}/digest_store.parquet")
    audit = digests.digest_audit(spark, scratch_dir)
    assert _plan(audit).count("ArrowEvalPython") == 1
    assert {r.claim_id for r in audit.collect()} == {"abd", "abe"}

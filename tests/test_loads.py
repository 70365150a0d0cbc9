"""Loads and table behaviour on small rows built here, plus laws checked on the test tables."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators.merge import insert_new_rows, upsert_rows
from claimflow.operators.ranking import top_ranked_values
from claimflow.plans import digests, gold, repairs, transactions
from claimflow.plans.digests import ingest_digests
from claimflow.sources import landed, tables
from claimflow.streaming import jobs
from tests.compare import rows_of_spark
from tests.conftest import data_dir

AS_OF = dt.datetime(2024, 3, 15, 12, 0, tzinfo=dt.timezone.utc)


def _txn(spark, rows):
    return spark.createDataFrame(
        [("Europe 3", c, s, "Private", None, None, None, None, None, n) for s, c, n in rows],
        schemas.TRANSACTION_DDL,
    )


def test_insert_only_merge_rules(spark):
    stored = _txn(spark, [("7", 1, "old"), ("8", None, "old"), (None, 2, "old")])
    batch = _txn(
        spark,
        [
            ("7", 1, "new"),  # stored key: dropped, stored row untouched
            ("8", None, "new"),  # null contract id matches null
            ("8", 3, "new"),  # different contract id: new key
            ("9", 1, "a"), ("9", 1, "b"),  # new key twice in one batch: both inserted
            (None, 2, "x"),  # null source id never matches
        ],
    )
    new = insert_new_rows(batch, stored, schemas.TRANSACTION_MERGE_KEY, ["CONTRACT_SOURCE_SYSTEM_ID"])
    got = sorted((r["SOURCE_SYSTEM_ID"] or "", r["CONTRACT_SOURCE_SYSTEM_ID"] or 0, r["NSE_ID"]) for r in new.collect())
    assert got == [("", 2, "x"), ("8", 3, "new"), ("9", 1, "a"), ("9", 1, "b")]


def test_upsert_replaces_matched_keys(spark):
    stored = _txn(spark, [("7", 1, "old"), ("8", None, "old"), ("5", 5, "keep")])
    batch = _txn(spark, [("7", 1, "new"), ("8", None, "new")])
    out = upsert_rows(batch, stored, schemas.TRANSACTION_MERGE_KEY, ["CONTRACT_SOURCE_SYSTEM_ID"])
    assert sorted(r["NSE_ID"] for r in out.collect()) == ["keep", "new", "new"]


def _loads(spark, table):
    return sorted((r.load, r.x) for r in tables.read_loads(spark, table, "x int").collect())


def test_loads_replace_only_themselves(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert tables.read_table(spark, table, "x int").isEmpty()
    assert tables.append_rows(df, table, "a") == 2
    # A load that fails part-way leaves nothing behind, and goes through when it runs again.
    with pytest.raises(Exception, match="boom"):
        tables.append_rows(df.select(F.expr("if(x = 2, raise_error('boom'), x)").cast("int").alias("x")), table, "b")
    assert _loads(spark, table) == [("a", 1), ("a", 2)]
    for _ in range(2):
        assert tables.append_rows(df.where("x = 1"), table, "b") == 1
        assert _loads(spark, table) == [("a", 1), ("a", 2), ("b", 1)]
    assert [r.x for r in tables.read_table(spark, table, "x int", without="a").collect()] == [1]


def test_rewrite_changes_only_the_named_loads(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    tables.create_from(spark.range(9).selectExpr("cast(id as int) as x"), table, F.expr("cast(x div 3 as string)"))
    untouched = {name: os.stat(f"{table}/load=2/{name}").st_mtime_ns for name in os.listdir(f"{table}/load=2")}
    rows = tables.read_loads(spark, table, "x int").where("load in ('0', '1') and x = 4")
    tables.rewrite_loads(rows, table, ["0", "1"])
    assert _loads(spark, table) == [("1", 4), ("2", 6), ("2", 7), ("2", 8)]
    assert untouched == {name: os.stat(f"{table}/load=2/{name}").st_mtime_ns for name in os.listdir(f"{table}/load=2")}


def test_checked_write_refuses_nulls_and_skips_empty(spark, scratch_dir):
    table = f"{scratch_dir}/d"
    bad = spark.createDataFrame([("a", None)], "claim_id string, digest string")
    with pytest.raises(Exception, match="required column digest is null"):
        tables.append_rows(bad, table, required=["claim_id", "digest"])
    empty = spark.createDataFrame([], "claim_id string, digest string")
    assert tables.append_rows(empty, table, required=["claim_id"]) == 0
    assert not glob.glob(f"{table}/load=*")


def test_digest_ingest_laws(spark, scratch_dir):
    # Made-up claim ids for the test, including a null, repeats and look-alike spellings.
    claims = spark.createDataFrame(
        [("CL_1",), ("CL_1",), (" CL_1",), ("cl_1",), (None,), ("Ü_2",)], "CLAIM_ID string"
    )
    table = f"{scratch_dir}/digests"
    tables.create_from(
        spark.createDataFrame([("CL_1", "stored", None, None, None, AS_OF, AS_OF)], schemas.DIGEST_DDL), table
    )
    report = ingest_digests(claims, table, AS_OF)
    assert report["rejected_null_ids"] == 1 and report["inserted"] == 3
    again = ingest_digests(claims, table, AS_OF + dt.timedelta(hours=1))
    assert again["inserted"] == 0
    rows = {r["claim_id"]: r for r in tables.read_table(spark, table, schemas.DIGEST_DDL).collect()}
    assert set(rows) == {"CL_1", " CL_1", "cl_1", "Ü_2"}
    assert rows["CL_1"]["digest"] == "stored"
    assert rows["cl_1"]["type"] == "MD4" and rows["cl_1"]["key"] == "" and len(rows["cl_1"]["digest"]) == 32


def test_digest_ingest_writes_nothing_without_new_ids(spark, scratch_dir):
    claims = spark.createDataFrame([(None,)], "CLAIM_ID string")
    table = f"{scratch_dir}/never"
    assert ingest_digests(claims, table, AS_OF) == {"rejected_null_ids": 1, "inserted": 0}
    assert not glob.glob(f"{table}/load=*")


def test_silver_load_rerun_adds_only_null_keys(spark):
    folder = data_dir("sf0.001")
    once = transactions.silver_load(spark, folder).count()
    twice = transactions.silver_load_rerun(spark, folder).count()
    batch = transactions.conform_transactions(spark, folder)
    assert twice - once == batch.where(F.col("SOURCE_SYSTEM_ID").isNull()).count()


def test_upsert_latest_is_idempotent(spark):
    folder = data_dir("odd")
    claims = landed.read_typed_claims(spark, folder)
    batch = transactions.conform_lines(
        transactions.latest_claim_lines(claims), landed.read_typed_contracts(spark, folder),
        landed.digest_store(spark, folder), AS_OF,
    )
    table = f"{spark.conf.get('spark.checkpoint.dir')}/upsert-test"
    transactions.start_transaction_table(spark, folder, table, by_month=True)
    first = sorted(map(tuple, transactions.upsert_batch(batch, table).collect()), key=repr)
    second = sorted(map(tuple, transactions.upsert_batch(batch, table).collect()), key=repr)
    assert first == second


def test_publish_keeps_only_last_date_and_refuses_own_source(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = gold.gold_republish(spark, folder)
    parts = {(r.year, r.month, r.day) for r in out.select("year", "month", "day").distinct().collect()}
    assert parts == {(2024, 3, 15)}
    assert out.count() == landed.silver_transactions(spark, folder).count()
    target = f"{scratch_dir}/gold"
    gold.publish(landed.silver_transactions(spark, folder), target, dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        gold.publish(gold.read_gold(spark, target), target, dt.date(2024, 1, 2))
    with pytest.raises(ValueError):
        gold.publish(gold.read_gold(spark, f"{target}/year=2024"), f"file:{target}", dt.date(2024, 1, 2))
    check = gold.silver_gold_reconcile(spark, folder).first()
    assert check["matches"] and check["silver_rows"] == check["gold_rows"]


def test_salted_top_values_match_plain_ranking(spark):
    # Made-up values: one hot key with many rows and ties, and small keys.
    rows = [(1, v % 37) for v in range(2000)] + [(2, 5), (2, 5), (2, 4), (2, 1), (3, 9)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = sorted(top_ranked_values(df, ["k"], "v", 3, buckets=4).select("k", "v", "rank").collect())
    plain = df.selectExpr("k", "v", "rank() OVER (PARTITION BY k ORDER BY v DESC) AS rank").where("rank <= 3")
    want = sorted(plain.distinct().collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_digest_table_rerun_equals_single_run(spark):
    folder = data_dir("sf0.001")
    once = sorted(r["claim_id"] for r in digests.digest_ingest(spark, folder).collect())
    twice = sorted(r["claim_id"] for r in digests.digest_ingest_rerun(spark, folder).collect())
    assert once == twice and len(once) == len(set(once))


def test_csv_files_conform_like_landed_lines(spark, scratch_dir):
    # Made-up lines: reordered columns, a quoted comma, an empty and a missing field, a malformed amount.
    with open(f"{scratch_dir}/claims.csv", "w") as f:
        f.write("CLAIM_ID,SOURCE_SYSTEM,CONTRACT_SOURCE_SYSTEM,CONTRACT_ID,DATE_OF_LOSS,AMOUNT,CREATION_DATE\n")
        f.write('CL_1,"A, B",S,7,14.02.2021,12.5,17.01.2022 14:45\nRX_2,A,S,,,"1,5",\n')
    with open(f"{scratch_dir}/contracts.csv", "w") as f:
        f.write("SOURCE_SYSTEM,CONTRACT_ID\nS,7\n")
    stored = spark.createDataFrame([], schemas.DIGEST_DDL)
    rows = transactions.conform_csv_files(spark, f"{scratch_dir}/claims.csv", f"{scratch_dir}/contracts.csv", stored)
    got = {r.SOURCE_SYSTEM_ID: (r.CONTRACT_SOURCE_SYSTEM_ID, r.TRANSACTION_TYPE, r.CONFORMED_VALUE, r.BUSINESS_DATE)
           for r in rows.collect()}
    assert got == {"1": (7, "Unknown", 12.5, dt.date(2021, 2, 14)), "2": (None, "Unknown", None, None)}


def test_repairs_change_nothing_the_second_time(spark, scratch_dir):
    folder = data_dir("odd")
    stored, table = landed.silver_transactions(spark, folder), f"{scratch_dir}/silver"
    transactions.start_transaction_table(spark, folder, table, by_month=True)
    conformed = transactions.conform_transactions(spark, folder)
    digest_rows = landed.digest_store(spark, folder)
    for repair, found in [(repairs.relink_contracts, conformed), (repairs.backfill_digests, digest_rows)]:
        once = rows_of_spark(repair(table, found))
        files = sorted(glob.glob(f"{table}/load=*/*.parquet"))
        assert rows_of_spark(repair(table, found)) == once and len(once) == stored.count()
        assert sorted(glob.glob(f"{table}/load=*/*.parquet")) == files


def test_stopped_stream_goes_on_where_it_was(spark, scratch_dir):
    lines = landed.claim_rows(spark, data_dir("sf0.001")).where("CLAIM_ID IS NOT NULL").limit(60).collect()
    schema = schemas.schema(schemas.RAW_CLAIM_DDL)
    for i in range(3):
        spark.createDataFrame(lines[20 * i : 20 * i + 20], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        if i != 1:  # the second landing waits while the stream is down
            table = jobs.stream_digest_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/digests", f"{scratch_dir}/progress")
    ids = {line.CLAIM_ID for line in lines}
    assert sorted(row.claim_id for row in table.collect()) == sorted(ids)
    assert len(glob.glob(f"{scratch_dir}/digests/load=*")) <= 3

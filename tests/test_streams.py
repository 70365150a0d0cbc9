"""Streams over several landings that wait at once, on small lines made up for the test."""

import datetime as dt
import glob

import pytest

from claimflow import schemas
from claimflow.plans import digests as digest_plans
from claimflow.plans import transactions
from claimflow.sources import landed
from claimflow.streaming import jobs

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def claim(number, claim_id, created, day):
    return (f"f{day}", number, "s", claim_id, "s", None, "1", None, "1.5", created, START + dt.timedelta(day))


@pytest.fixture()
def land(spark, scratch_dir):
    def write(*landings, ddl=schemas.RAW_CLAIM_DDL):
        for rows in landings:
            spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        return f"{scratch_dir}/landing"

    return write


def loads(table):
    return len(glob.glob(f"{table}/load=*"))


def test_transactions_of_a_backlog_load_landing_by_landing(spark, scratch_dir, land):
    folder = land(
        [claim(1, "CL_1", None, 0), claim(2, "CL_1", None, 0), claim(3, None, None, 0)],
        [claim(1, "CL_1", None, 1), claim(2, "CL_2", None, 1)],
        [claim(1, "CL_2", None, 2), claim(2, "CL_3", None, 2), claim(3, None, None, 2)],
    )
    contracts = landed.typed_contracts(spark.createDataFrame([], schemas.RAW_CONTRACT_DDL))
    digests = spark.createDataFrame([], schemas.DIGEST_DDL)
    rows = jobs.stream_silver_load(spark, folder, contracts, digests, f"{scratch_dir}/table", f"{scratch_dir}/progress")
    assert sorted(row.SOURCE_SYSTEM_ID or "" for row in rows.collect()) == ["", "", "1", "1", "2", "3"]
    assert loads(f"{scratch_dir}/table") == 1


def test_late_lines_of_a_backlog_are_judged_by_their_landing(spark, scratch_dir, land):
    folder = land(
        [claim(1, "CL_1", "10.01.2024 05:10", 0), claim(2, "CL_2", "01.01.2024 05:10", 0)],
        [claim(1, "CL_3", "08.01.2024 05:10", 1), claim(2, "CL_4", "08.01.2024 05:09", 1), claim(3, "CL_5", "12.01.2024 00:00", 1)],
        [claim(1, "CL_6", "10.01.2024 00:00", 2), claim(2, "CL_7", "09.01.2024 23:59", 2)],
    )
    tables = [f"{scratch_dir}/{name}" for name in ("counts", "watermarks", "progress")]

    def counted():
        rows = jobs.stream_hourly_claim_counts(spark, folder, *tables).collect()
        return sorted((row.window_start.strftime("%d %H"), row.claim_lines) for row in rows)

    kept = [("01 05", 1), ("08 05", 1), ("10 00", 1), ("10 05", 1), ("12 00", 1)]
    assert counted() == kept
    assert loads(tables[0]) == 1
    land([claim(1, "CL_8", "09.01.2024 23:59", 3), claim(2, "CL_9", "12.01.2024 00:30", 3)])
    assert counted() == [*kept[:-1], ("12 00", 2)]


def test_a_backlog_is_digested_at_once(spark, scratch_dir, land):
    folder = land(*([claim(1, f"CL_{day // 2}", None, day)] for day in range(4)))
    rows = jobs.stream_digest_ingest(spark, folder, f"{scratch_dir}/digests", f"{scratch_dir}/progress")
    assert sorted(row.claim_id for row in rows.collect()) == ["CL_0", "CL_1"]
    assert loads(f"{scratch_dir}/digests") == 1


def test_first_sightings_in_a_backlog(spark, scratch_dir, land):
    folder = land(*([claim(1, f"CL_{day // 2}", None, day)] for day in range(4)))
    rows = jobs.stream_first_seen_claims(spark, folder, f"{scratch_dir}/seen", f"{scratch_dir}/progress")
    assert sorted((row.CLAIM_ID, row.file_name) for row in rows.collect()) == [("CL_0", "f0"), ("CL_1", "f2")]
    assert loads(f"{scratch_dir}/seen") == 1


def test_first_sightings_are_read_as_stored(spark, scratch_dir, land):
    tables = [f"{scratch_dir}/{name}" for name in ("seen", "progress")]
    jobs.stream_first_seen_claims(spark, land([claim(1, "CL_1", None, 0), claim(2, "CL_1", None, 0)]), *tables)
    rows = jobs.stream_first_seen_claims(spark, land([claim(1, "CL_1", None, 1), claim(2, "CL_2", None, 1)]), *tables)
    assert sorted((row.CLAIM_ID, row.file_name, row.line_no) for row in rows.collect()) == [("CL_1", "f0", 1), ("CL_2", "f1", 2)]
    assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_responses_in_a_backlog(spark, scratch_dir, land):
    names = schemas.schema(schemas.LOOKUP_ATTEMPT_DDL).names
    some = {"claim_id": "CL_1", "url": "made-up", "http_status": 200, "requested_at": START, "elapsed_ms": 5}
    attempts = [some | {"request_id": n, "attempt": n, "body": '{"Digest": "d%d"}' % n} for n in (1, 2, 3)]
    folder = land(*([tuple(map(row.get, names))] for row in attempts), ddl=schemas.LOOKUP_ATTEMPT_DDL)
    rows = jobs.stream_lookup_digests(spark, folder, f"{scratch_dir}/digests", f"{scratch_dir}/progress")
    assert [(row.claim_id, row.digest) for row in rows.collect()] == [("CL_1", "d1")]
    assert loads(f"{scratch_dir}/digests") == 1


def test_response_bodies_are_parsed_once(spark):
    records = digest_plans.successful_lookups(spark.createDataFrame([], schemas.LOOKUP_ATTEMPT_DDL))
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_claims_of_a_backlog_wait_together(spark, scratch_dir, land):
    folder = land(*([claim(1, f"CL_{day}", None, day)] for day in range(10)))
    spark.createDataFrame([], schemas.RAW_CONTRACT_DDL).write.parquet(f"{scratch_dir}/contracts")
    digests = spark.createDataFrame([], schemas.DIGEST_DDL)
    rows = jobs.stream_load_awaiting_contracts(spark, folder, f"{scratch_dir}/contracts", digests, f"{scratch_dir}/tables")
    assert sorted(row.SOURCE_SYSTEM_ID for row in rows.collect()) == [str(day) for day in range(10)]
    assert loads(f"{scratch_dir}/tables/batches") == 1


def test_found_contracts_are_not_joined_again(spark, scratch_dir, land, monkeypatch):
    monkeypatch.setattr(transactions, "match_contracts", None)
    folder = land([claim(1, "CL_1", None, 0)[:5] + ("7",) + claim(1, "CL_1", None, 0)[6:], claim(2, "CL_2", None, 0)])
    names = schemas.schema(schemas.RAW_CONTRACT_DDL).names
    some = {"file_name": "k", "line_no": 1, "SOURCE_SYSTEM": "s", "CONTRACT_ID": " 07", "received_at": START}
    contracts = [tuple(map((some | {"line_no": n}).get, names)) for n in (1, 2)]
    spark.createDataFrame(contracts, schemas.RAW_CONTRACT_DDL).write.parquet(f"{scratch_dir}/contracts")
    digests = spark.createDataFrame([], schemas.DIGEST_DDL)
    rows = jobs.stream_load_awaiting_contracts(spark, folder, f"{scratch_dir}/contracts", digests, f"{scratch_dir}/tables")
    assert sorted((row.SOURCE_SYSTEM_ID, row.CONTRACT_SOURCE_SYSTEM_ID) for row in rows.collect()) == [("1", 7), ("2", None)]

"""Claims that wait for their contracts, on small landings made up for the test."""

import datetime as dt

from claimflow import schemas
from claimflow.streaming.jobs import stream_load_awaiting_contracts

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_claims_take_contracts_that_land_in_time(spark, scratch_dir):
    claims, contracts, folder = (f"{scratch_dir}/{name}" for name in ("claims", "contracts", "tables"))

    def land(path, ddl, rows):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(path)

    def claim(number, contract, day):
        return ("f", number, "s", f"CL_{number}", "s", contract, "1", None, "1.5", None, START + dt.timedelta(day))

    def contract(number, day):
        return ("k", 1, "s", number, None, None, None, None, START + dt.timedelta(day))

    def loaded():
        digests = spark.createDataFrame([], schemas.DIGEST_DDL)
        rows = stream_load_awaiting_contracts(spark, claims, contracts, digests, folder)
        return sorted((row.SOURCE_SYSTEM_ID, row.CONTRACT_SOURCE_SYSTEM_ID) for row in rows.collect())

    land(claims, schemas.RAW_CLAIM_DDL, [claim(1, "10", 0), claim(2, "20", 0), claim(3, "30", 5), claim(3, "30", 5), claim(4, None, 5)])
    land(contracts, schemas.RAW_CONTRACT_DDL, [contract("30", 1), contract("30", 2)])
    before = [("1", None), ("2", None), ("3", 30), ("3", 30), ("4", None)]
    assert loaded() == before
    assert loaded() == before
    land(contracts, schemas.RAW_CONTRACT_DDL, [contract("10", 90), contract("30", 90)])
    assert loaded() == [("1", 10), *before[1:]]
    land(contracts, schemas.RAW_CONTRACT_DDL, [contract("20", 91), contract("10", 91)])
    assert loaded() == [("1", 10), *before[1:]]

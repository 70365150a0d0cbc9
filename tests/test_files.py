"""CSV files and archived records as users have them. All lines are made up for the test."""

import datetime as dt
import json
import os

import pytest

from claimflow import schemas
from claimflow.plans.archive import restore_digests
from claimflow.plans.refresh import first_run
from claimflow.sources import tables
from claimflow.sources.csv_files import import_new_files

AS_OF = dt.datetime(2024, 3, 15, 12, 0, tzinfo=dt.timezone.utc)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def test_import_takes_each_file_once(spark, scratch_dir):
    landing, progress = f"{scratch_dir}/landing", f"{scratch_dir}/progress"

    def run():
        stored = import_new_files(spark, landing, f"{scratch_dir}/lines", f"{scratch_dir}/rejected", progress, ["ID", "NOTE", "KIND"], ["KIND"])
        return sorted(map(tuple, stored.collect()))

    write(f"{landing}/2023/a 1.csv", 'ID,NOTE,KIND\n1,"two\nlines, and ""quotes""",x\n2," outer ",\n3,"",y\n')
    first = [("2023/a 1.csv", 2, "1", 'two\nlines, and "quotes"', "x"), ("2023/a 1.csv", 3, "2", " outer ", None), ("2023/a 1.csv", 4, "3", None, "y")]
    assert run() == first
    assert run() == first
    write(f"{landing}/2024/b.csv", "\ufeffextra,note,id\r\n,n,4\r\n")
    write(f"{landing}/2024/c.csv", "ID,KIND\n5,x\n")
    write(f"{landing}/2024/empty.csv", "")
    assert run() == [*first, ("2024/b.csv", 2, "4", "n", None)]
    rejected = tables.read_table(spark, f"{scratch_dir}/rejected", "file_name string, missing_columns array<string>")
    assert [tuple(row) for row in rejected.collect()] == [("2024/c.csv", ["NOTE"])]


def test_first_run_creates_all_tables(spark, scratch_dir):
    write(f"{scratch_dir}/claims/a.csv", f'{",".join(schemas.CLAIM_COLUMNS)}\nS,"CL_1\n",K,7,2,14.02.2021,12.5,17.01.2022 14:45\nS,"CL_""2,",K,8,,,,\n,,,,,,,\n')
    write(f"{scratch_dir}/contracts/a.csv", f'{",".join(schemas.CONTRACT_COLUMNS)}\nK,7,Direct,,,\nK,7,Direct,,,\n')
    rows = first_run(spark, f"{scratch_dir}/claims", f"{scratch_dir}/contracts", f"{scratch_dir}/tables", AS_OF).collect()
    found = sorted((row.SOURCE_SYSTEM_ID or "", row.CONTRACT_SOURCE_SYSTEM_ID, row.year, row.NSE_ID is None) for row in rows)
    assert found == [("", None, 2024, True), ('"2,', None, 2024, False), ("1\n", 7, 2024, False), ("1\n", 7, 2024, False)]
    assert tables.read_table(spark, f"{scratch_dir}/tables/digest_store", schemas.DIGEST_DDL).count() == 2


def archive(folder, *records):
    names = ("claim_id", "Digest", "DigestEnc", "Type", "Key", "stored_timestamp")
    write(f"{folder}/part.json", "".join(json.dumps(dict(zip(names, record))) + "\n" for record in records))
    return folder


def test_digests_are_restored_from_the_earliest_record(spark, scratch_dir):
    stored = archive(
        f"{scratch_dir}/stored", ("CL_1", "a", "hex", "MD4", None, "2025-01-01T02:00:00"), ("cl_1\n", "b", None, None, "", "2025-01-01T02:00:00.120000"),
    )
    responses = archive(
        f"{scratch_dir}/responses", ("CL_1", "A", "hex", "MD4", None, "2025-01-01T02:00:00"), ("cl_1\n", "c", None, None, "", "2025-01-01T02:00:00.119999"),
        ("Ü", "d", "hex", "MD4", "", "2025-01-01T03:00:00+01:00"),
    )
    rows = restore_digests(spark, [stored, responses], f"{scratch_dir}/digests", AS_OF)
    found = {row.claim_id: (row.digest, row.key, row.stored_timestamp.microsecond) for row in rows.collect()}
    assert found == {"CL_1": ("a", None, 0), "cl_1\n": ("c", "", 119999), "Ü": ("d", "", 0)}
    assert rows.where("stored_timestamp = timestamp'2025-01-01 02:00:00Z'").count() == 2


@pytest.mark.parametrize("record", [("CL_2", None, None, None, None, "2025-01-01T02:00:00"), ("CL_2", "a", None, None, None, "yesterday")])
def test_an_unusable_record_stops_the_restore(spark, scratch_dir, record):
    whole = ("CL_2", "b", None, None, None, "2025-01-01T02:00:00")
    folder = archive(f"{scratch_dir}/archive", record, *([whole] if record[1] else []))
    with pytest.raises(Exception, match="is null, nothing was written"):
        restore_digests(spark, [folder], f"{scratch_dir}/digests", AS_OF)
    assert tables.read_table(spark, f"{scratch_dir}/digests", schemas.DIGEST_DDL).isEmpty()

"""Lookups of keys from a service, here a made-up transport without a network."""

import os
import threading
import time

import pandas as pd

import pytest

from claimflow import schemas
from claimflow.operators.enrich import _fetch_partition
from claimflow.plans.digests import log_lookups, successful_lookups
from claimflow.sources import tables


def test_requests_of_one_task_overlap():
    busy, most, lock = 0, 0, threading.Lock()

    def slow(url, timeout):
        nonlocal busy, most
        with lock:
            busy += 1
            most = max(most, busy)
        time.sleep(0.05)
        with lock:
            busy -= 1
        return (200, '{"Digest": "d"}', None) if "value=a" in url else (503, None, "HTTP 503")

    keys = pd.DataFrame({"id": ["a1", "a2", "b1", "a3"]})
    (log,) = _fetch_partition(iter([keys]), "id", "made-up", lambda: slow, 3, 1.0, concurrent=4)
    assert most > 1
    assert log.groupby("claim_id").size().to_dict() == {"a1": 1, "a2": 1, "a3": 1, "b1": 3}
    assert list(log["claim_id"].drop_duplicates()) == ["a1", "a2", "b1", "a3"]


def test_a_lost_task_sends_no_logged_key_again(spark, scratch_dir):
    """A made-up service writes down each request; its task is lost from the 120th on, until the service is mended."""
    requests, mended, log = f"{scratch_dir}/requests", f"{scratch_dir}/mended", f"{scratch_dir}/log"

    def service():
        def get(url, timeout):
            with open(requests, "a") as written:
                written.write(url.rpartition("=")[2] + "\n")
            with open(requests) as written:
                if sum(1 for _ in written) >= 120 and not os.path.exists(mended):
                    raise KeyboardInterrupt("made-up loss of the task")
            return 200, '{"Digest": "d"}', None

        return get

    def sent():
        with open(requests) as written:
            return written.read().split()

    keys = spark.createDataFrame([(f"id{k % 200}",) for k in range(400)] + [(None,)], "id string")
    settings = dict(transport_factory=service, partitions=2, blocks=8)
    with pytest.raises(Exception, match="made-up loss of the task"):
        log_lookups(keys, "id", log, **settings)
    logged = {row.claim_id for row in tables.read_table(spark, log, schemas.LOOKUP_ATTEMPT_DDL).collect()}
    before = sent()
    assert 80 <= len(logged) < 120
    open(mended, "w").close()
    log_lookups(keys, "id", log, **settings)
    again = sent()[len(before):]
    assert sorted(again) == sorted({f"id{k}" for k in range(200)} - logged)
    rows = tables.read_table(spark, log, schemas.LOOKUP_ATTEMPT_DDL)
    assert successful_lookups(rows).count() == rows.select("request_id").distinct().count() == 200
    log_lookups(keys, "id", log, **settings)
    assert len(sent()) == len(before) + len(again)

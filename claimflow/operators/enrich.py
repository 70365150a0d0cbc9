"""Enriching keys from an HTTP service, on the executors.

``fetch_attempts`` sends one GET per key and attempt, with a timeout and a fixed number of attempts
per key (no back-off); connection errors, non-200 statuses and bodies that are not a JSON object
with a non-null ``Digest`` are tried again, and a key that keeps failing does not fail the job.
Its output has the request-log schema, one row per attempt, so the digest records come from
:func:`claimflow.plans.digests.successful_lookups` exactly as for a recorded log.

Keys are spread over ``partitions`` tasks; each task opens one transport and looks up ``concurrent``
keys at a time, so the product of both bounds the load on the service. Requests are side effects: a
caller writes the log and reads it back rather than recomputing it, best in blocks of keys, as
:func:`claimflow.plans.digests.log_lookups` does (a retried task sends its keys again).
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import schemas

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes (url, timeout in seconds) and returns (status or None, body or None, error or None).
Transport = Callable[[str, float], tuple]

ATTEMPT_DDL = (
    "claim_id string, url string, attempt int, http_status int, body string, error string, "
    "requested_at timestamp, elapsed_ms int"
)


def http_transport() -> Transport:
    """A transport over ``urllib``: one GET, the body as text, errors as text."""

    def get(url: str, timeout: float):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return e.code, body, f"HTTP {e.code}"
        except TimeoutError:
            return None, None, f"read timeout after {timeout:g}s"
        except (urllib.error.URLError, OSError) as e:
            return None, None, str(getattr(e, "reason", e))

    return get


def usable(status, body) -> bool:
    """Status 200 and a body that is one JSON object with a non-null ``Digest``."""
    if status != 200 or body is None:
        return False
    try:
        parsed = json.loads(body)
    except ValueError:
        return False
    return isinstance(parsed, dict) and parsed.get("Digest") is not None


def form_encode(value: str) -> str:
    """Form encoding of the UTF-8 bytes (space as ``+``), as the request URLs carry ids."""
    return urllib.parse.quote_plus(value, safe="*")


def _fetch_key(value: str, base_url: str, transport: Transport, attempts: int, timeout: float) -> list[tuple]:
    """One row per attempt, up to the first usable answer."""
    url, rows = f"{base_url}?value={form_encode(value)}", []
    for attempt in range(1, attempts + 1):
        started = time.time_ns() // 1000
        clock = time.monotonic()
        try:
            status, body, error = transport(url, timeout)
        except Exception as e:  # a transport failure is a failed attempt, not a failed job
            status, body, error = None, None, f"{type(e).__name__}: {e}"
        elapsed = int(round((time.monotonic() - clock) * 1000))
        ok = usable(status, body)
        if not ok and error is None and status == 200:
            error = "response is not valid JSON"
        rows.append((value, url, attempt, status, body, None if ok else error, started, elapsed))
        if ok:
            break
    return rows


def _fetch_partition(
    batches: Iterator[pd.DataFrame],
    key: str,
    base_url: str,
    transport_factory,
    attempts: int,
    timeout: float,
    concurrent: int,
) -> Iterator[pd.DataFrame]:
    transport = transport_factory()
    with ThreadPoolExecutor(concurrent) as pool:
        for batch in batches:
            found = pool.map(lambda value: _fetch_key(value, base_url, transport, attempts, timeout), batch[key])
            log = pd.DataFrame(
                [row for rows in found for row in rows],
                columns=["claim_id", "url", "attempt", "http_status", "body", "error", "requested_at", "elapsed_ms"],
            ).astype({"attempt": "int32", "http_status": "Int32", "elapsed_ms": "int32"})
            yield log.assign(requested_at=pd.to_datetime(log["requested_at"], unit="us", utc=True))


def fetch_attempts(
    keys: DataFrame,
    key: str,
    base_url: str,
    transport_factory: Callable[[], Transport] = http_transport,
    attempts: int = 3,
    timeout: float = 10.0,
    partitions: int = 16,
    concurrent: int = 4,
) -> DataFrame:
    """Request log (one row per attempt) of looking up every non-null value of ``key``.

    Transports are called from ``concurrent`` threads at a time.
    """
    spread = keys.where(F.col(key).isNotNull()).select(key).repartition(partitions, key)

    def run(batches):
        return _fetch_partition(batches, key, base_url, transport_factory, attempts, timeout, concurrent)

    log = spread.mapInPandas(run, ATTEMPT_DDL)
    return log.select(F.monotonically_increasing_id().alias("request_id"), *log.columns).select(
        *[f.name for f in schemas.schema(schemas.LOOKUP_ATTEMPT_DDL).fields]
    )

"""Column functions: typing of landed text, conforming rules, MD4 and lookup bodies."""

import datetime as dt
import decimal
import subprocess

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimflow.functions import conform, lookups, parsing
from claimflow.functions.md4 import md4_hex, md4_hex_values

# Known MD4 vectors: RFC 1320 test suite values and recorded claim-id digests.
MD4_VECTORS = [
    ("", "31d6cfe0d16ae931b73c59d7e0c089c0"),
    ("a", "bde52cb31de33e46245e05fbdbd6fb24"),
    ("abc", "a448017aaf21d8525fc10ae87aa6729d"),
    ("message digest", "d9130a8164549fe818874806e1c7014b"),
    ("CL_68545123", "238cf61c3a7e1574bf12615d87697e45"),
    ("U_7065313", "22e72db452e973fec96bd223cc67d213"),
]


def _openssl_md4(text: str) -> str | None:
    try:
        out = subprocess.run(
            ["openssl", "dgst", "-md4", "-provider", "legacy", "-provider", "default", "-r"],
            input=text.encode("utf-8"), capture_output=True, check=True,
        ).stdout.decode()
    except (OSError, subprocess.CalledProcessError):
        return None
    return out.split()[0]


def test_md4_known_vectors():
    got = md4_hex_values(pd.Series([v for v, _ in MD4_VECTORS] + [None]))
    assert list(got[:-1]) == [d for _, d in MD4_VECTORS]
    assert got.iloc[-1] is None


@pytest.mark.parametrize("text", ["x" * 55, "x" * 56, "x" * 64, "y" * 200, "ÜB_123", " CL_1 ", "a b&c#"])
def test_md4_block_edges_and_unicode_match_openssl(text):
    want = _openssl_md4(text)
    if want is None:
        pytest.skip("openssl without MD4")
    assert md4_hex_values(pd.Series([text]))[0] == want


def test_md4_udf_in_spark(spark):
    df = spark.createDataFrame([(v,) for v, _ in MD4_VECTORS] + [(None,)], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", md4_hex("s").alias("d")).collect()}
    assert got[None] is None
    for value, digest in MD4_VECTORS:
        assert got[value] == digest


def test_typing_is_strict_and_never_fails(spark):
    rows = [
        ("14.02.2021", "17.01.2022 14:45", " 007 ", "1.234565"),
        ("31.02.2021", "17.01.2022 24:00", "2.0", "123456789012.5"),
        ("6.5.2030", "17.01.2022 14:45:00", "x", "1.234,56"),
        ("2030-05-06", "2022-01-17T14:45:00", "+7", ".5"),
        ("00.00.0000", None, "99999999999999999999", "-5"),
        (None, "7.1.2022 14:45", "-3", "n/a"),
    ]
    df = spark.createDataFrame(rows, "d string, t string, n string, a string")
    got = df.select(
        parsing.parse_date("d").alias("d"),
        parsing.parse_timestamp("t").alias("t"),
        parsing.parse_long("n").alias("n"),
        parsing.parse_amount("a").alias("a"),
    ).collect()
    assert [r["d"] for r in got] == [dt.date(2021, 2, 14), None, None, None, None, None]
    assert got[0]["t"] == dt.datetime(2022, 1, 17, 14, 45)
    assert [r["t"] for r in got[1:]] == [None] * 5
    assert [r["n"] for r in got] == [7, None, None, 7, None, -3]
    assert [r["a"] for r in got] == [
        decimal.Decimal("1.23457"), None, None, None, decimal.Decimal("-5.00000"), None
    ]


def test_conforming_rules(spark):
    ids = ["AB_007", "ABC", "AB-1", "A1B2", "RXCL_1", "XRX_1", "cl_1", None]
    df = spark.createDataFrame([(i, t) for i, t in zip(ids, [2, 1, 99, None, 0, 2, 1, 3])], "id string, t bigint")
    got = df.select(
        conform.strip_prefix("id").alias("s"),
        conform.transaction_direction("id").alias("d"),
        conform.transaction_type("t").alias("ty"),
        conform.id_prefix("id").alias("p"),
    ).collect()
    assert [r["s"] for r in got] == ["007", "", "-1", "1B2", "1", "1", "1", None]
    assert [r["d"] for r in got] == [None, None, None, None, "COINSURANCE", "REINSURANCE", None, None]
    assert [r["ty"] for r in got] == ["Corporate", "Private", "Unknown", "Unknown", "Unknown", "Corporate", "Private", "Unknown"]
    assert [r["p"] for r in got] == ["AB_", "ABC", "AB", "A", "RXCL_", "XRX_", "cl_", None]


def test_lookup_bodies(spark):
    bodies = [
        (200, '{"Digest":"ab","DigestEnc":"hex","Type":"MD4","Key":""}', "ok"),
        (200, '{\n  "Type": "MD4", "Digest": "AB", "Took": "1ms"\n}', "ok"),
        (200, '{"Digest":"ab","DigestEnc":"h', "bad_body"),
        (200, '{"Digest":null}', "bad_body"),
        (200, "null", "bad_body"),
        (200, "<html>oops</html>", "bad_body"),
        (503, '{"Digest":"ab"}', "http_error"),
        (None, None, "no_response"),
    ]
    df = spark.createDataFrame(bodies, "http_status int, body string, want string")
    out = df.select(
        "want", lookups.outcome("http_status", lookups.parse_body("body")).alias("got"),
        lookups.parse_body("body").alias("b"),
    ).collect()
    assert [r["got"] for r in out] == [r["want"] for r in out]
    assert out[1]["b"]["Digest"] == "AB" and out[1]["b"]["DigestEnc"] is None


def test_request_url_form_encodes(spark):
    df = spark.createDataFrame([("a b&c#",), ("Ü",)], "id string")
    got = [r[0] for r in df.select(lookups.request_url("id", "http://h/x")).collect()]
    assert got == ["http://h/x?value=a+b%26c%23", "http://h/x?value=%C3%9C"]

"""Edge cases of typing, lookup bodies, sampling and the claim-type features."""

from __future__ import annotations

from claimflow.functions import lookups, parsing
from claimflow.plans import imputation, landing
from claimflow.sources import landed
from tests.conftest import data_dir


def test_text_after_a_value_gives_null(spark):
    frame = spark.createDataFrame([("123\n", "12.5\n", "01.02.2020\n"), ("123", "12.5", "01.02.2020")], "a string, b string, c string")
    bad, good = frame.select(parsing.parse_long("a"), parsing.parse_amount("b"), parsing.parse_date("c")).collect()
    assert list(bad) == [None] * 3 and None not in list(good)


def test_only_one_json_object_is_a_body(spark):
    bodies = ['{"Digest":"x"}', "{'Digest':'x'}", '{"Digest":"x"}{"Digest":"y"}', '{"Digest":"x"},{"Digest":"y"}', '{"Digest":"x"', "[]", "5", None]
    frame = spark.createDataFrame([(k, body) for k, body in enumerate(bodies)], "k int, body string")
    found = frame.select("k", lookups.parse_body("body")["Digest"].alias("digest")).orderBy("k").collect()
    assert [row.digest for row in found] == ["x"] + [None] * 7


def test_sample_is_the_same_for_any_file_split(spark):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, landing.claim_sample(spark, data_dir("sf0.01")).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and 50 < len(samples[0]) < 300


def test_claim_type_features_ignore_other_claims(spark):
    claims = landed.read_typed_claims(spark, data_dir("sf0.001"))
    contracts = landed.read_typed_contracts(spark, data_dir("sf0.001"))
    features = [c for c in imputation._features(claims, contracts).columns if c != "label"]
    swapped = claims.selectExpr(*(f"3 - {c} AS {c}" if c == "CLAIM_TYPE" else c for c in claims.columns))
    before, after = (imputation._features(x, contracts).where("not held_out").drop("held_out") for x in (claims.where("CLAIM_TYPE in (1, 2)"), swapped.where("CLAIM_TYPE in (1, 2)")))
    shown = [c for c in features if c != "held_out"]
    assert before.select(shown).exceptAll(after.select(shown)).isEmpty()

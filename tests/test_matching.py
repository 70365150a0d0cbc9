"""The contract join with claim lines piled on one contract. All lines are made up for the test."""

import pytest

from claimflow.operators.matching import hot_contract_keys, match_contracts
from claimflow.plans import transactions
from tests.conftest import data_dir

CLAIM_DDL = "CLAIM_ID string, line_no int, CONTRACT_SOURCE_SYSTEM string, CONTRACT_ID bigint"


@pytest.fixture()
def claims(spark):
    hot = [(f"CL_{i}", i, "A", 1) for i in range(120)]
    rest = [("CL_x", 1, "A", 2), ("CL_x", 1, "A", 2), ("CL_y", None, "B", 1), (None, None, "A", 3)]
    keyless = [(f"CL_n{i}", i, None, 1) for i in range(20)] + [("CL_m", 0, "A", None)]
    return spark.createDataFrame(hot + rest + keyless, CLAIM_DDL)


def test_hot_keys_are_counted_without_null_keys(spark, claims):
    assert [tuple(row) for row in hot_contract_keys(claims, 8).collect()] == [("A", 1, 8)]
    assert hot_contract_keys(claims.limit(0), 8).count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_spread_join_gives_the_rows_of_the_plain_join(spark, claims, how):
    contracts = spark.createDataFrame(
        [("A", 1, "x"), ("A", 1, "y"), ("A", 2, "z"), (None, 1, "n"), ("A", None, "n")],
        "SOURCE_SYSTEM string, CONTRACT_ID bigint, CONTRACT_TYPE string",
    )
    spread = match_contracts(claims, contracts, how)
    plain = match_contracts(claims, contracts, how, spread_hot_keys=False)
    assert spread.columns == plain.columns
    assert sorted(spread.collect(), key=repr) == sorted(plain.collect(), key=repr)
    expected = {"left": 240 + 2 + 2 + 21, "inner": 242, "left_anti": 2 + 21}
    assert spread.count() == expected[how]


def test_conforming_reads_each_table_once(spark):
    plan = transactions.conform_transactions(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Relation [") == 3

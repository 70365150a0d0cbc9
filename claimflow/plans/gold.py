"""Publishing the transaction table as Parquet partitioned by run date, and checking it.

A publish is a full copy with no filter or aggregation, stamped with the integer ``year``,
``month`` and ``day`` of the run date (not of the business date). It replaces everything in the
target (static overwrite), so only the latest run's partition remains. The write is a narrow
projection: no shuffle, one file set per input split. Because an overwrite first clears the
target, a target equal to the source is refused.

``publish_changes`` publishes only what an upsert changes, in one partition for each run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.timeparts import load_date_parts
from claimflow.operators.merge import matched_rows
from claimflow.plans import DEFAULT_AS_OF
from claimflow.plans.transactions import CONFORM_TRANSACTIONS_SQL, NULL_SAFE_KEYS, latest_transactions
from claimflow.session import run_dir
from claimflow.sources import landed

DEFAULT_RUN_DATE = DEFAULT_AS_OF.date()


def _qualified(spark: SparkSession, p: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = fs.makeQualified(path).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def source_roots(rows: DataFrame) -> list[str]:
    """The files and folders that ``rows`` were asked to be read from, however many files they hold.

    For rows of other sources than files, every file that Spark knows of.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation" or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            return list(rows.inputFiles())
        paths = leaf.relation().location().rootPaths()
        roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def publish(silver: DataFrame, target: str, run_date, source_paths: list[str] = ()) -> None:
    """Replace the target with the transactions stamped with ``run_date``'s parts.

    Refuses a target that is, contains or lies inside any location the rows are read from,
    because the overwrite clears the target before the rows are read.
    """
    spark = silver.sparkSession
    dest = _qualified(spark, target)
    for src in list(source_paths) + source_roots(silver):
        source = _qualified(spark, src)
        if source == dest or source.startswith(dest + "/") or dest.startswith(source + "/"):
            raise ValueError(f"refusing to publish onto the table being read: {target}")
    stamped = silver.select(*schemas.TRANSACTION_COLUMNS, *load_date_parts(run_date))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*schemas.GOLD_PARTITIONS)
        .parquet(target)
    )


def read_gold(spark: SparkSession, target: str) -> DataFrame:
    """The published table under its declared schema (partition columns from the folders)."""
    return spark.read.schema(schemas.schema(schemas.GOLD_DDL)).parquet(target)


def gold_publish(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the stored transactions for ``run_date`` and return the published table."""
    target = f"{run_dir(spark, 'gold_publish')}/gold_transactions"
    publish(landed.silver_transactions(spark, tables_dir), target, run_date)
    return read_gold(spark, target)


def gold_republish(
    spark: SparkSession,
    tables_dir: str,
    date1=DEFAULT_RUN_DATE - dt.timedelta(days=1),
    date2=DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish on two run dates in turn; only the second date's partition remains."""
    target = f"{run_dir(spark, 'gold_republish')}/gold_transactions"
    silver = landed.silver_transactions(spark, tables_dir)
    publish(silver, target, date1)
    publish(silver, target, date2)
    return read_gold(spark, target)


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row comparing counts, exact value sums and the full multisets of the ten columns.

    Multiset equality is one aggregate: silver rows count +1 and gold rows -1 per distinct row
    (nulls equal), and the tables match when every row's balance is zero.
    """
    spark = silver.sparkSession
    cols = schemas.TRANSACTION_COLUMNS
    tagged = silver.select(*cols, F.lit(1).alias("__side")).unionByName(
        gold.select(*cols, F.lit(-1).alias("__side"))
    )
    totals = tagged.groupBy("__side").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("CONFORMED_VALUE").cast("decimal(26,5)").alias("value")
    )
    unbalanced = tagged.groupBy(*cols).agg(F.sum("__side").alias("__balance")).where("__balance != 0")
    sides = {r["__side"]: r for r in totals.collect()}
    mismatch = unbalanced.limit(1).count() > 0

    def pick(side, field, default):
        return sides[side][field] if side in sides else default

    return spark.createDataFrame(
        [(pick(1, "rows", 0), pick(-1, "rows", 0), pick(1, "value", None), pick(-1, "value", None), not mismatch)],
        "silver_rows bigint, gold_rows bigint, silver_value_sum decimal(26,5), "
        "gold_value_sum decimal(26,5), matches boolean",
    )


def silver_gold_reconcile(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish for ``run_date``, read the published table back and reconcile it with silver."""
    target = f"{run_dir(spark, 'silver_gold_reconcile')}/gold_transactions"
    silver = landed.silver_transactions(spark, tables_dir)
    publish(silver, target, run_date)
    return reconcile(silver, read_gold(spark, target))


#: Columns that tell changed rows: the load time alone is no change.
CHANGE_COLUMNS = [c for c in schemas.TRANSACTION_COLUMNS if c != "SYSTEM_TIMESTAMP"]
CHANGE_DDL = schemas.GOLD_DDL.replace("SYSTEM_TIMESTAMP timestamp, ", "").replace("year", "row_change bigint, year")


def upsert_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """How many rows of each content an upsert of ``batch`` adds to (or, below 0, takes from) the stored table.

    An upsert takes the matched stored rows away and adds the batch, so these alone are counted; the rest of the
    table is read for its keys only. Rows that are loaded again with the same values cancel out. ``batch`` is used
    twice, so a costly one is written first.
    """
    batch = batch.where(F.col("SOURCE_SYSTEM_ID").isNotNull())
    replaced = matched_rows(batch, stored, schemas.TRANSACTION_MERGE_KEY, NULL_SAFE_KEYS)
    both = batch.select(*CHANGE_COLUMNS, F.lit(1).alias("n")).union(replaced.select(*CHANGE_COLUMNS, F.lit(-1)))
    return both.groupBy(*CHANGE_COLUMNS).agg(F.sum("n").alias("row_change")).where("row_change != 0")


def publish_changes(changes: DataFrame, target: str, run_date: dt.date) -> None:
    """Publish the changes of one run date. Other dates stay; a rerun replaces its own date, even by no rows."""
    partition = f"year={run_date.year}/month={run_date.month}/day={run_date.day}"
    changes.write.mode("overwrite").parquet(f"{target}/{partition}")


def gold_change_publish(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish what an upsert of the latest claims changes in the stored transactions."""
    folder = run_dir(spark, "gold_change_publish")
    latest_transactions(spark, tables_dir, as_of).write.parquet(f"{folder}/batch")
    changes = upsert_changes(spark.read.parquet(f"{folder}/batch"), landed.silver_transactions(spark, tables_dir))
    publish_changes(changes, f"{folder}/changes", as_of.astimezone(dt.timezone.utc).date())
    return spark.read.schema(CHANGE_DDL).parquet(f"{folder}/changes")


# Expected-result SQL (DuckDB): the whole table before the upsert against the whole table after it.
_CHANGE_COLUMNS = ", ".join(CHANGE_COLUMNS)

GOLD_CHANGE_PUBLISH_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (CLAIM_ID) * FROM claim_rows WHERE CLAIM_ID IS NOT NULL
  ORDER BY CLAIM_ID, received_at DESC, file_name DESC, line_no DESC),
b AS ({CONFORM_TRANSACTIONS_SQL.replace("FROM claim_rows", "FROM latest")}),
after AS (
  SELECT {_CHANGE_COLUMNS} FROM b
  UNION ALL
  SELECT {_CHANGE_COLUMNS} FROM silver_transactions t WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE b.SOURCE_SYSTEM_ID = t.SOURCE_SYSTEM_ID
      AND b.CONTRACT_SOURCE_SYSTEM_ID IS NOT DISTINCT FROM t.CONTRACT_SOURCE_SYSTEM_ID)),
both_tables AS (
  SELECT *, 1 AS n FROM after UNION ALL SELECT {_CHANGE_COLUMNS}, -1 FROM silver_transactions)
SELECT {_CHANGE_COLUMNS}, CAST(sum(n) AS BIGINT) AS row_change, 2024 AS year, 3 AS month, 15 AS day
FROM both_tables GROUP BY ALL HAVING sum(n) <> 0
"""

# Expected-result SQL (DuckDB): the published table for the default run date.
GOLD_PUBLISH_SQL = """
SELECT *, 2024 AS year, 3 AS month, 15 AS day FROM silver_transactions
"""

"""Stored tables: plain Parquet with one partition for each load.

A load writes the partition ``load=<name>`` with Spark's dynamic partition overwrite. Its rows appear when its job
commits, so a job that dies part-way leaves nothing visible. A load that runs again under its name replaces its own
rows and no others, which makes replays harmless. Corrections rewrite only the partitions whose rows change. One job
at a time writes to a table. A missing table reads as an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

LOAD = "load"


def read_loads(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table under its declared schema, with the name of each row's load."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_load = StructType([*declared.fields]).add(LOAD, StringType())
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], with_load)
    return spark.read.schema(with_load).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str, without: str | None = None) -> DataFrame:
    """A stored table under its declared schema. A load that may be a replay leaves out its own rows with ``without``."""
    rows = read_loads(spark, path, schema)
    return (rows if without is None else rows.where(F.col(LOAD) != without)).drop(LOAD)


def _write(rows: DataFrame, path: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(LOAD).parquet(path)


def _present(column: str) -> Column:
    error = F.raise_error(F.lit(f"required column {column} is null, nothing was written"))
    return F.when(F.col(column).isNotNull(), F.col(column)).otherwise(error).alias(column)


def append_rows(df: DataFrame, path: str, load: str | None = None, required: list[str] = ()) -> int:
    """Add the rows of ``df`` as one load, and return their number, which the write itself counts.

    A null in a ``required`` column fails the job, and nothing is written. Without rows no partition is written.
    """
    written = Observation()
    rows = df.select(*(_present(c) if c in required else F.col(c) for c in df.columns))
    rows = rows.hint("rebalance").observe(written, F.count(F.lit(1)).alias("rows"))
    _write(rows.withColumn(LOAD, F.lit(load or uuid.uuid4().hex)), path)
    return written.get["rows"]


def create_from(df: DataFrame, path: str, load: Column | str = "before") -> None:
    """Start a table from rows stored elsewhere. ``load`` can deal them out to partitions by a column."""
    if isinstance(load, str):
        return _write(df.withColumn(LOAD, F.lit(load)), path)
    return _write(df.withColumn(LOAD, load).hint("rebalance", LOAD), path)


def names_of(rows: DataFrame) -> list[str]:
    """The loads that ``rows`` of :func:`read_loads` belong to. Only their names come to the driver."""
    return [row[LOAD] for row in rows.select(LOAD).distinct().collect()]


def rewrite_loads(rows: DataFrame, path: str, loads: list[str]) -> None:
    """Replace the whole partitions of ``loads`` by ``rows``, which carry their load; other loads stay as they are.

    ``rows`` may read the table itself. Each partition changes at once. A run that stops between two of them is
    completed by running it again.
    """
    if not loads:
        return _write(rows.hint("rebalance", LOAD), path)
    written = Observation()
    counts = [F.count_if(F.col(LOAD) == name).alias(f"n{k}") for k, name in enumerate(loads)]
    _write(rows.hint("rebalance", LOAD).observe(written, *counts), path)
    # Spark leaves a partition alone that gets no rows, so one that has lost all of them is written as empty.
    for k, name in enumerate(loads):
        if written.get[f"n{k}"] == 0:
            nothing = rows.sparkSession.createDataFrame([], rows.drop(LOAD).schema)
            nothing.write.mode("overwrite").parquet(f"{path}/{LOAD}={name}")

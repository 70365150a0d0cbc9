"""Importing landed CSV files, each of them once, with the file and record number of every line.

Spark's file stream keeps the list of files that were imported, so a run reads only what has landed since. Values are
found by each file's own header, whatever the order and case of its columns. Quoted fields can hold commas, quotes
and line breaks.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.sources import tables

#: Columns that a file can have.
CELLS = [f"c{k}" for k in range(64)]
REJECTED_DDL = "file_name string, missing_columns array<string>"
#: Fields are kept as written. A quote inside a quoted field is doubled.
CSV_OPTIONS = {"multiLine": True, "escape": '"'}


def numbered_records(records: DataFrame) -> DataFrame:
    """``records`` (path, cells) as Spark reads them from files, with line_no and the file's ``names``, in lower case.

    The header is line 1; line breaks inside fields don't count. A file is read by one task, in order.
    """
    order = Window.partitionBy("path").orderBy("at")
    header = F.transform(F.first("cells").over(order), lambda name: F.coalesce(F.lower(F.ltrim(name, F.lit("\ufeff"))), F.lit("")))
    return records.withColumn("at", F.monotonically_increasing_id()).select(
        "path", "cells", F.row_number().over(order).alias("line_no"), header.alias("names")
    )


def import_new_files(
    spark: SparkSession,
    landing: str,
    table: str,
    rejected_table: str,
    checkpoint: str,
    columns: list[str],
    optional: list[str] = (),
) -> DataFrame:
    """Add the lines of all files below ``landing`` that no earlier run has imported; returns all stored lines.

    A line has file_name (the path below ``landing``), line_no and ``columns`` as text, null where empty. A file may
    lack ``optional`` columns, which are then null. One that lacks another goes to ``rejected_table`` as a whole.
    ``checkpoint`` holds the list of imported files; a run that stopped part-way is completed by the next.
    """
    root = urlsplit(landing).path.rstrip("/") + "/"
    after = F.locate(root, F.col("path")) + len(root)
    file_name = F.when(F.col("path").contains(root), F.substring("path", after, F.length("path"))).otherwise(F.col("path"))
    ddl = f"file_name string, line_no int, {', '.join(f'{c} string' for c in columns)}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = numbered_records(batch).persist()
        required = F.array(*(F.lit(c) for c in columns if c not in optional))
        missing = F.filter(required, lambda name: ~F.array_contains("names", F.lower(name)))
        values = [
            F.nullif(F.get("cells", F.array_position("names", F.lit(c.lower())) - 1), F.lit("")).alias(c) for c in columns
        ]
        lines = batch.where((F.size(missing) == 0) & (F.col("line_no") > 1)).select(file_name.alias("file_name"), "line_no", *values)
        headers = batch.where((F.size(missing) > 0) & (F.col("line_no") == 1))
        tables.append_rows(lines, table, f"import{batch_id:09d}")
        tables.append_rows(headers.select(file_name.alias("file_name"), missing.alias("missing_columns")), rejected_table, f"import{batch_id:09d}")
        batch.unpersist()

    files = spark.readStream.schema(", ".join(f"{c} string" for c in CELLS)).options(**CSV_OPTIONS)
    # By default, files a week older than the newest would be passed over.
    files = files.options(recursiveFileLookup=True, maxFileAge="36500d").csv(landing)
    # Spark gives paths in URL encoding, but leaves a plus sign as it is.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    records = files.select(path.alias("path"), F.array(*CELLS).alias("cells"))
    query = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()
    return tables.read_table(spark, table, ddl)

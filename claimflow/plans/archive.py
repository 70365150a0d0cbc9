"""Restoring the digest table from archived responses of the lookup service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.parsing import parse_iso_timestamp
from claimflow.functions.timeparts import timestamp_literal
from claimflow.plans import DEFAULT_AS_OF
from claimflow.sources import tables

#: An archived record: the claim id, the fields of the service's response and the time it came, as ISO-8601 text.
RECORD_DDL = "claim_id string, Digest string, DigestEnc string, Type string, Key string, stored_timestamp string"


def restore_digests(spark: SparkSession, archives: list[str], table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the digest table at ``table`` from folders of JSON records, one to a line.

    Each claim id takes its earliest record. Where two came at the same time, the one of the archive that is listed
    first counts. A record without a claim id, a digest or a readable time fails the run, and nothing is written.
    """
    records = [
        spark.read.schema(RECORD_DDL).json(path).withColumn("archive", F.lit(k)) for k, path in enumerate(archives)
    ]
    fields = ["archive", "Digest", "DigestEnc", "Type", "Key"]
    timed = reduce(DataFrame.union, records).select("claim_id", parse_iso_timestamp("stored_timestamp").alias("time"), *fields)
    # A record without a time comes first, so that it can't go unnoticed behind a later one.
    earliest = timed.groupBy("claim_id").agg(F.min(F.struct("time", *fields)).alias("first"))
    rows = earliest.select(
        "claim_id", F.col("first.Digest").alias("digest"), F.col("first.DigestEnc").alias("digest_enc"),
        F.col("first.Type").alias("type"), F.col("first.Key").alias("key"), F.col("first.time").alias("stored_timestamp"),
        timestamp_literal(as_of).alias("processed_date"),
    )
    tables.append_rows(rows, table, "restored", schemas.DIGEST_REQUIRED)
    return tables.read_table(spark, table, schemas.DIGEST_DDL)

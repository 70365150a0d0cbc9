"""Continuous loads over landed files.

Landed files are read with Spark's file stream source, oldest first. A micro-batch takes as many waiting files as make up
``BATCH_BYTES``, so a backlog costs time by its size and not by its number of files. Where the order of landings matters,
the lines of one ``received_at`` value are one landing, and a job gives the same result as if each landing were a
micro-batch of its own. A landing's lines stand in one file, which can hold several landings.

Every sink is a ``foreachBatch`` merge into a stored table, where each micro-batch is a load with
its id as its name: together with the stream's checkpoint, a restart resumes after the last committed micro-batch, and
one that is replayed after a crash replaces its own rows.

``hourly_claim_counts`` keeps its own watermark: rows whose event time is before the greatest
event time of all earlier landings minus the allowed delay are dropped. Spark's built-in
watermark drops late rows by the end of their window instead (and keeps the watermark per query
progress), which would keep some rows this rule drops; so each micro-batch records its greatest
event time in a small state table, which the landings of the next one are filtered against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.parsing import parse_long
from claimflow.operators.latest import earliest_per_key
from claimflow.operators.merge import insert_new_rows
from claimflow.plans.digests import insert_digests, successful_lookups
from claimflow.plans.transactions import conform_lines, conform_matched, first_inserts
from claimflow.sources import landed, tables

FIRST_SEEN_DDL = "CLAIM_ID string, file_name string, line_no int, received_at timestamp"
HOURLY_DDL = "window_start timestamp, window_end timestamp, claim_lines bigint"
WATERMARK_DDL = "batch_id bigint, max_event_time timestamp"
LOOKUP_DIGEST_DDL = (
    "claim_id string, digest string, digest_enc string, type string, key string, stored_timestamp timestamp"
)


#: Bytes of landed files in a micro-batch: a few million claim lines.
BATCH_BYTES = 64 << 20


def read_landing(spark: SparkSession, folder: str, ddl: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, about ``batch_bytes`` (and one file at least) per micro-batch."""
    return (
        spark.readStream.schema(schemas.schema(ddl))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_tag(batch_id: int) -> str:
    return f"batch{batch_id:012d}"


def stream_digest_ingest(spark: SparkSession, landing_dir: str, digest_table: str, checkpoint: str) -> DataFrame:
    """Digest new claim ids of all landed files; each id enters the digest table once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_digests(batch, digest_table, F.current_timestamp(), load=_batch_tag(batch_id))

    _run(read_landing(spark, landing_dir, schemas.RAW_CLAIM_DDL), handle, checkpoint)
    return tables.read_table(spark, digest_table, schemas.DIGEST_DDL)


def stream_silver_load(
    spark: SparkSession,
    landing_dir: str,
    contracts: DataFrame,
    digests: DataFrame,
    transaction_table: str,
    checkpoint: str,
) -> DataFrame:
    """Conform each landing and merge it insert-only into the transaction table, after the landings before it.

    ``contracts`` (typed) and ``digests`` are static tables read whole for every micro-batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        # Hot keys are bounded by the size of a micro-batch, so they are not spread.
        rows = conform_lines(
            landed.typed_claims(batch), contracts, digests, F.current_timestamp(), keep=["received_at"], spread_hot_keys=False
        )
        stored = tables.read_table(spark, transaction_table, schemas.TRANSACTION_DDL, without=tag)
        tables.append_rows(first_inserts(rows, stored, "claim_received_at"), transaction_table, tag)

    _run(read_landing(spark, landing_dir, schemas.RAW_CLAIM_DDL), handle, checkpoint)
    return tables.read_table(spark, transaction_table, schemas.TRANSACTION_DDL)


def stream_load_awaiting_contracts(
    spark: SparkSession,
    claims_dir: str,
    contracts_dir: str,
    digests: DataFrame,
    folder: str,
    patience: dt.timedelta = dt.timedelta(days=90),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Store each claim line once, with its contract even if that lands up to ``patience`` after the claim.

    Claims and contracts land in order of ``received_at``. A claim line waits until its contract has landed, or until
    contracts land that would be too late for it. Lines that still wait when the landed files are used up are stored without
    a contract, in a load of their own that the next run replaces. Tables and checkpoint are kept in ``folder``.

    Each micro-batch writes its waiting lines beside those of the one before, so it can be repeated.
    """
    table, keys_table = f"{folder}/transactions", f"{folder}/contract_keys"
    keys_ddl = "SOURCE_SYSTEM string, CONTRACT_ID bigint, landed timestamp"

    def waiting_lines(batch_id: int) -> DataFrame:
        ddl = schemas.RAW_CLAIM_DDL
        return spark.read.schema(ddl).parquet(f"{folder}/waiting{batch_id % 2}") if batch_id >= 0 else spark.createDataFrame([], ddl)

    def conform(lines: DataFrame, found: Column) -> DataFrame:
        """The lines' transactions. A line whose contract is ``found`` names it, so contracts aren't joined again."""
        typed = landed.typed_claims(lines.withColumn("CONTRACT_ID", F.when(found, F.col("CONTRACT_ID"))))
        return conform_matched(typed.withColumnRenamed("CONTRACT_ID", "MATCHED_CONTRACT_ID"), digests, F.current_timestamp())

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        contracts = landed.typed_contracts(batch.where("is_contract")).groupBy("SOURCE_SYSTEM", "CONTRACT_ID")
        tables.append_rows(contracts.agg(F.min("received_at").alias("landed")), keys_table, tag)
        keys = tables.read_table(spark, keys_table, keys_ddl).groupBy("SOURCE_SYSTEM", "CONTRACT_ID").agg(F.min("landed").alias("landed"))
        seen = tables.read_table(spark, keys_table, keys_ddl).agg(F.max("landed")).first()[0]

        lines = batch.where("NOT is_contract").select(waiting_lines(-1).columns).union(waiting_lines(batch_id - 1))
        typed = lines.withColumn("id", parse_long("CONTRACT_ID")).alias("c")
        same = (F.col("c.CONTRACT_SOURCE_SYSTEM") == F.col("k.SOURCE_SYSTEM")) & (F.col("c.id") == F.col("k.CONTRACT_ID"))
        until = F.col("c.received_at") + F.lit(patience)
        found = F.coalesce(F.col("k.landed") <= until, F.lit(False))
        given_up = F.coalesce(until < F.lit(seen), F.lit(False)) | F.col("c.id").isNull() | F.col("c.CONTRACT_SOURCE_SYSTEM").isNull()
        judged = typed.join(keys.alias("k"), same, "left").select("c.*", found.alias("found"), (found | given_up).alias("ready"))
        judged.where("NOT ready").select(lines.columns).write.mode("overwrite").parquet(f"{folder}/waiting{batch_id % 2}")
        tables.append_rows(conform(judged.where("ready"), F.col("found")), table, tag)
        tables.append_rows(spark.range(batch_id, batch_id + 1), f"{folder}/batches", tag)

    claims = read_landing(spark, claims_dir, schemas.RAW_CLAIM_DDL, batch_bytes).withColumn("is_contract", F.lit(False))
    contracts = read_landing(spark, contracts_dir, schemas.RAW_CONTRACT_DDL, batch_bytes).withColumn("is_contract", F.lit(True))
    _run(claims.unionByName(contracts, allowMissingColumns=True), handle, f"{folder}/checkpoint")
    last = tables.read_table(spark, f"{folder}/batches", "id bigint").agg(F.max("id")).first()[0]
    if last is not None:
        rest = conform(waiting_lines(last), F.lit(False)).withColumn(tables.LOAD, F.lit("waiting"))
        tables.rewrite_loads(rest, table, ["waiting"])
    return tables.read_table(spark, table, schemas.TRANSACTION_DDL)


def stream_first_seen_claims(spark: SparkSession, landing_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Where and when each claim id was first seen; later sightings are dropped.

    Each micro-batch keeps, per new claim id, its earliest line (landing time, then file, then
    line) and inserts it only if the id is not in the table yet. Files arrive in landing order,
    so the first insert of an id is its earliest sighting.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("CLAIM_ID").isNotNull()).select("CLAIM_ID", "file_name", "line_no", "received_at")
        first = earliest_per_key(lines, ["CLAIM_ID"], ["received_at", "file_name", "line_no"])
        stored = tables.read_table(spark, table, FIRST_SEEN_DDL, without=_batch_tag(batch_id))
        tables.append_rows(insert_new_rows(first, stored, ["CLAIM_ID"]), table, _batch_tag(batch_id))

    _run(read_landing(spark, landing_dir, schemas.RAW_CLAIM_DDL), handle, checkpoint)
    return tables.read_table(spark, table, FIRST_SEEN_DDL)


def stream_hourly_claim_counts(
    spark: SparkSession,
    landing_dir: str,
    counts_table: str,
    watermark_table: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(hours=48),
    window: str = "1 hour",
) -> DataFrame:
    """Claim lines per hour of creation, dropping lines older than the watermark of their landing."""
    delay_micros = int(delay.total_seconds()) * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        typed = landed.typed_claims(batch).select("received_at", F.col("CREATION_DATE").alias("event_time"))
        # Lines of one landing and event time are judged alike. They are counted first, and kept for the three passes below.
        counted = typed.groupBy("received_at", "event_time").count().persist()
        timed = counted.where(F.col("event_time").isNotNull())
        earlier = tables.read_table(spark, watermark_table, WATERMARK_DDL).where(F.col("batch_id") < batch_id)
        # One value per micro-batch: the greatest event time seen before it (None at the start).
        latest = earlier.agg(F.unix_micros(F.max("max_event_time")).alias("m")).first()["m"]
        # One row per landing of the micro-batch: the greatest event time seen before that landing.
        before = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        landings = timed.groupBy("received_at").agg(F.max(F.unix_micros("event_time")).alias("newest"))
        seen = F.greatest(F.max("newest").over(before), F.lit(latest).cast("bigint"))
        kept = timed.join(landings.select("received_at", seen.alias("seen")), "received_at").where(
            F.col("seen").isNull() | (F.unix_micros("event_time") >= F.col("seen") - delay_micros)
        )
        counts = kept.groupBy(F.window("event_time", window).alias("w")).agg(
            F.sum("count").alias("claim_lines")
        )
        tables.append_rows(
            timed.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.max("event_time").alias("max_event_time")),
            watermark_table,
            tag,
        )
        tables.append_rows(
            counts.select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "claim_lines"
            ),
            counts_table,
            tag,
        )
        counted.unpersist()

    _run(read_landing(spark, landing_dir, schemas.RAW_CLAIM_DDL), handle, checkpoint)
    stored = tables.read_table(spark, counts_table, HOURLY_DDL)
    return stored.groupBy("window_start", "window_end").agg(F.sum("claim_lines").cast("bigint").alias("claim_lines"))


def stream_lookup_digests(spark: SparkSession, landing_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Digest records from lookup responses as the request log lands; the first success wins."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = successful_lookups(batch)
        stored = tables.read_table(spark, table, LOOKUP_DIGEST_DDL, without=_batch_tag(batch_id))
        tables.append_rows(insert_new_rows(found, stored, ["claim_id"]), table, _batch_tag(batch_id))

    _run(read_landing(spark, landing_dir, schemas.LOOKUP_ATTEMPT_DDL), handle, checkpoint)
    return tables.read_table(spark, table, LOOKUP_DIGEST_DDL)

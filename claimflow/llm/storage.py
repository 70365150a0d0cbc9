"""Written intermediate tables: they cut the lineage, and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimflow.session import run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once below the shared checkpoint folder and read it from there."""
    spark, path = frame.sparkSession, run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Up to so many ids (16 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids`` (or isn't: left_anti), without moving texts if
    the ids are few by count."""
    ids = stored(ids.select("doc_id").distinct(), "ids")
    return docs.join(ids.hint("broadcast" if ids.count() <= BROADCAST_IDS else "merge"), "doc_id", how)

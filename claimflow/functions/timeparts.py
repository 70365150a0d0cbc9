"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_wall(ts: str | Column) -> Column:
    """The timestamp shifted so that the session renders its UTC wall-clock time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    tz = _session_tz()
    if tz in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00"):
        return ts
    return F.to_utc_timestamp(ts, tz)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(utc_wall(ts))


def utc_text(ts: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp written as text in UTC."""
    return F.date_format(utc_wall(ts), fmt)


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and text without an offset are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def load_date_parts(run_date: dt.date | str) -> list[Column]:
    """Integer ``year``, ``month`` and ``day`` of the run date."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return [
        F.lit(run_date.year).cast("int").alias("year"),
        F.lit(run_date.month).cast("int").alias("month"),
        F.lit(run_date.day).cast("int").alias("day"),
    ]

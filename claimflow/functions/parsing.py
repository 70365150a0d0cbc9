"""Typing of landed text fields under the declared claim and contract schemas.

Every parser is strict and total: text in the declared form gets its declared type, anything else
becomes null and never fails the query (Spark runs with ANSI mode on, so plain casts would raise).
Each parser guards the text with a regular expression first and then uses a ``try_`` conversion,
so all work stays in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms accepted by the declared schemas. \z ends the text; $ would allow a newline after it.
LONG_PATTERN = r"^ *[+-]?[0-9]+ *\z"  # optional sign and digits, surrounding spaces ignored
DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"  # dd.MM.yyyy
DATE_FORMAT = "dd.MM.yyyy"
TIMESTAMP_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}\z"  # dd.MM.yyyy HH:mm
TIMESTAMP_FORMAT = "dd.MM.yyyy HH:mm"
# decimal(16,5): at most eleven integer digits, any number of decimals (rounded half up).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,11}(\.[0-9]+)?\z"
AMOUNT_TYPE = "decimal(16,5)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: str | Column) -> Column:
    """bigint from an optional sign and digits (leading zeros and surrounding spaces allowed)."""
    c = _col(c)
    return F.when(c.rlike(LONG_PATTERN), F.trim(c).try_cast("bigint"))


def parse_date(c: str | Column, fmt: str = DATE_FORMAT, pattern: str = DATE_PATTERN) -> Column:
    """Date from exactly ``dd.MM.yyyy`` naming a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def parse_timestamp(
    c: str | Column, fmt: str = TIMESTAMP_FORMAT, pattern: str = TIMESTAMP_PATTERN
) -> Column:
    """Timestamp from exactly ``dd.MM.yyyy HH:mm``, read as UTC whatever the session time zone."""
    c = _col(c)
    return F.when(
        c.rlike(pattern),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z")),
    )


def parse_amount(c: str | Column) -> Column:
    """decimal(16,5) from an optional sign, digits and optional decimals; overflow gives null."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE))


def parse_iso_timestamp(c: str | Column) -> Column:
    """Timestamp from ISO-8601 text such as a service response time, with up to six decimals of a second.

    A time without a zone is UTC whatever the session time zone; bad text gives null.
    """
    c = _col(c)
    zoned = F.when(c.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(zoned))

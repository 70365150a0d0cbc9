"""Taking over transaction tables that were stored with inferred column types.

In such tables contract ids are 32-bit integers, values are doubles, and dates and times are text in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.sources import tables


def migrate_transactions(old: DataFrame, table: str) -> DataFrame:
    """Write the rows of ``old`` as a transaction table in the declared types; returns the new table.

    Values are rounded to five decimals. Below ten billion these are exactly the decimals that the double was made from.
    Null stays null. A value that the declared type can't hold fails the job before anything shows in the new table.
    """
    declared = old.withColumns(
        {
            "CONTRACT_SOURCE_SYSTEM_ID": F.col("CONTRACT_SOURCE_SYSTEM_ID").cast("bigint"),
            "CONFORMED_VALUE": F.col("CONFORMED_VALUE").cast("decimal(16,5)"),
            "BUSINESS_DATE": F.col("BUSINESS_DATE").cast("date"),
            "CREATION_DATE": F.concat("CREATION_DATE", F.lit(" UTC")).cast("timestamp"),
        }
    )
    tables.create_from(declared.select(*schemas.TRANSACTION_COLUMNS), table)
    return tables.read_table(old.sparkSession, table, schemas.TRANSACTION_DDL)

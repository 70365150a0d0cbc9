"""The jobs. Each public job takes ``(spark, tables_dir, ...)``, where ``tables_dir`` holds the
landed and stored tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write put their
tables below the session's shared checkpoint folder (see :mod:`claimflow.session`)."""

import datetime as dt

# Default run clock, used when the caller does not fix one.
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)

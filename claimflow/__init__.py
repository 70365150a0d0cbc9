"""claimflow: insurance claim and contract landing files to conformed transaction tables on Spark.

The package is organised by role:

* ``functions`` - column expressions (typing of landed text, conforming rules, MD4, lookup bodies).
* ``sources``   - readers for landed claim and contract lines and the commit-directory table store.
* ``operators`` - reusable DataFrame transforms (contract matching, insert-only merge, upsert,
  required-column checks, latest-version selection).
* ``plans``     - the jobs: digest ingest, transaction load, gold publish and the reports built on them.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

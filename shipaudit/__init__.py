"""shipaudit: parcel invoice reconciliation and re-rating on Apache Spark.

The package audits what parcel carriers bill against what the shipper's own
systems recorded.  Every job is a lazy ``DataFrame -> DataFrame`` composition
of built-in Spark operators, so Catalyst can prune columns, push filters into
the parquet or CSV scans and plan joins and aggregations for a cluster.

Sub-packages:

* ``functions``  -- ``Column -> Column`` building blocks (money, weights,
  zones, packed manifest lists, identifier guards).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (global row
  positions, null-matching enrichment joins, keep-first dedupe, rate lookup).
* ``sources``    -- feed readers and report writers (CSV, workbooks, mixed
  folders, time-stamped runs, ingest ledger).
* ``plans``      -- the audit jobs themselves (reconciliation, re-rating,
  manifest normalisation, enrichment, express totals, charge analytics).
* ``streaming``  -- Structured Streaming versions of the jobs that follow
  arriving invoice and manifest files.
"""

__version__ = "0.1.0"

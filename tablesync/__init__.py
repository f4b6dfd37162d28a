"""tablesync: keep replica tables in step with their sources, on Spark.

The package is organised the way a data team reads a replication job:

* ``sources``   -- reading sources and replicas, publishing new table snapshots,
  the hub's state tables (control rows and the step log), JDBC targets.
* ``functions`` -- column expressions: object-name splitting, watermark text,
  zone-free timestamps.
* ``operators`` -- DataFrame -> DataFrame building blocks: column alignment and
  type conformance, change capture, upsert and merge by key actions, delete
  propagation, distributed ranks and running maxima, integrity checks,
  source/replica comparison, reconciliation, schema drift, the column catalog
  and step-log reports.
* ``plans``     -- whole jobs that read tables, write replicas and record state:
  full refresh, batched load, incremental sync, the automatic mode choice and
  the multi-table sync, plus the reports a hub runs over its own tables.
* ``streaming`` -- applying a change feed with Structured Streaming.

``session`` holds the recommended session settings and the shared work
folder; ``testing`` compares a DataFrame with a DuckDB statement over the same
Parquet tables.
"""

__version__ = "0.1.0"

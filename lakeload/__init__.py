"""lakeload: load raw landing files into queryable Parquet lake tables with Spark.

A table spec names a landing folder (Parquet or CSV), an optional SQL transform, a
declared target schema and a write operation (insert, bulk insert, upsert, delete,
partition overwrite, table overwrite). The library reads the landing data, transforms
and conforms it, writes it copy-on-write into partitioned Parquet, registers the table
in the Spark catalog, and reports what each run did.

Sub-packages:

- ``sources``: landing-file readers (Parquet, CSV, whole text files) and a small
  filesystem helper for staging folders.
- ``functions``: column expressions shared by the jobs (months, rounding, CSV line
  splitting, record-schema parsing).
- ``operators``: DataFrame operators: SQL transform, schema conformance, latest row
  per key, the write operations, catalog sync, profiling and run verdicts.
- ``plans``: the jobs built from the operators, one module per data domain.
- ``streaming``: incremental and continuous versions of the jobs (Structured Streaming).
"""

__version__ = "0.1.0"

"""sluice: replicate relational tables into analytics tables on Spark.

The library discovers the tables of a source database, extracts them in
parallel, stages them as versioned Parquet run snapshots, conforms column
names, types and constraints, and loads them by overwrite, append or
load-each-file-once ingestion, in batch or as a stream, with row-level
lineage back to the staged file.

Every operator takes and returns DataFrames and leaves planning to Catalyst;
only table names, schemas, bounds, file names and counts reach the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

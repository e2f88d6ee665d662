"""Deployment settings shared by the jobs.

The stage root is where extract runs write `<schema>/tables/<table>/run_<id>/`
folders; the stage listing and the warehouse copy history name files relative
to it.
"""

# Stage root of the replication deployment, as it appears in stage listings.
STAGE_ROOT = "s3a://replica-stage-example/db-data/schemas"

# Rows per extract chunk and rows per staged Parquet file (and row group).
CHUNK_ROWS = 50_000
MAX_ROWS_PER_FILE = 250_000

# Compression of staged files and targets.
PARQUET_COMPRESSION = "zstd"

# Parallel range reads per table and JDBC fetch size.
DEFAULT_NUM_PARTITIONS = 64
DEFAULT_FETCH_SIZE = 10_000

# Schemas that hold the database's own catalog rather than user tables.
SYSTEM_SCHEMAS = ("information_schema", "pg_catalog")

# Lineage columns stamped on loaded rows.
LOADED_TS_COL = "_etl_loaded_timestamp"
SOURCE_FILE_COL = "_etl_source_file"

# Statuses of the warehouse copy history that mean rows reached the target.
LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")
FAILED_STATUS = "LOAD_FAILED"

"""Every report that SQL can state, compared with its reference SQL run by DuckDB.

Run on the smallest scale and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from sluice.functions import types as ty
from sluice.operators import load_history as lh
from sluice.operators import profile as pr
from sluice.operators import split as sp
from sluice.operators import stage_inventory as si
from sluice.plans import jobs
from sluice.plans import quarantine as qu
from sluice.sources import catalog as cat

from .conftest import assert_same_as_sql

REPORTS = {
    "stage_runs": (si.run_stage_runs, si.STAGE_RUNS_SQL),
    "incomplete_runs": (si.run_incomplete_runs, si.INCOMPLETE_RUNS_SQL),
    "stage_junk_files": (si.run_stage_junk_files, si.STAGE_JUNK_FILES_SQL),
    "latest_complete_runs": (si.run_latest_complete_runs, si.LATEST_COMPLETE_RUNS_SQL),
    "late_staged_files": (si.run_late_staged_files, si.LATE_STAGED_FILES_SQL),
    "duplicate_loads": (lh.run_duplicate_loads, lh.DUPLICATE_LOADS_SQL),
    "failed_loads": (lh.run_failed_loads, lh.FAILED_LOADS_SQL),
    "expired_loaded_files": (lh.run_expired_loaded_files, lh.EXPIRED_LOADED_FILES_SQL),
    "pending_files": (lh.run_pending_files, lh.PENDING_FILES_SQL),
    "load_history_by_table": (lh.run_load_history_by_table, lh.LOAD_HISTORY_BY_TABLE_SQL),
    "partially_loaded_runs": (lh.run_partially_loaded_runs, lh.PARTIALLY_LOADED_RUNS_SQL),
    "prunable_runs": (lh.run_prunable_runs, lh.PRUNABLE_RUNS_SQL),
    "target_freshness": (lh.run_target_freshness, lh.TARGET_FRESHNESS_SQL),
    "catalog_tables": (cat.run_catalog_tables, cat.CATALOG_TABLES_SQL),
    "catalog_schema_tables": (cat.run_catalog_schema_tables, cat.CATALOG_SCHEMA_TABLES_SQL),
    "catalog_columns": (cat.run_catalog_columns, cat.CATALOG_COLUMNS_SQL),
    "select_tables": (cat.run_select_tables, cat.SELECT_TABLES_SQL),
    "pick_split_columns": (cat.run_pick_split_columns, cat.PICK_SPLIT_COLUMNS_SQL),
    "catalog_orphans": (cat.run_catalog_orphans, cat.CATALOG_ORPHANS_SQL),
    "name_conflicts": (cat.run_name_conflicts, cat.NAME_CONFLICTS_SQL),
    "replicate_with_quarantine": (qu.run_replicate_with_quarantine, qu.REPLICATE_WITH_QUARANTINE_SQL),
    "schema_inventory": (cat.run_schema_inventory, cat.SCHEMA_INVENTORY_SQL),
    "map_column_types": (ty.run_map_column_types, ty.MAP_COLUMN_TYPES_SQL),
    "target_table_ddl": (ty.run_target_table_ddl, ty.TARGET_TABLE_DDL_SQL),
    "null_profile": (pr.run_null_profile, pr.NULL_PROFILE_SQL),
    "length_profile": (pr.run_length_profile, pr.LENGTH_PROFILE_SQL),
    "exact_duplicate_rows": (pr.run_exact_duplicate_rows, pr.EXACT_DUPLICATE_ROWS_SQL),
    "dangling_references": (pr.run_dangling_references, pr.DANGLING_REFERENCES_SQL),
    "column_bounds": (sp.run_column_bounds, sp.COLUMN_BOUNDS_SQL),
    "split_range_skew": (sp.run_split_range_skew, sp.SPLIT_RANGE_SKEW_SQL),
    "jdbc_query_scan": (jobs.run_jdbc_query_scan, jobs.JDBC_QUERY_SCAN_SQL),
    "jdbc_table_scan": (jobs.run_jdbc_table_scan, jobs.JDBC_TABLE_SCAN_SQL),
    "jdbc_partitioned_scan": (jobs.run_jdbc_partitioned_scan, jobs.JDBC_PARTITIONED_SCAN_SQL),
    "order_by_first_column": (jobs.run_order_by_first_column, jobs.ORDER_BY_FIRST_COLUMN_SQL),
    "write_run_snapshot": (jobs.run_write_run_snapshot, jobs.WRITE_RUN_SNAPSHOT_SQL),
    "export_dated_snapshots": (jobs.run_export_dated_snapshots, jobs.EXPORT_DATED_SNAPSHOTS_SQL),
    "load_row_counts": (jobs.run_load_row_counts, jobs.LOAD_ROW_COUNTS_SQL),
    "enforce_constraints": (jobs.run_enforce_constraints, jobs.ENFORCE_CONSTRAINTS_SQL),
    "replicate_direct": (jobs.run_replicate_direct, jobs.REPLICATE_DIRECT_SQL),
    "replicate_rowwise": (jobs.run_replicate_rowwise, jobs.REPLICATE_ROWWISE_SQL),
    "json_to_variant": (jobs.run_json_to_variant, jobs.JSON_TO_VARIANT_SQL),
    "bad_json_rows": (jobs.run_bad_json_rows, jobs.BAD_JSON_ROWS_SQL),
    "jdbc_batch_insert": (jobs.run_jdbc_batch_insert, jobs.JDBC_BATCH_INSERT_SQL),
    "orders_status_reconciliation": (jobs.run_orders_status_reconciliation, jobs.ORDERS_STATUS_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, folder, name):
    run, sql = REPORTS[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same_as_sql(run(spark, tables_dir), tables_dir, sql)

"""Names of the queries a user can run from the command line, each a function of
``(spark, tables_dir)``."""

from __future__ import annotations

from dimhistory.plans import activity_queries as act
from dimhistory.plans import audit_queries as aq
from dimhistory.plans import event_queries as ev
from dimhistory.plans import history_queries as hq
from dimhistory.plans import job_queries as jq
from dimhistory.plans import model_queries as mq
from dimhistory.plans import presence_queries as pq
from dimhistory.plans import storage_queries as sq

QUERIES = {
    "scd2_initial_load": hq.scd2_initial_load,
    "scd2_merge": hq.scd2_merge,
    "scd2_replay": hq.scd2_replay,
    "scd2_key_history": hq.scd2_key_history,
    "active_versions": hq.active_versions,
    "expired_versions": hq.expired_versions,
    "open_versions": hq.open_versions_query,
    "close_versions": hq.close_versions_query,
    "history_union_all": hq.history_union_all,
    "snapshot_diff": hq.snapshot_diff,
    "unchanged_rows": hq.unchanged_rows,
    "new_or_changed_rows": hq.new_or_changed_rows,
    "changed_or_deleted_rows": hq.changed_or_deleted_rows,
    "tracked_change_predicate": hq.tracked_change_predicate,
    "untracked_drift": hq.untracked_drift,
    "point_in_time_members": hq.point_in_time_members,
    "versions_per_member": hq.versions_per_member,
    "member_gaps": hq.member_gaps,
    "month_end_member_counts": hq.month_end_member_counts,
    "late_snapshot_rows": hq.late_snapshot_rows,
    "member_latest_profile": hq.member_latest_profile,
    "history_compaction": hq.history_compaction,
    "tracked_column_changes": hq.tracked_column_changes,
    "snapshot_quarantine": hq.snapshot_quarantine,
    "history_validation": hq.history_validation,
    "base_extract_quarantine": hq.base_extract_quarantine,
    "conform_snapshot": hq.conform_snapshot,
    "stamp_snapshot_date": hq.stamp_snapshot_date,
    "derive_snapshot": hq.derive_snapshot,
    "validity_dates": hq.validity_dates,
    "attribute_casts": hq.attribute_casts,
    "activity_member_version": act.activity_member_version,
    "reviews_per_member_version": act.reviews_per_member_version,
    "activity_counters_by_month": act.activity_counters_by_month,
    "activity_late_arrivals": act.activity_late_arrivals,
    "approx_heavy_activity_members": act.approx_heavy_activity_members,
    "approx_reviewers_per_business": act.approx_reviewers_per_business,
    "approx_members_per_snapshot": act.approx_members_per_snapshot,
    "approx_version_length_quantiles": act.approx_version_length_quantiles,
    "first_run_parquet_history": jq.first_run_parquet_history,
    "first_run_catalog_table": jq.first_run_catalog_table,
    "monthly_run_parquet": jq.monthly_run_parquet,
    "history_partitioned_write": jq.history_partitioned_write,
    "replay_all_snapshots": jq.replay_all_snapshots,
    "merge_run_counts": jq.merge_run_counts,
    "history_file_layout": jq.history_file_layout,
    "restart_pending_runs": jq.restart_pending_runs,
    "snapshot_preparation": jq.snapshot_preparation,
    "scd2_merge_sql": hq.scd2_merge_sql,
    "event_count_history": ev.event_count_history,
    "event_count_run_counts": ev.event_count_run_counts,
    "legacy_history_repair": hq.legacy_history_repair,
    "member_departure_model": mq.member_departure_model,
    "version_change_columns": hq.version_change_columns,
    "history_as_of_run": jq.history_as_of_run,
    "csv_run_sequence": jq.csv_run_sequence,
    "catalog_run_sequence": jq.catalog_run_sequence,
    "csv_scan_inferred": sq.csv_scan_inferred,
    "csv_scan_typed": sq.csv_scan_typed,
    "parquet_history_scan": sq.parquet_history_scan,
    "parquet_history_sink": sq.parquet_history_sink,
    "table_history_scan": sq.table_history_scan,
    "orc_table_sink": sq.orc_table_sink,
    "staged_history_publish": sq.staged_history_publish,
    "monthly_run_catalog_table": sq.monthly_run_catalog_table,
    "bucketed_history_runs": sq.bucketed_history_runs,
    "late_rows_restatement": jq.late_rows_restatement,
    "departed_member_erasure": jq.departed_member_erasure,
    "closed_segment_compaction": jq.closed_segment_compaction,
    "history_source_reconciliation": aq.history_source_reconciliation,
    "friend_departures": aq.friend_departures,
    "early_run_impact": pq.early_run_impact,
    "member_retention": pq.member_retention,
}

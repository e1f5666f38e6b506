"""Named jobs, for the command-line runner and the run log."""

from __future__ import annotations

from tessera.plans import (
    action_jobs, contract_analysis, contract_dimension, contract_jobs, member_marts, order_jobs, org_jobs, quality_jobs,
    schedule, stock_history, touch_jobs, trade_marts,
)
from tessera.plans import (
    evolve_jobs, incremental_jobs, load_jobs, load_rules, order_product_marts, runner, shop_marts, supply_marts,
)

JOBS = {
    "contract_pu_analysis": contract_analysis.contract_pu_analysis,
    "order_summary": trade_marts.order_summary,
    "trade_wide": trade_marts.trade_wide,
    "after_sale_wide": trade_marts.after_sale_wide,
    "campaign_new_user_rate": trade_marts.campaign_new_user_rate,
    "product_center": member_marts.product_center,
    "user_center": member_marts.user_center,
    "user_profile": member_marts.user_profile,
    "order_center": member_marts.order_center,
    "user_behavior_union": member_marts.user_behavior_union,
    "delete_flag_derivation": order_jobs.delete_flag_derivation,
    "sequence_key": order_jobs.sequence_key,
    "header_line_join": order_jobs.header_line_join,
    "cast_key_join": order_jobs.cast_key_join,
    "spend_tiering": order_jobs.spend_tiering,
    "product_sales_rank": order_jobs.product_sales_rank,
    "top_orders_nulls": order_jobs.top_orders_nulls,
    "sample_key_values": order_jobs.sample_key_values,
    "priority_union_dedup": order_jobs.priority_union_dedup,
    "changed_order_keys": order_jobs.changed_order_keys,
    "cast_to_target": order_jobs.cast_to_target,
    "fit_length_precision": order_jobs.fit_length_precision,
    "contract_metrics_latest": contract_jobs.contract_metrics_latest,
    "outer_join_compare": contract_jobs.outer_join_compare,
    "pu_version_as_of": org_jobs.pu_version_as_of,
    "pu_hierarchy_expand": org_jobs.pu_hierarchy_expand,
    "pu_hierarchy_gaps": org_jobs.pu_hierarchy_gaps,
    "pu_tree_rollup": org_jobs.pu_tree_rollup,
    "ordered_concat": action_jobs.ordered_concat,
    "member_sessions": action_jobs.member_sessions,
    "approx_daily_active_members": action_jobs.approx_daily_active_members,
    "approx_order_amount_quantiles": action_jobs.approx_order_amount_quantiles,
    "dq_duplicate_keys": quality_jobs.dq_duplicate_keys,
    "dq_not_null": quality_jobs.dq_not_null,
    "dq_value_domain": quality_jobs.dq_value_domain,
    "dq_row_consistency": quality_jobs.dq_row_consistency,
    "dq_count_reconcile": quality_jobs.dq_count_reconcile,
    "dq_content_reconcile": quality_jobs.dq_content_reconcile,
    "dq_validity_chain": quality_jobs.dq_validity_chain,
    "dq_join_fanout": quality_jobs.dq_join_fanout,
    "dq_rule_set": quality_jobs.dq_rule_set,
    "profile_key_uniqueness": quality_jobs.profile_key_uniqueness,
    "profile_key_overlap": quality_jobs.profile_key_overlap,
    "profile_match_rate": quality_jobs.profile_match_rate,
    "profile_columns": quality_jobs.profile_columns,
    "profile_dirty_values": quality_jobs.profile_dirty_values,
    "profile_type_fit": quality_jobs.profile_type_fit,
    "profile_join_key_cast": quality_jobs.profile_join_key_cast,
    "profile_skew": quality_jobs.profile_skew,
    "profile_row_survival": quality_jobs.profile_row_survival,
    "replace_partition": load_jobs.replace_partition,
    "delete_insert_window": load_jobs.delete_insert_window,
    "append_action_days": load_jobs.append_action_days,
    "upsert_order_payments": load_jobs.upsert_order_payments,
    "checked_scan": load_jobs.checked_scan_invoice_heads,
    "align_by_name": load_jobs.align_members_by_name,
    "byte_limited_load": load_jobs.byte_limited_load,
    "distributed_layout": load_jobs.distributed_layout,
    "publish_view": load_jobs.publish_order_summary_view,
    "retention_purge_actions": load_jobs.retention_purge_actions,
    "contract_metrics_quarantine_ingest": load_jobs.contract_metrics_quarantine_ingest,
    "contract_metrics_incremental": incremental_jobs.contract_metrics_incremental,
    "order_activity_multi_driver": incremental_jobs.order_activity_multi_driver,
    "order_totals_rebuild_affected": incremental_jobs.order_totals_rebuild_affected,
    "trade_orders_initial_and_increment": incremental_jobs.trade_orders_initial_and_increment,
    "add_column_frozen_check": evolve_jobs.add_column_frozen_check,
    "backfill_column_span": evolve_jobs.backfill_column_span,
    "frozen_column_diff": evolve_jobs.frozen_column_diff,
    "checked_load_run": load_rules.checked_load_run,
    "shop_center": shop_marts.shop_center,
    "supply_chain_stock": supply_marts.supply_chain_stock,
    "order_product_wide": order_product_marts.order_product_wide,
    "trial_before_overwrite": load_rules.trial_before_overwrite,
    "load_run_log": runner.load_run_log,
    "failed_load_diagnosis": load_rules.failed_load_diagnosis,
    "member_activity_incremental": incremental_jobs.member_activity_incremental,
    "favourite_action_type": action_jobs.favourite_action_type,
    "actions_in_window_by_partition": action_jobs.actions_in_window_by_partition,
    "scheduled_catch_up": schedule.scheduled_catch_up,
    "order_last_touch": touch_jobs.order_last_touch,
    "region_revenue_restated": org_jobs.region_revenue_restated,
    "contract_dimension": contract_dimension.contract_dimension,
    "stock_status_history": stock_history.stock_status_history,
}

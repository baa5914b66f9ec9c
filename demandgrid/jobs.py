"""Job registry: every job by name, each a function of (spark, tables_dir) returning a DataFrame."""

from __future__ import annotations

from demandgrid.plans import cell_reports, demand_jobs, feed_jobs, fixes, forecast, monthly, next_week, places, search_profile, steady_state, zone_tags
from demandgrid.streaming import tables as streaming_tables

JOBS = {
    # trip feeds
    "trip_feed_harmonise": feed_jobs.trip_feed_harmonise,
    "trip_validation_quarantine": feed_jobs.trip_validation_quarantine,
    "valid_endpoints": feed_jobs.valid_trip_ends,
    "feed_quality_report": feed_jobs.feed_quality_report,
    "trip_dedup": feed_jobs.trip_dedup,
    # demand tables
    "demand_green_feed": demand_jobs.green_feed_demand,
    "demand_green": demand_jobs.green_demand,
    "demand_2014_layout": monthly.demand_2014_layout,
    "demand_2015_layout": monthly.demand_2015_layout,
    "demand_stage_counts": monthly.demand_stage_counts,
    "demand_all_feeds": demand_jobs.all_feeds_demand,
    "demand_absolute_frames": demand_jobs.green_demand_absolute_frames,
    "demand_no_lookahead": demand_jobs.green_demand_no_lookahead,
    "demand_trip_measure": demand_jobs.green_demand_trip_measure,
    "demand_keep_unmatched": demand_jobs.green_demand_keep_unmatched,
    "latest_frames_top": demand_jobs.green_latest_frames_top,
    "demand_csv_export": demand_jobs.demand_csv_round_trip,
    "incremental_monthly_demand": monthly.incremental_monthly_demand,
    # cell reports
    "hourly_pickups_citywide": cell_reports.hourly_pickups_citywide,
    "pickup_counts_hourly": cell_reports.pickup_counts_hourly,
    "dropoff_counts_hourly": cell_reports.dropoff_counts_hourly,
    "busiest_cells_top": cell_reports.busiest_cells_top,
    "cell_hour_profile": cell_reports.cell_hour_profile,
    "cell_balance_daily": cell_reports.cell_balance_daily,
    "approx_distinct_cells_daily": cell_reports.approx_distinct_cells_daily,
    "approx_duration_quantiles": cell_reports.approx_duration_quantiles,
    "daily_top_cells": cell_reports.daily_top_cells,
    "cell_dwell_balance": cell_reports.cell_dwell_balance,
    "demand_restatements": cell_reports.demand_restatements,
    "balanced_regions": cell_reports.balanced_regions,
    "demand_by_run_window": demand_jobs.green_demand_by_run_window,
    "forecast_monthly_backtest": forecast.forecast_monthly_backtest,
    "trip_zone_tagging": zone_tags.trip_zone_tagging,
    "search_precision_profile": search_profile.search_precision_profile,
    "cab_steady_state": steady_state.cab_steady_state,
    "forecast_next_week": next_week.forecast_next_week,
    "od_flows": cell_reports.od_flows,
    "od_flows_hourly": cell_reports.od_flows_hourly,
    "occupied_cell_bounds": cell_reports.occupied_cell_bounds,
    "neighbourhood_pickups": cell_reports.neighbourhood_pickups,
    "neighbourhood_pickups_hourly": cell_reports.neighbourhood_pickups_hourly,
    "cell_prefix_rollup": cell_reports.cell_prefix_rollup,
    "hotspot_components": cell_reports.hotspot_components,
    # venues, zones, keys
    "normalise_venues": places.normalise_venues,
    "venue_cells": places.venue_cells,
    "venue_key_ranges": places.venue_key_ranges,
    "venue_nearby_fixes": places.venue_nearby_fixes,
    "venue_area_pickups": places.venue_area_pickups,
    "zone_cell_centres": places.zone_cell_centres,
    "zone_cell_bounds": places.zone_cell_bounds,
    "zone_adjacency": places.zone_adjacency,
    "zone_cells_validation": places.zone_cells_validation,
    "zone_pickups": places.zone_pickups,
    "trip_zorder_layout": places.trip_zorder_layout,
    # GPS fixes
    "fix_dedup": fixes.fix_dedup,
    "fix_restore": fixes.fix_restore,
    "late_fix_report": fixes.late_fix_report,
    "supply_demand_hourly": fixes.supply_demand_hourly,
    # forecast
    "demand_extract_clean": forecast.demand_extract_clean,
    "calendar_features": forecast.calendar_features,
    "calendar_true_features": forecast.calendar_true_features,
    "label_ranks": forecast.extract_label_ranks,
    "categorical_features": forecast.categorical_features,
    "forecast_training_table": forecast.forecast_training_table,
    "baseline_metrics": forecast.baseline_metrics,
    "forecast_evaluation": forecast.forecast_evaluation,
    "forecast_predictions": forecast.forecast_predictions,
    "forecast_count_label": forecast.forecast_count_label,
    "forecast_from_trips": forecast.forecast_from_trips,
    "forecast_feature_importance": forecast.forecast_feature_importance,
    # streaming
    "streaming_pickup_counts": streaming_tables.streaming_pickup_counts,
    "streaming_demand_upsert": streaming_tables.streaming_demand_upsert,
    "streaming_fix_dedup": streaming_tables.streaming_fix_dedup,
    "streaming_fix_cell_counts": streaming_tables.streaming_fix_cell_counts,
    "streaming_trip_validation": streaming_tables.streaming_trip_validation,
}

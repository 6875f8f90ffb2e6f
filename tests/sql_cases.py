"""Map each query to the reference DuckDB SQL that computes its expected result."""

from fleetpulse.plans import (
    alerts,
    alerts_sql,
    fleet,
    fleet_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    samples,
    samples_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)

# Free-text columns, which the reference SQL omits.
TEXT_COLUMNS = {"message", "subject", "body", "listing", "caption"}

SQL_CASES = {
    ingest.ingest_status: ingest_sql.STATUS_VALUES_SQL,
    ingest.ingest_settings: ingest_sql.SETTING_VALUES_SQL,
    ingest.normalize_readings: ingest_sql.READINGS_SQL,
    ingest.ingest_replication: ingest_sql.REPLICATION_SQL,
    ingest.ingest_cpu: ingest_sql.CPU_TICKS_SQL,
    ingest.ingest_loadavg: ingest_sql.LOAD_AVERAGE_SQL,
    ingest.ingest_memory: ingest_sql.MEMORY_SIZES_SQL,
    ingest.ingest_paging: ingest_sql.PAGING_SQL,
    ingest.ingest_disk_usage: ingest_sql.DISK_USAGE_SQL,
    ingest.custom_metrics: ingest_sql.CUSTOM_METRICS_SQL,
    ingest.assemble_snapshots: ingest_sql.ASSEMBLED_POLLS_SQL,
    samples.latest_marks: samples_sql.LATEST_MARKS_SQL,
    samples.counter_deltas: samples_sql.COUNTER_DELTAS_SQL,
    samples.gauge_deltas: samples_sql.GAUGE_DELTAS_SQL,
    samples.rates: samples_sql.RATES_SQL,
    samples.pair_by_id_step: samples_sql.ID_GAP_PAIRS_SQL,
    samples.rollup_hour: samples_sql.HOUR_ROLLUP_SQL,
    samples.rollup_day: samples_sql.DAY_ROLLUP_SQL,
    samples.rollup_mean_rate: samples_sql.MEAN_RATES_SQL,
    samples.to_long: samples_sql.LONG_ROLLUP_SQL,
    samples.metric_history: samples_sql.METRIC_HISTORY_SQL,
    series.recent: series_sql.RECENT_SQL,
    series.downsample: series_sql.DOWNSAMPLE_SQL,
    series.weekly_profile: series_sql.WEEKLY_PROFILE_SQL,
    series.gap_fill: series_sql.GAP_FILL_SQL,
    series.series_extents: series_sql.SERIES_EXTENTS_SQL,
    series.freshness: series_sql.FRESHNESS_SQL,
    series.pack_series: series_sql.PACKED_SERIES_SQL,
    series.chart_bounds: series_sql.CHART_BOUNDS_SQL,
    series.quantize_series: series_sql.SPARKLINES_SQL,
    series.custom_series: series_sql.CUSTOM_SERIES_SQL,
    reports.brief_report: reports_sql.BRIEF_PAGE_SQL,
    reports.dashboard_dataset: reports_sql.DASHBOARD_SQL,
    reports.custom_report: reports_sql.CUSTOM_CHARTS_SQL,
    reports.weekly_heatmap: reports_sql.WEEKLY_HEATMAP_SQL,
    alerts.evaluate_rules: alerts_sql.RULE_OUTCOMES_SQL,
    alerts.evaluate_guarded_rules: alerts_sql.GUARDED_OUTCOMES_SQL,
    alerts.alert_history: alerts_sql.FIRINGS_SQL,
    alerts.alert_episodes: alerts_sql.EPISODES_SQL,
    alerts.alert_notifications: alerts_sql.NOTICES_SQL,
    alerts.alert_digest: alerts_sql.DIGESTS_SQL,
    alerts.pending_alerts: alerts_sql.BOARD_SQL,
    alerts.check_alerts: alerts_sql.CHECK_TOTALS_SQL,
    alerts.alert_triage: alerts_sql.TRIAGE_SQL,
    alerts.alert_rule_stats: alerts_sql.RULE_STATS_SQL,
    alerts.alert_delay_trials: alerts_sql.DELAY_TRIALS_SQL,
    alerts.alert_suspects: alerts_sql.SUSPECT_STATEMENTS_SQL,
    alerts.incident_groups: alerts_sql.INCIDENTS_SQL,
    alerts.process_summary: alerts_sql.PROCESS_SUMMARY_SQL,
    maintenance.read_snapshots: maintenance_sql.SNAPSHOT_RANGE_SQL,
    maintenance.append_snapshots: maintenance_sql.APPENDED_SNAPSHOTS_SQL,
    maintenance.purge_snapshots: maintenance_sql.PURGE_COUNTS_SQL,
    maintenance.purge_alerts: maintenance_sql.PURGED_ALERT_LOG_SQL,
    maintenance.missing_buckets: maintenance_sql.MISSING_BUCKETS_SQL,
    maintenance.backfill_rollup: maintenance_sql.BACKFILLED_ROLLUPS_SQL,
    maintenance.refresh_rollup: maintenance_sql.REFRESHED_ROLLUPS_SQL,
    maintenance.rebuild_aggregation: maintenance_sql.REBUILD_OUTCOMES_SQL,
    maintenance.deploy_schema: maintenance_sql.DEPLOYED_COLUMNS_SQL,
    maintenance.collect_cycle: maintenance_sql.CYCLE_SUMMARY_SQL,
    maintenance.custom_query_rollout: maintenance_sql.CUSTOM_ROLLOUT_SQL,
    maintenance.shift_history: maintenance_sql.SHIFTED_HISTORY_SQL,
    streams.stream_collect: streams_sql.COLLECTED_BUCKETS_SQL,
    streams.stream_snapshots: streams_sql.DUMPED_SNAPSHOTS_SQL,
    streams.stream_samples: streams_sql.STORED_SAMPLES_SQL,
    streams.stream_rollups: streams_sql.STORED_ROLLUPS_SQL,
    streams.stream_alerts: alerts_sql.NOTICES_SQL,
    streams.stream_poll_gaps: streams_sql.SILENCES_SQL,
    fleet.setting_changes: fleet_sql.SETTING_CHANGES_SQL,
    fleet.setting_change_impact: fleet_sql.CHANGE_IMPACT_SQL,
    fleet.config_drift: fleet_sql.CONFIG_DRIFT_SQL,
    fleet.server_inventory: fleet_sql.ATTRIBUTE_PERIODS_SQL,
    fleet.restart_log: fleet_sql.RESTARTS_SQL,
    fleet.collection_health: fleet_sql.COLLECTION_HEALTH_SQL,
    fleet.metric_dropouts: fleet_sql.METRIC_DROPOUTS_SQL,
    fleet.fleet_traffic: fleet_sql.HOURLY_TRAFFIC_SQL,
    fleet.fleet_top_servers: fleet_sql.TOP_SERVERS_SQL,
    fleet.metric_correlations: fleet_sql.CORRELATIONS_SQL,
    fleet.weekly_anomalies: fleet_sql.WEEKLY_ANOMALIES_SQL,
    fleet.failover_log: fleet_sql.FAILOVERS_SQL,
    fleet.replication_chains: fleet_sql.REPLICATION_CHAINS_SQL,
    fleet.frequent_statements: fleet_sql.FREQUENT_STATEMENTS_SQL,
    fleet.disk_full_forecast: fleet_sql.DISK_FORECAST_SQL,
}

"""Which job each reference SQL file states, for the comparison tests."""

from streamlens.jobs import aircraft, companies, keyvalues, progress, sensors, topics, votes

PAIRS = {
    "sensor_reading_decode": (sensors.sensor_reading_decode, "sensor_readings"),
    "sensor_alerts": (sensors.sensor_alerts, "sensor_alerts"),
    "reading_triage": (sensors.reading_triage, "sensor_record_triage"),
    "sensor_message_landing": (sensors.sensor_message_landing, "landed_sensor_records"),
    "sensor_ingest_quarantine": (sensors.sensor_ingest_quarantine, "quarantined_sensor_records"),
    "triage_counts": (sensors.triage_counts, "sensor_triage_counts"),
    "quarantine_reasons_hourly": (sensors.quarantine_reasons_hourly, "quarantine_reason_hours"),
    "watermark_drop_share": (sensors.watermark_drop_share, "late_reading_shares"),
    "signal_key_discovery": (sensors.signal_key_discovery, "signal_keys_seen"),
    "catalog_duplicates": (sensors.catalog_duplicates, "catalog_repeated_keys"),
    "signal_hourly_stats": (sensors.signal_hourly_stats, "signal_hour_stats"),
    "signal_hourly_levels": (sensors.signal_hourly_levels, "signal_hour_levels"),
    "signal_latest_reading": (sensors.signal_latest_reading, "sensor_latest_per_signal"),
    "alert_episodes": (sensors.alert_episodes, "sensor_alert_episodes"),
    "plant_line_alert_summary": (sensors.plant_line_alert_summary, "plant_line_daily_alerts"),
    "top_alerting_signals": (sensors.top_alerting_signals, "top_alerting_signal_names"),
    "sliding_signal_min": (sensors.sliding_signal_min, "sliding_signal_windows"),
    "signal_silence_gaps": (sensors.signal_silence_gaps, "signal_reading_gaps"),
    "reading_zscore_outliers": (sensors.reading_zscore_outliers, "reading_outliers"),
    "reading_trend_forecast": (sensors.reading_trend_forecast, "hourly_trend_fit"),
    "follower_lines_ingest": (companies.follower_lines_ingest, "follower_lines_typed"),
    "hire_lines_ingest": (companies.hire_lines_ingest, "hire_lines_typed"),
    "follower_means_append": (companies.follower_means_append, "follower_minute_means_final"),
    "follower_means_update": (companies.follower_means_update, "follower_minute_means"),
    "follower_means_complete": (companies.follower_means_complete, "follower_minute_means"),
    "company_window_avg": (companies.company_window_avg, "company_ten_second_means"),
    "company_stream_join": (companies.company_stream_join, "follower_hire_pairs"),
    "company_interval_join": (companies.company_interval_join, "follower_hire_pairs_within_hour"),
    "follower_growth": (companies.follower_growth, "follower_count_changes"),
    "hires_per_company_day": (companies.hires_per_company_day, "daily_hires"),
    "follower_late_share": (companies.follower_late_share, "late_lines_per_file"),
    "company_name_variants": (companies.company_name_variants, "company_name_spellings"),
    "hire_follower_impact": (companies.hire_follower_impact, "hire_follower_counts"),
    "company_overview": (companies.company_overview, "company_current_rows"),
    "late_alert_revisions": (sensors.late_alert_revisions, "late_reading_verdicts"),
    "plant_daily_health": (sensors.plant_daily_health, "plant_day_counts"),
    "line_incidents": (sensors.line_incidents, "line_alert_incidents"),
    "alert_threshold_proposals": (sensors.alert_threshold_proposals, "signal_threshold_proposals"),
    "company_employee_history": (companies.company_employee_history, "company_employee_periods"),
    "company_topic_raw": (companies.company_topic_raw, "company_topic_payloads"),
    "company_topic_ingest": (companies.company_topic_ingest, "company_topic_rows"),
    "multi_topic_read": (companies.multi_topic_read, "three_topic_payloads"),
    "pattern_topic_read": (companies.pattern_topic_read, "pattern_topic_payloads"),
    "topic_archive": (companies.topic_archive, "pattern_topic_payloads"),
    "topic_relay": (companies.topic_relay, "pattern_topic_values"),
    "company_snapshot_upsert": (companies.company_snapshot_upsert, "company_latest_employees"),
    "keyvalue_dedup": (keyvalues.keyvalue_dedup, "distinct_key_value_pairs"),
    "table_chain": (keyvalues.table_chain, "key_value_rows"),
    "drained_row_count": (keyvalues.drained_row_count, "key_value_row_count"),
    "vote_leaderboard": (votes.vote_leaderboard, "vote_daily_totals"),
    "vote_totals_per_file": (votes.vote_totals_per_file, "vote_running_totals_per_file"),
    "vote_daily_winner": (votes.vote_daily_winner, "vote_day_winners"),
    "vote_ingest_validation": (votes.vote_ingest_validation, "clean_vote_rows"),
    "aircraft_type_counts": (aircraft.aircraft_type_counts, "registry_type_counts"),
    "aircraft_registry_merge": (aircraft.aircraft_registry_merge, "registry_current_rows"),
    "aircraft_csv_validation": (aircraft.aircraft_csv_validation, "registry_failed_checks"),
    "duplicate_message_rate": (topics.duplicate_message_rate, "sensor_payload_duplicates"),
    "partition_offset_gaps": (topics.partition_offset_gaps, "topic_partition_offsets"),
    "topic_hourly_volume": (topics.topic_hourly_volume, "topic_hour_volume"),
    "hot_key_report": (topics.hot_key_report, "busiest_message_keys"),
    "payload_field_inventory": (topics.payload_field_inventory, "payload_fields_by_type"),
    "progress_report": (progress.progress_report, "progress_runs"),
    "progress_hourly": (progress.progress_hourly, "progress_per_hour"),
    "progress_failed_runs": (progress.progress_failed_runs, "unfinished_or_failed_runs"),
}

"""Registry of all jobs that can be run by name."""

from vitalstream.plans import (
    alerts,
    customers,
    dead_letters,
    devices,
    drills,
    ingestion,
    metrics,
    quality,
    quality_history,
    readings,
    reports,
    upkeep,
    validation,
)
from vitalstream.streaming import consumer, dedupe, live_quality, monitor, status, views

_JOBS = (
    consumer.ingest_readings_stream,
    consumer.monitored_ingest_stream,
    consumer.record_stage_timings,
    live_quality.live_quality_history_stream,
    ingestion.decode_messages,
    ingestion.dead_letter_envelopes,
    ingestion.rejections_by_reason,
    ingestion.stage_counts,
    ingestion.publish_readings,
    ingestion.publish_and_ingest_run,
    drills.ingest_fail_open,
    drills.ingest_resume_after_stop,
    validation.validate_readings,
    validation.validator_stats,
    validation.constraint_violations,
    validation.consecutive_errors,
    validation.record_run_metrics,
    validation.store_readings,
    customers.register_customers,
    upkeep.compact_readings_table,
    upkeep.repair_stored_readings,
    quality.quality_critical_rows,
    quality.quality_warning_rows,
    quality.quality_batch_checks,
    quality.quality_row_failures,
    quality.quality_rule_results,
    quality.quality_circuit_breaker,
    quality.quality_quarantine_totals,
    quality.quality_dead_letters,
    quality.quality_gate,
    quality.quality_metric_series,
    quality.custom_rule_results,
    quality_history.quality_trend,
    quality_history.top_quality_failures,
    quality_history.rule_failures_by_dimension,
    quality_history.quality_score_series,
    quality_history.quality_pass_fail_rates,
    quality_history.quality_report_daily,
    quality_history.quality_report_weekly,
    quality_history.quality_status_report,
    quality_history.quality_history_retention,
    dead_letters.dlq_inspect,
    dead_letters.dlq_by_reason,
    dead_letters.dlq_backoff_schedule,
    dead_letters.dlq_depth,
    dead_letters.dlq_retry_success_rates,
    dead_letters.dlq_retry,
    dead_letters.dlq_drain,
    dead_letters.dead_letter_round_trip,
    dead_letters.register_then_recover,
    readings.latest_reading_per_customer,
    readings.hourly_heart_rate,
    readings.customer_summary,
    readings.rolling_average,
    readings.ingestion_delay,
    readings.data_span,
    readings.newest_readings,
    readings.customer_recent_readings,
    readings.customer_chart_stats,
    readings.recent_anomalies,
    readings.anomalies_last_hour,
    readings.readings_last_hour,
    readings.last_hour_overview,
    readings.anomalies_by_type,
    readings.anomaly_rate_series,
    readings.dashboard_refresh,
    readings.heart_rate_histogram,
    readings.heart_rate_buckets,
    readings.heart_rate_heatmap,
    readings.heart_rate_percentiles,
    readings.ingestion_delay_percentiles,
    readings.active_customers_approx,
    readings.personal_baseline_outliers,
    readings.resting_rate_model,
    devices.device_status,
    devices.device_failure_episodes,
    devices.device_delay_checks,
    devices.device_status_timeline,
    devices.heart_rate_spikes,
    devices.spike_storms,
    devices.sustained_anomalies,
    devices.edge_event_log,
    monitor.device_monitor_stream,
    monitor.alert_messages,
    status.device_status_stream,
    dedupe.dedupe_readings_stream,
    views.hourly_heart_rate_stream,
    views.closed_hours_stream,
    views.latest_reading_upsert_stream,
    views.anomaly_feed_stream,
    views.device_sessions_stream,
    views.dlq_accumulation_stream,
    metrics.counter_rates,
    metrics.counter_totals,
    metrics.top_rule_failure_rates,
    metrics.latency_quantiles,
    metrics.mean_latency,
    metrics.latency_bands,
    metrics.gauge_bands,
    metrics.system_health_report,
    metrics.expose_metrics,
    metrics.device_gauge_series,
    alerts.alert_rule_values,
    alerts.evaluate_alert_rules,
    alerts.alerts_from_readings,
    alerts.alert_incidents,
    alerts.route_alert_notifications,
    alerts.alert_rule_noise,
    reports.daily_report,
    reports.weekly_report,
    reports.monthly_report,
    reports.report_messages,
    reports.export_all_metrics,
)

JOBS = {job.__name__: job for job in _JOBS}

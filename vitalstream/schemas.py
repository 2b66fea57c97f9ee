"""Explicit schemas for the service's tables. Inputs are never read with schema inference."""

DIMENSIONS = (
    "completeness",
    "validity",
    "consistency",
    "timeliness",
    "uniqueness",
    "statistical",
)

READING_FIELDS = {
    "customer_id": "string",
    "heart_rate": "double",
    "reading_time": "string",
    "is_anomaly": "boolean",
    "anomaly_type": "string",
}

TABLE_SCHEMAS = {
    "customer_profiles": "customer_id string, customer_name string, age int, created_at timestamp",
    "customer_signups": """
        signup_id bigint, customer_id string, customer_name string, age int, submitted_at timestamp""",
    "reading_messages": """
        msg_offset bigint, partition_no int, msg_key binary, msg_value binary, received_at timestamp""",
    "incoming_readings": """
        arrival_id bigint, batch_id bigint, customer_id string, heart_rate double, reading_time string,
        is_anomaly boolean, anomaly_type string, received_at timestamp""",
    "stored_readings": """
        reading_id bigint, customer_id string, heart_rate int, reading_ts timestamp,
        is_anomaly boolean, anomaly_type string, ingested_at timestamp""",
    "anomaly_log": """
        reading_id bigint, customer_id string, heart_rate int, anomaly_type string,
        reading_ts timestamp, detected_at timestamp""",
    "dead_letters": """
        msg_offset bigint, partition_no int, msg_key binary, msg_value binary, logged_at timestamp""",
    "requeued_letters": """
        msg_offset bigint, partition_no int, msg_key binary, msg_value binary, logged_at timestamp""",
    "quality_history": """
        snapshot_id bigint, taken_at timestamp, batch_size bigint, rows_passed bigint, rows_failed bigint,
        overall_score double,
        dimension_scores struct<completeness: double, validity: double, consistency: double,
                                timeliness: double, uniqueness: double, statistical: double>,
        rule_failures array<struct<rule_name: string, failures: bigint>>,
        customer_failures array<struct<customer_id: string, failures: bigint>>,
        engine_used string, breaker_tripped boolean""",
    "quality_customer_failures": """
        snapshot_id bigint, taken_at timestamp, customer_id string, failures bigint""",
    "quality_expired_totals": f"""
        taken_day date, batches bigint, total_rows bigint, rows_passed bigint, rows_failed bigint,
        breaker_trips bigint, overall_sum double,
        {", ".join(f"{name}_sum double, {name}_count bigint" for name in DIMENSIONS)}""",
    "quality_expired_failures": "kind string, name string, failures bigint",
    "metric_samples": """
        instance_name string, metric_name string, customer_id string, label_value string,
        sampled_at timestamp, metric_value double""",
    "alert_firings": """
        alert_name string, instance_name string, customer_id string, severity string,
        starts_at timestamp, ends_at timestamp""",
    "alert_rules": """
        alert_name string, rule_kind string, metric_name string, other_metric string, window_sec int,
        comparator string, threshold double, hold_sec int, severity string""",
    "custom_rules": """
        rule_name string, rule_dimension string, severity string, check_kind string, target_field string,
        min_value double, max_value double, allowed_values array<string>, regex_text string,
        mostly_percent int, is_enabled boolean""",
}

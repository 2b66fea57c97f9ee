"""DuckDB SQL equivalents of the analytical queries over the stored readings."""

from vitalstream.plans.common_sql import (
    READINGS,
    rounded_ratio_sql,
    seconds,
    count_where,
    generate_window_ends,
)

_AVG_HEART_RATE = rounded_ratio_sql("sum(heart_rate)", "count(heart_rate)", 1)
_NEWEST_FIRST = "ORDER BY reading_ts DESC, reading_id DESC"
_IN_LAST_HOUR = "reading_ts >= (SELECT max(reading_ts) FROM readings) - INTERVAL 1 HOUR"
_ANOMALY_TYPE = "if(anomaly_type <> '', anomaly_type, 'UNKNOWN')"
_INGESTION_DELAY_US = "(epoch_us(ingested_at) - epoch_us(reading_ts))"
_BUCKETED = """bucketed AS (
    SELECT *, unnest(['30', '40', '50', '60', '70', '80', '90', '100', '110', '120', '130', '150', '180', '200', '250',
        '+Inf']) AS upper_edge
    FROM readings)"""
_CUMULATIVE_BUCKET_COUNT = count_where(
    "upper_edge = '+Inf' OR heart_rate <= try_cast(upper_edge AS INT)"
)

LATEST_READING_PER_CUSTOMER = f"""WITH {READINGS}
SELECT DISTINCT ON (customer_id) customer_id, reading_id, heart_rate, reading_ts, is_anomaly, anomaly_type
FROM readings {_NEWEST_FIRST}"""

HOURLY_HEART_RATE = f"""WITH {READINGS}
SELECT customer_id, date_trunc('hour', reading_ts) AS hour_start, {_AVG_HEART_RATE} AS avg_heart_rate,
    min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate,
    count(*) AS reading_count, {count_where("is_anomaly")} AS anomaly_count
FROM readings GROUP BY customer_id, hour_start"""

CUSTOMER_SUMMARY = f"""WITH {READINGS}
SELECT customer_id, customer_name, age, count(reading_id) AS total_readings, {_AVG_HEART_RATE} AS avg_heart_rate,
    min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate,
    round(stddev_samp(heart_rate)::DECIMAL(30, 10), 2)::DOUBLE AS stddev_heart_rate,
    {count_where("is_anomaly")} AS anomaly_count, min(reading_ts) AS first_reading, max(reading_ts) AS last_reading,
    rank() OVER (ORDER BY {count_where("is_anomaly")} DESC) AS anomaly_rank
FROM customer_profiles LEFT JOIN readings USING (customer_id)
GROUP BY customer_id, customer_name, age"""

ROLLING_AVERAGE = f"""WITH {READINGS}
SELECT reading_id, customer_id, reading_ts, heart_rate,
    {rounded_ratio_sql("sum(heart_rate) OVER five", "count(*) OVER five", 1)} AS rolling_avg_5
FROM readings WINDOW five AS (PARTITION BY customer_id ORDER BY reading_ts, reading_id ROWS 4 PRECEDING)"""

INGESTION_DELAY = f"""WITH {READINGS}
SELECT {rounded_ratio_sql(f"sum({_INGESTION_DELAY_US})", "count(*) * 1000000", 3)} AS avg_delay_sec,
    {rounded_ratio_sql(f"min({_INGESTION_DELAY_US})", "1000000", 3)} AS min_delay_sec,
    {rounded_ratio_sql(f"max({_INGESTION_DELAY_US})", "1000000", 3)} AS max_delay_sec, count(*) AS total_readings
FROM readings WHERE ingested_at >= (SELECT max(ingested_at) FROM readings) - INTERVAL 1 HOUR"""

DATA_SPAN = f"""WITH {READINGS}
SELECT count(*) AS total_records, min(reading_ts) AS earliest_reading, max(reading_ts) AS latest_reading,
    {seconds("min(reading_ts)", "max(reading_ts)")} AS span_sec
FROM readings"""

NEWEST_READINGS = f"""WITH {READINGS}
SELECT reading_id, (row_number() OVER ({_NEWEST_FIRST}))::INT AS recency_rank,
    customer_id, heart_rate, reading_ts, is_anomaly, anomaly_type
FROM readings QUALIFY recency_rank <= 10"""

CUSTOMER_RECENT_READINGS = f"""WITH {READINGS}
SELECT reading_id, (row_number() OVER (PARTITION BY customer_id {_NEWEST_FIRST}))::INT AS recency_rank,
    customer_id, heart_rate, reading_ts, is_anomaly, anomaly_type
FROM readings WHERE reading_ts >= (SELECT max(reading_ts) FROM readings) - INTERVAL 168 HOUR
QUALIFY recency_rank <= 100"""

CUSTOMER_CHART_STATS = f"""WITH {READINGS}
SELECT customer_id, count(*)::INT AS points, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    list(heart_rate ORDER BY reading_ts, reading_id) AS heart_rates,
    min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate, {_AVG_HEART_RATE} AS avg_heart_rate
FROM (FROM readings QUALIFY row_number() OVER (PARTITION BY customer_id {_NEWEST_FIRST}) <= 200)
GROUP BY customer_id"""

RECENT_ANOMALIES = f"""WITH {READINGS}
SELECT reading_id, (row_number() OVER ({_NEWEST_FIRST}))::INT AS recency_rank,
    customer_id, customer_name, heart_rate, anomaly_type, reading_ts, ingested_at AS detected_at
FROM readings JOIN customer_profiles USING (customer_id) WHERE is_anomaly QUALIFY recency_rank <= 50"""

ANOMALIES_LAST_HOUR = f"""WITH {READINGS}
SELECT reading_id, customer_id, customer_name, heart_rate, anomaly_type, reading_ts
FROM readings JOIN customer_profiles USING (customer_id) WHERE is_anomaly AND {_IN_LAST_HOUR}"""

READINGS_LAST_HOUR = f"""WITH {READINGS}
SELECT reading_id, row_number() OVER (ORDER BY reading_ts, reading_id) AS series_position,
    customer_id, reading_ts, heart_rate
FROM readings WHERE {_IN_LAST_HOUR}"""

LAST_HOUR_OVERVIEW = f"""WITH {READINGS}
SELECT count(*) AS readings, count(DISTINCT customer_id) AS active_customers,
    {count_where("is_anomaly")} AS anomalies, {_AVG_HEART_RATE} AS avg_heart_rate
FROM readings WHERE {_IN_LAST_HOUR}"""

ANOMALIES_BY_TYPE = f"""WITH {READINGS},
totals AS (SELECT customer_id, count(*) AS total FROM readings GROUP BY customer_id)
SELECT customer_id, {_ANOMALY_TYPE} AS anomaly_type, count(*) AS anomalies, 100 * count(*) / total AS customer_percent,
    (SELECT 100 * {count_where("is_anomaly")} / count(*) FROM readings) AS fleet_percent
FROM readings JOIN totals USING (customer_id) WHERE is_anomaly GROUP BY customer_id, {_ANOMALY_TYPE}, total"""

ANOMALY_RATE_SERIES = f"""WITH {READINGS}
SELECT customer_id, anomaly_type, window_end, count(*) AS anomalies, count(*) / 5 AS per_minute
FROM (
    SELECT customer_id, {_ANOMALY_TYPE} AS anomaly_type, {generate_window_ends("reading_ts")} AS window_end
    FROM readings WHERE is_anomaly)
GROUP BY ALL"""

DASHBOARD_REFRESH = f"""WITH {READINGS}
SELECT (SELECT count(*) FROM readings) AS total_readings,
    (SELECT coalesce({_AVG_HEART_RATE}, 0) FROM (FROM readings {_NEWEST_FIRST} LIMIT 100)) AS recent_avg_heart_rate,
    (SELECT count(*) FROM (FROM readings WHERE is_anomaly {_NEWEST_FIRST} LIMIT 100)) AS recent_anomalies,
    (SELECT count(*) FROM customer_profiles) AS customers"""

HEART_RATE_HISTOGRAM = f"""
SELECT CASE WHEN heart_rate < 50 THEN 'Very Low (<50)' WHEN heart_rate <= 59 THEN 'Low (50-59)'
        WHEN heart_rate <= 100 THEN 'Normal (60-100)' WHEN heart_rate <= 150 THEN 'Elevated (101-150)'
        ELSE 'Very High (>150)' END AS heart_rate_range,
    count(*) AS reading_count, {rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()", 2)} AS percentage
FROM stored_readings GROUP BY heart_rate_range"""

HEART_RATE_BUCKETS = f"""WITH {READINGS}, {_BUCKETED}
SELECT customer_id, upper_edge, {_CUMULATIVE_BUCKET_COUNT} AS cumulative_count FROM bucketed GROUP BY customer_id, upper_edge"""

HEART_RATE_HEATMAP = f"""WITH {READINGS}, {_BUCKETED}
SELECT *, cumulative_count - lag(cumulative_count, 1, 0)
    OVER (PARTITION BY window_start ORDER BY try_cast(upper_edge AS INT) NULLS LAST) AS bucket_count
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, reading_ts) AS window_start, upper_edge, {_CUMULATIVE_BUCKET_COUNT} AS cumulative_count
    FROM bucketed GROUP BY window_start, upper_edge)"""

HEART_RATE_PERCENTILES = """
SELECT customer_id, count(*) AS readings, quantile_cont(heart_rate, 0.05) AS p05,
    quantile_cont(heart_rate, 0.5) AS p50, quantile_cont(heart_rate, 0.95) AS p95
FROM stored_readings GROUP BY customer_id"""

PERSONAL_BASELINE_OUTLIERS = f"""WITH {READINGS},
marked AS (SELECT *, reading_ts >= max(reading_ts) OVER () - INTERVAL 168 HOUR AS scored FROM readings),
training AS (FROM marked WHERE NOT scored AND heart_rate BETWEEN 50 AND 150),
own AS (
    SELECT customer_id, avg(heart_rate) AS own_mean, stddev_samp(heart_rate) AS own_spread FROM training
    GROUP BY customer_id HAVING count(*) >= 30 AND count(DISTINCT heart_rate) > 1),
modelled AS (
    SELECT reading_id, customer_id, heart_rate, own_mean IS NOT NULL AS personal,
        coalesce(own_mean, (SELECT avg(heart_rate) FROM training)) AS baseline,
        coalesce(own_spread, (SELECT stddev_samp(heart_rate) FROM training)) AS spread
    FROM marked LEFT JOIN own USING (customer_id) WHERE scored)
SELECT *, (heart_rate - baseline) / spread AS z_score FROM modelled WHERE spread > 0 AND abs(z_score) > 3"""

RESTING_RATE_MODEL = """WITH
observed AS (
    SELECT customer_id, age, if(count(heart_rate) >= 10, avg(heart_rate), NULL) AS observed_rate
    FROM customer_profiles LEFT JOIN (FROM stored_readings WHERE heart_rate BETWEEN 60 AND 100) USING (customer_id)
    GROUP BY customer_id, age),
line AS (
    SELECT regr_slope(observed_rate, age) AS slope, regr_intercept(observed_rate, age) AS intercept
    FROM observed WHERE observed_rate IS NOT NULL HAVING count(DISTINCT age) > 1),
predicted AS (
    SELECT customer_id, observed_rate, (SELECT intercept FROM line) + (SELECT slope FROM line) * age AS predicted_rate
    FROM observed)
SELECT *, coalesce(observed_rate, predicted_rate, 72) AS resting_rate,
    CASE WHEN observed_rate IS NOT NULL THEN 'observed' WHEN predicted_rate IS NOT NULL THEN 'predicted'
        ELSE 'default' END AS rate_source
FROM predicted"""

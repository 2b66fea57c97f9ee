"""DuckDB SQL equivalent of the customer registration job."""

REGISTER_CUSTOMERS = """
SELECT customer_id, customer_name, age, created_at AT TIME ZONE 'UTC' AS created_at, false AS inserted
FROM customer_profiles
UNION ALL
SELECT customer_id, customer_name, age, submitted_at AT TIME ZONE 'UTC', true
FROM customer_signups
WHERE length(customer_id) <= 50 AND length(customer_name) <= 100 AND (age IS NULL OR age BETWEEN 1 AND 149)
    AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)
QUALIFY signup_id = min(signup_id) OVER (PARTITION BY customer_id)"""

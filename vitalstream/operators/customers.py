"""Validate sign-ups and build new rows for the customer table."""

from pyspark.sql import DataFrame

from vitalstream.functions.sql import first_matching_label, named_columns
from vitalstream.operators.validation import MAX_ID_LENGTH

# Column constraints of the customer table.
MAX_NAME_LENGTH = 100
AGE_RANGE = (1, 149)


def validate_signups(signups: DataFrame) -> DataFrame:
    """Add a ``refusal`` column naming the first customer table constraint violated, or null if the sign-up is valid."""
    violation_conditions = {
        "customer_id_null": "customer_id IS NULL",
        "customer_name_null": "customer_name IS NULL",
        "customer_id_too_long": f"length(customer_id) > {MAX_ID_LENGTH}",
        "customer_name_too_long": f"length(customer_name) > {MAX_NAME_LENGTH}",
        "age_check": "age NOT BETWEEN {} AND {}".format(*AGE_RANGE),
    }
    return signups.select(
        "*", *named_columns(refusal=first_matching_label(violation_conditions))
    )


def build_new_profiles(validated_signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a profile from the first valid sign-up of each customer ID not already in ``customers``."""
    return (
        validated_signups.where("refusal IS NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                first="min_by(struct(customer_name, age, submitted_at AS created_at), signup_id)"
            )
        )
        .select("customer_id", "first.*")
        .join(customers, "customer_id", "left_anti")
    )

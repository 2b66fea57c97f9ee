"""Jobs that maintain the customer table."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.sql import named_columns
from vitalstream.operators.customers import validate_signups, build_new_profiles
from vitalstream.sources.inputs import read_table, seed_table
from vitalstream.sources.workspace import Workspace


def register(workspace: Workspace, data_dir: str) -> DataFrame:
    """Insert the sign-ups from ``data_dir`` into the workspace's customer table and return the updated table."""
    customers_table = workspace.appended("customer_profiles")
    signups_df = validate_signups(
        read_table(workspace.spark, data_dir, "customer_signups")
    )
    workspace.together(
        lambda: seed_table(customers_table, data_dir, "customer_profiles"),
        lambda: workspace.save(
            "refused_signups",
            signups_df.where("refusal IS NOT NULL"),
            keys=["signup_id"],
        ),
    )
    existing_df = customers_table.read()
    load_name = f"signups_{len(customers_table.loads()):010d}"
    customers_table.append(build_new_profiles(signups_df, existing_df), load_name)
    inserted_df = customers_table.read(load_name).select(
        "*", *named_columns(inserted="true")
    )
    return existing_df.select("*", *named_columns(inserted="false")).unionByName(
        inserted_df
    )


def register_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge sign-ups into a copy of the customer table, inserting only new customers.

    Existing profiles are never updated. Sign-ups that violate a constraint go to a quarantine table.
    """
    return register(Workspace(spark, out_dir), data_dir)

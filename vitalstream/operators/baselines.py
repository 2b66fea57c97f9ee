"""Per-customer heart rate baselines for outlier detection and resting rate estimation."""

from pyspark.sql import DataFrame

from vitalstream.functions.numbers import sample_stddev
from vitalstream.functions.sql import first_matching_label, named_columns
from vitalstream.settings import DEFAULTS, Settings

MIN_TRAINING_READINGS = 30
OUTLIER_STDDEVS = 3

RESTING_RANGE = (60, 100)
MIN_RESTING_READINGS = 10
DEFAULT_RESTING_RATE = 72


def fit_baselines(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the mean and standard deviation of normal-range heart rates, per customer and fleet-wide.

    The fleet-wide row has a null ``customer_id``. A customer only gets a row with at least
    ``MIN_TRAINING_READINGS`` readings and nonzero variance.
    """
    customer_sums = (
        readings.where(
            f"heart_rate BETWEEN {settings.low_rate} AND {settings.high_rate}"
        )
        .groupBy("customer_id")
        .agg(
            *named_columns(
                rows="count(*)",
                total="sum(heart_rate)",
                squares="sum(bigint(heart_rate) * heart_rate)",
            )
        )
    )
    return (
        customer_sums.rollup("customer_id")
        .agg(
            *named_columns(
                training_rows="sum(rows)",
                baseline="sum(total) / sum(rows)",
                spread=sample_stddev("sum(rows)", "sum(total)", "sum(squares)"),
            )
        )
        .where(
            f"spread > 0 AND (customer_id IS NULL OR training_rows >= {MIN_TRAINING_READINGS})"
        )
    )


def find_outliers(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return z-score outliers relative to the customer's baseline, falling back to the fleet-wide baseline."""
    baseline_struct = "struct(baseline, spread)"
    fleet_baseline = baselines.where("customer_id IS NULL").selectExpr(baseline_struct)
    customer_baselines = baselines.where("customer_id IS NOT NULL").select(
        "customer_id", *named_columns(own=baseline_struct)
    )
    return (
        readings.join(customer_baselines, "customer_id", "left")
        .withColumn("fleet", fleet_baseline.scalar())
        .select(
            "reading_id",
            "customer_id",
            "heart_rate",
            *named_columns(
                personal="own IS NOT NULL",
                baseline="coalesce(own, fleet).baseline",
                spread="coalesce(own, fleet).spread",
            ),
        )
        .select(
            "*", *named_columns(z_score="try_divide(heart_rate - baseline, spread)")
        )
        .where(f"abs(z_score) > {OUTLIER_STDDEVS}")
    )


def compute_observed_resting_rates(
    readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's age and mean heart rate within the resting range (null with too few readings)."""
    observed_rates = (
        readings.where("heart_rate BETWEEN {} AND {}".format(*RESTING_RANGE))
        .groupBy("customer_id")
        .agg(
            *named_columns(
                observed_rate=f"if(count(*) >= {MIN_RESTING_READINGS}, avg(heart_rate), NULL)"
            )
        )
    )
    return customers.select("customer_id", "age").join(
        observed_rates, "customer_id", "left"
    )


def fit_age_trend(observed_rates: DataFrame) -> DataFrame:
    """Fit a linear regression of resting rate on age. Return one row, with null coefficients unless ages vary."""
    return observed_rates.where("age IS NOT NULL AND observed_rate IS NOT NULL").agg(
        *named_columns(
            slope="if(min(age) < max(age), regr_slope(observed_rate, age), NULL)",
            intercept="if(min(age) < max(age), regr_intercept(observed_rate, age), NULL)",
            points="count(*)",
        )
    )


def estimate_resting_rates(observed_rates: DataFrame, trend: DataFrame) -> DataFrame:
    """Return each customer's observed resting rate, falling back to the age-based prediction, then the default."""
    source_conditions = {
        "observed": "observed_rate IS NOT NULL",
        "predicted": "predicted_rate IS NOT NULL",
    }
    return (
        observed_rates.withColumn(
            "line", trend.selectExpr("struct(slope, intercept)").scalar()
        )
        .select(
            "customer_id",
            "observed_rate",
            *named_columns(predicted_rate="line.intercept + line.slope * age"),
        )
        .select(
            "*",
            *named_columns(
                resting_rate=f"coalesce(observed_rate, predicted_rate, {DEFAULT_RESTING_RATE}D)",
                rate_source=first_matching_label(source_conditions, "default"),
            ),
        )
    )

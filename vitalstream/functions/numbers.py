"""SQL expressions for exact ratios, standard deviations and threshold bands."""

from dataclasses import dataclass

from vitalstream.functions.sql import any_of, first_matching_label


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return the ratio of two integers, rounded half away from zero, or null if it is undefined.

    Uses integer division because floating-point error can round exact halves the wrong way.
    """
    scale = 10**digits
    scaled_ratio = f"(abs({numerator}) * {2 * scale}L + ({denominator})) div nullif(2L * ({denominator}), 0)"
    return f"(if({numerator} < 0, -1, 1) * ({scaled_ratio}) / {scale}D)"


def percent(part: str, total: str, if_empty: float | None = None) -> str:
    """Return ``part`` as an unrounded percentage of ``total``."""
    percentage = f"try_divide(100D * ({part}), {total})"
    return percentage if if_empty is None else f"coalesce({percentage}, {if_empty}D)"


def sample_stddev(count: str, total: str, sum_of_squares: str) -> str:
    """Compute the sample standard deviation of integers from their sums, or null for fewer than two values.

    The subtraction uses decimal arithmetic to avoid losing precision, regardless of the number of values.
    """
    decimal_total = f"CAST({total} AS decimal(19, 0))"
    variance_numerator = f"CAST({count} AS decimal(18, 0)) * {sum_of_squares} - {decimal_total} * {decimal_total}"
    return f"sqrt(try_divide(double({variance_numerator}), double({count}) * ({count} - 1)))"


def nan_as_null(value: str) -> str:
    """Replace NaN with null. Use before comparisons, because Spark orders NaN above every number."""
    return f"if(isnan({value}), NULL, {value})"


def is_out_of_range(
    value: str, lower_bound: float | None, upper_bound: float | None
) -> str:
    """Check whether ``value`` is outside the inclusive bounds. A ``None`` bound is ignored, and null is in range."""
    bounds = {"<": lower_bound, ">": upper_bound}
    violations = (
        f"{value} {op} double('{bound}')"
        for op, bound in bounds.items()
        if bound is not None
    )
    return f"({any_of(violations)} IS TRUE)"


def round_float_error(statistic: str) -> str:
    """Round off floating-point error so that a statistic exactly on a threshold compares equal to it."""
    return f"round({statistic}, 10)"


@dataclass(frozen=True)
class ThresholdBands:
    """Labelled value ranges: ``under`` maps labels to exclusive upper bounds, and ``top`` labels everything else."""

    under: dict[str, float]
    top: str

    def of(self, value: str) -> str:
        """Return the label of the band that contains ``value``."""
        return first_matching_label(
            {label: f"{value} < {bound}" for label, bound in self.under.items()},
            self.top,
        )


# Colour thresholds for the dashboards.
OVERALL_SCORE_BANDS = ThresholdBands({"red": 80, "orange": 90, "yellow": 95}, "green")
DIMENSION_SCORE_BANDS = ThresholdBands({"red": 80, "orange": 95}, "green")
VALID_SHARE_BANDS = ThresholdBands({"red": 80, "yellow": 95}, "green")
ANOMALY_SHARE_BANDS = ThresholdBands({"green": 5, "yellow": 15}, "red")
INSERT_LATENCY_BANDS = ThresholdBands({"green": 0.5, "yellow": 2}, "red")
REPORT_SCORE_BANDS = ThresholdBands({"red": 80, "amber": 95}, "green")

"""Data quality rule definitions. Rules are SQL expressions, so a suite of any size runs in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from vitalstream.functions.instants import add_seconds
from vitalstream.functions.numbers import percent
from vitalstream.schemas import DIMENSIONS
from vitalstream.settings import DEFAULTS, Settings

SEVERITIES = ("critical", "warning", "info")

# Each dimension's weight in the overall score.
DIMENSION_WEIGHTS = dict(zip(DIMENSIONS, (0.25, 0.25, 0.15, 0.15, 0.10, 0.10)))


@dataclass(frozen=True)
class Rule:
    """Base class for data quality rules. Only critical row rules cause a reading to be rejected."""

    name: str
    dimension: str
    severity: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"{self.name!r} cannot name a rule: use letters, digits and underscores"
            )
        if self.dimension not in DIMENSIONS or self.severity not in SEVERITIES:
            raise ValueError(f"rule {self.name} has an unknown dimension or severity")

    @property
    def retryable(self) -> bool:
        """Whether a retry can fix a failure. True for consistency rules, as reprocessing recomputes the anomaly flags."""
        return self.dimension == "consistency"


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level rule that fails when the ``fails`` predicate is true. A null result passes.

    In addition to the reading's columns, the predicate can reference ``rate`` (the heart rate, with NaN as
    null), ``measured_at`` (the parsed timestamp, if both date and time are present) and ``is_repeat`` (true
    if the row duplicates an earlier one in the batch).
    """

    fails: str
    explanation: str


@dataclass(frozen=True)
class BatchRule(Rule):
    """A batch-level rule that fails when the ``observed`` aggregate is out of bounds. A null result passes."""

    observed: str
    lowest: float | None = None
    highest: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.lowest is None and self.highest is None:
            raise ValueError(f"rule {self.name} has no limit and could never fail")


@dataclass(frozen=True)
class RuleSuite:
    """An immutable collection of uniquely named rules applied by a quality check."""

    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError("two rules of a suite have the same name")

    @property
    def row_rules(self) -> list[RowRule]:
        return [rule for rule in self.rules if isinstance(rule, RowRule)]

    @property
    def batch_rules(self) -> list[BatchRule]:
        return [rule for rule in self.rules if isinstance(rule, BatchRule)]

    def only(
        self, severity: str | None = None, dimension: str | None = None
    ) -> RuleSuite:
        """Return a new suite filtered by severity, dimension or both."""
        return RuleSuite(
            tuple(
                rule
                for rule in self.rules
                if severity in (None, rule.severity)
                and dimension in (None, rule.dimension)
            )
        )

    def plus(self, *rules: Rule) -> RuleSuite:
        """Return a new suite with the given rules appended."""
        return RuleSuite(self.rules + rules)

    def without(self, *names: str) -> RuleSuite:
        """Return a new suite with the named rules removed."""
        if unknown := set(names) - {rule.name for rule in self.rules}:
            raise ValueError(f"no such rules: {sorted(unknown)}")
        return RuleSuite(tuple(rule for rule in self.rules if rule.name not in names))


def build_standard_suite(settings: Settings = DEFAULTS) -> RuleSuite:
    """Build the default suite of eight critical row rules, seven warning row rules and five batch rules."""
    return RuleSuite(
        (
            *_build_critical_rules(settings),
            *_build_warning_rules(settings),
            *_BATCH_RULES,
        )
    )


def _build_critical_rules(settings: Settings) -> list[RowRule]:
    def make_rule(
        name: str, dimension: str, failure_condition: str, explanation: str
    ) -> RowRule:
        return RowRule(name, dimension, "critical", failure_condition, explanation)

    return [
        make_rule(
            "customer_id_not_null",
            "completeness",
            "coalesce(customer_id, '') = ''",
            "there is no customer id",
        ),
        make_rule(
            "heart_rate_not_null",
            "completeness",
            "rate IS NULL",
            "there is no heart rate",
        ),
        make_rule(
            "timestamp_not_null",
            "completeness",
            "coalesce(reading_time, '') = ''",
            "there is no time",
        ),
        make_rule(
            "customer_id_format",
            "validity",
            r"customer_id NOT RLIKE r'\ACUST-[0-9]{3,}\z'",
            "the id is not CUST- and three or more digits",
        ),
        make_rule(
            "heart_rate_in_range",
            "validity",
            f"rate NOT BETWEEN {settings.min_rate} AND {settings.max_rate}",
            f"the rate lies outside {settings.min_rate} to {settings.max_rate}",
        ),
        make_rule(
            "heart_rate_is_integer",
            "validity",
            "rate <> rint(rate)",
            "the rate has a fraction",
        ),
        make_rule(
            "timestamp_parseable",
            "validity",
            "reading_time IS NOT NULL AND measured_at IS NULL",
            "the time is not an ISO 8601 date and time",
        ),
        make_rule(
            "timestamp_not_future",
            "timeliness",
            f"measured_at > {add_seconds('received_at', settings.future_tolerance_sec)}",
            f"the time is over {settings.future_tolerance_sec} seconds after the reading arrived",
        ),
    ]


def _build_warning_rules(settings: Settings) -> list[RowRule]:
    def make_rule(
        name: str, dimension: str, failure_condition: str, explanation: str
    ) -> RowRule:
        return RowRule(name, dimension, "warning", failure_condition, explanation)

    return [
        make_rule(
            "anomaly_type_valid_set",
            "validity",
            "anomaly_type NOT IN ('HIGH', 'LOW')",
            "the type is unknown",
        ),
        make_rule(
            "is_anomaly_is_boolean",
            "validity",
            "is_anomaly IS NULL",
            "the flag is neither true nor false",
        ),
        make_rule(
            "anomaly_flag_type_agreement",
            "consistency",
            "is_anomaly AND anomaly_type IS NULL",
            "an anomaly has no type",
        ),
        make_rule(
            "normal_flag_type_agreement",
            "consistency",
            "NOT is_anomaly AND anomaly_type IS NOT NULL",
            "a normal reading has an anomaly type",
        ),
        make_rule(
            "anomaly_type_threshold_consistency",
            "consistency",
            f"""is_anomaly AND (rate < {settings.low_rate} AND anomaly_type IS DISTINCT FROM 'LOW'
                OR rate > {settings.high_rate} AND anomaly_type IS DISTINCT FROM 'HIGH')""",
            "the type does not fit the rate",
        ),
        make_rule(
            "timestamp_not_stale",
            "timeliness",
            f"measured_at < {add_seconds('received_at', -settings.max_age_sec)}",
            f"the reading was over {settings.max_age_sec} seconds old when it arrived",
        ),
        make_rule(
            "no_exact_duplicates",
            "uniqueness",
            "is_repeat",
            "the batch holds this reading already",
        ),
    ]


_BATCH_RULES = (
    BatchRule(
        "required_columns_exist",
        "completeness",
        "critical",
        "max(missing_columns)",
        highest=0,
    ),
    BatchRule(
        "heart_rate_mean_in_range",
        "statistical",
        "warning",
        "avg(rate)",
        lowest=40,
        highest=160,
    ),
    BatchRule(
        "heart_rate_stdev_bounded",
        "statistical",
        "warning",
        "stddev_samp(rate)",
        highest=60,
    ),
    BatchRule(
        "anomaly_rate_bounded",
        "statistical",
        "warning",
        percent("count_if(is_anomaly)", "count(*)"),
        highest=30,
    ),
    BatchRule(
        "heart_rate_no_excessive_nulls",
        "statistical",
        "warning",
        percent("count(rate)", "count(*)"),
        lowest=95,
    ),
)

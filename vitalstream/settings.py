"""Thresholds shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

ENV_PREFIX = "VITALSTREAM_"

# A snapshot lists its failing customers only if its critical row count is within this limit.
MAX_LISTED_FAILURES = 10_000

_BOOLEAN_VALUES = {"true": True, "false": False}
_VALID_RANGES = {
    "quality_batch_size": (1, MAX_LISTED_FAILURES),
    "report_cut_hour": (1, 24),
    "report_weekday": (0, 6),
    "report_month_day": (1, 28),
}
_POSITIVE_FIELDS = (
    "check_interval_sec",
    "sustained_window_sec",
    "cooldown_sec",
    "topic_partitions",
    "metrics_step_sec",
)


@dataclass(frozen=True)
class Settings:
    """Job configuration. Heart rates are in beats per minute and durations in whole seconds."""

    # Rates outside [low_rate, high_rate] are anomalies; rates outside [min_rate, max_rate] are implausible.
    low_rate: int = 50
    high_rate: int = 150
    min_rate: int = 20
    max_rate: int = 300

    # Device monitoring.
    delay_sec: int = 30
    failure_sec: int = 120
    check_interval_sec: int = 15
    spike_delta: int = 40
    storm_spikes: int = 3
    sustained_count: int = 5
    sustained_window_sec: int = 600
    cooldown_sec: int = 300
    max_upload_sec: int = 3 * 24 * 3600
    # If positive, the maximum lag of a continuously running monitor's clock behind wall-clock time.
    watchdog_sec: int = 0

    # Data quality.
    quality_enabled: bool = True
    quality_batch_size: int = 50
    breaker_share: float = 0.5
    max_age_sec: int = 300
    future_tolerance_sec: int = 30
    warning_score: float = 90.0
    degraded_score: float = 80.0
    history_retention_sec: int = 7 * 24 * 3600

    # Topics and the dead-letter queue.
    topic: str = "readings"
    dead_letter_topic: str = "readings-dead-letters"
    topic_partitions: int = 3
    max_retries: int = 3
    backoff_cap_sec: int = 30
    dlq_depth_limit: int = 100
    dlq_hourly_limit: int = 50

    # Report cutoffs: UTC hour (24 gives calendar days), weekday (0 is Monday) and day of the month.
    report_cut_hour: int = 23
    report_weekday: int = 6
    report_month_day: int = 1

    # Operational metrics.
    latency_limit_sec: int = 5
    metrics_step_sec: int = 60

    def __post_init__(self) -> None:
        if self.low_rate > self.high_rate or self.min_rate > self.max_rate:
            raise ValueError("a lower rate limit exceeds its upper limit")
        if not 0 < self.delay_sec <= self.failure_sec:
            raise ValueError("delay_sec must be positive and at most failure_sec")
        for name, (min_value, max_value) in _VALID_RANGES.items():
            if not min_value <= getattr(self, name) <= max_value:
                raise ValueError(f"{name} must be from {min_value} to {max_value}")
        for name in _POSITIVE_FIELDS:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    def overridden(self, overrides: Mapping[str, str]) -> Settings:
        """Return a copy with ``overrides`` applied, parsing each string according to its field's type."""
        parsers = {
            "int": int,
            "float": float,
            "str": str,
            "bool": lambda value: _BOOLEAN_VALUES[value.lower()],
        }
        field_types = {field.name: field.type for field in fields(self)}
        parsed_values = {}
        for name, raw_value in overrides.items():
            if name not in field_types:
                raise ValueError(f"unknown setting {name!r}")
            try:
                parsed_values[name] = parsers[field_types[name]](raw_value)
            except (KeyError, ValueError):
                raise ValueError(
                    f"{name} takes a value of type {field_types[name]}, not {raw_value!r}"
                ) from None
        return replace(self, **parsed_values)

    @classmethod
    def named_in(cls, environment: Mapping[str, str]) -> dict[str, str]:
        """Return the overrides set by environment variables such as ``VITALSTREAM_LOW_RATE``."""
        env_vars = {
            field.name: ENV_PREFIX + field.name.upper() for field in fields(cls)
        }
        return {
            name: environment[key]
            for name, key in env_vars.items()
            if key in environment
        }


DEFAULTS = Settings()

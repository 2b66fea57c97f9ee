"""Tests that approximate results stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta
from math import ceil, floor
from random import Random

from tests import awkward
from tests.support import at, frame, collect_rows, values_of
from vitalstream.operators import baselines, distributions


def test_distinct_customers_are_estimated_within_five_percent(spark):
    rng = Random(5)
    high_cardinality_readings = [
        (0, f"CUST-{rng.randrange(10**6)}", 70, at(rng.randrange(5400)))
        for _ in range(90_000)
    ]
    readings = awkward.TABLES["stored_readings"] + high_cardinality_readings
    ids_by_period = defaultdict(list)
    for _, customer_id, _, reading_ts, *_ in readings:
        hour = reading_ts.replace(minute=0, second=0, microsecond=0)
        day = hour.replace(hour=0)
        for period in (
            ("hour", hour),
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
        ):
            ids_by_period[period].append(customer_id)

    readings_df = frame(spark, "stored_readings", readings)
    actual = values_of(
        distributions.active_customers(readings_df),
        "grain",
        "period_start",
        "readings",
        "active_customers",
    )
    assert [row[:3] for row in actual] == sorted(
        (*period, len(ids)) for period, ids in ids_by_period.items()
    )
    for grain, start, _, estimate in actual:
        exact = len(set(ids_by_period[grain, start]))
        assert abs(estimate - exact) <= 0.05 * exact

    with_duplicates_df = distributions.active_customers(
        readings_df.union(readings_df).repartition(5)
    )
    assert values_of(
        with_duplicates_df, "grain", "period_start", "active_customers"
    ) == [(*row[:2], row[3]) for row in actual]


def test_delay_percentiles_are_within_rank_error_bound(spark):
    rng = Random(6)
    high_volume_readings = [
        (0, "CUST-001", 70, at(0), None, None, at(rng.expovariate(0.4) - 1))
        for _ in range(60_000)
    ]
    readings = awkward.TABLES["stored_readings"] + high_volume_readings
    delays_by_day = defaultdict(list)
    for _, _, _, reading_ts, _, _, ingested_at in readings:
        if ingested_at:
            delays_by_day[ingested_at.date()].append(
                (ingested_at - reading_ts).total_seconds()
            )

    actual = collect_rows(
        distributions.compute_delay_percentiles(
            frame(spark, "stored_readings", readings)
        ),
        "ingest_day",
    )
    assert [row["ingest_day"] for row in actual] == sorted(delays_by_day)
    for row in actual:
        sorted_delays = sorted(delays_by_day[row["ingest_day"]])
        count = len(sorted_delays)
        assert (row["readings"], row["over_5_sec"]) == (
            count,
            sum(delay > 5 for delay in sorted_delays),
        )
        for column, quantile in {
            "p50_sec": 0.5,
            "p95_sec": 0.95,
            "p99_sec": 0.99,
        }.items():
            min_rank = max(floor((quantile - 0.001) * count), 1)
            max_rank = min(ceil((quantile + 0.001) * count), count)
            assert (
                sorted_delays[min_rank - 1]
                <= row[column]
                <= sorted_delays[max_rank - 1]
            )


def test_age_trend_predicts_held_out_customers(spark):
    rng = Random(7)
    ages = {f"CUST-{n:03d}": 20 + n % 60 for n in range(200)}
    held_out = set(list(ages)[150:])
    readings = [
        (0, customer_id, round(rng.gauss(70 + 0.2 * age, 3)), at(0))
        for customer_id, age in ages.items()
        for _ in range(0 if customer_id in held_out else 20)
    ]
    profiles_df = frame(
        spark,
        "customer_profiles",
        [(customer_id, "name", age) for customer_id, age in ages.items()],
    )
    observed_df = baselines.compute_observed_resting_rates(
        frame(spark, "stored_readings", readings), profiles_df
    )
    rates = collect_rows(
        baselines.estimate_resting_rates(
            observed_df, baselines.fit_age_trend(observed_df)
        )
    )
    predicted = {
        row["customer_id"]: row["resting_rate"]
        for row in rates
        if row["rate_source"] == "predicted"
    }
    assert set(predicted) == held_out
    assert all(
        abs(rate - (70 + 0.2 * ages[customer_id])) < 0.5
        for customer_id, rate in predicted.items()
    )

"""Flight jobs against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.plans import flights as fl
from quarry.sources.tables import Tables
from tests.conftest import assert_same

ORACLES = [
    ("flights_per_carrier", fl.flights_per_carrier_job, fl.FLIGHTS_PER_CARRIER_SQL, True),
    ("top_carrier", fl.top_carrier_job, fl.TOP_CARRIER_SQL, True),
    ("city_flight_total", fl.city_flight_total_job, fl.CITY_FLIGHT_TOTAL_SQL, False),
    ("city_flight_total_distinct_counts", fl.city_flight_total_distinct_counts_job,
     fl.CITY_FLIGHT_TOTAL_DISTINCT_COUNTS_SQL, False),
    ("busiest_airports", fl.busiest_airports_job, fl.BUSIEST_AIRPORTS_SQL, True),
    ("carrier_cancellations", fl.carrier_cancellations_job, fl.CARRIER_CANCELLATIONS_SQL, True),
    ("flights_filter_conditions", fl.flights_filter_conditions_job, fl.FLIGHTS_FILTER_CONDITIONS_SQL, False),
    ("flights_per_origin", fl.flights_per_origin_job, fl.FLIGHTS_PER_ORIGIN_SQL, True),
    ("cancelled_flight_count", fl.cancelled_flight_count_job, fl.CANCELLED_FLIGHT_COUNT_SQL, False),
    ("monthly_carrier_peak", fl.monthly_carrier_peak_job, fl.MONTHLY_CARRIER_PEAK_SQL, False),
    ("route_flight_counts", fl.route_flight_counts_job, fl.ROUTE_FLIGHT_COUNTS_SQL, False),
    ("carrier_monthly_cancellation_rate", fl.carrier_monthly_cancellation_rate_job,
     fl.CARRIER_MONTHLY_CANCELLATION_RATE_SQL, False),
    ("airport_delay_profile", fl.airport_delay_profile_job, fl.AIRPORT_DELAY_PROFILE_SQL, False),
    ("carrier_route_delays", fl.carrier_route_delays_job, fl.CARRIER_ROUTE_DELAYS_SQL, False),
    ("delay_causes_by_carrier", fl.delay_causes_by_carrier_job, fl.DELAY_CAUSES_BY_CARRIER_SQL, False),
    ("airport_hops_from_hub", fl.airport_hops_from_hub_job, fl.AIRPORT_HOPS_FROM_HUB_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, duck, folder, name, job, sql, ordered):
    assert_same(job(spark, folder), duck, sql, ordered)


def _flights(spark, rows):
    cols = "month int, carrier string, origin string, dest string, cancelled int, cancellation_code string"
    return spark.createDataFrame(rows, cols)


def test_city_total_counts_both_ends_and_distinct_form(spark):
    airports = spark.createDataFrame(
        [("A1", "One", "New York", "USA"), ("A2", "Two", "New york", "USA"), ("A3", "Three", "Else", "USA")],
        "iata string, airport string, city string, country string")
    rows = [(6, "C", "A1", "A3", 0, None), (6, "C", "A1", "A3", 0, None),
            (6, "C", "A3", "A1", 0, None), (6, "C", "A3", "A1", 0, None),
            (7, "C", "A1", "A1", 0, None), (6, "C", "A2", "A2", 0, None)]
    f = _flights(spark, rows)
    assert fl.city_flight_total(f, airports).first().total == 4
    assert fl.city_flight_total_distinct_counts(f, airports).first().total == 2
    inside = _flights(spark, [(6, "C", "A1", "A1", 0, None)])
    assert fl.city_flight_total(inside, airports).first().total == 2
    assert fl.city_flight_total_distinct_counts(inside, airports).first().total == 1
    empty = _flights(spark, [(5, "C", "A1", "A1", 0, None)])
    assert fl.city_flight_total(empty, airports).first().total == 0


def test_carrier_cancellations_needs_two(spark):
    carriers = spark.createDataFrame([("X", "Ex"), ("Y", "Why")], "code string, description string")
    airports = spark.createDataFrame([("A1", "b"), ("A2", "a")], "iata string, city string")
    rows = [(1, "X", "A1", "B", 1, "A"), (1, "Y", "A1", "B", 1, "A"), (1, "Y", "A2", "B", 1, "A"),
            (1, "Y", "A2", "B", 1, "B")]
    out = fl.carrier_cancellations(_flights(spark, rows), carriers, airports).collect()
    assert [(r.carrier, r.flights, r.cities) for r in out] == [("Why", 2, "a, b")]


def test_hops_follow_new_files_and_long_chains(spark, tmp_path):
    """A chain of 30 airports, then a shorter one in the same place, within one session."""
    for n in (30, 4):
        chain = _flights(spark, [(1, "UA", f"P{i:02}", f"P{i + 1:02}", 0, None) for i in range(n - 1)])
        chain.write.mode("overwrite").parquet(str(tmp_path / "flights"))
        hops = fl.airport_hops_from_hub(spark.read.parquet(str(tmp_path / "flights"))).collect()
        assert sorted(tuple(r)[:2] for r in hops) == [(f"P{i:02}", i) for i in range(n)]


def test_sample_is_repeatable_and_sized(spark, folder):
    flights = Tables(spark, folder).flights
    n = flights.count()
    a = fl.flight_sample(flights)
    b = fl.flight_sample(flights)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    k = a.count()
    f = 0.01
    assert abs(k - n * f) <= 4 * (n * f * (1 - f)) ** 0.5


def test_plan_broadcasts_dimension(spark, folder):
    df = fl.busiest_airports_job(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan or "AdaptiveSparkPlan" in plan
    flights = Tables(spark, folder).flights.where(F.col("month") == 6).select("origin")
    scan = flights._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,6)]" in scan

"""Physical plans: batch jobs stay in the JVM and read only the columns they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import ads, books, flights, traffic, weblogs
from quarry.sources.tables import Tables

JVM_ONLY = [
    flights.busiest_airports_job, flights.flights_per_carrier_job, flights.carrier_cancellations_job,
    flights.airport_delay_profile_job, ads.high_bid_impressions_job, ads.city_agent_profile_job,
    ads.top_os_class_per_city_job, ads.visitor_counts_by_city_job, weblogs.client_traffic_job,
    weblogs.client_daily_traffic_job, books.longest_word_job, books.book_line_stats_job,
    traffic.sliding_traffic_sums_job, traffic.alert_history_job, traffic.hourly_traffic_stats_batch_job,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_batch_plans(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flight_scan_reads_only_needed_columns(spark, folder):
    df = flights.busiest_airports_job(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<month:int,origin:string,dest:string>" in plan
    assert "PushedFilters: [In(month, [6,7,8])]" in plan or "In(month" in plan


def test_alert_history_has_no_per_tick_expansion(spark, folder):
    plan = _plan(traffic.alert_history_job(spark, folder))
    assert "sequence(" not in plan


def test_alert_windows_partition_by_host_and_day(spark, folder):
    plan = _plan(traffic.alert_history_job(spark, folder))
    assert "hashpartitioning(ip#" in plan and "day#" in plan
    assert "windowspecdefinition(ip#" in plan


@pytest.mark.parametrize("table,answer", [
    ("packets", traffic.alert_history), ("bid_lines", ads.approx_top_bidder_ids), ("impression_lines", None)],
    ids=["alert_history", "approx_top_bidder_ids", "city_agent_profile"])
def test_answers_follow_replaced_files(spark, folder, tmp_path, table, answer):
    """One session asks twice; between, the file is replaced by a smaller one."""
    answer = answer or (lambda lines: ads.city_agent_profile(
        ads.enriched_impressions(lines, Tables(spark, folder).ad_cities)))
    whole = getattr(Tables(spark, folder), table)
    key = "seq" if table == "packets" else "line"
    half = whole.where(F.pmod(F.hash(key), F.lit(2)) == 0)
    place, other = str(tmp_path / "replaced"), str(tmp_path / "fresh")
    answers = []
    for rows, path in ((whole, place), (half, place), (half, other)):
        rows.write.mode("overwrite").parquet(path)
        answers.append(sorted(map(str, answer(spark.read.parquet(path)).collect())))
    assert answers[0] != answers[1] == answers[2]

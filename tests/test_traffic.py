"""Traffic monitoring batch jobs against reference SQL and a second-by-second brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import traffic as tr
from tests.conftest import assert_same

ORACLES = [
    ("resolve_monitor_rules", tr.resolve_monitor_rules_job, tr.RESOLVE_MONITOR_RULES_SQL),
    ("sliding_traffic_sums", tr.sliding_traffic_sums_job, tr.SLIDING_TRAFFIC_SUMS_SQL),
    ("alert_status_by_tick", tr.alert_status_by_tick_job, tr.ALERT_STATUS_BY_TICK_SQL),
    ("alert_history", tr.alert_history_job, tr.ALERT_HISTORY_SQL),
    ("host_daily_traffic", tr.host_daily_traffic_job, tr.HOST_DAILY_TRAFFIC_SQL),
    ("packet_size_distribution", tr.packet_size_distribution_job, tr.PACKET_SIZE_DISTRIBUTION_SQL),
    ("burst_windows", tr.burst_windows_job, tr.BURST_WINDOWS_SQL),
    ("packet_records", tr.packet_records_job, tr.PACKET_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, duck, folder, name, job, sql):
    assert_same(job(spark, folder), duck, sql)


def test_top_hosts_by_hour(spark, duck, folder):
    assert_same(tr.top_hosts_by_hour_job(spark, folder), duck, tr.TOP_HOSTS_BY_HOUR_SQL, ordered=True)


SETTINGS = "host_ip string, rule_type int, limit_value double, period bigint"


def _resolve(spark, rows):
    got = tr.resolve_monitor_rules(spark.createDataFrame(rows, SETTINGS)).orderBy("rule_type").collect()
    return {r.rule_type: (r.host_ip, r.limit_value, r.period, r.from_default) for r in got}


ENTERED = ("172.16.40.9", 2, 12.5, 45)


def test_one_entered_rule_is_taken_as_it_is(spark):
    assert _resolve(spark, [ENTERED]) == {1: (None, 5.0, 10, True), 2: ("172.16.40.9", 12.5, 45, False)}


@pytest.mark.parametrize("field,values,default", [
    (0, ["", "172.16.40", "172.16.40.9\n", "gateway", "172.16.40.1234"], None), (2, [None], 30.0), (3, [None, 0, -45], 60)])
def test_only_the_bad_field_falls_back(spark, field, values, default):
    for value in values:
        row = [*ENTERED[:field], value, *ENTERED[field + 1:]]
        want = [*ENTERED[:field], default, *ENTERED[field + 1:]]
        assert _resolve(spark, [tuple(row)])[2] == (want[0], want[2], want[3], True), value


def test_a_rule_entered_twice_and_unknown_types_leave_the_defaults(spark):
    assert _resolve(spark, [ENTERED, ENTERED, ("172.16.40.9", 7, 1.5, 20)]) == {1: (None, 5.0, 10, True), 2: (None, 30.0, 60, True)}


PACKETS = "seq bigint, ts timestamp, ip_version int, ip string, bytes bigint"
T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def _packets(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), 4, ip, b) for i, (s, ip, b) in enumerate(rows)], PACKETS)


def brute_force(rows, rule):
    """Every tick from each host's first window onward, status by status (a reference)."""
    by_host = {}
    for s, ip, b in rows:
        if rule.host_ip is None or rule.host_ip == ip:
            by_host.setdefault(ip, {}).setdefault(s, 0)
            by_host[ip][s] += b
    out = []
    for ip, secs in by_host.items():
        last = None
        for t in range(min(secs) + 1, max(secs) + rule.period + 3):
            wb = sum(v for s, v in secs.items() if t - rule.period <= s <= t - 1)
            value = wb / rule.period if rule.rule_type == 1 else float(wb)
            status = rule.exceeded if value > rule.limit_value * tr.MIB else rule.norm
            if status != last:
                out.append((rule.rule_type, ip, T0 + dt.timedelta(seconds=t), status, round(value / tr.MIB, 9)))
            last = status
    return sorted(out)


def _transitions(spark, rows, rule):
    got = tr.alert_transitions(_packets(spark, rows), [rule]).collect()
    return sorted((r.rule_type, r.ip, r.tick, r.status, round(r.value_mib, 9)) for r in got)


def test_silent_host_recovers_at_zero(spark):
    rule = tr.Rule(2, None, 50 / tr.MIB, 3)
    got = _transitions(spark, [(0, "h", 100)], rule)
    assert got == [(2, "h", T0 + dt.timedelta(seconds=1), "LimitExceeded", round(100 / tr.MIB, 9)),
                   (2, "h", T0 + dt.timedelta(seconds=4), "LimitNorm", 0.0)]


def test_equal_to_limit_is_norm(spark):
    rule = tr.Rule(1, None, 10 / tr.MIB, 2)
    got = _transitions(spark, [(0, "h", 20)], rule)
    assert [g[3] for g in got] == ["ThresholdNorm"]


@pytest.mark.parametrize("rule", [tr.Rule(1, None, 30 / tr.MIB, 3), tr.Rule(2, "b", 100 / tr.MIB, 4),
                                  tr.Rule(2, None, 150 / tr.MIB, 5)])
def test_transitions_equal_brute_force(spark, rule):
    rows = [(0, "a", 100), (1, "a", 20), (2, "b", 90), (3, "b", 20), (3, "a", 5), (9, "a", 200),
            (10, "b", 10), (11, "b", 300), (30, "a", 1), (31, "a", 400), (31, "a", 10), (40, "c", 50)]
    assert _transitions(spark, rows, rule) == brute_force(rows, rule)


def test_incidents_are_unbroken_runs_across_blocks_of_time(spark):
    """Made-up packets around a full hour, where the seconds of one window fall into two blocks."""
    rule = tr.Rule(2, None, 50 / tr.MIB, 4)
    seconds = {3590: 60, 3597: 60, 3601: 60, 3606: 60, 3612: 10}
    packets = _packets(spark, [(s, ip, b) for s, b in seconds.items() for ip in ("10.0.0.8", "10.0.0.9")])
    found = sorted(tuple(r) for r in tr.burst_windows(packets, [rule]).collect())
    runs = [(3591, 3594), (3598, 3605), (3607, 3610)]  # the second and third windows adjoin
    assert found == [(2, ip, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b), b - a + 1, 60 / tr.MIB)
                     for ip in ("10.0.0.8", "10.0.0.9") for a, b in runs]
    sums = {r.tick_s: r.window_bytes for r in tr.sliding_sums(tr.per_second(tr.clean_packets(packets)), 4)
            .where("ip = '10.0.0.8'").select((F.col("tick_s") - int(T0.replace(tzinfo=dt.timezone.utc).timestamp())).alias("tick_s"),
                                            "window_bytes").collect()}
    want = {t: sum(b for s, b in seconds.items() if t - 4 <= s < t) for t in range(3580, 3630)}
    assert sums == {t: b for t, b in want.items() if b}


def test_ticks_are_made_after_the_shuffle(spark, folder):
    plan = tr.sliding_traffic_sums_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("sequence(") < plan.index("Exchange hashpartitioning(ip")  # plans are written from the end
    assert "tick_s" not in plan[plan.index("Exchange hashpartitioning(ip"):]


def _holds_ticks(df) -> bool:
    """Whether ticks are gathered again after seconds were expanded to them; plans are written from the end."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("Aggregate" in line and "tick_s" in line for line in plan[:plan.index("sequence(")].splitlines())


def test_status_of_ticks_is_passed_on_without_holding_them(spark):
    assert not _holds_ticks(tr.alert_status_by_tick(_packets(spark, [(0, "h", 100)]), [tr.Rule(2, None, 1.0, 60)]))


def test_incidents_are_found_without_holding_all_ticks(spark):
    """No ticks are made at all: incidents are joined from runs of equal windows."""
    plan = tr.burst_windows(_packets(spark, [(0, "h", 100)]), [tr.Rule(2, None, 1.0, 60)])._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "sequence(" not in plan


def test_an_incident_over_many_blocks_is_one_row(spark):
    """Made-up packets, one every 50 seconds for five hours, keep a window of 60 seconds over the limit."""
    packets = _packets(spark, [(s, "10.0.0.8", 100) for s in range(0, 18_000, 50)])
    [found] = tr.burst_windows(packets, [tr.Rule(2, None, 50 / tr.MIB, 60)]).collect()
    assert tuple(found) == (2, "10.0.0.8", T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=18_010), 18_010, 200 / tr.MIB)


def test_tasks_of_sliding_windows_grow_with_the_packets(spark):
    packets = _packets(spark, [(s, "10.0.0.8", 100) for s in range(100)])
    assert tr.tasks_for(packets, rows_in_task=2) == 50
    plan = tr.sliding_sums(tr.per_second(packets.withColumn("sec", F.unix_seconds("ts"))), 10, 50)._jdf.queryExecution().executedPlan().toString()
    assert ", 50), REPARTITION_BY_NUM" in plan


def test_sliding_sums_are_passed_on_without_holding_ticks(spark):
    assert not _holds_ticks(tr.sliding_traffic_sums(_packets(spark, [(0, "h", 100), (3, "h", 5)])))


def test_replays_and_non_ipv4_are_ignored(spark):
    rows = [(0, T0, 4, "a", 10), (0, T0, 4, "a", 10), (1, T0, 6, "::1", 10), (2, T0, None, None, 10)]
    df = spark.createDataFrame(rows, PACKETS)
    assert tr.packet_records(df).count() == 1


def test_messages_are_tab_joined_and_stable(spark):
    rule = tr.Rule(2, None, 50 / tr.MIB, 3)
    alerts = tr.alert_transitions(_packets(spark, [(0, "h", 100)]), [rule])
    a = sorted(r.message for r in tr.alert_messages(alerts, [rule]).collect())
    b = sorted(r.message for r in tr.alert_messages(alerts, [rule]).collect())
    assert a == b
    fields = sorted((m.split("\t") for m in a), key=lambda f: f[1])[0]
    assert len(fields) == 7 and fields[1] == "2024-03-04 00:00:01" and fields[2] == "h"
    assert fields[3] == "LimitExceeded" and fields[6] == "3"


def test_distinct_hosts_per_hour_within_bound(spark, folder):
    from quarry.sources.tables import Tables
    packets = Tables(spark, folder).packets
    clean = tr.clean_packets(packets)
    exact = {r.hour: r.n for r in clean.groupBy(tr.utc_hour_start(F.col("sec")).alias("hour"))
             .agg(F.count_distinct("ip").alias("n")).collect()}
    approx = {r.hour: r.hosts_estimate for r in tr.approx_distinct_hosts_per_hour(packets).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[h] - n) <= 0.05 * n for h, n in exact.items())


def test_messages_are_read_back_once_and_whole(spark):
    """Made-up alerts; one host name holds a tab and line breaks, and every message arrives twice."""
    rule = tr.Rule(2, None, 0.1, 60)
    alerts = [(2, ip, T0 + dt.timedelta(seconds=i), "LimitExceeded", 1 / (i + 3)) for i, ip in enumerate(["10.9.8.7", "a\tb\r\nc%09"])]
    df = spark.createDataFrame(alerts, "rule_type int, ip string, tick timestamp, status string, value_mib double")
    messages = tr.alert_messages(df, [rule]).select("message")
    back = tr.delivered_alerts(messages.union(messages)).collect()
    assert sorted(tuple(r)[2:] for r in back) == sorted((ip, status, value, 0.1, 60) for _, ip, _, status, value in alerts)
    assert len({r.alert_id for r in back}) == 2 and sorted(r.tick for r in back) == [a[2] for a in alerts]

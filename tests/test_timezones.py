"""Hour and day buckets are UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import ads, traffic


def _with_zone(spark, zone, fn):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _instants(df, col):
    return sorted(tuple(r) for r in df.withColumn(col, F.unix_seconds(col)).collect())


def test_hourly_and_daily_buckets_ignore_session_zone(spark, folder):
    for job, col in ((traffic.hourly_traffic_stats_batch_job, "time"),
                     (traffic.approx_distinct_hosts_per_hour_job, "hour"),
                     (ads.hourly_high_bids_by_os_class_job, "hour")):
        utc = _instants(job(spark, folder), col)
        shifted = _with_zone(spark, "Asia/Kolkata", lambda: _instants(job(spark, folder), col))
        assert utc == shifted, job.__name__
    daily = sorted(map(tuple, traffic.host_daily_traffic_job(spark, folder).collect()))
    daily_shifted = _with_zone(spark, "America/New_York",
                               lambda: sorted(map(tuple, traffic.host_daily_traffic_job(spark, folder).collect())))
    assert daily == daily_shifted


def test_messages_print_utc_time(spark):
    import datetime as dt
    rule = traffic.Rule(2, None, 50 / traffic.MIB, 3)
    rows = [(0, dt.datetime(2024, 3, 4, 0, 0, 0), 4, "h", 100)]
    packets = spark.createDataFrame(rows, "seq bigint, ts timestamp, ip_version int, ip string, bytes bigint")

    def first_time():
        msgs = traffic.alert_messages(traffic.alert_transitions(packets, [rule]), [rule]).collect()
        return sorted(m.message.split("\t")[1] for m in msgs)

    assert first_time() == _with_zone(spark, "America/New_York", first_time)

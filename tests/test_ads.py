"""Ad-log jobs against reference SQL, sketches against exact answers, edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.agents import parse_agent, register_agent_functions
from quarry.functions.fields import strict_int
from quarry.plans import ads
from quarry.sources.tables import Tables
from tests.conftest import assert_same

ORACLES = [
    ("top_bidder_ids", ads.top_bidder_ids_job, ads.TOP_BIDDER_IDS_SQL, True),
    ("advertiser_daily_spend", ads.advertiser_daily_spend_job, ads.ADVERTISER_DAILY_SPEND_SQL, False),
    ("impression_fields", ads.impression_fields_job, ads.IMPRESSION_FIELDS_SQL, False),
    ("high_bid_impressions", ads.high_bid_impressions_job, ads.HIGH_BID_IMPRESSIONS_SQL, False),
    ("impression_city_lookup", ads.impression_city_lookup_job, ads.IMPRESSION_CITY_LOOKUP_SQL, False),
    ("browser_class_of_agents", ads.browser_class_of_agents_job, ads.BROWSER_CLASS_OF_AGENTS_SQL, False),
    ("os_class_of_agents", ads.os_class_of_agents_job, ads.OS_CLASS_OF_AGENTS_SQL, False),
    ("top_os_class_per_city", ads.top_os_class_per_city_job, ads.TOP_OS_CLASS_PER_CITY_SQL, False),
    ("visitor_counts_by_city", ads.visitor_counts_by_city_job, ads.VISITOR_COUNTS_BY_CITY_SQL, False),
    ("hourly_high_bids_by_os_class", ads.hourly_high_bids_by_os_class_job,
     ads.HOURLY_HIGH_BIDS_BY_OS_CLASS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, duck, folder, name, job, sql, ordered):
    assert_same(job(spark, folder), duck, sql, ordered)


def test_strict_int_rejects_padding_and_decimals(spark):
    df = spark.createDataFrame([("250",), ("251",), ("251.0",), (" 251",), ("+252",), ("n/a",),
                                ("",), (None,), ("99999999999",)], "t string")
    got = [r[0] for r in df.select(strict_int(F.col("t"))).collect()]
    assert got == [250, 251, None, None, 252, None, None, None, None]


def _line(fields: dict[int, str], n: int = 24) -> str:
    return "\t".join(fields.get(i, "x") for i in range(n))


def test_high_bids_fall_back_to_unknown_city_and_split_by_os(spark):
    cities = spark.createDataFrame([(0, "unknown"), (1, "alpha"), (2, "alpha")], "city_id bigint, city_name string")
    rows = [("f", _line({4: "Windows NT", 7: "1", 19: "300"})),
            ("f", _line({4: "Android 4", 7: "1", 19: "300"})),
            ("f", _line({4: "Android 4", 7: "2", 19: "251"})),
            ("f", _line({4: "Mac OS X", 7: "99", 19: "260"})),
            ("f", _line({4: "Mac OS X", 7: "1", 19: "250"})),
            ("f", _line({4: "Mac OS X", 7: "1", 19: "251.0"})),
            ("f", "short\tline")]
    lines = spark.createDataFrame(rows, "log_file string, line string")
    got = sorted(map(tuple, ads.high_bid_impressions(lines, cities).collect()))
    assert got == [("android", "alpha", 2), ("apple", "unknown", 1), ("windows", "alpha", 1)]


def test_report_writes_one_folder_per_os_class(spark, folder, tmp_path):
    out = str(tmp_path / "by_os")
    ads.high_bid_impressions_report(spark, folder, out)
    classes = sorted(d for d in os.listdir(out) if d.startswith("os_class="))
    assert classes and all(c.split("=")[1] in {"windows", "android", "apple", "other"} for c in classes)
    back = spark.read.option("sep", "\t").csv(out)
    assert back.count() == ads.high_bid_impressions_job(spark, folder).count()


def test_city_profile_keeps_ties(spark):
    enriched = spark.createDataFrame(
        [("c", "Mobile", "Chrome", "Android"), ("c", "Mobile", "Firefox", "Android"),
         ("c", "Computer", "Chrome", "Android"), ("c", "Computer", "Firefox", "Android")],
        "city string, device_type string, ua_family string, os_group string")
    out = ads.city_agent_profile(enriched).collect()
    assert len(out) == 4
    assert {(r.device, r.browser, r.os, r.os_count) for r in out} == {
        ("Mobile", "Chrome", "Android", 4), ("Mobile", "Firefox", "Android", 4),
        ("Computer", "Chrome", "Android", 4), ("Computer", "Firefox", "Android", 4)}


# Hand-written expected fields for a few agent strings (made up for the test).
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64; rv:98.0) Gecko/20100101 Firefox/98.0",
     ("Browser", "Firefox", "Windows", "Computer")),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 5.1; Trident/4.0)",
     ("Browser", "IE", "Windows", "Computer")),
    ("Opera/9.80 (X11; Linux x86_64) Presto/2.12.388 Version/12.16",
     ("Browser", "Opera", "Linux", "Computer")),
    ("Mozilla/5.0 (Linux; Android 4.4.2) AppleWebKit/537.36 Chrome/34.0 Mobile Safari/537.36",
     ("Mobile Browser", "Chrome", "Android", "Mobile")),
    ("Mozilla/5.0 (iPad; CPU OS 7_0 like Mac OS X) AppleWebKit/537.51 Version/7.0 Safari/9537.53",
     ("Browser", "Safari", "iOS", "Tablet")),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_9) AppleWebKit/537.36 Chrome/30.0 Safari/537.36",
     ("Browser", "Chrome", "Mac OS X", "Computer")),
    ("Mozilla/5.0 (compatible; ExampleBot/1.0; +http://example.com/bot)",
     ("Robot", "Robot", "Other", "Robot")),
    ("Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/55.0 Safari/537.36 Edge/14.389",
     ("Browser", "Edge", "Windows", "Computer")),
    (None, ("-", "-", "-", "-")),
]


def test_parse_agent_hand_labels_and_sql_function(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "ua string")
    got = [tuple(r) for r in df.select(parse_agent(F.col("ua")).alias("p")).select("p.*").collect()]
    assert got == [e for _, e in AGENTS]
    register_agent_functions(spark)
    df.createOrReplaceTempView("agents_t")
    via_sql = [tuple(r) for r in spark.sql("SELECT p.* FROM (SELECT parse_agent(ua) AS p FROM agents_t)").collect()]
    assert via_sql == got


def test_heavy_hitters_meet_bounds(spark, folder):
    bids = Tables(spark, folder).bid_lines
    ids = ads.bid_ids(bids)
    n = ids.count()
    exact = {r.id: r["count"] for r in ids.groupBy("id").count().collect()}
    approx = {r.id: r["count"] for r in ads.approx_top_bidder_ids(bids).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in approx
        if c < 0.005 * n:
            assert key not in approx
    for key, est in approx.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_hitters_small_capacity_skewed(spark):
    from quarry.operators.sketches import heavy_hitters
    keys = ["hot"] * 3000 + ["warm"] * 500 + [f"k{i}" for i in range(6500)]
    df = spark.createDataFrame([(k,) for k in keys], "id string").repartition(7)
    got = {r.id: r["count"] for r in heavy_hitters(df, "id", support=0.04, capacity=200).collect()}
    assert set(got) == {"hot", "warm"}
    assert 3000 - 10000 / 201 <= got["hot"] <= 3000


def test_approx_distinct_and_quantiles_within_bounds(spark, folder):
    lines = Tables(spark, folder).impression_lines
    exact = {r.city_id: r.visitors for r in ads.visitor_counts_by_city(lines).collect()}
    approx = {r.city_id: r.visitors_estimate for r in ads.approx_distinct_visitors_per_city(lines).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    p = lines.select(F.split("line", "\t", -1).alias("p"))
    prices = p.select(F.get("p", 8).alias("ex"), strict_int(F.get("p", 19)).alias("v")).where("v IS NOT NULL")
    by_ex = {}
    for r in prices.collect():
        by_ex.setdefault(r.ex, []).append(r.v)
    for r in ads.approx_bid_price_quantiles(lines).collect():
        vals = sorted(by_ex[r.exchange])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1

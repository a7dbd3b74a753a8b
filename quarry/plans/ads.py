"""Ad-bidding log jobs over raw tab-separated impression and bid lines.

Every job splits a line once into its fields and works on columns; city names
come from the small city dimension, broadcast behind a size check. Counts are
grouped with map-side partial aggregation, so a hot city or visitor costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.agents import AGENT_FIELDS, browser_class, os_class, parse_agent
from quarry.functions.fields import field, missing_token, split_once, strict_int, tab_fields
from quarry.operators.relational import (join_lookup_default, most_frequent_with_ties)
from quarry.operators.sketches import heavy_hitters
from quarry.session import fresh_path, shared_path
from quarry.sinks.files import write_delimited
from quarry.sources.tables import Tables

HIGH_BID = 250
# Register count exponent of the distinct-count sketches (64 Ki registers).
DISTINCT_SKETCH_LG_K = 16


def impression_fields(lines: DataFrame) -> DataFrame:
    """Typed columns of each impression line; short lines give NULL fields."""
    parts = tab_fields("line")
    p = lines.select("log_file", parts.alias("p"))
    return p.select(
        "log_file",
        field(F.col("p"), 0).alias("bid_id"),
        missing_token(field(F.col("p"), 3), "null").alias("visitor_id"),
        field(F.col("p"), 4).alias("user_agent"),
        field(F.col("p"), 7).alias("city_id"),
        strict_int(field(F.col("p"), 19)).alias("bid_price"),
        F.size("p").alias("field_count"))


def _with_parts(lines: DataFrame) -> DataFrame:
    return split_once(lines, "log_file")


def _city_dim(cities: DataFrame) -> DataFrame:
    return cities.select(F.col("city_id").cast("string").alias("city_key"), "city_name")


def high_bid_lines(lines: DataFrame, bound: int = HIGH_BID) -> DataFrame:
    """(agent, city_id, hour_text) of lines whose bid price is strictly above ``bound``."""
    p = _with_parts(lines)
    return (p.where(strict_int(field(F.col("p"), 19)) > bound)
            .select(field(F.col("p"), 4).alias("agent"), field(F.col("p"), 7).alias("city_id"),
                    field(F.col("p"), 1).alias("ts_text")))


def high_bid_impressions(lines: DataFrame, cities: DataFrame, bound: int = HIGH_BID) -> DataFrame:
    """High-bid lines per (os_class, city name); unknown city ids count under id 0's name."""
    high = high_bid_lines(lines, bound)
    per_key = (high.groupBy(os_class(F.col("agent")).alias("os_class"), "city_id")
               .agg(F.count(F.lit(1)).alias("n")))
    named = join_lookup_default(per_key, F.col("city_id"), _city_dim(cities), "city_key", "city_name",
                                "0", "city")
    return named.groupBy("os_class", "city").agg(F.sum("n").alias("impressions"))


def write_high_bid_by_os_class(result: DataFrame, path: str) -> None:
    """One folder per os_class holding ``city<TAB>count`` text lines."""
    (result.select("os_class", "city", "impressions").repartition("os_class")
     .write.mode("overwrite").partitionBy("os_class").option("sep", "\t").csv(path))


def impression_city_lookup(lines: DataFrame, cities: DataFrame) -> DataFrame:
    p = _with_parts(lines).where(F.size("p") >= 8)
    rows = p.select(field(F.col("p"), 0).alias("bid_id"), field(F.col("p"), 7).alias("city_id"))
    return join_lookup_default(rows, F.col("city_id"), _city_dim(cities), "city_key", "city_name",
                               "0", "city")


def enrich_user_agent(lines: DataFrame) -> DataFrame:
    """Impression fields plus browser type, family, OS group and device type."""
    fields = impression_fields(lines)
    return fields.withColumn("_ua", parse_agent(F.col("user_agent"))).select(
        *fields.columns, *[F.col(f"_ua.{f}").alias(f) for f in AGENT_FIELDS])


def _agents_of(lines: DataFrame) -> DataFrame:
    p = _with_parts(lines).where(F.size("p") >= 5)
    return p.groupBy(field(F.col("p"), 4).alias("user_agent")).agg(F.count(F.lit(1)).alias("lines"))


def browser_class_of_agents(lines: DataFrame) -> DataFrame:
    """Each distinct agent with its IE/FIREFOX/OTHER class and its line count.

    Agents are counted first, so each distinct text is classified once.
    """
    agents = _agents_of(lines)
    return agents.select("user_agent", browser_class(F.col("user_agent")).alias("browser_class"), "lines")


def os_class_of_agents(lines: DataFrame) -> DataFrame:
    agents = _agents_of(lines)
    return agents.select("user_agent", os_class(F.col("user_agent")).alias("os_class"), "lines")


def enriched_impressions(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Impression lines with their city name (misses dropped) and parsed agent fields."""
    p = _with_parts(lines).where(F.size("p") >= 8)
    rows = p.select("log_file", field(F.col("p"), 0).alias("bid_id"),
                    field(F.col("p"), 4).alias("user_agent"), field(F.col("p"), 7).alias("city_id"))
    dim = _city_dim(cities)
    named = rows.join(dim, rows.city_id == dim.city_key).drop("city_key").withColumnRenamed("city_name", "city")
    ua = parse_agent(F.col("user_agent"))
    return named.select("log_file", "bid_id", "city_id", "city", "user_agent",
                        *[ua[f].alias(f) for f in AGENT_FIELDS])


def materialize_enriched_impressions(lines: DataFrame, cities: DataFrame, table: str,
                                     path: str) -> DataFrame:
    """Write the enriched log as a Parquet table once, so later queries skip parsing."""
    (enriched_impressions(lines, cities).write.mode("overwrite").format("parquet")
     .option("path", path).saveAsTable(table))
    return lines.sparkSession.table(table)


def city_agent_profile(enriched: DataFrame) -> DataFrame:
    """Per city, the top device, browser family and OS group with counts, keeping ties.

    One aggregation by city and all three fields; the three rankings read that
    small table, and the joins back on city are between per-city results.
    """
    base = enriched.groupBy("city", "device_type", "ua_family", "os_group").agg(
        F.count(F.lit(1)).alias("n"))

    def top(col: str, count_name: str) -> DataFrame:
        per = base.groupBy("city", col).agg(F.sum("n").alias(count_name))
        return most_frequent_with_ties(per, "city", count_name)

    out = (top("device_type", "device_count")
           .join(top("ua_family", "browser_count"), "city")
           .join(top("os_group", "os_count"), "city"))
    return (out.select("city", F.col("device_type").alias("device"), "device_count",
                       F.col("ua_family").alias("browser"), "browser_count",
                       F.col("os_group").alias("os"), "os_count")
            .orderBy("city", "device", "browser", "os"))


def top_os_class_per_city(lines: DataFrame, cities: DataFrame) -> DataFrame:
    p = _with_parts(lines)
    per_id = (p.groupBy(field(F.col("p"), 7).alias("city_id"),
                        os_class(field(F.col("p"), 4)).alias("os_class"))
              .agg(F.count(F.lit(1)).alias("n")))
    dim = _city_dim(cities)
    per_city = (per_id.join(dim, per_id.city_id == dim.city_key)
                .groupBy(F.col("city_name").alias("city"), "os_class")
                .agg(F.sum("n").alias("impressions")))
    return most_frequent_with_ties(per_city, "city", "impressions")


def _visitor_rows(lines: DataFrame) -> DataFrame:
    p = _with_parts(lines).where(F.size("p") >= 8)
    return p.select(field(F.col("p"), 7).alias("city_id"),
                    missing_token(field(F.col("p"), 3), "null", "").alias("visitor"))


def visitor_counts_by_city(lines: DataFrame) -> DataFrame:
    rows = _visitor_rows(lines)
    return rows.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("visitor").alias("lines_with_visitor"),
        F.count_distinct("visitor").alias("visitors"))


def approx_distinct_visitors_per_city(lines: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """One HLL sketch per city: fixed memory per group, one pass, mergeable partials.

    The DataSketches HLL keeps exact coupon lists while a group is small and
    switches to 2^lg_k registers (relative error about 1.04 / 2^(lg_k/2))
    beyond, so small cities are counted exactly and large ones within 1 %.
    """
    rows = _visitor_rows(lines)
    return rows.groupBy("city_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("visitor", lg_k)), F.lit(0))
        .cast("bigint").alias("visitors_estimate"))


def approx_bid_price_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style summaries per exchange; each answer is an input price."""
    p = _with_parts(lines)
    prices = p.select(field(F.col("p"), 8).alias("exchange"),
                      strict_int(field(F.col("p"), 19)).alias("price")).where(F.col("price").isNotNull())
    q = prices.groupBy("exchange").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("exchange", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def hourly_high_bids_by_os_class(lines: DataFrame, bound: int = HIGH_BID) -> DataFrame:
    high = high_bid_lines(lines, bound)
    # The log's clock is UTC: parse with an explicit zone so the session zone does not matter.
    hour = F.try_to_timestamp(F.concat(F.substring("ts_text", 1, 10), F.lit("+0000")), F.lit("yyyyMMddHHZ"))
    return (high.select(hour.alias("hour"), os_class(F.col("agent")).alias("os_class"))
            .where(F.col("hour").isNotNull())
            .groupBy("hour", "os_class").agg(F.count(F.lit(1)).alias("impressions")))


def advertiser_daily_spend(lines: DataFrame) -> DataFrame:
    """Impressions, distinct visitors and the total price paid per advertiser and day.

    Lines are first summed per visitor, so that a large advertiser's visitors
    are counted by many tasks.
    """
    p = split_once(lines)
    text = F.substring(field(F.col("p"), 1), 1, 8)
    day = F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")
    rows = p.select(missing_token(field(F.col("p"), 22), "null", "").alias("advertiser"), day.alias("day"),
                    missing_token(field(F.col("p"), 3), "null", "").alias("visitor"), strict_int(field(F.col("p"), 20)).alias("paid"))
    per_visitor = rows.groupBy("advertiser", "day", "visitor").agg(F.count(F.lit(1)).alias("n"), F.sum("paid").alias("paid"))
    return per_visitor.where(F.col("advertiser").isNotNull() & F.col("day").isNotNull()).groupBy("advertiser", "day").agg(
        F.sum("n").alias("impressions"), F.count("visitor").alias("visitors"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("total_paid"))


def bid_ids(bid_lines: DataFrame) -> DataFrame:
    """Visitor id (field 2, as is) of each bid line with at least three fields, not 'null'."""
    p = split_once(bid_lines)
    ids = p.where(F.size("p") >= 3).select(field(F.col("p"), 2).alias("id"))
    return ids.where(F.col("id") != "null")


def top_bidder_ids(bid_lines: DataFrame, k: int = 100) -> DataFrame:
    counts = bid_ids(bid_lines).groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("id")).limit(k)


def approx_top_bidder_ids(bid_lines: DataFrame, support: float = 0.01) -> DataFrame:
    return heavy_hitters(bid_ids(bid_lines), "id", support=support)


def city_auction_results(bid_lines: DataFrame, impression_lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Bids, impressions and the total price paid per city name; ``cities`` is a lookup (id, name).

    Both logs are summed per city id before the lookup. Unknown ids count under id 0's name.
    """
    def per_id(lines: DataFrame, at: int, **sums) -> DataFrame:
        p = split_once(lines).where(F.size("p") > at)
        return p.groupBy(field(F.col("p"), at).alias("key")).agg(*[v.cast("bigint").alias(k) for k, v in sums.items()])

    none, one = F.lit(0), F.count(F.lit(1))
    bids = per_id(bid_lines, 6, bids=one, impressions=F.max(none), paid=F.max(none))
    shown = per_id(impression_lines, 7, bids=F.max(none), impressions=one,
                   paid=F.coalesce(F.sum(strict_int(field(F.col("p"), 20))), none))
    named = join_lookup_default(bids.unionByName(shown), F.col("key"), cities, "id", "name", "0", "city")
    per_city = named.groupBy("city").agg(F.sum("bids").alias("bids"), F.sum("impressions").alias("impressions"),
                                         F.sum("paid").alias("total_paid"))
    return per_city.select("*", F.try_divide(F.col("impressions").cast("double"), F.col("bids")).alias("impressions_per_bid"))


def contact_frequency(lines: DataFrame) -> DataFrame:
    """How many visitors saw each advertiser's ads once, twice and so on."""
    p = split_once(lines)
    seen = p.select(missing_token(field(F.col("p"), 22), "null", "").alias("advertiser"),
                    missing_token(field(F.col("p"), 3), "null", "").alias("visitor"))
    contacts = seen.groupBy("advertiser", "visitor").agg(F.count(F.lit(1)).alias("contacts")).na.drop()
    return contacts.groupBy("advertiser", "contacts").agg(F.count(F.lit(1)).alias("visitors"))


# ---------------------------------------------------------------- folder jobs

def contact_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_frequency(Tables(spark, folder).impression_lines)


def advertiser_daily_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return advertiser_daily_spend(Tables(spark, folder).impression_lines)


def top_bidder_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent bidders, also written as tab-separated text under the shared folder."""
    return top_bidder_ids_report(spark, folder, fresh_path(spark, "reports", "top_bidder_ids"))


def top_bidder_ids_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Top ids written as one tab-separated text file, ordered by count."""
    result = top_bidder_ids(Tables(spark, folder).bid_lines)
    write_delimited(result, out, sep="\t", single_file=True)
    return result


def approx_top_bidder_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_bidder_ids(Tables(spark, folder).bid_lines)


def impression_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return impression_fields(Tables(spark, folder).impression_lines)


def high_bid_impressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """High bids by city and OS class, also written with a folder for each class under the shared folder."""
    return high_bid_impressions_report(spark, folder, fresh_path(spark, "reports", "high_bid_impressions"))


def high_bid_impressions_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    t = Tables(spark, folder)
    result = high_bid_impressions(t.impression_lines, t.ad_cities)
    write_high_bid_by_os_class(result, out)
    return result


def impression_city_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return impression_city_lookup(t.impression_lines, t.ad_cities)


def enrich_user_agent_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_user_agent(Tables(spark, folder).impression_lines)


def browser_class_of_agents_job(spark: SparkSession, folder: str) -> DataFrame:
    return browser_class_of_agents(Tables(spark, folder).impression_lines)


def os_class_of_agents_job(spark: SparkSession, folder: str) -> DataFrame:
    return os_class_of_agents(Tables(spark, folder).impression_lines)


ENRICHED_TABLE = "impressions_enriched"


def enriched_impression_table_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return materialize_enriched_impressions(t.impression_lines, t.ad_cities, ENRICHED_TABLE,
                                            shared_path(spark, "tables", ENRICHED_TABLE))


def city_agent_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return city_agent_profile(enriched_impressions(t.impression_lines, t.ad_cities))


def top_os_class_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_os_class_per_city(t.impression_lines, t.ad_cities)


def visitor_counts_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_counts_by_city(Tables(spark, folder).impression_lines)


def approx_distinct_visitors_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_visitors_per_city(Tables(spark, folder).impression_lines)


def approx_bid_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_bid_price_quantiles(Tables(spark, folder).impression_lines)


def hourly_high_bids_by_os_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_high_bids_by_os_class(Tables(spark, folder).impression_lines)


# ------------------------------------------- reference SQL (DuckDB dialect)

def _f(i: int) -> str:
    """Zero-based field ``i`` of ``line`` in DuckDB (lists are one-based)."""
    return f"string_split(line, chr(9))[{i + 1}]"


_NF = "len(string_split(line, chr(9)))"
_PRICE = f"CASE WHEN regexp_full_match({_f(19)}, '[+-]?[0-9]+') THEN TRY_CAST({_f(19)} AS INTEGER) END"
_OS = (f"CASE WHEN {_f(4)} IS NULL THEN 'other' WHEN contains({_f(4)}, 'Windows') THEN 'windows' "
       f"WHEN contains({_f(4)}, 'Android') THEN 'android' "
       f"WHEN contains({_f(4)}, 'iPhone') OR contains({_f(4)}, 'iPad') OR contains({_f(4)}, 'iPod') "
       f"OR contains({_f(4)}, 'Macintosh') OR contains({_f(4)}, 'Mac OS X') THEN 'apple' ELSE 'other' END")
_BROWSER = (f"CASE WHEN contains({_f(4)}, 'MSIE') OR contains({_f(4)}, 'Trident/') "
            f"OR contains({_f(4)}, 'IEMobile') THEN 'IE' WHEN contains({_f(4)}, 'Firefox/') THEN 'FIREFOX' "
            f"ELSE 'OTHER' END")

TOP_BIDDER_IDS_SQL = f"""
SELECT {_f(2)} AS id, count(*)::BIGINT AS count FROM bid_lines
WHERE {_NF} >= 3 AND {_f(2)} <> 'null'
GROUP BY 1 ORDER BY count DESC, id ASC LIMIT 100
"""

IMPRESSION_FIELDS_SQL = f"""
SELECT log_file, {_f(0)} AS bid_id, nullif({_f(3)}, 'null') AS visitor_id, {_f(4)} AS user_agent,
       {_f(7)} AS city_id, {_PRICE} AS bid_price, {_NF}::INT AS field_count
FROM impression_lines
"""

HIGH_BID_IMPRESSIONS_SQL = f"""
WITH high AS (SELECT {_OS} AS os_class, {_f(7)} AS city_id FROM impression_lines WHERE {_PRICE} > 250)
SELECT h.os_class, coalesce(c.city_name, (SELECT city_name FROM ad_cities WHERE city_id = 0), 'unknown') AS city,
       count(*)::BIGINT AS impressions
FROM high h LEFT JOIN ad_cities c ON h.city_id = CAST(c.city_id AS VARCHAR)
GROUP BY 1, 2
"""

IMPRESSION_CITY_LOOKUP_SQL = f"""
SELECT {_f(0)} AS bid_id, {_f(7)} AS city_id,
       coalesce(c.city_name, (SELECT city_name FROM ad_cities WHERE city_id = 0), 'unknown') AS city
FROM impression_lines i LEFT JOIN ad_cities c ON {_f(7)} = CAST(c.city_id AS VARCHAR)
WHERE {_NF} >= 8
"""

BROWSER_CLASS_OF_AGENTS_SQL = f"""
SELECT {_f(4)} AS user_agent, {_BROWSER} AS browser_class, count(*)::BIGINT AS lines
FROM impression_lines WHERE {_NF} >= 5 GROUP BY 1, 2
"""

OS_CLASS_OF_AGENTS_SQL = f"""
SELECT {_f(4)} AS user_agent, {_OS} AS os_class, count(*)::BIGINT AS lines
FROM impression_lines WHERE {_NF} >= 5 GROUP BY 1, 2
"""

TOP_OS_CLASS_PER_CITY_SQL = f"""
WITH per AS (
  SELECT c.city_name AS city, {_OS} AS os_class, count(*)::BIGINT AS impressions
  FROM impression_lines i JOIN ad_cities c ON {_f(7)} = CAST(c.city_id AS VARCHAR)
  GROUP BY 1, 2)
SELECT city, os_class, impressions FROM per
WHERE impressions = (SELECT max(impressions) FROM per p WHERE p.city = per.city)
"""

VISITOR_COUNTS_BY_CITY_SQL = f"""
WITH v AS (SELECT {_f(7)} AS city_id, CASE WHEN {_f(3)} IN ('null', '') THEN NULL ELSE {_f(3)} END AS visitor
           FROM impression_lines WHERE {_NF} >= 8)
SELECT city_id, count(*)::BIGINT AS lines, count(visitor)::BIGINT AS lines_with_visitor,
       count(DISTINCT visitor)::BIGINT AS visitors
FROM v GROUP BY city_id
"""

HOURLY_HIGH_BIDS_BY_OS_CLASS_SQL = f"""
SELECT try_strptime(substr({_f(1)}, 1, 10), '%Y%m%d%H') AS hour, {_OS} AS os_class,
       count(*)::BIGINT AS impressions
FROM impression_lines
WHERE {_PRICE} > 250 AND try_strptime(substr({_f(1)}, 1, 10), '%Y%m%d%H') IS NOT NULL
GROUP BY 1, 2
"""

CONTACT_FREQUENCY_SQL = f"""
SELECT advertiser, contacts, count(*)::BIGINT AS visitors
FROM (SELECT {_f(22)} AS advertiser, {_f(3)} AS visitor, count(*)::BIGINT AS contacts FROM impression_lines
      WHERE {_f(22)} NOT IN ('', 'null') AND {_f(3)} NOT IN ('', 'null') GROUP BY 1, 2) v
GROUP BY 1, 2
"""

CITY_AUCTION_RESULTS_SQL = f"""
WITH r AS (SELECT {_f(6)} AS id, 1 AS bid, 0 AS shown, 0 AS paid FROM bid_lines WHERE {_f(6)} IS NOT NULL
           UNION ALL
           SELECT {_f(7)}, 0, 1, coalesce(CASE WHEN regexp_full_match({_f(20)}, '[+-]?[0-9]+') THEN TRY_CAST({_f(20)} AS INTEGER) END, 0)
           FROM impression_lines WHERE {_f(7)} IS NOT NULL)
SELECT coalesce(c.city_name, (SELECT min(city_name) FROM ad_cities WHERE city_id = 0), 'unknown') AS city, sum(bid)::BIGINT AS bids,
       sum(shown)::BIGINT AS impressions, sum(paid)::BIGINT AS total_paid, sum(shown) / nullif(sum(bid), 0) AS impressions_per_bid
FROM r LEFT JOIN ad_cities c ON r.id = c.city_id::VARCHAR GROUP BY 1
"""

ADVERTISER_DAILY_SPEND_SQL = f"""
SELECT {_f(22)} AS advertiser, try_strptime(substr({_f(1)}, 1, 8), '%Y%m%d')::DATE AS day, count(*)::BIGINT AS impressions,
       count(DISTINCT CASE WHEN {_f(3)} NOT IN ('', 'null') THEN {_f(3)} END)::BIGINT AS visitors,
       coalesce(sum(CASE WHEN regexp_full_match({_f(20)}, '[+-]?[0-9]+') THEN TRY_CAST({_f(20)} AS INTEGER) END), 0)::BIGINT AS total_paid
FROM impression_lines WHERE {_f(22)} NOT IN ('', 'null') AND regexp_matches({_f(1)}, '^[0-9]{{8}}')
GROUP BY 1, 2 HAVING day IS NOT NULL
"""

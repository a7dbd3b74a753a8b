"""Flight questions over the on-time table with its carrier and airport dimensions.

Plans aggregate the fact table by the join key first (map-side partial
aggregation), then join the small result to the dimension and re-aggregate by
the dimension attribute. The shuffle therefore carries one row per code per
task, not one row per flight, and a dimension of any size works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import (count_by_key, distinct_list, filter_conditions, sample_rows)
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import Tables

CITY = "New York"
CITY_MONTH = 6
COUNTRY = "USA"
SUMMER = (6, 7, 8)


def _codes_counted(flights: DataFrame, ends: Sequence[str] = ("origin", "dest")) -> DataFrame:
    """(iata, n): movements per airport code, counting each listed flight end."""
    code = F.explode(F.array(*[F.col(e) for e in ends])).alias("iata")
    return flights.select(code).groupBy("iata").agg(F.count(F.lit(1)).alias("n"))


def flights_per_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights per carrier description, most first; codes sharing a description merge."""
    per_code = flights.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"))
    dim = carriers.select("code", "description")
    joined = per_code.join(dim, per_code.carrier == dim.code)
    return (joined.groupBy(F.col("description").alias("carrier"))
            .agg(F.sum("n").alias("flights"))
            .orderBy(F.desc("flights"), F.asc("carrier")))


def top_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """The first row of ``flights_per_carrier``; no rows when nothing joins."""
    return flights_per_carrier(flights, carriers).limit(1)


def _city_end_counts(flights: DataFrame, airports: DataFrame, city: str, month: int) -> DataFrame:
    """(end, n): departures and arrivals of one month touching airports of ``city``."""
    ends = flights.where(F.col("month") == month).select(
        F.explode(F.array(F.struct(F.lit("dep").alias("end"), F.col("origin").alias("iata")),
                          F.struct(F.lit("arr").alias("end"), F.col("dest").alias("iata")))).alias("e"))
    per_code = ends.groupBy("e.end", "e.iata").agg(F.count(F.lit(1)).alias("n"))
    dim = airports.where(F.col("city") == city).select("iata")
    return per_code.join(dim, "iata").groupBy("end").agg(F.sum("n").alias("n"))


def city_flight_total(flights: DataFrame, airports: DataFrame, city: str = CITY,
                      month: int = CITY_MONTH) -> DataFrame:
    """Departures plus arrivals of one city in one month; an in-city flight counts twice."""
    ends = _city_end_counts(flights, airports, city, month)
    return ends.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))


def city_flight_total_distinct_counts(flights: DataFrame, airports: DataFrame, city: str = CITY,
                                      month: int = CITY_MONTH) -> DataFrame:
    """The set-union form: equal departure and arrival counts collapse into one."""
    ends = _city_end_counts(flights, airports, city, month)
    both = ends.agg(
        F.coalesce(F.sum(F.when(F.col("end") == "dep", F.col("n"))), F.lit(0)).alias("d"),
        F.coalesce(F.sum(F.when(F.col("end") == "arr", F.col("n"))), F.lit(0)).alias("a"))
    return both.select(
        F.when(F.col("d") == F.col("a"), F.col("d")).otherwise(F.col("d") + F.col("a"))
        .cast("bigint").alias("total"))


def busiest_airports(flights: DataFrame, airports: DataFrame, country: str = COUNTRY,
                     months: Sequence[int] = SUMMER, k: int = 5) -> DataFrame:
    """The ``k`` airport names of ``country`` with most movements in ``months``."""
    per_code = _codes_counted(flights.where(F.col("month").isin(list(months))))
    dim = airports.where(F.col("country") == country).select("iata", "airport")
    per_name = per_code.join(dim, "iata").groupBy("airport").agg(F.sum("n").alias("flights"))
    return per_name.orderBy(F.desc("flights"), F.asc("airport")).limit(k)


def carrier_cancellations(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carriers with more than one carrier-caused cancellation and the origin cities hit."""
    hit = (flights.where((F.col("cancelled") == 1) & (F.col("cancellation_code") == "A"))
           .groupBy("carrier", "origin").agg(F.count(F.lit(1)).alias("n")))
    cdim = carriers.select("code", "description")
    adim = airports.select("iata", "city")
    joined = (hit.join(cdim, hit.carrier == cdim.code)
              .join(adim, hit.origin == adim.iata))
    return (joined.groupBy(F.col("description").alias("carrier"))
            .agg(F.sum("n").alias("flights"), distinct_list(F.col("city")).alias("cities"))
            .where(F.col("flights") > 1)
            .orderBy(F.desc("flights"), F.asc("carrier")))


def hub_origin(flights: DataFrame) -> Column:
    """Scalar subquery: the origin with the most rows, ties to the smallest code."""
    per_origin = flights.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    return per_origin.select(F.min(F.struct(-F.col("n"), F.col("origin")))["origin"]).scalar()


FILTER_COLUMNS = ("year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest",
                  "cancelled", "dep_delay", "arr_delay")


def flights_filter_conditions(flights: DataFrame, conditions=None) -> DataFrame:
    """Flights meeting every condition: default summer months, operated, from the hub."""
    if conditions is None:
        conditions = [("month", [6, 7, 8]), ("cancelled", 0), ("origin", hub_origin(flights))]
    return filter_conditions(flights, conditions).select(*FILTER_COLUMNS)


def flights_per_origin(flights: DataFrame, descending: bool = True) -> DataFrame:
    return count_by_key(flights, "origin", descending, "flights")


def cancelled_flight_count(flights: DataFrame) -> DataFrame:
    return flights.agg(F.count(F.when(F.col("cancelled") == 1, F.lit(1))).alias("cancelled_flights"))


def monthly_carrier_peak(flights: DataFrame) -> DataFrame:
    """Per carrier code, its busiest month (ties to the earliest) and that count."""
    per_month = flights.groupBy("carrier", "month").agg(F.count(F.lit(1)).alias("n"))
    best = per_month.groupBy("carrier").agg(
        F.max(F.struct(F.col("n").alias("n"), (-F.col("month")).alias("neg_month"))).alias("b"))
    return best.select("carrier", (-F.col("b.neg_month")).cast("int").alias("peak_month"),
                       F.col("b.n").alias("flights"))


def route_flight_counts(flights: DataFrame) -> DataFrame:
    return (flights.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(F.when(F.col("cancelled") == 1, F.lit(1))).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))


def carrier_monthly_cancellation_rate(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier description and month: flights, cancellations by code, and the rate."""
    cancelled = F.col("cancelled") == 1
    per_code = flights.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled"),
        F.count(F.when(cancelled & (F.col("cancellation_code") == "A"), F.lit(1))).alias("carrier_caused"),
        F.count(F.when(cancelled & (F.col("cancellation_code") == "B"), F.lit(1))).alias("weather"))
    dim = carriers.select("code", "description")
    joined = per_code.join(dim, per_code.carrier == dim.code)
    out = joined.groupBy(F.col("description").alias("carrier"), "month").agg(
        *[F.sum(c).alias(c) for c in ("flights", "cancelled", "carrier_caused", "weather")])
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


def airport_delay_profile(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin airport of operated flights: mean delays and the share arriving late."""
    per_code = flights.where(F.col("cancelled") == 0).groupBy(F.col("origin").alias("iata")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("dep_delay").alias("dep_sum"), F.count("dep_delay").alias("dep_n"),
        F.sum("arr_delay").alias("arr_sum"), F.count("arr_delay").alias("arr_n"),
        F.count(F.when(F.col("arr_delay") > 15, F.lit(1))).alias("late_n"))
    dim = airports.select("iata", "airport")
    joined = per_code.join(dim, "iata")
    return joined.select(
        "iata", "airport", "flights",
        F.try_divide(F.col("dep_sum").cast("double"), F.col("dep_n")).alias("mean_dep_delay"),
        F.try_divide(F.col("arr_sum").cast("double"), F.col("arr_n")).alias("mean_arr_delay"),
        F.try_divide(F.col("late_n").cast("double"), F.col("arr_n")).alias("late_share"))


LATE_MINUTES = 15


def carrier_route_delays(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Mean arrival delay and share of late arrivals per carrier and route, least reliable first.

    Flights that arrived are summed per carrier code and route before the join.
    """
    per_code = flights.where((F.col("cancelled") == 0) & F.col("arr_delay").isNotNull()).groupBy(
        "carrier", "origin", "dest").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_delay").alias("delay"),
        F.count(F.when(F.col("arr_delay") > LATE_MINUTES, F.lit(1))).alias("late"))
    dim = carriers.select("code", "description")
    routes = per_code.join(dim, per_code.carrier == dim.code).groupBy(
        F.col("description").alias("carrier"), "origin", "dest").agg(*[F.sum(c).alias(c) for c in ("n", "delay", "late")])
    return routes.select("carrier", "origin", "dest", F.col("n").alias("flights"), (F.col("delay") / F.col("n")).alias("mean_arr_delay"),
                         (F.col("late") / F.col("n")).alias("late_share")).orderBy(
        F.desc("late_share"), F.desc("mean_arr_delay"), "carrier", "origin", "dest")


DELAY_CAUSES = ("carrier_delay", "weather_delay", "nas_delay", "sec_delay", "late_aircraft_delay")


def delay_causes_by_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights delayed by each cause, the minutes and their share, five rows per carrier."""
    per_code = flights.groupBy("carrier").agg(
        *[F.count(F.when(F.col(c) > 0, F.lit(1))).alias(f"{c}_flights") for c in DELAY_CAUSES],
        *[F.sum(c).alias(c) for c in DELAY_CAUSES])
    dim = carriers.select("code", "description")
    sums = per_code.join(dim, per_code.carrier == dim.code).groupBy("description").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for cause in DELAY_CAUSES for c in (f"{cause}_flights", cause)])
    total = sum((F.col(c) for c in DELAY_CAUSES), F.lit(0))
    causes = F.explode(F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"{c}_flights").alias("flights"), F.col(c).alias("minutes"))
                                 for c in DELAY_CAUSES])).alias("c")
    return sums.select(F.col("description").alias("carrier"), total.alias("total"), causes).select(
        "carrier", "c.cause", "c.flights", "c.minutes", F.try_divide("c.minutes", "total").alias("share"))


def airport_hops_from_hub(flights: DataFrame) -> DataFrame:
    """Breadth-first search over operated routes from the busiest origin.

    Each level is one join of the frontier with the route list and an anti join
    against the codes already reached. Levels are written to the shared
    checkpoint folder, so the plan of a level never holds those before it.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    routes = flights.where(F.col("cancelled") == 0).select("origin", "dest").distinct().checkpoint()
    per_origin = flights.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    reached = (per_origin.select(F.min(F.struct(-F.col("n"), F.col("origin"))).alias("b"))
               .where(F.col("b").isNotNull())
               .select(F.col("b.origin").alias("iata"), F.lit(0).alias("hops"))).checkpoint()
    level = 0
    while True:
        frontier = reached.where(F.col("hops") == level)
        level += 1
        step = (frontier.join(routes, frontier.iata == routes.origin)
                .select(F.col("dest").alias("iata")).distinct()
                .join(reached, "iata", "left_anti")
                .select("iata", F.lit(level).alias("hops"))).checkpoint()
        if step.isEmpty():
            return reached
        reached = reached.unionByName(step).coalesce(8).checkpoint()


SAMPLE_COLUMNS = ("year", "month", "carrier", "origin", "dest", "flight_num")


def flight_sample(flights: DataFrame, fraction: float = 0.01, seed: int = 2007) -> DataFrame:
    """Bernoulli sample without replacement; the same seed and rows give the same sample, however they are stored."""
    return sample_rows(flights.select(*SAMPLE_COLUMNS), fraction, seed)


# ---------------------------------------------------------------- folder jobs

def flights_per_carrier_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return flights_per_carrier(t.flights, t.carriers)


def carrier_route_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return carrier_route_delays(t.flights, t.carriers)


def delay_causes_by_carrier_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return delay_causes_by_carrier(t.flights, t.carriers)


def top_carrier_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_carrier(t.flights, t.carriers)


def city_flight_total_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return city_flight_total(t.flights, t.airports)


def city_flight_total_distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return city_flight_total_distinct_counts(t.flights, t.airports)


def busiest_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return busiest_airports(t.flights, t.airports)


def carrier_cancellations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return carrier_cancellations(t.flights, t.carriers, t.airports)


def flights_filter_conditions_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_filter_conditions(Tables(spark, folder).flights)


def flights_per_origin_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_per_origin(Tables(spark, folder).flights)


def cancelled_flight_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_flight_count(Tables(spark, folder).flights)


def monthly_carrier_peak_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_carrier_peak(Tables(spark, folder).flights)


def route_flight_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_flight_counts(Tables(spark, folder).flights)


def carrier_monthly_cancellation_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return carrier_monthly_cancellation_rate(t.flights, t.carriers)


def airport_delay_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return airport_delay_profile(t.flights, t.airports)


def airport_hops_from_hub_job(spark: SparkSession, folder: str) -> DataFrame:
    return airport_hops_from_hub(Tables(spark, folder).flights)


def flight_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_sample(Tables(spark, folder).flights)


# ------------------------------------------- reference SQL (DuckDB dialect)
# Each states a job's answer over tables registered under their own names.

FLIGHTS_PER_CARRIER_SQL = """
SELECT c.description AS carrier, count(*)::BIGINT AS flights
FROM flights f JOIN carriers c ON f.carrier = c.code
GROUP BY c.description ORDER BY flights DESC, carrier ASC
"""

TOP_CARRIER_SQL = FLIGHTS_PER_CARRIER_SQL.strip() + " LIMIT 1"

CITY_FLIGHT_TOTAL_SQL = """
SELECT ((SELECT count(*) FROM flights f JOIN airports a ON f.origin = a.iata
         WHERE f.month = 6 AND a.city = 'New York')
      + (SELECT count(*) FROM flights f JOIN airports a ON f.dest = a.iata
         WHERE f.month = 6 AND a.city = 'New York'))::BIGINT AS total
"""

CITY_FLIGHT_TOTAL_DISTINCT_COUNTS_SQL = """
SELECT sum(n)::BIGINT AS total FROM (
  SELECT count(*) AS n FROM flights f JOIN airports a ON f.origin = a.iata
  WHERE f.month = 6 AND a.city = 'New York'
  UNION
  SELECT count(*) AS n FROM flights f JOIN airports a ON f.dest = a.iata
  WHERE f.month = 6 AND a.city = 'New York') u
"""

BUSIEST_AIRPORTS_SQL = """
SELECT a.airport, count(*)::BIGINT AS flights
FROM (SELECT origin AS iata FROM flights WHERE month IN (6, 7, 8)
      UNION ALL SELECT dest FROM flights WHERE month IN (6, 7, 8)) e
JOIN airports a ON a.iata = e.iata
WHERE a.country = 'USA'
GROUP BY a.airport ORDER BY flights DESC, a.airport ASC LIMIT 5
"""

CARRIER_CANCELLATIONS_SQL = """
SELECT c.description AS carrier, count(*)::BIGINT AS flights,
       coalesce(string_agg(DISTINCT a.city, ', ' ORDER BY a.city), '') AS cities
FROM flights f JOIN carriers c ON f.carrier = c.code JOIN airports a ON f.origin = a.iata
WHERE f.cancelled = 1 AND f.cancellation_code = 'A'
GROUP BY c.description HAVING count(*) > 1
ORDER BY flights DESC, carrier ASC
"""

FLIGHTS_FILTER_CONDITIONS_SQL = """
SELECT year, month, day_of_month, carrier, flight_num, origin, dest, cancelled, dep_delay, arr_delay
FROM flights
WHERE month IN (6, 7, 8) AND cancelled = 0
  AND origin = (SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
"""

FLIGHTS_PER_ORIGIN_SQL = """
SELECT origin, count(*)::BIGINT AS flights FROM flights GROUP BY origin
ORDER BY flights DESC, origin ASC
"""

CANCELLED_FLIGHT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled_flights FROM flights
"""

MONTHLY_CARRIER_PEAK_SQL = """
SELECT carrier, arg_min(month, (-n, month))::INT AS peak_month, max(n)::BIGINT AS flights
FROM (SELECT carrier, month, count(*) AS n FROM flights GROUP BY carrier, month) t
GROUP BY carrier
"""

ROUTE_FLIGHT_COUNTS_SQL = """
SELECT origin, dest, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS cancel_rate
FROM flights GROUP BY origin, dest
"""

CARRIER_MONTHLY_CANCELLATION_RATE_SQL = """
SELECT c.description AS carrier, f.month, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE f.cancelled = 1)::BIGINT AS cancelled,
       count(*) FILTER (WHERE f.cancelled = 1 AND f.cancellation_code = 'A')::BIGINT AS carrier_caused,
       count(*) FILTER (WHERE f.cancelled = 1 AND f.cancellation_code = 'B')::BIGINT AS weather,
       (count(*) FILTER (WHERE f.cancelled = 1))::DOUBLE / count(*) AS cancel_rate
FROM flights f JOIN carriers c ON f.carrier = c.code
GROUP BY c.description, f.month
"""

AIRPORT_DELAY_PROFILE_SQL = """
SELECT a.iata, a.airport, count(*)::BIGINT AS flights,
       avg(f.dep_delay) AS mean_dep_delay, avg(f.arr_delay) AS mean_arr_delay,
       (count(*) FILTER (WHERE f.arr_delay > 15))::DOUBLE / nullif(count(f.arr_delay), 0) AS late_share
FROM flights f JOIN airports a ON f.origin = a.iata
WHERE f.cancelled = 0
GROUP BY a.iata, a.airport
"""

AIRPORT_HOPS_FROM_HUB_SQL = """
WITH RECURSIVE
routes AS (SELECT DISTINCT origin, dest FROM flights WHERE cancelled = 0),
hub AS (SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
bfs(iata, hops) AS (
  SELECT origin, 0 FROM hub
  UNION
  SELECT r.dest, b.hops + 1 FROM bfs b JOIN routes r ON r.origin = b.iata
  WHERE b.hops < (SELECT count(*) FROM (SELECT origin FROM routes UNION SELECT dest FROM routes)))
SELECT iata, min(hops)::INT AS hops FROM bfs GROUP BY iata
"""

CARRIER_ROUTE_DELAYS_SQL = """
SELECT description AS carrier, origin, dest, count(*)::BIGINT AS flights, avg(arr_delay) AS mean_arr_delay,
       avg((arr_delay > 15)::INT) AS late_share
FROM flights JOIN carriers ON carrier = code WHERE cancelled = 0 AND arr_delay IS NOT NULL
GROUP BY ALL ORDER BY late_share DESC, mean_arr_delay DESC, 1, 2, 3
"""

DELAY_CAUSES_BY_CARRIER_SQL = f"""
WITH m AS (SELECT description AS carrier, unnest({list(DELAY_CAUSES)}) AS cause, unnest([{", ".join(DELAY_CAUSES)}]) AS minutes
           FROM flights JOIN carriers ON carrier = code),
s AS (SELECT carrier, cause, count(*) FILTER (WHERE minutes > 0)::BIGINT AS flights, coalesce(sum(minutes), 0)::BIGINT AS minutes
      FROM m GROUP BY ALL)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY carrier), 0) AS share FROM s
"""

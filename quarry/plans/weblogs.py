"""Web access-log jobs: ingest with rejects, per-client traffic, browser classes.

A line is well formed when it matches ``ACCESS_LINE`` in full; groups give the
client, the bracketed time, the byte count and the user agent. Matching and
extraction are JVM regex expressions, so parsing stays in generated code and
malformed lines become a second DataFrame instead of task failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.agents import browser_class
from quarry.sinks.files import write_delimited, write_sequence_file
from quarry.session import fresh_path
from quarry.sources.tables import Tables

# Combined log format: client, two identity fields, [time], "request", status,
# bytes (digits or '-'), "referrer", "agent" ending the line. Groups: 1 client,
# 2 time, 3 bytes, 4 agent. ``(?s)`` lets "anything" span every character and
# ``\z`` anchors at the very end, so the pattern means the same in Java and RE2.
ACCESS_LINE = (r'(?s)^(\S+) [A-Za-z0-9_.-]+ [A-Za-z0-9_.-]+ \[(.*)\] ".*" [0-9]{3} ([0-9]+|-) '
               r'".*" "(.*)"\z')

# The same line up to its status, with a request of method, address and protocol.
# Groups: 1 client, 2 address without its query string, 3 status.
REQUEST_LINE = r'(?s)^(?=(\S+) )[^\]]*\] "[^\s"]+ (?=[^\s"])([^\s"?]*)[^\s"]* [^\s"]+" ([0-9]{3}) .*\z'

BROWSER_CLASSES = ("IE", "FIREFOX", "OTHER")


def matched_fields(lines: DataFrame, groups: list[tuple[str, int]], pattern: str = ACCESS_LINE) -> DataFrame:
    """Well-formed lines only, with the named groups as columns.

    One ``rlike`` keeps the matching lines; one ``regexp_replace`` rewrites each
    into its groups joined by spaces, and one split recovers them. Only the
    last group may hold spaces. Later steps filter aggregates, not rows, so
    Catalyst never copies the regex into a further per-row filter.
    """
    packed = F.split(F.regexp_replace("line", pattern, " ".join(f"${g}" for _, g in groups)), " ", len(groups))
    return lines.where(F.col("line").rlike(pattern)).select(
        "log_file", *[packed[i].alias(name) for i, (name, _) in enumerate(groups)])


def _bytes(text: str = "bytes_text"):
    return F.when(F.col(text) != "-", F.col(text).try_cast("bigint"))


def parse_access_lines(lines: DataFrame, pattern: str = ACCESS_LINE, client: int = 1, time: int | None = 2,
                       nbytes: int = 3, agent: int = 4) -> DataFrame:
    """Every input row with ``ok`` and, for matching rows, the extracted groups.

    The group numbers are parameters, so any pattern whose client and byte
    groups hold no spaces works.
    """
    ok = F.col("line").rlike(pattern)
    packed = F.split(F.regexp_replace("line", pattern, f"${client} ${nbytes} ${agent}"), " ", 3)
    return lines.select("log_file", "line", ok.alias("ok"),
                        F.when(ok, packed[0]).alias("client"),
                        (F.when(ok, F.regexp_extract("line", pattern, time)) if time is not None
                         else F.lit(None).cast("string")).alias("time_text"),
                        F.when(ok, packed[1]).alias("bytes_text"),
                        F.when(ok, packed[2]).alias("user_agent"))


def access_log_ingest(lines: DataFrame, pattern: str = ACCESS_LINE, client: int = 1, nbytes: int = 3,
                      agent: int = 4) -> DataFrame:
    """Well-formed rows: client, bytes (NULL for '-') and user agent.

    The group numbers may be changed for a custom pattern.
    """
    rows = matched_fields(lines, [("client", client), ("bytes_text", nbytes), ("user_agent", agent)], pattern)
    return rows.select("log_file", "client", _bytes().alias("bytes"), "user_agent")


def access_log_rejects(lines: DataFrame, pattern: str = ACCESS_LINE) -> DataFrame:
    """Malformed rows, unchanged, with their file name."""
    return lines.where(~F.col("line").rlike(pattern)).select("log_file", "line")


def ingest_counts(lines: DataFrame, pattern: str = ACCESS_LINE) -> DataFrame:
    """One row: accepted and rejected line counts, in one pass over the log."""
    ok = F.col("line").rlike(pattern)
    return lines.agg(F.count(F.when(ok, F.lit(1))).alias("accepted"),
                     F.count(F.when(~ok, F.lit(1))).alias("rejected"))


def ingest_with_rejects(lines: DataFrame, rejects_path: str,
                        pattern: str = ACCESS_LINE) -> DataFrame:
    """Write malformed lines to ``rejects_path`` and return the accepted rows."""
    access_log_rejects(lines, pattern).write.mode("overwrite").parquet(rejects_path)
    return access_log_ingest(lines, pattern)


def client_traffic(lines: DataFrame) -> DataFrame:
    """Mean and total bytes per client over lines with a byte count, largest total first.

    '-' lines give NULL bytes, which the aggregates skip; clients without any
    byte count are dropped after grouping.
    """
    rows = access_log_ingest(lines)
    per = rows.groupBy("client").agg(F.avg("bytes").alias("mean_bytes"), F.sum("bytes").alias("total_bytes"),
                                     F.count("bytes").alias("_n"))
    return per.where(F.col("_n") > 0).drop("_n").orderBy(F.desc("total_bytes"), F.asc("client"))


def top_clients_by_bytes(lines: DataFrame, k: int = 5) -> DataFrame:
    return client_traffic(lines).limit(k)


def browser_counts(lines: DataFrame) -> DataFrame:
    """Lines with a byte count per browser class; always the three classes, zero-filled.

    Conditional counts in one global aggregate, then one row per class, so an
    empty class still yields a row and no join is needed.
    """
    rows = access_log_ingest(lines)
    cls = browser_class(F.col("user_agent"))
    has_bytes = F.col("bytes").isNotNull()
    totals = rows.agg(*[F.count(F.when(has_bytes & (cls == c), F.lit(1))).alias(c) for c in BROWSER_CLASSES])
    stacked = ", ".join(f"'{c}', `{c}`" for c in BROWSER_CLASSES)
    return totals.selectExpr(f"stack({len(BROWSER_CLASSES)}, {stacked}) AS (browser_class, lines)")


def bytes_by_browser_class(lines: DataFrame) -> DataFrame:
    rows = access_log_ingest(lines).select(browser_class(F.col("user_agent")).alias("browser_class"), "bytes")
    per = rows.groupBy("browser_class").agg(F.count("bytes").alias("lines"), F.sum("bytes").alias("total_bytes"),
                                            F.avg("bytes").alias("mean_bytes"))
    return per.where(F.col("lines") > 0)


def client_daily_traffic(lines: DataFrame) -> DataFrame:
    """Requests, requests with bytes and their sum per client and calendar day."""
    rows = matched_fields(lines, [("client", 1), ("bytes_text", 3), ("time_text", 2)])
    day = F.try_to_timestamp(F.substring("time_text", 1, 11), F.lit("dd/MMM/yyyy")).cast("date")
    per = rows.select("client", day.alias("day"), _bytes().alias("b"))
    return per.groupBy("client", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.count("b").alias("byte_requests"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("total_bytes"))


def client_sessions(lines: DataFrame, pause_s: int = 1800) -> DataFrame:
    """Each client's visits: requests at most ``pause_s`` seconds apart, with their number and bytes.

    Log times are whole seconds. Requests are summed per client and second
    first, which bounds what a very busy client sends to one task.
    """
    rows = matched_fields(lines, [("client", 1), ("bytes_text", 3), ("time_text", 2)])
    time = F.try_to_timestamp("time_text", F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    seconds = rows.groupBy("client", time.alias("time")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum(_bytes()), F.lit(0)).alias("bytes")).where("time is not null")
    gap = f"{pause_s * 1000 + 500} milliseconds"  # a pause of exactly pause_s goes on, one of a second more doesn't
    return seconds.groupBy("client", F.session_window("time", gap)).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.sum("requests").alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes")).drop("session_window")


def page_errors(lines: DataFrame) -> DataFrame:
    """Pages with failed requests (status 400 to 599), the most failures first, with the clients that met them.

    The page is the address up to its query string. Requests are summed per
    page and client first, so a page that everybody opens is counted by many tasks.
    """
    rows = matched_fields(lines.where(F.col("line").rlike(ACCESS_LINE)), [("client", 1), ("page", 2), ("status", 3)], REQUEST_LINE)
    failed = F.col("status").cast("int").between(400, 599)
    per_client = rows.groupBy("page", "client").agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed"))
    per_page = per_client.groupBy("page").agg(F.sum("requests").alias("requests"), F.sum("failed").alias("failed"),
                                              F.count_if(F.col("failed") > 0).alias("clients"))
    return per_page.where(F.col("failed") > 0).select(
        "page", "requests", "failed", (F.col("failed") / F.col("requests")).alias("failed_share"), "clients").orderBy(
        F.desc("failed"), F.asc("page"))


def client_browser_totals(lines: DataFrame) -> DataFrame:
    """Lines with a byte count and their bytes per client and browser class; other reports add these up."""
    per = access_log_ingest(lines).groupBy("client", browser_class(F.col("user_agent")).alias("browser_class")).agg(
        F.count("bytes").alias("lines"), F.sum("bytes").alias("total_bytes"))
    return per.where(F.col("lines") > 0)


def write_client_traffic(result: DataFrame, csv_path: str, seq_path: str) -> None:
    """``client,mean,total`` text and a SequenceFile keyed by client.

    The text keeps the order of ``result`` from one part file to the next; a small result has one part.
    """
    write_delimited(result, csv_path, sep=",")
    kv = result.select("client", F.concat_ws(",", F.col("mean_bytes").cast("string"),
                                             F.col("total_bytes").cast("string")).alias("value"))
    write_sequence_file(kv, "client", "value", seq_path)


# ---------------------------------------------------------------- folder jobs

def access_log_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines; malformed ones and the counts of both go to the shared folder."""
    lines = Tables(spark, folder).access_lines
    out = fresh_path(spark, "reports", "access_log_ingest")
    ingest_counts(lines).write.mode("overwrite").parquet(f"{out}/counts")
    return ingest_with_rejects(lines, f"{out}/rejects")


def access_log_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_rejects(Tables(spark, folder).access_lines)


def client_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic by client; both result files and the browser counts go to the shared folder."""
    out = fresh_path(spark, "reports", "client_traffic")
    result, browsers = client_traffic_report(spark, folder, out)
    browsers.write.mode("overwrite").parquet(f"{out}/browser_counts")
    return result


def client_traffic_report(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Writes both files under ``out`` and returns the totals and the browser counts.

    The log is parsed once; all results come from the stored totals per client and browser.
    """
    client_browser_totals(Tables(spark, folder).access_lines).write.parquet(f"{out}/client_browser_totals")
    totals = spark.read.parquet(f"{out}/client_browser_totals")
    result = totals.groupBy("client").agg((F.sum("total_bytes") / F.sum("lines")).alias("mean_bytes"),
                                          F.sum("total_bytes").alias("total_bytes")).orderBy(F.desc("total_bytes"), F.asc("client"))
    write_client_traffic(result, f"{out}/client_traffic_csv", f"{out}/client_traffic_seq")
    counts = totals.agg(*[F.coalesce(F.sum(F.when(F.col("browser_class") == c, F.col("lines"))), F.lit(0)).alias(c)
                          for c in BROWSER_CLASSES])
    return result, counts.unpivot([], list(BROWSER_CLASSES), "browser_class", "lines")


def page_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_errors(Tables(spark, folder).access_lines)


def top_clients_by_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_clients_by_bytes(Tables(spark, folder).access_lines)


def browser_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return browser_counts(Tables(spark, folder).access_lines)


def bytes_by_browser_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return bytes_by_browser_class(Tables(spark, folder).access_lines)


def client_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_sessions(Tables(spark, folder).access_lines)


def client_daily_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_daily_traffic(Tables(spark, folder).access_lines)


# ------------------------------------------- reference SQL (DuckDB dialect)

_OK = f"regexp_matches(line, '{ACCESS_LINE}')"


def _g(i: int) -> str:
    return f"regexp_extract(line, '{ACCESS_LINE}', {i})"


_BYTES = f"CASE WHEN {_g(3)} = '-' THEN NULL ELSE TRY_CAST({_g(3)} AS BIGINT) END"
_CLASS = (f"CASE WHEN contains({_g(4)}, 'MSIE') OR contains({_g(4)}, 'Trident/') "
          f"OR contains({_g(4)}, 'IEMobile') THEN 'IE' WHEN contains({_g(4)}, 'Firefox/') THEN 'FIREFOX' "
          f"ELSE 'OTHER' END")

ACCESS_LOG_INGEST_SQL = f"""
SELECT log_file, {_g(1)} AS client, {_BYTES} AS bytes, {_g(4)} AS user_agent
FROM access_lines WHERE {_OK}
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT log_file, line FROM access_lines WHERE NOT {_OK}
"""

CLIENT_TRAFFIC_SQL = f"""
SELECT client, avg(b) AS mean_bytes, sum(b)::BIGINT AS total_bytes
FROM (SELECT {_g(1)} AS client, {_BYTES} AS b FROM access_lines WHERE {_OK}) t
WHERE b IS NOT NULL GROUP BY client ORDER BY total_bytes DESC, client ASC
"""

TOP_CLIENTS_BY_BYTES_SQL = CLIENT_TRAFFIC_SQL.strip() + " LIMIT 5"

BROWSER_COUNTS_SQL = f"""
WITH c AS (SELECT {_CLASS} AS browser_class FROM access_lines WHERE {_OK} AND {_BYTES} IS NOT NULL)
SELECT k.browser_class, count(c.browser_class)::BIGINT AS lines
FROM (VALUES ('IE'), ('FIREFOX'), ('OTHER')) k(browser_class)
LEFT JOIN c ON c.browser_class = k.browser_class GROUP BY k.browser_class
"""

BYTES_BY_BROWSER_CLASS_SQL = f"""
SELECT browser_class, count(*)::BIGINT AS lines, sum(b)::BIGINT AS total_bytes, avg(b) AS mean_bytes
FROM (SELECT {_CLASS} AS browser_class, {_BYTES} AS b FROM access_lines WHERE {_OK}) t
WHERE b IS NOT NULL GROUP BY browser_class
"""

PAGE_ERRORS_SQL = f"""
WITH r AS (SELECT {_g(1)} AS client, regexp_extract(line, '^[^\\]]*\\] "[^\\s"]+ ([^\\s"]+) [^\\s"]+" ([0-9]{{3}}) ', ['address', 'status']) AS q
           FROM access_lines WHERE {_OK}),
p AS (SELECT client, split_part(q.address, '?', 1) AS page, q.status >= '400' AND q.status < '600' AS bad FROM r WHERE q.status <> '')
SELECT page, count(*)::BIGINT AS requests, count(*) FILTER (WHERE bad)::BIGINT AS failed, avg(bad::INT) AS failed_share,
       count(DISTINCT client) FILTER (WHERE bad)::BIGINT AS clients
FROM p GROUP BY page HAVING failed > 0 ORDER BY failed DESC, page
"""

CLIENT_DAILY_TRAFFIC_SQL = f"""
SELECT client, day, count(*)::BIGINT AS requests, count(b)::BIGINT AS byte_requests,
       coalesce(sum(b), 0)::BIGINT AS total_bytes
FROM (SELECT {_g(1)} AS client, try_strptime(substr({_g(2)}, 1, 11), '%d/%b/%Y')::DATE AS day,
             {_BYTES} AS b
      FROM access_lines WHERE {_OK}) t
GROUP BY client, day
"""

CLIENT_SESSIONS_SQL = f"""
WITH r AS (SELECT {_g(1)} AS client, try_strptime({_g(2)}, '%d/%b/%Y:%H:%M:%S %z') AS t, {_BYTES} AS b FROM access_lines WHERE {_OK}),
n AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY client ORDER BY t) > INTERVAL 30 MINUTE, true)::INT AS new FROM r WHERE t IS NOT NULL),
s AS (SELECT *, sum(new) OVER (PARTITION BY client ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM n)
SELECT client, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS requests, coalesce(sum(b), 0)::BIGINT AS total_bytes
FROM s GROUP BY client, visit
"""


def access_log_ingest_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_counts(Tables(spark, folder).access_lines)


ACCESS_LOG_INGEST_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE {_OK})::BIGINT AS accepted, count(*) FILTER (WHERE NOT {_OK})::BIGINT AS rejected
FROM access_lines
"""

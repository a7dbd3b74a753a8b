"""Network-traffic monitoring over packet records, as batch jobs.

Packets are IPv4 rows with an address, each ``seq`` once. A packet in second
``s`` counts at ticks ``s + 1`` to ``s + period``. The plans pre-aggregate to
one row per (host, second) and shuffle these by host and block of time, so one
host sending a third of all packets still spreads over every task. Running sums
in each block give the windows.

Alert transitions need only the ticks where a window changes: a second enters
at ``s + 1`` and leaves at ``s + period + 1``. Running sums of these deltas,
split per (host, day), give the window at each such tick and, by subtracting
the delta, the window just before it; status changes, first alerts and
recoveries at value 0 all follow without expanding seconds over every tick.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import union_all
from quarry.session import fresh_path
from quarry.sources.delimited import catalog_table
from quarry.sources.tables import MONITOR_SETTINGS_SCHEMA, Tables

MIB = 1_048_576
WATERMARK_DELAY = "15 minutes"

# Default rules: type 1 is 5 MiB/s averaged over 10 s, type 2 is 30 MiB in 60 s.
DEFAULT_RULES = ((1, None, 5.0, 10), (2, None, 30.0, 60))

# Status labels per rule type: (exceeded, norm).
STATUS_LABELS = {1: ("ThresholdExceeded", "ThresholdNorm"), 2: ("LimitExceeded", "LimitNorm")}

# A host address entered in the settings: four dot-separated groups of 1-3 digits.
HOST_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"

# Packet-size bands (inclusive upper bounds) with their labels.
SIZE_BANDS = ((64, "0-64"), (576, "65-576"), (1500, "577-1500"), (9000, "1501-9000"), (None, "9001+"))


@dataclass(frozen=True)
class Rule:
    rule_type: int
    host_ip: str | None
    limit_value: float
    period: int

    @property
    def exceeded(self) -> str:
        return STATUS_LABELS[self.rule_type][0]

    @property
    def norm(self) -> str:
        return STATUS_LABELS[self.rule_type][1]


def clean_packets(packets: DataFrame, tasks: int | None = None) -> DataFrame:
    """IPv4 packets with an address, replays removed by ``tasks`` tasks; adds the epoch second ``sec``."""
    ipv4 = packets.where((F.col("ip_version") == 4) & F.col("ip").isNotNull())
    # Rows sharing a seq are exact copies, so a hash distinct over the record
    # removes replays (dropDuplicates would plan a sort-based first() per column).
    records = ipv4.select("seq", "ts", "ip", "bytes")
    once = (records.repartition(tasks, "seq") if tasks else records).distinct()
    return once.select("seq", "ts", "ip", "bytes", F.unix_seconds("ts").alias("sec"))


def utc_hour_start(sec, hours_after: int = 0):
    """The UTC clock hour of an epoch second (plus ``hours_after``), whatever the session zone."""
    return F.timestamp_seconds((F.floor(sec / 3600) + hours_after) * 3600)


def per_second(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """(ip, sec, packets, bytes): one row per host and active second."""
    placed = clean.repartition(tasks, "ip", "sec") if tasks else clean
    return placed.groupBy("ip", "sec").agg(F.count(F.lit(1)).alias("packets"),
                                          F.sum("bytes").alias("bytes"))


def tasks_for(packets: DataFrame, rows_in_task: int = 500_000) -> int:
    """How many tasks work on these packets and their seconds, so that what a task holds doesn't grow with them."""
    return max(packets.sparkSession.sparkContext.defaultParallelism, -(-packets.count() // rows_in_task))


def window_runs(seconds: DataFrame, period: int, tasks: int | None = None, block_s: int = 3600) -> DataFrame:
    """(ip, block, tick_s, next_s, window_bytes, at_edge): runs of ticks with equal, non-empty windows.

    A run goes from ``tick_s`` to the tick before ``next_s``. Seconds are
    shuffled once, by host and block of time, over ``tasks`` tasks; only those
    whose ticks reach into the next block are copied. Within a block, running
    sums over the ticks where seconds enter and leave give the windows. A run
    ``at_edge`` is the first or last of its block, so it may go on in another.
    """
    length = max(block_s, period)
    first, last = F.col("sec") + 1, F.col("sec") + period
    blocks = F.array_distinct(F.array(F.floor(first / length), F.floor(last / length)))
    placed = seconds.select("ip", "sec", "bytes", F.explode(blocks).alias("block"))
    placed = placed.repartition(tasks, "ip", "block") if tasks else placed.repartition("ip", "block")
    start = F.col("block") * length
    changes = placed.select("ip", "block", F.inline(F.array(
        F.struct(F.greatest(first, start).alias("tick_s"), F.col("bytes").alias("moved"), F.lit(1).alias("seconds")),
        F.struct(F.least(last + 1, start + length).alias("tick_s"), (-F.col("bytes")).alias("moved"), F.lit(-1).alias("seconds")))))
    ordered = Window.partitionBy("ip", "block").orderBy("tick_s")
    so_far = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    runs = changes.select("ip", "block", "tick_s", F.lead("tick_s").over(ordered).alias("next_s"),
                          F.sum("moved").over(so_far).alias("window_bytes"), F.sum("seconds").over(so_far).alias("held"))
    at_edge = (F.col("tick_s") == start) | (F.col("next_s") == start + length)
    return runs.where((F.col("held") > 0) & (F.col("next_s") > F.col("tick_s"))).select(
        "ip", "block", "tick_s", "next_s", "window_bytes", at_edge.alias("at_edge"))


def each_tick(runs: DataFrame, *columns: str) -> DataFrame:
    """(ip, tick_s) and ``columns`` for every tick of the runs; a run becomes its ticks as it is passed on."""
    return runs.select("ip", F.explode(F.sequence("tick_s", F.col("next_s") - 1)).alias("tick_s"), *columns)


def sliding_sums(seconds: DataFrame, period: int, tasks: int | None = None, block_s: int = 3600) -> DataFrame:
    """(ip, tick_s, window_bytes) for every tick whose window holds a packet."""
    return each_tick(window_runs(seconds, period, tasks, block_s), "window_bytes")


def sliding_traffic_sums(packets: DataFrame, period: int = 10) -> DataFrame:
    tasks = tasks_for(packets)
    sums = sliding_sums(per_second(clean_packets(packets, tasks), tasks), period, tasks)
    return sums.select("ip", F.timestamp_seconds("tick_s").alias("tick"), "window_bytes")


# ------------------------------------------------------------------ rules

def resolve_monitor_rules(settings: DataFrame) -> DataFrame:
    """One rule per type 1 and 2: the single entered row, field by field, or the default."""
    spark = settings.sparkSession
    defaults = spark.createDataFrame(
        list(DEFAULT_RULES), "rule_type int, d_host string, d_limit double, d_period bigint")
    entered = settings.groupBy("rule_type").agg(
        F.count(F.lit(1)).alias("n"), F.first("host_ip").alias("s_host"),
        F.first("limit_value").alias("s_limit"), F.first("period").alias("s_period"))
    j = defaults.join(F.broadcast(entered.where(F.col("n") == 1)), "rule_type", "left")
    single = F.col("n").isNotNull()
    host_ok = single & (F.col("s_host").isNull() | F.col("s_host").rlike(HOST_PATTERN))
    limit_ok = single & F.col("s_limit").isNotNull()
    period_ok = single & F.col("s_period").isNotNull() & (F.col("s_period") > 0)
    return j.select(
        "rule_type",
        F.when(host_ok, F.col("s_host")).otherwise(F.col("d_host")).alias("host_ip"),
        F.when(limit_ok, F.col("s_limit")).otherwise(F.col("d_limit")).alias("limit_value"),
        F.when(period_ok, F.col("s_period")).otherwise(F.col("d_period")).alias("period"),
        (~(host_ok & limit_ok & period_ok)).alias("from_default"))


def enter_settings(spark: SparkSession, table: str, rows: Sequence[tuple], replace: bool = False) -> None:
    """Append rows (host_ip, rule_type, limit_value, period) to the settings table, or replace its contents by them."""
    names = [f.name for f in MONITOR_SETTINGS_SCHEMA]
    values = ", ".join("(" + ", ".join(f"CAST(:{f.name}_{i} AS {f.dataType.simpleString()})" for f in MONITOR_SETTINGS_SCHEMA) + ")"
                       for i in range(len(rows)))
    spark.sql(f"INSERT {'OVERWRITE' if replace else 'INTO'} {table} ({', '.join(names)}) VALUES {values}",
              args={f"{name}_{i}": value for i, row in enumerate(rows) for name, value in zip(names, row)})


def settings_report(spark: SparkSession, table: str) -> DataFrame:
    """The rule of each type that the settings table gives now, and how many rows it holds of that type.

    The table is read once and released; later changes to it don't change the report.
    """
    out = fresh_path(spark, "reports", "monitor_settings")
    with catalog_table(spark, table) as settings:
        held = settings.groupBy("rule_type").agg(F.count(F.lit(1)).alias("settings_rows"))
        resolve_monitor_rules(settings).join(held, "rule_type", "left").select(
            "rule_type", F.coalesce("settings_rows", F.lit(0)).alias("settings_rows"), "host_ip", "limit_value", "period",
            "from_default").write.parquet(out)
    return spark.read.parquet(out)


def load_rules(settings: DataFrame) -> list[Rule]:
    """The resolved rules, read once (at most one row per rule type)."""
    rows = resolve_monitor_rules(settings).orderBy("rule_type").collect()
    return [Rule(r.rule_type, r.host_ip, float(r.limit_value), int(r.period)) for r in rows]


# ------------------------------------------------------------ status and alerts

def _value(rule: Rule, window_bytes):
    return window_bytes / F.lit(rule.period) if rule.rule_type == 1 else window_bytes.cast("double")


def status_runs(rule: Rule, seconds: DataFrame, tasks: int | None = None) -> DataFrame:
    """The ``window_runs`` of one rule with rule_type, value_mib and status, which all ticks of a run share."""
    scoped = seconds if rule.host_ip is None else seconds.where(F.col("ip") == rule.host_ip)
    value = _value(rule, F.col("window_bytes"))
    exceeded = value > F.lit(rule.limit_value * MIB)
    return window_runs(scoped, rule.period, tasks).select(
        F.lit(rule.rule_type).alias("rule_type"), "ip", "block", "tick_s", "next_s", "at_edge", (value / MIB).alias("value_mib"),
        F.when(exceeded, F.lit(rule.exceeded)).otherwise(F.lit(rule.norm)).alias("status"))


def alert_status_by_tick(packets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    tasks = tasks_for(packets)
    seconds = per_second(clean_packets(packets, tasks), tasks)
    status = union_all(*[each_tick(status_runs(r, seconds, tasks), "rule_type", "value_mib", "status") for r in rules])
    return status.select("rule_type", "ip", F.timestamp_seconds("tick_s").alias("tick"), "value_mib", "status")


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    """Runs that follow each other without a gap, as one; ``keys`` say which belong together."""
    ordered = Window.partitionBy(*keys).orderBy("tick_s")
    opens = F.coalesce(F.lag("next_s").over(ordered) != F.col("tick_s"), F.lit(True))
    stretch = F.sum(F.col("opens").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.withColumn("opens", opens).withColumn("stretch", stretch).groupBy(*keys, "stretch").agg(
        F.min("tick_s").alias("tick_s"), F.max("next_s").alias("next_s"), F.max("value_mib").alias("value_mib"),
        F.bool_or("at_edge").alias("at_edge")).drop("stretch")


def burst_windows(packets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Incidents: each unbroken run of seconds in which a host exceeds a rule, and the highest value in it.

    Runs of equal status are joined where they lie, block by block. Only the
    first and last incident of a block can go on in another, so no more than
    these are gathered by host.
    """
    tasks = tasks_for(packets)
    seconds = per_second(clean_packets(packets, tasks), tasks)
    parts = union_all(*[_joined(status_runs(r, seconds, tasks).where(F.col("status") == r.exceeded), "rule_type", "ip", "block")
                        for r in rules])
    whole = _joined(parts.withColumn("block", F.when(~F.col("at_edge"), F.col("block"))), "rule_type", "ip", "block")
    return whole.select("rule_type", "ip", F.timestamp_seconds("tick_s").alias("start_tick"),
                        F.timestamp_seconds(F.col("next_s") - 1).alias("end_tick"),
                        (F.col("next_s") - F.col("tick_s")).alias("duration_seconds"), F.col("value_mib").alias("peak_mib"))


def window_changes(rule: Rule, seconds: DataFrame, day_seconds: int = 86_400) -> DataFrame:
    """(rule_type, ip, tick_s, window_bytes, delta, first_tick) at every tick where a window changes.

    A second ``s`` enters the window at tick ``s + 1`` and leaves it at
    ``s + period + 1``; between such ticks the window sum is constant, so
    these ticks carry every possible status change. The window sum is a
    running sum of the deltas per (host, day), shifted by the totals of the
    host's earlier days, so no window partition holds more than one day of one
    host whatever the host's share of the traffic. ``first_tick`` marks the
    host's first tick: the first row of its first day.
    """
    scoped = seconds if rule.host_ip is None else seconds.where(F.col("ip") == rule.host_ip)
    moves = scoped.select("ip", F.explode(F.array(
        F.struct((F.col("sec") + 1).alias("t"), F.col("bytes").alias("d")),
        F.struct((F.col("sec") + rule.period + 1).alias("t"), (-F.col("bytes")).alias("d")))).alias("m"))
    keyed = moves.select("ip", F.col("m.t").alias("tick_s"), F.col("m.d").alias("d"),
                         F.floor(F.col("m.t") / day_seconds).alias("day"))
    # One exchange on (ip, day) serves the per-tick sums, the day totals and both windows.
    per_tick = keyed.repartition("ip", "day").groupBy("ip", "day", "tick_s").agg(F.sum("d").alias("delta"))
    ordered = Window.partitionBy("ip", "day").orderBy("tick_s")
    local = per_tick.select(
        "ip", "day", "tick_s", "delta",
        F.sum("delta").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("local"),
        (F.row_number().over(ordered) == 1).alias("first_of_day"))
    days = per_tick.groupBy("ip", "day").agg(F.sum("delta").alias("day_delta"))
    host = Window.partitionBy("ip")
    earlier = host.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("ip", "day", F.coalesce(F.sum("day_delta").over(earlier), F.lit(0)).alias("offset"),
                          (F.col("day") == F.min("day").over(host)).alias("first_day"))
    sums = local.join(offsets, ["ip", "day"])
    return sums.select(F.lit(rule.rule_type).alias("rule_type"), "ip", "tick_s",
                       (F.col("local") + F.col("offset")).alias("window_bytes"), "delta",
                       (F.col("first_of_day") & F.col("first_day")).alias("first_tick"))


def rule_transitions(rule: Rule, seconds: DataFrame) -> DataFrame:
    """First status of each host and every change, recoveries at value 0 included.

    The previous tick's window is ``window_bytes - delta``, so the previous
    status needs no ordered look-back.
    """
    changes = window_changes(rule, seconds)
    bound = F.lit(rule.limit_value * MIB)

    def status_of(window_bytes):
        value = _value(rule, window_bytes)
        return F.when(value > bound, F.lit(rule.exceeded)).otherwise(F.lit(rule.norm))

    now = status_of(F.col("window_bytes"))
    before = status_of(F.col("window_bytes") - F.col("delta"))
    emit = changes.where((now != before) | F.col("first_tick"))
    return emit.select("rule_type", "ip", "tick_s", now.alias("status"),
                       (_value(rule, F.col("window_bytes")) / MIB).alias("value_mib"))


def alert_transitions(packets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    seconds = per_second(clean_packets(packets))
    out = union_all(*[rule_transitions(r, seconds) for r in rules])
    return out.select("rule_type", "ip", F.timestamp_seconds("tick_s").alias("tick"), "status", "value_mib")


HISTORY_RULE = Rule(2, None, 30.0, 60)


def alert_history(packets: DataFrame, rule: Rule = HISTORY_RULE) -> DataFrame:
    """Backfill of one explicit rule's transitions over the stored packet table."""
    return alert_transitions(packets, [rule])


def alert_id(rule_type, ip, tick):
    """A replay-stable id: a name-based digest of (rule type, ip, tick), UUID-shaped."""
    h = F.md5(F.concat_ws("|", rule_type.cast("string"), ip, F.unix_seconds(tick).cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def alert_messages(alerts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tab-joined message per alert: id, time, ip, status, MiB, the rule's limit and period.

    The ip is percent-encoded, which leaves IPv4 addresses as they are and
    keeps tabs and line breaks out of the message.
    """
    spark = alerts.sparkSession
    rdf = spark.createDataFrame([(r.rule_type, r.limit_value, r.period) for r in rules],
                                "rule_type int, limit_value double, period bigint")
    j = alerts.join(F.broadcast(rdf), "rule_type")
    aid = alert_id(F.col("rule_type"), F.col("ip"), F.col("tick"))
    utc_text = F.date_format(F.to_utc_timestamp("tick", F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    message = F.concat_ws("\t", aid, utc_text, F.url_encode("ip"),
                          F.col("status"), F.col("value_mib").cast("string"),
                          F.col("limit_value").cast("string"), F.col("period").cast("string"))
    return j.select(aid.alias("alert_id"), "rule_type", "ip", "tick", message.alias("message"))


def delivered_alerts(messages: DataFrame) -> DataFrame:
    """The parts of delivered messages (one text column); a message delivered again counts once."""
    parts = F.split(F.col(messages.columns[0]), "\t", -1)
    names = ("alert_id", "tick", "ip", "status", "value_mib", "limit_value", "period")
    rows = messages.select(*[parts[i].alias(name) for i, name in enumerate(names)]).distinct()
    return rows.select("alert_id", F.to_timestamp(F.concat("tick", F.lit("+0000")), "yyyy-MM-dd HH:mm:ssZ").alias("tick"),
                       F.url_decode("ip").alias("ip"), "status", F.col("value_mib").cast("double"),
                       F.col("limit_value").cast("double"), F.col("period").cast("bigint"))


def publish_alerts(messages: DataFrame, out: str, topic: str = "alerts",
                   bootstrap_servers: str | None = None) -> str:
    """Send messages to a Kafka topic (no key); write them to ``out`` when no broker is set."""
    if bootstrap_servers:
        (messages.select(F.col("message").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return topic
    messages.select("message").write.mode("overwrite").text(out)
    return out


# ------------------------------------------------------------------ statistics

def hourly_traffic_stats(packets: DataFrame) -> DataFrame:
    """Per clock hour and host: MiB sent and MiB per minute, stamped with the hour's end."""
    clean = clean_packets(packets)
    per = clean.groupBy(utc_hour_start(F.col("sec"), 1).alias("time"), F.col("ip").alias("host_ip")).agg(
        F.sum("bytes").alias("b"))
    mib = F.col("b") / MIB
    return per.select("time", "host_ip", mib.alias("traffic_consumed"), (mib / 60).alias("average_speed"))


def top_hosts_by_hour(hourly: DataFrame, hour: int = 10, k: int = 3) -> DataFrame:
    """The ``k`` fastest (host, day) rows whose hour of day is ``hour``."""
    rows = hourly.where(F.pmod(F.floor(F.unix_seconds("time") / 3600), F.lit(24)) == hour)
    top = rows.orderBy(F.desc("average_speed"), F.asc("host_ip"), F.asc("time")).limit(k)
    return top.select(F.lit(hour).alias("hour"), F.col("host_ip").alias("ip"),
                      F.col("average_speed").alias("mb_per_min"))


def host_daily_traffic(packets: DataFrame) -> DataFrame:
    """Per host and UTC day: packets, bytes and the busiest single second's bytes."""
    secs = per_second(clean_packets(packets))
    day = F.date_from_unix_date(F.floor(F.col("sec") / 86_400).cast("int"))
    return secs.groupBy("ip", day.alias("day")).agg(
        F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("peak_second_bytes"))


def packet_size_distribution(packets: DataFrame) -> DataFrame:
    """Packets and bytes per size band; all bands present, zero when empty."""
    clean = clean_packets(packets)
    band = None
    low = None
    for upper, label in SIZE_BANDS:
        cond = F.col("bytes") <= upper if upper is not None else F.lit(True)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
        low = upper
    labelled = clean.select(band.alias("band"), "bytes")
    aggs = []
    for _, label in SIZE_BANDS:
        hit = F.col("band") == label
        aggs += [F.count(F.when(hit, F.lit(1))).alias(f"p{len(aggs)}"),
                 F.coalesce(F.sum(F.when(hit, F.col("bytes"))), F.lit(0)).alias(f"b{len(aggs)}")]
    totals = labelled.agg(*aggs)
    pairs = ", ".join(f"'{label}', p{2 * i}, b{2 * i}" for i, (_, label) in enumerate(SIZE_BANDS))
    return totals.selectExpr(f"stack({len(SIZE_BANDS)}, {pairs}) AS (band, packets, bytes)")


def approx_distinct_hosts_per_hour(packets: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct sending hosts per clock hour from one HLL sketch per hour.

    Replays can't change a distinct count, so packets are sketched where they are read.
    """
    ipv4 = packets.where((F.col("ip_version") == 4) & F.col("ip").isNotNull())
    return ipv4.groupBy(utc_hour_start(F.unix_seconds("ts")).alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k)).cast("bigint").alias("hosts_estimate"))


def packet_records(packets: DataFrame) -> DataFrame:
    """Kept packets as records: (seq, ts, ip, bytes)."""
    return clean_packets(packets).select("seq", "ts", "ip", "bytes")


# ---------------------------------------------------------------- folder jobs

def _rules(spark: SparkSession, folder: str) -> list[Rule]:
    return load_rules(Tables(spark, folder).monitor_settings)


def resolve_monitor_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_monitor_rules(Tables(spark, folder).monitor_settings)


def sliding_traffic_sums_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_traffic_sums(Tables(spark, folder).packets)


def alert_status_by_tick_job(spark: SparkSession, folder: str) -> DataFrame:
    return alert_status_by_tick(Tables(spark, folder).packets, _rules(spark, folder))


def burst_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return burst_windows(Tables(spark, folder).packets, _rules(spark, folder))


def alert_transitions_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return alert_transitions(Tables(spark, folder).packets, _rules(spark, folder))


def alert_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return alert_history(Tables(spark, folder).packets)


def alert_messages_job(spark: SparkSession, folder: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Messages for every transition, published to the alerts topic (or a fresh folder)."""
    from quarry.session import fresh_path
    rules = _rules(spark, folder)
    messages = alert_messages(alert_transitions(Tables(spark, folder).packets, rules), rules)
    publish_alerts(messages, fresh_path(spark, "alerts", "messages"), bootstrap_servers=bootstrap_servers)
    return messages


def hourly_traffic_stats_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_traffic_stats(Tables(spark, folder).packets)


def top_hosts_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_hosts_by_hour(hourly_traffic_stats(Tables(spark, folder).packets))


def host_daily_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_daily_traffic(Tables(spark, folder).packets)


def packet_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return packet_size_distribution(Tables(spark, folder).packets)


def approx_distinct_hosts_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_hosts_per_hour(Tables(spark, folder).packets)


def packet_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return packet_records(Tables(spark, folder).packets)


PACKET_RECORD_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
                                     T.StructField("ip", T.StringType()), T.StructField("bytes", T.LongType())])


# ------------------------------------------- reference SQL (DuckDB dialect)

_RESOLVED_RULES = r"""
rules AS (
  WITH d(rule_type, d_host, d_limit, d_period) AS (
         VALUES (1, NULL::VARCHAR, 5.0::DOUBLE, 10::BIGINT), (2, NULL::VARCHAR, 30.0::DOUBLE, 60::BIGINT)),
       e AS (SELECT rule_type, count(*) AS n, any_value(host_ip) AS h, any_value(limit_value) AS l,
                    any_value(period) AS p FROM monitor_settings GROUP BY rule_type),
       j AS (SELECT d.*, h, l, p, coalesce(n = 1, false) AS single FROM d LEFT JOIN e USING (rule_type)),
       k AS (SELECT *, single AND (h IS NULL OR regexp_full_match(h, '[0-9]{1,3}(\.[0-9]{1,3}){3}')) AS host_ok,
                    single AND l IS NOT NULL AS limit_ok, single AND p IS NOT NULL AND p > 0 AS period_ok FROM j)
  SELECT rule_type::INT AS rule_type, CASE WHEN host_ok THEN h ELSE d_host END AS host_ip,
         CASE WHEN limit_ok THEN l ELSE d_limit END AS limit_value,
         CASE WHEN period_ok THEN p ELSE d_period END::BIGINT AS period,
         NOT (host_ok AND limit_ok AND period_ok) AS from_default
  FROM k)
"""

_HISTORY_RULES = """
rules AS (SELECT 2 AS rule_type, NULL::VARCHAR AS host_ip, 30.0::DOUBLE AS limit_value, 60::BIGINT AS period)
"""

_PER_SECOND = """
pk AS (SELECT DISTINCT seq, ts, ip, bytes FROM packets WHERE ip_version = 4 AND ip IS NOT NULL),
sec AS (SELECT ip, floor(epoch(ts))::BIGINT AS s, count(*) AS n, sum(bytes) AS b FROM pk GROUP BY 1, 2)
"""

_STATUS = """
ex AS (SELECT r.rule_type, sec.ip, unnest(generate_series(sec.s + 1, sec.s + r.period)) AS tick_s, sec.b,
              r.limit_value, r.period
       FROM sec JOIN rules r ON r.host_ip IS NULL OR r.host_ip = sec.ip),
w AS (SELECT rule_type, ip, tick_s, sum(b) AS wb, any_value(limit_value) AS lim, any_value(period) AS per
      FROM ex GROUP BY 1, 2, 3),
st AS (SELECT rule_type, ip, tick_s,
              (CASE WHEN rule_type = 1 THEN wb / per ELSE wb::DOUBLE END) / 1048576 AS value_mib,
              CASE WHEN (CASE WHEN rule_type = 1 THEN wb / per ELSE wb::DOUBLE END) > lim * 1048576
                   THEN (CASE WHEN rule_type = 1 THEN 'ThresholdExceeded' ELSE 'LimitExceeded' END)
                   ELSE (CASE WHEN rule_type = 1 THEN 'ThresholdNorm' ELSE 'LimitNorm' END) END AS status,
              CASE WHEN rule_type = 1 THEN 'ThresholdNorm' ELSE 'LimitNorm' END AS norm
       FROM w)
"""

_TRANSITIONS = """
o AS (SELECT *, lag(tick_s) OVER w AS pt, lag(status) OVER w AS ps FROM st
      WINDOW w AS (PARTITION BY rule_type, ip ORDER BY tick_s)),
lastrow AS (SELECT rule_type, ip, max(tick_s) AS lt FROM st GROUP BY 1, 2)
SELECT rule_type, ip, to_timestamp(tick_s) AS tick, status, value_mib FROM o
WHERE pt IS NULL OR (pt = tick_s - 1 AND status <> ps) OR (pt < tick_s - 1 AND status <> norm)
UNION ALL
SELECT rule_type, ip, to_timestamp(pt + 1), norm, 0.0 FROM o WHERE pt < tick_s - 1 AND ps <> norm
UNION ALL
SELECT st.rule_type, st.ip, to_timestamp(st.tick_s + 1), st.norm, 0.0
FROM st JOIN lastrow l ON st.rule_type = l.rule_type AND st.ip = l.ip AND st.tick_s = l.lt
WHERE st.status <> st.norm
"""

RESOLVE_MONITOR_RULES_SQL = "WITH " + _RESOLVED_RULES + " SELECT * FROM rules"

SLIDING_TRAFFIC_SUMS_SQL = "WITH " + _PER_SECOND + """
SELECT ip, to_timestamp(t) AS tick, sum(b)::BIGINT AS window_bytes
FROM (SELECT ip, unnest(generate_series(s + 1, s + 10)) AS t, b FROM sec) x GROUP BY ip, t
"""

TOP_SENDER_SQL = "WITH " + _PER_SECOND + """,
w AS (SELECT ip, t, sum(b)::BIGINT AS n FROM (SELECT ip, unnest(generate_series(s + 1, s + 60)) AS t, b FROM sec) x GROUP BY ip, t)
SELECT to_timestamp(t) AS tick, first(ip ORDER BY n DESC, ip) AS ip, max(n) AS host_bytes, sum(n)::BIGINT AS total_bytes,
       max(n) / nullif(sum(n), 0) AS share
FROM w GROUP BY t
"""

ALERT_STATUS_BY_TICK_SQL = ("WITH " + _RESOLVED_RULES + "," + _PER_SECOND + "," + _STATUS
                            + " SELECT rule_type, ip, to_timestamp(tick_s) AS tick, value_mib, status FROM st")

ALERT_TRANSITIONS_SQL = "WITH " + _RESOLVED_RULES + "," + _PER_SECOND + "," + _STATUS + "," + _TRANSITIONS

ALERT_HISTORY_SQL = "WITH " + _HISTORY_RULES + "," + _PER_SECOND + "," + _STATUS + "," + _TRANSITIONS

HOURLY_TRAFFIC_STATS_SQL = "WITH " + _PER_SECOND.split("sec AS")[0].rstrip().rstrip(",") + """
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS time, ip AS host_ip,
       sum(bytes) / 1048576 AS traffic_consumed, sum(bytes) / 1048576 / 60 AS average_speed
FROM pk GROUP BY 1, 2
"""

TOP_HOSTS_BY_HOUR_SQL = "WITH " + _PER_SECOND.split("sec AS")[0].rstrip().rstrip(",") + """,
h AS (SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS time, ip AS host_ip,
             sum(bytes) / 1048576 / 60 AS average_speed FROM pk GROUP BY 1, 2)
SELECT 10 AS hour, host_ip AS ip, average_speed AS mb_per_min FROM h
WHERE hour(time) = 10 ORDER BY average_speed DESC, host_ip ASC, time ASC LIMIT 3
"""

HOST_DAILY_TRAFFIC_SQL = "WITH " + _PER_SECOND + """
SELECT ip, to_timestamp(s)::DATE AS day, sum(n)::BIGINT AS packets, sum(b)::BIGINT AS bytes,
       max(b)::BIGINT AS peak_second_bytes
FROM sec GROUP BY ip, to_timestamp(s)::DATE
"""

PACKET_SIZE_DISTRIBUTION_SQL = "WITH " + _PER_SECOND.split("sec AS")[0].rstrip().rstrip(",") + """,
b AS (SELECT CASE WHEN bytes <= 64 THEN '0-64' WHEN bytes <= 576 THEN '65-576'
                  WHEN bytes <= 1500 THEN '577-1500' WHEN bytes <= 9000 THEN '1501-9000' ELSE '9001+' END AS band,
             bytes FROM pk)
SELECT k.band, count(b.band)::BIGINT AS packets, coalesce(sum(b.bytes), 0)::BIGINT AS bytes
FROM (VALUES ('0-64'), ('65-576'), ('577-1500'), ('1501-9000'), ('9001+')) k(band)
LEFT JOIN b ON b.band = k.band GROUP BY k.band
"""

PACKET_RECORDS_SQL = """
SELECT DISTINCT seq, ts, ip, bytes FROM packets WHERE ip_version = 4 AND ip IS NOT NULL
"""

BURST_WINDOWS_SQL = ("WITH " + _RESOLVED_RULES + "," + _PER_SECOND + "," + _STATUS + """,
run AS (SELECT *, tick_s - row_number() OVER (PARTITION BY rule_type, ip ORDER BY tick_s) AS run FROM st WHERE status LIKE '%Exceeded')
SELECT rule_type, ip, to_timestamp(min(tick_s)) AS start_tick, to_timestamp(max(tick_s)) AS end_tick,
       count(*)::BIGINT AS duration_seconds, max(value_mib) AS peak_mib
FROM run GROUP BY rule_type, ip, run
""")

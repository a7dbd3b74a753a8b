"""Flight table layouts: loads, format copies, partitions, buckets and clustering.

Tables are managed tables of one database whose folder lies under the shared
root, so dropping a table removes its files through the catalog. Writes are
by column name (``saveAsTable`` and ``INSERT ... BY NAME``), never by position.
Partitioned and bucketed writes are rebalanced on their keys first: few tasks
write to each partition or bucket, and a value that many rows share is split
over several tasks and files.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import missing_token, strict_int
from quarry.plans import flights as fq
from quarry.session import fresh_path
from quarry.sources.delimited import scan_csv_quoted
from quarry.sources.tables import AIRPORTS_SCHEMA, CARRIERS_SCHEMA, FLIGHTS_SCHEMA, Tables

DATABASE = "flights_db"
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = ("text", "avro", "rcfile", "orc", "parquet")
LAYOUTS = ("plain", "month_partitions", "origin_buckets", "carrier_buckets", "month_carrier_buckets")
BUCKETS = 32

# Text copies write NULL as \N and quote every value, so empty strings and NULLs stay distinct.
TEXT_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "quoteAll": "true", "nullValue": "\\N", "emptyValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

log = logging.getLogger(__name__)

_DB_READY: set[str] = set()


def ensure_database(spark: SparkSession, database: str = DATABASE) -> str:
    """Create the database (once per session) with its folder under the shared root."""
    key = f"{spark.sparkContext.applicationId}/{database}"
    if key not in _DB_READY:
        if not spark.catalog.databaseExists(database):
            location = fresh_path(spark, "warehouse", f"{database}.db")
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        _DB_READY.add(key)
    return database


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                  bucket_by: str | None = None, buckets: int = BUCKETS, options: dict | None = None,
                  gathered: bool = False) -> str:
    """Drop ``name`` and write ``df`` as a new managed table of the given layout.

    Rows that are ``gathered`` by partition and bucket already, as those of a table of the same layout, aren't shuffled.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    keys = [*partition_by, *([bucket_by] if bucket_by else [])]
    data = df.hint("rebalance", *keys) if keys and not gathered else df
    writer = data.write.mode("overwrite").format(AVRO if fmt == "avro" else ("csv" if fmt == "text" else fmt))
    if fmt == "text":
        writer = writer.options(**TEXT_OPTIONS)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return name


def replace_hive_table(df: DataFrame, name: str, stored_as: str, partition_by: Sequence[str] = (),
                       bucket_by: str | None = None, buckets: int = BUCKETS) -> str:
    """A Hive-format table (e.g. RCFile), filled with ``INSERT OVERWRITE ... BY NAME``-style select."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = [f for f in df.schema.fields if f.name not in partition_by]
    parts = [f for f in df.schema.fields if f.name in partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    sql = f"CREATE TABLE {name} ({ddl})"
    if parts:
        sql += " PARTITIONED BY (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts) + ")"
    if bucket_by:
        sql += f" CLUSTERED BY ({bucket_by}) INTO {buckets} BUCKETS"
    sql += f" STORED AS {stored_as}"
    spark.sql(sql)
    view = f"_src_{name.replace('.', '_')}"
    df.createOrReplaceTempView(view)
    select = ", ".join(f"`{f.name}`" for f in cols + parts)
    if parts:
        spark.sql("SET hive.exec.dynamic.partition.mode=nonstrict")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({', '.join(f.name for f in parts)}) "
                  f"SELECT {select} FROM {view}")
    else:
        spark.sql(f"INSERT OVERWRITE TABLE {name} SELECT {select} FROM {view}")
    return name


def write_layout(df: DataFrame, name: str, layout: str, fmt: str, gathered: bool = False) -> str:
    part = ("month",) if layout in ("month_partitions", "month_carrier_buckets") else ()
    bucket = {"origin_buckets": "origin", "carrier_buckets": "carrier",
              "month_carrier_buckets": "carrier"}.get(layout)
    if fmt == "rcfile":
        if not hive_enabled(df.sparkSession):
            raise RuntimeError("RCFile tables need a session with Hive support")
        return replace_hive_table(df, name, "RCFILE", part, bucket)
    return replace_table(df, name, fmt, part, bucket, gathered=gathered)


def same_multiset(a: DataFrame, b: DataFrame):
    """Scalar subquery: true when ``a`` and ``b`` hold the same rows, duplicates counted.

    Rows of ``a`` weigh +1 and rows of ``b`` -1; grouped by every column (NULLs
    group together), all weights cancel exactly when the multisets agree. One
    shuffle, with partial sums before it.
    """
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).alias("_w"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_w"))))
    diff = signed.groupBy(*cols).agg(F.sum("_w").alias("_w")).where(F.col("_w") != 0)
    return diff.select(F.count(F.lit(1)) == 0).scalar()


# ------------------------------------------------------------------ jobs

def flight_tables_load(flights: DataFrame, carriers: DataFrame, airports: DataFrame,
                       database: str = DATABASE) -> DataFrame:
    """Replace the three tables and report their row counts after loading."""
    spark = flights.sparkSession
    ensure_database(spark, database)
    names = []
    for name, df in (("flights", flights), ("carriers", carriers), ("airports", airports)):
        names.append(replace_table(df, f"{database}.{name}"))
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n.split(".")[-1]).alias("table_name"), "rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


FILE_FIELD = '(?:"[^"]*"|[^",]*)'
FILE_LINE = f"^{FILE_FIELD}(?:,{FILE_FIELD}){{{len(FLIGHTS_SCHEMA) - 1}}}\\z"


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of well-formed raw lines (source_file, line), headers left out.

    A value that isn't of its column's type, such as ``NA``, is NULL; the rest
    of its line stays. Each line is taken apart once, through a one-row generator.
    """
    good = lines.where(F.col("line").rlike(FILE_LINE) & ~F.col("line").startswith("year,"))
    fields = F.transform(F.regexp_extract_all("line", F.lit(f"({FILE_FIELD})(?:,|\\z)"), 1), lambda f: F.replace(f, F.lit('"'), F.lit("")))
    parts = good.select("source_file", F.explode(F.array(fields)).alias("p"))
    return parts.select("source_file", *[
        (missing_token(F.col("p")[i], "NA", "") if f.dataType.typeName() == "string" else strict_int(F.col("p")[i])).alias(f.name)
        for i, f in enumerate(FLIGHTS_SCHEMA)])


def load_flight_lines(lines: DataFrame, table: str, rejects_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Replace ``table`` by the parsed lines and write malformed ones to ``rejects_path``; the table and both counts."""
    spark = lines.sparkSession
    replace_table(parse_flight_lines(lines), table)
    fits = F.coalesce(F.col("line").rlike(FILE_LINE) | F.col("line").startswith("year,"), F.lit(False))
    lines.where(~fits).select("source_file", "line").write.parquet(rejects_path)
    counts = {"loaded": spark.table(table).count(), "malformed": spark.read.parquet(rejects_path).count()}
    log.info("%s: %s", table, counts)
    return spark.table(table), counts


def load_flight_files(lines: DataFrame, carriers_path: str, airports_path: str, rejects_path: str,
                      database: str = DATABASE, nulls: Sequence[str] = ("NA", "")) -> dict[str, DataFrame]:
    """Replace the flight, carrier and airport tables by the contents of raw files.

    ``lines`` are the flight files' lines (source_file, line); malformed ones go
    to ``rejects_path``. The other two are comma-separated, with a header and
    quoted text; a damaged line there stops the load before any table changes,
    as flights would lose their names.
    """
    spark = lines.sparkSession
    ensure_database(spark, database)
    small = {}
    for name, path, schema in (("carriers", carriers_path, CARRIERS_SCHEMA), ("airports", airports_path, AIRPORTS_SCHEMA)):
        small[name], damaged = scan_csv_quoted(spark, path, schema, nulls)
        if damaged:
            raise ValueError(f"{path}: {damaged} malformed lines")
    tables = {name: spark.table(replace_table(df, f"{database}.{name}_from_files")) for name, df in small.items()}
    return {"flights": load_flight_lines(lines, f"{database}.flights_from_files", rejects_path)[0], **tables}


def unknown_codes(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes that flights use and the other two tables lack, with their flights.

    Flights are counted per route and carrier first. A flight counts once for an airport at both of its ends.
    """
    routes = flights.groupBy("carrier", "origin", "dest").agg(F.count(F.lit(1)).alias("n"))

    def code(kind: str, column: str):
        return F.struct(F.lit(kind).alias("code_type"), F.col(column).alias("code"))

    used = routes.select("n", F.explode(F.array_distinct(F.array(
        code("carrier", "carrier"), code("airport", "origin"), code("airport", "dest")))).alias("c"))
    counts = used.where("c.code is not null").groupBy("c.code_type", "c.code").agg(F.sum("n").alias("flights"))
    known = (carriers.select(F.lit("carrier").alias("code_type"), "code")
             .union(airports.select(F.lit("airport"), "iata")))
    return counts.join(known, ["code_type", "code"], "left_anti")


def flights_format_copies(flights: DataFrame, formats: Sequence[str] = FORMATS,
                          database: str = DATABASE) -> DataFrame:
    """One table per storage format; rows read back and whether they equal the input."""
    spark = flights.sparkSession
    ensure_database(spark, database)
    parts = []
    for fmt in formats:
        name = f"{database}.flights_{fmt}"
        try:
            write_layout(flights, name, "plain", fmt)
            back = spark.table(name).select(*flights.columns)
            parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(fmt).alias("file_format"), "rows", same_multiset(back, flights).alias("same_rows")))
        except Exception:
            log.exception("no %s copy", fmt)
            parts.append(spark.createDataFrame([(fmt, 0, False)], "file_format string, rows bigint, same_rows boolean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flights_partitioned_by_month(flights: DataFrame, database: str = DATABASE) -> DataFrame:
    spark = flights.sparkSession
    ensure_database(spark, database)
    name = replace_table(flights, f"{database}.flights_by_month", partition_by=("month",))
    return spark.table(name).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def declared_buckets(spark: SparkSession, name: str) -> int:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Num Buckets").collect()
    return int(rows[0].data_type) if rows else 0


def flights_bucketed(flights: DataFrame, database: str = DATABASE) -> DataFrame:
    spark = flights.sparkSession
    ensure_database(spark, database)
    by_origin = replace_table(flights, f"{database}.flights_origin_buckets", bucket_by="origin")
    by_carrier = replace_table(flights, f"{database}.flights_month_carrier_buckets",
                               partition_by=("month",), bucket_by="carrier")
    parts = []
    for layout, name in (("origin_buckets", by_origin), ("month_carrier_buckets", by_carrier)):
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layout).alias("layout"), "rows", F.lit(declared_buckets(spark, name)).alias("buckets")))
    return parts[0].unionByName(parts[1])


CLUSTERED_COLUMNS = ("dest", "origin", "carrier", "month", "day_of_month", "flight_num")


def write_clustered_by(df: DataFrame, path: str, column: str, rows_in_file: int = 2_000_000,
                       tie_breakers: Sequence[str] = ("origin",)) -> None:
    """Range-partition and sort on ``column`` so each file covers a narrow value range.

    The range key continues with ``tie_breakers``, so one very frequent value
    is cut across several files instead of landing in one task. Spark sizes the
    ranges by bytes, and no file has more than ``rows_in_file`` rows. Parquet keeps
    per-row-group min/max statistics and a bloom filter on the column, so an
    equality lookup skips files and row groups.
    """
    keys = [column, *[c for c in tie_breakers if c in df.columns and c != column]]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("maxRecordsPerFile", rows_in_file).option(f"parquet.bloom.filter.enabled#{column}", "true")
     .parquet(path))


def flights_clustered_by_dest(flights: DataFrame, path: str, rows_in_file: int = 2_000_000) -> DataFrame:
    spark = flights.sparkSession
    write_clustered_by(flights, path, "dest", rows_in_file)
    per_dest = flights.groupBy("dest").agg(F.count(F.lit(1)).alias("n"))
    best = per_dest.select(F.min(F.struct(-F.col("n"), F.col("dest"))).alias("b")).first().b
    table = spark.read.parquet(path)
    if best is None:
        return table.where(F.lit(False)).select(*CLUSTERED_COLUMNS)
    return table.where(F.col("dest") == best.dest).select(*CLUSTERED_COLUMNS)


def flights_append_by_name(flights: DataFrame, database: str = DATABASE) -> DataFrame:
    """Start from months 1-6, append months 7-12 given in another column order."""
    spark = flights.sparkSession
    ensure_database(spark, database)
    name = replace_table(flights.where(F.col("month") <= 6), f"{database}.flights_appended",
                         partition_by=("month",))
    later = flights.where(F.col("month") > 6)
    reordered = later.select(*[c for c in later.columns if c != "month"], "month")
    view = "_flights_append_batch"
    reordered.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {view}")
    spark.catalog.refreshTable(name)
    return spark.table(name).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def storage_profile(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Files and bytes under each table's folder, from the file listing alone.

    The binary-file reader lists recursively and skips hidden and marker
    files; only ``path`` and ``length`` are selected, so no content is read.
    """
    parts = []
    for name in tables:
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").first().data_type
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
                   .select("path", "length"))
        parts.append(listing.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
                     .select(F.lit(name.split(".")[-1]).alias("table_name"), "files", "bytes",
                             F.floor(F.col("bytes") / 1048576).cast("bigint").alias("mib")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flight_table_storage_profile(flights: DataFrame, database: str = DATABASE) -> DataFrame:
    spark = flights.sparkSession
    copies = flights_format_copies(flights, database=database).collect()
    flights_partitioned_by_month(flights, database).collect()
    flights_bucketed(flights, database).collect()
    names = [f"{database}.flights_{r.file_format}" for r in copies if r.same_rows]
    names += [f"{database}.flights_by_month", f"{database}.flights_origin_buckets",
              f"{database}.flights_month_carrier_buckets"]
    return storage_profile(spark, names)


LAYOUT_QUERIES: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "flights_per_carrier": lambda f, c, a: fq.flights_per_carrier(f, c),
    "city_flight_total": lambda f, c, a: fq.city_flight_total(f, a),
    "busiest_airports": lambda f, c, a: fq.busiest_airports(f, a),
    "top_carrier": lambda f, c, a: fq.top_carrier(f, c),
}


def flight_layout_answers(flights: DataFrame, carriers: DataFrame, airports: DataFrame,
                          layouts: Sequence[str] = LAYOUTS, formats: Sequence[str] = FORMATS,
                          database: str = DATABASE) -> DataFrame:
    """The four flight questions on all 25 tables, checked against the source answers and timed.

    Flights are shuffled once for each layout, into its Parquet table; the other formats copy that table.
    """
    spark = flights.sparkSession
    ensure_database(spark, database)
    expected = {q: [tuple(r) for r in fn(flights, carriers, airports).collect()] for q, fn in LAYOUT_QUERIES.items()}
    rows = []
    for layout in layouts:
        source, gathered = flights, False
        for fmt in sorted(formats, key=lambda f: f != "parquet"):
            name = f"{database}.layout_{layout}_{fmt}"
            try:
                write_layout(source, name, layout, fmt, gathered)
                table = spark.table(name)
                if fmt == "parquet":
                    source, gathered = table.select(*flights.columns), True
            except Exception:
                log.exception("no table %s", name)
                rows += [(layout, fmt, q, False, 0.0) for q in LAYOUT_QUERIES]
                continue
            for q, fn in LAYOUT_QUERIES.items():
                start = time.perf_counter()
                try:
                    got = [tuple(r) for r in fn(table, carriers, airports).collect()]
                    ok = got == expected[q]
                except Exception:
                    log.exception("%s failed on %s", q, name)
                    ok = False
                rows.append((layout, fmt, q, ok, time.perf_counter() - start))
    return spark.createDataFrame(rows, "layout string, file_format string, query string, same_answer boolean, "
                                       "seconds double")


# ---------------------------------------------------------------- folder jobs

def flight_tables_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return flight_tables_load(t.flights, t.carriers, t.airports)


def flight_file_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw flight files into a table of their own; malformed lines go to a new folder."""
    database = ensure_database(spark)
    return load_flight_lines(Tables(spark, folder).flight_lines, f"{database}.flight_files",
                             fresh_path(spark, "rejects", "flight_files"))[0]


def flights_format_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_format_copies(Tables(spark, folder).flights)


def flights_partitioned_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_partitioned_by_month(Tables(spark, folder).flights)


def flights_bucketed_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_bucketed(Tables(spark, folder).flights)


def flights_clustered_by_dest_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_clustered_by_dest(Tables(spark, folder).flights, fresh_path(spark, "clustered", "flights_by_dest"))


def flights_append_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_append_by_name(Tables(spark, folder).flights)


def flight_table_storage_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_table_storage_profile(Tables(spark, folder).flights)


def flight_layout_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return flight_layout_answers(t.flights, t.carriers, t.airports)


# ------------------------------------------- reference SQL (DuckDB dialect)

FLIGHT_TABLES_LOAD_SQL = """
SELECT 'flights' AS table_name, count(*)::BIGINT AS rows FROM flights
UNION ALL SELECT 'carriers', count(*)::BIGINT FROM carriers
UNION ALL SELECT 'airports', count(*)::BIGINT FROM airports
"""

FLIGHTS_PARTITIONED_BY_MONTH_SQL = "SELECT month, count(*)::BIGINT AS rows FROM flights GROUP BY month"

FLIGHTS_APPEND_BY_NAME_SQL = FLIGHTS_PARTITIONED_BY_MONTH_SQL

FLIGHTS_BUCKETED_SQL = """
SELECT 'origin_buckets' AS layout, count(*)::BIGINT AS rows, 32 AS buckets FROM flights
UNION ALL SELECT 'month_carrier_buckets', count(*)::BIGINT, 32 FROM flights
"""

FLIGHTS_CLUSTERED_BY_DEST_SQL = """
SELECT dest, origin, carrier, month, day_of_month, flight_num FROM flights
WHERE dest = (SELECT dest FROM flights GROUP BY dest ORDER BY count(*) DESC, dest LIMIT 1)
"""


def _file_column(place: int, name: str, kind: str) -> str:
    text = f"nullif(nullif(p[{place}], 'NA'), '')"
    number = f"CASE WHEN regexp_full_match(p[{place}], '[+-]?[0-9]+') THEN TRY_CAST(p[{place}] AS INTEGER) END"
    return f"{text if kind == 'string' else number} AS {name}"


UNKNOWN_CODES_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS id, [replace(f, '"', '') FOR f IN regexp_extract_all(line, '({FILE_FIELD})(?:,|$)', 1)] AS p
           FROM flight_lines WHERE regexp_matches(line, '{FILE_LINE}') AND NOT starts_with(line, 'year,')),
u AS (SELECT id, 'carrier' AS code_type, p[9] AS code FROM s UNION SELECT id, 'airport', p[17] FROM s UNION SELECT id, 'airport', p[18] FROM s)
SELECT code_type, code, count(*)::BIGINT AS flights FROM u
WHERE code NOT IN ('', 'NA') AND NOT EXISTS (SELECT 1 FROM carriers c WHERE code_type = 'carrier' AND c.code = u.code)
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE code_type = 'airport' AND a.iata = u.code)
GROUP BY 1, 2
"""

FLIGHT_FILE_LOAD_SQL = f"""
WITH s AS (SELECT source_file, [replace(f, '"', '') FOR f IN regexp_extract_all(line, '({FILE_FIELD})(?:,|$)', 1)] AS p
           FROM flight_lines WHERE regexp_matches(line, '{FILE_LINE}') AND NOT starts_with(line, 'year,'))
SELECT source_file, {", ".join(_file_column(i + 1, f.name, f.dataType.typeName()) for i, f in enumerate(FLIGHTS_SCHEMA))} FROM s
"""

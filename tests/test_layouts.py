"""Table layout jobs: round trips, pruning, bucketing, clustering and appends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import layouts as lay
from quarry.sources.tables import Tables
from tests.conftest import assert_same


@pytest.fixture(scope="module")
def flights(spark, folder):
    return Tables(spark, folder).flights


def test_tables_load_replaces_contents(spark, duck, folder):
    assert_same(lay.flight_tables_load_job(spark, folder), duck, lay.FLIGHT_TABLES_LOAD_SQL)
    assert_same(lay.flight_tables_load_job(spark, folder), duck, lay.FLIGHT_TABLES_LOAD_SQL)
    cols = spark.table("flights_db.flights").schema
    assert cols == Tables(spark, folder).flights.schema


def test_flight_lines_load_with_rejects(spark, duck, folder, tmp_path):
    assert_same(lay.flight_file_load_job(spark, folder), duck, lay.FLIGHT_FILE_LOAD_SQL)
    lines = Tables(spark, folder).flight_lines
    table, counts = lay.load_flight_lines(lines, "flights_db.flight_files_again", str(tmp_path / "rejects"))
    headers = lines.where("line like 'year,%'").count()
    assert counts["loaded"] + counts["malformed"] + headers == lines.count() and counts["malformed"] > 0
    assert table.where("cancelled = 1 and dep_time is null").count() > 0


def test_format_copies_round_trip(spark, flights):
    got = {r.file_format: (r.rows, r.same_rows) for r in lay.flights_format_copies(flights).collect()}
    n = flights.count()
    for fmt in ("text", "avro", "orc", "parquet"):
        assert got[fmt] == (n, True), fmt
    if lay.hive_enabled(spark):
        assert got["rcfile"] == (n, True)
    else:
        assert got["rcfile"] == (0, False)


def test_text_copy_keeps_empty_strings_apart_from_missing_ones(spark):
    odd = spark.createDataFrame([(1, ""), (2, None), (3, 'a "quoted", value'), (None, " ")], "n int, s string")
    lay.ensure_database(spark)
    lay.write_layout(odd, "flights_db.odd_text", "plain", "text")
    assert sorted(map(str, spark.table("flights_db.odd_text").collect())) == sorted(map(str, odd.collect()))


def test_a_frequent_bucket_value_is_split_over_files(spark):
    """Three quarters of the rows share one key; small partitions stand in for a large table."""
    rows = spark.range(0, 400_000, 1, 8).select(F.when(F.col("id") % 4 > 0, "HUB").otherwise(F.col("id").cast("string")).alias("k"),
                                                F.sha2(F.col("id").cast("string"), 256).alias("v"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    lay.ensure_database(spark)
    for key, value in sizes.items():
        spark.conf.set(key, value)
    lay.replace_table(rows, "flights_db.hot_buckets", bucket_by="k")
    for key in sizes:
        spark.conf.unset(key)
    table = spark.table("flights_db.hot_buckets")
    assert table.where("k = 'HUB'").select(F.input_file_name()).distinct().count() > 3
    counts = table.groupBy("k").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.where("k = 'HUB'").first()[1] == 300_000


def test_month_partitions_prune(spark, duck, flights):
    assert_same(lay.flights_partitioned_by_month(flights), duck, lay.FLIGHTS_PARTITIONED_BY_MONTH_SQL)
    plan = spark.table("flights_db.flights_by_month").where(F.col("month") == 6)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan


def test_bucketed_tables_need_no_exchange(spark, duck, flights):
    assert_same(lay.flights_bucketed(flights), duck, lay.FLIGHTS_BUCKETED_SQL)
    q = (spark.table("flights_db.flights_origin_buckets").where(F.col("origin") == "AAA")
         .groupBy("origin").count())
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "SelectedBucketsCount: 1 out of 32" in plan


def test_clustered_lookup(spark, duck, flights, tmp_path):
    got = lay.flights_clustered_by_dest(flights, str(tmp_path / "by_dest"), rows_in_file=500)
    assert_same(got, duck, lay.FLIGHTS_CLUSTERED_BY_DEST_SQL)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dest), EqualTo(dest," in plan
    files = spark.read.parquet(str(tmp_path / "by_dest")).select(F.input_file_name().alias("f"), "dest") \
        .groupBy("f").agg(F.countDistinct("dest").alias("d")).collect()
    total = flights.select("dest").distinct().count()
    assert max(r.d for r in files) < total
    assert len(files) >= flights.count() / 500


def test_append_by_name(spark, duck, flights):
    assert_same(lay.flights_append_by_name(flights), duck, lay.FLIGHTS_APPEND_BY_NAME_SQL)


def test_storage_profile_counts_files(spark, flights):
    prof = {r.table_name: r for r in lay.flight_table_storage_profile(flights).collect()}
    assert prof["flights_origin_buckets"].files >= 1
    assert all(r.bytes > 0 and r.mib == r.bytes // 1048576 for r in prof.values())


def test_layout_answers_small(spark, folder):
    t = Tables(spark, folder)
    out = lay.flight_layout_answers(t.flights, t.carriers, t.airports, layouts=("plain", "origin_buckets"),
                                    formats=("parquet", "orc"))
    rows = out.collect()
    assert len(rows) == 2 * 2 * 4 and all(r.same_answer for r in rows)


def test_formats_of_a_layout_share_one_shuffle(spark, folder, monkeypatch):
    t, write, gathered = Tables(spark, folder), lay.write_layout, []
    monkeypatch.setattr(lay, "write_layout", lambda *args: gathered.append(args[4]) or write(*args))
    out = lay.flight_layout_answers(t.flights, t.carriers, t.airports, layouts=("month_carrier_buckets",), formats=("text", "orc", "parquet"))
    assert gathered == [False, True, True] and all(r.same_answer for r in out.collect())
    for fmt in ("text", "orc"):
        table = spark.table(f"flights_db.layout_month_carrier_buckets_{fmt}").select(*t.flights.columns)
        assert spark.range(1).select(lay.same_multiset(table, t.flights)).first()[0] is True


def test_same_multiset_counts_duplicates_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, s string")
    b = spark.createDataFrame([(1, None), (2, "x"), (1, None)], "n int, s string")
    c = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "n int, s string")
    assert spark.range(1).select(lay.same_multiset(a, b)).first()[0] is True
    assert spark.range(1).select(lay.same_multiset(a, c)).first()[0] is False

"""Raw files into tables, and settings kept in a table. All rows are made up for the tests."""

import pytest
from quarry.plans import ads, applicants, flights, layouts
from quarry.session import fresh_path
from quarry.sources.tables import APPLICANT_COLUMNS, FLIGHTS_SCHEMA
from tests.conftest import assert_same


def write(folder, name, lines):
    (folder / name).write_text("".join(line + "\n" for line in lines))
    return str(folder / name)


def flight(carrier, origin, dest):
    values = {"carrier": carrier, "origin": origin, "dest": dest}
    return ",".join(f'"{values[f.name]}"' if f.name in values else "1" for f in FLIGHTS_SCHEMA)


def test_flight_files_give_tables_and_unknown_codes(spark, tmp_path):
    lines = [flight("AA", "JFK", "QQQ"), flight("AA", "QQQ", "QQQ"), flight("aa", "JFK", "JFK"), flight("NA", "JFK", "JFK"), "damaged", "year,month"]
    carriers = write(tmp_path, "carriers", ["Code,Description", 'AA,"Made-up, ""Air"""'])
    airports = write(tmp_path, "airports", ["iata,airport,city,state,country,lat,long", '"JFK","Field","Town",NA,"USA",1.5,-2.25'])
    rejects = fresh_path(spark, "rejects")
    loaded = layouts.load_flight_files(spark.createDataFrame([("f", line) for line in lines], "source_file string, line string"),
                                       carriers, airports, rejects, database="file_load_test")
    assert loaded["carriers"].collect() == [("AA", 'Made-up, "Air"')]
    assert loaded["airports"].collect() == [("JFK", "Field", "Town", None, "USA", 1.5, -2.25)]
    assert spark.read.parquet(rejects).collect() == [("f", "damaged")]
    assert sorted(layouts.unknown_codes(**loaded).collect()) == [("airport", "QQQ", 2), ("carrier", "aa", 1)]
    damaged = write(tmp_path, "damaged", ["Code,Description", "AA"])
    with pytest.raises(ValueError, match="1 malformed"):
        layouts.load_flight_files(spark.createDataFrame([], "source_file string, line string"), damaged, airports, rejects)


def test_applicant_files_are_paired_by_line(spark, tmp_path):
    lines = [";".join([str(age)] + ["NaN"] * (len(APPLICANT_COLUMNS) - 1)) for age in (30, 30, 50)]
    database = layouts.ensure_database(spark, "applicant_load_test")
    rows = applicants.load_applicant_files(spark, write(tmp_path, "a", lines), write(tmp_path, "t", ["1", "NaN"]), f"{database}.pairs").collect()
    assert sorted((r.line_no, r.age, r.personal_income, r.target) for r in rows) == [(1, 30, None, 1), (2, 30, None, None)]


def test_contact_frequency(spark, duck, folder):
    assert_same(ads.contact_frequency_job(spark, folder), duck, ads.CONTACT_FREQUENCY_SQL)

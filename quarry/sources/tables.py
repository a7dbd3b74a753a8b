"""Named Parquet tables of one data folder, and the declared schemas of the inputs.

``read_table(spark, folder, 'flights')`` reads ``<folder>/flights.parquet``.
Reads are lazy: Catalyst pushes filters and the projected columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = (
    "packets", "impression_lines", "bid_lines", "access_lines", "book_lines", "flights",
    "applicants", "targets", "airports", "carriers", "ad_cities", "monitor_settings", "flight_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, f).flights``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def _fields(spec: str) -> T.StructType:
    types = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
             "double": T.DoubleType(), "float": T.FloatType(), "timestamp": T.TimestampType()}
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(T.StructField(name, types[typ], True))
    return T.StructType(fields)


# Flight records as declared for the raw flight files, in file column order.
FLIGHTS_SCHEMA = _fields(
    "year int, month int, day_of_month int, day_of_week int, dep_time int, crs_dep_time int, "
    "arr_time int, crs_arr_time int, carrier string, flight_num int, tail_num string, "
    "act_el_time int, crs_el_time int, air_time int, arr_delay int, dep_delay int, origin string, "
    "dest string, dist int, taxi_in int, taxi_out int, cancelled int, cancellation_code string, "
    "diverted int, carrier_delay int, weather_delay int, nas_delay int, sec_delay int, "
    "late_aircraft_delay int")

CARRIERS_SCHEMA = _fields("code string, description string")

AIRPORTS_SCHEMA = _fields(
    "iata string, airport string, city string, state string, country string, lat double, lng double")

AD_CITIES_SCHEMA = _fields("city_id bigint, city_name string")

MONITOR_SETTINGS_SCHEMA = _fields("host_ip string, rule_type int, limit_value double, period bigint")

PACKETS_SCHEMA = _fields("seq bigint, ts timestamp, ip_version int, ip string, bytes bigint")

# Applicant questionnaire columns in file order, with their declared types.
APPLICANT_COLUMNS = (
    ("age", "int"), ("is_employed", "int"), ("is_retired", "int"), ("sex", "int"),
    ("num_children", "int"), ("num_dependents", "int"), ("education", "int"),
    ("marital_status", "int"), ("employment_branch", "int"), ("job_position", "int"),
    ("company_ownership", "int"), ("foreign_capital_relation", "int"),
    ("activity_direction", "int"), ("family_income", "int"), ("personal_income", "float"),
    ("registration_city", "int"), ("living_city", "int"), ("postal_city", "int"),
    ("loan_branch_city", "int"), ("state", "int"), ("reg_actual_addr_match", "int"),
    ("actual_postal_addr_match", "int"), ("reg_postal_addr_match", "int"),
    ("postal_actual_reg_addr_match", "int"), ("all_areas_match_outlet", "int"),
    ("apartment_owner", "int"), ("num_cars", "int"), ("owns_domestic_car", "int"),
    ("owns_house_outside_city", "int"), ("owns_cottage", "int"), ("owns_garage", "int"),
    ("owns_land", "int"), ("last_loan_amount", "float"), ("loan_term", "int"),
    ("down_payment", "float"), ("has_drivers_license", "int"), ("has_state_pension_fund", "int"),
    ("months_at_residence", "int"), ("months_at_job", "int"), ("has_residence_phone", "int"),
    ("has_registration_phone", "int"), ("has_work_phone", "int"), ("num_loans", "int"),
    ("num_closed_loans", "int"), ("num_payments", "int"), ("num_payment_delays", "int"),
    ("max_delay_order", "int"), ("avg_delayed_payment_usd", "float"),
    ("max_delayed_payment_usd", "float"), ("num_utilized_cards", "int"),
)

APPLICANTS_SCHEMA = _fields(
    "row_no bigint, " + ", ".join(f"{n} {t}" for n, t in APPLICANT_COLUMNS))

# The raw applicant file has no line-number column: the same 50 columns only.
APPLICANT_FILE_SCHEMA = _fields(", ".join(f"{n} {t}" for n, t in APPLICANT_COLUMNS))

TARGETS_SCHEMA = _fields("row_no bigint, target int")
TARGET_FILE_SCHEMA = _fields("target int")


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail fast when a table's columns or types differ from its declaration."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise ValueError(f"{what}: schema mismatch; missing {missing}, unexpected {extra}")
    return df

"""Declared schemas of the staging extract and the warehouse tables.

Tables are always read with these schemas; nothing is inferred, so a file that
lacks a declared column or carries it with another type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAGING_RAW_COLUMNS = [
    "source_row_id",
    "facility_name_raw",
    "county_code_raw",
    "county_name_raw",
    "admission_date_raw",
    "discharge_date_raw",
    "length_of_stay_raw",
    "age_raw",
    "gender_raw",
    "race_ethnicity_raw",
    "primary_diagnosis_raw",
    "payer_raw",
    "total_charges_raw",
]

STAGING = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STAGING_RAW_COLUMNS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

COUNTIES = T.StructType([
    T.StructField("county_code", T.StringType(), True),
    T.StructField("county_name", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])

FACILITIES = T.StructType([
    T.StructField("facility_id", T.LongType(), True),
    T.StructField("facility_code", T.StringType(), True),
    T.StructField("facility_name", T.StringType(), True),
    T.StructField("county_code", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])

PAYERS = T.StructType([
    T.StructField("payer_code", T.StringType(), True),
    T.StructField("display_name", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])

MONEY = T.DecimalType(12, 2)

DISCHARGES = T.StructType([
    T.StructField("discharge_id", T.LongType(), True),
    T.StructField("facility_id", T.LongType(), True),
    T.StructField("admission_date", T.DateType(), True),
    T.StructField("discharge_date", T.DateType(), True),
    T.StructField("length_of_stay", T.IntegerType(), True),
    T.StructField("age", T.ShortType(), True),
    T.StructField("age_group", T.StringType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("race_ethnicity", T.StringType(), True),
    T.StructField("primary_diagnosis", T.StringType(), True),
    T.StructField("payer", T.StringType(), True),
    T.StructField("total_charges", MONEY, True),
    T.StructField("source_row_id", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

FACT_COLUMNS = [f.name for f in DISCHARGES.fields]

COUNTY_POPULATION = T.StructType([
    T.StructField("county_name", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("population", T.LongType(), True),
])

PATIENT_LINKS = T.StructType([
    T.StructField("discharge_id", T.LongType(), True),
    T.StructField("patient_id", T.LongType(), True),
])

PAYER_MAP = T.StructType([
    T.StructField("raw_label", T.StringType(), False),
    T.StructField("payer_code", T.StringType(), False),
])

TABLES = {
    "stg_discharges": STAGING,
    "discharges": DISCHARGES,
    "facilities": FACILITIES,
    "counties": COUNTIES,
    "payers": PAYERS,
    "county_population": COUNTY_POPULATION,
    "patient_links": PATIENT_LINKS,
}

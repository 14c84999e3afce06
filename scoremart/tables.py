"""Readers for the source tables.

Each source table is a Parquet dataset named ``<name>.parquet`` inside a
folder given by the caller. Readers select the documented columns only, so
the scan reads no other column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "course_info": ["code_module", "code_presentation", "title", "starts_on", "length_days"],
    "assessment_info": ["id_assessment", "code_module", "code_presentation",
                        "assessment_type", "due_day", "weight"],
    "student_info": ["id_student", "code_module", "code_presentation", "region_name",
                     "age_band", "prior_attempts", "studied_credits", "registered_at",
                     "unregistered_at", "final_result"],
    "student_assessment": ["id_assessment", "id_student", "submitted_at", "carried_over",
                           "score", "loaded_at"],
    "bundles": ["bundle_id", "archive_path", "received_at", "payload"],
}

# The tables of the nightly export; earlier years' results come on their own.
SOURCE_TABLES = tuple(COLUMNS)
COLUMNS["past_enrolments"] = ["id_student", "code_module", "code_presentation", "final_result", "recorded_on"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table with its documented columns, in table order."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*COLUMNS[name])


def courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_info")


def assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "assessment_info")


def enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_info")


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_assessment")


def bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bundles")


def past_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "past_enrolments")

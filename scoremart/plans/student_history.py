"""The student dimension with history, and submissions tied to the period they were made in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.tables import COLUMNS

TRACKED = ("region_name", "age_band")


def student_periods(enrolments: DataFrame) -> DataFrame:
    """Periods in which a student's region and age band stayed the same, without gaps or overlaps.

    They follow the student's enrolments in order of registration; of several at one time the
    greatest counts, compared column by column. ``valid_to`` is null in the latest period.
    """
    row = F.struct(*(c for c in COLUMNS["student_info"] if c not in ("id_student", "registered_at")))
    known = (enrolments.where("id_student IS NOT NULL").groupBy("id_student", "registered_at")
             .agg(F.max(row).alias("row")).select("id_student", "registered_at", *(f"row.{c}" for c in TRACKED)))
    by_time = Window.partitionBy("id_student").orderBy("registered_at")
    before = F.lag(F.struct(*TRACKED)).over(by_time)
    starts = known.withColumn("starts", ~before.eqNullSafe(F.struct(*TRACKED))).where("starts")
    return starts.select("id_student", F.col("registered_at").alias("valid_from"),
                         F.lead("registered_at").over(by_time).alias("valid_to"), *TRACKED)


def submissions_in_periods(submissions: DataFrame, periods: DataFrame) -> DataFrame:
    """Each distinct submission with the ``valid_from`` of its period, null if it lies in none.

    At most one period matches, so the join adds no rows, and a student with very many
    submissions can be split over several tasks.
    """
    made, of = submissions.distinct().alias("made"), periods.alias("of")
    inside = ((F.col("made.id_student") == F.col("of.id_student")) & (F.col("submitted_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("submitted_at") < F.col("valid_to"))))
    return made.join(of, inside, "left").select("made.*", "valid_from")


def build_student_history(enrolments: DataFrame, submissions: DataFrame, warehouse) -> DataFrame:
    """Write the tables ``student_periods`` and ``period_submissions``; return the periods with their submissions."""
    warehouse.replace("student_periods", student_periods(enrolments))
    periods = warehouse.read("student_periods")
    warehouse.replace("period_submissions", submissions_in_periods(submissions, periods))
    counts = (warehouse.read("period_submissions").where("valid_from IS NOT NULL")
              .groupBy("id_student", "valid_from").agg(F.count("*").alias("submissions")))
    return (periods.join(counts, ["id_student", "valid_from"], "left").fillna(0, ["submissions"])
            .select("id_student", "valid_from", "valid_to", *TRACKED, "submissions"))


STUDENT_HISTORY_SQL = """
    WITH known AS (
        SELECT * FROM student_info WHERE id_student IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (
            PARTITION BY id_student, registered_at
            ORDER BY code_module DESC NULLS LAST, code_presentation DESC NULLS LAST, region_name DESC NULLS LAST,
                     age_band DESC NULLS LAST, prior_attempts DESC NULLS LAST, studied_credits DESC NULLS LAST,
                     unregistered_at DESC NULLS LAST, final_result DESC NULLS LAST) = 1),
    starts AS (
        SELECT * FROM known
        WINDOW past AS (PARTITION BY id_student ORDER BY registered_at)
        QUALIFY LAG(registered_at) OVER past IS NULL OR region_name IS DISTINCT FROM LAG(region_name) OVER past
             OR age_band IS DISTINCT FROM LAG(age_band) OVER past),
    periods AS (
        SELECT id_student, registered_at AS valid_from,
               LEAD(registered_at) OVER (PARTITION BY id_student ORDER BY registered_at) AS valid_to,
               region_name, age_band
        FROM starts)
    SELECT p.*, COUNT(s.id_student) AS submissions
    FROM periods p LEFT JOIN (SELECT DISTINCT * FROM student_assessment) s
      ON s.id_student = p.id_student AND s.submitted_at >= p.valid_from
     AND s.submitted_at < COALESCE(p.valid_to, TIMESTAMP '9999-01-01')
    GROUP BY ALL
"""

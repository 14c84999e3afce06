"""How students who did not succeed in one run of a module fare in later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.functions.text import canonical_code
from scoremart.operators.marts import ENROLMENT_KEY


def cohort_progression(enrolments: DataFrame, past_enrolments: DataFrame) -> DataFrame:
    """Per module: students unsuccessful before its latest run, those who came back, and those who then passed.

    Runs are in the order of their codes. A pass in any row of a run outweighs a failure or
    withdrawal in the same run. A student's earliest unsuccessful run decides everything,
    so each student becomes one row per module before anything is counted.
    """
    columns = ["id_student", canonical_code("code_module").alias("code_module"), "code_presentation", "final_result"]
    rows = (enrolments.select(*columns, F.col("unregistered_at").isNotNull().alias("left"))
            .union(past_enrolments.select(*columns, F.lit(False))).dropna(subset=ENROLMENT_KEY))
    is_any = lambda *results: F.coalesce(F.col("final_result").isin(*results), F.lit(False))
    runs = rows.groupBy(*ENROLMENT_KEY).agg(
        F.max(is_any("Pass", "Distinction")).alias("passed"),
        F.max(is_any("Fail", "Withdrawn") | F.col("left")).alias("stopped"))
    run = F.col("code_presentation")
    students = runs.groupBy("id_student", "code_module").agg(
        F.min(F.when(F.col("stopped") & ~F.col("passed"), run)).alias("first_stop"),
        F.max(run).alias("last_run"), F.max(F.when(F.col("passed"), run)).alias("last_pass"))
    by_stop = students.groupBy("code_module", "first_stop").agg(
        F.count(F.lit(1)).alias("unsuccessful"), F.max("last_run").alias("last_run"),
        F.count_if(F.col("last_run") > F.col("first_stop")).alias("reenrolled"),
        F.count_if(F.col("last_pass") > F.col("first_stop")).alias("passed_later"))
    # One row for each module and run is left here.
    latest = F.max("last_run").over(Window.partitionBy("code_module"))
    return (by_stop.withColumn("latest", latest).where("first_stop < latest").groupBy("code_module")
            .agg(*(F.sum(c).alias(c) for c in ("unsuccessful", "reenrolled", "passed_later"))))


COHORT_PROGRESSION_SQL = """
    WITH every AS (
        SELECT id_student, code_module, code_presentation, final_result, unregistered_at IS NOT NULL AS gone
        FROM student_info
        UNION ALL
        SELECT id_student, code_module, code_presentation, final_result, FALSE FROM past_enrolments),
    runs AS (
        SELECT id_student AS student, UPPER(TRIM(code_module)) AS module, code_presentation AS run,
               COALESCE(BOOL_OR(final_result IN ('Pass', 'Distinction')), FALSE) AS ok,
               COALESCE(BOOL_OR(gone OR final_result IN ('Fail', 'Withdrawn')), FALSE) AS bad
        FROM every
        WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
        GROUP BY ALL),
    stops AS (
        SELECT * FROM runs r
        WHERE bad AND NOT ok AND run <> (SELECT MAX(run) FROM runs l WHERE l.module = r.module))
    SELECT s.module AS code_module, COUNT(DISTINCT s.student) AS unsuccessful,
           COUNT(DISTINCT l.student) AS reenrolled, COUNT(DISTINCT l.student) FILTER (l.ok) AS passed_later
    FROM stops s LEFT JOIN runs l ON l.module = s.module AND l.student = s.student AND l.run > s.run
    GROUP BY s.module
"""

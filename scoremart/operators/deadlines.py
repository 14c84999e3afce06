"""Deadlines that students face: work they missed, and due dates that fall close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.functions.time import utc_date
from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import PRESENTATION


def due_dates(assessments: DataFrame, courses: DataFrame) -> DataFrame:
    """The calendar date on which each assessment with a due day falls due."""
    starts = courses.select(*PRESENTATION, "starts_on").dropDuplicates(PRESENTATION)
    return (assessments.where("due_day is not null").join(F.broadcast(starts), PRESENTATION)
            .select("id_assessment", *PRESENTATION, F.date_add("starts_on", F.col("due_day")).alias("due_date")))


def deadlines_faced(enrolments: DataFrame, assessments: DataFrame, courses: DataFrame) -> DataFrame:
    """A row for each enrolment row and assessment that fell due while it was in force.

    Someone who registers on the due date still faces it; someone who leaves on it does not.
    """
    spells = enrolments.where("id_student is not null").select(
        "id_student", *PRESENTATION, utc_date("registered_at").alias("joined"),
        utc_date("unregistered_at").alias("left"))
    due = F.col("due_date")
    return (spells.join(broadcast_if_small(due_dates(assessments, courses)), PRESENTATION)
            .where((F.col("joined") <= due) & (F.col("left").isNull() | (F.col("left") > due)))
            .select("id_student", "id_assessment", *PRESENTATION, "due_date"))


def missed_assessments(enrolments: DataFrame, assessments: DataFrame, courses: DataFrame,
                       submissions: DataFrame) -> DataFrame:
    """Each student's assessments that fell due while they were enrolled and that they never submitted."""
    key = ["id_student", "id_assessment"]
    submitted = submissions.select(*key).distinct()
    return (deadlines_faced(enrolments, assessments, courses).dropDuplicates(key)
            .join(submitted, key, "left_anti"))


def deadline_clashes(enrolments: DataFrame, assessments: DataFrame, courses: DataFrame,
                     max_days: int = 2) -> DataFrame:
    """Pairs of assessments of different presentations due within ``max_days``, with the students facing both.

    A student's deadlines are gathered in one array, which the catalog bounds, and only
    clashing pairs leave it; so one shuffle by student is enough.
    """
    item = F.struct("id_assessment", "due_date", *PRESENTATION)
    faced = (deadlines_faced(enrolments, assessments, courses)
             .groupBy("id_student").agg(F.collect_set(item).alias("faced")))

    def clash(a, b):
        elsewhere = (a["code_module"] != b["code_module"]) | (a["code_presentation"] != b["code_presentation"])
        return ((a["id_assessment"] < b["id_assessment"]) & elsewhere
                & (F.abs(F.date_diff(a["due_date"], b["due_date"])) <= max_days))

    pairs = F.flatten(F.transform("faced", lambda a: F.transform(
        F.filter("faced", lambda b: clash(a, b)),
        lambda b: F.struct(a["id_assessment"].alias("first_assessment"), b["id_assessment"].alias("second_assessment"),
                           a["due_date"].alias("first_due"), b["due_date"].alias("second_due")))))
    return (faced.select(F.explode(pairs).alias("pair")).select("pair.*")
            .groupBy("first_assessment", "second_assessment", "first_due", "second_due")
            .agg(F.count(F.lit(1)).alias("students")))


_FACED_SQL = """
    faced AS (
        SELECT DISTINCT e.id_student, a.id_assessment, a.code_module, a.code_presentation,
               CAST(c.starts_on + a.due_day AS DATE) AS due_date
        FROM student_info e
        JOIN assessment_info a USING (code_module, code_presentation)
        JOIN course_info c USING (code_module, code_presentation)
        WHERE e.id_student IS NOT NULL
          AND CAST(e.registered_at AS DATE) <= c.starts_on + a.due_day
          AND COALESCE(CAST(e.unregistered_at AS DATE) > c.starts_on + a.due_day, TRUE))
"""

MISSED_ASSESSMENTS_SQL = f"""
    WITH {_FACED_SQL}
    SELECT id_student, id_assessment, code_module, code_presentation, due_date
    FROM faced f
    WHERE NOT EXISTS (SELECT 1 FROM student_assessment s
                      WHERE s.id_student = f.id_student AND s.id_assessment = f.id_assessment)
"""

DEADLINE_CLASHES_SQL = f"""
    WITH {_FACED_SQL}
    SELECT a.id_assessment AS first_assessment, b.id_assessment AS second_assessment,
           a.due_date AS first_due, b.due_date AS second_due, COUNT(DISTINCT a.id_student) AS students
    FROM faced a JOIN faced b ON a.id_student = b.id_student AND a.id_assessment < b.id_assessment
    WHERE (a.code_module, a.code_presentation) <> (b.code_module, b.code_presentation)
      AND ABS(DATE_DIFF('day', a.due_date, b.due_date)) <= 2
    GROUP BY ALL
"""

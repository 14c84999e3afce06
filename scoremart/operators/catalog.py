"""Reports that attribute submissions to a presentation through the assessment catalog.

The catalog (``assessment_info``) and the presentation list (``course_info``)
are fixed-size tables that do not grow with volume; they are broadcast after
a size check, so the submission side is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.functions.scores import (
    DIFFICULTY_CUTOFFS, PASS_MARK, difficulty_label, is_passing, is_positive, is_valid,
    round_half_up,
)
from scoremart.functions.time import utc_date
from scoremart.operators.cohorts import latest_enrolments
from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import PRESENTATION, enrolled_students, passing_students

CATALOG_COLUMNS = ["id_assessment", "code_module", "code_presentation", "assessment_type",
                   "due_day", "weight"]


def attributed(submissions: DataFrame, catalog: DataFrame, columns=None) -> DataFrame:
    """Submissions with their assessment's catalog columns; unknown ids drop out."""
    cols = columns or ["code_module", "code_presentation"]
    side = broadcast_if_small(catalog.select("id_assessment", *cols))
    return submissions.where(F.col("id_assessment").isNotNull()).join(side, "id_assessment")


def presentation_starts(courses: DataFrame) -> DataFrame:
    """One start date per presentation (copies of a presentation row collapse)."""
    return courses.select(*PRESENTATION, "starts_on").dropDuplicates(PRESENTATION)


def presentation_score_summary(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, distinct students, mean and sample deviation of valid scores per presentation."""
    valid = attributed(submissions.where(is_valid("score")), catalog)
    return (valid.groupBy(*PRESENTATION)
            .agg(F.count(F.lit(1)).alias("n_scores"),
                 F.count_distinct("id_student").alias("n_students"),
                 F.avg("score").alias("mean_score"),
                 F.stddev_samp("score").alias("score_stddev")))


def best_valid_scores(submissions: DataFrame, *more: Column) -> DataFrame:
    """Per (student, assessment): attempts, valid attempts, the best valid score and ``more`` aggregates."""
    valid = is_valid("score")
    return (submissions
            .where(F.col("id_student").isNotNull() & F.col("id_assessment").isNotNull())
            .groupBy("id_student", "id_assessment")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(valid, F.lit(1))).alias("scored_attempts"),
                 F.max(F.when(valid, F.col("score"))).alias("best_score"), *more))


def course_marks(submissions: DataFrame, catalog: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Weighted tutor-marked course mark per enrolment key from best valid scores.

    Missing work counts as 0. Only presentations with weighted tutor-marked
    assessments produce rows.
    """
    marked = catalog.where((F.col("assessment_type") == "tutor_marked") & (F.col("weight") > 0))
    marked_small = broadcast_if_small(marked.select("id_assessment", *PRESENTATION, "weight"))
    keys = (enrolments
            .where(F.col("id_student").isNotNull() & F.col("code_module").isNotNull()
                   & F.col("code_presentation").isNotNull())
            .select("id_student", *PRESENTATION)
            .distinct())
    expected = keys.join(marked_small, PRESENTATION)
    best = (best_valid_scores(
        submissions.join(broadcast_if_small(marked.select("id_assessment")), "id_assessment",
                         "left_semi"))
            .select("id_student", "id_assessment", "best_score"))
    scored = expected.join(best, ["id_student", "id_assessment"], "left")
    return (scored.groupBy("id_student", *PRESENTATION)
            .agg(F.count("best_score").alias("submitted"),
                 (F.sum(F.col("weight") * F.coalesce(F.col("best_score"), F.lit(0.0)))
                  / F.sum("weight")).alias("course_mark")))


def late_submission_rates(submissions: DataFrame, catalog: DataFrame,
                          courses: DataFrame) -> DataFrame:
    """Per assessment with a due day: submissions, late ones and their share."""
    due = (catalog.where(F.col("due_day").isNotNull())
           .join(presentation_starts(courses), PRESENTATION)
           .select("id_assessment", F.date_add("starts_on", F.col("due_day")).alias("due_date")))
    rows = submissions.where(F.col("id_assessment").isNotNull()).join(
        broadcast_if_small(due), "id_assessment")
    late = utc_date("submitted_at") > F.col("due_date")
    return (rows.groupBy("id_assessment", "due_date")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count(F.when(late, F.lit(1))).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("submissions")))


def weekly_engagement(submissions: DataFrame, catalog: DataFrame,
                      courses: DataFrame) -> DataFrame:
    """Active students and submissions per presentation and teaching week."""
    starts = broadcast_if_small(
        catalog.select("id_assessment", *PRESENTATION).join(presentation_starts(courses),
                                                            PRESENTATION))
    rows = submissions.where(F.col("id_assessment").isNotNull()).join(starts, "id_assessment")
    week = F.floor(F.datediff(utc_date("submitted_at"), F.col("starts_on")) / 7).cast("int")
    return (rows.withColumn("week", week)
            .groupBy(*PRESENTATION, "week")
            .agg(F.count_distinct("id_student").alias("active_students"),
                 F.count(F.lit(1)).alias("submissions")))


def assessment_type_difficulty(submissions: DataFrame, catalog: DataFrame,
                               min_submissions: int = 10,
                               cutoffs=DIFFICULTY_CUTOFFS) -> DataFrame:
    """Difficulty ratings per presentation and assessment type."""
    valid = attributed(submissions.where(is_valid("score")), catalog,
                       ["code_module", "code_presentation", "assessment_type"])
    stats = (valid.groupBy(*PRESENTATION, "assessment_type")
             .agg(F.count(F.lit(1)).alias("num_submissions"), F.avg("score").alias("mean")))
    return (stats.where(F.col("num_submissions") >= min_submissions)
            .select(*PRESENTATION, "assessment_type", "num_submissions",
                    round_half_up("mean", 2).alias("avg_score"),
                    difficulty_label("mean", cutoffs).alias("difficulty_level")))


def cross_module_pass_credit(submissions: DataFrame, catalog: DataFrame,
                             enrolments: DataFrame, pass_mark: float = PASS_MARK,
                             min_students: int = 6) -> DataFrame:
    """Per pass-rate presentation: students passing anywhere vs. on its own assessments."""
    own = (attributed(submissions.where(F.col("id_student").isNotNull() & is_positive("score")
                                        & is_passing("score", pass_mark)), catalog)
           .select("id_student", *PRESENTATION).distinct()
           .withColumn("own_pass", F.lit(True)))
    flagged = (enrolled_students(enrolments)
               .join(passing_students(submissions, pass_mark), "id_student", "left")
               .join(own, ["id_student", *PRESENTATION], "left"))
    counts = (flagged.groupBy(*PRESENTATION)
              .agg(F.count(F.lit(1)).alias("total_students"),
                   F.count("has_pass").alias("passed_any"),
                   F.count("own_pass").alias("passed_own")))
    return (counts.where(F.col("total_students") >= min_students)
            .select(*PRESENTATION, "passed_any", "passed_own",
                    (F.col("passed_any") - F.col("passed_own")).alias("borrowed")))


# Plain SQL statements of these reports over the source tables, for cross-checks.

PRESENTATION_SCORE_SUMMARY_SQL = """
SELECT a.code_module, a.code_presentation, count(*) AS n_scores,
       count(DISTINCT s.id_student) AS n_students, avg(s.score) AS mean_score,
       stddev_samp(s.score) AS score_stddev
FROM student_assessment s JOIN assessment_info a ON a.id_assessment = s.id_assessment
WHERE s.score BETWEEN 0 AND 100
GROUP BY a.code_module, a.code_presentation
"""

COURSE_MARKS_SQL = """
WITH keys AS (
  SELECT DISTINCT id_student, code_module, code_presentation FROM student_info
  WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL),
marked AS (
  SELECT id_assessment, code_module, code_presentation, weight FROM assessment_info
  WHERE assessment_type = 'tutor_marked' AND weight > 0),
best AS (
  SELECT id_student, id_assessment, max(score) AS best FROM student_assessment
  WHERE score BETWEEN 0 AND 100 AND id_student IS NOT NULL GROUP BY id_student, id_assessment)
SELECT k.id_student, k.code_module, k.code_presentation, count(b.best) AS submitted,
       sum(m.weight * coalesce(b.best, 0)) / sum(m.weight) AS course_mark
FROM keys k
JOIN marked m ON m.code_module = k.code_module AND m.code_presentation = k.code_presentation
LEFT JOIN best b ON b.id_student = k.id_student AND b.id_assessment = m.id_assessment
GROUP BY k.id_student, k.code_module, k.code_presentation
"""

LATE_SUBMISSION_RATES_SQL = """
WITH due AS (
  SELECT a.id_assessment, c.starts_on + a.due_day AS due_date
  FROM assessment_info a
  JOIN (SELECT DISTINCT code_module, code_presentation, starts_on FROM course_info) c
    ON c.code_module = a.code_module AND c.code_presentation = a.code_presentation
  WHERE a.due_day IS NOT NULL)
SELECT d.id_assessment, d.due_date, count(*) AS submissions,
       count(*) FILTER (WHERE CAST(timezone('UTC', s.submitted_at) AS DATE) > d.due_date) AS late,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', s.submitted_at) AS DATE) > d.due_date)
            AS DOUBLE) / count(*) AS late_share
FROM student_assessment s JOIN due d ON d.id_assessment = s.id_assessment
GROUP BY d.id_assessment, d.due_date
"""

WEEKLY_ENGAGEMENT_SQL = """
SELECT a.code_module, a.code_presentation,
       CAST(floor(date_diff('day', c.starts_on,
                            CAST(timezone('UTC', s.submitted_at) AS DATE)) / 7) AS INTEGER) AS week,
       count(DISTINCT s.id_student) AS active_students, count(*) AS submissions
FROM student_assessment s
JOIN assessment_info a ON a.id_assessment = s.id_assessment
JOIN (SELECT DISTINCT code_module, code_presentation, starts_on FROM course_info) c
  ON c.code_module = a.code_module AND c.code_presentation = a.code_presentation
GROUP BY ALL
"""

ASSESSMENT_TYPE_DIFFICULTY_SQL = """
SELECT a.code_module, a.code_presentation, a.assessment_type, count(*) AS num_submissions,
       CAST(round(CAST(avg(s.score) AS DECIMAL(28, 10)), 2) AS DOUBLE) AS avg_score,
       CASE WHEN avg(s.score) < 50 THEN 'Hard' WHEN avg(s.score) < 70 THEN 'Medium'
            ELSE 'Easy' END AS difficulty_level
FROM student_assessment s JOIN assessment_info a ON a.id_assessment = s.id_assessment
WHERE s.score BETWEEN 0 AND 100
GROUP BY a.code_module, a.code_presentation, a.assessment_type
HAVING count(*) >= 10
"""

CROSS_MODULE_PASS_CREDIT_SQL = """
WITH enr AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info
             WHERE id_student IS NOT NULL),
anyp AS (SELECT DISTINCT id_student FROM student_assessment WHERE score >= 40),
own AS (SELECT DISTINCT s.id_student, a.code_module, a.code_presentation
        FROM student_assessment s JOIN assessment_info a ON a.id_assessment = s.id_assessment
        WHERE s.score >= 40)
SELECT e.code_module, e.code_presentation, count(anyp.id_student) AS passed_any,
       count(own.id_student) AS passed_own,
       count(anyp.id_student) - count(own.id_student) AS borrowed
FROM enr e
LEFT JOIN anyp ON anyp.id_student = e.id_student
LEFT JOIN own ON own.id_student = e.id_student AND own.code_module = e.code_module
             AND own.code_presentation = e.code_presentation
GROUP BY e.code_module, e.code_presentation
HAVING count(*) >= 6
"""


def withdrawal_timeline(submissions: DataFrame, catalog: DataFrame, courses: DataFrame,
                        enrolments: DataFrame) -> DataFrame:
    """Per presentation and teaching week: withdrawals, withdrawals to date, students still
    registered, and students who submitted that week.

    A student's status on a presentation is their latest registration (see
    ``latest_enrolments``); its withdrawal falls in teaching week
    floor((UTC day of unregistered_at - starts_on) / 7). Activity counts
    distinct students submitting that presentation's assessments in the week.
    One row per presentation in course_info and week with a withdrawal or an
    active student. Weekly counts are small tables, so the running totals
    are windows over at most a few hundred weeks per presentation.
    """
    starts = broadcast_if_small(presentation_starts(courses))
    latest = latest_enrolments(enrolments).join(starts, PRESENTATION)
    enrolled = latest.groupBy(*PRESENTATION).agg(F.count(F.lit(1)).alias("enrolled"))
    week = F.floor(F.datediff(utc_date("unregistered_at"), F.col("starts_on")) / 7).cast("int")
    withdrawals = (latest.where(F.col("unregistered_at").isNotNull())
                   .groupBy(*PRESENTATION, week.alias("week"))
                   .agg(F.count(F.lit(1)).alias("withdrawn")))
    active = weekly_engagement(submissions, catalog, courses).select(
        *PRESENTATION, "week", "active_students")
    weeks = withdrawals.join(active, [*PRESENTATION, "week"], "full")
    to_date = (Window.partitionBy(*PRESENTATION).orderBy("week")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    withdrawn = F.coalesce(F.col("withdrawn"), F.lit(0)).cast("long")
    return (weeks.join(broadcast_if_small(enrolled), PRESENTATION, "left")
            .select(*PRESENTATION, "week", withdrawn.alias("withdrawn"),
                    F.sum(withdrawn).over(to_date).alias("withdrawn_to_date"),
                    F.coalesce(F.col("enrolled"), F.lit(0)).cast("long").alias("enrolled"),
                    F.coalesce(F.col("active_students"), F.lit(0)).cast("long")
                    .alias("active_students"))
            .withColumn("still_registered", F.col("enrolled") - F.col("withdrawn_to_date"))
            .drop("enrolled"))


WITHDRAWAL_TIMELINE_SQL = """
WITH c AS (SELECT DISTINCT code_module, code_presentation, starts_on FROM course_info),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_student, code_module, code_presentation
      ORDER BY registered_at DESC NULLS LAST, region_name DESC NULLS LAST,
               age_band DESC NULLS LAST, prior_attempts DESC NULLS LAST,
               studied_credits DESC NULLS LAST, unregistered_at DESC NULLS LAST,
               final_result DESC NULLS LAST) AS rn
    FROM student_info
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL)
  WHERE rn = 1),
l AS (SELECT latest.*, c.starts_on FROM latest
      JOIN c ON c.code_module = latest.code_module
            AND c.code_presentation = latest.code_presentation),
enrolled AS (SELECT code_module, code_presentation, count(*) AS enrolled FROM l GROUP BY ALL),
w AS (SELECT code_module, code_presentation,
             CAST(floor(date_diff('day', starts_on,
                  CAST(timezone('UTC', unregistered_at) AS DATE)) / 7) AS INTEGER) AS week,
             count(*) AS withdrawn
      FROM l WHERE unregistered_at IS NOT NULL GROUP BY ALL),
a AS (SELECT a.code_module, a.code_presentation,
             CAST(floor(date_diff('day', c.starts_on,
                  CAST(timezone('UTC', s.submitted_at) AS DATE)) / 7) AS INTEGER) AS week,
             count(DISTINCT s.id_student) AS active_students
      FROM student_assessment s
      JOIN assessment_info a ON a.id_assessment = s.id_assessment
      JOIN c ON c.code_module = a.code_module AND c.code_presentation = a.code_presentation
      GROUP BY ALL),
weeks AS (SELECT coalesce(w.code_module, a.code_module) AS code_module,
                 coalesce(w.code_presentation, a.code_presentation) AS code_presentation,
                 coalesce(w.week, a.week) AS week, coalesce(w.withdrawn, 0) AS withdrawn,
                 coalesce(a.active_students, 0) AS active_students
          FROM w FULL JOIN a ON a.code_module = w.code_module
                            AND a.code_presentation = w.code_presentation AND a.week = w.week)
SELECT weeks.code_module, weeks.code_presentation, week, withdrawn,
       sum(withdrawn) OVER (PARTITION BY weeks.code_module, weeks.code_presentation
                            ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS withdrawn_to_date,
       active_students,
       coalesce(e.enrolled, 0) - sum(withdrawn) OVER (
         PARTITION BY weeks.code_module, weeks.code_presentation
         ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS still_registered
FROM weeks LEFT JOIN enrolled e
  ON e.code_module = weeks.code_module AND e.code_presentation = weeks.code_presentation
"""


def assessment_timeliness(submissions: DataFrame, catalog: DataFrame,
                          courses: DataFrame) -> DataFrame:
    """Per assessment with a due day: submissions by timing against the due date.

    days = UTC day of submitted_at minus the due date. Bands: ``early`` (more
    than 7 days before), ``on_time`` (0 to 7 days before, or on the day),
    ``late_week`` (1 to 7 days after) and ``late_more`` (over 7 days after);
    ``mean_days`` is the average of days. Submissions with unknown or NULL
    assessment ids are ignored.
    """
    due = (catalog.where(F.col("due_day").isNotNull())
           .join(presentation_starts(courses), PRESENTATION)
           .select("id_assessment", F.date_add("starts_on", F.col("due_day")).alias("due_date")))
    days = F.datediff(utc_date("submitted_at"), F.col("due_date"))
    rows = (submissions.where(F.col("id_assessment").isNotNull())
            .join(broadcast_if_small(due), "id_assessment")
            .withColumn("days", days))

    def band(cond):
        return F.count(F.when(cond, F.lit(1)))

    d = F.col("days")
    return (rows.groupBy("id_assessment", "due_date")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 band(d < -7).alias("early"),
                 band((d >= -7) & (d <= 0)).alias("on_time"),
                 band((d >= 1) & (d <= 7)).alias("late_week"),
                 band(d > 7).alias("late_more"),
                 F.avg("days").alias("mean_days")))


ASSESSMENT_TIMELINESS_SQL = """
WITH due AS (
  SELECT a.id_assessment, c.starts_on + a.due_day AS due_date
  FROM assessment_info a
  JOIN (SELECT DISTINCT code_module, code_presentation, starts_on FROM course_info) c
    ON c.code_module = a.code_module AND c.code_presentation = a.code_presentation
  WHERE a.due_day IS NOT NULL),
r AS (SELECT d.id_assessment, d.due_date,
             date_diff('day', d.due_date, CAST(timezone('UTC', s.submitted_at) AS DATE)) AS days
      FROM student_assessment s JOIN due d ON d.id_assessment = s.id_assessment)
SELECT id_assessment, due_date, count(*) AS submissions,
       count(*) FILTER (WHERE days < -7) AS early,
       count(*) FILTER (WHERE days BETWEEN -7 AND 0) AS on_time,
       count(*) FILTER (WHERE days BETWEEN 1 AND 7) AS late_week,
       count(*) FILTER (WHERE days > 7) AS late_more,
       avg(days) AS mean_days
FROM r GROUP BY id_assessment, due_date
"""

"""Enrolment-centred reports: rollups, withdrawals, outcomes, rankings and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.functions.scores import PASS_MARK, percentage
from scoremart.operators.grouped import rank_desc
from scoremart.operators.marts import (
    ENROLMENT_KEY, PRESENTATION, enrolled_students, passing_students,
)
from scoremart.operators.quality import ENROLMENT_COLUMNS

FINAL_RESULTS = ("Pass", "Distinction", "Fail", "Withdrawn")
LATEST_ORDER = ["registered_at", "region_name", "age_band", "prior_attempts",
                "studied_credits", "unregistered_at", "final_result"]


# grouping_id() of each level over (code_module, code_presentation, id_student):
# a bit is set for each column rolled up, the first column being the highest bit.
ROLLUP_LEVELS = {0: "presentation", 2: "module", 6: "all"}


def pass_rate_rollup(submissions: DataFrame, enrolments: DataFrame,
                     pass_mark: float = PASS_MARK) -> DataFrame:
    """Distinct and passing students at presentation, module and overall level.

    The enrolment/pass join is computed once. One grouping-sets aggregate
    reduces it to one row per student at each level (so a student on two
    presentations of a module counts once for the module), and a second,
    small aggregate counts students and passes per level and group.
    """
    flagged = (enrolled_students(enrolments)
               .join(passing_students(submissions, pass_mark), "id_student", "left")
               .withColumn("passed", F.col("has_pass").isNotNull()))
    per_student = (flagged.groupingSets(
        [["code_module", "code_presentation", "id_student"], ["code_module", "id_student"],
         ["id_student"]], "code_module", "code_presentation", "id_student")
        .agg(F.max("passed").alias("passed"), F.grouping_id().alias("gid")))
    level = F.element_at(F.create_map(*[x for gid, name in ROLLUP_LEVELS.items()
                                        for x in (F.lit(gid), F.lit(name))]), F.col("gid"))
    counts = (per_student.groupBy("gid", "code_module", "code_presentation")
              .agg(F.count(F.lit(1)).alias("total_students"),
                   F.count(F.when(F.col("passed"), F.lit(1))).alias("passed_students")))
    return counts.select(level.alias("level"), "code_module", "code_presentation",
                         "total_students", "passed_students",
                         percentage("passed_students", "total_students").alias("pass_rate"))


def withdrawal_rates(enrolments: DataFrame) -> DataFrame:
    """Distinct students, distinct withdrawn students and the share, per presentation."""
    per_student = (enrolments.where(F.col("id_student").isNotNull())
                   .groupBy(*PRESENTATION, "id_student")
                   .agg(F.max(F.col("unregistered_at").isNotNull()).alias("withdrew")))
    return (per_student.groupBy(*PRESENTATION)
            .agg(F.count(F.lit(1)).alias("enrolled"),
                 F.count(F.when(F.col("withdrew"), F.lit(1))).alias("withdrawn"))
            .withColumn("withdrawal_share", F.col("withdrawn") / F.col("enrolled")))


def outcome_matrix(enrolments: DataFrame) -> DataFrame:
    """Distinct enrolment rows per presentation counted by final result."""
    result = F.col("final_result")
    counts = [F.count(F.when(result == F.lit(r), F.lit(1))).alias(f"n_{r.lower()}")
              for r in FINAL_RESULTS]
    unknown = F.count(F.when(result.isNull() | ~result.isin(*FINAL_RESULTS), F.lit(1)))
    return (enrolments.select(*ENROLMENT_COLUMNS).dropDuplicates()
            .groupBy(*PRESENTATION)
            .agg(*counts, unknown.alias("n_unknown")))


def multi_module_students(enrolments: DataFrame) -> DataFrame:
    """Students on two or more presentations, and on how many they passed."""
    passed = F.col("final_result").isin("Pass", "Distinction")
    per_pair = (enrolments
                .where(F.col("id_student").isNotNull() & F.col("code_module").isNotNull()
                       & F.col("code_presentation").isNotNull())
                .groupBy(*ENROLMENT_KEY)
                .agg(F.max(F.coalesce(passed, F.lit(False))).alias("passed")))
    return (per_pair.groupBy("id_student")
            .agg(F.count(F.lit(1)).alias("presentations"),
                 F.count(F.when(F.col("passed"), F.lit(1))).alias("passed"))
            .where(F.col("presentations") >= 2))


def silent_enrolments(submissions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Enrolment keys whose student never submitted anything."""
    submitters = submissions.where(F.col("id_student").isNotNull()).select("id_student").distinct()
    return (enrolments.where(F.col("id_student").isNotNull())
            .join(submitters, "id_student", "left_anti")
            .groupBy(*ENROLMENT_KEY)
            .agg(F.max(F.col("unregistered_at").isNotNull()).alias("withdrawn")))


def unenrolled_submitters(submissions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Submitting students with no enrolment row, with counts and first/last times."""
    per_student = (submissions.where(F.col("id_student").isNotNull())
                   .groupBy("id_student")
                   .agg(F.count(F.lit(1)).alias("submissions"),
                        F.min("submitted_at").alias("first_at"),
                        F.max("submitted_at").alias("last_at")))
    enrolled = enrolments.where(F.col("id_student").isNotNull()).select("id_student").distinct()
    return per_student.join(enrolled, "id_student", "left_anti")


def top_students(mean_scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best mean scores per presentation, ties broken by student id.

    Filtering on ``row_number`` lets Spark keep only ``k`` rows per group on
    each task before the shuffle, so a large presentation costs little.
    """
    w = Window.partitionBy(*PRESENTATION).orderBy(F.col("mean_score").desc(),
                                                  F.col("id_student").asc())
    return (mean_scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*PRESENTATION, F.col("rank").cast("int").alias("rank"), "id_student",
                    "mean_score"))


def score_percentile(mean_scores: DataFrame, band_width: float = 0.1) -> DataFrame:
    """Rank and percentile of each mean score within its presentation.

    rank = 1 + rows with a strictly higher mean; percentile = (m - rank) / (m - 1),
    1.0 for a single-row group. Presentations are few and grow with the
    data, so each is split into score bands rather than ranked in one task.
    """
    band = F.floor(F.col("mean_score") / F.lit(band_width))
    ranked = rank_desc(mean_scores, PRESENTATION, "mean_score", band)
    m = F.col("group_rows")
    pct = F.when(m == 1, F.lit(1.0)).otherwise((m - F.col("rank")) / (m - 1))
    return ranked.select("id_student", *PRESENTATION, "rank", pct.alias("percentile"))


def latest_enrolments(enrolments: DataFrame) -> DataFrame:
    """One row per complete enrolment key: the greatest by registration, then the other columns."""
    order = F.struct(*[F.col(c) for c in LATEST_ORDER])
    return (enrolments
            .where(F.col("id_student").isNotNull() & F.col("code_module").isNotNull()
                   & F.col("code_presentation").isNotNull())
            .groupBy(*ENROLMENT_KEY)
            .agg(F.max(order).alias("latest"))
            .select(*ENROLMENT_KEY, *[F.col(f"latest.{c}").alias(c) for c in
                                      ENROLMENT_COLUMNS[3:]]))


def student_transcripts(latest: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per student: presentations with final result and course mark, in order."""
    rows = latest.select(*ENROLMENT_KEY, "final_result").join(
        marks.select(*ENROLMENT_KEY, "course_mark"), ENROLMENT_KEY, "left")
    entry = F.struct("code_presentation", "code_module", "final_result", "course_mark")
    ordered = F.array_sort(F.collect_list(entry))
    entries = F.transform(ordered, lambda e: F.struct(
        e["code_module"].alias("code_module"),
        e["code_presentation"].alias("code_presentation"),
        e["final_result"].alias("final_result"),
        e["course_mark"].alias("course_mark")))
    return (rows.groupBy("id_student")
            .agg(entries.alias("entries"))
            .select("id_student", F.size("entries").cast("int").alias("n_presentations"),
                    "entries"))


# Plain SQL statements of these reports over the source tables, for cross-checks.
PASS_RATE_ROLLUP_SQL = """
WITH enr AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info
             WHERE id_student IS NOT NULL),
p AS (SELECT DISTINCT id_student FROM student_assessment WHERE score >= 40),
f AS (SELECT e.code_module, e.code_presentation, e.id_student,
             p.id_student IS NOT NULL AS passed
      FROM enr e LEFT JOIN p ON p.id_student = e.id_student)
SELECT 'presentation' AS level, code_module, code_presentation,
       count(DISTINCT id_student) AS total_students,
       count(DISTINCT id_student) FILTER (WHERE passed) AS passed_students,
       CAST(count(DISTINCT id_student) FILTER (WHERE passed) AS DOUBLE) * 100
         / count(DISTINCT id_student) AS pass_rate
FROM f GROUP BY code_module, code_presentation
UNION ALL
SELECT 'module', code_module, NULL, count(DISTINCT id_student),
       count(DISTINCT id_student) FILTER (WHERE passed),
       CAST(count(DISTINCT id_student) FILTER (WHERE passed) AS DOUBLE) * 100
         / count(DISTINCT id_student)
FROM f GROUP BY code_module
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT id_student),
       count(DISTINCT id_student) FILTER (WHERE passed),
       CAST(count(DISTINCT id_student) FILTER (WHERE passed) AS DOUBLE) * 100
         / count(DISTINCT id_student)
FROM f
"""

WITHDRAWAL_RATES_SQL = """
SELECT code_module, code_presentation, count(DISTINCT id_student) AS enrolled,
       count(DISTINCT id_student) FILTER (WHERE unregistered_at IS NOT NULL) AS withdrawn,
       CAST(count(DISTINCT id_student) FILTER (WHERE unregistered_at IS NOT NULL) AS DOUBLE)
         / count(DISTINCT id_student) AS withdrawal_share
FROM student_info WHERE id_student IS NOT NULL
GROUP BY code_module, code_presentation
"""

OUTCOME_MATRIX_SQL = """
SELECT code_module, code_presentation,
       count(*) FILTER (WHERE final_result = 'Pass') AS n_pass,
       count(*) FILTER (WHERE final_result = 'Distinction') AS n_distinction,
       count(*) FILTER (WHERE final_result = 'Fail') AS n_fail,
       count(*) FILTER (WHERE final_result = 'Withdrawn') AS n_withdrawn,
       count(*) FILTER (WHERE final_result IS NULL
                        OR final_result NOT IN ('Pass', 'Distinction', 'Fail', 'Withdrawn'))
         AS n_unknown
FROM (SELECT DISTINCT * FROM student_info)
GROUP BY code_module, code_presentation
"""

MULTI_MODULE_STUDENTS_SQL = """
WITH p AS (
  SELECT id_student, code_module, code_presentation,
         bool_or(coalesce(final_result IN ('Pass', 'Distinction'), false)) AS passed
  FROM student_info
  WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
  GROUP BY id_student, code_module, code_presentation)
SELECT id_student, count(*) AS presentations, count(*) FILTER (WHERE passed) AS passed
FROM p GROUP BY id_student HAVING count(*) >= 2
"""

SILENT_ENROLMENTS_SQL = """
SELECT id_student, code_module, code_presentation,
       bool_or(unregistered_at IS NOT NULL) AS withdrawn
FROM student_info e
WHERE id_student IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM student_assessment s WHERE s.id_student = e.id_student)
GROUP BY id_student, code_module, code_presentation
"""

UNENROLLED_SUBMITTERS_SQL = """
SELECT id_student, count(*) AS submissions, min(submitted_at) AS first_at,
       max(submitted_at) AS last_at
FROM student_assessment s
WHERE id_student IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM student_info e WHERE e.id_student = s.id_student)
GROUP BY id_student
"""

LATEST_ENROLMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_student, code_module, code_presentation
    ORDER BY registered_at DESC NULLS LAST, region_name DESC NULLS LAST,
             age_band DESC NULLS LAST, prior_attempts DESC NULLS LAST,
             studied_credits DESC NULLS LAST, unregistered_at DESC NULLS LAST,
             final_result DESC NULLS LAST) AS rn
  FROM student_info
  WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL)
WHERE rn = 1
"""


def top_students_sql(mean_scores_sql: str, k: int = 10) -> str:
    return f"""
SELECT code_module, code_presentation, CAST(rn AS INTEGER) AS rank, id_student, mean_score
FROM (SELECT *, row_number() OVER (PARTITION BY code_module, code_presentation
                                   ORDER BY mean_score DESC, id_student ASC) AS rn
      FROM ({mean_scores_sql}) m)
WHERE rn <= {k}
"""


def score_percentile_sql(mean_scores_sql: str) -> str:
    return f"""
SELECT id_student, code_module, code_presentation, CAST(rk AS INTEGER) AS rank,
       CASE WHEN cnt = 1 THEN 1.0 ELSE CAST(cnt - rk AS DOUBLE) / (cnt - 1) END AS percentile
FROM (SELECT *, rank() OVER (PARTITION BY code_module, code_presentation
                             ORDER BY mean_score DESC) AS rk,
             count(*) OVER (PARTITION BY code_module, code_presentation) AS cnt
      FROM ({mean_scores_sql}) m)
"""

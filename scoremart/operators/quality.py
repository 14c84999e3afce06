"""Data-quality checks: duplicates, orphans, arrival delays and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.functions.text import canonical_code
from scoremart.functions.time import MICROS_PER_DAY, delay_hours, delay_micros, utc_date
from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import PRESENTATION

ENROLMENT_COLUMNS = ["id_student", "code_module", "code_presentation", "region_name",
                     "age_band", "prior_attempts", "studied_credits", "registered_at",
                     "unregistered_at", "final_result"]

SUBMISSION_COLUMNS = ["id_assessment", "id_student", "submitted_at", "carried_over", "score",
                      "loaded_at"]

SUBMISSION_ISSUES = ("null_student", "null_assessment", "unknown_assessment",
                     "unenrolled_student", "null_score", "score_out_of_range", "late_arrival",
                     "duplicate_copy")
# Issues that send a submission row to quarantine; the others are only counted.
SUBMISSION_QUARANTINE = SUBMISSION_ISSUES[:6]

ENROLMENT_ISSUES = ("null_student", "null_module", "null_presentation", "noncanonical_code",
                    "unknown_presentation", "duplicate_copy", "repeated_key")
ENROLMENT_QUARANTINE = ENROLMENT_ISSUES[:5]


def copies_of_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, their number of occurrences (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Submission rows occurring more than once, with their number of copies."""
    return copies_of_rows(submissions.select(*SUBMISSION_COLUMNS)).where(F.col("copies") >= 2)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct row."""
    return df.dropDuplicates()


def orphan_assessment_submissions(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per assessment id missing from the catalog: its rows and distinct students."""
    known = broadcast_if_small(catalog.select("id_assessment"))
    return (submissions.where(F.col("id_assessment").isNotNull())
            .join(known, "id_assessment", "left_anti")
            .groupBy("id_assessment")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct("id_student").alias("students")))


def daily_submission_volume(submissions: DataFrame) -> DataFrame:
    """Rows, distinct students, distinct assessments and NULL scores per UTC day.

    One scan: a grouping-sets aggregate yields per day the rows, and the
    distinct (day, student) and (day, assessment) pairs, each reduced
    map-side; a small second aggregate counts them per day.
    """
    dated = submissions.select(utc_date("submitted_at").alias("submitted_on"),
                               "id_student", "id_assessment", "score")
    # grouping_id over (submitted_on, id_student, id_assessment): 1 = per student,
    # 2 = per assessment, 3 = per day.
    per_key = (dated.groupingSets(
        [["submitted_on", "id_student"], ["submitted_on", "id_assessment"], ["submitted_on"]],
        "submitted_on", "id_student", "id_assessment")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count(F.when(F.col("score").isNull(), F.lit(1))).alias("nulls"),
             F.grouping_id().alias("gid")))
    gid = F.col("gid")
    return (per_key.groupBy("submitted_on")
            .agg(F.sum(F.when(gid == 3, F.col("n"))).alias("submissions"),
                 F.count(F.when((gid == 1) & F.col("id_student").isNotNull(), F.lit(1)))
                 .alias("students"),
                 F.count(F.when((gid == 2) & F.col("id_assessment").isNotNull(), F.lit(1)))
                 .alias("assessments"),
                 F.sum(F.when(gid == 3, F.col("nulls"))).alias("null_scores")))


def late_arrival_report(submissions: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per submission day: rows that arrived over a day late, the longest delay, restated days."""
    late = submissions.where(
        delay_micros("submitted_at", "loaded_at") > F.lit(int(threshold_hours * 3_600_000_000)))
    return (late.groupBy(utc_date("submitted_at").alias("submitted_on"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(delay_hours("submitted_at", "loaded_at")).alias("max_delay_hours"),
                 F.count_distinct(utc_date("loaded_at")).alias("restated")))


def _issue_counts(flagged: DataFrame, issues, weight: str) -> DataFrame:
    sums = [F.sum(F.when(F.col(i), F.col(weight)).otherwise(F.lit(0))).alias(i)
            for i in issues if i not in ("duplicate_copy", "repeated_key")]
    extra = []
    if "duplicate_copy" in issues:
        extra.append(F.sum(F.col(weight) - 1).alias("duplicate_copy"))
    totals = flagged.agg(*sums, *extra)
    stack = ", ".join(f"'{i}', coalesce(`{i}`, 0L)" for i in issues)
    return totals.selectExpr(f"stack({len(issues)}, {stack}) AS (issue, rows)").select(
        "issue", F.col("rows").cast("long").alias("rows"))


def _issue_names(issues) -> F.Column:
    return F.filter(F.array(*[F.when(F.col(i), F.lit(i)) for i in issues]),
                    lambda x: x.isNotNull())


def flag_submissions(submissions: DataFrame, catalog: DataFrame,
                     enrolments: DataFrame) -> DataFrame:
    """Distinct submission rows with ``copies`` and one boolean column per issue."""
    known = broadcast_if_small(
        catalog.select("id_assessment").distinct().withColumn("_known", F.lit(True)))
    enrolled = (enrolments.where(F.col("id_student").isNotNull()).select("id_student")
                .distinct().withColumn("_enrolled", F.lit(True)))
    rows = copies_of_rows(submissions.select(*SUBMISSION_COLUMNS))
    joined = (rows.join(known, "id_assessment", "left")
              .join(enrolled, "id_student", "left"))
    score = F.col("score")
    return joined.select(
        *SUBMISSION_COLUMNS, "copies",
        F.col("id_student").isNull().alias("null_student"),
        F.col("id_assessment").isNull().alias("null_assessment"),
        (F.col("id_assessment").isNotNull() & F.col("_known").isNull())
        .alias("unknown_assessment"),
        (F.col("id_student").isNotNull() & F.col("_enrolled").isNull())
        .alias("unenrolled_student"),
        score.isNull().alias("null_score"),
        F.coalesce((score < 0) | (score > 100), F.lit(False)).alias("score_out_of_range"),
        F.coalesce(delay_micros("submitted_at", "loaded_at") > F.lit(MICROS_PER_DAY),
                   F.lit(False)).alias("late_arrival"))


def validate_submissions(submissions: DataFrame, catalog: DataFrame, enrolments: DataFrame,
                         quarantine_dir: str, clean_dir: str, staging_dir: str) -> DataFrame:
    """Count rows per issue; write quarantined rows and one clean copy of the rest.

    The flagged distinct rows are written once to ``staging_dir`` and the
    quarantine, clean table and counts are all read from there.
    """
    flag_submissions(submissions, catalog, enrolments).write.mode("overwrite").parquet(
        staging_dir)
    flagged = submissions.sparkSession.read.parquet(staging_dir)
    bad = F.lit(False)
    for issue in SUBMISSION_QUARANTINE:
        bad = bad | F.col(issue)
    (flagged.where(bad)
     .select(*SUBMISSION_COLUMNS, "copies", _issue_names(SUBMISSION_QUARANTINE).alias("issues"))
     .write.mode("overwrite").parquet(quarantine_dir))
    flagged.where(~bad).select(*SUBMISSION_COLUMNS).write.mode("overwrite").parquet(clean_dir)
    return _issue_counts(flagged, SUBMISSION_ISSUES, "copies")


def flag_enrolments(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct enrolment rows with ``copies`` and one boolean column per row-level issue."""
    known = broadcast_if_small(
        courses.select(*PRESENTATION).distinct().withColumn("_known", F.lit(True)))
    rows = copies_of_rows(enrolments.select(*ENROLMENT_COLUMNS))
    module = F.col("code_module")
    joined = rows.join(known, PRESENTATION, "left")
    return joined.select(
        *ENROLMENT_COLUMNS, "copies",
        F.col("id_student").isNull().alias("null_student"),
        module.isNull().alias("null_module"),
        F.col("code_presentation").isNull().alias("null_presentation"),
        F.coalesce(module != canonical_code(module), F.lit(False)).alias("noncanonical_code"),
        (module.isNotNull() & F.col("code_presentation").isNotNull() & F.col("_known").isNull())
        .alias("unknown_presentation"),
    )


def validate_enrolments(enrolments: DataFrame, courses: DataFrame, quarantine_dir: str,
                        staging_dir: str) -> DataFrame:
    """Count rows per issue and write rows with a key or code problem to quarantine.

    repeated_key counts, per complete key, the distinct rows beyond the first.
    """
    flag_enrolments(enrolments, courses).write.mode("overwrite").parquet(staging_dir)
    flagged = enrolments.sparkSession.read.parquet(staging_dir)
    repeated = (flagged.where(F.col("id_student").isNotNull() & F.col("code_module").isNotNull()
                              & F.col("code_presentation").isNotNull())
                .groupBy("id_student", "code_module", "code_presentation")
                .agg((F.count(F.lit(1)) - 1).alias("_repeated")))
    bad = F.lit(False)
    for issue in ENROLMENT_QUARANTINE:
        bad = bad | F.col(issue)
    (flagged.where(bad)
     .select(*ENROLMENT_COLUMNS, "copies", _issue_names(ENROLMENT_QUARANTINE).alias("issues"))
     .write.mode("overwrite").parquet(quarantine_dir))
    counts = _issue_counts(flagged, [i for i in ENROLMENT_ISSUES if i != "repeated_key"],
                           "copies")
    repeated_count = repeated.agg(F.coalesce(F.sum("_repeated"), F.lit(0)).cast("long")
                                  .alias("rows")).select(F.lit("repeated_key").alias("issue"),
                                                         "rows")
    return counts.unionByName(repeated_count)


def require_enrolment_fields(enrolments: DataFrame) -> DataFrame:
    """Enrolment rows with a student id and a non-empty module code."""
    module = F.col("code_module")
    return enrolments.where(F.col("id_student").isNotNull() & module.isNotNull()
                            & (module != F.lit("")))


# Plain SQL statements of these checks over the source tables, for cross-checks.
DUPLICATE_SUBMISSIONS_SQL = """
SELECT id_assessment, id_student, submitted_at, carried_over, score, loaded_at,
       count(*) AS copies
FROM student_assessment GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_SUBMISSIONS_SQL = "SELECT DISTINCT * FROM student_assessment"

ORPHAN_ASSESSMENT_SUBMISSIONS_SQL = """
SELECT id_assessment, count(*) AS submissions, count(DISTINCT id_student) AS students
FROM student_assessment s
WHERE id_assessment IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM assessment_info a WHERE a.id_assessment = s.id_assessment)
GROUP BY id_assessment
"""

DAILY_SUBMISSION_VOLUME_SQL = """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_on, count(*) AS submissions,
       count(DISTINCT id_student) AS students, count(DISTINCT id_assessment) AS assessments,
       count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM student_assessment GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_on, count(*) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(submitted_at)) / 3600000000.0 AS max_delay_hours,
       count(DISTINCT CAST(timezone('UTC', loaded_at) AS DATE)) AS restated
FROM student_assessment
WHERE epoch_us(loaded_at) - epoch_us(submitted_at) > 86400000000
GROUP BY ALL
"""

VALIDATE_SUBMISSIONS_SQL = """
WITH f AS (
  SELECT s.*, a.id_assessment IS NOT NULL AS known, e.id_student IS NOT NULL AS enrolled
  FROM student_assessment s
  LEFT JOIN (SELECT DISTINCT id_assessment FROM assessment_info) a
    ON a.id_assessment = s.id_assessment
  LEFT JOIN (SELECT DISTINCT id_student FROM student_info WHERE id_student IS NOT NULL) e
    ON e.id_student = s.id_student)
SELECT 'null_student' AS issue, count(*) FILTER (WHERE id_student IS NULL) AS rows FROM f
UNION ALL SELECT 'null_assessment', count(*) FILTER (WHERE id_assessment IS NULL) FROM f
UNION ALL SELECT 'unknown_assessment',
  count(*) FILTER (WHERE id_assessment IS NOT NULL AND NOT known) FROM f
UNION ALL SELECT 'unenrolled_student',
  count(*) FILTER (WHERE id_student IS NOT NULL AND NOT enrolled) FROM f
UNION ALL SELECT 'null_score', count(*) FILTER (WHERE score IS NULL) FROM f
UNION ALL SELECT 'score_out_of_range', count(*) FILTER (WHERE score < 0 OR score > 100) FROM f
UNION ALL SELECT 'late_arrival',
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(submitted_at) > 86400000000) FROM f
UNION ALL SELECT 'duplicate_copy',
  (SELECT count(*) FROM student_assessment)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_assessment))
"""

VALIDATE_ENROLMENTS_SQL = """
WITH f AS (
  SELECT e.*, c.code_module IS NOT NULL AS known
  FROM student_info e
  LEFT JOIN (SELECT DISTINCT code_module, code_presentation FROM course_info) c
    ON c.code_module = e.code_module AND c.code_presentation = e.code_presentation),
d AS (SELECT DISTINCT * FROM student_info)
SELECT 'null_student' AS issue, count(*) FILTER (WHERE id_student IS NULL) AS rows FROM f
UNION ALL SELECT 'null_module', count(*) FILTER (WHERE code_module IS NULL) FROM f
UNION ALL SELECT 'null_presentation', count(*) FILTER (WHERE code_presentation IS NULL) FROM f
UNION ALL SELECT 'noncanonical_code',
  count(*) FILTER (WHERE code_module <> upper(trim(code_module))) FROM f
UNION ALL SELECT 'unknown_presentation',
  count(*) FILTER (WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL
                   AND NOT known) FROM f
UNION ALL SELECT 'duplicate_copy',
  (SELECT count(*) FROM student_info) - (SELECT count(*) FROM d)
UNION ALL SELECT 'repeated_key',
  (SELECT count(*) FROM d WHERE id_student IS NOT NULL AND code_module IS NOT NULL
                           AND code_presentation IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT id_student, code_module, code_presentation FROM d
                           WHERE id_student IS NOT NULL AND code_module IS NOT NULL
                             AND code_presentation IS NOT NULL))
"""

REQUIRE_FIELDS_SQL = """
SELECT * FROM student_info
WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_module <> ''
"""

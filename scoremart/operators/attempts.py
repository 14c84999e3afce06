"""Per-attempt views of submissions: best, first and running scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.functions.scores import is_positive, is_valid
from scoremart.functions.time import MICROS_PER_HOUR
from scoremart.operators.catalog import best_valid_scores
from scoremart.operators.grouped import running_sum_count


def best_attempt_scores(submissions: DataFrame) -> DataFrame:
    """Attempts, valid attempts and best valid score per (student, assessment)."""
    return best_valid_scores(submissions).select(
        "id_student", "id_assessment", "attempts", "scored_attempts", "best_score")


def first_attempt_scores(submissions: DataFrame) -> DataFrame:
    """Earliest submission time and its score per (student, assessment).

    Among rows sharing the earliest time the largest non-NULL score wins.
    One aggregate over an ordered struct, so partial aggregation applies.
    """
    score = F.col("score")
    order = F.struct(F.col("submitted_at").alias("t"),
                     F.when(score.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("missing"),
                     (-score).alias("neg_score"))
    return (submissions
            .where(F.col("id_student").isNotNull() & F.col("id_assessment").isNotNull())
            .groupBy("id_student", "id_assessment")
            .agg(F.min(order).alias("first"))
            .select("id_student", "id_assessment", F.col("first.t").alias("first_at"),
                    (-F.col("first.neg_score")).alias("first_score")))


def running_mean_scores(submissions: DataFrame) -> DataFrame:
    """For each positive-scored submission, the student's running mean up to its time.

    Ties in time and duplicate rows are all included. Each student's rows
    are split by UTC hour, so a very large history spreads over many tasks;
    only small per-hour totals meet in one place.
    """
    rows = (submissions.where(F.col("id_student").isNotNull() & is_positive("score"))
            .select("id_student", "id_assessment", "submitted_at", "score"))
    hour = F.floor(F.unix_micros("submitted_at") / F.lit(MICROS_PER_HOUR))
    out = running_sum_count(rows, ["id_student"], "submitted_at", "score", hour)
    return out.select("id_student", "id_assessment", "submitted_at", "score",
                      F.col("running_count").cast("long").alias("running_count"),
                      (F.col("running_sum") / F.col("running_count")).alias("running_mean"))


# Plain SQL statements of these views over ``student_assessment``, for cross-checks.
BEST_ATTEMPT_SCORES_SQL = """
SELECT id_student, id_assessment, count(*) AS attempts,
       count(*) FILTER (WHERE score BETWEEN 0 AND 100) AS scored_attempts,
       max(score) FILTER (WHERE score BETWEEN 0 AND 100) AS best_score
FROM student_assessment
WHERE id_student IS NOT NULL AND id_assessment IS NOT NULL
GROUP BY id_student, id_assessment
"""

FIRST_ATTEMPT_SCORES_SQL = """
WITH f AS (
  SELECT id_student, id_assessment, min(submitted_at) AS first_at FROM student_assessment
  WHERE id_student IS NOT NULL AND id_assessment IS NOT NULL
  GROUP BY id_student, id_assessment)
SELECT f.id_student, f.id_assessment, f.first_at, max(s.score) AS first_score
FROM f JOIN student_assessment s
  ON s.id_student = f.id_student AND s.id_assessment = f.id_assessment
 AND s.submitted_at = f.first_at
GROUP BY f.id_student, f.id_assessment, f.first_at
"""

RUNNING_MEAN_SCORES_SQL = """
SELECT id_student, id_assessment, submitted_at, score,
       count(*) OVER w AS running_count, avg(score) OVER w AS running_mean
FROM student_assessment
WHERE id_student IS NOT NULL AND score IS NOT NULL AND score > 0
WINDOW w AS (PARTITION BY id_student ORDER BY submitted_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def resubmission_gain(submissions: DataFrame) -> DataFrame:
    """Per assessment, what retaking gains: first valid score against best valid score.

    Over students with at least two valid attempts at the assessment: how
    many such students, their mean first score (earliest by event time; the
    highest of tied earliest attempts), mean best score and mean gain.
    """
    valid = submissions.where(F.col("id_student").isNotNull()
                              & F.col("id_assessment").isNotNull() & is_valid("score"))
    first = F.min(F.struct(F.col("submitted_at").alias("t"), (-F.col("score")).alias("neg")))
    per_student = (valid.groupBy("id_student", "id_assessment")
                   .agg(F.count(F.lit(1)).alias("n"), first.alias("first"),
                        F.max("score").alias("best"))
                   .where(F.col("n") >= 2)
                   .select("id_assessment", (-F.col("first.neg")).alias("first_score"), "best"))
    return (per_student.groupBy("id_assessment")
            .agg(F.count(F.lit(1)).alias("retakers"),
                 F.avg("first_score").alias("mean_first"),
                 F.avg("best").alias("mean_best"),
                 F.avg(F.col("best") - F.col("first_score")).alias("mean_gain")))


RESUBMISSION_GAIN_SQL = """
WITH v AS (SELECT * FROM student_assessment
           WHERE id_student IS NOT NULL AND id_assessment IS NOT NULL
             AND score BETWEEN 0 AND 100),
f AS (SELECT id_student, id_assessment, count(*) AS n, min(submitted_at) AS t,
             max(score) AS best FROM v GROUP BY id_student, id_assessment HAVING count(*) >= 2),
g AS (SELECT f.id_assessment, f.best, max(v.score) AS first_score
      FROM f JOIN v ON v.id_student = f.id_student AND v.id_assessment = f.id_assessment
                   AND v.submitted_at = f.t
      GROUP BY f.id_student, f.id_assessment, f.best)
SELECT id_assessment, count(*) AS retakers, avg(first_score) AS mean_first,
       avg(best) AS mean_best, avg(best - first_score) AS mean_gain
FROM g GROUP BY id_assessment
"""
